"""Tokenising Arrow text columns with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words met lately that a task's process remembers, twice at most.
REMEMBERED = 150_000
#: Texts that the tokenizer gets at once.
_TOGETHER = 5_000
#: Characters that stand at the end of many words and are no part of them.
_MARKS = string.punctuation
#: How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}

_encoders: dict[int, Encoder] = {}


def definition(path: str | None = None) -> str:
    """The tokenizer file's content, read once where the job is started. The
    default is byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoder(content: str) -> Encoder:
    """The process's encoder for a tokenizer definition."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(content)
    return _encoders[key]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A byte-level tokenizer never joins characters across a space that stands
    between two words, nor letters and the marks after them. Its ids are
    therefore looked up word by word, and the tokenizer itself only sees words
    that are new. Texts with other white space beside a space, and other kinds
    of tokenizer, take the direct way.
    """

    def __init__(self, content: str):
        # Spark already runs as many tasks as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)
        split = model.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not model.get("normalizer") and not model.get("post_processor")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in model["added_tokens"])
        )
        self.added = [t["content"] for t in model["added_tokens"]]
        self.known = _Words(self)
        self.older: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}
        self.whole = False

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens around it. A null is
        an empty text."""
        texts = [text or "" for text in texts]
        if not self.by_word:
            return self.direct(texts)
        if len(self.known) > REMEMBERED:
            self.known, self.older, self.ends = _Words(self), self.known, {}
        self.whole = any(token in text for token in self.added for text in texts)
        heads, spaces, tails = zip(*(text.partition(" ") for text in texts)) if texts else ((), (), ())
        words = pc.split_pattern(pa.array([tail if space else None for space, tail in zip(spaces, tails)], pa.large_string()), " ")
        # Each different word is looked up once, however often the texts have it.
        numbered = words.flatten().dictionary_encode()
        ids = list(map(self.known.__getitem__, numbered.dictionary.to_numpy(zero_copy_only=False)))
        places, bounds = numbered.indices.to_numpy().tolist(), words.offsets.to_pylist()
        out = []
        for text, head, start, stop in zip(texts, self.direct(heads), bounds, bounds[1:]):
            try:
                out.append(head + b"".join(map(ids.__getitem__, places[start:stop])))
            except TypeError:  # white space on both sides of a space
                out += self.direct([text])
        return out

    def learn(self, word: str) -> bytes | None:
        """The ids of a word as it stands after a space, or at the start of a
        line if `word` ends with a space. Unless words are to be taken whole,
        marks at its end and a second line are looked up apart, so that only
        the letters have to be remembered."""
        if not word or word[0].isspace():
            return None
        letters = word.isalpha() and not self.whole
        inner = word[-1] == " "
        if not (letters or inner or self.whole):
            stem = word.rstrip(_MARKS)
            if stem.isalpha():
                return self.known[stem] + self._end(word[len(stem) :])
            line, _, rest = word.partition("\n")
            stem = rest.rstrip(_MARKS)
            if stem.isalpha() and line.rstrip(_MARKS).isalpha():
                end = rest[len(stem) :]
                return self.known[line] + self._end("\n") + self.known[f"{stem} "] + (self._end(end) if end else b"")
        ids = self.older.get(word)
        if ids is None:
            ids = self._letters(word, "\u0120") if letters else self._letters(word[:-1], "") if inner else self.direct([f" {word}"])[0]
        self.known[word] = ids
        return ids

    def _end(self, marks: str) -> bytes:
        """The ids of what follows a word without a space."""
        if marks not in self.ends:
            self.ends[marks] = self.direct([marks])[0]
        return self.ends[marks]

    def _letters(self, word: str, before: str) -> bytes:
        """The ids of a word of letters; `before` is the space before it as
        the vocabulary writes it, if there is one."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
        ids = [token.id for token in self.tokenizer.model.tokenize(before + written)]
        return pack(f"<{len(ids)}I", *ids)

    def direct(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of texts from the tokenizer itself."""
        out = []
        for at in range(0, len(texts), _TOGETHER):
            encodings = self.tokenizer.encode_batch_fast(texts[at : at + _TOGETHER], add_special_tokens=False)
            out += [pack(f"<{len(ids)}I", *ids) for ids in (encoding.ids for encoding in encodings)]
        return out


class _Words(dict):
    """The ids of words, learnt when a word is first looked up."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes | None:
        return self.encoder.learn(word)
