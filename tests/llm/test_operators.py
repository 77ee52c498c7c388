"""The corpus operators against brute force, exact round trips and held-out
labels, on small rows made up here. The rows include nulls, empty texts,
copies, repeated ids and columns whose names clash with internal ones."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strataforge.llm import decontamination, fingerprints, importance, main_text, near_duplicates, packing, token_store, tokens, toxicity, url_filter, warc, words
from strataforge.session import checkpoint_root

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdeéß"), 4)) for _ in range(400)]
SCHEMA = "doc_id long, text string, id string, component_id long, key string"


def _text(n):
    return " ".join(RNG.choice(WORDS, n))


def _edited(text, changes):
    words = text.split()
    for at in RNG.choice(len(words), changes, replace=False):
        words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = [_text(int(n)) for n in RNG.integers(3, 200, 40)]
    out = [*base, *base[:5], *(_edited(t, k) for t in base[5:20] if len(t.split()) > 30 for k in (1, 2, 3, 6))]
    return [*out, None, "", " \n\t", "one", "ONE", "one two three four", "a  b \n c", _text(5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(sets):
    """The smallest index that each set reaches over links."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = [_shingles(t) for t in texts]
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    assert got == [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, _groups(sets)))]
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block_weight", [near_duplicates.BLOCK_WEIGHT, 5000])
def test_near_duplicates_of_many_texts_with_one_passage(spark, monkeypatch, block_weight):
    # Most pairs are just below the threshold, some reach it.
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    passage = _text(200)
    texts = [f"{passage} {_text(int(n))}" for n in RNG.integers(22, 60, 120)]
    texts += [_edited(t, 3) for t in texts[:10]]
    sets = [_shingles(t) for t in texts]
    want = _groups(sets)
    assert 20 < len(set(want)) < 115
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == list(enumerate(want))


def test_signing_long_batches_takes_little_memory(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    # Made-up words; 16 MB of text in one batch.
    text = " ".join(f"w{i}" for i in range(18_000))
    batch = pa.RecordBatch.from_arrays([pa.array(range(130)), pa.array([text] * 130)], ["id", "text"])
    tracemalloc.start()
    for _ in near_duplicates._sign(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 57e6


def test_pairs_at_the_threshold_are_confirmed_without_python(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3]), (3, [1, 2, 5])], "id long, shingles array<long>")
    linked = near_duplicates._confirmed(spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long"), sets)
    assert linked.collect() == [(1, 2)]
    assert "InArrow" not in linked._jdf.queryExecution().toString()


def test_links_that_span_all_connected_cells():
    for n in (1, 5, 30):
        linked = RNG.random((n, n + 3)) < 1 / n
        links = near_duplicates._spanning(linked)

        def reach(pairs):
            sets = [{("row", i)} for i in range(n)] + [{("column", j)} for j in range(n + 3)]
            for i, j in pairs:
                a, b = (next(s for s in sets if x in s) for x in (("row", i), ("column", j)))
                if a is not b:
                    a |= b
                    sets.remove(b)
            return sorted(map(sorted, sets))

        assert all(linked[i, j] for i, j in links) and reach(links) == reach(np.argwhere(linked).tolist())
        assert len(links) == 2 * n + 3 - len(reach(links))


def test_shingle_sets_do_not_stay_on_disk(spark, docs, texts):
    tables = Path(checkpoint_root(spark).removeprefix("file:")) / "tables"
    before = set(tables.glob("*"))
    groups = near_duplicates.near_duplicates(docs)
    left = {path.name.rsplit("-", 1)[0] for path in set(tables.glob("*")) - before}
    assert "shingle-signatures" in left and "shingle-sets" not in left
    assert groups.count() == len(texts)


def test_near_duplicates_with_unlucky_signatures(spark):
    # Pairs at a similarity of 0.75 whose signatures happen to differ in 16 or 17 values.
    rows = []
    for i in (1532, 1881, 2281, 2822, 2999):
        words = [f"w{i}x{k}" for k in range(109)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join("changed" if k in (20, 50, 80) else w for k, w in enumerate(words)))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_without_or_with_repeated_ids(spark):
    text = "five words are in here"
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted(near_duplicates.near_duplicates(rows).collect(), key=str)
    assert sorted((r.component_id, r.kept) for r in got if r.doc_id) == [(1, False), (1, True), (1, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


@pytest.mark.parametrize("slack", [0, 1])
def test_phrases_match_brute_force(spark, slack):
    words = [_text(60).split() for _ in range(6)]
    items = [(0, " ".join(words[0][5:30])), (1, " ".join(words[1][:4])), (2, None), (3, "Not there at all, " * 4), (4, "")]
    rows = [(i, " ".join(w).upper() if i % 2 else ", ".join(w)) for i, w in enumerate(words)] + [(9, None), (9, " ".join(words[0][8:19]))]
    index = decontamination.build_index(spark.createDataFrame(rows, "doc_id long, text string"))
    found = decontamination.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"), slack=slack)
    got = {(r.item_id, d, r.item_start + k, r.start + k) for r in found.join(
        index.select("segment", F.posexplode("docs").alias("doc", "d")), ["segment", "doc"]).collect()
        for d in [(r.d.id, r.d.n_words)] for k in range(r.length - (9 if r.item_id != "1" else 3))}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    want = set()
    for doc, text in rows:
        there = _words(text, pattern)
        for item, phrase in items:
            wanted = _words(phrase, pattern)
            size = min(10, len(wanted))
            for a in range(max(1, len(wanted) - 9) if wanted else 0):
                for b in range(len(there) - size + 1):
                    if there[b : b + size] == wanted[a : a + size]:
                        want.add((str(item), (doc, len(there)), a, b))
    assert want and (got == want if slack == 0 else got >= want)


def test_contamination_of_odd_rows(docs, empty, spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    rows = decontamination.contamination(docs, items).where("n_hit > 0").collect()
    assert rows and all(r["items"] == ["1"] for r in rows)
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, items).count() == 0


def test_encoder_equals_tokenizer():
    definition = tokens.definition()
    plain = Tokenizer.from_str(definition)
    odd = ["a  b", "a   b", " a", "a ", "\n \n x", "x\n y", "x \ny", "<|endoftext|> hi <|endoftext|>", "it's we'll 12 3", "", None, " ", "a \n\n b"]
    for text, ids in zip(odd, tokens.encoder(definition).encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_words_with_marks_and_line_breaks_are_looked_up():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.texts = tokenizer, tokenizer.model, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    text = " ".join(f"{a}{b}" for a, b in zip(WORDS, ["", "$$$", ".***", f".\n{WORDS[0]}", f"\n{WORDS[1]}&&&"] * 80))
    encoder = tokens.Encoder(tokens.definition())
    encoder.tokenizer = counted = Counted(encoder.tokenizer)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == counted.tokenizer.encode(text, add_special_tokens=False).ids
    assert counted.texts < 10


def test_letters_are_tokenised_once_whatever_stands_around_them():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.words = tokenizer, self, 0
            self.encode_batch_fast, self.inner = tokenizer.encode_batch_fast, tokenizer.model

        def tokenize(self, word):
            self.words += 1
            return self.inner.tokenize(word)

    words = sorted(set(WORDS))[:20]
    text = " ".join(f"{a}.\n{b}" for a in words for b in words)
    encoder = tokens.Encoder(tokens.definition())
    encoder.tokenizer = counted = Counted(encoder.tokenizer)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == counted.tokenizer.encode(text, add_special_tokens=False).ids
    assert counted.words <= 2 * len(words)


def _encoded(texts, end):
    encoding = Tokenizer.from_str(tokens.definition()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, end] for e in encoding]


def test_packing_keeps_every_token_once(docs, texts, empty):
    pieces = packing.pack_documents(docs, tokens.definition(), end_id=0, capacity=128).collect()
    want = _encoded(texts, 0)
    for i, ids in enumerate(want):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    filled = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 128 and sum(filled.values()) > 0.95 * 128 * len(filled)
    assert packing.pack_documents(empty, tokens.definition(), end_id=0).count() == 0


def test_packing_sends_its_tables_without_python_tasks(spark, docs, monkeypatch):
    def parallelize(*_):
        raise AssertionError("a list of rows would start Python processes that stay in memory")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", parallelize)
    pieces = packing.pack_documents(docs, tokens.definition(), end_id=0)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_token_store_round_trip(spark, docs, texts, empty, workdir):
    token_store.write_token_store(docs, workdir + "/t", tokens.definition(), end_id=2)
    got = sorted(token_store.read_token_store(spark, workdir + "/t").collect())
    want, start = _encoded(texts, 2), 0
    for i, (row, ids) in enumerate(zip(got, want, strict=True)):
        assert (row.id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    token_store.write_token_store(empty, workdir + "/e", tokens.definition(), end_id=2)
    assert token_store.read_token_store(spark, workdir + "/e").count() == 0


def test_warc_round_trip(spark, workdir):
    # Deliberately misleading payloads: they hold record markers and whole records.
    trap = "x" * 60 + "\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nContent-Length: 99\r\n\r\nWARC/1.0\r\n"
    rows = [(2, None, trap), (1, "http://a b", trap), (3, "u", None), (4, "u", "WARC/1.0\r\n"), (5, "u", "small"), (6, "u", "small"), (None, "u", trap)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_warc(pages, workdir + "/w", "2026-01-01T00:00:00Z")
    got = {r.id: (r.record_type, r.refers_to, bytes(r.payload).decode()) for r in warc.read_warc(spark, workdir + "/w").collect()}
    assert got == {
        "1": ("response", None, trap), "2": ("revisit", "1", ""), "3": ("response", None, ""), "4": ("response", None, "WARC/1.0\r\n"),
        "5": ("response", None, "small"), "6": ("response", None, "small"), None: ("response", None, trap),
    }


def test_main_text():
    story = "A long sentence with many words that tells about things. " * 4
    page = (f"<body><header>Site</header><nav><a>x</a></nav><div id=c><h1>Title &amp; more</h1><p>{story}</p><p>Short.<div class=ad>buy</div>"
            f"<p>{story}<br>end</p><div class='comments'>{story}</div></div><aside>{story}</aside><form>f</form><script>var a='<p>';</script>")
    assert main_text.extract_text(page).split("\n") == ["Title & more", story.strip(), "Short.", story + "end"]
    assert main_text.extract_text("") == "" and main_text.extract_text("<p>a &lt; b") == "a < b"
    assert main_text.extract_text("<nav>only a menu</nav>") == ""


def test_main_text_with_an_open_head_or_inside_a_form():
    story = ("A long sentence with many words that tells about things. " * 4).strip()
    body = f"<h1>Title</h1><p>{story}</p><p>{story}</p>"
    login = "<form><label>Name</label><input><p>Sign in here</p><button>Go</button></form>"
    for page in (
        f"<html><head><title>Site</title><meta charset=utf-8><body>{body}</body>", f"<head><title>Site</title><style>p {{}}</style><div>{body}</div>",
        f"<title>Site</title>{body}", f"<body><form action=/><nav>Menu</nav><div>{body}</div><input></form></body>",
        f"<body><form><article>{body}</article></form></body>", f"<form>{login}<main>{body}</main></form>", f"<body><article>{body}{login}</article>{login}",
    ):
        assert main_text.extract_text(page).split("\n") == ["Title", story, story], page


def test_main_text_with_omitted_end_tags():
    story = "A long sentence with many words that tells about things. " * 4
    lines = [f"{i} {story}".strip() for i in range(3)]
    for page in (
        "<div><p class=ad>Buy<p>{}<p>{}<p>{}</div>",
        "<div><p class=ad>Buy<h2>{}</h2><p>{}<p>{}</div>",
        "<ul><li class=ad>Buy<ul><li>now</ul><li>{}<li>{}<li>{}</ul>",
        "<dl><dt class=ad>Buy<dd>{}<dt>{}<dd>{}</dl>",
        "<table><tr class=ad><td>Buy<tr><td>{}<tr><td class=ad>Buy<td>{}<tr><td>{}</table>",
        "<div><p>{}<p>{}<p>{} <button><div>Buy</div>now</button></div>",
        "<div><div>{}<button>Buy</div><p>{}<p>{}</div>",
    ):
        assert main_text.extract_text(f"<article>{page.format(*lines)}</article>").split("\n") == lines, page


def test_main_text_keeps_content_with_marks_in_its_names():
    story = ("A long sentence with many words that tells about things. " * 4).strip()
    body = f"<h1>Title</h1><p>{story}</p><h2 id=search-methods>Methods</h2><p>{story}</p>"
    lines = ["Title", story, "Methods", story]
    for page in (
        f"<div class='content has-sidebar'>{body}</div>", f"<div class=no-comments><article>{body}</article></div>",
        f"<div id=sidebar><main>{body}</main></div><div class=comment-list>{story}</div>", f"<div class=sidebar>{body}</div>",
        f"<article>{body}<span class=share-links>Share</span><div class=sidebar-left>{story}</div></article>",
        f"<article>{body}<div class=comments><article class=comment-body>{story}</article></div></article>",
    ):
        assert main_text.extract_text(page).split("\n") == lines, page
    related = f"<article>{body}<section id=related-work><h2>Related work</h2><p>{story}</p><p>Short.</p></section></article>"
    assert main_text.extract_text(related).split("\n") == [*lines, "Related work", story, "Short."]
    inline = f"<article><p>{story} <a class=share>Share</a> it</p><div class=entry-header><h1>Title</h1></div><p>{story}</p></article>"
    assert main_text.extract_text(inline).split("\n") == [f"{story} it", "Title", story]


def test_main_text_is_whole_without_an_article():
    story = ("A long sentence with many words that tells about things. " * 4).strip()
    long = f"<p>{story}</p>" * 6
    for page, lines in {
        f"<div id=content><h1>Title</h1><p>Intro.</p><div class=body>{long}</div></div>": ["Title", "Intro.", *[story] * 6],
        f"<div><h1>Title</h1><div>By A. Writer</div><div>{long}</div><p>The end.</p></div>": ["Title", "By A. Writer", *[story] * 6, "The end."],
        f"<div><div>{long}</div><div><p>{story}</p></div></div>": [story] * 7,
        f"<body><ul><li>Home</ul><h1>Title</h1><p>Intro.</p>{long}<p>The end.</p><ul><li>Top</ul>": ["Title", "Intro.", *[story] * 6, "The end."],
    }.items():
        assert main_text.extract_text(page).split("\n") == lines, page


def test_url_verdicts(spark):
    model = url_filter.fit_url_filter(url_filter.starting_labels(spark))
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notcom/": ("notcom", "/", None, "allow"), "https://big-casino.org/bonus": ("big-casino.org", "/bonus", None, "block"),
        "http://x.com": ("x.com", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    got = {r.url: r for r in url_filter.judge_urls(rows, rules, model).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")


def test_fingerprints(spark, docs, texts):
    marks = fingerprints.with_fingerprint(docs, "text", "m").select("doc_id", "m")
    a, b = marks.withColumnsRenamed({"doc_id": "a", "m": "x"}), marks.withColumnsRenamed({"doc_id": "b", "m": "y"})
    pairs = a.crossJoin(b).select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), (F.col("x") == F.col("y")).alias("same"))
    sets = [{tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} if (t or "").split() else set() for t in texts]
    errors = []
    for r in pairs.collect():
        union = len(sets[r.a] | sets[r.b])
        errors.append(abs(r.near - (len(sets[r.a] & sets[r.b]) / union if union else 1)))
        assert r.same or texts[r.a] != texts[r.b]
    assert np.mean(errors) < 0.01 and max(errors) < 0.5


def test_toxicity_of_unseen_texts(spark):
    # Invented insults mark the toxic rows.
    rows = [(i, _text(60) + (" grumbleface " + _text(10) + " snotwaffle " if i % 3 == 0 else " ") + _text(20), int(i % 3 == 0)) for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.drop("toxic"), data.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(data, model).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in scored]) > 0.95
    blank = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert blank[0].toxicity == blank[1].toxicity < 0.3
    none = toxicity.fit_toxicity(data.drop("toxic"), data.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(data, none).agg(F.max("toxicity")).first()[0] == 0


def test_toxicity_model_learns_in_little_memory():
    # Invented insults mark the toxic texts.
    texts = [_text(3000) + (" grumbleface" if i % 3 == 0 else "") for i in range(150)]
    labels = np.array([int(i % 3 == 0) for i in range(150)])
    tracemalloc.start()
    model = toxicity.ToxicityModel(texts, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"grumbleface" in model.toxic and b"grumbleface" not in model.ordinary
    assert peak < 2 * sum(map(len, texts))


def test_resampling_prefers_the_target(spark):
    rows = [(i, _text(50) if i % 4 else " ".join(f"{w}###" for w in _text(50).split())) for i in range(800)]
    data = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    model = importance.fit_resampler(data, data.where("doc_id % 4 > 0 AND doc_id < 400").select("doc_id"))
    got = {r.doc_id: r.selected for r in model.judge(data).where("doc_id >= 400").collect()}
    assert np.mean([got[i] for i in got if i % 4]) > 0.97 and np.mean([got[i] for i in got if i % 4 == 0]) < 0.05
    keys = spark.range(1000).select((F.col("id") * 0.5).alias("key"))
    assert [keys.where(F.col("key") >= importance.draw_threshold(keys, k)).count() for k in (0, 1, 300, 999, 1000, 2000)] == [0, 1, 300, 999, 1000, 1000]
    everything = importance.fit_resampler(data.limit(0), data.select("doc_id").limit(0))
    assert everything.judge(data).where("selected").count() >= 800

    fixed = importance.fit_resampler(data, data.where("doc_id % 4 > 0 AND doc_id < 400").select("doc_id"), k=37, target_sample=200)
    assert fixed.judge(data).where("selected").count() == 37


def test_documents_are_drawn_as_often_as_their_weights_say(spark):
    # The one with the largest key of each three, whose weights are 1, 2 and 4.
    rows = spark.range(30_000).withColumn("weight", F.log(F.pow(F.lit(2.0), F.col("id") % 3)))
    drawn = rows.withColumn("key", importance.draw_key(F.col("weight"), F.col("id"), seed=3, sharpness=1.0)).groupBy(F.floor(F.col("id") / 3)).agg(
        F.max_by(F.col("id") % 3, "key").alias("which"))
    share = {r["which"]: r["count"] / 10_000 for r in drawn.groupBy("which").count().collect()}
    assert [round(share[i] * 7 - 2**i, 1) for i in range(3)] == pytest.approx([0, 0, 0], abs=0.15)


def test_word_by_word_ids_are_those_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    encoder = tokens.Encoder(tokens.definition())
    whole = Tokenizer.from_str(tokens.definition())
    parts = ["a", "dog's", "'s", "é", "über", "日本", "1.5", "...", "end.", "end.\n", "\t", "", "<|", "|>.", "'", "(b)", "\u0301", "ⅷ", "²", "🙂", "\u3000", *encoder.added]
    texts = [" ".join("".join(RNG.choice(parts, RNG.integers(1, 4))) for _ in range(5)) for _ in range(2000)]
    for i in range(0, len(texts), 20):
        for text, ids in zip(texts[i : i + 20], encoder.encode(texts[i : i + 20])):
            assert ids == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
