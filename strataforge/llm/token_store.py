"""A compact store of tokenised documents.

Every file holds one shard: a header, an index of its documents and, for each
document, a zstandard frame of its token ids. All frames share one dictionary
trained on id arrays, so that short documents compress well and can be read
alone.

File format, little-endian: `TOKS`, shard number u64, documents u32, tokens
u64, SHA-256 of the dictionary (32 bytes); per document its id i64, whether it
has an id u8, its number of tokens u64 and the end of its frame in the data
that follows u64, each as one array; then the frames.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataforge.llm.tokens import encoder
from strataforge.llm.words import slices

SHARD_BYTES = 4 << 20
#: The dictionary is trained on so many documents, or on the first of them that hold SAMPLE_BYTES.
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10

_HEADER = struct.Struct("<4sQIQ32s")
_INDEX = (("id", "<i8"), ("named", "u1"), ("n_tokens", "<u8"), ("end", "<u8"))


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents and write them to the new folder `path` in
    ascending order of their ids.

    `tokenizer` is the content of a tokenizer file (`tokens.definition`);
    `end_id` follows every document. A null text is empty. Rows without an id
    come first; rows that repeat an id are documents of their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS).distinct()
    trained = (
        texts.join(F.broadcast(sample), "id").mapInArrow(_encoded(tokenizer, end_id), "ids binary")
        .coalesce(1).mapInArrow(_train, "dictionary binary")
    )
    trained.write.parquet(f"{path}/dictionary")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        texts.repartitionByRange(partitions, "id").sortWithinPartitions("id")
        .mapInArrow(_shards(tokenizer, end_id, _dictionary(docs.sparkSession, path)), "shard binary")
    )
    # Spark's text writer stores the bytes as they are, one row a file, with a line end after them.
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: id, start (tokens of all documents before
    it), n_tokens (its end token included) and token_ids (little-endian
    unsigned 32-bit)."""
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    headers = files.select(F.substring("content", 1, _HEADER.size).alias("header")).mapInArrow(_totals, "shard long, tokens long")
    before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    # One short row per file, hundreds of thousands of times smaller than the documents.
    starts = F.broadcast(headers.select("shard", before.alias("before")))
    docs = files.select("content").mapInArrow(
        _documents(_dictionary(spark, path)), "shard long, id long, start long, n_tokens long, token_ids binary")
    return docs.join(starts, "shard").select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "token_ids")


def read_document(shard: bytes, position: int, dictionary: bytes) -> np.ndarray:
    """The token ids of one document of a shard; only its frame is opened."""
    _, index, frames = _parse(shard, dictionary)
    return np.frombuffer(_decompressor(dictionary).decompress(_frame(index, frames, position)), "<u4")


def _dictionary(spark: SparkSession, path: str) -> bytes:
    row = spark.read.schema("dictionary binary").parquet(f"{path}/dictionary").first()
    return bytes(row.dictionary) if row else b""


def _encoded(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for part in slices(batches, "text"):
            ids = encoder(tokenizer).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([x + end for x in ids], pa.binary())], ["ids"])

    return encode


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    samples, size = [], 0
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            if size < SAMPLE_BYTES:
                samples.append(ids)
                size += len(ids)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to find common parts: the samples themselves serve
        dictionary = b"".join(samples)[:DICTIONARY_BYTES]
    yield pa.RecordBatch.from_arrays([pa.array([dictionary], pa.binary())], ["dictionary"])


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=_shared(dictionary))


def _shards(tokenizer: str, end_id: int, dictionary: bytes):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        compress = zstandard.ZstdCompressor(dict_data=_shared(dictionary)).compress
        number, size, docs = TaskContext.get().partitionId() << 32, 0, []
        for part in slices(batches, "text"):
            for doc, ids in zip(part.column("id").to_pylist(), encode(part.column("text").to_pylist())):
                ids += end
                docs.append((doc, len(ids) // 4, compress(ids)))
                size += len(docs[-1][2])
                if size >= SHARD_BYTES:
                    yield _shard(number, docs, dictionary)
                    number, size, docs = number + 1, 0, []
        if docs:
            yield _shard(number, docs, dictionary)

    return shards


def _shard(number: int, docs: list[tuple[int | None, int, bytes]], dictionary: bytes) -> pa.RecordBatch:
    ids, n_tokens, frames = zip(*docs)
    values = {"id": [x or 0 for x in ids], "named": [x is not None for x in ids], "n_tokens": n_tokens, "end": np.cumsum([len(x) for x in frames])}
    header = _HEADER.pack(b"TOKS", number, len(docs), sum(n_tokens), hashlib.sha256(dictionary).digest())
    shard = b"".join([header, *(np.array(values[name], kind).tobytes() for name, kind in _INDEX), *frames])
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.binary())], ["shard"])


def _parse(shard: bytes, dictionary: bytes) -> tuple[int, dict[str, np.ndarray], memoryview]:
    magic, number, n_docs, _, digest = _HEADER.unpack_from(shard)
    if magic != b"TOKS" or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token shard of this dictionary")
    index, at = {}, _HEADER.size
    for name, kind in _INDEX:
        index[name] = np.frombuffer(shard, kind, n_docs, at)
        at += index[name].nbytes
    return number, index, memoryview(shard)[at:]


def _frame(index: dict[str, np.ndarray], frames: memoryview, position: int) -> memoryview:
    return frames[int(index["end"][position - 1]) if position else 0 : int(index["end"][position])]


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [_HEADER.unpack(x) for x in batch.column("header").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in headers], pa.int64()) for i in (1, 3)], ["shard", "tokens"])


def _documents(dictionary: bytes):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = _decompressor(dictionary).decompress
        for batch in batches:
            for shard in batch.column("content"):
                number, index, frames = _parse(shard.as_buffer().to_pybytes(), dictionary)
                n_tokens = index["n_tokens"].astype(np.int64)
                n_docs, starts = len(n_tokens), np.cumsum(n_tokens) - n_tokens
                for a in range(0, n_docs, 500):
                    rows = slice(a, min(n_docs, a + 500))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(rows.stop - a, number, np.int64)), pa.array(index["id"][rows], mask=index["named"][rows] == 0),
                         pa.array(starts[rows]), pa.array(n_tokens[rows]),
                         pa.array([decompress(_frame(index, frames, i)) for i in range(a, rows.stop)], pa.binary())],
                        ["shard", "id", "start", "n_tokens", "token_ids"],
                    )

    return documents
