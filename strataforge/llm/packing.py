"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataforge.llm.tokens import encoder
from strataforge.llm.words import slices
from strataforge.session import store

SEQUENCE_TOKENS = 1024
#: Pieces of one length are ranked in so many groups, so that no length is sorted in one task.
RANK_GROUPS = 64

_PIECE = "id long, start long, length int, doc_tokens long, token_ids binary"


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns (count, lengths) for `histogram[length]` pieces.

    Lengths are placed longest first, each into the packs with the most room.
    The work depends on the number of different lengths, not of pieces.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = {}  # by the room that is left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, p in packs.items() if p), default=0)
            if room < length:
                packs.setdefault(capacity - length, []).append((left, [length]))
                break
            count, lengths = packs[room].pop()
            placed = min(count, left)
            if count > placed:
                packs[room].append((count - placed, lengths))
            packs.setdefault(room - length, []).append((placed, [*lengths, length]))
            left -= placed
    return [pattern for same_room in packs.values() for pattern in same_room]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut every document's tokens, followed by `end_id`, into pieces and pack
    them into sequences of at most `capacity` tokens.

    `tokenizer` is the content of a tokenizer file (`tokens.definition`). One
    row per piece: id, start (tokens of the document before it), length,
    doc_tokens, token_ids (little-endian unsigned 32-bit), sequence_id and
    offset (the piece's place in its sequence). A document becomes full pieces
    and one rest; the rests share sequences. A null text is empty and has only
    its end token. Every row is a document of its own, also with a null or
    repeated id; an empty table gives no pieces.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    all_pieces = store(texts.mapInArrow(_cutter(tokenizer, end_id, capacity), _PIECE), "token-pieces")
    pieces = all_pieces.where(F.col("length") < capacity)
    group = F.pmod(F.xxhash64("id", "start"), F.lit(RANK_GROUPS))
    spark = docs.sparkSession

    # At most capacity * RANK_GROUPS counts, whatever the number of documents.
    cells = pieces.groupBy("length", group.alias("rank_group")).count().orderBy("length", "rank_group").collect()
    histogram: dict[int, int] = {}
    before = []
    for length, rank_group, n in cells:
        before.append((length, rank_group, histogram.get(length, 0)))
        histogram[length] = histogram.get(length, 0) + n
    patterns = shortest_pack_first(histogram, capacity)
    slots = _slots(patterns)

    ranked = pieces.withColumn("rank_group", group).withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("id", "start")) - 1)
    ranked = ranked.join(
        _small_table(spark, before, ["length", "rank_group", "before"]), ["length", "rank_group"]
    ).withColumn("rank", F.col("rank") + F.col("before"))
    slots = _small_table(spark, slots, ["slot_length", "from_rank", "to_rank", "sequence", "offset"])
    rests = ranked.join(
        slots, (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    ).withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("from_rank"))
    # A full piece is a sequence of its own and stays where it is. The stored table gives it the same number each time.
    used = sum(count for count, _ in patterns)
    full = all_pieces.where(F.col("length") == capacity).withColumns({"sequence_id": F.monotonically_increasing_id() + used, "offset": F.lit(0).cast("long")})
    columns = ["id", "start", "length", "doc_tokens", "token_ids", "sequence_id", "offset"]
    return rests.select(columns).unionByName(full.select(columns)).withColumn("length", F.col("length").cast("long")).withColumnRenamed("id", id_col)


def _small_table(spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]) -> DataFrame:
    """Rows of whole numbers for a broadcast join. Spark takes an Arrow table
    as it is; for a list of rows it would start more Python processes in every
    executor, which then stay in memory."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(spark.createDataFrame(pa.table([pa.array(x) for x in columns], names)))


def _slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """For ranks of pieces of one length: the sequence of the first of them
    (later ones follow one by one) and their offset there."""
    slots, used, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            slots.append((length, rank, rank + count, sequence, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return slots


def _cutter(tokenizer: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        for part in slices(batches, "text"):
            rows = []
            for doc, ids in zip(part.column("id").to_pylist(), encode(part.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                rows += [(doc, at, min(capacity, n - at), n, ids[4 * at : 4 * (at + capacity)]) for at in range(0, n, capacity)]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["id", "start", "length", "doc_tokens", "token_ids"]
            )

    return cut
