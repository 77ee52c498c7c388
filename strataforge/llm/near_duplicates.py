"""Near-duplicate groups of documents by word shingles.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. Candidates come from a multi-index Hamming join on
b-bit MinHash signatures; every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataforge.llm.words import SPACED, constants, mix, runs, slices, word_hashes
from strataforge.operators.components import connected_components
from strataforge.session import store, stored_meanwhile

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: A signature has 30 MinHash values of 15 bits, cut into 6 chunks of 5.
VALUES = 30
CHUNK = 5
#: Errors allowed in a chunk. Signatures that differ in at most 17 values have a chunk with at most 2 errors
#: (6 chunks with 3 errors or more would be 18), so the join finds every such pair.
CHUNK_ERRORS = 2
#: With 64 values of 4 bits more, which no index needs, pairs far below the threshold are told apart without their full
#: sets: those that differ in more values than this, of all.
MORE_VALUES = 64
MAX_DISTANCE_OF_ALL = 42

#: A key with so many members outside its largest group has too many pairs to be listed. Its members are compared in
#: blocks instead, each of about so much weight: the shingles of a member and `MEMBER_WEIGHT` for itself.
LISTED_OUTSIDERS = 16
BLOCK_WEIGHT = 1 << 18
MEMBER_WEIGHT = 256
#: Columns of a block's incidence matrix that are held at once.
_MATRIX_COLUMNS = 4096

#: Chunks side by side in one number of the stored signature, 16 bits apart. There are `CHUNK` numbers for each three
#: chunks, so that the same bits of different numbers belong to the same chunk; numbers with 16 of the other values follow.
_SIDE = 3
_INDEXED = VALUES // _SIDE
_NUMBERS = [f"s{i}" for i in range(_INDEXED + MORE_VALUES // 16)]
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{name} long" for name in _NUMBERS)


def _place(value: int) -> tuple[int, int]:
    """The number and the shift of an indexed value."""
    chunk, at = divmod(value, CHUNK)
    return chunk // _SIDE * CHUNK + at, 16 * (chunk % _SIDE)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles (size of its shingle set),
    component_id (the smallest id reachable over links, its own included) and
    kept (whether it is that smallest one).

    Texts are lower-cased (A-Z) and cut at ASCII white space. With fewer than
    five words the whole sequence is the one shingle. A null or blank text has
    no shingle and is linked with nothing, and so is a row without an id: its
    component is null and it is kept. Repeated ids share one component. Other
    columns are ignored; an empty table gives an empty one.

    Two documents at the threshold itself share enough signature values to be
    compared with a probability above 0.9999, more similar ones almost surely.
    Copies are one class from the start, groups of near copies meet at their
    best connected member first, and only documents that are still in
    different groups are compared with each other: pair by pair where a key
    has few of them, block by block where it has many.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = store(texts.mapInArrow(_sign, _SIGNATURE), "shingle-signatures")
    classes = store(
        signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), *(F.first(name).alias(name) for name in _NUMBERS)),
        "shingle-classes",
    )
    shared = store(_shared_keys(classes), "shared-signature-keys")
    named = classes.select("set_a", "set_b", "id", F.col("id").alias("component_id"))
    # The full sets are by far the largest table. All links are found inside this block.
    with stored_meanwhile(
        texts.join(shared.select("id").distinct(), "id").mapInArrow(_shingles, "id long, shingles array<long>"), "shingle-sets"
    ) as sets:
        named = store(_relabel(named, connected_components(_confirmed(_hub_pairs(shared, classes), sets))), "shingle-groups")
        member = store(_open_members(shared, named, classes), "open-members")
        listed = _between_groups(_confirmed(_open_pairs(member.where(f"outsiders < {LISTED_OUTSIDERS}"), classes), sets), named)
        in_blocks = _block_links(member.where(f"outsiders >= {LISTED_OUTSIDERS}"), sets)
        named = _relabel(named, connected_components(listed.unionByName(in_blocks))).drop("id")

    member = signed.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return member.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = VALUES + MORE_VALUES
    salts, factors = constants(n, 21), constants(n, 22)
    for part in slices(batches, "text"):
        shingles, first = _distinct_shingles(part.column("text"))
        filled = np.flatnonzero(np.diff(first))
        signature = np.zeros((len(_NUMBERS), part.num_rows), np.uint64)
        digests = np.zeros((2, part.num_rows), np.uint64)
        if len(filled):
            at = first[filled]
            for i in range(2):
                digests[i, filled] = np.add.reduceat(mix(shingles ^ constants(2, 23)[i]), at)
            for i in range(n):
                low = mix(np.minimum.reduceat((shingles ^ salts[i]) * factors[i], at))
                if i < VALUES:
                    number, shift = _place(i)
                    signature[number, filled] |= (low & np.uint64(0x7FFF)) << np.uint64(shift)
                else:
                    number, shift = divmod(i - VALUES, 16)
                    signature[_INDEXED + number, filled] |= (low & np.uint64(0xF)) << np.uint64(4 * shift)
        columns = [np.diff(first), *digests.view(np.int64), *signature.view(np.int64)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *(pa.array(x, pa.int64()) for x in columns)], ["id", "n_shingles", "set_a", "set_b", *_NUMBERS])


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted set of shingle hashes, one after the other, and
    where each begins."""
    hashes, first = runs(*word_hashes(texts, SPACED), SHINGLE_WORDS, 20)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < first[1:]]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        shingles, first = _distinct_shingles(part.column("text"))
        sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("id"), sets], ["id", "shingles"])


def _shared_keys(classes: DataFrame) -> DataFrame:
    """Columns key, id, n for every index key that several (n) classes have.

    A key is a chunk of the signature without the values that may be wrong:
    one key for each way to leave `CHUNK_ERRORS` values out.
    """
    keyed = classes.select("id", *_NUMBERS[:_INDEXED]).mapInArrow(_keys, "id long, key long")
    return keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = map(_place, range(VALUES))
        values = [batch.column(_NUMBERS[number]).to_numpy() >> shift & 0x7FFF for number, shift in places]
        number = 0
        for chunk in range(0, VALUES, CHUNK):
            for kept in combinations(range(chunk, chunk + CHUNK), CHUNK - CHUNK_ERRORS):
                key = np.full(batch.num_rows, number, np.int64)
                for i in kept:
                    key = key << 16 | values[i]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(key)], ["id", "key"])
                number += 1


def _wrong_by_chunk(a: str, b: str, half: int) -> Column:
    """How many values of three neighbouring chunks differ, 16 bits apart."""
    wrong = F.lit(0).cast("long")
    for name in _NUMBERS[half * CHUNK : (half + 1) * CHUNK]:
        differ = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        # The sum carries into the 16th bit of a value just if the value isn't 0.
        wrong += F.shiftright((differ + F.lit(0x7FFF7FFF7FFF).cast("long")).bitwiseAND(F.lit(0x800080008000).cast("long")), 15)
    return wrong


def _close(a: str, b: str) -> Column:
    """Whether two signatures are near enough and the sizes of the sets allow
    the similarity."""
    # The remainder by 2**16 - 1 is the sum of the counts. Each term stands here once: longer code would not be compiled.
    indexed = (_wrong_by_chunk(a, b, 0) + _wrong_by_chunk(a, b, 1)) % 0xFFFF
    others = F.lit(0)
    for name in _NUMBERS[_INDEXED:]:
        x = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        x = x.bitwiseOR(F.shiftright(x, 2))
        others += F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (small * 100 >= large * MIN_PERCENT) & (indexed + others <= MAX_DISTANCE_OF_ALL)


def _none_before(a: str, b: str, chunk: Column) -> Column:
    """Whether all chunks before this one have too many errors for a key."""
    marks = []
    for half in range(2):
        # Adding 8 less the first count that is too much sets the 4th bit from that count on.
        few = F.lit(0x000100010001 * (8 - CHUNK_ERRORS - 1)).cast("long")
        marks.append((_wrong_by_chunk(a, b, half) + few).bitwiseAND(F.lit(0x000800080008).cast("long")))
    before = [[sum(8 << 16 * i for i in range(_SIDE) if half * _SIDE + i < c) for c in range(2 * _SIDE)] for half in range(2)]
    wanted = [F.get(F.array(*(F.lit(mask).cast("long") for mask in masks)), chunk) for masks in before]
    return (marks[0].bitwiseAND(wanted[0]) == wanted[0]) & (marks[1].bitwiseAND(wanted[1]) == wanted[1])


def _hub_pairs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Close pairs of each class and the hubs of its keys: the members that
    share most keys with others, such as the original among its edited copies."""
    degree = shared.groupBy("id").agg(F.sum("n").alias("degree"))
    hubs = shared.join(degree, "id").groupBy("key").agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("hub"))
    pairs = (
        shared.select("key", "id").join(hubs, "key").where("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    )
    return (
        pairs.join(classes.alias("x"), F.col("x.id") == pairs["a"]).join(classes.alias("y"), F.col("y.id") == pairs["b"])
        .where(_close("x", "y")).select("a", "b")
    )


def _open_members(shared: DataFrame, named: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of all keys that several groups share: key, id,
    component_id, n_shingles and, of the key, its largest group (main), the
    number of members outside it (outsiders) and the weights of these and of
    all members."""
    member = shared.select("key", "id").join(named.select("id", "component_id"), "id").join(classes.select("id", "n_shingles"), "id")
    weight = F.sum(F.col("n_shingles") + MEMBER_WEIGHT)
    groups = member.groupBy("key", "component_id").agg(F.count("*").alias("size"), weight.alias("weight"))
    largest = F.max(F.struct("size", "component_id", "weight"))
    keys = groups.groupBy("key").agg(largest.alias("main"), F.sum("size").alias("size"), F.sum("weight").alias("weight")).where("size > main.size")
    return member.join(keys.select(
        "key", F.col("main.component_id").alias("main"), (F.col("size") - F.col("main.size")).alias("outsiders"),
        (F.col("weight") - F.col("main.weight")).alias("outside_weight"), "weight"), "key")


def _open_pairs(member: DataFrame, classes: DataFrame) -> DataFrame:
    """Close pairs of classes that share a key but no group yet.

    Of each key, only members outside its largest group are compared with the
    other groups, so a large group of near copies costs nothing more. A pair
    comes from the first chunk whose keys it shares.
    """
    member = member.select("key", "id", "component_id", "main").join(classes.select("id", "n_shingles", *_NUMBERS), "id")
    x, y = member.where("component_id != main").alias("x"), member.alias("y")
    chunk = F.floor(F.shiftright("x.key", 48) / math.comb(CHUNK, CHUNK_ERRORS)).cast("int")
    return (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component_id") != F.col("y.component_id"))
               & ((F.col("y.component_id") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))) & _close("x", "y") & _none_before("x", "y", chunk))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )


def _block_links(member: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups of keys with many outsiders: columns a, b.

    The outsiders of a key and all its members are dealt into blocks, and each
    task compares one block of either kind on full sets. A set travels once
    for each block that it meets, not once for each pair, and only links that
    join something new leave the task.
    """
    def blocks(weight: str) -> Column:
        return F.ceil(F.col(weight) / BLOCK_WEIGHT)

    def block(weight: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks(weight))

    def others(weight: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(weight) - 1))

    columns = ["key", "id", "component_id"]
    outside = member.where("component_id != main").select(*columns, F.lit(True).alias("outside"), block("outside_weight").alias("i"), others("weight").alias("j"))
    every = member.select(*columns, F.lit(False).alias("outside"), block("weight").alias("j"), others("outside_weight").alias("i"))
    met = outside.unionByName(every).join(sets, "id").select("key", "i", "j", "outside", "component_id", "shingles")
    return met.groupBy("key", "i", "j").applyInArrow(_links_of_blocks, "a long, b long")


def _links_of_blocks(rows: pa.Table) -> pa.Table:
    outside = rows.column("outside").to_numpy()
    group = rows.column("component_id").to_numpy()
    sets = [x.values.to_numpy() for x in rows.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    xs, ys = np.flatnonzero(outside), np.flatnonzero(~outside)
    common = _common_counts([sets[i] for i in xs], [sets[i] for i in ys])
    linked = 100 * common >= MIN_PERCENT * (sizes[xs][:, None] + sizes[ys] - common)
    linked &= group[xs][:, None] != group[ys]
    found = np.array(_spanning(linked), np.int64).reshape(-1, 2)
    return pa.table({"a": group[xs][found[:, 0]], "b": group[ys][found[:, 1]]})


def _common_counts(xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of `xs` has in common with each of `ys`."""
    counts = np.zeros((len(xs), len(ys)), np.int64)
    if not xs or not ys:
        return counts
    flat = [np.concatenate(side) for side in (xs, ys)]
    owners = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (xs, ys)]
    both = np.intersect1d(*flat)
    places = [np.searchsorted(both, x) for x in flat]
    kept = [np.flatnonzero(both[np.minimum(place, len(both) - 1)] == x) if len(both) else place[:0] for place, x in zip(places, flat)]
    for start in range(0, len(both), _MATRIX_COLUMNS):
        parts = []
        for side, place, owner, keep in zip((xs, ys), places, owners, kept):
            here = keep[(place[keep] >= start) & (place[keep] < start + _MATRIX_COLUMNS)]
            part = np.zeros((len(side), min(_MATRIX_COLUMNS, len(both) - start)), np.float32)
            part[owner[here], place[here] - start] = 1
            parts.append(part)
        counts += (parts[0] @ parts[1].T).astype(np.int64)
    return counts


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect all that the true cells connect,
    without a circle."""
    links, rows, columns = [], linked.any(axis=1), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(rows):
        open_rows = [start] if rows[start] else []
        rows[start] = False
        while open_rows:
            row = open_rows.pop()
            for column in np.flatnonzero(linked[row] & columns):
                columns[column] = False
                links.append((row, column))
                more = np.flatnonzero(linked[:, column] & rows)
                rows[more] = False
                links += [(x, column) for x in more]
                open_rows += more.tolist()
    return links


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Spark compares the sets itself: batches of pairs with both their sets
    would take much memory on the way to Python.
    """
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    )
    # The sizes of both sets together are those of their union and of what they have in common.
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common * (100 + MIN_PERCENT) >= (F.size("of_a") + F.size("of_b")) * MIN_PERCENT).select("a", "b")


def _between_groups(links: DataFrame, named: DataFrame) -> DataFrame:
    """Links between documents as links between the groups found so far."""
    for side in ("a", "b"):
        links = links.join(named.select(F.col("id").alias(side), "component_id"), side).drop(side).withColumnRenamed("component_id", side)
    return links


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    named = components.select(F.col("node").alias("component_id"), "component")
    return (
        rows.join(named, "component_id", "left")
        .withColumn("component_id", F.coalesce("component", "component_id")).drop("component")
    )
