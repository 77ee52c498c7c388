"""The stored identity table after drops in any order."""

import random

from pyspark.sql import functions as F

from strataforge.plans import identities, identity_store
from strataforge.sources.versioned import committed_versions


def _drop(spark, day, rows):
    """A made-up drop of one day: numbers with the last digits of their IDs."""
    data = [(day, f"62814{m:08d}", f"12345615020400{n:02d}" if n else None) for m, n in rows]
    return {"registry_a": spark.createDataFrame(data, "dt_id string, msisdn string, nik string").withColumn("dt_id", F.to_date("dt_id"))}


def _take(spark, path, day, rows):
    covers = spark.createDataFrame([("registry_a", day)], "source string, day string").select("source", F.to_date("day").alias("dt_id"))
    changes = identity_store.take_in_drops(_drop(spark, day, rows), path, covers)
    return {(r["msisdn"][-1], r["old_nik"][-1], r["new_nik"] and r["new_nik"][-1]) for r in changes.collect()}


def _now(spark, path):
    return {(int(r["msisdn"][-2:]), int(r["nik"][-2:])) for r in identity_store.stored_identities(spark, path).collect()}


def test_replaced_days_take_their_identities_back(spark, workdir):
    assert _take(spark, workdir, "2026-03-02", [(1, 5), (2, 6), (3, None)]) == set()
    assert _take(spark, workdir, "2026-03-01", [(1, 3), (4, 7), (4, 9)]) == {("1", "5", "3")}
    assert _now(spark, workdir) == {(1, 3), (2, 6), (4, 7)}
    assert _take(spark, workdir, "2026-03-01", [(4, 9)]) == {("1", "3", "5"), ("4", "7", "9")}
    assert _take(spark, workdir, "2026-03-02", []) == {("1", "5", None), ("2", "6", None)}
    assert _take(spark, workdir, "2026-03-02", []) == set()
    assert _now(spark, workdir) == {(4, 9)}


def test_any_order_gives_the_same_table(spark, workdir):
    rng = random.Random(2)
    standing, drops = {}, []
    for _ in range(7):
        day = f"2026-03-0{rng.randint(1, 3)}"
        drops.append((day, [(rng.randint(1, 9), rng.choice([None, 1, 2, 3, 4])) for _ in range(6)]))
    for day, rows in drops:
        _take(spark, workdir, day, rows)
        standing[day] = rows
    rows = None
    for day, kept in standing.items():
        part = _drop(spark, day, kept)["registry_a"]
        rows = part if rows is None else rows.unionByName(part)
    want = identities.build_identities({"registry_a": rows})
    assert sorted(map(tuple, identity_store.stored_identities(spark, workdir).collect())) == sorted(map(tuple, want.collect()))
    assert len(committed_versions(spark, f"{workdir}/identities")) == len(drops)
