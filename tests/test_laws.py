"""Jobs without a single fixed answer, checked by their laws."""

import pytest
from pyspark.sql import functions as F
from strataforge.plans import quality, universe
from strataforge.plans.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return Tables(spark, sf_dir)


def test_universe_size_by_month_matches_snapshots(t):
    sizes = universe.universe_size_by_month(t.registries(), t["profile"], t["ses"], t["tier_lookup"]).collect()
    months = {r["partition_month"] for r in t["profile"].select("partition_month").distinct().collect()}
    assert {(r["partition_month"], r["brand"]) for r in sizes} == {(m, b) for m in months for b in ("brand_a", "brand_b")}
    for m in sorted(months):
        snap = universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"], month=m)
        want = {r["brand"]: r["count"] for r in snap.groupBy("brand").count().collect()}
        got = {r["brand"]: r["n_universe"] for r in sizes if r["partition_month"] == m}
        assert got == {b: want.get(b, 0) for b in ("brand_a", "brand_b")}


def test_shared_ids_law(t):
    u = universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"])
    shared = universe.shared_national_ids(u).agg(F.sum("n_msisdn").alias("s"), F.count("*").alias("c")).first()
    rows, ids = u.count(), u.select("nik").distinct().count()
    assert (shared["s"] or 0) - shared["c"] == rows - ids


def _rank_ok(values, q, p, tol):
    n = len(values)
    pos = (n - 1) * p
    ranks = [i for i, v in enumerate(values) if v == q]
    return q in values and any(abs(r - pos) <= tol * n + 1 for r in ranks)


def test_approx_fences_within_rank_tolerance(t):
    rows = {r["field"]: r for r in quality.outliers(t["profile"], t["usage_events"], accuracy=10_000).collect()}
    fields = quality.outlier_fields(t["profile"], t["usage_events"])
    for name, df, col in fields:
        values = sorted(float(r[0]) for r in df.select(col).where(F.col(col).isNotNull()).collect())
        r = rows[name]
        assert r["n_values"] == len(values)
        assert _rank_ok(values, r["q1"], 0.25, 0.01) and _rank_ok(values, r["q3"], 0.75, 0.01)
        outside = sum(1 for v in values if v < r["lower"] or v > r["upper"])
        assert r["n_outliers"] == outside


def test_library_never_overwrites_paths():
    import pathlib

    import strataforge

    root = pathlib.Path(strataforge.__file__).parent
    for path in root.rglob("*.py"):
        text = path.read_text()
        assert 'mode("overwrite")' not in text and ".overwrite()" not in text, path
