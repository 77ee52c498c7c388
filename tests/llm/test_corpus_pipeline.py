"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import corpus_pipeline

LEAK = " ".join(f"leak{i}" for i in range(60))
CLEAN = [" ".join(f"clean{k}x{i}" for i in range(60)) for k in range(3)]
SCHEMA = "doc_id long, text string, lang string"


def _left(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(5, LEAK, "a"), (5, LEAK, "a"), (None, LEAK, "b"), (3, LEAK + " more", "b"), (5, CLEAN[0], "a"), (None, CLEAN[1], "a"), (None, None, "a")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert left.columns == ["doc_id", "text", "lang"]
    assert _left(left) == sorted([(3, LEAK + " more"), (5, CLEAN[0]), (None, CLEAN[1]), (None, None)], key=str)


def test_only_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([("q", LEAK)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, LEAK, "a"), (1, CLEAN[0], "a"), (None, LEAK, "a"), (None, CLEAN[1], "a"), (2, CLEAN[2], "a"), (3, None, "a")]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert left.columns == ["doc_id", "text", "lang"]
    assert _left(left) == sorted([(1, CLEAN[0]), (None, CLEAN[1]), (2, CLEAN[2]), (3, None)], key=str)
