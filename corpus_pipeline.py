"""Cleans a corpus and packs it into training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge.llm import decontamination, importance, jobs, near_duplicates, toxicity
from strataforge.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the limit."""
    model = toxicity.fit_toxicity(docs, jobs.training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model, score_col="_score").where(F.col("_score") < jobs.TOXIC_FROM).drop("_score")


def draw_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to good ones."""
    model = importance.fit_resampler(docs, jobs.training_labels(spark, sf_dir).where("quality = 1"))
    return model.judge(docs).where("selected").select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of the documents with a number of each row's own, as ids
    can be missing or repeated."""
    return store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id,
    or any if none has an id."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, "_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows without a benchmark passage."""
    rows = _numbered(docs)
    found = decontamination.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="_row")
    return rows.join(found.where("n_hit > 0").select("_row"), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", draw_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is
    stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
