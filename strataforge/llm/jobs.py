"""Jobs over a folder of corpus tables: `documents`, `pages`, `benchmark` and
`labels`, each a Parquet table named after it.

Every job reads its whole table and returns one row per document, page or
piece. The operators behind them have more general interfaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge.llm import decontamination, fingerprints, importance, main_text, near_duplicates, packing, sharding, tokens, token_store, toxicity, url_filter, warc
from strataforge.session import scratch_path, store

#: Hosts (with their subdomains) and paths that are allowed or blocked whatever the classifier says.
URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]
#: A text is toxic from this score on.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(id_: Column) -> Column:
    """A quarter of all documents, whose labels no model learns from."""
    return F.crc32(id_.cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url: page_id, host, path, rule,
    verdict and the classifier's score."""
    model = url_filter.fit_url_filter(url_filter.starting_labels(spark))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each record:
    page_id, payload_bytes and payload_digest of the full payload, record_type
    and refers_to (the page that holds the payload of a revisit)."""
    path = scratch_path(spark, "archives")
    warc.write_warc(_table(spark, folder, "pages"), path, "2026-01-01T00:00:00Z")
    # The payloads are read once, for their sizes and digests.
    records = store(warc.read_warc(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"), "digest",
        F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("own_digest")), "archived-records")
    payloads = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("bytes").alias("full_bytes"), F.col("own_digest").alias("full_digest"))
    revisits = records.where("record_type = 'revisit'").join(payloads, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        records.where("record_type = 'response'").withColumnsRenamed({"bytes": "payload_bytes", "own_digest": "payload_digest"}).select(columns)
        .unionByName(revisits.withColumnsRenamed({"full_bytes": "payload_bytes", "full_digest": "payload_digest"}).select(columns))
    )


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out (its label was not
    learnt from), score and predicted."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model, score_col="score").select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store with end id 2, read it back and
    report each document: doc_id, start, n_tokens and the CRC-32 of its ids."""
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), path, tokens.definition(), end_id=2)
    return token_store.read_token_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, with end id 0: every
    piece's place in its document and in its sequence."""
    return packed_pieces(_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, tokens.definition(), end_id=0).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version, in which the start of
    the next document replaces the last quarter, and compare them."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, in_order = fingerprints.with_next(docs, "doc_id", "text", groups)
    length = F.length("text")
    cut = F.floor(length / 4).cast("int")
    rows = rows.withColumns({
        "n_chars": length.cast("long"),
        "edited": F.concat(F.substring(F.col("text"), F.lit(1), length - cut), F.substring(F.lead("text").over(in_order), F.lit(1), cut)),
    })
    rows = fingerprints.with_fingerprint(rows, "text", "marks").drop("text")
    rows = rows.withColumn("next_marks", F.lead("marks").over(in_order)).where("_guest = 0")
    rows = fingerprints.with_fingerprint(rows, "edited", "edited_marks")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("marks")).alias("fingerprint"), fingerprints.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        fingerprints.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: n_words, n_hit, n_items,
    items_sha256 (of the sorted item ids, comma-joined) and contaminated."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document towards those labelled as good, and
    whether it is drawn: doc_id, log_weight, selected."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = importance.fit_resampler(docs, training_labels(spark, folder).where("quality = 1"))
    return model.judge(docs).drop("text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards that mirror the mixture of sources:
    doc_id, size in bytes (16 more than the text), text_crc32, shard and slot.
    The law `rows` holds: numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal_into_shards(docs, 40, ["source"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
