"""Web archives (WARC) written and read by Spark.

Reading finds every place where a record could begin, works out where each of
them would end, and keeps only those that are reached from the start of the
file. A record marker inside a payload is never reached.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge.session import store

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
#: Payloads below this size are always stored themselves.
MIN_REVISIT_BYTES = 100


def write_warc(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row to gzipped archives in the new folder `path`.

    Of equal payloads of at least `MIN_REVISIT_BYTES`, the row with the
    smallest id is stored as `response`, the others as `revisit` records that
    refer to it. A null payload is empty; white space and control characters
    in a url are percent-encoded spaces; rows without an id are never revisits
    or referred to. `date` is the capture time, such as 2026-01-31T00:00:00Z.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).cast("long").alias("number"), F.col(url_col).alias("url"),
        F.coalesce(payload_col, F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    # Stored, so that Spark knows its size: a small one is sent to the payloads, not they to it.
    first = store(
        rows.where(large & F.col("number").isNotNull()).groupBy("digest")
        .agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(large & (F.col("number") != F.col("first")), F.lit(False)))
    block = F.concat(F.lit(_HTTP), F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:record:"), F.coalesce("id", F.lit("")), F.lit(f">\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:record:"),
            F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit(_END), block,
    )
    # The text writer ends every row with the separator, which is just how a record ends.
    rows.select(record.alias("record")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in `path`: id, url, record_type,
    refers_to, digest (as the header names it) and payload (binary; the HTTP
    body, empty for revisits).

    Files may be plain or gzipped. What follows a damaged record in its file
    can't be reached and is left out.
    """
    parts = spark.read.option("lineSep", MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("part"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    head = F.substring_index("value", _END, 1)
    parts = parts.withColumns({
        "size": F.octet_length("value").cast("long"), "head_size": (F.octet_length(head) + len(_END)).cast("long"),
        "content_size": F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,15})", 1).try_cast("long"),
    })
    # Only places and sizes are brought together and stored; the payloads are read again for the records that count.
    reached = store(parts.select("file", "block", "part", "size", "head_size", "content_size").groupBy("file").applyInPandas(
        _reached, "part long, record long, parts long"), "warc-records")
    found = parts.select("part", "value").join(reached, "part")
    torn = found.where("parts > 1").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("all"))
    records = found.where("parts = 1").select("value").unionByName(
        torn.select(F.array_join(F.transform("all", lambda x: x["value"]), MAGIC).alias("value")))

    head = F.substring_index("value", _END, 1)
    header = lambda name, start="", stop="": F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*{start}([^\r\n{stop}]*)", 1), F.lit(""))
    data = F.col("value").cast("binary")
    records = records.withColumn("head", head).withColumn(
        "content", F.substring(data, F.octet_length("head") + len(_END) + 1, header("Content-Length").cast("int")))
    http = F.octet_length(F.substring_index(F.col("content").cast("string"), _END, 1)) + len(_END)
    return records.select(
        header("WARC-Record-ID", "<(?:urn:record:)?", ">").alias("id"), header("WARC-Target-URI").alias("url"), header("WARC-Type").alias("record_type"),
        header("WARC-Refers-To", "<(?:urn:record:)?", ">").alias("refers_to"), header("WARC-Payload-Digest", "(?:sha256:)?").alias("digest"),
        F.when(header("Content-Type").startswith("application/http"), F.substring(F.col("content"), http + 1, F.lit(2**31 - 1)))
        .otherwise(F.col("content")).alias("payload"),
    )


def _reached(parts: pd.DataFrame) -> pd.DataFrame:
    """The records of one file, from the sizes of the parts between markers.

    Every part is a candidate record whose successor follows from its header.
    Pointer jumping from the start of the file doubles the length of the jumps
    in each round.
    """
    parts = parts.sort_values(["block", "part"])
    size = parts["size"].to_numpy() + len(MAGIC)
    at = np.cumsum(size) - size - len(MAGIC)  # where the marker before each part begins
    end = at + len(MAGIC) + (parts["head_size"] + parts["content_size"]).fillna(-1).to_numpy() + len(_END)
    n = len(parts)
    after = np.searchsorted(at, end)
    jump = np.append(np.where((after < n) & (at[np.minimum(after, n - 1)] == end), after, n), n)
    reached = np.zeros(n + 1, bool)
    reached[np.flatnonzero(at == 0)] = True
    while (jump[reached] < n).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    starts = np.flatnonzero(reached[:n])
    # A record is whole if it ends at another one or at the end of the file.
    last = at[-1] + size[-1] if n else 0
    starts = starts[(end[starts] == last) | np.isin(end[starts], at[starts])]
    stops = np.searchsorted(at, end[starts])
    owner = np.repeat(starts, stops - starts)
    member = np.arange(len(owner)) - np.repeat(np.cumsum(stops - starts) - (stops - starts), stops - starts) + owner
    part = parts["part"].to_numpy()
    return pd.DataFrame({"part": part[member], "record": part[owner], "parts": np.repeat(stops - starts, stops - starts)})
