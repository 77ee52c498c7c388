"""Verdicts on urls: explicit rules first, then a classifier of host and path."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
NGRAMS = (3, 4, 5)

#: A small labelled table to start from. Each host is labelled with every path of PATHS and each path kind of its own label.
BLOCKED_HOSTS = """
casino-win casino online-casino royal-casino poker-bonus free-poker slots-jackpot betting-tips sports-bet bet-now
adult adult-cams adult-video xxx-videos porn-tube sex-dating hot-singles cheap-pills viagra-online pharmacy-deals
diet-pills free-crack warez-download torrent-movies win-prize free-gift-card payday-loans fast-cash crypto-profit
replica-watches click-here-now ads ads-server adserver track-clicks ad-tracker tracking banner-ads spam spam-mail
link-farm content-farm seo-links essay-writer malware phishing-login
"""
ALLOWED_HOSTS = """
news daily-post city-library museum gardening recipes university docs software encyclopedia weather travel-notes
school health-service science-journal band cycling newspaper local-council books maps photos bakery theatre data chess
law mail jobs parks film-club history poetry radio orchestra hospital railway garden-club birdwatching astronomy
pottery kitchen football village archive teachers translation geology thornton anderson stratton heathen thander tionel
wharton estherin oneshire eringham loughton hatherton nording blething thistle ingleston aterre leonard interest
"""
PATHS = ("", "/", "/en/1234", "/de/77/", "/fr/5155.html", "/es/980", "/en/42/article")
BLOCKED_PATHS = ("/bonus/slots", "/buy-cheap-pills", "/free-download-crack", "/xxx/live")
ALLOWED_PATHS = ("/about", "/news/2024/election", "/wiki/history", "/recipes/soup")


def starting_labels(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: url, label (1: block)."""
    kinds = ((BLOCKED_HOSTS, BLOCKED_PATHS, 1), (ALLOWED_HOSTS, ALLOWED_PATHS, 0))
    prefixes, domains = ("", "www.", "m.", "blog."), ("example", "example.com", "example.net", "example.org")
    rows = [(f"https://{prefixes[i // 2 % 4]}{name}.{domains[i % 4]}{path}", label)
            for names, own, label in kinds for name in names.split() for i, path in enumerate(PATHS + own)]
    return spark.createDataFrame(rows, "url string, label int").coalesce(1)


def host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with
    A-Z lower-cased; empty for a null or a url without `://`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fit_url_filter(labelled: DataFrame, url_col: str = "url", label_col: str = "label") -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path.

    Rows without a url or label are ignored.
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).dropna()
    grams = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_p", rawPredictionCol="_raw",
                               predictionCol="_label", regParam=0.001, maxIter=30)
    return PipelineModel([grams, model.fit(grams.transform(_with_grams(rows)))])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: PipelineModel, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score (the model's
    probability of block) to every row; columns of these names are replaced.

    A rule such as ("example.com/en/", "block") fits the host, its subdomains
    and all paths that begin with the rule's. The longest fitting rule decides,
    the first listed of equally long ones. Without one, the model does.
    """
    judged = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(reversed(rules), key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    scored = model.transform(_with_grams(judged.withColumns({"rule": rule, "verdict": verdict}), ready=True))
    score = vector_to_array("_p")[1]
    return scored.withColumn("score", score).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    ).drop("_grams", "_features", "_raw", "_p", "_label")


def _with_grams(rows: DataFrame, ready: bool = False) -> DataFrame:
    """Character n-grams; those of the host and of the path are kept apart."""
    parts = (F.col("host"), F.col("path")) if ready else (host(F.col("url")), path(F.col("url")))
    texts = [F.concat(F.lit(f"{mark}^"), text, F.lit("$")) for mark, text in zip("hp", parts)]
    return rows.withColumn("_grams", F.concat(*(_ngrams(text, n) for text in texts for n in NGRAMS)))


def _ngrams(text: Column, n: int) -> Column:
    """All runs of n characters after the mark that begins the text, each with that mark."""
    starts = F.sequence(F.lit(2), F.greatest(F.length(text) - n + 1, F.lit(2)))
    return F.transform(starts, lambda i: F.concat(F.substring(text, 1, 1), F.substring(text, i, F.lit(n))))
