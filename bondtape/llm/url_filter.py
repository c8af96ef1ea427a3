"""URL verdicts: listed rules first, then logistic regression on hashed character n-grams.

Everything that runs over the pages is a DataFrame expression on one row. The model is fitted by
Spark's own logistic regression on a small labelled table and enters the plan as a constant array.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``target`` is a host, then a path that begins with a slash; it holds for all subdomains."""

    target: str
    verdict: str


class UrlModel(NamedTuple):
    """Weights by hash bucket of a character n-gram, and the intercept."""

    weights: list[float]
    intercept: float


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

# A small hand-labelled table; the addresses are made up. 1: unwanted.
LABELLED = (
    ("https://www.city-library.example/en/opening-hours", 0), ("https://news.morning-herald.example/world/2019/04", 0),
    ("https://blog.gardenwriter.example/posts/12", 0), ("http://physics.university.example/lectures/3.html", 0),
    ("https://docs.software.example/manual/install", 0), ("https://museum.example/es/exhibitions", 0),
    ("http://www.weather-report.example/de/berlin", 0), ("https://recipes.kitchen.example/soups/71", 0),
    ("https://en.encyclopedia.example/article/river", 0), ("https://forum.bicycles.example/thread/884", 0),
    ("http://www.townhall.example/fr/services", 0), ("https://journal.medicine.example/abstract/5521", 0),
    ("https://m.travelnotes.example/en/lisbon", 0), ("https://history.archive.example/letters/1890", 0),
    ("https://school.example/en/825?page=2", 0), ("http://the-other-thing.example/en/12", 0),
    ("https://www.train-times.example/en/station", 0), ("https://birdwatching.example/sightings", 0),
    ("http://www.cheap-pills.example/en/order", 1), ("https://pills-online.example/buy-now", 1),
    ("https://m.casino-win.example/en/slots", 1), ("http://best-casino.example/jackpot", 1),
    ("https://free-bets.example/bonus", 1), ("https://sports-bets-win.example/free", 1),
    ("https://adult-x.example/videos", 1), ("http://www.xxx-adult.example/free", 1),
    ("https://spam-farm.example/links/1", 1), ("http://link-farm.example/spam/seo", 1),
    ("https://ads-track.example/click", 1), ("http://track.clicks-ads.example/banner", 1),
    ("https://win-free-prize.example/claim", 1), ("https://cheap-replica.example/deal", 1),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _n_grams(host: Column, path: Column, dims: int, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """Hash buckets of the character n-grams of host and path, with marks for start, border and end."""
    letters = F.split(F.concat(F.lit("^"), host, F.lit("~"), path, F.lit("$")), "", -1)

    def grams(c: Column) -> Column:
        def at(size: int) -> Column:
            gram = lambda x, i: F.pmod(F.xxhash64(F.lit(size), x, *(F.get(c, i + k) for k in range(1, size))), F.lit(dims)).cast("int")
            return F.slice(F.transform(c, gram), 1, F.greatest(F.size(c) - size + 1, F.lit(0)))

        return F.concat(*map(at, sizes))

    return F.get(F.transform(F.array(letters), grams), 0)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The hand-labelled table: url, label."""
    rows = F.array(*(F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in LABELLED))
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def fit(labelled: DataFrame, dims: int = 2048, regularisation: float = 1e-5) -> UrlModel:
    """Fits the n-gram weights to a small table of url and label (1: unwanted); null labels are left out.

    With rows of one label only, or none, all weights are 0.
    """
    rows = labelled.where("label IS NOT NULL").select(F.col("label").cast("double").alias("label"), _n_grams(*url_parts(F.col("url")), dims).alias("grams"))
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return UrlModel([0.0] * dims, 0.0)
    buckets = F.sequence(F.lit(0), F.lit(dims - 1))
    share = F.transform(buckets, lambda b: F.size(F.filter("grams", lambda g: g == b)) / F.size("grams"))
    model = LogisticRegression(regParam=regularisation, maxIter=30, standardization=False).fit(rows.select("label", array_to_vector(share).alias("features")))
    return UrlModel([float(w) for w in model.coefficients], float(model.intercept))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: UrlModel) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict (allow or block), block_score.

    The longest fitting rule decides; ``rule`` is its target. Where none fits, ``rule`` is null and the
    model decides: block from a score of 0.5. A URL without host and path is scored like any other.
    ``rules`` are a hand-kept list, since each is tested on every page. Other columns are ignored.
    """
    rows = pages.select("page_id", *(c.alias(n) for c, n in zip(url_parts(F.col("url")), ("host", "path"))))
    rule = verdict = F.lit(None).cast("string")
    for target, decision in sorted(rules, key=lambda r: len(r.target)):
        host, slash, path = target.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(target)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    weights = F.lit(model.weights)
    grams = _n_grams(F.col("host"), F.col("path"), len(model.weights))
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, g: sum_ + F.get(weights, g))
    score = 1 / (1 + F.exp(-(total / F.size(grams) + model.intercept)))
    rows = rows.select("*", rule.alias("rule"), verdict.alias("listed"), score.alias("block_score"))
    decided = F.coalesce("listed", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", decided.alias("verdict"), "block_score")
