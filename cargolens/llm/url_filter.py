"""Allowing and blocking web addresses: a list of rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted
on a small table of labelled addresses. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): a rule holds for its host, all subdomains, and paths that start so.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Labelled addresses to learn from: words of unwanted sites, and words of ordinary ones.
UNWANTED = (
    "spam-farm link-farm cheap-pills buy-pills free-casino online-casino casino-bonus slots-jackpot poker-win "
    "sports-betting payday-loans quick-loans easy-credit replica-watches fake-rolex adult-videos xxx-tube "
    "hot-singles sex-cams escort-girls viagra-shop cialis-online weight-loss-miracle diet-pills make-money-fast "
    "get-rich-quick free-iphone click-prize winner-prize crack-keygen warez-download torrent-cracks "
    "essay-writers-cheap seo-backlinks buy-followers crypto-giveaway forex-signals malware-download cheap-meds"
).split()
ORDINARY = (
    "news library science history museum university school weather travel recipes garden music theatre "
    "football chess astronomy physics biology health hospital city council parliament railway bakery "
    "books review journal archive research forum photos maps language dictionary culture art film "
    "the-times northern thistle another tendering winter mother reading nation action station thither "
    "whether within together than then there others shine string thing"
).split()


def _characters_only(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(_characters_only(F.regexp_extract(url, pattern, 1)), F.lit(""))
    return host, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text (host and path) and its verdict; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The word lists as a table: host, path and label (1: unwanted), in a few usual forms."""
    words = [(w, 1.0) for w in UNWANTED] + [(w, 0.0) for w in ORDINARY]
    forms = F.explode(
        F.array(
            F.struct(F.concat("word", F.lit(".example.com")).alias("host"), F.lit("/en/12").alias("path")),
            F.struct(F.concat(F.lit("www."), "word", F.lit(".example.net")).alias("host"), F.lit("/de/7.html").alias("path")),
            F.struct(F.concat(F.lit("blog."), "word", F.lit(".example.org")).alias("host"), F.lit("/es/340/").alias("path")),
            F.struct(F.concat(F.lit("m."), "word", F.lit(".example.net")).alias("host"), F.lit("/fr/99").alias("path")),
        )
    )
    return spark.createDataFrame(words, "word string, label double").select(forms.alias("a"), "label").select("a.*", "label")


def _with_characters(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("characters", F.split(F.concat(F.lit("^"), "host", "path", F.lit("$")), ""))


def fit_url_classifier(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Logistic regression on hashed 3- and 4-grams of host and path (columns host, path, label)."""
    stages = []
    for n in (3, 4):
        stages.append(NGram(n=n, inputCol="characters", outputCol=f"grams{n}"))
        stages.append(HashingTF(numFeatures=buckets, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"))
    from pyspark.ml.feature import VectorAssembler

    stages.append(VectorAssembler(inputCols=["hashed3", "hashed4"], outputCol="features"))
    stages.append(LogisticRegression(regParam=0.01, maxIter=50, featuresCol="features", labelCol="label"))
    return Pipeline(stages=stages).fit(_with_characters(labelled))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = tuple(RULES)) -> DataFrame:
    """Adds host, path, rule and verdict to ``pages`` (page_id, url).

    Addresses without a fitting rule, empty ones included, get the classifier's verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(_with_characters(parts))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the address of every crawled page."""
    model = fit_url_classifier(labelled_addresses(spark))
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), model)
