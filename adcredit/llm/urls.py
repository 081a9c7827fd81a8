"""URL filter: editors' rules first, gradient-boosted trees on lexical features for the rest.

The URLs that a rule already judges are the labelled ones. The trees learn from
a bounded sample of them and judge every URL that no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.common import ascii_lower, stored

FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_blocked")


@dataclass(frozen=True)
class UrlRule:
    """Judges the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end, A-Z lower-cased; empty without ://."""
    return ascii_lower(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """From the end of the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def rule_for(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits the columns host and path, as a struct of rule and verdict; null if none does."""
    choice = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.col("host").eqNullSafe(rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits & F.startswith("path", F.lit(rule.path)), found).otherwise(choice)
    return choice


def entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of a short text."""
    characters = F.split(text, "")
    share = lambda c: F.size(F.filter(characters, lambda x: x == c)) / F.size(characters)
    return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features() -> dict[str, Column]:
    """Features of the columns url, host and path, all but the suffix statistic."""
    url = F.coalesce("url", F.lit(""))
    count = lambda characters: F.length(url) - F.length(F.translate(url, characters, ""))
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digits": count("0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(F.concat("host", "path")),
        "parameters": F.when(F.contains(url, F.lit("?")), count("&") + 1).otherwise(0).cast("double"),
        "hyphens": count("-").cast("double"),
    }


def suffix() -> Column:
    """The last two labels of the host."""
    return F.substring_index("host", ".", -2)


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    sample: int = 20_000,
    trees: int = 10,
    depth: int = 3,
) -> DataFrame:
    """page_id, host, path, rule, verdict and probability (to be blocked) of every row of ``pages`` (page_id, url).

    The trees are fitted on at most ``sample`` labelled URLs, those with the
    lowest hash; the share of blocked URLs of each host suffix is counted over
    all labelled ones. With labels of one kind only, or none, all other URLs
    are allowed. Null URLs and URLs without :// have an empty host and path.
    """
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("found", rule_for(rules)).withColumn("blocked", (F.col("found.verdict") == "block").cast("double"))
    labelled = parsed.where("found is not null")
    suffixes = labelled.groupBy(suffix().alias("suffix")).agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    suffixes = stored(suffixes, "suffixes")
    featured = (
        parsed.withColumns(lexical_features())
        .withColumn("suffix", suffix())
        .join(suffixes, "suffix", "left")
        .withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(0.5)))
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    chosen = featured.where("found is not null").orderBy(F.xxhash64("url"), "page_id").limit(sample)
    training = stored(assembler.transform(chosen).select("features", "blocked").coalesce(1), "labelled-urls")
    if training.select("blocked").distinct().count() < 2:
        probability = parsed.withColumn("probability", F.lit(0.0))
    else:
        model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7).fit(training)
        probability = model.transform(assembler.transform(featured)).withColumn("probability", vector_to_array("probability")[1])
    learned = F.when(F.col("probability") > 0.5, "block").otherwise("allow")
    return probability.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "probability"
    )
