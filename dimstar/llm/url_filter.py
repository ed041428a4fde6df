"""Filter URLs by listed rules and by association rules mined from labelled URLs.

FP-growth finds token combinations that come with a verdict among the labelled
URLs. Rules of enough support and confidence are looked up by their tokens: a
rule applies to a URL that holds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")
#: Tokens with which a verdict enters the mined transactions; no URL token holds a blank.
LABEL = "verdict "


def host_of(url: Column) -> Column:
    """Host in lower case (A-Z only); empty for null or without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found, upper, upper.lower())


def path_of(url: Column) -> Column:
    """Path with its first slash, up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(start))
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``.label``) and path words (``/word``) of a URL."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    words = F.transform(F.split(path, r"[/._\-\s]+"), lambda x: F.concat(F.lit("/"), x))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda x: F.length(x) > 1)


def mine_rules(labelled: DataFrame, *, min_support: float = 0.01,
               min_confidence: float = 0.8) -> DataFrame:
    """Rules (rule, verdict, tokens, confidence, support) from ``tokens`` and ``verdict`` of URLs.

    Only tokens in at least ``min_support`` of the URLs enter a rule. A rule is
    dropped if one with fewer of its tokens gives the same verdict as surely.
    """
    baskets = labelled.select(F.array_union("tokens", F.array(F.concat(F.lit(LABEL), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = found.associationRules.select(
        F.array_sort("antecedent").alias("tokens"), F.get("consequent", F.lit(0)).alias("_then"),
        "confidence", "support")
    rules = rules.where(F.startswith("_then", F.lit(LABEL))
                        & ~F.exists("tokens", lambda x: F.startswith(x, F.lit(LABEL))))
    rules = rules.select(F.concat_ws(" ", "tokens").alias("rule"), "tokens", "confidence", "support",
                         F.substring("_then", len(LABEL) + 1, 99).alias("verdict"))
    wide, short = rules.alias("wide"), rules.alias("short")
    # a shorter rule shares a token with each rule that it makes superfluous
    shared = (wide.select("*", F.explode("tokens").alias("_token"))
              .join(short.select(F.col("tokens").alias("_fewer"), F.col("verdict").alias("_same"),
                                 F.col("confidence").alias("_as_sure"),
                                 F.explode("tokens").alias("_token")), "_token"))
    superfluous = shared.where(
        (F.col("verdict") == F.col("_same")) & (F.size("_fewer") < F.size("tokens"))
        & (F.size(F.array_except("_fewer", "tokens")) == 0) & (F.col("_as_sure") >= F.col("confidence")))
    return rules.join(superfluous.select("rule", "verdict").distinct(), ["rule", "verdict"], "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct token sets of ``urls`` with the surest rule that each holds (columns mined_*).

    Rules are indexed by their tokens; a rule is held if all its tokens are.
    Ties go to the rule of more support, then to the first by name.
    """
    index = rules.select("rule", "verdict", "confidence", "support", F.size("tokens").alias("_needed"),
                         F.explode("tokens").alias("_token"))
    held = (urls.select("tokens").distinct().withColumn("_token", F.explode("tokens"))
            .join(index, "_token")
            .groupBy("tokens", "rule", "verdict", "confidence", "support", "_needed").count()
            .where(F.col("count") == F.col("_needed")))
    order = F.struct(-F.col("confidence"), -F.col("support"), "rule", "verdict")
    best = held.groupBy("tokens").agg(F.min(order).alias("_best"))
    return best.select("tokens", F.col("_best.rule").alias("mined_rule"),
                       F.col("_best.verdict").alias("mined_verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], *, url: str = "url",
                default: str = "allow", min_support: float = 0.01,
                min_confidence: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each URL.

    The longest listed rule that fits decides. URLs that fit one are the labels
    from which rules for the others are mined; a URL with neither gets
    ``default``. Null and malformed URLs have an empty host and path. Every row
    keeps its place, repeated or not; new columns replace columns of the same name.
    """
    parsed = (pages.drop("mined_rule", "mined_verdict")
              .withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
              .withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))
              .withColumn("_tokens", url_tokens(F.col("host"), F.col("path"))))
    tokens = F.col("_tokens").alias("tokens")
    labelled = parsed.where(F.col("_listed").isNotNull()).select(tokens, F.col("_listed.verdict").alias("verdict"))
    mined = mine_rules(labelled, min_support=min_support, min_confidence=min_confidence)
    matched = match_rules(parsed.where(F.col("_listed").isNull()).select(tokens), mined)
    return (parsed.join(matched.withColumnRenamed("tokens", "_tokens"), "_tokens", "left")
            .withColumn("rule", F.col("_listed.rule"))
            .withColumn("verdict", F.coalesce("_listed.verdict", "mined_verdict", F.lit(default)))
            .drop("_listed", "_tokens", "mined_verdict"))
