"""Judging URLs by a list of rules and, where it says nothing, by rules mined from what it says.

The listed rules label the URLs they fit as allowed or blocked. Spark's FP-growth mines
which combinations of URL tokens go with which label. Of these association rules the
ones with enough support and confidence stay, unless a shorter one says the same. They
are looked up by an inverted index: a rule is filed under its rarest token and compared
in full only with the URLs that hold that token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm.tables import read_table
from breachlake.session import materialize

#: Verdict and rule, as host and path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: The label items of a transaction; a token never starts with "=".
LABEL = {"allow": "=allow", "block": "=block"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL, and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):  # later ones are longer and win
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of a URL: host labels with a dot before them, path words with a slash; digits become ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("/"), x))
    tokens = F.transform(F.concat(labels, words), lambda x: F.regexp_replace(x, r"\p{N}+", "0"))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda x: F.length(x) > 1)))


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Association rules from ``labelled(tokens, verdict)``: ``(rule_tokens, verdict, confidence, support, rarest)``.

    ``rarest`` is the rule's token that the fewest labelled URLs have. Without labelled
    URLs there are no rules.
    """
    spark = labelled.sparkSession
    if labelled.isEmpty():
        return spark.createDataFrame([], "rule_tokens array<string>, verdict string, confidence double, support double, rarest string")
    label = F.create_map(*(F.lit(x) for pair in LABEL.items() for x in pair))
    baskets = labelled.select(F.concat("tokens", F.array(label[F.col("verdict")])).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    verdict = F.substring(F.col("consequent")[0], 2, 99)
    rules = model.associationRules.where(F.col("consequent")[0].isin(*LABEL.values()))
    rules = materialize(rules.select(F.array_sort("antecedent").alias("rule_tokens"), verdict.alias("verdict"), "confidence", "support"), "url-rules")
    # A rule that holds a shorter one of the same verdict and at least its confidence adds nothing.
    shorter = rules.select(F.explode("rule_tokens").alias("t"), F.col("rule_tokens").alias("less"), "verdict", F.col("confidence").alias("as_sure"))
    covered = rules.withColumn("t", F.explode("rule_tokens")).join(shorter, ["t", "verdict"]).where(
        (F.size("less") < F.size("rule_tokens")) & (F.col("as_sure") >= F.col("confidence")) & (F.size(F.array_except("less", "rule_tokens")) == 0)
    )
    kept = rules.join(covered.select("rule_tokens", "verdict"), ["rule_tokens", "verdict"], "left_anti")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), F.col("freq"))
    filed = kept.withColumn("token", F.explode("rule_tokens")).join(frequency, "token")
    return filed.groupBy("rule_tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``reason`` to every row of ``pages(url)``.

    Without a listed rule, the surest mined rule that fits decides (then the one with more
    support) and ``reason`` has its tokens; a URL that no rule fits is allowed. A null or
    malformed URL has an empty host and path and is judged alike.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "reason")
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "_listed": verdict, "_tokens": url_tokens(F.col("host"), F.col("path"))})
    # URLs with the same tokens are judged once, however many pages have them.
    kinds = materialize(judged.groupBy("_tokens", "_listed").count(), "url-kinds")
    labelled = kinds.where("_listed is not null").select(F.explode(F.array_repeat("_listed", F.col("count").cast("int"))).alias("verdict"), F.col("_tokens").alias("tokens"))
    mined = mined_rules(labelled, support, confidence)
    open_kinds = kinds.where("_listed is null").select("_tokens", F.explode("_tokens").alias("rarest"))
    fits = open_kinds.join(mined, "rarest").where(F.size(F.array_except("rule_tokens", "_tokens")) == 0)
    surest = fits.groupBy("_tokens").agg(F.max(F.struct("confidence", "support", "verdict", "rule_tokens")).alias("_best"))
    return judged.join(surest, "_tokens", "left").withColumns({
        "verdict": F.coalesce("_listed", "_best.verdict", F.lit("allow")),
        "reason": F.when(F.col("_listed").isNull(), F.array_join("_best.rule_tokens", " ")),
    }).drop("_tokens", "_listed", "_best")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every one of ``pages`` by its URL."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "reason")
