"""Judge URLs by fixed rules first, then by association rules mined from the judged ones.

Spark's FP-growth finds combinations of URL tokens that go along with a label. Rules with enough
support and confidence are kept in an inverted index by token; a URL takes the label of the surest
rule whose tokens it all has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import join_groups, staged, table

# Label and the start of a host and path; the longest that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.95
LABEL = "label="


def host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z in lower case."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(rules: tuple = RULES) -> Column:
    """The longest rule that fits `host` (or a domain above it) and `path`, as (label, rule)."""
    out = F.lit(None).cast("struct<label: string, rule: string>")
    for label, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(f"/{start}")
        out = F.when(fits, F.struct(F.lit(label).alias("label"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def url_tokens() -> Column:
    """The distinct words of a host, marked `host:`, and of a path, marked `path:`; no numbers."""
    words = lambda column, mark: F.transform(F.filter(F.split(column, "[^a-z]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
    return F.array_sort(F.array_distinct(F.concat(words(F.col("host"), "host:"), words(F.lower("path"), "path:"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (antecedent, label, confidence, support) from rows (tokens, label)."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(LABEL), "label"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    outcome = F.col("consequent")[0]
    return (rules.where(outcome.startswith(LABEL))
            .select(F.array_sort("antecedent").alias("antecedent"), F.substring(outcome, len(LABEL) + 1, 100).alias("label"), "confidence", "support"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The label of the surest rule for each distinct set of tokens, by an index from token to rules.

    Surest is: highest confidence, then support, then most tokens. A rule fits when as many of its
    tokens are found as it has.
    """
    numbered = rules.select(F.xxhash64("antecedent", "label").alias("rule_id"), "*")
    index = numbered.select("rule_id", F.explode("antecedent").alias("token"))
    found = (token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
             .groupBy("tokens", "rule_id").agg(F.count("*").alias("found")))
    rank = F.struct("confidence", "support", F.size("antecedent"), "label")
    return (found.join(numbered, "rule_id").where(F.col("found") == F.size("antecedent"))
            .groupBy("tokens").agg(F.max_by("label", rank).alias("mined")))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a `url`.

    Null URLs and those without `://` have an empty host and path. URLs that no rule fits are
    allowed. Columns of these names are replaced.
    """
    rows = pages.select(F.struct(*pages.columns).alias("_row"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    seen = rows.withColumn("_fixed", fixed_rule(rules)).withColumn("tokens", url_tokens())
    sets = staged(seen.groupBy("tokens", F.col("_fixed.label").alias("label")).count(), "url_tokens")
    # a set counts as often as it occurs
    labelled = sets.where("label is not null").select("tokens", "label", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    mined = match_rules(sets.where("label is null").select("tokens"), mine_rules(labelled))
    groups = staged(sets.groupBy("tokens").agg(F.sum("count").alias("_size")).join(mined, "tokens", "left"), "url_verdicts")
    own = [F.col("_row")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return join_groups(seen, groups, "tokens", "_size").select(
        *own, "host", "path", F.col("_fixed.rule").alias("rule"), F.coalesce("_fixed.label", "mined", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
