"""Quality rules: text statistics in Spark, and a decision list learned from labelled documents.

Sequential covering learns one rule after another. A rule is a conjunction of thresholds on the
statistics; it is grown on one part of the labelled rows and pruned on the rest, and the rows it
covers are set aside before the next rule. The result is an ordered `CASE WHEN` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import BLANKS, WORD, table, whole_text, without_blanks

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# The rules are learned from at most this many labelled documents, drawn by a hash of their id.
MAX_LABELLED = 4000

FEATURES = ("n_words", "word_length", "symbols_per_word", "capitals_per_char", "repeated_line_share", "repeated_word_share")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words.

    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts the
    words inside windows of five words that occur twice or more in the text. Null texts count as
    empty and get zeros. Other columns stay; one named like a statistic is replaced.
    """
    text = whole_text("text")
    keys = F.transform(F.sequence(F.lit(1), F.col("n_words") - (WINDOW - 1)),
                       lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    repeats = F.size("_keys") > F.size(F.array_distinct("_keys"))
    placed = F.sort_array(F.transform("_keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    near = lambda i, step: F.get("_placed", i + step)["key"]
    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda p, i: F.coalesce(p["key"] == near(i, -1), F.lit(False))
                 | F.coalesce(p["key"] == near(i, 1), F.lit(False))), lambda p: p["at"]))
    # each window adds the words up to the next repeated window, five at most
    fresh = F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return (docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("n_words", F.size("_words"))
            .withColumn("_keys", F.when(F.col("n_words") > WINDOW, keys))
            .withColumn("_placed", F.when(repeats, placed))
            .withColumn("_starts", F.when(F.col("_placed").isNotNull(), starts))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
            .withColumn("word_chars", F.length(without_blanks(text)).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_capitals", F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
            .withColumn("n_words", F.col("n_words").cast("long"))
            .drop("_words", "_keys", "_placed", "_starts", "_lines"))


def feature(name: str) -> Column:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }[name]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), dtype=bool)
    for c in rule:
        above = x[:, FEATURES.index(c.feature)] > c.threshold
        hit &= above if c.above else ~above
    return hit


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), dtype=bool)
    while (inside & ~bad).any() and len(rule) < len(FEATURES):
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for j, name in enumerate(FEATURES):
            values = np.unique(x[inside, j])
            cuts = np.unique(np.quantile((values[1:] + values[:-1]) / 2, np.linspace(0, 1, 64))) if len(values) > 1 else []
            for cut in cuts:
                for above in (True, False):
                    hit = inside & ((x[:, j] > cut) == above)
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule += (best,)
        inside &= _covers((best,), x)
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    hit = _covers(rule, x)
    return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())


def learn_rules(x: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5, seed: int = 7) -> list[Rule]:
    """Rules for bad rows, in order, from a matrix of FEATURES. No bad rows give no rules."""
    order = np.random.default_rng(seed).permutation(len(x))
    x, bad = x[order], bad[order]
    rules: list[Rule] = []
    while bad.any():
        held = np.arange(len(x)) % 3 == 0
        rule = _grow(x[~held], bad[~held])
        while len(rule) > 1 and _worth(rule[:-1], x[held], bad[held]) >= _worth(rule, x[held], bad[held]):
            rule = rule[:-1]
        hit = _covers(rule, x)
        if not rule or (hit & bad).sum() < min_covered or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        x, bad = x[~hit], bad[~hit]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row with statistics; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        hit = F.lit(True)
        for condition in rule:
            hit = hit & condition.column()
        out = F.when(hit, F.lit(number)).otherwise(out)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn from labels (doc_id, quality: 1 good, 0 bad). Rows without a label are left out."""
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .select(F.col("doc_id").alias("_id"), "quality").orderBy(F.xxhash64("_id"), "_id", "quality").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
    rows = (text_statistics(sample).select("_id", (F.col("quality") == 0).alias("bad"), *[feature(f).alias(f) for f in FEATURES])
            .collect())
    rows.sort(key=tuple)
    if not rows:
        return []
    return learn_rules(np.array([r[2:] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=bool))


def base_failed() -> Column:
    """Too short, or too many repeated words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the statistics, `base_failed`, `rule` (of the first learned rule that rejects) and `kept`."""
    rules = fit_rules(docs, labels)
    return (text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that pass; those without text fail as too short."""
    # A filter on a row number stays above the statistics. Without it, the optimizer would move the
    # filter below them and compute each statistic anew wherever the verdict mentions it.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    judged = judge(rows, labels).withColumn("_number", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
