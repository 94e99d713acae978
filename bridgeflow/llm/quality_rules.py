"""Quality filter: base rules and a learned decision list, all as Spark expressions.

Statistics of whole texts are built-in column expressions.  Sequential
covering learns conjunctions of thresholds that single out poor documents from
labelled statistics: each rule is grown by information gain on two thirds of
the rows, pruned on the last third, and the rows it covers are taken out before
the next one.  The list becomes one ordered ``when`` expression.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import BLANKS, read_documents

#: Statistics the rules may test, as expressions over ``text_statistics``.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row) and the statistics of each whole text.

    A null or empty text has no words and zero everywhere.  ``n_repeat_words``
    counts the words inside five-word windows that occur at least twice.
    """
    def chars_of(kind: str) -> Column:
        return F.char_length(F.regexp_replace("text", f"[^{kind}]+", "")).cast("long")

    split = docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")).select(
        "row", "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))
    windows = split.select(
        "*", F.expr("""if(size(words) < 5, array(), transform(sequence(0, size(words) - 5), i ->
            xxhash64(get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4))))
            """).cast("array<bigint>").alias("windows"))
    # places of windows that occur again: equal neighbours in hash order
    ordered = windows.select("*", F.expr("""if(size(array_distinct(windows)) = size(windows), null,
        array_sort(transform(windows, (h, i) -> struct(h, i))))""").alias("ordered"))
    repeats = ordered.select("*", F.expr("""array_sort(transform(filter(ordered, (x, j) ->
        x.h = get(ordered, j - 1).h or x.h = get(ordered, j + 1).h), x -> x.i))""").alias("places"))
    covered = F.expr("""coalesce(aggregate(sequence(0, size(places) - 1), 0L,
        (n, j) -> n + least(5, coalesce(get(places, j + 1) - get(places, j), 5))), 0L)""")
    return repeats.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        chars_of(r"#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("places").isNull(), F.lit(0).cast("long")).otherwise(covered).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        chars_of("!?").alias("n_marks"), chars_of("A-Z").alias("n_capitals"), chars_of("0-9").alias("n_digits"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _covers(rule: list[Condition], rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def _counts(rows: list[dict]) -> tuple[int, int]:
    poor = sum(r["poor"] for r in rows)
    return poor, len(rows) - poor


def _best_condition(rows: list[dict]) -> Condition | None:
    """The threshold with the largest FOIL gain; one sorted pass per feature."""
    poor, good = _counts(rows)
    before, best, gain = math.log2(poor / (poor + good)), None, 1e-9
    for feature in FEATURES:
        ordered = sorted((r[feature], r["poor"]) for r in rows)
        p = n = 0
        for (value, is_poor), (following, _) in zip(ordered, ordered[1:]):
            p, n = p + is_poor, n + (not is_poor)
            if value == following:
                continue
            for above, a, b in ((False, p, n), (True, poor - p, good - n)):
                if a and (g := a * (math.log2(a / (a + b)) - before)) > gain:
                    best, gain = Condition(feature, above, (value + following) / 2), g
    return best


def learn_rules(rows: list[dict], min_precision: float = 0.95, min_covered: int = 5,
                max_conditions: int = 4, seed: int = 7) -> list[list[Condition]]:
    """Sequential covering: an ordered list of rules that mark poor documents.

    A rule counts only if, on rows it was not grown on, at least
    ``min_precision`` of those it covers are poor.  Too few labels give no rule.
    """
    rows, rules, rng = list(rows), [], random.Random(seed)
    while any(r["poor"] for r in rows):
        rng.shuffle(rows)
        cut = 2 * len(rows) // 3
        grow, prune = rows[:cut], rows[cut:]
        rule: list[Condition] = []
        covered = grow
        while len(rule) < max_conditions and all(_counts(covered)) and (c := _best_condition(covered)):
            rule.append(c)
            covered = _covers(rule, grow)

        def worth(k: int) -> float:
            p, n = _counts(_covers(rule[:k], prune))
            return (p - n) / (p + n) if p + n else -1.0

        rule = rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k), default=0)]
        p, n = _counts(_covers(rule, prune)) if rule else (0, 0)
        if p < min_covered or p < min_precision * (p + n):
            return rules
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r) for c in rule)]
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """True where no rule applies: the first rule that holds rejects the document."""
    if not rules:
        return F.lit(True)
    out = F
    for rule in rules:
        every = rule[0].column()
        for condition in rule[1:]:
            every = every & condition.column()
        out = out.when(every, False)
    return out.otherwise(True)


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> list[dict]:
    """Statistics of at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    Labels that are null or contradict each other for one id are left out.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where("lowest = highest").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        .select("doc_id", (F.col("lowest") == 0).alias("poor")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_rows bounds it
    values = [F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]
    return [r.asDict() for r in text_statistics(texts).select(F.col("row.poor").alias("poor"), *values).collect()]


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``text_statistics`` plus ``base_failed`` and ``kept`` for every row."""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return text_statistics(docs).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & rules_column(rules))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from ``labels``."""
    docs = read_documents(spark, data_dir)
    rules = learn_rules(labelled_statistics(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return apply_rules(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
