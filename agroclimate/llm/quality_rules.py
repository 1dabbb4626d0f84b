"""Quality rules: a learned decision list over document statistics, in Spark expressions throughout.

Sequential covering learns rules that reject low-quality documents. A rule is a conjunction of
thresholds on statistics such as "symbols per word >= 0.7 and distinct words < 0.4". It grows by the
threshold that gains most information on two thirds of the labelled rows, loses the thresholds that the
remaining third does not support, and is followed by rules for what it leaves uncovered. The list
becomes one ordered ``CASE WHEN`` expression. Each learning step is one aggregation over all
labelled rows; only counts by statistic and bin reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["word_length", "symbol_ratio", "capital_ratio", "exclamation_ratio", "bar_ratio", "full_stop_ratio",
          "distinct_ratio", "dup_line_ratio", "repeat_ratio"]

BINS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9


def _occurrences(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(docs: DataFrame, *carry: str) -> DataFrame:
    """Counts and ratios of every row's ``text``, beside the columns named in ``carry``.

    Words are runs without white space. A null text counts as empty; an empty text has zero counts and
    ratios. ``n_dup_lines`` counts lines with a word that equal an earlier one, ``n_repeat_words`` the words
    inside three-word windows that occur more than once in the text.

    Repeated windows are found by sorting one number per window, the part of its hash that fits above its position:
    equal windows become neighbours, at a cost that stays near-linear for very long texts. Those that have an equal
    neighbour are then compared by their whole hash, so the length of a text has no influence on its counts.
    """
    base = docs.select(*carry, F.coalesce("text", F.lit("")).alias("text"))
    base = base.select("*", F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")).alias("flat"))
    base = base.select("*", F.when(F.col("flat") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("flat", " ")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda l: F.translate(l, "\t\x0b\f\r ", "") != "").alias("lines"))
    base = base.select("*", F.size("words").alias("n"), F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int").alias("k"))
    base = base.select("*", F.when(F.col("n") < 3, F.array().cast("array<bigint>")).otherwise(F.array_sort(F.expr(
        "transform(sequence(0, n - 3), i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), k) | i)"
    ))).alias("windows"))
    base = base.select("*", F.expr("""
        transform(filter(windows, (w, i) -> shiftright(w, k) = shiftright(get(windows, i - 1), k)
                                         OR shiftright(w, k) = shiftright(get(windows, i + 1), k)),
                  w -> cast(w & (shiftleft(1L, k) - 1) AS INT))""").alias("places"))
    base = base.select("*", F.expr("""
        sort_array(transform(places, at -> struct(xxhash64(words[at], words[at + 1], words[at + 2]) AS hash, at)))""").alias("alike"))
    covered = F.expr("""size(array_distinct(flatten(transform(
        filter(alike, (w, i) -> w.hash = get(alike, i - 1).hash OR w.hash = get(alike, i + 1).hash),
        w -> array(w.at, w.at + 1, w.at + 2)))))""")
    counted = base.select(
        *carry, F.col("n").cast("long").alias("n_words"),
        F.length(F.replace("flat", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _occurrences("text", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        _occurrences("text", CAPITALS).alias("capitals"), _occurrences("text", "!").alias("exclamations"),
        _occurrences("text", "|").alias("bars"), _occurrences("text", ".").alias("full_stops"),
        F.size(F.array_distinct("words")).alias("distinct"), F.size("lines").alias("n_lines"))
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count).cast("double"), F.col(of)), F.lit(0.0))
    return counted.select(
        *carry, *COUNTS, per("word_chars", "n_words").alias("word_length"), per("n_symbols", "n_words").alias("symbol_ratio"),
        per("capitals", "word_chars").alias("capital_ratio"), per("exclamations", "n_words").alias("exclamation_ratio"),
        per("bars", "n_words").alias("bar_ratio"), per("full_stops", "n_words").alias("full_stop_ratio"),
        per("distinct", "n_words").alias("distinct_ratio"), per("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        per("n_repeat_words", "n_words").alias("repeat_ratio"))


def base_failed() -> Column:
    """Fixed limits: too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold``, or ``statistic < threshold`` if not ``above``."""

    statistic: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: the first rule that matches rejects, the rest is kept."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(matches(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def _binned(rows: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """Add the bin of every statistic to each row, once for all steps; a bin is the number of thresholds reached."""
    def reached(statistic: str) -> Column:
        return F.size(F.filter(F.lit(thresholds[statistic]), lambda t: F.col(statistic) >= t))

    bins = [F.struct(F.lit(s).alias("statistic"), reached(s).alias("bin")) for s in thresholds]
    return materialize(rows.withColumn("bins", F.array(*bins)), "quality-bins")


def _counts(rows: DataFrame) -> list:
    """Bad and good labels of ``rows`` by statistic and bin."""
    return (rows.select("low", F.explode("bins").alias("at")).groupBy("at.statistic", "at.bin")
            .agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high")).collect())


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Add the condition with the largest information gain until no kept row is covered or none gains."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        found: dict[tuple[str, int], tuple[int, int]] = {
            (r.statistic, r.bin): (r.low, r.high) for r in _counts(rows.where(matches(rule)))}
        if not found:
            break
        one = next(iter(thresholds))
        low, high = (sum(found.get((one, b), (0, 0))[i] for b in range(len(thresholds[one]) + 1)) for i in (0, 1))
        if not low or not high:
            break
        best, gain = None, 1e-9
        for name in sorted(thresholds):
            below = [0, 0]
            for b, threshold in enumerate(thresholds[name]):
                below = [x + y for x, y in zip(below, found.get((name, b), (0, 0)))]
                for above, p, q in ((False, *below), (True, low - below[0], high - below[1])):
                    value = p * (math.log2(p / (p + q)) - math.log2(low / (low + high))) if p else 0
                    if value > gain:
                        best, gain = Condition(name, threshold, above), value
        if best is None:
            break
        rule += (best,)
    return rule


def _precision(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Low-quality and other rows that each rule covers."""
    if not rules:
        return []
    found = rows.agg(*(F.coalesce(F.sum(F.when(matches(r), x)), F.lit(0)) for r in rules
                       for x in (F.col("low"), 1 - F.col("low")))).first()
    return list(zip(found[::2], found[1::2]))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn a decision list from rows of statistics with ``quality`` (1 good, 0 bad) and ``doc_id``.

    Rows without a label are ignored. A rule is accepted if at least ``MIN_PRECISION`` of what it covers
    is labelled bad; without bad or without good rows there are no rules.
    """
    rows = labelled.where("quality is not null").select(
        *COUNTS, *RATIOS, (1 - F.col("quality")).cast("long").alias("low"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"))
    at = [i / BINS for i in range(1, BINS)]
    cuts = rows.groupBy("low").agg(*(F.percentile_approx(s, at, 2000).alias(s) for s in RATIOS)).collect()
    thresholds = {s: sorted({float(t) for r in cuts for t in r[s]}) for s in RATIOS} if len(cuts) == 2 else {}
    rules: list[Rule] = []
    if thresholds:
        rows = _binned(rows, thresholds)
    while thresholds and len(rules) < MAX_RULES:
        rule = _grow(rows.where("not pruning"), thresholds)
        shorter = [rule[:k] for k in range(len(rule), 0, -1)]
        if not shorter:
            break
        score = lambda c: (c[0] - c[1]) / max(1, c[0] + c[1])
        checked = _precision(rows.where("pruning"), shorter)
        rule = shorter[max(range(len(shorter)), key=lambda i: (score(checked[i]), -i))]
        (low, high), = _precision(rows, [rule])
        if low < MIN_PRECISION * (low + high) or not low:
            break
        rules.append(rule)
        rows = rows.where(~matches(rule))
    return rules


def rate_documents(docs: DataFrame, labels: DataFrame, *carry: str) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text): kept if neither fixed nor learned rules reject it.

    ``labels`` holds doc_id and quality (1 good, 0 bad); rows without either have no effect. Repeated
    rows are rated alike; no documents, no rows.
    """
    rated = materialize(statistics(docs, "doc_id", *carry), "quality-statistics")
    failed = rated.withColumn("base_failed", base_failed())
    rules = learn_rules(failed.where("not base_failed").join(labels.select("doc_id", "quality"), "doc_id"))
    return failed.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the fixed rules and the rules learned from ``labels`` keep, columns unchanged."""
    key = F.xxhash64("doc_id", "text").alias("_key")
    rated = rate_documents(docs.select("doc_id", "text", key), labels, "_key")
    return docs.select("*", key).join(rated.where("not kept").select("_key").distinct(), "_key", "left_anti").drop("_key")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document with rules learned from all quality labels."""
    return rate_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", *RATIOS)
