"""Quality filtering with a learned decision list.

Every text is measured by built-in Spark functions: words, symbols, repeated
lines and words inside repeated eight-word windows. Two fixed limits reject
fragments and texts that mostly repeat themselves. The rest is judged by rules
that are learned from labelled documents by sequential covering:

* A rule is a conjunction of thresholds such as "more than 0.2 symbols per
  word". It grows by the condition that separates low quality best, on two
  thirds of the labelled documents, and is pruned on the other third.
* Documents that a rule covers are set aside and the next rule is learned, until
  no rule is precise enough. The rules become one ordered CASE expression.

Learning reads all labelled documents, but only counts per feature and
threshold ever reach the driver, whatever the number of labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import SPACE, WORD, text_or_empty
from strata.sources.store import ensure_checkpoint_dir

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What rules may look at, from the columns of ``measured``.
FEATURES = {
    "symbols per word": "n_symbols / n_words",
    "characters per word": "word_chars / n_words",
    "share of words in repeated windows": "n_repeat_words / n_words",
    "share of repeated lines": "n_dup_lines / n_lines",
    "share of distinct words": "n_distinct_words / n_words",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def measured(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs``, which stays available as the struct column ``row``."""
    texts = docs.select(F.struct("*").alias("row"), text_or_empty().alias("_t"))
    words = texts.select(
        "row", "_t", F.regexp_extract_all("_t", F.lit(WORD), F.lit(0)).alias("_w"),
        F.filter(F.split("_t", "\n", -1), lambda line: line.rlike(f"[^{SPACE[1:]}")).alias("_lines"))
    hashed = words.select(
        "row", F.size("_w").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_t", f"{SPACE}+", "")).cast("long").alias("word_chars"),
        (F.length("_t") - F.length(F.translate("_t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"))
    last = F.size("_h") - WINDOW
    windows = hashed.select("*", F.size(F.array_distinct("_h")).cast("long").alias("n_distinct_words"), F.when(
        last > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_h", i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>")).alias("_win")).drop("_h")
    # Only texts with a repeated window, told by a hash set, pay for sorting them.
    placed = windows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_win")) < F.size("_win"),
        F.sort_array(F.transform("_win", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = placed.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: x["h"].eqNullSafe(F.get("_sorted", i - 1)["h"])
                 | x["h"].eqNullSafe(F.get("_sorted", i + 1)["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    counts = [c for c in twice.columns if c.startswith("n_") or c == "word_chars"]
    # A generator keeps the optimizer from moving a later filter, and with it all of the above, below this point.
    return twice.select("row", F.inline(F.array(F.struct(
        *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))))


def base_failed() -> Column:
    """Fragments, and texts with over 30 % of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_rules(examples: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.95,
                min_covered: int = 10, thresholds: int = 48) -> list[Rule]:
    """Rules that cover low quality, most useful first, from rows of ``measured`` with a boolean ``bad`` and an int ``fold``.

    Folds 0 and 1 grow rules, fold 2 prunes them. A rule is accepted if, among
    the pruning documents it covers, at least ``min_precision`` are bad. Without
    examples of both kinds there are no rules.
    """
    values = {name: F.coalesce(F.expr(e), F.lit(0.0)) for name, e in FEATURES.items()}
    names = list(values)
    rows = examples.select("bad", "fold", F.array(*values.values()).alias("v")).checkpoint()
    steps = [i / thresholds for i in range(thresholds)]
    bounds = rows.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, F.col("v")[i]), steps, 10_000)
                        for i in range(len(names)) for bad in (True, False)]).first()
    cuts = [sorted({*(bounds[2 * i] or []), *(bounds[2 * i + 1] or [])}) for i in range(len(names))]

    def holds(rule: Rule) -> Column:
        out = F.lit(True)
        for c in rule:
            value = F.col("v")[names.index(c.feature)]
            out = out & (value > c.threshold if c.above else value <= c.threshold)
        return out

    def place(i: int) -> Column:
        """How many thresholds lie below the value of a feature."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[i])), lambda cut: cut < F.col("v")[i]))

    def counts(left: Column, rule: Rule) -> dict[Condition, tuple[int, int]]:
        """Bad and good growing documents that each further condition would cover."""
        bins = F.array(*[F.struct(F.lit(i).alias("f"), place(i).alias("b")) for i in range(len(names))])
        got = rows.filter(left & holds(rule) & (F.col("fold") < 2)).select("bad", F.explode(bins).alias("x")).groupBy(
            "x.f", "x.b").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()
        out = {}
        for i, name in enumerate(names):
            own = [r for r in got if r.f == i]
            for k, cut in enumerate(cuts[i]):
                for above in (True, False):
                    side = [r for r in own if (r.b > k) == above]
                    out[Condition(name, above, cut)] = sum(r.p for r in side), sum(r.n for r in side)
        return out

    def gain(new: tuple[int, int], old: tuple[int, int]) -> float:
        """Information gained about the bad documents that stay covered."""
        return new[0] * (math.log2(new[0] / sum(new)) - math.log2(old[0] / sum(old))) if new[0] else 0.0

    rules: list[Rule] = []
    left = F.lit(True)
    totals = rows.filter("fold < 2").agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    if not all(totals):
        return rules
    while len(rules) < max_rules:
        rule: Rule = ()
        now = None
        while len(rule) < max_conditions and (now is None or now[1]):
            options = counts(left, rule)
            if now is None:
                now = next(iter(options.values()))
                other = options[Condition(names[0], False, cuts[0][0])]
                now = (now[0] + other[0], now[1] + other[1])
                if not now[0]:
                    break
            best = max(options, key=lambda c: gain(options[c], now))
            if gain(options[best], now) <= 0:
                break
            rule, now = (*rule, best), options[best]
        if not rule:
            break
        # Every shorter form of the rule is tried on the pruning documents in one pass.
        forms = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = rows.filter(left & (F.col("fold") == 2)).agg(*[
            F.count_if(holds(f) & (F.col("bad") == bad)) for f in forms for bad in (True, False)]).first()
        scored = [(sums[2 * k], sums[2 * k + 1], f) for k, f in enumerate(forms)]
        precise = [s for s in scored if s[0] >= max(min_covered / 2, 1) and s[0] >= min_precision * (s[0] + s[1])]
        if not precise:
            break
        rule = max(precise, key=lambda s: (s[0] - s[1], -len(s[2])))[2]
        rule = _centred(rows.filter(left & F.col("bad") & holds(rule)), rule, names)
        rules.append(rule)
        left = left & ~holds(rule)
    return rules


def _centred(covered: DataFrame, rule: Rule, names: list[str]) -> Rule:
    """The rule with each threshold moved half-way towards the bulk of the bad documents it covers.

    Good documents that lie a little past the last good example then still pass.
    """
    near = covered.agg(*[F.percentile_approx(F.col("v")[names.index(c.feature)], 0.05 if c.above else 0.95) for c in rule]).first()
    return tuple(Condition(c.feature, c.above, (c.threshold + v) / 2) for c, v in zip(rule, near, strict=True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false for the first rule that holds, else true."""
    out = F.when(base_failed(), False)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        out = out.when(holds, False)
    return out.otherwise(True)


def rules_from_labels(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from ``counted`` (doc_id and the columns of ``measured``) and ``labels`` (doc_id, quality: 0 is low)."""
    marks = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad"))
    examples = counted.filter(~base_failed()).join(marks, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(3)).cast("int"))
    return learn_rules(examples)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per row: doc_id, the five ``MEASURES``, base_failed, kept.

    Null and empty texts have no words and fail. Repeated rows get equal
    results. Labels of unknown documents and null labels are ignored; without
    labels only the fixed limits apply. Other columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = measured(docs.select("doc_id", "text")).select("row.doc_id", "*").drop("row").checkpoint()
    rules = rules_from_labels(counted, labels)
    return counted.select("doc_id", *MEASURES, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Stored with their counts, so no text is measured twice.
    counted = measured(docs).checkpoint()
    rules = rules_from_labels(counted.select("row.doc_id", "*").drop("row"), labels)
    return counted.filter(verdict(rules)).select("row.*")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with rules learned from their labels."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
