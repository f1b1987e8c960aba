"""Learn readable quality rules and apply them as Spark expressions.

Word statistics of every text are plain column expressions. From labelled statistics,
sequential covering learns a decision list: each rule is a conjunction of thresholds, grown
on two thirds of the labelled rows and pruned on the rest, and takes the rows it covers away
from the next. Every step is one grouped count over all labelled rows; only histograms of
bounded size reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import quoted

BINS = 24  # thresholds tried per feature
MAX_RULES = 6
MAX_CONDITIONS = 3
LEAST_PRECISION = 0.97  # of a rule on the rows it is pruned on
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns of STATISTICS to every document.

    Words are runs of anything but white space. ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside three-word windows found twice or more.
    A null text counts as an empty one. Columns with the names of results are replaced.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in STATISTICS]
    carried = [F.col(quoted(c)).alias(f"in_{i}") for i, c in enumerate(kept)]
    back = [F.col(f"in_{i}").alias(c) for i, c in enumerate(kept)]
    held = [F.col(f"in_{i}") for i in range(len(kept))]
    source = documents.select(*carried, F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counted = (
        source.withColumns({"words": F.array_remove(F.split("text", r"[ \t-\r]+"), ""), "lines": lines})
        .select(
            *held, "words", F.size("words").alias("n"),
            (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).alias("symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup_lines"),
        )
        # Each window is a number: a hash of its words above, its position in the low bits.
        .withColumn("bits", F.length(F.bin("n")))
        .withColumn("windows", F.when(F.col("n") >= 3, F.sort_array(F.expr(
            "transform(sequence(0, n - 3), i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | cast(i as bigint))"
        ))))
        .select(
            *held, "n", "symbols", "dup_lines", F.length(F.array_join("words", "")).alias("chars"),
            # Sorted, equal windows are neighbours.
            F.sort_array(F.expr("""
                transform(
                    filter(windows, (w, i) ->
                        (i > 0 and shiftrightunsigned(w, bits) = shiftrightunsigned(windows[greatest(i - 1, 0)], bits))
                        or (i < n - 3 and shiftrightunsigned(w, bits) = shiftrightunsigned(windows[least(i + 1, n - 3)], bits))),
                    w -> cast(w & (shiftleft(1L, bits) - 1) as int))""")).alias("repeats"),
        )
    )
    covered = F.expr("""
        aggregate(transform(repeats, (p, i) ->
            if(i + 1 < size(repeats), least(3, repeats[least(i + 1, size(repeats) - 1)] - p), 3)), 0, (a, x) -> a + x)""")
    return counted.select(
        *back, F.col("n").cast("long").alias("n_words"), F.col("chars").cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"), F.col("dup_lines").cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def features() -> dict[str, Column]:
    """What rules may test: sizes and shares that don't depend on a text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass
class Rule:
    """All conditions (feature, above, threshold) hold: the text is of poor quality."""

    conditions: list[tuple[str, bool, float]] = field(default_factory=list)

    def matches(self, columns: dict[str, Column]) -> Column:
        tests = [columns[f] > t if above else columns[f] <= t for f, above, t in self.conditions]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>' if above else '<='} {t:g}" for f, above, t in self.conditions)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules for label 0.

    ``labelled`` has the columns of STATISTICS and label (0 or 1). Rows with equal statistics
    are counted together first, so a step reads one row for each distinct combination.
    """
    columns = features()
    names = list(columns)
    values = labelled.where("label in (0, 1)").select(*[c.alias(n) for n, c in columns.items()], "label")
    quantiles = values.agg(*[F.percentile_approx(n, [i / BINS for i in range(1, BINS)], 10_000).alias(n) for n in names]).first()
    cuts = {n: sorted(set(quantiles[n] or [])) for n in names}
    bins = [sum([F.when(F.col(n) > t, 1).otherwise(0) for t in cuts[n]], F.lit(0)).alias(n) for n in names]
    growing = F.xxhash64(*names) % 3 != 0  # equal rows go to the same side
    rows = values.select(*bins, "label", growing.alias("growing")).groupBy(*names, "label", "growing").count().persist()
    place = {(n, t): i for n in names for i, t in enumerate(cuts[n])}

    def covers(rule: Rule) -> Column:
        tests = [F.col(f) > place[f, t] if above else F.col(f) <= place[f, t] for f, above, t in rule.conditions]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    def histogram(left: DataFrame, rule: Rule) -> dict:
        """Rows of each feature, bin and label among those the rule covers on the growing side."""
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin")) for n in names]))
        found = (
            left.where("growing").where(covers(rule)).select(pairs.alias("p"), "label", "count")
            .groupBy("p.feature", "p.bin", "label").agg(F.sum("count").alias("n"))
        )
        counts: dict = defaultdict(lambda: [0, 0])
        for r in found.collect():  # at most features x bins x 2
            counts[r["feature"], r["bin"]][r["label"]] += r["n"]
        return counts

    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule = Rule()
        while len(rule.conditions) < MAX_CONDITIONS:
            counts = histogram(left, rule)
            total = [sum(c[k] for (f, _), c in counts.items() if f == names[0]) for k in (0, 1)]
            if not total[0] or not total[1]:
                break
            best = max((_gain(counts, total, f, above, t, place[f, t]) for f in names for t in cuts[f] for above in (True, False)), default=(0,))
            if best[0] <= 0:
                break
            rule.conditions.append(best[1:])
        if not rule.conditions:
            break
        rule = _prune(rule, left, covers)
        if not rule.conditions:
            break
        rules.append(rule)
        left = left.where(~covers(rule))
    rows.unpersist()
    return rules


def _gain(counts: dict, total: list[int], feature: str, above: bool, cut: float, place: int) -> tuple:
    """How much a further condition helps to single out label 0, by information gain."""
    inside = [c for (f, b), c in counts.items() if f == feature and (b > place) == above]
    poor, good = sum(c[0] for c in inside), sum(c[1] for c in inside)
    if not poor:
        return 0.0, feature, above, cut
    return poor * (math.log2(poor / (poor + good)) - math.log2(total[0] / sum(total))), feature, above, cut


def _prune(rule: Rule, left: DataFrame, covers) -> Rule:
    """The beginning of the rule that is best on the rows held back; none if all are too imprecise."""
    starts = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    sums = [F.sum(F.when(covers(r) & (F.col("label") == k), F.col("count")).otherwise(0)) for r in starts for k in (0, 1)]
    found = [x or 0 for x in left.where("not growing").agg(*sums).first()]
    best = max(range(len(starts)), key=lambda i: (found[2 * i] - found[2 * i + 1]) / (found[2 * i] + found[2 * i + 1] + 1))
    poor, good = found[2 * best : 2 * best + 2]
    return starts[best] if poor and poor >= LEAST_PRECISION * (poor + good) else Rule()


def verdict(rules: list[Rule]) -> Column:
    """True where no rule of the ordered list says that the text is poor."""
    columns = features()
    kept = F.when(F.lit(False), False)
    for rule in rules:
        kept = kept.when(rule.matches(columns), False)
    return kept.otherwise(True)
