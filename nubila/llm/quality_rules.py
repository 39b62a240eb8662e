"""Quality rules: fixed limits, then a decision list learned from labels.

Statistics of each text are Spark expressions.  A decision list is learned
from labelled documents by sequential covering: a rule grows by the threshold
that most improves its precision on two thirds of the rows, is pruned on the
remaining third, and the documents it covers are set aside before the next rule
is sought.  Those of a rule that is not precise enough are set aside as well, without
taking up the rule, until no rule covers enough poor documents.  Every step is one aggregation over all labelled rows that returns a
few counts for each feature.  The list becomes one ordered ``CASE`` expression.

Defined cases: a null or blank text has no words and fails the fixed limits;
labels that are null or name no document are left out; without usable labels
the list is empty and only the fixed limits decide; a document labelled twice
counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import SPACES, bind, saved, text_or_empty, unused
from nubila.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
TRAINING_LABELS = 500_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first included."""

    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            again = F.filter(
                s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])
            )
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["i"], x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(ordered, places))

    return bind(windows(words), covered)


def text_statistics(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` (longs) for one text."""

    def count(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

        def of_words(words: Column) -> Column:
            return F.struct(
                F.size(words).alias("n_words"),
                F.length(F.array_join(words, "")).alias("word_chars"),
                _repeated_words(words).alias("n_repeat_words"),
            )

        def together(parts: Column) -> Column:
            values = {
                "n_words": parts["words"]["n_words"],
                "word_chars": parts["words"]["word_chars"],
                "n_symbols": parts["n_symbols"],
                "n_dup_lines": F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"])),
                "n_repeat_words": parts["words"]["n_repeat_words"],
            }
            return F.struct(*[values[name].cast("long").alias(name) for name in COUNTS])

        trimmed = F.btrim(t, F.lit(SPACES))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))
        parts = F.struct(F.regexp_count(t, F.lit(SYMBOLS)).alias("n_symbols"), lines.alias("lines"), bind(words, of_words).alias("words"))
        return bind(parts, together)

    return bind(text_or_empty(text), count)


def fails_limits(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or over half of them in repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def features(stats: Column) -> dict[str, Column]:
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "letters_per_word": stats["word_chars"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "repeated_lines_per_word": stats["n_dup_lines"] / words,
        "words": words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` if not ``above``."""

    feature: str
    threshold: float
    above: bool

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(values)
    return out


def is_rejected(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The decision list as one ordered ``CASE``: the first rule that fits decides."""
    if not rules:
        return F.lit(False)
    out = F.when(covers(rules[0], values), True)
    for rule in rules[1:]:
        out = out.when(covers(rule, values), True)
    return out.otherwise(False)


def _grown(rows: DataFrame, names: list[str], cuts: dict[str, list[float]], rule: Rule, min_cover: int) -> Condition | None:
    """The condition that, added to ``rule``, gives the best precision on its rows."""
    inside = rows.where(covers(rule, {n: F.col(n) for n in names}))
    places = [
        F.struct(
            F.lit(n).alias("feature"),
            sum((F.when(F.col(n) > c, 1).otherwise(0) for c in cuts[n]), F.lit(0)).alias("place"),
        )
        for n in names
    ]
    counts = (
        inside.select("poor", F.explode(F.array(*places)).alias("p"))
        .groupBy("p.feature", "p.place")
        .agg(F.sum("poor").alias("poor"), F.count(F.lit(1)).alias("rows"))
        .collect()  # a row for each feature and threshold at most
    )
    best, best_score = None, None
    for name in names:
        mine = [r for r in counts if r["feature"] == name]
        rows_all, poor_all = sum(r["rows"] for r in mine), sum(r["poor"] for r in mine)
        if best_score is None:
            best_score = ((poor_all + 1) / (rows_all + 2), 0)
        for i, cut in enumerate(cuts[name]):
            rows_above = sum(r["rows"] for r in mine if r["place"] > i)
            poor_above = sum(r["poor"] for r in mine if r["place"] > i)
            for above, n, poor in ((True, rows_above, poor_above), (False, rows_all - rows_above, poor_all - poor_above)):
                score = ((poor + 1) / (n + 2), poor)
                if min_cover <= poor and n < rows_all and score > best_score:
                    best, best_score = Condition(name, cut, above), score
    return best


def learn_rules(
    rows: DataFrame,
    poor_col: str,
    feature_cols: list[str],
    id_col: str,
    max_conditions: int = 3,
    cuts_per_feature: int = 40,
    min_precision: float = 0.95,
    min_cover: int = 5,
) -> list[Rule]:
    """Learns the ordered rules for poor documents (``poor_col`` 1, others 0).

    ``min_precision`` holds on the third of the rows that pruning uses, so a
    rule that would also reject good documents is not taken up.
    """
    names = list(feature_cols)
    rows = rows.select(
        F.col(poor_col).cast("long").alias("poor"),
        (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("held"),
        *[F.col(n).cast("double").alias(n) for n in names],
    ).where(F.col("poor").isin(0, 1))
    shares = [i / (cuts_per_feature + 1) for i in range(1, cuts_per_feature + 1)]
    # Thresholds from the poor rows and from all rows, so that rare kinds of poor text get some.
    poor_only = [F.percentile_approx(F.when(F.col("poor") == 1, F.col(n)), shares[::2], 1000).alias(f"{n}_poor") for n in names]
    grid = rows.agg(*[F.percentile_approx(n, shares[::2], 1000).alias(n) for n in names], *poor_only).first()
    seen = {n: sorted({*(grid[n] or []), *(grid[f"{n}_poor"] or [])}) for n in names}
    # Half-way between seen values, which leaves both sides a margin.
    cuts = {n: [(a + b) / 2 for a, b in zip(seen[n], seen[n][1:])] for n in names}
    values = {n: F.col(n) for n in names}
    rules: list[Rule] = []
    left = kept = rows  # for growing rules, and all that the rules so far keep
    while True:
        rule: Rule = ()
        while len(rule) < max_conditions:
            more = _grown(left.where(~F.col("held")), names, cuts, rule, min_cover)
            if more is None:
                break
            rule += (more,)
        if not rule:
            break
        held = kept.where("held").agg(
            *[F.sum(F.when(covers(rule[:k], values), F.col("poor"))).alias(f"poor{k}") for k in range(1, len(rule) + 1)],
            *[F.count(F.when(covers(rule[:k], values), 1)).alias(f"rows{k}") for k in range(1, len(rule) + 1)],
        ).first()
        precise = [
            k for k in range(1, len(rule) + 1) if held[f"rows{k}"] and held[f"poor{k}"] >= min_precision * held[f"rows{k}"]
        ]
        if precise:
            rule = rule[: precise[0]]  # the shortest that is precise enough covers most
            rules.append(rule)
            kept = kept.where(~covers(rule, values))
        left = left.where(~covers(rule, values))
    return rules


def learn_from_labels(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> list[Rule]:
    """Rules from ``labels`` (``doc_id``, ``quality`` 1 good or 0 poor) and a table of statistics.

    Documents that fail the fixed limits need no rule and are left out.
    """
    values = features(F.col("stats"))
    rows = (
        stats.where(~fails_limits(F.col("stats.n_words"), F.col("stats.n_repeat_words")))
        .join(labels.select(F.col("doc_id").alias(id_col), "quality"), id_col)
        .select(id_col, (1 - F.col("quality")).alias("poor"), *[v.alias(n) for n, v in values.items()])
    )
    return learn_rules(saved(rows, "labelled-statistics"), "poor", list(values), id_col)


def _statistics(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = df.select(F.col(id_col).alias("doc_id"), text_statistics(F.col(text_col)).alias("stats"))
    return saved(rows, "text-statistics")


def judged(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, its counts, ``base_failed`` and ``kept``."""
    stats = _statistics(df, id_col, text_col)
    rules = learn_from_labels(stats, labels)
    s = F.col("stats")
    failed = fails_limits(s["n_words"], s["n_repeat_words"])
    return stats.select(
        F.col("doc_id").alias(id_col),
        *[s[n].alias(n) for n in COUNTS],
        failed.alias("base_failed"),
        (~failed & ~is_rejected(rules, features(s))).alias("kept"),
    )


def without_poor_texts(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that the limits and the learned rules keep, all columns as they were.

    The rules are learned first, from ``TRAINING_LABELS`` labelled rows or so, if there are
    more; the texts are then judged where they are read.  Neither shuffles a text.
    """
    every = max(1, -(-labels.count() // TRAINING_LABELS))
    sample = saved(labels.where(F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(every)) == 0), "training-labels")
    known = F.broadcast(sample.select(F.col("doc_id").alias(id_col)).distinct())
    rules = learn_from_labels(_statistics(df.join(known, id_col, "left_semi"), id_col, text_col), sample)
    name = unused(df, "stats")
    s = F.col(name)
    keep = ~fails_limits(s["n_words"], s["n_repeat_words"]) & ~is_rejected(rules, features(s))
    return df.withColumn(name, text_statistics(F.col(text_col))).where(keep).drop(name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
