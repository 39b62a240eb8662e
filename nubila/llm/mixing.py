"""Mixing sources to target sizes by entropy balancing.

Each source gets a target number of words.  The rates at which its documents
are taken are the ones closest to 1 in relative entropy that meet the target and
stay within ``max_copies``: an exponential tilt ``exp(tilt * size)``, cut at the
maximum.  The tilts solve the convex dual problem; Newton steps, kept inside a
bracket, find them for all sources at once from a table of how many documents
have which size.

Rates become whole copies by a threshold on a fixed hash of the id, set for each
source where the copies add up to its target, and at last one document whose
size fits the remainder best is taken once more.

Defined cases: a null text counts as empty; a null source is a source of its own
and comes last; documents without words are taken once; a source without words
has the target 0; rows that repeat an id are rounded alike; reruns give the same
copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nubila.llm.common import checkpointed, saved, unused, word_count
from nubila.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
STEPS = 4096  # of the rounding threshold, on either side of zero


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source, place, source_size, target``, one row per source, from ``(source, size)`` rows.

    Sources in code-point order take the weights in turn.  A target above
    ``max_copies`` times its source stops there, and the others share the excess
    by weight: all others have the same ratio of target to weight, the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    table = sources.select("source", "source_size", F.row_number().over(in_order).alias("place"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    table = table.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    table = table.withColumn("level", level)
    free = F.col("most") / F.col("weight") > F.col("level")
    common = F.max(F.when(free, F.col("level"))).over(everything)
    return table.select(
        "source", "place", "source_size", F.when(free, F.col("weight") * common).otherwise(F.col("most")).alias("target")
    )


def _rate(size: Column, tilt: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(tilt * size))


def solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, tolerance: float = 1e-7) -> DataFrame:
    """Adds the column ``tilt`` to ``targets``.

    ``counts`` has ``place, size, documents`` for sizes above zero.  Sums are
    decimals, so their order and thus the number of tasks do not matter.
    """
    least = counts.groupBy("place").agg(F.min("size").alias("least"))
    ratio = F.log(F.col("target") / F.col("source_size")) / F.col("least")
    state = targets.join(least, "place").select(
        "place",
        "target",
        F.least(ratio, F.lit(0.0)).alias("low"),
        F.when(F.col("target") > F.col("source_size"), F.log(F.lit(float(max_copies))) / F.col("least")).otherwise(0.0).alias("high"),
        F.when(F.col("target") >= max_copies * F.col("source_size"), F.log(F.lit(float(max_copies))) / F.col("least")).otherwise(0.0).alias("tilt"),
    )
    state = checkpointed(state)
    for _ in range(60):
        rate = _rate(F.col("size"), F.col("tilt"), max_copies)
        words = F.col("documents") * F.col("size") * rate
        sums = counts.join(state, "place").groupBy(*state.columns).agg(
            (F.sum(words.cast("decimal(38,6)")).cast("double") - F.col("target")).alias("over"),
            F.sum(F.when(rate < max_copies, words * F.col("size")).otherwise(0).cast("decimal(38,6)")).cast("double").alias("slope"),
        )
        low = F.when(F.col("over") <= 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("over") / F.greatest("slope", F.lit(1e-9))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        met = F.abs("over") <= tolerance * F.col("target")
        state = checkpointed(
            sums.select("place", "target", low.alias("low"), high.alias("high"), F.when(met, F.col("tilt")).otherwise(step).alias("tilt"), met.alias("met"))
        )
        if not state.where("not met").count():
            break
        state = state.drop("met")
    return targets.join(state.select("place", "tilt"), "place", "left").fillna(0.0, ["tilt"])


def _draw(doc_id: Column) -> Column:
    """A fixed number in [0, 1) for each id."""
    return F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)


def _rounded(doc_id: Column, size: Column, rate: Column) -> tuple[Column, Column]:
    """Copies for sure, and the step of the threshold from which one more is taken."""
    sure = F.floor(rate)
    return sure, F.floor((_draw(doc_id) - (rate - sure)) * STEPS)


def mixing_plan(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> tuple[DataFrame, DataFrame]:
    """The documents' ``id, source, size`` and a row per source with all that decides the copies."""
    docs = saved(
        df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes"
    )
    targets = saved(source_targets(docs, weights, total_share, max_copies), "source-targets")
    same = docs["source"].eqNullSafe(targets["source"])
    placed = docs.join(targets, same).where("size > 0").select("id", "place", "size")
    counts = saved(placed.groupBy("place", "size").agg(F.count(F.lit(1)).alias("documents")), "size-counts")
    plan = saved(solve_tilts(counts, targets, max_copies), "source-tilts")
    rated = placed.join(plan.select("place", "tilt", "target"), "place")
    sure, step = _rounded(F.col("id"), F.col("size"), _rate(F.col("size"), F.col("tilt"), max_copies))
    rated = rated.select("id", "place", "size", "target", sure.alias("sure"), step.alias("step"))
    steps = rated.groupBy("place", "target", "step").agg(
        F.sum(F.col("sure") * F.col("size")).alias("sure"), F.sum(F.when(F.col("sure") < max_copies, F.col("size")).otherwise(0)).alias("more")
    )  # at most 2 * STEPS + 1 rows per source
    upto = Window.partitionBy("place").orderBy("step")
    reached = F.sum("sure").over(Window.partitionBy("place")) + F.sum("more").over(upto)
    steps = steps.withColumn("reached", reached).withColumn("sure", F.sum("sure").over(Window.partitionBy("place")))
    fits = F.col("reached") <= F.col("target")
    cuts = steps.groupBy("place").agg(
        F.coalesce(F.max(F.when(fits, F.col("step"))), F.lit(-STEPS - 1)).alias("cut"),
        (F.first("target") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("sure"))).alias("missing"),
    )
    cuts = saved(cuts, "source-cuts")  # of known size, so the planner need not shuffle by source
    spare = rated.join(cuts, "place").where((F.col("step") > F.col("cut")) & (F.col("sure") < max_copies) & (F.col("size") < 2 * F.col("missing")))
    fit = F.struct(F.abs(F.col("missing") - F.col("size")).alias("gap"), F.col("id"))
    last = spare.groupBy("place").agg(F.min(fit)["id"].alias("extra_id"))
    plan = plan.join(cuts.drop("missing"), "place", "left").join(last, "place", "left")
    return docs, saved(plan, "mixing-plan")


def _copies(doc_id: Column, size: Column, max_copies: int) -> Column:
    sure, step = _rounded(doc_id, size, _rate(size, F.col("tilt"), max_copies))
    more = (step <= F.col("cut")) | F.coalesce(doc_id == F.col("extra_id"), F.lit(False))
    return F.when(size == 0, 1).otherwise(F.least(F.lit(max_copies), sure + F.when(more, 1).otherwise(0))).cast("int")


def mixed_sizes(df: DataFrame, id_col: str = "doc_id", max_copies: int = MAX_COPIES, **options) -> DataFrame:
    """Each document's id, ``size``, ``source_size``, ``target``, ``taken`` words and ``copies``."""
    docs, plan = mixing_plan(df, id_col, max_copies=max_copies, **options)
    both = docs.join(plan, docs["source"].eqNullSafe(plan["source"]))
    copies = _copies(F.col("id"), F.col("size"), max_copies)
    return both.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def mixed(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES, **options
) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, with their columns as they were."""
    _, plan = mixing_plan(df, id_col, text_col, source_col, max_copies=max_copies, **options)
    name = unused(df, "mixed")
    row = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))
    row = row.join(plan, F.col(name)[source_col].eqNullSafe(F.col("source")))
    copies = _copies(F.col(name)[id_col], word_count(F.col(name)[text_col]), max_copies)
    return row.select(name, F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select(f"{name}.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixed_sizes(read_table(spark, base_dir, "documents"))
