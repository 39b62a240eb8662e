"""As-of lookups: for each probe row, the latest reference row at or before it.

Spark has no as-of join.  A pairwise join inside a key would emit every
pair of a busy station, and a window over a whole key would put a busy
station in one task.  Instead probes and references are merged into one
time-ordered stream per key and calendar day; a window inside each
key-day carries the last reference forward, and a small per-key-day table
supplies the last reference of earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    probes: DataFrame,
    refs: DataFrame,
    key: str,
    probe_time: str,
    ref_time: str,
    ref_columns: Sequence[str],
    tolerance_seconds: int,
    prefix: str = "ref_",
) -> DataFrame:
    """Probes with the latest reference of the same key at or before ``probe_time``.

    Every probe row is kept; ``prefix`` + ``ref_time`` and the
    ``ref_columns`` (also prefixed) are null when no reference lies within
    ``tolerance_seconds`` before the probe.  Ties in time favour the
    reference (at or before is inclusive).
    """
    probe_columns = [c for c in probes.columns if c != key]
    ref_struct = F.struct(F.col(ref_time).alias("at"), *[F.col(c).alias(c) for c in ref_columns])
    probe_struct = F.struct(*[F.col(c).alias(c) for c in probe_columns])
    ref_rows = refs.select(
        key,
        F.col(ref_time).alias("_t"),
        F.lit(0).alias("_kind"),
        ref_struct.alias("_ref"),
        F.lit(None).cast(probe_struct_type(probes, probe_columns)).alias("_probe"),
    )
    probe_rows = probes.select(
        key,
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(ref_struct_type(refs, ref_time, ref_columns)).alias("_ref"),
        probe_struct.alias("_probe"),
    )
    events = ref_rows.unionByName(probe_rows).withColumn("_day", F.to_date("_t"))
    in_day = (
        Window.partitionBy(key, "_day")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = events.withColumn("_last_here", F.last("_ref", ignorenulls=True).over(in_day))
    # One row per key-day with any event, so the carry also reaches days
    # that hold probes but no reference.
    is_ref = F.col("_kind") == 0
    day_last = events.groupBy(key, "_day").agg(
        F.max_by(F.when(is_ref, F.col("_ref")), F.when(is_ref, F.col("_t"))).alias("_day_ref")
    )
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_last = day_last.withColumn("_carry", F.last("_day_ref", ignorenulls=True).over(before))
    probed = (
        events.where(F.col("_kind") == 1)
        .join(day_last.select(key, "_day", "_carry"), [key, "_day"], "left")
        .withColumn("_found", F.coalesce(F.col("_last_here"), F.col("_carry")))
    )
    fresh = F.expr(f"timestampdiff(SECOND, _found.at, _t) <= {int(tolerance_seconds)}")
    found = F.when(F.col("_found").isNotNull() & fresh, F.col("_found"))
    return probed.select(
        key,
        *[F.col("_probe")[c].alias(c) for c in probe_columns],
        found["at"].alias(prefix + ref_time),
        *[found[c].alias(prefix + c) for c in ref_columns],
    )


def probe_struct_type(probes: DataFrame, columns: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in probes.schema.fields}
    return "struct<" + ",".join(f"{c}:{fields[c]}" for c in columns) + ">"


def ref_struct_type(refs: DataFrame, ref_time: str, columns: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in refs.schema.fields}
    parts = [f"at:{fields[ref_time]}", *[f"{c}:{fields[c]}" for c in columns]]
    return "struct<" + ",".join(parts) + ">"
