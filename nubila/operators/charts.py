"""Thinning long series for charts while keeping their visible shape.

Each series is cut into groups of equal numbers of points, and each group keeps the
point that forms the largest triangle with the one kept before it and the mean of the
next group.  For a given pair of corners the area is linear in the point's time, so of
the points with equal values only the first and the last can win.  An aggregation
therefore leaves a few points for each group, and only those are gone through in order.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nubila.operators.climate import present
from nubila.operators.observations import MEASURES
from nubila.operators.ordering import with_positions
from nubila.shipping import ship_package


def _kept(series: pd.DataFrame) -> pd.DataFrame:
    """The points to keep of one series: a row for each group and value, with its first and last time."""
    groups = {}
    for group, value, first, last, count, times in series[["group", "value", "first", "last", "count", "times"]].itertuples(index=False):
        groups.setdefault(int(group), []).append((int(value), int(first), int(last), int(count), int(times)))
    order = sorted(groups)
    corners, means = {}, {}
    for group, values in groups.items():
        corners[group] = sorted({(t, value) for value, first, last, _, _ in values for t in (first, last)})
        n = sum(v[3] for v in values)
        means[group] = Fraction(sum(v[4] for v in values), n), Fraction(sum(v[0] * v[3] for v in values), n)
    at, level = corners[order[0]][0]
    kept = {(at, level)}
    for group, later in zip(order[1:], order[2:]):
        mean_at, mean_level = means[later]
        scale = mean_at.denominator * mean_level.denominator  # whole numbers compare exactly, and fast
        across, along = int((at - mean_at) * scale), int((mean_level - level) * scale)
        at, level = max(corners[group], key=lambda p: (abs(across * (p[1] - level) - (at - p[0]) * along), -p[0]))
        kept.add((at, level))
    everything = [p for points in corners.values() for p in points]
    kept |= {max(everything), min(everything, key=lambda p: (p[1], p[0])), min(everything, key=lambda p: (-p[1], p[0]))}
    rows = pd.DataFrame(sorted(kept), columns=["at", "value"])
    return rows.assign(City=series["City"].iloc[0], measure=series["measure"].iloc[0])[["City", "measure", "at", "value"]]


def chart_series(stored: DataFrame, points: int = 200) -> DataFrame:
    """``City, measure, Schedule, value``: each station's series with about ``points`` points.

    Series that are short enough stay whole; the lowest and the highest point always stay.
    """
    ship_package(stored.sparkSession)
    seconds = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', Schedule)")
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), present(m).alias("value")) for m in MEASURES]))
    rows = stored.select("City", seconds.alias("at"), values.alias("v")).select("City", "at", "v.*").where("value is not null")
    placed = with_positions(rows, ["City", "measure"], "at", F.floor(F.col("at") / 86400), total="n")
    short = placed.where(F.col("n") <= points).select("City", "measure", "at", "value")
    # Point i is in group k where floor(k (n - 2) / (N - 2)) < i <= floor((k + 1) (n - 2) / (N - 2)).
    inside = F.expr(f"(position * {points - 2} + n - 3) div (n - 2) - 1")
    group = F.when(F.col("position") == 0, -1).when(F.col("position") == F.col("n") - 1, points - 2).otherwise(inside)
    long = placed.where(F.col("n") > points).groupBy("City", "measure", group.alias("group"), "value").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("count"), F.sum("at").alias("times")
    )
    thinned = long.groupBy("City", "measure").applyInPandas(_kept, "City string, measure string, at long, value int")
    when = F.expr("timestampadd(SECOND, at, timestamp_ntz'1970-01-01 00:00:00')")
    return short.unionByName(thinned).select("City", "measure", when.alias("Schedule"), "value")
