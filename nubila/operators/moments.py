"""Fitting the reading regression from sums and products instead of rows.

The ridge fit needs only the number of rows and the sums of the inputs, the label and
their products.  These add up: each day has one row of them, a corrected day replaces
its own, and the model of any span of days comes from their total.  The inputs are
whole numbers, so their sums are exact in any order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nubila.operators.regression import FEATURES, REG_PARAM, LinearModel, model_from_terms, training_set
from nubila.operators.store import DayPartitionedTable
from nubila.shipping import ship_package

_PLACES = range(len(FEATURES))
_PAIRS = [(i, j) for i in _PLACES for j in _PLACES if i <= j]
WHOLE = [*[f"s{i}" for i in _PLACES], *[f"s{i}{j}" for i, j in _PAIRS]]  # sums of the inputs and of their products
SUMS = ["n", *WHOLE, "y", "yy", *[f"y{i}" for i in _PLACES]]
TERMS = [*FEATURES, "intercept"]


def moments(training_rows: DataFrame, *keys: Column, label: str = "Output") -> DataFrame:
    """One row for each group of usable training rows: ``SUMS`` and the label's extremes ``low`` and ``high``."""
    x = [F.col(f"_x{i}").cast("decimal(10,0)") for i in _PLACES]
    y = F.col(label).cast("double")
    sums = {f"s{i}": x[i] for i in _PLACES} | {f"s{i}{j}": x[i] * x[j] for i, j in _PAIRS}
    return training_set(training_rows, label).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(value).cast("decimal(38,0)").alias(name) for name, value in sums.items()],
        F.sum(y).alias("y"),
        F.sum(y * y).alias("yy"),
        *[F.sum(y * F.col(f"_x{i}")).alias(f"y{i}") for i in _PLACES],
        F.min(y).alias("low"),
        F.max(y).alias("high"),
    )


def fitted(row: dict) -> LinearModel | None:
    """The ridge model of a row of :func:`moments`; None without training rows."""
    n = int(row["n"] or 0)
    if not n:
        return None
    first = [int(row[f"s{i}"]) for i in _PLACES]
    scatter = np.zeros((len(FEATURES), len(FEATURES)))
    for i, j in _PAIRS:
        scatter[i, j] = scatter[j, i] = (n * int(row[f"s{i}{j}"]) - first[i] * first[j]) / n  # exact up to the division
    means, y_mean = np.array(first) / n, row["y"] / n
    stds = np.sqrt(np.diag(scatter) / max(1, n - 1))
    weights = np.zeros(len(FEATURES))
    varies = np.flatnonzero(stds)
    if row["low"] != row["high"] and len(varies):
        y_std = np.sqrt(max(row["yy"] / n - y_mean**2, np.finfo(float).tiny))
        scale = stds[varies]
        inputs = scatter[np.ix_(varies, varies)] / np.outer(scale, scale) / n
        with_label = (np.array([row[f"y{i}"] for i in varies]) / n - means[varies] * y_mean) / scale
        penalty = REG_PARAM / y_std * np.diag(np.diag(inputs))
        weights[varies] = np.linalg.solve(inputs + penalty, with_label)
    return LinearModel(tuple(map(float, means)), tuple(map(float, stds)), tuple(map(float, weights)), float(y_mean))


def fit(training_rows: DataFrame) -> LinearModel | None:
    """The model of all usable rows, from one row of sums."""
    return fitted(moments(training_rows).first().asDict())


def regression_backtest(training_rows: DataFrame, cutoff: str) -> DataFrame:
    """Error per station of a model fitted on the rows before ``cutoff``, over those from then on.

    ``baseline_rmse`` is the error of always predicting the mean label of the earlier rows.
    """
    later = F.col("Schedule") >= F.lit(cutoff).cast("timestamp_ntz")
    model = fit(training_rows.where(~later))
    if model is None:
        raise ValueError(f"no usable training row before {cutoff}")
    prediction = model.score([F.col(f"_x{i}") for i in _PLACES])
    rows = training_set(training_rows.where(later)).select(
        "City", (prediction - F.col("Output")).alias("error"), (F.lit(model.intercept) - F.col("Output")).alias("plain")
    )
    return rows.groupBy("City").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("plain") ** 2)).alias("baseline_rmse"),
    )


def daily_moments(training_rows: DataFrame) -> DataFrame:
    """:func:`moments` of every date with a usable training row."""
    return moments(training_rows, F.to_date("Schedule").alias("Day"))


class MomentStore(DayPartitionedTable):
    """The sums of every day, which a corrected day replaces without a look at the others."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["Day"], None)

    def replace_rows(self, training_rows: DataFrame, days: list) -> None:
        """Put the given days' new training rows in place of their old ones; days without rows count as empty."""
        wanted = self.spark.createDataFrame([(day,) for day in days], "Day date")
        fresh = wanted.join(daily_moments(training_rows), "Day", "left").fillna(0, ["n"])
        self.replace_days(fresh, days)

    def days(self) -> DataFrame:
        return self.read().where("n > 0")


def models_by_day(days: DataFrame) -> DataFrame:
    """For each day of :func:`daily_moments`, the model of all rows up to it: a row for each term.

    Output: ``Day, term, rows, mean, std, coefficient``.
    """
    ship_package(days.sparkSession)
    upto = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    totals = days.select(
        "Day", *[F.sum(c).over(upto).alias(c) for c in SUMS], F.min("low").over(upto).alias("low"), F.max("high").over(upto).alias("high")
    )

    def solve(batches):
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                model = fitted(row)
                terms = zip(TERMS, [*model.means, None], [*model.stds, None], [*model.weights, model.intercept])
                out += [(row["Day"], term, int(row["n"]), mean, std, weight) for term, mean, std, weight in terms]
            yield pd.DataFrame(out, columns=["Day", "term", "rows", "mean", "std", "coefficient"])

    return totals.mapInPandas(solve, "Day date, term string, rows long, mean double, std double, coefficient double")


def latest_model(models: DataFrame) -> LinearModel | None:
    """The model of the last day of :func:`models_by_day`."""
    last = models.agg(F.max("Day")).first()[0]
    return None if last is None else model_from_terms(models.where(F.col("Day") == last))
