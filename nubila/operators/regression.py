"""The reading regression: features, standardisation, ridge fit and scoring.

The model has three stages: the six inputs (five measures and the
condition code) are assembled into a vector, centred and scaled by their
mean and sample standard deviation, and fed to a ridge regression with an
intercept.  Scoring a fitted model is plain column arithmetic,
``intercept + sum w_j (x_j - m_j) / s_j``, so it runs inside generated code;
:func:`fit_pipeline` trains and saves the same model with Spark MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.functions.condition import condition_code
from nubila.operators.observations import MEASURES, SENTINEL

FEATURES = (*MEASURES, "Condition")

# Fit settings of the saved pipeline.
REG_PARAM = 0.1
ELASTIC_NET_PARAM = 0.0
MAX_ITER = 100
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: per-feature mean, scale and weight, plus the intercept."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, features: list[Column]) -> Column:
        """Prediction column; null when any feature is null."""
        total = F.lit(float(self.intercept))
        for x, m, s, w in zip(features, self.means, self.stds, self.weights):
            term = F.lit(0.0) if s == 0 else (x - F.lit(float(m))) / F.lit(float(s)) * F.lit(float(w))
            total = total + F.when(x.isNotNull(), term)
        return total


def measure_value(name: str) -> Column:
    """A measure as a double with the -999 sentinel and null as missing."""
    return F.nullif(F.col(name), F.lit(SENTINEL)).cast("double")


def feature_columns() -> list[Column]:
    """The six model inputs, in model order, as doubles (missing as null)."""
    return [*[measure_value(m) for m in MEASURES], condition_code(F.col("Condition")).cast("double")]


def encode_condition(rows: DataFrame) -> DataFrame:
    """``seq, Condition, code`` for each reading."""
    return rows.select("seq", "Condition", condition_code(F.col("Condition")).alias("code"))


def project_features(stored: DataFrame) -> DataFrame:
    """The six inputs as floats; sentinels and nulls as null, the code never null."""
    return stored.select(
        "City",
        "Schedule",
        *[measure_value(m).cast("float").alias(m) for m in MEASURES],
        condition_code(F.col("Condition")).cast("float").alias("Condition"),
    )


def assemble_features(stored: DataFrame) -> DataFrame:
    """The six inputs as one array of doubles, null when any measure is missing."""
    cols = feature_columns()
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    return stored.select("City", "Schedule", F.when(complete, F.array(*cols)).alias("features"))


def score(rows: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``Prediction``, never rounded or clipped."""
    return rows.select(*keep, model.score(feature_columns()).alias("Prediction"))


def training_set(training_rows: DataFrame, label: str = "Output") -> DataFrame:
    """Rows with a label and all five measures present (not null, not -999)."""
    cond = F.col(label).isNotNull()
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull() & (F.col(m) != F.lit(SENTINEL))
    return training_rows.where(cond).select(
        "*", *[c.alias(f"_x{i}") for i, c in enumerate(feature_columns())]
    )


def fit_pipeline(training_rows: DataFrame, label: str = "Output"):
    """Fit assemble -> standardise -> ridge with MLlib; returns the PipelineModel."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = training_set(training_rows, label)
    inputs = [f"_x{i}" for i in range(len(FEATURES))]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
            StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True),
            LinearRegression(
                featuresCol="scaled_features",
                labelCol=label,
                regParam=REG_PARAM,
                elasticNetParam=ELASTIC_NET_PARAM,
                maxIter=MAX_ITER,
                tol=TOLERANCE,
                fitIntercept=True,
                loss="squaredError",
            ),
        ]
    )
    return pipeline.fit(train)


def model_from_pipeline(pipeline_model) -> LinearModel:
    """The fitted statistics and weights of a saved or fresh PipelineModel."""
    scaler, ridge = pipeline_model.stages[1], pipeline_model.stages[2]
    return LinearModel(
        means=tuple(float(v) if scaler.getWithMean() else 0.0 for v in scaler.mean.toArray()),
        stds=tuple(float(v) if scaler.getWithStd() else 1.0 for v in scaler.std.toArray()),
        weights=tuple(float(v) for v in ridge.coefficients.toArray()),
        intercept=float(ridge.intercept),
    )


def term_table(spark, model: LinearModel) -> DataFrame:
    """One row per term: mean, standard deviation and coefficient."""
    rows = [(f, m, s, w) for f, m, s, w in zip(FEATURES, model.means, model.stds, model.weights)]
    rows.append(("intercept", None, None, model.intercept))
    return spark.createDataFrame(rows, "term string, mean double, std double, coefficient double")


def standardize_features(training_rows: DataFrame) -> DataFrame:
    """``row_id, scaled``: the training features centred and scaled.

    Means and sample deviations come from one aggregate pass (a single row of
    twelve numbers); a feature with zero deviation scales to 0.
    """
    train = training_set(training_rows)
    xs = [F.col(f"_x{i}") for i in range(len(FEATURES))]
    stats = train.agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)],
        *[F.stddev_samp(x).alias(f"s{i}") for i, x in enumerate(xs)],
    ).first()
    scaled = []
    for i, x in enumerate(xs):
        mean, std = stats[f"m{i}"], stats[f"s{i}"]
        if not std:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((x - F.lit(float(mean))) / F.lit(float(std)))
    return train.select("row_id", F.array(*scaled).alias("scaled"))


def model_from_terms(terms: DataFrame) -> LinearModel:
    """The model of a table with a row for each term, as :func:`term_table` writes it."""
    rows = {r["term"]: r for r in terms.collect()}
    columns = [tuple(rows[f][c] for f in FEATURES) for c in ("mean", "std", "coefficient")]
    return LinearModel(*columns, rows["intercept"]["coefficient"])


def save_model(spark, model: LinearModel, path: str) -> None:
    """Save a model that was not fitted by MLlib, as a table of its terms."""
    term_table(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/terms")


def load_model(path: str) -> LinearModel:
    """Load a saved pipeline or table of terms once; a clear error when the path holds neither."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import SparkSession

    from nubila.operators.store import table_exists

    spark = SparkSession.active()
    if table_exists(spark, f"{path}/terms"):
        return model_from_terms(spark.read.parquet(f"{path}/terms"))
    try:
        fitted = PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved regression model at {path!r}") from exc
    return model_from_pipeline(fitted)
