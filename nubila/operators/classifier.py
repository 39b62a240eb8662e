"""Training the frame classifier from labelled frames.

A frame is described by the mean and the spread of each colour of its tensor and by its mean
brightness; a logistic regression over these is learned on the executors.  The trained
model is a small table that the frames job loads like any other classifier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.functions.png import decode_png
from nubila.operators.frames import CLASSES, TENSOR_HEIGHT, TENSOR_WIDTH, parse_frames, to_tensor


def picture_features(tensors: np.ndarray) -> np.ndarray:
    """Seven numbers for each tensor of a batch."""
    flat = tensors.reshape(len(tensors), -1, 3)
    means = flat.mean(axis=1, dtype=np.float64)
    squares = np.square(flat).mean(axis=1, dtype=np.float64)
    spreads = np.sqrt(np.maximum(squares - means**2, 0))
    return np.hstack([means, spreads, means.mean(axis=1, keepdims=True)])


class LinearPictureModel:
    """A classifier whose score for a cloudy sky is linear in :func:`picture_features`."""

    def __init__(self, weights: tuple[float, ...], intercept: float):
        self.weights = weights
        self.intercept = intercept

    def key(self) -> tuple:
        return ("linear", self.weights, self.intercept)

    def load(self):
        weights, intercept = np.array(self.weights), self.intercept

        def predict(tensors: np.ndarray) -> np.ndarray:
            cloudy = picture_features(tensors) @ weights + intercept
            return np.stack([np.zeros_like(cloudy), cloudy], axis=1)

        return predict

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(list(self.weights), self.intercept)], "weights array<double>, intercept double").write.mode("overwrite").parquet(path)

    @classmethod
    def saved(cls, spark: SparkSession, path: str) -> LinearPictureModel:
        row = spark.read.parquet(path).first()
        return cls(tuple(row["weights"]), row["intercept"])


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tensor = np.empty((TENSOR_HEIGHT, TENSOR_WIDTH, 3), np.float32)
    for batch in batches:
        rows = []
        for seq, data in zip(batch["seq"], batch["png"]):
            try:
                rows.append((seq, picture_features(to_tensor(decode_png(bytes(data)), out=tensor)[None])[0]))
            except Exception:  # no readable picture
                continue
        yield pd.DataFrame(rows, columns=["seq", "features"])


def train_classifier(messages: DataFrame, labels: DataFrame) -> LinearPictureModel:
    """Learn from the frame messages whose ``seq`` has a label (``seq, Evaluate``)."""
    pictures = parse_frames(messages).where("reason is null").select("seq", "png").mapInPandas(_described, "seq long, features array<double>")
    cloudy = (F.col("Evaluate") == CLASSES[1]).cast("double")
    known = labels.where(F.col("Evaluate").isin(*CLASSES)).select("seq", cloudy.alias("label"))
    rows = pictures.dropDuplicates(["seq"]).join(known, "seq").select("label", array_to_vector("features").alias("vector")).persist()
    try:
        seen = [r["label"] for r in rows.select("label").distinct().collect()]
        if len(seen) < 2:  # one label only, which is then always predicted
            return LinearPictureModel((0.0,) * 7, 50.0 if seen == [1.0] else -50.0)
        fitted = LogisticRegression(featuresCol="vector", regParam=1e-5, maxIter=500, tol=1e-9).fit(rows)
    finally:
        rows.unpersist()
    return LinearPictureModel(tuple(map(float, fitted.coefficients)), float(fitted.intercept))
