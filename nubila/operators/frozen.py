"""Finding cameras that keep sending the same picture.

Every frame is decoded where it is read and leaves a digest of its tensor and the means
of the tensor's blocks.  Consecutive frames of a camera with equal digests show the
same picture.  The mean difference of the blocks is never above that of the tensors, so
a larger one than ``SAME`` tells two pictures apart.  Only the few pairs left are compared
value by value, which is the only time that images are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nubila.functions.png import decode_png
from nubila.operators.frames import TENSOR_HEIGHT, TENSOR_WIDTH, parse_frames, to_tensor
from nubila.operators.ordering import with_positions
from nubila.operators.streaks import DEFAULT_CHUNK, run_lengths

SAME = 0.01  # mean difference of two tensors up to which they show the same picture
UNSURE = 0.015  # half-way to a difference that is visible for certain
BLOCK = 30  # pixels on each side


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for seq, camera, when, data in batch.itertuples(index=False):
            try:
                tensor = to_tensor(decode_png(bytes(data)))
            except Exception:  # no readable picture
                continue
            blocks = tensor.reshape(TENSOR_HEIGHT // BLOCK, BLOCK, TENSOR_WIDTH // BLOCK, BLOCK, 3).mean(axis=(1, 3), dtype=np.float64)
            rows.append((seq, camera, when, hashlib.sha1(tensor.tobytes()).digest(), blocks.reshape(-1)))
        yield pd.DataFrame(rows, columns=["seq", "Camera", "Schedule", "digest", "blocks"])


def frame_signatures(messages: DataFrame) -> DataFrame:
    """``seq, Camera, Schedule, digest, blocks`` of every valid frame of a known camera."""
    valid = parse_frames(messages).where("reason is null and Camera is not null").select("seq", "Camera", "Schedule", "png")
    schema = "seq long, Camera string, Schedule timestamp_ntz, digest binary, blocks array<double>"
    return valid.mapInPandas(_signatures, schema).dropDuplicates(["seq"])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        near = [
            np.abs(to_tensor(decode_png(bytes(a))) - to_tensor(decode_png(bytes(b)))).mean(dtype=np.float64) <= UNSURE
            for a, b in zip(batch["png"], batch["png_before"])
        ]
        yield pd.DataFrame({"seq": batch["seq"], "near": np.array(near, bool)})


def repeated_frames(messages: DataFrame, signatures: DataFrame) -> DataFrame:
    """Signed frames with their ``position`` in the camera's order and whether they are the ``same`` as the one before.

    ``signatures`` should be a stored table, as it is read several times.
    """
    frames = with_positions(signatures, ["Camera"], "seq", F.floor(F.col("seq") / DEFAULT_CHUNK))
    before = frames.select(
        "Camera", (F.col("position") + 1).alias("position"), *[F.col(c).alias(f"{c}_before") for c in ("seq", "digest", "blocks")]
    )
    # Block means compress so well that they would pass for a small table and be sent to the driver.
    pairs = frames.join(before.hint("merge"), ["Camera", "position"], "left")
    differences = F.zip_with("blocks", "blocks_before", lambda a, b: F.abs(a - b))
    apart = F.aggregate(differences, F.lit(0.0), lambda total, d: total + d) / F.size("blocks") > SAME + 1e-6
    equal = F.col("digest") == F.col("digest_before")
    pairs = pairs.select("Camera", "seq", "Schedule", "position", "seq_before", equal.alias("equal"), apart.alias("apart"))
    unclear = pairs.where("not equal and not apart").select("seq", "seq_before")
    pictures = parse_frames(messages).where("reason is null").select("seq", "png")
    earlier = pictures.withColumnsRenamed({"seq": "seq_before", "png": "png_before"})
    both = unclear.join(pictures.hint("merge"), "seq").join(earlier.hint("merge"), "seq_before").select("seq", "png", "png_before")
    near = both.mapInPandas(_compared, "seq long, near boolean").dropDuplicates(["seq"])
    same = F.coalesce(F.col("equal") | F.coalesce("near", F.lit(False)), F.lit(False))
    return pairs.join(near, "seq", "left").select("Camera", "seq", "Schedule", "position", same.alias("same"))


def frozen_spells(frames: DataFrame) -> DataFrame:
    """Runs of two or more frames with the same picture, from a stored table of :func:`repeated_frames`."""
    runs = run_lengths(frames.withColumn("picture", F.when(F.col("same"), "same")), label="picture", cloudy="same")
    following = frames.select("Camera", (F.col("position") - 1).alias("position"), F.col("same").alias("goes_on"))
    ends = runs.where("run_length > 0").join(following, ["Camera", "position"], "left").where("not coalesce(goes_on, false)")
    ends = ends.select(
        "Camera",
        (F.col("position") - F.col("run_length")).alias("position"),
        F.col("seq").alias("last_seq"),
        F.col("Schedule").alias("frozen_to"),
        (F.col("run_length") + 1).alias("frames"),
    )
    starts = frames.select("Camera", "position", F.col("seq").alias("first_seq"), F.col("Schedule").alias("frozen_from"))
    return ends.join(starts, ["Camera", "position"]).select("Camera", "first_seq", "last_seq", "frozen_from", "frozen_to", "frames")
