"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before kept; ``run`` writes its
result as Parquet in the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nubila.llm.common import saved
from nubila.llm.exact_copies import without_exact_copies
from nubila.llm.mixing import mixed
from nubila.llm.piece_lattice import encoded, model_path
from nubila.llm.quality_rules import without_poor_texts
from nubila.llm.simhash import without_near_duplicates
from nubila.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without_poor_texts(docs, read_table(spark, base_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encoded(docs, model_path())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
