"""Reading the service's raw tables and finding a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stations",
    "station_messages",
    "station_pages",
    "frame_messages",
    "frame_labels",
    "control_messages",
    "ingest_events",
    "archive_lines",
    "training_rows",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables, staged merges, stream checkpoints and saved
    models below it.  The launch setting wins, then a folder set on the
    context at run time.  On a cluster one of them must exist; only a local
    session without either gets a fresh private folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="nubila-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/nubila/{job}/{uuid.uuid4().hex}"
