"""Making the package importable in executors' Python workers.

Stages that run Python on executors (PNG decoding, page parsing, streak
state) pickle functions of this package by reference, so the workers must
be able to import it.  On a cluster the package comes with the deployment
(installed on the executors, or ``spark-submit --py-files nubila.zip``).
In a local session :func:`ship_package` zips the package once per Spark
context and adds it with ``addPyFile``, so a notebook or test run works
from a source checkout.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the local workers' Python path (once per context)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="nubila-ship-")
    archive = os.path.join(folder, "nubila.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
