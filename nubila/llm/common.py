"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nubila.shipping import ship_package
from nubila.sources.tables import run_dir, shared_dir

# ASCII white space; everything else belongs to a word.
SPACES = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only and leaves every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    A lambda argument is evaluated once however often the body uses it,
    while a plain column may be copied into every place that names it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    This cuts the lineage, so that lost executors cost no recomputation of
    what lies before it.
    """
    path = f"{run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for a null text."""
    trimmed = F.btrim(text_or_empty(text), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` sorted by ``order``, with the sum of each column of ``totals`` over all rows before.

    Every partition of the sorted rows adds up its own values; the partitions'
    totals, one small row each, then give where each of them starts.  The result is
    saved.  ``rows`` are read twice, so they should be a stored table of few columns.
    """
    ship_package(rows.sparkSession)
    names = list(totals)
    valued = rows.select("*", *[F.coalesce(c.cast("long"), F.lit(0)).alias(n) for n, c in totals.items()])
    schema = StructType([*valued.schema.fields, StructField("part", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = dict.fromkeys(names, 0)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in names:
                values = columns[name].to_numpy(zero_copy_only=False)
                upto = np.cumsum(values) + reached[name]
                columns[name] = pa.array(upto - values)
                reached[name] = int(upto[-1]) if len(upto) else reached[name]
            part = pa.array(np.full(batch.num_rows, TaskContext.get().partitionId(), np.int32))
            yield pa.RecordBatch.from_arrays([*columns.values(), part], [*columns, "part"])

    ordered = valued.repartitionByRange(*order).sortWithinPartitions(*order)
    table = saved(ordered.mapInArrow(run, schema), "running-totals")
    ends = table.groupBy("part").agg(*[F.sum(c).alias(f"{n}_sum") for n, c in totals.items()])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    starts = ends.select("part", *[F.coalesce(F.sum(f"{n}_sum").over(before), F.lit(0)).alias(f"{n}_start") for n in names])
    placed = table.join(F.broadcast(starts), "part")
    return placed.select(*rows.columns, *[(F.col(n) + F.col(f"{n}_start")).alias(n) for n in names])
