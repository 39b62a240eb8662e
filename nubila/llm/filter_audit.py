"""How text filters interact: what each removes in every order they can run in.

The texts become a sparse document-term matrix.  Tasks count the words of a shard of
texts; the words with one hash from all shards meet, where they get their codes, and go on
to their shard, which is put together in compressed row form.  The sum of a matrix row is
a text's number of words, its number of nonzero entries that of the distinct ones,
which decides the first two filters:

* ``A``: under ``MIN_WORDS`` words;
* ``B``: distinct words under ``MIN_DISTINCT_PERCENT`` of all words;
* ``C``: capitals A-Z over ``MAX_CAPITAL_PERCENT`` of the code points;
* ``D``: one of the characters ``MARKS``;
* ``E``: the same text as a document with a smaller id.

Documents are then counted by source, failed filters and labels.  Those counts, at
most 128 a source, hold all that the orders of the filters need.

Defined cases: a null text counts as empty and a null source as the empty one; of
equal texts the smallest id stays, a null id being below all others; a repeated row
counts each time and fails ``E`` only if its first copy does; a document labelled
twice is good or toxic if one of its labels says so; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from nubila.llm.common import text_or_empty
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKS = b"#$%&*|"
SHARD_BYTES = 4_000_000  # of text
SHARD_ROWS = (1 << 16) - 1
BUCKETS = 2048  # of words by their hash, so that a task holds few at a time

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a code point after its first one
_MARK = re.compile(b"[" + re.escape(MARKS) + b"]")


def _too_many_capitals(text: bytes) -> bool:
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return 100 * capitals > MAX_CAPITAL_PERCENT * len(text.translate(None, _FOLLOWING))


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of ``counts`` values each as byte strings."""
    offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _buckets(texts: list[bytes]) -> list[pa.Array]:
    """The words of a shard by bucket: its number, the words, and for each word its ``sizes``, ``rows`` and ``counts``."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    columns, counts, lengths = [], [], []
    for text in texts:
        found = Counter(text.split())  # of bytes: ASCII white space only
        columns += [numbers[word] for word in found]
        counts += found.values()
        lengths.append(len(found))
    words = list(numbers)
    bucket = np.array([zlib.crc32(word) for word in words], np.int64) % BUCKETS
    in_order = np.argsort(bucket, kind="stable")
    place = np.empty(len(words), np.int64)
    place[in_order] = np.arange(len(words))
    columns = place[np.array(columns, np.int64)]
    by_word = np.argsort(columns, kind="stable")
    sizes = np.bincount(columns, minlength=len(words))
    rows = np.repeat(np.arange(len(texts)), lengths)[by_word].astype("<u2")
    counts = np.array(counts, np.min_scalar_type(max(counts, default=0)))[by_word]
    own, starts = np.unique(bucket[in_order], return_index=True)
    ends = np.append(starts[1:], len(words))
    entries = np.diff(np.append(0, np.cumsum(sizes))[np.append(starts, len(words))])
    joined = [b" ".join([words[i] for i in in_order[start:end]]) for start, end in zip(starts, ends)]
    return [pa.array(own), pa.array(joined, pa.binary()), _binary(sizes.astype("<u2"), ends - starts), _binary(rows, entries), _binary(counts, entries)]


def text_shards(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The texts in shards by column: a row for each word of a shard, and one with the shard's ``documents``."""
    ship_package(df.sparkSession)
    rows = df.select(F.col(id_col).alias("id"), text_or_empty(F.col(source_col)).alias("part"), text_or_empty(F.col(text_col)).alias("text"))
    document = f"id: {rows.schema['id'].dataType.simpleString()}, part: string, digest: binary, capitals: boolean, marks: boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(sizes):  # whole texts, up to the size of a shard
                reached = sizes[at - 1] if at else 0
                to = min(at + SHARD_ROWS, max(at + 1, int(np.searchsorted(sizes, reached + SHARD_BYTES, "right"))))
                own = batch.slice(at, to - at)
                texts = own.column(2).cast(pa.binary()).to_pylist()
                fields = {
                    "id": own.column(0),
                    "part": own.column(1),
                    "digest": pa.array([hashlib.sha256(t).digest() for t in texts]),
                    "capitals": pa.array([_too_many_capitals(t) for t in texts]),
                    "marks": pa.array([_MARK.search(t) is not None for t in texts]),
                }
                documents = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
                spread = pa.array([-1 - zlib.crc32(b"%d" % number) % BUCKETS])  # a bucket apart from those of words
                none = [pa.nulls(1, pa.binary())] * 4
                yield pa.RecordBatch.from_arrays([pa.array([number]), documents, spread, *none], names)
                found = _buckets(texts)
                n = len(found[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number)), pa.nulls(n, documents.type), *found], names)
                at, number = to, number + 1

    names = ["shard", "documents", "bucket", "words", "sizes", "rows", "counts"]
    packed = ", ".join(f"{name} binary" for name in names[3:])
    return rows.mapInArrow(run, f"shard long, documents array<struct<{document}>>, bucket long, {packed}")


def encoded_words(shards: DataFrame) -> DataFrame:
    """:func:`text_shards` with ``codes`` of the words (8 bytes each), the same in all shards.

    All rows of a bucket meet in one task, which numbers their words as they pass and
    holds the words of one bucket at a time.  The order is fixed, so a repeated task
    gives the same codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            codes = []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
                if bucket != current:
                    current, known = bucket, defaultdict()
                    known.default_factory = known.__len__
                codes.append(None if words is None else (np.array([known[w] for w in words.split(b" ")]) + (bucket << 40)).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], [*batch.schema.names, "codes"])

    schema = StructType([*shards.schema.fields, StructField("codes", BinaryType())])
    return shards.repartition("bucket").sortWithinPartitions("bucket", "shard").mapInArrow(run, schema)


def document_term_matrix(words: DataFrame) -> DataFrame:
    """:func:`encoded_words` as shards in compressed row form, one row each.

    Row ``i`` of a shard belongs to ``documents[i]`` and has the entries ``starts[i]`` to
    ``starts[i + 1]`` of ``columns`` (codes of words, 8 bytes each) and ``counts`` (4 bytes each).
    """

    def build(table: pa.Table) -> pa.Table:
        empty = pc.is_null(table["documents"])
        documents = table["documents"].filter(pc.invert(empty)).combine_chunks()
        own = table.filter(empty)
        codes, sizes, rows, counts = (b"".join(own[name].to_pylist()) for name in ("codes", "sizes", "rows", "counts"))
        rows = np.frombuffer(rows, "<u2")
        counts = np.frombuffer(counts, f"<u{max(1, len(counts) // max(1, len(rows)))}")
        columns = np.repeat(np.frombuffer(codes, "<i8"), np.frombuffer(sizes, "<u2"))
        by_row = np.lexsort((columns, rows))
        starts = np.append(0, np.cumsum(np.bincount(rows, minlength=len(documents[0]))))
        packed = [starts.astype("<i8"), columns[by_row], counts[by_row].astype("<u4")]
        return pa.table([table["shard"][:1], documents, *[pa.array([p.tobytes()]) for p in packed]], ["shard", "documents", "starts", "columns", "counts"])

    documents = words.schema["documents"].dataType.simpleString()
    kept = words.select("shard", "documents", "codes", "sizes", "rows", "counts")
    return kept.groupBy("shard").applyInArrow(build, f"shard long, documents {documents}, starts binary, columns binary, counts binary")


def row_statistics(matrix: DataFrame) -> DataFrame:
    """Each document with ``n_words``, the sum of its row, and ``n_distinct``, its nonzero entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, starts, counts in zip(*batch.columns):
                starts = np.frombuffer(starts.as_py(), "<i8")
                upto = np.append(0, np.cumsum(np.frombuffer(counts.as_py(), "<u4"), dtype=np.int64))
                fields = documents.values.flatten()
                names = [f.name for f in documents.type.value_type]
                yield pa.RecordBatch.from_arrays([*fields, pa.array(np.diff(upto[starts])), pa.array(np.diff(starts))], [*names, "n_words", "n_distinct"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in matrix.schema["documents"].dataType.elementType)
    return matrix.select("documents", "starts", "counts").mapInArrow(run, f"{fields}, n_words long, n_distinct long")


def failure_counts(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents by ``part``, ``failed`` filters (bit 0 for ``A``), and whether labelled ``good`` or ``toxic``."""
    matrix = document_term_matrix(encoded_words(text_shards(df, id_col, text_col, source_col)))
    fails = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        F.col("capitals"),
        F.col("marks"),
    ]
    failed = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    documents = row_statistics(matrix).select("id", "part", "digest", failed.alias("failed"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n) for n, c in (("good", "quality"), ("toxic", "toxic"))]
    )
    kind = ["part", "failed", "good", "toxic"]
    documents = documents.join(known, "id", "left").fillna(False, ["good", "toxic"])
    # Copies add up before they meet: a text has a row for each source and labels, however often it occurs.
    texts = documents.groupBy("id", "digest", *kind).count().groupBy("digest", *kind).agg(
        F.sum("count").alias("rows"), F.min(F.struct("id", "count")).alias("first")
    )
    least = F.min(F.struct("first.id")).over(Window.partitionBy("digest"))
    texts = texts.withColumn("least", least)
    originals = F.when(F.struct("first.id") == F.col("least"), F.col("first.count")).otherwise(0)
    copies = 1 << FILTERS.index("E")
    both = F.array(
        F.struct(F.col("failed").alias("failed"), originals.alias("n")),
        F.struct((F.col("failed") + copies).alias("failed"), (F.col("rows") - originals).alias("n")),
    )
    split = texts.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return split.groupBy(*kind).agg(F.sum("n").alias("n"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its step of every order, from :func:`failure_counts`."""
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    every = range(1 << len(FILTERS))
    steps = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(s).alias("before")) for b in bits.values() for s in every if not s & b])
    orders = [
        ("".join(order), i + 1, bits[f], sum(bits[x] for x in order[:i]))
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    failed, bit, before = F.col("failed"), F.col("bit"), F.col("before")
    fails, earlier = failed.bitwiseAND(bit) > 0, failed.bitwiseAND(before) > 0

    def total(condition, value=F.col("n")):
        return F.sum(F.when(condition, value).otherwise(0))

    results = counts.select("*", F.inline(steps)).groupBy("part", "bit", "before").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(failed == bit).alias("unique_fails"),
        total(fails & ~earlier & F.col("good")).alias("good_lost"),
        total(fails & ~earlier & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(fails, F.col("n") * F.expr(f"{len(orders) // len(FILTERS)} div greatest(bit_count(failed), 1)")).alias("shapley"),
    )
    table = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, bit int, before int")
    return results.join(F.broadcast(table), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each filter removes from the documents of every source, in every order of the filters."""
    return filter_orders(failure_counts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
