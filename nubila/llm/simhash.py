"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit for each bit position that is set in over half of the
hashes of the text's word shingles.  Two texts are linked if their fingerprints
differ in at most ``max_bits`` bits.

Distances to fixed reference fingerprints, the pivots, are computed once for
each distinct fingerprint.  By the triangle inequality the distances of two
linked fingerprints to any pivot differ by ``max_bits`` at most, so a pair with
a larger difference in any coordinate is discarded, and the others are verified
bit by bit.  Only pairs that agree on two of four 16-bit blocks are looked at,
which all pairs within two bits do.

Blocks that very many fingerprints share would still give very many pairs.
Their fingerprints are linked through their neighbours instead: two fingerprints
are within two bits exactly if they share one of the 65 values that differ from
them in one bit or none.  That finds the same links with a number of rows in
proportion to the fingerprints.

Defined cases: a null text counts as empty; a text without words has the
fingerprint zero and is linked like any other; fewer words than a shingle form
one shingle; repeated shingles count each time; rows that repeat an id count as
one document with several texts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import lower_ascii, saved, text_or_empty
from nubila.llm.components import connected_components
from nubila.llm.exact_copies import without_ids
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 256  # fingerprints that share a pair of blocks

_random = random.Random(64)
PIVOTS = tuple(_random.getrandbits(64) - (1 << 63) for _ in range(12))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text whose words are split at ASCII white space."""
    words = text.encode("utf-8", "replace").split()  # of bytes: ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = np.array(hashes[i : i + 65536], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row; ``fp`` is the fingerprint as a signed long."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    rows = df.select(F.col(id_col).alias("id"), lower_ascii(text_or_empty(F.col(text_col))).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fp long")


def _block(fp: Column, i: int) -> Column:
    return F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF))


def _through_neighbours(fps: DataFrame) -> DataFrame:
    """Links among ``fps`` within two bits: every fingerprint of a shared neighbour to the least one."""
    flips = [F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)]]
    near = fps.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(x) for x in flips])).alias("near"))
    least = near.groupBy("near").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b < top").drop("top")
    return near.join(least, "near").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``fp`` that connect all within ``max_bits`` (2 at most)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("four blocks find pairs of up to two differing bits")
    fp = F.col("fp")
    keys = [
        F.struct(F.lit(n).alias("blocks"), F.shiftleft(_block(fp, i), 16).bitwiseOR(_block(fp, j)).alias("value"))
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]
    table = fps.select(
        "fp",
        F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("byte") for p in PIVOTS]).alias("pivots"),
        F.explode(F.array(*keys)).alias("key"),
    ).select("fp", "pivots", "key.blocks", "key.value")
    counts = table.groupBy("blocks", "value").count()
    if max_bits == 2:
        crowds = table.join(counts.where(F.col("count") > crowded), ["blocks", "value"], "left_semi").select("fp").distinct()
        dense = _through_neighbours(crowds)
    else:
        crowded, dense = 1 << 62, None
    few = table.join(counts.where(F.col("count").between(2, crowded)), ["blocks", "value"], "left_semi")
    left, right = few.alias("l"), few.alias("r")
    close = [
        F.abs(F.get("l.pivots", F.lit(i)) - F.get("r.pivots", F.lit(i))) <= max_bits for i in range(len(PIVOTS))
    ]
    same = (F.col("l.blocks") == F.col("r.blocks")) & (F.col("l.value") == F.col("r.value")) & (F.col("l.fp") > F.col("r.fp"))
    for condition in close:
        same = same & condition
    same = same & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits)
    pairs = left.join(right, same).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")).distinct()
    return pairs.union(dense) if dense is not None else pairs


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's id, ``fingerprint`` (hex) and ``component_id``, the smallest id it is linked to."""
    rows = saved(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(least, "component").select("fp", "component_id")
    return rows.join(names, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``df`` whose id is the smallest of its component; rows with a null id stay."""
    found = near_duplicates(df, id_col, text_col, **options)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return without_ids(df, id_col, saved(dropped, "near-duplicates"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
