"""How the words of each source differ from those of its language and of its other sources.

Each language keeps the terms that occur in at least ``MIN_DOCUMENTS`` of its
documents.  Sorted, they are built into minimal acyclic transducers, which map a term
to its place among all kept terms.  The texts are then streamed through them to
count the kept terms by source: what leaves a task is a number for each term, and
the order of these numbers breaks ties between terms.

The transducers are sent to all tasks, so they hold ``MAX_TERMS`` terms at most, those
in the most documents.  Occurrences of any others are counted by name and find
their numbers in a join; such terms are rare, so no key of that join is crowded.

Probabilities are whole numbers: ``1 + floor(SCALE * (count + 5) / (N + 5 * V))`` for a
term that occurs ``count`` times among the ``N`` occurrences of the language's ``V`` kept
terms.  The distance of two sources is the sum of the differences over all kept terms.

Defined cases: a null text, language or source counts as empty; a language without
kept terms has distances of 0 and no terms; repeated rows count each time; an empty
table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nubila.llm.common import running_totals, saved, text_or_empty
from nubila.llm.transducer import Transducer, built
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
MAX_TERMS = 1 << 20  # in the transducers, 40 MB or so
HELD_TERMS = 4_000_000  # occurrences that a task counts before it hands them on
MATRIX_CELLS = 4_000_000

# Terms are runs of A-Z, a-z and all that is not ASCII; A-Z become lower case and other bytes a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_LETTERS).split()


def _texts(df: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    ship_package(df.sparkSession)
    return df.select(*[text_or_empty(F.col(c)).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])


def document_frequencies(texts: DataFrame) -> DataFrame:
    """``lang, term, documents`` for every term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)
        counted = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                columns = [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2).cast(pa.binary())):
                found = set(terms_of(text.as_py()))
                held[lang].update(found)
                counted += len(found)
                if counted > HELD_TERMS:
                    yield from flush()
                    counted = 0
        yield from flush()

    found = texts.mapInArrow(run, "lang string, term binary, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def vocabulary(frequencies: DataFrame, min_documents: int = MIN_DOCUMENTS, max_terms: int = MAX_TERMS) -> DataFrame:
    """The kept terms with their ``number`` in order, and whether they belong ``inside`` the transducers."""
    kept = saved(frequencies.where(F.col("documents") >= min_documents), "kept-terms")
    inside = F.lit(True)
    if kept.count() > max_terms:
        steps = kept.groupBy("documents").count()
        above = Window.orderBy(F.desc("documents")).rowsBetween(Window.unboundedPreceding, 0)
        fits = steps.withColumn("upto", F.sum("count").over(above)).where(F.col("upto") <= max_terms)  # a row for each frequency
        inside = F.col("documents") >= F.lit(fits.agg(F.min("documents")).first()[0])
    marked = kept.select("lang", "term", F.coalesce(inside, F.lit(False)).alias("inside"))
    return running_totals(marked, ["lang", "term"], {"number": F.lit(1)})


def transducers(terms: DataFrame) -> dict[str, list[tuple[bytes, Transducer, np.ndarray]]]:
    """By language: first term, transducer and the terms' numbers, for each range of terms ``inside``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: defaultdict[str, list] = defaultdict(list)
        for batch in batches:
            for lang, term, number in zip(*[c.to_pylist() for c in batch.columns]):
                own[lang].append((term, number))
        for lang, rows in own.items():
            t = built([term for term, _ in rows])
            packed = [t.arcs.tobytes(), t.targets.tobytes(), t.adds.tobytes(), t.final.tobytes(), np.array([n for _, n in rows]).tobytes()]
            columns = [[lang], [rows[0][0]], *[[p] for p in packed], [t.root]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["lang", "first", "arcs", "targets", "adds", "final", "numbers", "root"]
    schema = "lang string, first binary, arcs binary, targets binary, adds binary, final binary, numbers binary, root long"
    ranges = terms.where("inside").select("lang", "term", "number").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    out: dict[str, list] = {}
    for r in sorted(ranges.mapInArrow(run, schema).collect(), key=lambda r: bytes(r["first"])):  # MAX_TERMS terms in all
        parts = [np.frombuffer(r[n], kind) for n, kind in (("arcs", "i8"), ("targets", "i4"), ("adds", "i8"), ("final", "?"))]
        out.setdefault(r["lang"], []).append((bytes(r["first"]), Transducer(*parts, r["root"]), np.frombuffer(r["numbers"], "i8")))
    return out


def _numbers(ranges: list[tuple[bytes, Transducer, np.ndarray]], terms: list[bytes]) -> np.ndarray:
    """The numbers of sorted terms, -1 for those outside the transducers."""
    out, at = np.full(len(terms), -1, np.int64), [bisect_left(terms, first) for first, _, _ in ranges]
    for (_, transducer, numbers), begin, end in zip(ranges, at, [*at[1:], len(terms)]):
        places = transducer.places(terms[begin:end])
        out[begin:end] = np.where(places < 0, -1, numbers[places])
    return out


def source_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, number, count`` of the kept terms, by streaming the texts through their transducers."""
    spark = texts.sparkSession
    sent = spark.sparkContext.broadcast(transducers(terms))
    outside = terms.where("not inside").select("lang", "term", F.col("number").alias("outer"))
    complete = outside.isEmpty()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
        counted = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in held.items():
                own = sorted(found)
                numbers = _numbers(sent.value.get(lang, []), own)
                keep = np.flatnonzero(numbers >= 0) if complete else np.arange(len(own))
                named = [None if numbers[i] >= 0 else own[i] for i in keep]
                columns = [
                    pa.array([lang] * len(keep), pa.string()),
                    pa.array([source] * len(keep), pa.string()),
                    pa.array(numbers[keep]),
                    pa.array(named, pa.binary()),
                    pa.array([found[own[i]] for i in keep], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "number", "term", "count"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                found = terms_of(text.as_py())
                held[lang, source].update(found)
                counted += len(found)
                if counted > HELD_TERMS:
                    yield from flush()
                    counted = 0
        yield from flush()

    found = texts.mapInArrow(run, "lang string, source string, number long, term binary, count long")
    found = found.groupBy("lang", "source", "number", "term").agg(F.sum("count").alias("count"))
    if not complete:
        found = found.join(outside, ["lang", "term"], "left").withColumn("number", F.coalesce("outer", "number")).where("number >= 0")
    return found.select("lang", "source", "number", "count")


def _probability(count: Column, total: Column, kept: Column) -> Column:
    """A whole number, by exact division of decimals."""
    above = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * kept).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, below)


def _distances(rows: DataFrame, absent: dict[str, dict[str, int]]) -> DataFrame:
    """Sums of ``|p - q|`` by pair of sources, from a row for each term with its ``own`` sources and their ``p``.

    ``absent`` has, by language and source, the probability of a term that the source lacks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                names, without = list(absent[lang]), np.array(list(absent[lang].values()))
                place = {name: i for i, name in enumerate(names)}
                mine = batch.filter(pa.array([x == lang for x in langs]))
                sums = np.zeros((len(names), len(names)), np.int64)
                step = max(1, MATRIX_CELLS // len(names))
                for at in range(0, mine.num_rows, step):
                    part = mine.slice(at, step)
                    own = part.column("own")
                    values = np.tile(without, (part.num_rows, 1))
                    lengths = np.diff(own.offsets.to_numpy())
                    cells = own.flatten()
                    columns = [place[s] for s in cells.field(0).to_pylist()]
                    values[np.repeat(np.arange(part.num_rows), lengths), columns] = cells.field(1).to_numpy()
                    for i in range(len(names)):
                        sums[i] += np.abs(values - values[:, i : i + 1]).sum(axis=0)
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                columns = [[lang] * len(a), [names[i] for i in a], [names[i] for i in b], sums[a, b]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])

    parts = rows.mapInArrow(run, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Per language and source, the distance to each other source and the terms it uses most beyond the usual.

    Columns: ``lang, source, part`` (``pair`` or ``term``), ``item``, ``value`` and ``rank``.
    """
    texts = _texts(df, text_col, lang_col, source_col)
    terms = vocabulary(document_frequencies(texts), min_documents, max_terms)
    counts = saved(source_counts(texts, terms), "term-counts")

    # A row for each source of a language, which is less than the pairs to report.
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = saved(groups.join(kept, "lang", "left").fillna(0, ["total", "kept"]), "source-totals")
    whole = groups.groupBy("lang", "kept").agg(F.sum("total").alias("lang_total"))
    in_lang = counts.groupBy("lang", "number").agg(F.sum("count").alias("lang_count"))

    p = _probability(F.col("count"), F.col("total"), F.col("kept"))
    scored = saved(counts.join(groups, ["lang", "source"]).select("lang", "source", "number", p.alias("p")), "term-probabilities")
    q = _probability(F.col("lang_count"), F.col("lang_total"), F.col("kept"))
    usual = in_lang.join(whole, "lang").select("lang", "number", q.alias("q"))
    above = scored.join(usual, ["lang", "number"]).where("p > q").withColumn("value", F.col("p") - F.col("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    top = above.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    top = top.join(terms.select("number", F.col("term").cast("string").alias("item")), "number")

    absent: dict[str, dict[str, int]] = {}
    for r in groups.select("lang", "source", _probability(F.lit(0), F.col("total"), F.greatest("kept", F.lit(1))).alias("p")).collect():
        absent.setdefault(r["lang"], {})[r["source"]] = r["p"]
    rows = scored.groupBy("lang", "number").agg(F.collect_list(F.struct("source", "p")).alias("own"))
    distances = _distances(rows, absent)
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item").join(distances, ["lang", "source", "item"], "left")
    pairs = pairs.fillna(0, ["value"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(top.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the documents' sources differ in their words."""
    return source_divergence(read_table(spark, base_dir, "documents"))
