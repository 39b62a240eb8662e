"""Personal data in texts: fixed patterns, and candidates judged by boosted trees.

Four patterns find mail addresses, IP addresses, card numbers and phone numbers;
these spans are always reported.  Generators with high recall propose further
spans that may overlap: addresses written out with "at" and "dot", and numbers
of any grouping.  Gradient-boosted trees score a candidate by its format and by
the words before it.  They are trained on all candidates, where those that a pattern
confirms are positive; equal ones are one example with their number as its weight.  Each confirmed span is also written in
a notation that the patterns miss, as a further positive example in the same place.
For each kind the threshold is the lowest score at which held-out candidates outside
the fixed spans reach ``MIN_PRECISION``, and of the overlapping spans above it the
best one is taken.

Defined cases: a null text counts as empty; a candidate that overlaps a fixed
span is never added; without positive and negative candidates there is no model
and nothing is added; rows that repeat both id and text give one row.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import saved, text_or_empty
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.98
CONTEXT = 24  # characters before a candidate
LEAF_ROWS = 50  # candidates, so that no tree singles out the few real spans that no pattern confirms

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WRITTEN_OUT = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}", re.I
)
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,18}(?![0-9])")
_HINTS = re.compile(r"(mail|contact)|(\bip\b|host|server)|(card|visa|credit)|(tel|phone|call|fax|mobile)|(id|no|nr|ref|order)\b", re.I)

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    after, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > after and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            after = domain.end()
            yield 0, begin, after
        at = text.find("@", max(at + 1, after))


def fixed_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by kind and place."""
    out = list(_emails(text))
    for run in _DOTTED.finditer(text):  # four groups each, from the left
        groups = run[0].split(".")
        start = run.start()
        for i in range(0, len(groups) - 3, 4):
            four = groups[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(g.lstrip("0")) <= 3 and int(g.lstrip("0") or 0) <= 255 for g in four):
                out.append((1, start, end))
            start = end + 1
    for found in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", found[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
            out.append((3, *found.span()))
    return out


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    groups = re.findall("[0-9]+", span)
    hints = {m.lastindex for m in _HINTS.finditer(before)}
    features = [
        kind,
        end - start,
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        span.count("."),
        span.count("-") + span.count("/"),
        span.count("("),
        span.count(" "),
        span[0] == "+",
        "@" in span,
        before[-1:].isspace() or not before,
        text[end : end + 1].isspace() or end == len(text),
        *[h in hints for h in range(1, 6)],
    ]
    return [float(f) for f in features]


def rewritten(kind: int, span: str) -> str:
    """A confirmed span in a notation that the fixed patterns miss; the span decides which."""
    draw = zlib.crc32(span.encode())
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        at, dot = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "."))[draw % 4]
        name, _, domain = span.rpartition("@")
        return name + at + domain.replace(".", dot)
    if kind == 1:
        return span.replace(".", (". ", "-", " ")[draw % 3])
    if kind == 2:
        return (".", "/", " - ", "  ")[draw % 4].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, rest = f"0{digits[2:4]}", digits[4:]  # as dialled within a country
    half = f"{rest[: len(rest) // 2]} {rest[len(rest) // 2 :]}"
    return (span[1:].strip(), f"({area}) {half}", f"{area}/{rest}", f"{area} {half}", f"{area}-{half.replace(' ', '-')}")[draw % 5]


def _made_examples(text: str, fixed: list[Span]) -> Iterator[dict]:
    """A positive example for each fixed span that a generator also finds in its other notation."""
    for kind, start, end in fixed:
        before, span = text[max(0, start - CONTEXT) : start], rewritten(kind, text[start:end])
        changed, at = before + span + text[end : end + 1], len(before)
        found = (_NUMBER if kind else _WRITTEN_OUT).match(changed, at)
        if found and found.end() == at + len(span):
            features = _features(changed, kind, at, found.end())
            yield {"kind": kind, "start": start, "end": end, "known": True, "overlaps": False, "made": True, "features": features}


def _covered(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Begins and ends of the parts of a text that the spans cover."""
    begins: list[int] = []
    ends: list[int] = []
    for start, end in sorted((s, e) for _, s, e in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(start)
            ends.append(end)
    return begins, ends


def candidates(text: str, fixed: list[Span]) -> list[dict]:
    """Proposed spans with their features; ``known`` if a fixed span of the kind has the same place.

    Those ``made`` from fixed spans are for training only.
    """
    sure, out = set(fixed), list(_made_examples(text, fixed))
    spans = [(0, *m.span()) for m in _WRITTEN_OUT.finditer(text)] + [s for s in fixed if s[0] == 0]
    for m in _NUMBER.finditer(text):
        groups = re.findall("[0-9]+", m[0])
        address = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
        spans += [(kind, *m.span()) for kind in (1, 2, 3) if kind != 1 or address]
    begins, ends = _covered(fixed)
    for kind, start, end in spans:
        last = bisect_left(begins, end) - 1  # of the covered parts that begin before the span's end
        overlaps = last >= 0 and ends[last] > start
        known = (kind, start, end) in sure
        out.append({"kind": kind, "start": start, "end": end, "known": known, "overlaps": overlaps, "made": False, "features": _features(text, kind, start, end)})
    return out


def found_spans(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, key, fixed, candidates`` for each document; ``key`` tells texts under one id apart."""
    ship_package(df.sparkSession)
    text = text_or_empty(F.col(text_col))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    more = [("known", pa.bool_()), ("overlaps", pa.bool_()), ("made", pa.bool_()), ("features", pa.list_(pa.float64()))]
    kinds = pa.list_(pa.struct(span)), pa.list_(pa.struct(span + more))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, proposed = [], []
            for cell in batch.column(1):
                text = cell.as_py()
                spans = fixed_spans(text)
                fixed.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                proposed.append(candidates(text, spans))
            columns = [batch.column(0), batch.column(2), pa.array(fixed, kinds[0]), pa.array(proposed, kinds[1])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "fixed", "candidates"])

    kind = rows.schema["id"].dataType.simpleString()
    place = "kind: int, start: int, end: int"
    return rows.mapInArrow(
        run,
        f"id {kind}, key long, fixed array<struct<{place}>>, "
        f"candidates array<struct<{place}, known: boolean, overlaps: boolean, made: boolean, features: array<double>>>",
    )


def added_spans(found: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame | None:
    """``id, key, added`` for documents with spans that only the trees select; None without a model."""
    rows = found.select("id", "key", F.explode("candidates").alias("c")).select("id", "key", "c.*")
    rows = rows.withColumn("label", F.col("known").cast("double")).withColumn("vector", array_to_vector("features"))
    held = F.pmod(F.xxhash64(F.xxhash64("id", "start", "kind")), F.lit(4)) == 0
    kinds = ["kind", "label", "overlaps", "held", "features"]
    examples = rows.withColumn("held", held).groupBy(*kinds).agg(F.count(F.lit(1)).cast("double").alias("n"))
    examples = saved(examples.sort(*kinds), "candidates").withColumn("vector", array_to_vector("features"))
    training = examples.where("not held")
    labels, total = training.agg(F.countDistinct("label"), F.sum("n")).first()
    if labels < 2:
        return None
    leaf = min(LEAF_ROWS / total, 0.49)
    trees = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="n", maxIter=10, maxDepth=4, minWeightFractionPerNode=leaf, seed=1).fit(training)
    score = F.round(F.get(vector_to_array("probability"), F.lit(1)), 2).alias("score")
    steps = trees.transform(examples.where("held and not overlaps")).select("kind", "label", "n", score).groupBy("kind", "score").agg(
        F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("all")
    )
    thresholds: dict[int, float] = {}
    good: dict[int, float] = {}
    seen: dict[int, float] = {}
    for r in sorted(steps.collect(), key=lambda r: -r["score"]):  # 101 scores for each kind at most
        good[r["kind"]] = good.get(r["kind"], 0) + r["good"]
        seen[r["kind"]] = seen.get(r["kind"], 0) + r["all"]
        if good[r["kind"]] >= min_precision * seen[r["kind"]]:
            thresholds[r["kind"]] = r["score"]
    if not thresholds:
        return None
    passes = F.lit(False)
    for kind, threshold in thresholds.items():
        passes = passes | ((F.col("kind") == kind) & (F.col("score") >= threshold))
    chosen = trees.transform(rows.where("not overlaps and not made")).select("id", "key", "kind", "start", "end", score).where(passes)
    # Candidates of one place differ in kind only: the best score wins.
    best = chosen.groupBy("id", "key", "start", "end").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    return best.groupBy("id", "key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))

    def one(span: Column) -> Column:
        return F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])

    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def _number_of(kind: int) -> Column:
    """How many of the fixed spans are of one kind."""
    return F.size(F.filter("fixed", lambda span: span["kind"] == kind)).cast("long")


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Each document's id, counts and digest of the fixed spans, and ``spans``, all of them as text."""
    found = saved(found_spans(df, id_col, text_col), "personal-data")
    added = added_spans(found, **options)
    rows = found.select("id", "key", "fixed").dropDuplicates(["id", "key"])
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if added is None:
        rows = rows.withColumn("added", nothing)
    else:
        added = added.withColumnsRenamed({"id": "added_id", "key": "added_key"})
        same = F.col("id").eqNullSafe(F.col("added_id")) & (F.col("key") == F.col("added_key"))
        rows = rows.join(added, same, "left").withColumn("added", F.coalesce("added", nothing))
    return rows.select(
        F.col("id").alias(id_col),
        *[_number_of(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
        F.sha2(_written(F.col("fixed")), 256).alias("base_sha256"),
        _written(F.concat("fixed", "added")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the documents hold personal data."""
    return personal_data(read_table(spark, base_dir, "documents"))
