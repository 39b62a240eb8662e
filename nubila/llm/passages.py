"""Removing passages that repeat across documents.

Texts are cut into paragraphs at places that depend on the nearby words only: a
cut lies before a word whose hash is the smallest among its neighbours.  A
passage copied into the middle of another text therefore has the same paragraphs
there, whatever surrounds it.  Each paragraph gets MinHash bands over its
five-word shingles, one value per band for high recall.  Paragraphs that share a
band and may be similar by a small sketch are compared by the exact Jaccard similarity of their shingles, and
connected components of similar ones form the groups of which the first
occurrence (smallest id, then position) stays.  Removed paragraphs that touch are
joined, and both ends are then extended over the words that equal those beside the
text that stays, so that the edges of a repeat go as well.

Passages cut this way are short, so that a changed word or two makes them differ.
The paragraphs that the author wrote (blocks between blank lines, or lines in a text
without blank lines) are therefore compared in the same way, but only with each
other.  They go first: a shorter passage inside a removed one is not the one that
stays if there is another.

Texts are large and shuffles costly, so texts are read four times instead of
writing down what only some paragraphs need: for the band values, for the places of
paragraphs with a repeated value, for the shingles of those to compare, and for the
words around the passages found.  A bitmap of fixed size tells each pass which
paragraphs matter.  It lets a few others through, which changes no result.

Defined cases: a null text counts as empty; texts and paragraphs under
``MIN_WORDS`` words have nothing to remove; A-Z and a-z are equal; repeats within
one document are removed too; rows that repeat an id count as one document, of
which equal places stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nubila.llm.common import SPACES, saved, text_or_empty
from nubila.llm.components import connected_components
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 8
REACH = MIN_WORDS - 1  # words on either side that decide about a cut
BANDS = 3
FILTER_BITS = 1 << 28  # 32 MB
CROWD = 1000  # paragraphs of a band that are compared pair by pair
PIVOTED = 3  # paragraphs of which every pair has the lowest or the highest one
SLICE_BYTES = 2_000_000

_BITMAP_BITS = 32768  # of one bucket of Spark's bitmap functions
_AFTER = 1 << 27
_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, BANDS + SHINGLE_WORDS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True


def _mixed(x: np.ndarray, by: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * by
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray, doc_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (bytes) and hash of every word; a document's start ends the word before."""
    inside = ~_IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[doc_starts] = True
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIERS[-1], np.uint64))
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    values = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return starts, ends, _mixed(np.add.reduceat(values, firsts), _MULTIPLIERS[-2])


def _cuts(hashes: np.ndarray, row: np.ndarray, text_first: np.ndarray, text_last: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a paragraph: text starts and local minima among words of the same text.

    Cuts are at least ``MIN_WORDS`` words apart and as far from a text's start and end,
    so every word of a longer text is in a paragraph that can be compared.
    """
    n, at = len(hashes), np.arange(len(hashes))
    least = (at - text_first >= MIN_WORDS) & (text_last - at >= MIN_WORDS)
    for d in range(1, min(REACH, n - 1) + 1):
        apart = row[d:] != row[:-d]
        least[d:] &= apart | (hashes[d:] < hashes[:-d])
        least[: n - d] &= apart | (hashes[: n - d] <= hashes[d:])
    return np.flatnonzero(least | (at == text_first))


def _written_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, text_first: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a block, or a line in texts without blank lines."""
    lines = np.concatenate(([0], np.cumsum(data == ord("\n"))))
    breaks = np.zeros(len(starts), np.int64)
    breaks[1:] = lines[starts[1:]] - lines[ends[:-1]]
    begins_text = text_first == np.arange(len(starts))
    breaks[begins_text] = 0
    blocks = np.zeros(int(row[-1]) + 1, bool)
    blocks[row[breaks > 1]] = True
    return np.flatnonzero((breaks > blocks[row]) | begins_text)


class Paragraphs:
    """The words of some texts and the paragraphs that they form, cut and written ones."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = [text.encode("utf-8", "replace") for text in texts.to_pylist()]
        self.data = np.frombuffer(b"".join(encoded).lower(), np.uint8)  # of bytes: A-Z only
        self.offsets = np.cumsum([0, *map(len, encoded)])
        self.starts, self.ends, self.hashes = _words(self.data, self.offsets[:-1])
        self.word_row = np.searchsorted(self.offsets, self.starts, "right") - 1
        n = len(self.starts)
        firsts = np.flatnonzero(np.diff(self.word_row, prepend=-1))
        sizes = np.diff(np.append(firsts, n))
        self.text_first = np.repeat(firsts, sizes)
        self.text_last = self.text_first + np.repeat(sizes, sizes)
        cut = _cuts(self.hashes, self.word_row, self.text_first, self.text_last)
        written = _written_starts(self.data, self.starts, self.ends, self.word_row, self.text_first) if n else cut
        self.cut = np.append(cut, n)
        begin, stop = np.append(cut, written), np.append(self.cut[1:], np.append(written[1:], n))
        keep = stop - begin >= MIN_WORDS
        self.written = (np.arange(len(begin)) >= len(cut))[keep]
        self.begin, self.stop = begin[keep], stop[keep]
        self.row = self.word_row[self.begin]
        # Shingles of all words; each paragraph uses those that lie inside it.
        shingles = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
        for j in range(SHINGLE_WORDS):
            shingles += self.hashes[j : j + len(shingles)] * _MULTIPLIERS[j]
        self.shingles = shingles
        self.count = self.stop - self.begin - SHINGLE_WORDS + 1
        self.apart = self.written * _MULTIPLIERS[0]  # the two kinds share no band and no hash

    def _own(self) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of all paragraphs in a row, and where each paragraph's begin."""
        own_starts = np.cumsum(self.count) - self.count
        return self.shingles[np.arange(int(self.count.sum())) - np.repeat(own_starts - self.begin, self.count)], own_starts

    def bands(self) -> list[np.ndarray]:
        """The smallest mixed shingle of each paragraph, for each band."""
        own, own_starts = self._own()
        if not len(own):
            return [np.zeros(0, np.int64)] * BANDS
        least = [np.minimum.reduceat(_mixed(own, _MULTIPLIERS[SHINGLE_WORDS + b]), own_starts) for b in range(BANDS)]
        return [(value ^ self.apart).view(np.int64) >> 24 for value in least]

    def hash(self) -> np.ndarray:
        """A hash of each paragraph's words in their order."""
        own, own_starts = self._own()
        if not len(own):
            return np.zeros(0, np.int64)
        place = (np.arange(len(own)) - np.repeat(own_starts, self.count)).astype(np.uint64)
        return (np.add.reduceat(_mixed(own + place, _MULTIPLIERS[-1]), own_starts) ^ self.apart).view(np.int64)

    def sketches(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of different shingles of some paragraphs, and 64 bits of which each shingle flips one.

        Two paragraphs differ in at least as many shingles as their sketches in bits.
        """
        begin, count = self.begin[which], self.count[which]
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(begin)), count)
        own = self.shingles[np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - begin, count)]
        different = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (own >> np.uint64(32)))
        sizes = np.bincount((different >> np.uint64(32)).astype(np.int64), minlength=len(begin))
        flips = np.uint64(1) << (_mixed(different & np.uint64(0xFFFFFFFF), _MULTIPLIERS[0]) >> np.uint64(58))
        return sizes.astype(np.int32), np.bitwise_xor.reduceat(flips, np.cumsum(sizes) - sizes).view(np.int64)

    def letters(self) -> np.ndarray:
        """Code points before each byte."""
        return np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))


def _bits(values: np.ndarray) -> np.ndarray:
    return values & (FILTER_BITS - 1)


def _has(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _bitmap(bits: DataFrame) -> Callable[[], np.ndarray]:
    """Sends the set ``bit`` numbers to all tasks; the size is fixed at ``FILTER_BITS``."""
    number = F.col("bit") + 1
    buckets = bits.groupBy(F.bitmap_bucket_number(number)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)))
    whole = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, part in buckets.toLocalIterator():
        whole[bucket - 1] = np.frombuffer(part, np.uint8)
    sent = bits.sparkSession.sparkContext.broadcast(whole.tobytes())
    return lambda: np.frombuffer(sent.value, np.uint8)


def band_bits(found: Paragraphs, keys: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, dict]:
    """How often each bit of a band value occurs."""
    bits, n = np.unique(_bits(np.concatenate(found.bands())), return_counts=True)
    return np.zeros(len(bits), np.int64), {"bit": bits, "n": n}


def places(found: Paragraphs, keys: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, dict]:
    """Place, hash and sketch of the paragraphs of which the bitmap has a band value, with those values."""
    bands = found.bands()
    shared = [_has(bitmap, _bits(band)) for band in bands]
    hit = np.any(shared, axis=0)
    begin, stop, letters = found.begin[hit], found.stop[hit], found.letters()
    sizes, sketches = found.sketches(hit)
    base, zero = letters[found.offsets[found.row[hit]]], found.text_first[begin]
    return found.row[hit], {
        "first": (begin - zero).astype(np.int32),
        "last": (stop - zero).astype(np.int32),
        "start": (letters[found.starts[begin]] - base).astype(np.int32),
        "end": (letters[found.ends[stop - 1]] - base).astype(np.int32),
        "written": found.written[hit],
        "paragraph": found.hash()[hit],
        "size": sizes,
        "sketch": sketches,
        **{f"band{b}": pa.array(band[hit], mask=~own[hit]) for b, (band, own) in enumerate(zip(bands, shared))},
    }


def shingle_sets(found: Paragraphs, keys: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, dict]:
    """The shingles of the paragraphs that the bitmap has, once for equal ones."""
    names, at = np.unique(found.hash(), return_index=True)
    hit = _has(bitmap, _bits(names))
    short = (found.shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
    sets = [np.unique(short[b : b + n]) for b, n in zip(found.begin[at[hit]], found.count[at[hit]])]
    return found.row[at[hit]], {"paragraph": names[hit], "shingles": pa.array(sets, pa.list_(pa.int32()))}


def surroundings(found: Paragraphs, keys: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, dict]:
    """The words before and after those borders of paragraphs that the bitmap has, the nearest first.

    They reach over the next cut paragraph and ``REACH`` words more: a repeat that goes
    on from there holds all of that paragraph, which is then found by itself.  ``near`` has
    four bytes of each word's hash, ``grown`` how many characters it adds to a passage.
    """
    short, letters = (found.hashes >> np.uint64(32)).astype("<u4"), found.letters()
    rows, ats, afters, near, grown = [], [], [], [], []
    for after, border in ((False, np.unique(found.begin)), (True, np.unique(found.stop))):
        own = border - after  # a word of the text
        row, at = found.word_row[own], border - found.text_first[own]
        hit = _has(bitmap, _bits(keys[row] ^ at ^ (_AFTER * after)))
        for b, w, r, a in zip(border[hit], own[hit], row[hit], at[hit]):
            if after:
                to = found.cut[min(np.searchsorted(found.cut, b, "right"), len(found.cut) - 1)] + REACH
                words = np.arange(b, min(to, found.text_last[w]))
                size = letters[found.ends[words]] - letters[found.ends[b - 1]]
            else:
                to = found.cut[max(np.searchsorted(found.cut, b, "left") - 1, 0)] - REACH
                words = np.arange(b - 1, max(to, found.text_first[w]) - 1, -1)
                size = letters[found.starts[b]] - letters[found.starts[words]]
            if len(words):
                rows.append(r)
                ats.append(a)
                afters.append(after)
                near.append(short[words].tobytes())
                grown.append(size.astype("<u4").tobytes())
    return np.array(rows, np.int64), {
        "at": np.array(ats, np.int32),
        "after": np.array(afters, bool),
        "near": pa.array(near, pa.binary()),
        "grown": pa.array(grown, pa.binary()),
    }


_COLUMNS = {
    band_bits: "bit long, n long",
    places: "first int, last int, start int, end int, written boolean, paragraph long, size int, sketch long, " + ", ".join(f"band{b} long" for b in range(BANDS)),
    shingle_sets: "paragraph long, shingles array<int>",
    surroundings: "at int, after boolean, near binary, grown binary",
}


def _read(docs: DataFrame, what: Callable, bitmap: Callable[[], np.ndarray] | None = None) -> DataFrame:
    """Applies one of the functions above to all texts of ``docs(id, key, text)``, some megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap() if bitmap else np.zeros(0, np.uint8)
        for batch in batches:
            ids, keys, texts = batch.columns
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(sizes):
                before = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
                found = Paragraphs(texts.slice(at, to - at))
                row, columns = what(found, keys.slice(at, to - at).to_numpy(), bits)
                own = ids.slice(at, to - at).take(pa.array(row))
                at = to
                yield pa.RecordBatch.from_arrays([own, *[pa.array(v) for v in columns.values()]], ["id", *columns])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {_COLUMNS[what]}")


def _alike(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Those of the different ``pairs(a, b)`` that share enough shingles."""
    a = shingles.select(F.col("paragraph").alias("a"), F.col("shingles").alias("of_a"))
    b = shingles.select(F.col("paragraph").alias("b"), F.col("shingles").alias("of_b"))
    small, large = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    both = pairs.distinct().join(a, "a").join(b, "b").where(small >= similarity * large)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _may_be_alike(a: Callable[[str], Column], b: Callable[[str], Column], similarity: float) -> Column:
    """Whether two paragraphs can be similar by their sizes and sketches; true for all that are."""
    sizes = a("size") + b("size")
    differ = F.greatest(F.bit_count(a("sketch").bitwiseXOR(b("sketch"))), F.abs(a("size") - b("size")))
    return differ * (1 + similarity) <= sizes * (1 - similarity) + 1e-6


def _grouped(keyed: DataFrame, similarity: float) -> DataFrame:
    """Paragraphs under each shared key, with the key's lowest and highest paragraph where those may be similar.

    Up to ``PIVOTED`` paragraphs have no other pairs; of so few, only those with such a pair are returned.
    """
    keyed = keyed.repartition("key")
    own = F.struct("paragraph", "size", "sketch")
    ends = keyed.groupBy("key").agg(F.min(own).alias("low"), F.max(own).alias("high"), F.count(F.lit(1)).alias("n"))

    def end(name: str) -> Column:
        return F.when(_may_be_alike(F.col, lambda c: F.col(name)[c], similarity), F.col(name)["paragraph"]).alias(name)

    both = keyed.join(ends.where("n > 1"), "key").select("key", "paragraph", "size", "sketch", "n", end("low"), end("high"))
    return saved(both.where((F.col("n") > PIVOTED) | (F.col("low") != F.col("paragraph")) | (F.col("high") != F.col("paragraph"))), "paragraphs-by-key")


def _to_ends(grouped: DataFrame) -> DataFrame:
    """The pairs of each paragraph ``a`` with the lowest and highest one ``b`` of its keys."""
    return grouped.select(F.col("paragraph").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")


def _links(grouped: DataFrame, shingles: DataFrame, similarity: float, largest: int | None = None) -> DataFrame:
    """Pairs that connect all similar paragraphs with a common key.

    Two that are both similar to the lowest or both to the highest one are connected by it.
    All others are compared with each other, unless the key has over ``largest`` paragraphs.
    """
    near = saved(_alike(_to_ends(grouped), shingles, similarity), "near-paragraphs")
    many = grouped.where(F.col("n") > PIVOTED)
    if largest is not None:
        many = many.where(F.col("n") <= largest)
    ends = F.inline(F.array(F.struct(F.col("low").alias("b"), F.lit(1).alias("end")), F.struct(F.col("high").alias("b"), F.lit(2).alias("end"))))
    to_end = many.select("key", "paragraph", "size", "sketch", ends).where("b is not null").withColumnRenamed("paragraph", "a")
    linked = to_end.where("a = b").unionByName(to_end.where("a != b").join(near, ["a", "b"], "left_semi"))
    columns = ["key", "paragraph", "size", "sketch", "end"]
    marked = many.withColumn("end", F.lit(0)).select(*columns).unionByName(linked.withColumnRenamed("a", "paragraph").select(*columns))
    marked = marked.repartition("key").groupBy("key", "paragraph", "size", "sketch").agg(F.bit_or("end").alias("ends"))
    other = marked.select(*[F.col(c).alias(f"b_{c}") for c in ("key", "paragraph", "size", "sketch", "ends")])
    apart = F.col("ends").bitwiseAND(F.col("b_ends")) == 0
    possible = _may_be_alike(F.col, lambda c: F.col(f"b_{c}"), similarity)
    met = (F.col("key") == F.col("b_key")) & (F.col("paragraph") > F.col("b_paragraph")) & apart & possible
    others = marked.join(other, met).select(F.col("paragraph").alias("a"), F.col("b_paragraph").alias("b"))
    return near.union(saved(_alike(others, shingles, similarity), "other-near-paragraphs"))


def _rarest(shingles: DataFrame, similarity: float) -> DataFrame:
    """Each paragraph under its rarest shingles, as many as it takes for similar ones to share one."""
    own = ["paragraph", "size", "sketch"]
    each = shingles.select(*own, F.explode("shingles").alias("key"))
    counts = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = each.join(counts, "key").groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("s"))
    enough = F.size("s") - F.ceil(similarity * F.size("s") - 1e-6).cast("int") + 1
    return ranked.select(*own, F.explode(F.slice("s", F.lit(1), enough)).alias("s")).where("s.n > 1").select(*own, F.col("s.key").cast("long").alias("key"))


def similar_paragraphs(rows: DataFrame, read_shingles: Callable[[DataFrame], DataFrame], similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``(a, b)`` that connect all paragraphs that share a band and enough shingles.

    Many paragraphs can share a band through one common phrase.  More than ``CROWD`` of
    them are not paired by band but by their rarest shingles.
    """
    bands = [f"band{b}" for b in range(BANDS)]
    texts = rows.groupBy("paragraph").agg(*[F.min(c).alias(c) for c in ("size", "sketch", *bands)])
    # Bands differ in how they mix shingles, so a value is a key without its band's number.
    grouped = _grouped(texts.select("paragraph", "size", "sketch", F.explode(F.array_distinct(F.array(*bands))).alias("key")).where("key is not null"), similarity)
    compared = _to_ends(grouped).select(F.explode(F.array("a", "b")).alias("paragraph"))
    compared = compared.union(grouped.where(F.col("n") > PIVOTED).select("paragraph"))
    shingles = saved(read_shingles(compared), "paragraph-shingles")
    near = _links(grouped, shingles, similarity, CROWD)
    crowd = saved(grouped.where(F.col("n") > CROWD).select("paragraph", "size", "sketch").distinct(), "crowded-paragraphs")
    if not crowd.isEmpty():
        near = near.union(_links(_grouped(_rarest(shingles.join(crowd, "paragraph"), similarity), similarity), shingles, similarity))
    return near


def _repeats(placed: DataFrame) -> DataFrame:
    """All but the first paragraph of each component, with the place of the first."""
    keep = F.min(F.struct("lost", "id", "first", "last", "start")).alias("keep")
    first = placed.groupBy("component").agg(keep, F.count(F.lit(1)).alias("n")).where("n > 1")
    stays = F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("first") == F.col("keep.first"))
    place = F.struct("keep.id", "keep.first", "keep.last", "keep.start", "component")
    return placed.join(first, "component").where(~stays).select("id", "first", "last", "start", "end", place.alias("keep"))


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a document that touch or overlap as one; ``keep`` belongs to its first and ``keep_end`` to its last."""
    in_order = Window.partitionBy("id").orderBy("first", F.desc("last"), "keep")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("fresh", F.when(F.col("first") <= reached, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("id", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min(F.struct("first", -F.col("last"), "keep"))["keep"].alias("keep"),
        F.max(F.struct("last", -F.col("first"), "keep"))["keep"].alias("keep_end"),
    ).drop("run")


def _equal_words(a: bytes, b: bytes) -> int:
    """How many four-byte hashes two strings have in common from their start."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differs & -differs).bit_length() - 1) // 32 if differs else n // 4


def _growth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and characters by which one end of a passage grows, and characters of the text that stays."""
    for batch in batches:
        room, near, grown, k_near, k_grown = (column.to_pylist() for column in batch.columns[3:])
        words = [min(_equal_words(a, b), r) for a, b, r in zip(near, k_near, room)]
        sizes = [[int.from_bytes(s[4 * n - 4 : 4 * n], "little") if n else 0 for s, n in zip(side, words)] for side in (grown, k_grown)]
        columns = [*batch.columns[:3], *[pa.array(c, pa.int32()) for c in (words, *sizes)]]
        yield pa.RecordBatch.from_arrays(columns, ["id", "first", "after", "words", "size", "keep_size"])


def _extended(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Grows both ends of each passage over the words that equal those around the text that stays."""
    same = F.col("id").eqNullSafe(F.col("keep.id"))
    room = F.when(same, F.greatest(F.col("first") - F.col("keep.last"), F.lit(0))).otherwise(F.lit((1 << 31) - 1))
    no_limit = F.lit((1 << 31) - 1)
    before = F.struct(F.lit(False).alias("after"), F.col("first").alias("at"), F.col("keep.id").alias("k_id"), F.col("keep.first").alias("k_at"), room.alias("room"))
    after = F.struct(F.lit(True).alias("after"), F.col("last").alias("at"), F.col("keep_end.id").alias("k_id"), F.col("keep_end.last").alias("k_at"), no_limit.alias("room"))
    ends = saved(runs.select("id", "first", F.inline(F.array(before, after))), "passage-ends")

    def bit(id_col: str, at: str) -> Column:
        value = F.xxhash64(id_col).bitwiseXOR(F.col(at).cast("long")).bitwiseXOR(F.when(F.col("after"), _AFTER).otherwise(0).cast("long"))
        return value.bitwiseAND(F.lit(FILTER_BITS - 1).cast("long")).alias("bit")

    wanted = _bitmap(ends.select(F.explode(F.array(bit("id", "at"), bit("k_id", "k_at"))).alias("bit")))
    around = saved(_read(docs, surroundings, wanted).dropDuplicates(["id", "at", "after"]), "surroundings")
    kept = around.select(F.col("id").alias("k_id"), F.col("at").alias("k_at"), "after", F.col("near").alias("k_near"), F.col("grown").alias("k_grown"))
    both = ends.join(around, ["id", "at", "after"]).join(kept, ["k_id", "k_at", "after"])
    kind = docs.schema["id"].dataType.simpleString()
    grown = both.select("id", "first", "after", "room", "near", "grown", "k_near", "k_grown").mapInArrow(
        _growth, f"id {kind}, first int, after boolean, words int, size int, keep_size int"
    )

    def side(after: bool) -> Column:
        return F.max(F.when(F.col("after") == after, F.struct("words", "size", "keep_size")))

    grown = grown.groupBy("id", "first").agg(side(False).alias("b"), side(True).alias("a"))

    def more(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0))

    return runs.join(grown, ["id", "first"], "left").select(
        "id",
        (F.col("first") - more("b.words")).alias("first"),
        (F.col("last") + more("a.words")).alias("last"),
        (F.col("start") - more("b.size")).alias("start"),
        (F.col("end") + more("a.size")).alias("end"),
        F.col("keep").withField("start", F.col("keep.start") - more("b.keep_size")).alias("keep"),
    )


def repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per passage to remove, with the place of the text that stays.

    Columns: the id, ``start`` and ``end`` (code points, end exclusive), ``words``,
    ``keep_id``, ``keep_start`` and ``component``.  Passages of a document do not overlap.
    If one repeats parts of several documents, the last three tell of its first part.
    """
    ship_package(df.sparkSession)
    docs = df.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), text_or_empty(F.col(text_col)).alias("text"))
    repeated = _read(docs, band_bits).groupBy("bit").agg(F.sum("n").alias("n")).where("n > 1")
    rows = saved(_read(docs, places, _bitmap(repeated)), "shared-paragraphs")

    def read_shingles(wanted: DataFrame) -> DataFrame:
        bits = wanted.select(F.col("paragraph").bitwiseAND(F.lit(FILTER_BITS - 1).cast("long")).alias("bit"))
        return _read(docs, shingle_sets, _bitmap(bits)).groupBy("paragraph").agg(F.first("shingles").alias("shingles"))

    parts = connected_components(similar_paragraphs(rows, read_shingles, similarity))
    places_only = rows.drop("size", "sketch", *[f"band{b}" for b in range(BANDS)])
    copied = rows.groupBy(F.col("paragraph").alias("node")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alone = copied.join(parts, "node", "left_anti").select("node", F.col("node").alias("component"))
    placed = places_only.join(parts.union(alone), places_only.paragraph == F.col("node"))
    placed = saved(placed.select("id", "first", "last", "start", "end", "written", "component"), "places-of-repeats")
    whole = saved(_repeats(placed.where("written").withColumn("lost", F.lit(False))), "repeated-paragraphs")
    gone = whole.groupBy(F.col("id").alias("gone_id")).agg(F.collect_list(F.struct("first", "last")).alias("gone"))
    inside = F.exists("gone", lambda g: (g["first"] < F.col("last")) & (F.col("first") < g["last"]))
    pieces = placed.where("not written").join(gone, F.col("id").eqNullSafe(F.col("gone_id")), "left")
    pieces = pieces.withColumn("lost", F.coalesce(inside, F.lit(False))).drop("gone_id", "gone")
    runs = saved(_joined(whole.unionByName(_repeats(pieces))), "repeated-passages")
    return _joined(_extended(runs, docs)).select(
        F.col("id").alias(id_col),
        F.col("start").cast("long"),
        F.col("end").cast("long"),
        (F.col("last") - F.col("first")).cast("long").alias("words"),
        F.col("keep.id").alias("keep_id"),
        F.col("keep.start").cast("long").alias("keep_start"),
        F.col("keep.component").alias("component"),
    )


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the documents that repeat an earlier one."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
