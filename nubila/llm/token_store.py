"""Token ids of documents in a bit-packed block format.

A store is a Parquet table with one row per block of consecutive documents::

    part, block      order of the blocks; ids ascend over the whole store
    width            bits per token id, the least that hold the vocabulary
    doc_ids          the documents of the block
    offsets          where each document's ids start in the block, and the end
    packed           all ids of the block, ``width`` bits each, lowest bit first

Every id has a fixed place, so a reader gets at any document with its offset and
unpacks blocks with numpy.  A block ends once it has ``BLOCK_IDS`` ids, always
after a whole document.

Words are encoded once per Python worker and looked up afterwards; the vocabulary files
this is for never join characters across white space, so the ids are those of
the whole text.

Defined cases: a null text counts as empty and has the end id only; rows that
repeat an id follow each other in the order of their texts.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nubila.llm.common import saved, text_or_empty
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

BLOCK_IDS = 1 << 18
END_ID = 1
LEARN_CHARACTERS = 1_000_000  # of texts whose new words are encoded together
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split(), but characters with ids to the tokenizer
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")
# Letters with one form each, which the tokenizer only turns to lower case and spells as bytes.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_LETTERS = re.compile(f"[{_LATIN}]+")
_LETTERS_AND_MARKS = re.compile(f"([{_LATIN}]+)([.,;:!?*&%$#]*)")
# Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_OTHERS)}
KNOWN_WORDS = 600_000  # held by a worker; more are encoded anew


def split_words(text: str) -> list[str]:
    """The words of a text, split at what the tokenizer takes for white space."""
    return _WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


def packed(ids: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpacked(data: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids ``start`` to ``end`` of a block, without unpacking what lies before."""
    first = start * width // 8
    raw = np.frombuffer(data, np.uint8, count=(end * width + 7) // 8 - first, offset=first)
    skip = start * width - 8 * first
    bits = np.unpackbits(raw, bitorder="little")[skip : skip + (end - start) * width].reshape(-1, width)
    full = np.zeros((end - start, 32), np.uint8)
    full[:, :width] = bits
    return np.packbits(full, axis=1, bitorder="little").view("<u4").reshape(-1)


class WordEncoder:
    """Ids of texts, from a vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        """Runs the tokenizer's steps on one word, which takes less than encoding it as a text."""
        steps = self.tokenizer
        if "<|" in word:  # may hold a special token
            ids = steps.encode(word, add_special_tokens=False).ids
        elif _LETTERS.fullmatch(word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [t.id for t in self.merges.tokenize(spelled)]
        else:
            parts = steps.pre_tokenizer.pre_tokenize_str(steps.normalizer.normalize_str(word))
            ids = [t.id for part, _ in parts for t in self.merges.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, texts: list[list[str]]) -> None:
        """Encodes the words of some split texts that are not known yet.

        The tokenizer lower-cases and splits letters from punctuation, so a word
        of Latin letters and a few marks is put together from its two parts.
        """
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [word for word in set().union(*texts) if word not in known]
        parts = {word: (m[1].lower(), m[2]) for word in new if (m := _LETTERS_AND_MARKS.fullmatch(word))}
        for word in {x for both in parts.values() for x in both}.union(word for word in new if word not in parts):
            if word not in known:
                known[word] = self._word_ids(word) if word else b""
        for word, (letters, marks) in parts.items():
            known[word] = known[letters] + known[marks]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        held, characters = [], 0
        for text in chain(texts, [None]):
            if held and (text is None or characters + len(text) > LEARN_CHARACTERS):
                self.learn(held)
                for words in held:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
                held, characters = [], 0
            if text is not None:
                held.append(split_words(text))
                characters += len(text)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which keeps the words it knows."""
    return WordEncoder(path)


def write_store(df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encodes all texts and writes the store in the shared folder; returns its rows."""
    from tokenizers import Tokenizer

    ship_package(df.sparkSession)
    width = max(1, (max(Tokenizer.from_file(vocabulary).get_vocab_size() - 1, end_id)).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, block = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids, offsets, pieces = [], [0], []

        def flush() -> pa.RecordBatch:
            row = {
                "part": part,
                "block": block,
                "width": width,
                "doc_ids": list(ids),
                "offsets": list(offsets),
                "packed": packed(np.concatenate(pieces), width),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, found in zip(batch.column(0), encoder.encode(texts)):
                pieces += [found, np.array([end_id], "<u4")]
                ids.append(doc_id.as_py())
                offsets.append(offsets[-1] + len(pieces[-2]) + 1)
                if offsets[-1] >= BLOCK_IDS:
                    yield flush()
                    block, ids, offsets, pieces = block + 1, [], [0], []
        if ids:
            yield flush()

    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())]
    )
    rows = df.select(F.col(id_col).cast("long").alias("id"), text_or_empty(F.col(text_col)).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(
        ordered.mapInArrow(run, "part int, block int, width int, doc_ids array<long>, offsets array<long>, packed binary"), "token-store"
    )


def stored_documents(store: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``, read from the store."""
    ship_package(store.sparkSession)
    blocks = store.select("part", "block", F.element_at("offsets", -1).alias("ids"))
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    starts = blocks.select("part", "block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"])
                ids = unpacked(row["packed"], row["width"], 0, int(offsets[-1]))
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                n = len(crcs)
                columns = [np.full(n, row["part"]), np.full(n, row["block"]), row["doc_ids"], offsets[:-1], np.diff(offsets), crcs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), *[pa.int64()] * 4])],
                    ["part", "block", "id", "at", "n_tokens", "ids_crc32"],
                )

    documents = store.mapInArrow(run, "part int, block int, id long, at long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "block"]).select(
        F.col("id").alias(id_col), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the tokens of all documents and reads them back.

    ``folder`` holds the vocabulary files; by default ``TOKENIZER_DIR`` names it.
    """
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return stored_documents(write_store(read_table(spark, base_dir, "documents"), vocabulary))
