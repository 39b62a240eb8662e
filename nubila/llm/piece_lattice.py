"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces that match a text form a lattice.  A forward Viterbi pass gives the
best score up to every position; these scores are exact heuristics for an A*
search backwards from the end, which therefore yields segmentations from the
best downwards without exploring others.

No piece of the model goes on after a letter into the next word, so the lattice
of a text is a chain of short ones.  Those are solved once per Python worker for each
word, and the n best of a text combine the words with the least losses.  The forward
pass takes all new words of one length together with numpy; the search backwards
runs on the few words where the n best of a text differ.

Scores are those of the model's pieces.  A character without a piece costs ten
more than the worst piece and becomes its UTF-8 bytes.

Defined cases: a null text counts as empty and has no pieces; the character
``U+2581``, which stands for the space in pieces, is decoded as a space; equal
scores are ordered by where the segmentations differ; repeated rows are encoded
alike.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import text_or_empty
from nubila.shipping import ship_package
from nubila.sources.tables import read_table

SPACE = "▁"
BEST = 3
KNOWN_WORDS = 200_000  # held by a worker; more are solved anew
BATCH_IDS = 2_000_000
SOLVE_CHARS = 1_000_000  # of texts whose words are solved together
GRID_CELLS = 1_000_000  # of lattices held at once
LONGEST = 40  # letters of words that numpy solves

# Ids and score of the best segmentation; score and changes ``(at, drop, ids)`` of the next best.
Encoded = tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, list[int]]]]]]

_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceTable:
    """Finds the pieces in many words at once by their hashes."""

    FACTOR, SPREAD, BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), 20

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        names = [name for name in pieces if len(name) <= LONGEST]
        self.longest = max(map(len, names))
        keys = np.zeros(len(names), np.uint64)
        for i, name in enumerate(names):
            keys[i : i + 1] = self._hashes(np.array([[ord(c)] for c in name], np.uint64))
        order = np.argsort(keys)
        self.keys = keys[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have one hash")
        self.scores = np.array([pieces[name][0] for name in names])[order]
        self.ids = np.array([pieces[name][1] for name in names], np.int32)[order]
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self._slots(self.keys)] = True

    def _hashes(self, letters: np.ndarray) -> np.ndarray:
        out = np.zeros(letters.shape[1:], np.uint64)
        for letter in letters:
            out = self._longer(out, letter)
        return out

    def _longer(self, hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        mixed = (hashes + letters + np.uint64(1)) * self.FACTOR
        return mixed ^ (mixed >> np.uint64(29))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * self.SPREAD) >> np.uint64(64 - self.BITS)

    def lattices(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces in words of one length, by size - 1, start and word; no piece: minus infinity."""
        n = len(words[0])
        letters = np.array(words, f"<U{n}").view(np.uint32).reshape(-1, n).T.astype(np.uint64)
        sizes = min(n, self.longest)
        scores = np.full((sizes, n, len(words)), -np.inf)
        ids = np.zeros(scores.shape, np.int32)
        hashes = np.zeros_like(letters)
        for k in range(sizes):
            hashes = self._longer(hashes[: n - k], letters[k:])
            start, word = np.nonzero(self.seen[self._slots(hashes)])
            found = hashes[start, word]
            place = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            real = self.keys[place] == found
            start, word, place = start[real], word[real], place[real]
            scores[k, start, word], ids[k, start, word] = self.scores[place], self.ids[place]
        return scores, ids


class PieceModel:
    """The pieces of a SentencePiece model file and the searches over them."""

    def __init__(self, path: str, best: int = BEST):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.best = best
        self.names = [model.id_to_piece(i) for i in size]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in size if model.is_byte(i)}
        self.byte_values = {i: value for value, i in self.byte_ids.items()}
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {self.names[i]: (model.get_score(i), i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", name, re.S) for name in self.pieces):
            raise ValueError("a piece goes beyond a word")
        # Each beginning of a piece, with the piece's score and id where it is one itself.
        self.starts = {name[:k]: None for name in self.pieces for k in range(1, len(name))} | self.pieces
        self.unknown = min(s for s, _ in self.pieces.values() if s > -1e8) - 10
        self.table = PieceTable(self.pieces)
        self.ways: dict[str, list[tuple[float, list[int]]]] = {}
        self._forget()

    def _forget(self) -> None:
        """Starts with no solved words.

        ``known`` numbers them.  By these numbers the arrays hold where the ids of the best
        segmentation start in ``flat``, their number and score, and what the second best loses.
        """
        self.known: dict[str, int] = {}
        self.flat, self.starts_at, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)
        self.ways.clear()

    def _forward(self, word: str) -> tuple[list[float], list[list[tuple[int, float, int]]]]:
        """Best score up to each position, and the pieces ``(start, score, id)`` that end there."""
        n, get = len(word), self.starts.get
        ends: list[list[tuple[int, float, int]]] = [[] for _ in range(n + 1)]
        best = [0.0, *[-1e300] * n]
        for i in range(n):
            so_far, single = best[i], False
            for j in range(i + 1, n + 1):
                piece = get(word[i:j], False)
                if piece is False:  # no piece goes on like this
                    break
                if piece is not None:
                    score, number = piece
                    single = single or j == i + 1
                    ends[j].append((i, score, number))
                    if so_far + score > best[j]:
                        best[j] = so_far + score
            if not single:
                ends[i + 1].append((i, self.unknown, -1))
                best[i + 1] = max(best[i + 1], so_far + self.unknown)
        return best, ends

    def _ids(self, word: str, path: tuple) -> list[int]:
        out: list[int] = []
        while path:
            start, piece, path = path
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[start].encode("utf-8", "replace")]
        return out

    def segmentations(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, best first: score and ids."""
        best, ends = self._forward(word)
        # Of equal scores, the path nearest to the start goes on first.
        queue, count, out = [(-best[-1], len(word), 0, 0.0, ())], 0, []
        while queue and len(out) < n:
            _, at, _, score, path = heapq.heappop(queue)
            if not at:
                out.append((score, self._ids(word, path)))
                continue
            for start, more, piece in ends[at]:
                count += 1
                heapq.heappush(queue, (-(score + more + best[start]), start, count, score + more, (start, piece, path)))
        return out

    def _best_two(self, word: str) -> tuple[list[int], float, float]:
        """Ids and score of the best segmentation, and what the second best loses."""
        best, ends = self._forward(word)
        n = len(word)
        rest = [-1e300] * n + [0.0]  # best score from each position to the end
        loss, total, path, at = 1e300, best[n], (), n
        for j in range(n, 0, -1):
            after = rest[j]
            used = None
            if j == at:  # on the best path
                used = max(ends[j], key=lambda e: best[e[0]] + e[1])
                at, path = used[0], (used[0], used[2], path)
            for edge in ends[j]:
                i, score, _ = edge
                if score + after > rest[i]:
                    rest[i] = score + after
                if edge is not used:
                    loss = min(loss, total - best[i] - score - after)
        return self._ids(word, path), total, loss

    def _solve(self, words: set[str]) -> None:
        new = words - self.known.keys()
        if self.known and len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        solved, alone = [], []
        for length, same in by_length.items():
            if length > LONGEST or len(same) < length:
                alone += same
                continue
            step = GRID_CELLS // length**2
            for k in range(0, len(same), step):
                together, *values, others = self._solve_together(same[k : k + step])
                solved.append((together, *values))
                alone += others
        if alone:
            ids, scores, losses = zip(*map(self._best_two, alone))
            solved.append((alone, np.concatenate([np.array(i, np.int32) for i in ids]), np.array([len(i) for i in ids]), np.array(scores), np.array(losses)))
        if solved:
            names, flat, sizes, scores, losses = zip(*solved)
            self.known.update(zip((word for some in names for word in some), range(len(self.known), len(self.known) + len(new))))
            self.flat = np.concatenate([self.flat, *flat])
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.starts_at = np.cumsum(self.sizes) - self.sizes
            self.scores = np.concatenate([self.scores, *scores])
            self.losses = np.concatenate([self.losses, *losses])

    def _solve_together(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Does what ``_best_two`` does for words of one length.

        Returns the solved words with all their ids, numbers of ids, scores and
        losses, and the words with characters that have no piece.
        """
        n = len(words[0])
        scores, ids = self.table.lattices(words)
        sizes = range(len(scores), 0, -1)  # of equal scores, the longest piece wins
        best = np.full((n + 1, len(words)), -1e300)
        rest, last = best.copy(), np.zeros((n + 1, len(words)), np.int64)
        best[0] = rest[n] = 0
        for end in range(1, n + 1):
            for size in sizes:
                if size <= end:
                    score = best[end - size] + scores[size - 1, end - size]
                    better = score > best[end]
                    best[end][better] = score[better]
                    last[end][better] = size
        for start in range(n - 1, -1, -1):
            for size in sizes:
                if start + size <= n:
                    np.maximum(rest[start], scores[size - 1, start] + rest[start + size], out=rest[start])
        # Walk the best paths back and take their pieces out of the lattices.
        path, count = np.zeros((len(words), n), np.int32), np.zeros(len(words), np.int64)
        whole = np.isfinite(scores[0]).all(axis=0)
        rows = np.flatnonzero(whole)
        at = np.full(len(rows), n)
        while len(rows):
            size = last[at, rows]
            at = at - size
            count[rows] += 1
            path[rows, n - count[rows]] = ids[size - 1, at, rows]
            scores[size - 1, at, rows] = -np.inf
            rows, at = rows[at > 0], at[at > 0]
        second = np.full(len(words), -1e300)
        for size in sizes:
            through = best[: n + 1 - size] + scores[size - 1, : n + 1 - size] + rest[size:]
            np.maximum(second, through.max(axis=0), out=second)
        used = np.arange(n) >= (n - count)[:, None]
        split = ([], [])
        for word, solved in zip(words, whole.tolist()):
            split[solved].append(word)
        return split[1], path[used], count[whole], best[n][whole], (best[n] - second)[whole], split[0]

    def words(self, text: str) -> list[str]:
        return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> Encoded:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[Encoded]:
        """Ids and score of the best segmentation of each text, and the next best ones.

        Each of these has its score and, as ``(at, drop, ids)``, the places where
        it has other ids than the best.
        """
        group, chars = [], 0
        for text in texts:
            group.append(self.words(text))
            chars += len(text)
            if chars >= SOLVE_CHARS:
                self._solve(set().union(*group))
                yield from map(self._joined, group)
                group, chars = [], 0
        self._solve(set().union(*group))
        yield from map(self._joined, group)

    def _joined(self, words: list[str]) -> Encoded:
        """The segmentations of a text from those of its words."""
        if not words:
            return np.zeros(0, np.int32), 0.0, []
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[numbers]
        before = np.cumsum(sizes) - sizes
        ids = self.flat[np.repeat(self.starts_at[numbers] - before, sizes) + np.arange(before[-1] + sizes[-1])]
        score = float(self.scores[numbers].sum())
        if self.best < 2:
            return ids, score, []
        # Only the words with the least losses can differ in the n best texts.
        losses, n = self.losses[numbers], min(self.best - 1, len(words))
        least = np.flatnonzero(losses <= np.partition(losses, n - 1)[n - 1])
        few = np.sort(least[np.argsort(losses[least], kind="stable")[:n]]).tolist()
        options = []
        for k in few:
            ways = self.ways.get(words[k])
            if ways is None:
                ways = self.ways[words[k]] = self.segmentations(words[k], self.best)
            options.append([(ways[0][0] - s, None if r == 0 else (k, way)) for r, (s, way) in enumerate(ways)])
        ranked = sorted(product(*options), key=lambda ways: sum(loss for loss, _ in ways))[1 : self.best]
        return ids, score, [
            (score - sum(loss for loss, _ in ways), [(int(before[w[0]]), int(sizes[w[0]]), w[1]) for _, w in ways if w])
            for ways in ranked
        ]

    def decode(self, ids: list[int]) -> str:
        names, values = self.names, self.byte_values
        if values.keys().isdisjoint(ids):
            text = "".join([names[i] for i in ids])
        else:
            raw = b"".join([bytes([values[i]]) if i in values else names[i].encode() for i in ids])
            text = raw.decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


@cache
def _model(path: str, best: int) -> PieceModel:
    """One model for all tasks of a Python worker, which keeps the words it solved."""
    return PieceModel(path, best)


def encoded(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """Each document's id, ``n_pieces``, ``ids``, ``score``, ``others`` (the next best) and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text again.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(id_col).alias("id"), text_or_empty(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    change = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model, best)
        for batch in batches:
            start, size, out = 0, 0, []
            texts, ahead = tee(text.as_py() for text in batch.column(1))  # never all texts of a batch at once
            for i, (text, (ids, score, others)) in enumerate(zip(texts, pieces.encode_all(ahead))):
                same = pieces.decode(ids.tolist()) == text
                ways = [{"score": s, "changes": [dict(zip(("at", "drop", "ids"), c)) for c in cs]} for s, cs in others]
                out.append((ids, score, ways, same))
                size += len(ids)
                if size >= BATCH_IDS or i == batch.num_rows - 1:
                    all_ids, scores, all_ways, all_same = zip(*out)
                    ends = np.cumsum([0, *map(len, all_ids)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(start, len(out)),
                            pa.array(np.diff(ends).astype(np.int64)),
                            pa.ListArray.from_arrays(ends, np.concatenate(all_ids)),
                            pa.array(scores, pa.float64()),
                            pa.array(all_ways, other),
                            pa.array(all_same),
                        ],
                        ["id", "n_pieces", "ids", "score", "others", "round_trip"],
                    )
                    start, size, out = i + 1, 0, []

    result = rows.mapInArrow(
        run,
        f"id {kind}, n_pieces long, ids array<int>, score double, "
        "others array<struct<score: double, changes: array<struct<at: int, drop: int, ids: array<int>>>>>, round_trip boolean",
    )
    return result.withColumnRenamed("id", id_col)


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best segmentations of every document."""
    return encoded(read_table(spark, base_dir, "documents"), model_path())
