"""Filter audit, source divergence and sharding against plain-Python versions; all texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from nubila.llm import filter_audit, sharding, source_divergence
from nubila.llm.common import saved
from nubila.llm.transducer import built
from nubila.sources.tables import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard int, part string, id string, number long"


def _rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["stone", "River", "été", "日本", "x|y", "100%", "cold-water", "A", "the", "of", "bread", " odd", "B2B"]
    rows = []
    for i in range(400):
        text = draw.choice(["", " \t\n", None, "ONLY CAPITALS HERE"]) if i % 20 == 0 else " ".join(
            draw.choices(words + [f"w{draw.randrange(2000)}" for _ in range(60)], k=draw.choice([3, 49, 50, 90]))
        )
        rows.append((i, text, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "", None])))
    rows += [(1000 + i, rows[7][1], "en", "b") for i in range(150)]  # many copies
    rows += [(2000, "word " * 40_000, "de", "a"), (2001, "long" * 30_000, "de", "c")]
    draw.shuffle(rows)
    return [(*r, 1, "p", "i", 5) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_filter_audit_equals_running_the_filters(spark, docs, rows):
    draw = random.Random(5)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 1200, 2)]
    found = filter_audit.filter_orders(filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    quality, toxic = {i: q for i, q, _ in labels}, {i: t for i, _, t in labels}
    first, parts = {}, defaultdict(list)
    for r in sorted(rows):
        first.setdefault(r[1] or "", r[0])
    for r in rows:
        text = r[1] or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < r[0],
        }
        parts[r[3] or ""].append((r[0], {f for f, failed in fails.items() if failed}))
    expected, removed = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                failing = sum(f in fails for _, fails in members)
                left = [m for m in left if f not in m[1]]
                alone = sum(fails == {f} for _, fails in members)
                lost = sum(quality.get(i) == 1 for i in gone), sum(toxic.get(i) == 1 for i in gone)
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, *lost)
                removed[part, f] += len(gone)
    assert got == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_document_term_matrix_holds_every_word(docs, rows):
    encoded = saved(filter_audit.encoded_words(filter_audit.text_shards(docs)), "test-words")
    pairs = set()
    for r in encoded.where("words is not null").collect():
        pairs |= set(zip(np.frombuffer(r["codes"], "<i8").tolist(), bytes(r["words"]).decode().split(" ")))
    words = dict(pairs)
    assert len(words) == len(pairs) == len(set(words.values()))
    got = {}
    for r in filter_audit.document_term_matrix(encoded).collect():
        starts, columns, counts = (np.frombuffer(r[n], k) for n, k in (("starts", "<i8"), ("columns", "<i8"), ("counts", "<u4")))
        for d, a, b in zip(r["documents"], starts, starts[1:]):
            got[d["id"]] = {words[c]: n for c, n in zip(columns[a:b], counts[a:b])}
    assert got == {r[0]: dict(Counter(WORD.findall(r[1] or ""))) for r in rows}


@pytest.mark.parametrize("max_terms", [1 << 20, 5])
def test_source_divergence_equals_counting(docs, rows, max_terms):
    found = source_divergence.source_divergence(docs, max_terms=max_terms)
    got = sorted(tuple(r) for r in found.collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    expected = []
    for lang, sources in counts.items():
        kept = sorted((t for t, n in documents[lang].items() if n >= 30), key=lambda t: t.encode())

        def probabilities(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: probabilities(c) for s, c in sources.items()}
        usual = probabilities(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            expected += [(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(pairs, 1)]
            more = sorted((usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t])
            expected += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(more[:50], 1)]
    assert got == sorted(expected)


def test_transducer_gives_places_in_order():
    draw = random.Random(6)
    terms = sorted({bytes(draw.choices(b"abc\xc3\xa9", k=draw.randint(1, 8))) for _ in range(3000)})
    found = built(terms)
    assert list(found.places(terms)) == list(range(len(terms)))
    assert set(found.places([t + b"z" for t in terms] + [b"", b"zz"])) == {-1}
    assert len(found.final) < sum(map(len, terms)) / 4  # equal endings are shared
    assert list(built([]).places([b"", b"a"])) == [-1, -1]


def test_shards_are_contiguous_and_balanced(spark, docs, rows):
    written, shard = sharding.write_shards(docs, f"{run_dir(spark, 'test-shards')}/t", shards=7)
    assert shard == "shard_" and sorted(written.columns) == sorted([*docs.columns, shard])
    got = sorted((r["doc_id"], r["shard"], r["slot"], r["size"], r["text_crc32"]) for r in sharding.shard_slots(written, shard_col=shard).collect())
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert [g[0] for g in got] == sorted(texts)
    assert all(g[3] == len(texts[g[0]]) + 16 and g[4] == zlib.crc32(texts[g[0]]) for g in got)
    assert [g[1] for g in got] == sorted(g[1] for g in got)
    slots, sizes = defaultdict(list), Counter()
    for _, number, slot, size, _ in got:
        slots[number].append(slot)
        sizes[number] += size
    assert all(s == list(range(len(s))) for s in slots.values())
    target, largest = sum(sizes.values()) / 7, max(map(len, texts.values())) + 16
    assert all(abs(sizes[k] - target) <= largest for k in range(7))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.failure_counts(none, labels)).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    written, shard = sharding.write_shards(none, f"{run_dir(spark, 'test-shards')}/none")
    assert sharding.shard_slots(written, shard_col=shard).count() == 0
