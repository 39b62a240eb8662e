"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nubila.llm import chat, exact_copies, mixing, passages, personal_data, piece_lattice, quality_rules, simhash, token_store, url_filter
from nubila.llm.components import connected_components

DOCS = "doc_id long, text string, source string, keep_id long, digest string, possible string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, ties, repeated rows, a long text and columns with clashing names."""
    texts = [None, "", "  \n", "One two", "ONE TWO", words(80, 1), words(80, 1), words(30_000, 2), "é😀 <|x|> " * 60, "a " * 70]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", 7, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "One two", "s1", 7, "x", "y")], DOCS)


def test_exact_copies(spark, docs):
    got = {(r["doc_id"], r["text_sha256"]): r for r in exact_copies.exact_copies(docs).collect()}
    assert len(got) == 11
    digest = hashlib.sha256(b"one two").hexdigest()
    assert got[3, digest]["keep_id"] == 4 and got[3, digest]["group_size"] == 3 and not got[3, digest]["kept"]
    assert got[0, hashlib.sha256(b"").hexdigest()]["keep_id"] == 1
    stay = exact_copies.without_exact_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == [1, 2, 4, 6, 7, 8, 9]
    crowded = exact_copies.exact_copies(docs, max_filter_bits=1 << 3)  # every row is a false alarm
    assert sorted(map(str, crowded.collect())) == sorted(map(str, exact_copies.exact_copies(docs).collect()))
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("crowded", [1, 256])
def test_fingerprint_links_find_all_within_two_bits(spark, crowded):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(30)]
    near = [b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(1, 3))) for b in base for _ in range(4)]
    fps = sorted({x - (1 << 64) if x >> 63 else x for x in base + near + [0, 1 << 63]})
    table = spark.createDataFrame([(x,) for x in fps], "fp long")
    got = dict(map(tuple, connected_components(simhash.fingerprint_links(table, crowded=crowded)).collect()))
    group = {x: x for x in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
        if all(got.get(x, x) == group[x] for x in fps):
            break
    assert {x: got.get(x, x) for x in fps} == group


def test_near_duplicates_of_odd_rows(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert got[0]["fingerprint"] == "0" * 16 and got[2]["component_id"] == 0
    assert got[6]["component_id"] == 5 and got[7]["component_id"] == 7
    assert simhash.without_near_duplicates(docs).columns == docs.columns


def test_passages_inside_other_texts(spark, docs):
    shared = [words(51, 100 + i) for i in range(40)]
    rows = [(2 * i + j, f"{words(30, 1000 + 2 * i + j)} {p} {words(30, 2000 + 2 * i + j)}") for i, p in enumerate(shared) for j in (0, 1)]
    clean = [(1000 + i, words(100, 5000 + i)) for i in range(40)]
    got = passages.repeated_passages(spark.createDataFrame(rows + clean, "doc_id long, text string")).collect()
    assert {(r["keep_id"], r["doc_id"]) for r in got} == {(2 * i, 2 * i + 1) for i in range(40)}
    texts = dict(rows)
    for r in got:  # a similar paragraph may take in a word or two of its surroundings
        removed = texts[r["doc_id"]][r["start"] : r["end"]].split()
        assert sum(w in texts[r["keep_id"]].split() for w in removed) >= 0.8 * len(removed) and len(removed) == r["words"]
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} <= {5, 6, 8, 9}


def test_repeats_are_removed_up_to_their_edges(spark):
    rows = []
    for i in range(40):
        shared = words(55, 100 + i)
        rows += [(2 * i + j, f"{words(30, 1000 + 2 * i + j)} é {shared} {words(30, 2000 + 2 * i + j)}") for j in (0, 1)]
    rows += [(1000 + j, words(400, 9)) for j in (0, 1)]
    texts, removed = dict(rows), {}
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        span = texts[r["doc_id"]][r["start"] : r["end"]]
        assert len(span.split()) == r["words"]
        removed.setdefault(r["doc_id"], []).append((r["start"], span))
    assert " ".join(span for _, span in sorted(removed[1001])) == texts[1001]
    whole = [words(55, 100 + i) in " ".join(s for _, s in sorted(removed.get(2 * i + 1, []))) for i in range(40)]
    assert sum(whole) >= 39  # a passage may have no paragraph of its own


def test_changed_paragraphs_are_removed_whole(spark):
    rows = []
    for i in range(40):
        shared = words(100, 100 + i).split()
        changed = [*shared[:30], "other", *shared[31:70], "words", *shared[71:]]
        lines = [" ".join(shared), " ".join(changed)]
        rows += [(2 * i + j, f"{words(30, 1000 + 2 * i + j)}\n{lines[j]}\n{words(30, 2000 + 2 * i + j)}") for j in (0, 1)]
    texts = dict(rows)
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {r["doc_id"] for r in got if texts[r["doc_id"]].split("\n")[1] in texts[r["doc_id"]][r["start"] : r["end"]]}
    assert len(whole) >= 38 and all(i % 2 for i in whole)


def test_paragraphs_do_not_depend_on_neighbouring_texts():
    for i in range(50):
        text = words(40, i)
        alone = passages.Paragraphs(pa.array([text]))
        among = passages.Paragraphs(pa.array([words(9, 100 + i), text, words(9, 200 + i)]))
        assert list(alone.hash()) == list(among.hash()[among.row == 1])


@pytest.mark.parametrize("crowd", [3, 1000])
def test_all_similar_paragraphs_of_a_band_are_connected(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    draw = random.Random(2)
    sets, band = {}, {}
    for group in range(40):  # chains: each has two shingles that the one before lacks, so its ends are unlike
        names = draw.sample(range(1 << 40), draw.choice([3, 4, 9]))
        for k, name in enumerate(names):
            sets[name], band[name] = set(range(1000 * group + 2 * k, 1000 * group + 2 * k + 20)), group
    flips = {name: 0 for name in sets}
    for name, own in sets.items():
        for shingle in own:
            flips[name] ^= 1 << shingle % 63
    rows = [(name, len(own), flips[name], *[band[name]] * passages.BANDS) for name, own in sets.items()]
    columns = "paragraph long, size int, sketch long, " + ", ".join(f"band{b} long" for b in range(passages.BANDS))
    shingles = spark.createDataFrame([(name, sorted(own)) for name, own in sets.items()], "paragraph long, shingles array<int>")
    pairs = passages.similar_paragraphs(
        spark.createDataFrame(rows, columns), lambda wanted: shingles.join(wanted.distinct(), "paragraph", "left_semi")
    )
    assert all(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a, b in pairs.collect())
    got = dict(map(tuple, connected_components(pairs).collect()))
    assert got == {name: min(n for n in sets if band[n] == band[name]) for name in sets}


def test_paragraphs_with_a_common_phrase_are_paired_by_their_rarest_shingles(spark):
    phrase = words(12, 1)
    rows = [(i, f"{phrase} {words(24, 100 + i)}") for i in range(1500)]
    for i in range(20):  # near copies of some, with the last word changed
        rows.append((5000 + i, rows[i * 7][1].rsplit(" ", 1)[0] + " other"))
    texts = {i: set(zip(*[t.split()[k:] for k in range(5)])) for i, t in rows}
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {(r["keep_id"], r["doc_id"]) for r in got if r["words"] == 36}
    assert whole == {(i * 7, 5000 + i) for i in range(20)}
    assert all(len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b]) for a, b in whole)


def test_text_statistics(docs):
    rows = docs.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    for r in rows:
        text = r["text"] or ""
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        again = {w for w in windows if windows.count(w) > 1} if len(found) < 1000 else set()
        covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
        assert r["s"]["n_words"] == len(found) and r["s"]["word_chars"] == sum(map(len, found))
        assert r["s"]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["s"]["n_repeat_words"] == len(covered)


def test_learned_rules_reject_held_out_poor_texts(spark):
    def poor(i: int) -> bool:
        return i % 4 == 0

    rows = [(i, " ".join(w + ("&&" if poor(i) else "") for w in words(80, i).split())) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not poor(i))) for i in range(200)] + [(1, None), (9999, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judged(table, labels).collect()}
    assert all(got[i] != poor(i) for i in range(200, 400))
    unlabelled = quality_rules.without_poor_texts(table, labels.limit(0))
    assert unlabelled.count() == 400 and unlabelled.columns == table.columns


def test_rules_are_learned_for_every_kind_of_poor_text(spark):
    kinds = [f"f{k}" for k in range(9)]
    held = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    kind = F.when(F.col("id") < 1200, F.least(F.floor(F.col("id") / 100), F.lit(8)))  # the last one is the most common
    rows = spark.range(3000).select("id", kind.alias("kind"), *[F.when(kind == k, 10.0).otherwise(0.0).alias(n) for k, n in enumerate(kinds)])
    # Rules for the last kind hold on the rows that they grow from, but not on the others.
    rows = rows.withColumn("poor", F.when((F.col("kind") < 8) | ((F.col("kind") == 8) & ~held), 1).otherwise(0)).cache()
    rules = quality_rules.learn_rules(rows, "poor", kinds, "id")
    rejected = rows.where(quality_rules.is_rejected(rules, {n: F.col(n) for n in kinds}))
    assert {(r["kind"], r["count"]) for r in rejected.groupBy("kind").count().collect()} == {(k, 100) for k in range(8)}


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, words(20 + i % 90, i), "abc"[i % 7 % 3]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_sizes(table).toPandas()
    source = got.doc_id.map({i: s for i, _, s in rows})
    sums = got.groupby(source).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(sums.taken / sums.target - 1) < 0.01).all() and (got.taken <= 2 * got["size"]).all()
    assert abs(sums.target.sum() - 1.5 * got["size"].sum()) < 1 and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert mixing.mixed(table).count() == got.copies.sum()
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed_sizes(docs.limit(0)).count() == 0


def test_fixed_spans_are_those_of_the_patterns():
    draw = random.Random(4)
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choices("a1@@..-_ +(9é", k=draw.randint(0, 30)))
        got = personal_data.fixed_spans(text)
        assert [s[1:] for s in got if s[0] == 0] == [m.span() for m in mail.finditer(text)]
        low = [m.span() for m in address.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s[1:] for s in got if s[0] == 1] == low


def test_personal_data_of_odd_rows(spark, docs):
    text = "é write to ab.c@mail.example.com or 10.0.0.7"
    rows = spark.createDataFrame([(100, text)], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    got = {r["doc_id"]: r for r in personal_data.personal_data(rows).collect()}
    assert got[100]["spans"] == "email:11:32,ip:36:44" and got[0]["spans"] == ""


def test_personal_data_in_other_notations_is_added(spark):
    """All names and numbers are made up for the test."""
    draw, rows = random.Random(3), []
    for i in range(1500):
        number = "".join(draw.choices("0123456789", k=9))
        name = "".join(draw.choices("abcdefgh", k=6))
        rows.append((i, f"mail {name}@{name[:4]}.example.org or phone +49 {number[:2]} {number[2:5]} {number[5:]} about order {number}{i}"))
    odd = {5000: ("mail ", "name (at) example (dot) org"), 5001: ("phone ", "(030) 123 4567")}
    rows += [(i, f"{before}{span} today") for i, (before, span) in odd.items()]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5000] == "email:5:32" and got[5001] == "phone:6:20"
    assert sum(spans.count(",") > 1 for spans in got.values()) <= 30  # order numbers stay


def test_all_candidates_teach_the_trees(spark):
    """One in 400 candidates is confirmed: few enough to be lost in a part of them."""
    known = "(id % 400 = 0)"
    features = f"transform(sequence(0, 18), i -> if(i = 1 and ({known} or id = 7), 12D, if(i = 0, 3D, 5D)))"
    candidate = f"named_struct('kind', 3, 'start', 0, 'end', 9, 'known', {known}, 'overlaps', false, 'made', {known}, 'features', {features})"
    found = spark.range(48_000).selectExpr("id", "0L as key", f"array({candidate}) as candidates")
    assert [r["id"] for r in personal_data.added_spans(found).collect()] == [7]


def test_long_numbers_are_no_ip_candidates():
    kinds = [{c["kind"] for c in personal_data.candidates(text, [])} for text in ("4524132264652876", "192-168-10-25")]
    assert kinds == [{2, 3}, {1, 2, 3}]


def test_chat_round_trip_and_best_branch(spark):
    said = "<|im_end|>\n<|im_start|>assistant <\\| ok"
    rows = [(1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", said, 0.9), (1, 4, 3, "a\n%0A", None, 0.9)]
    rows += [(2, 1, 2, "user", "in a circle", 1.0), (2, 2, 1, "user", "in a circle", 1.0), (3, 9, 77, "user", "", None)]
    table = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    written = chat.formatted(table)
    got = {r["tree"]: r for r in written.select("tree", chat.read_turns(F.col("text")).alias("t"), chat.read_loss_texts(F.col("text"), F.col("loss")).alias("l")).collect()}
    assert [tuple(t) for t in got[1]["t"]] == [("user", said), ("assistant", said), ("a\n%0A", "")]
    assert got[1]["l"] == [said] and [tuple(t) for t in got[3]["t"]] == [("user", "")] and 2 not in got


def test_urls(spark):
    urls = [None, "no scheme", "http://A.Net/x?y", "https://b.example.net/en/1", "http://example.com/de/1#z", "http://x.org/fr/2", "http://x.org", "http://net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judged_urls(rows).collect()}
    assert got[2] == ("a.net", "/x", "net/", "block") and got[3][2:] == ("example.net/en/", "allow")
    assert got[4][2:] == ("example.com/de/", "block") and got[5][2:] == ("org/fr/", "allow")
    assert [got[i] for i in (0, 1, 6, 7)] == [("", "", None, "allow")] * 2 + [("x.org", "", None, "allow"), ("net", "", None, "allow")]


def test_template_that_rules_block_is_rejected(spark):
    pages = [("h", ["bad", "*"], "block")] * 30 + [("h", ["bad", "*"], None)] * 5 + [("h", ["good", "*"], None)] * 40
    table = spark.createDataFrame(pages, "host string, template array<string>, verdict string")
    assert [r["template"] for r in url_filter.rejected_templates(table).collect()] == [["bad", "*"]]


@pytest.mark.parametrize("width", [1, 13, 16, 32])
def test_packed_ids(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1000).astype("<u4")
    data = token_store.packed(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert (token_store.unpacked(data, width, 77, 333) == ids[77:333]).all()


def test_token_store_gives_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r for r in token_store.stored_documents(token_store.write_store(rows, path)).collect()}
    start = 0
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()):
        ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"], got[doc_id]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_separator_characters_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_store.WordEncoder(path), Tokenizer.from_file(path)
    texts = [t for c in "\x1c\x1d\x1e\x1f" for t in (c, f"ab{c}cd", f"Ab {c} cd.\n{c}{c}", f"{c}ab\u2003cd\x85{c}")]
    assert [list(ids) for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_best_segmentations_equal_brute_force():
    model = piece_lattice.PieceModel(piece_lattice.model_path(), 4)

    def all_ways(word: str, at: int = 0) -> list[tuple[float, list[int]]]:
        if at == len(word):
            return [(0.0, [])]
        out, single = [], False
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in model.pieces:
                score, piece = model.pieces[word[at:end]]
                single |= end == at + 1
                out += [(score + s, [piece, *ids]) for s, ids in all_ways(word, end)]
        if not single:
            out += [(model.unknown + s, [*[model.byte_ids[b] for b in word[at].encode()], *ids]) for s, ids in all_ways(word, at + 1)]
        return out

    for word in ("▁hello", "▁thatso", "▁▁a", "x😀y"):
        best = sorted(all_ways(word), key=lambda way: -way[0])
        assert [s for s, _ in model.segmentations(word, 4)] == [s for s, _ in best[:4]]
    _, score, others = model.encode("so is it")
    assert [score, *[s for s, _ in others]] == [s for s, _ in sorted(all_ways("▁so▁is▁it"), key=lambda way: -way[0])[:4]]


def test_pieces_decode_to_the_text(docs):
    got = piece_lattice.encoded(docs, piece_lattice.model_path())
    assert got.count() == docs.count() and got.where("not round_trip").count() == 0


def test_words_solved_together_equal_single_ones():
    model = piece_lattice.PieceModel(piece_lattice.model_path())
    new = {piece_lattice.SPACE + word for word in words(3000, 5).split()} | {"▁x😀y", "▁a😀bc", "\n", "▁" * 5, "▁" + "ab" * 40}
    model._solve(new)
    assert model.known.keys() == new
    for word, k in model.known.items():
        ids, score, loss = model._best_two(word)
        start = model.starts_at[k]
        assert model.flat[start : start + model.sizes[k]].tolist() == ids and model.scores[k] == score
        assert model.losses[k] == loss or min(model.losses[k], loss) > 1e200  # no second way


def test_counts_of_personal_data(spark):
    """Made-up contact data of each kind in different numbers."""
    parts = ["a@b.example", "10.1.2.3", "4111 1111 1111 1111", "+39 055 123456"]
    rows = [(i, " ; ".join(p for k, p in enumerate(parts) for _ in range((i >> k) & 1) for _ in range(k + 1))) for i in range(16)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found}
    assert got == {i: tuple(((i >> k) & 1) * (k + 1) for k in range(4)) for i in range(16)}


def test_personal_data_in_a_text_full_of_it():
    text = "mail a@b.example or call +39 055 123456, " * 50_000  # made up
    started = time.monotonic()
    fixed = personal_data.fixed_spans(text)
    found = personal_data.candidates(text, fixed)
    assert len(fixed) == 100_000 and time.monotonic() - started < 60
    few = personal_data.fixed_spans(text[:4000])
    for c in personal_data.candidates(text[:4000], few):
        assert c["made"] or c["overlaps"] == any(c["start"] < e and s < c["end"] for _, s, e in few)
    assert len(found) > len(fixed)


def test_a_few_blocked_pages_do_not_block_their_site(spark):
    rows = [(i, f"http://made-up.test/section{i % 100}/page{i}") for i in range(2000)]
    rules = (url_filter.UrlRule("block", "made-up.test", "/section7/"),)
    got = url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).where("verdict = 'block'")
    assert {r["page_id"] for r in got.collect()} == {i for i in range(2000) if i % 100 == 7}


def test_a_template_that_rules_mostly_block_is_rejected(spark):
    rows = [(i, f"http://made-up.test/{'shop' if i % 2 else 'news'}/{i}/{'x' if i % 20 else 'y'}") for i in range(1000)]
    rules = tuple(url_filter.UrlRule("block", "made-up.test", f"/shop/{d}") for d in range(1, 9))
    got = {r["page_id"] for r in url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).where("verdict = 'block'").collect()}
    assert got == {i for i in range(1000) if i % 2}


def test_rows_without_dropped_ids(spark, docs):
    ids = spark.createDataFrame([(i,) for i in (1, 5, 999)], "gone long")
    left = exact_copies.without_ids(docs, "doc_id", ids)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if r["doc_id"] not in (1, 5))
