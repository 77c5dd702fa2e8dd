"""Corpus operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_language
from starloader.llm.ann import nearest
from starloader.llm.chat import format_chats, loss_text, read_turns
from starloader.llm.exact_dedup import CuckooIndex, exact_duplicates, live_digests
from starloader.llm.language import fit as fit_language
from starloader.llm.language import language_function, train_language
from starloader.llm.line_dedup import _line_hashes, drop_repeated_lines
from starloader.llm.packing import OpenSequences, pack, token_pieces
from starloader.llm.piece_codec import piece_functions
from starloader.llm.quality import fit as fit_quality
from starloader.llm.quality import QualityModel, code_points, gram_features, quality_function, train_quality, word_features
from starloader.llm.sampling import sample_each, sample_texts
from starloader.llm.simhash import covering_masks, drop_near_duplicates, near_duplicate_groups, near_links
from starloader.llm.token_counts import token_counter
from starloader.llm.words import read_model

WS = " \t\n\x0b\x0c\r"
LONG = "a line that several documents share"
# Made-up texts: NULL, empty, repeated, with control strings, several scripts and no spaces.
TEXTS = [None, "", " \n ", LONG, f"one\n{LONG.upper()} \nend", f"{LONG}\n{LONG}\ntwo", "É" * 30 + "\nx", "é" * 30 + "\ny", "É" * 30,
         "É" * 30 + "\nz", "<|endoftext|> a  b\x1c▁ 中文😀 it's", "word " * 3000, "x" * 5000, "same", "same ", " s a m e", "\x00 '!!' 12,5"]
SCHEMA = "doc_id long, text string, row string, n_lines string"


def table(spark, texts=TEXTS, first=1):
    return spark.createDataFrame([(i, t, "r", "n") for i, t in enumerate(texts, first)], SCHEMA)


def test_lines_shared_by_documents_stay_in_the_last(spark):
    docs = [*enumerate(TEXTS, 1)]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(WS).translate(lower)
    holders: dict = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for batches in (1, 5):
        got = {r.doc_id: r for r in drop_repeated_lines(table(spark), batches=batches, fan_in=2).collect()}
        for i, text in docs:
            lines = (text or "").split("\n")
            kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
            assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept)), i
            assert got[i].row == "r"


def test_repeated_rows_keep_their_lines_apart(spark):
    docs = spark.createDataFrame([(5, LONG)] * 3 + [(None, LONG), (4, LONG + "\nq")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, ""), (4, "q")] + [(5, LONG)] * 3
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_second_half_of_a_line_hash_does_not_follow_from_the_first(spark):
    text = spark.createDataFrame([(LONG,)], "text string")
    row = text.select(_line_hashes(F.col("text"), 20)[0].alias("line"), F.xxhash64("text", F.lit(1)).alias("chained")).first()
    assert len({row.line.h1, row.line.h2, row.chained}) == 3  # xxhash64(text, 1) is worked out from xxhash64(text) alone


def test_exact_duplicates(spark):
    plain = lambda t: re.sub(f"[{WS}]", "", t or "")
    groups: dict = {}
    for i, text in enumerate(TEXTS, 1):
        groups.setdefault(plain(text), []).append((-len(text or ""), i))
    for r in exact_duplicates(table(spark)).collect():
        group = groups[plain(TEXTS[r.doc_id - 1])]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), r.doc_id == min(group)[1])
        assert bytes(r.digest) == hashlib.sha256(plain(TEXTS[r.doc_id - 1]).encode()).digest()
    again = exact_duplicates(spark.createDataFrame([(1, "a")] * 4 + [(None, "b")], "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept) for r in again) == [(1, True)] + [(4, False)] * 3 + [(4, True)]


def test_cuckoo_index_grows_and_deletes():
    index, keys = CuckooIndex(2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for key in keys:
        index.add(key, 2)
    for key in keys[:1000]:
        index.add(key, -2)
    index.add(keys[2000], 1)
    index.add(keys[0], -1)
    assert dict(iter(index)) == {k: 3 if k == keys[2000] else 2 for k in keys[1000:]} and index.size == 2000


def test_live_digests_after_a_deletion(spark):
    live = live_digests(spark.createDataFrame([(bytearray(b"a" * 32), 2), (bytearray(b"b" * 32), 1)], "digest binary, n long"))
    after = live_digests(spark.createDataFrame([(bytearray(b"b" * 32), -1), (bytearray(b"a" * 32), -1)], "digest binary, n long"), live)
    assert [(bytes(r.digest), r.n) for r in after.collect()] == [(b"a" * 32, 1)]


def components(marks, radius):
    label = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("dense", [4096, 3])
def test_links_connect_what_all_links_connect(spark, dense):
    rng = np.random.default_rng(4)
    marks = []
    for _ in range(6):
        mark = int(rng.integers(-2 ** 63, 2 ** 63 - 1))
        for _ in range(12):
            marks.append(mark)
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                mark ^= -2 ** 63 if bit == 63 else 1 << int(bit)
    marks = sorted(set(marks))
    links = near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 4, dense).collect()
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 4 for r in links)
    label = {m: m for m in marks}
    for _ in marks:
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
    assert label == components(marks, 4)


def test_masks_cover_every_four_positions():
    masks, rng = covering_masks(4), np.random.default_rng(0)
    assert len(masks) == 31
    for _ in range(2000):
        flips = sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        assert any(not m & flips for m in masks)


def test_near_duplicates(spark):
    got = {r.doc_id: r for r in near_duplicate_groups(table(spark)).collect()}
    for i, text in enumerate(TEXTS, 1):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j:j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        mark = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].mark & (2 ** 64 - 1) == mark
    assert [got[i].component_id for i in (1, 2, 3, 14, 15)] == [1, 1, 1, 14, 14]
    assert sorted(r.doc_id for r in drop_near_duplicates(table(spark)).where("doc_id < 4 OR doc_id IN (14, 15)").collect()) == [1, 14]


def test_tokens_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    words = Tokenizer.from_buffer(read_model(None, "word_bpe_49k.json")[0])
    pieces = SentencePieceProcessor(model_proto=read_model(None, "piece_bpe_32k.model")[0])
    encode, decode = piece_functions(spark)
    docs = table(spark).withColumns({"n": token_counter(spark)(F.col("text")), "ids": encode(F.col("text"))})
    for r in docs.withColumn("back", decode(F.col("ids"))).collect():
        text = r.text or ""
        assert r.n == len(words.encode(text, add_special_tokens=False).ids)
        assert list(r.ids) == [*pieces.encode(text), pieces.eos_id()] and r.back == pieces.decode(list(r.ids))
    for r in token_pieces(spark, table(spark), capacity=100).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "start", "ids"))).alias("p")).collect():
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in r.p), "<u4").tolist()
        assert ids == [*words.encode(TEXTS[r.doc_id - 1] or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in r.p] == [*range(0, len(ids), 100)]


def test_sequences_have_no_gaps(spark):
    rng = np.random.default_rng(2)
    sizes = [*enumerate(rng.integers(1, 101, 800).tolist())]
    rows = pack(spark.createDataFrame(sizes, "id long, length long"), capacity=100, open_sequences=20).collect()
    filled: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert len(rows) == 800 and max(filled.values()) <= 100 and len(filled) < 1.1 * sum(n for _, n in sizes) / 100
    assert pack(spark.createDataFrame([], "length long")).count() == 0


def test_fullest_sequence_closes_first():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (9, 6, 7, 4, 3)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 7)]


def test_chats_read_back(spark):
    # Made-up turns, some of them imitating the template.
    turns = [(1, 2, "assistant", "a<|next|>\\"), (1, 1, "user", "\\<|end|>"), (1, 3, "assistant", None), (1, 4, None, "<"), (2, None, "assistant", "|>"), (2, None, "assistant", "|>")]
    rows = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).select(
        "conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("t"), loss_text(F.col("segments")).alias("loss")).collect()
    got = {r.conv_id: r for r in rows}
    assert [tuple(t) for t in got[1].t] == [("user", "\\<|end|>"), ("assistant", "a<|next|>\\"), ("assistant", ""), ("", "<")]
    assert got[1].loss == "a<|next|>\\" and got[2].loss == "|>|>" and [tuple(t) for t in got[2].t] == [("assistant", "|>")] * 2
    assert all("".join(s.text for s in r.segments) == r.formatted for r in rows)
    assert got[2].formatted == "<|turn|>assistant<|text|>|><|next|>|><|end|>"


def test_quality_and_language_on_unseen_texts(spark):
    rng = np.random.default_rng(6)
    say = lambda words, end="": " ".join(rng.choice(words, 30)) + end
    en, de = "the of and tion thing with that hand".split(), "der und ich nicht schön heit über zu".split()
    good, bad = [say(en) for _ in range(40)], [say(en).replace(" ", " !!! ") for _ in range(40)]
    score = quality_function(spark, fit_quality(good[:30] + bad[:30], [1] * 30 + [0] * 30))
    rows = table(spark, good[30:] + bad[30:] + [None, ""]).select("doc_id", score(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert all(r.s > 0.5 for r in rows[:10]) and all(r.s < 0.5 for r in rows[10:20]) and rows[20].s == rows[21].s
    texts = [say(en) for _ in range(30)] + [say(de) for _ in range(30)]
    language = language_function(spark, fit_language([t.encode() for t in texts], ["en"] * 30 + ["de"] * 30, steps=120))
    rows = table(spark, [say(en), say(de), None, "", "12 !"]).select("doc_id", language(F.col("text")).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang for r in rows] == ["en", "de", "und", "und", "und"] and all(0 <= r.l.score <= 1 for r in rows)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest(table.where("vec_id % 50 = 0"), table, k=5, shard_rows=300).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 900, 50):
        scores = np.where(np.arange(900) == i, -2, (unit @ unit[i]).round(12))
        exact = np.lexsort((np.arange(900), -scores))[:5].tolist()
        hits += len(set(got[i]) & set(exact))
    assert set(got) == set(range(0, 900, 50)) and hits >= 0.9 * 90
    assert got[150] == [100, 101, 102, 103, 104]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_among_near_copies(spark):
    """Made-up vectors: near copies of one at several distances, multiples of one, and tight clusters."""
    rng = np.random.default_rng(6)
    one = lambda: rng.normal(size=(1, 32))
    kinds = [one() + noise * rng.normal(size=(300, 32)) for noise in (1e-2, 1e-3, 1e-4, 1e-5)]
    kinds += [one() * rng.uniform(0.1, 1e3, (300, 1)), np.concatenate([one() + 0.02 * rng.normal(size=(30, 32)) for _ in range(40)])]
    vectors = np.concatenate([*kinds, rng.normal(size=(1000, 32))])
    vectors[::7] *= 1e180
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest(table.where("vec_id % 20 = 0"), table, shard_rows=2000).collect():
        got.setdefault(r.query_id, []).append(r.score)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    first = 0
    for kind in kinds:
        asked = [i for i in range(first, first + len(kind)) if i % 20 == 0]
        fifth = {i: np.sort(np.delete(unit @ unit[i], i))[-5] for i in asked}
        hits = sum(score >= fifth[i] - 1e-14 for i in asked for score in got[i])
        assert all(len(got[i]) == 5 for i in asked) and hits >= 0.9 * 5 * len(asked), (first, hits / len(asked) / 5)
        first += len(kind)
    few = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(1, 8)], "vec_id long, embedding array<double>")
    got = nearest(few.where("vec_id = 4"), few).collect()  # all of them multiples of one vector
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5] and len({r.vec_id for r in got} - {4}) == 5


def test_rare_labels_are_learned(spark):
    # Made-up texts; the only ones with the rare labels have ids that a sample of ten by hash would miss.
    docs = spark.range(3000).selectExpr("id AS doc_id", "'the thing with that hand ' AS text", "'en' AS lang", "1 AS quality")
    last = [r.doc_id for r in docs.orderBy(F.xxhash64("doc_id").desc()).limit(2).collect()]
    rare = F.col("doc_id").isin(last)
    docs = docs.withColumns({"text": F.when(rare, F.repeat(F.lit("!!! schön über "), 2000)).otherwise(F.col("text")),
                             "lang": F.when(rare, "de").otherwise(F.col("lang")), "quality": F.when(rare, 0).otherwise(1)})
    assert train_language(docs, max_rows=10).languages == ["de", "en"]
    model = train_quality(docs, docs.select("doc_id", "quality"), max_rows=10)
    assert model.score("the thing with that hand ") > 0.5 > model.score("!!! schön über ")


def test_samples_hold_whole_texts_up_to_a_total(spark):
    # Made-up texts of 50,000 characters.
    docs = spark.range(40).selectExpr("id AS doc_id", "xxhash64(id) AS id_hash", "id % 2 AS quality", "repeat('a long text', 5000) AS text",
                                      "55000 AS n_chars")
    rows = sample_texts(docs.join(sample_each(docs, "quality", 10, 110_000), ["quality", "id_hash"]), "quality")
    assert [label for label, _ in rows] == [0, 0, 1, 1] and {len(text) for _, text in rows} == {55_000}


def test_quality_counts_each_part_of_a_very_long_text_once():
    rng = np.random.default_rng(8)
    model = QualityModel(rng.normal(size=1 << 18), 0.1)
    text = "".join(rng.choice(list("abcdefg "), (1 << 21) + 1))
    chars = code_points(text)
    odds = 0.1 + model.scores[word_features(chars)].mean() / 2 + model.scores[np.concatenate([*gram_features(chars)])].mean() / 2
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-odds)), abs=1e-12)


def test_texts_in_an_unknown_language_go(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    docs.withColumn("lang", F.when(F.col("lang") != "en", F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    english = F.count_if(F.col("lang") == "en")
    before = docs.agg(english, F.count("*") - english).first()
    after = keep_known_language(spark, docs, str(tmp_path)).agg(english, F.count("*") - english).first()
    assert after[0] < 0.9 * before[0] and after[1] >= 0.99 * before[1]


def test_nearest_vectors_over_full_shards(spark):
    vectors = np.random.default_rng(3).normal(size=(12288, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest(table.where("vec_id % 50 = 0"), table).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {i: set(np.argsort(-(unit @ unit[i]))[1:6].tolist()) for i in range(0, len(vectors), 50)}
    assert sum(len(got[i] & exact[i]) for i in exact) >= 0.9 * 5 * len(exact)
