"""Each text-preparation operator on small rows made up for the tests, compared
with a plain computation, and on odd input: nulls, empty texts, repeats, empty
tables and extra columns with clashing names."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import (decontaminate, language_model, line_dedup, ngram_join, passage_chains, quality, secret_scan,
                           source_mix, toxicity, vector_topk)
from tributary.llm.word_hashes import hash_words, shingles

DOCS = "doc_id long, text string, source string, score string, bucket string"
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(500)]


def prose(n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def docs(spark, texts: list[str | None], ids: list[int | None] | None = None):
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, None if i == 1 else f"s{(i or 0) % 3}", "x", "y") for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", " \n ", "one", "one", "é ü 日本  x", "word " * 3000]


@pytest.mark.parametrize("run", [
    secret_scan.scan_secrets, ngram_join.near_duplicate_classes, ngram_join.drop_near_duplicates, source_mix.mix_sources,
    line_dedup.dedup_lines, lambda d: toxicity.with_toxicity(d, None), lambda d: quality.with_quality(d, None),
    lambda d: language_model.score_texts(d, F.lit(True), entries=1000)])
def test_odd_rows_keep_their_place(spark, run):
    ids = [5, None, 7, 8, 8, 9, 10]
    found = run(docs(spark, ODD, ids)).select("doc_id").toPandas().doc_id
    dropped = 1 if run is ngram_join.drop_near_duplicates else 0
    assert len(found) == len(ODD) - dropped and found.isna().sum() == 1
    assert run(docs(spark, ODD, ids).limit(0)).count() == 0


def test_words_and_shingles():
    words = hash_words(pa.array(["A b\tC\n", None, "", "b", "a b c d e f"]))
    assert words.offsets.tolist() == [0, 3, 3, 3, 4, 10]
    assert words.hashes[0] == words.hashes[4] and words.hashes[1] == words.hashes[3]
    assert shingles(words).offsets.tolist() == [0, 1, 1, 1, 2, 4]


def test_secrets_and_linked_parts(spark):
    # Credentials made up for the test.
    texts = ["token: abcdefgh1 password=token: abcdefgh2", "AKIA" + "Q" * 12 + " 日本 " + "0f" * 16,
             "user=bob pwd=hunter22", "user=bob" + " " * 300 + "pwd=hunter22", "user=bob user=eve"]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs(spark, texts)).collect()}
    assert rows[0].spans == "assign:0:16" and rows[0].n_assign == 1
    assert rows[1].spans == "access:0:16,hex:20:52"
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].spans == "account:0:8,key:9:21" and rows[2].n_assign == 0
    assert rows[3].spans == "" and rows[4].spans == ""


def test_near_duplicates(spark):
    base = prose(200)
    near, far = base.copy(), base.copy()
    near[100] = "changed"
    for i in range(0, 200, 20):
        far[i] = "changed"
    texts = [" ".join(x) for x in (base, near, far, base, prose(200))]
    found = {r.doc_id: r.class_id for r in ngram_join.near_duplicate_classes(docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4}
    kept = ngram_join.drop_near_duplicates(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4] and kept.columns == docs(spark, texts).columns


def test_repeated_passages(spark):
    passage = prose(60)
    fuzzy = passage.copy()
    del fuzzy[30]
    texts = [" ".join(prose(80) + x + prose(40)) for x in (passage, passage, fuzzy, [])]
    rows = {r.doc_id: r for r in passage_chains.repeated_passages(docs(spark, texts)).collect()}
    assert set(rows) == {1, 2} and all(r.source_id == 0 for r in rows.values())
    assert abs(rows[1].start - 80) <= 2 and abs(rows[1].end - 140) <= 2 and rows[2].end - rows[2].start >= 57


def test_two_passages_from_one_document(spark):
    first, second = prose(60), prose(60)
    texts = [" ".join(prose(30) + first + prose(gap) + second + prose(30)) for gap in (70, 70)]
    rows = sorted((r.start, r.end) for r in passage_chains.repeated_passages(docs(spark, texts)).collect())
    assert len(rows) == 2 and np.abs(np.array(rows) - [(30, 90), (160, 220)]).max() <= 2


def test_passage_repeated_within_a_document(spark):
    notice = prose(60)
    texts = [" ".join(prose(30) + notice), " ".join(sum((prose(40) + notice for _ in range(4)), []))]
    rows = sorted((r.start, r.end) for r in passage_chains.repeated_passages(docs(spark, texts)).collect())
    assert len(rows) == 4 and np.abs(np.array(rows) - [(i + 40, i + 100) for i in range(0, 400, 100)]).max() <= 2


def test_vector_search_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(v) for v in x] for x in np.round(draw.normal(size=(300, 4)), 1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, None), (420, [1.0, None, 1.0, 1.0]), (440, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in vector_topk.top_inner_products(table, F.col("vec_id") % 20 == 0).collect()}
    whole, want = np.floor(np.array(vectors) * 64).astype(int), set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want


def test_mix_reaches_targets(spark):
    texts = [" ".join(prose(300)) for _ in range(60)] + [" ".join(prose(20))]
    table = docs(spark, texts).withColumn("source", F.when(F.col("doc_id") == 60, "tiny").otherwise(F.col("source")))
    rows = source_mix.mix_sources(table).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    tiny = rows[rows.doc_id == 60].iloc[0]
    assert tiny.target == 60 and tiny.source_size == 20
    by = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(by.taken - by.target) <= 128).all()
    again = source_mix.mix_sources(table).toPandas()
    assert set(map(tuple, rows.values)) == set(map(tuple, again.values))


def test_apportionment_by_quotients(spark):
    shares = [340, 280, 160, 60, 15, 0]
    table = spark.createDataFrame([(1, i, float(s), 7) for i, s in enumerate(shares)], "g int, i int, share double, seats long")
    got = {r.i: r.won for r in source_mix.apportion(table, "g", "share", "seats", "won").collect()}
    want = [0] * len(shares)
    for _ in range(7):
        want[max(range(len(shares)), key=lambda i: shares[i] / (2 * want[i] + 1))] += 1
    assert [got[i] for i in range(len(shares))] == want


def test_benchmark_items_inside_long_documents(spark):
    items = [prose(n) for n in (6, 14, 40, 90)]
    texts = [" ".join(prose(3000) + item + prose(2000)) for item in items] + [" ".join(prose(3000))]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs(spark, texts), bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs(spark, texts), bench).collect()] == [4]


def test_language_model_base_score(spark):
    texts = ["a B a", "b c", "", "z a"]
    rows = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts), F.col("doc_id") < 3, entries=2).collect()}
    counts = {"a": 2, "b": 2, "c": 1, "\n": 3}
    for i, text in enumerate(texts):
        tokens = text.lower().split() + ["\n"]
        want = sum(np.log10((counts.get(t, 0) + 0.5) / (8 + 0.5 * 5)) for t in tokens)
        assert rows[i].train_tokens == 8 and rows[i].n_tokens == len(tokens) and abs(rows[i].base_score - want) < 1e-9
        assert rows[i].n_known == sum(t in counts for t in tokens)


@pytest.mark.parametrize("entries", [2, 12, 1 << 22])
def test_language_model_keeps_rare_pairs(spark, entries):
    texts = ["a b c d e f g h", "a b c d e f g h x y z", "x y z", "a b d c", "h x new a b"]
    rows = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts), F.col("doc_id") < 2, entries=entries).collect()}
    tokens = [["\n", *t.split(), "\n"] for t in texts]
    words = Counter(w for t in tokens[:2] for w in t[1:])
    pairs = Counter(p for t in tokens[:2] for p in zip(t, t[1:]))
    weight = min(max(1 - sum(n == 1 for n in pairs.values()) / words.total(), 0.01), 0.9)
    for i, t in enumerate(tokens):
        word = [(words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1)) for w in t[1:]]
        pair = [pairs[p] / max(words[p[0]], 1) for p in zip(t, t[1:])]
        want = sum(np.log10((1 - weight) * a + weight * b) for a, b in zip(word, pair))
        assert abs(rows[i].score - want) < 1e-5


def test_language_model_answers_a_batch_in_one_row():
    # Ten texts of a batch ask one bucket for 100 pairs, of which it holds every other one.
    pairs, factors = np.arange(100, dtype=np.uint64), np.full(100, 9, np.float32)
    asked = language_model._by_bucket(7, language_model.PAIRS, np.repeat(np.arange(10), 10), pairs, factors, 1)
    held = language_model.build_filter(pairs[::2], np.ones(50), 1, 1 << 14).tobytes()
    empty = pa.array([None], pa.binary())
    table = pa.concat_tables([pa.Table.from_batches([asked]).append_column("filter", empty), pa.table({"bucket": [0], "filter": [held]})],
                             promote_options="default")
    found = language_model._answers(table).to_pylist()
    assert [r["batch"] for r in found] == [7]
    assert language_model.unpack_ascending(found[0]["places"]).tolist() == list(range(10))
    assert np.allclose(np.frombuffer(found[0]["values"], np.float32), 5.0)


def test_packed_numbers_come_back():
    for x in ([0], [3, 1, 2], [1 << 63, 5, 70000]):
        assert language_model.unpack(language_model.pack(np.array(x, np.uint64))).tolist() == x
        assert language_model.unpack_ascending(language_model.pack_ascending(np.sort(np.array(x, np.uint64)))).tolist() == sorted(x)


@pytest.mark.parametrize("entries", [4, 1 << 22])
def test_language_model_gives_probabilities(spark, entries):
    # Every text is one word, so the texts of one word or none cannot add up to more than 1.
    times = {"a": 2, "b": 2, "c": 3, "d": 5, "e": 6, "f": 7, "g": 12}
    texts = [w for w, n in times.items() for _ in range(n)]
    rows = language_model.score_texts(docs(spark, [*texts, *times, ""]), F.col("doc_id") < len(texts), entries=entries).collect()
    total = sum(10 ** r.score for r in rows if r.doc_id >= len(texts))
    assert 0.5 < total <= 1


def test_filter_returns_stored_levels():
    grams, counts = np.arange(1, 2001, dtype=np.uint64) * np.uint64(977), np.arange(1, 2001)
    bits = language_model.build_filter(grams, counts, 1)
    assert (language_model.read_levels(bits, grams) == language_model.levels_of(counts, 1)).all()
    assert (language_model.read_levels(bits, grams + np.uint64(1)) > 0).mean() < 0.01


def test_only_repeated_lines_are_joined(spark):
    firsts = spark.range(1000).selectExpr("xxhash64(id) line_key", "id first", "if(id < 10, 2, 1) times")
    near = spark.range(5, 20).selectExpr("xxhash64(id) line_key", "true near")
    found = [r.first for r in line_dedup._repeated(firsts, near).select("first").collect()]
    assert len(found) == len(set(found)) < 30 and set(found) >= set(range(20))


def test_few_other_rows_pass_a_large_set_of_keys(spark):
    keys = spark.range(1_000_000).selectExpr("xxhash64(id) key")
    rows = spark.range(900_000, 1_100_000).selectExpr("id", "xxhash64(id) key")
    found = line_dedup._maybe_in(rows, keys, "key")
    assert found.where("id < 1000000").count() == 100_000
    assert found.where("id >= 1000000").count() < 3_000
    assert line_dedup._maybe_in(rows, keys, "key", found=False).count() == 200_000 - found.count()


def test_rows_without_partner_are_left_out_before_the_shuffle(spark, capsys):
    lines = spark.range(1000).selectExpr("xxhash64(id) line_key", "array(id % 900) halves")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shared = line_dedup._shared(lines, F.col("halves"))
        shared.explain()
        assert shared.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert 0 < plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_lines_within_one_word(spark):
    line = "the quick brown fox jumps over it"
    texts = [line + "\nshort one", "the quick brown cat jumps over it\nnew words here", line + "\n\nshort two",
             "quick brown fox jumps over it\nthe quick red cat jumps over it", "the quick brown fox jumps over it all"]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "new words here", 2: "\nshort two", 3: "", 4: ""}


def test_lines_with_the_same_words_in_another_order(spark):
    texts = ["| 1 | 2 | 9 |", "| 2 | 1 | 7 |", "| 2 | 1 | 8 |", "| 2 | 1 | |\n| 1 | 2 | 9 | |"]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "", 3: ""}


@pytest.mark.parametrize("module", [toxicity, quality])
def test_classifiers_learn(module):
    bad = ["".join(rng.choice("xyz") for _ in range(6)) for _ in range(20)]
    rows = []
    for i in range(240):
        words = prose(60)
        if i % 2:
            for k in range(0, 60, 6):
                words[k] = rng.choice(bad)
        rows.append((" ".join(words), i % 2))
    sample = pd.DataFrame(rows, columns=["text", "label"])
    model = module.fit(sample[:160].reset_index(drop=True), steps=200)
    scores = module.score_texts(pa.array(sample.text[160:].tolist() + [None, ""]), model)
    assert ((scores[:80] > 0.5) == (sample.label[160:] == 1)).mean() > 0.95
    assert scores[80] == scores[81] and ((scores >= 0) & (scores <= 1)).all()


def test_pipeline_stages_keep_columns(spark, small_root):
    import corpus_pipeline

    table = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, small_root)
        assert rows.columns == table.columns
    assert 0 < corpus_pipeline.STAGES[-1][1](spark, rows, small_root).count() <= table.count()


@pytest.mark.parametrize("overlap", [0, 7])
def test_passages_whose_parts_stand_in_earlier_documents(spark, overlap):
    own = random.Random(overlap)
    fresh = lambda n: ["".join(own.choice("abcdefghij") for _ in range(7)) for _ in range(n)]
    texts, passages = [], [fresh(80) for _ in range(30)]
    for cut in (slice(0, 40 + overlap), slice(40 - overlap, 80), slice(0, 80), slice(0, 80)):
        texts += [" ".join(fresh(30) + p[cut] + fresh(30)) for p in passages]
    found = passage_chains.repeated_passages(docs(spark, texts)).collect()
    held = {r.doc_id for r in found if r.start <= 32 and r.end >= 108 and r.source_id == r.doc_id - 30}
    assert held == set(range(90, 120)) and not any(r.doc_id < 90 for r in found)


def test_passages_and_searches_on_empty_tables(spark):
    none = docs(spark, ["a"]).limit(0)
    assert passage_chains.repeated_passages(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_items(none, items).count() == 0
    assert decontaminate.find_items(docs(spark, ["a b c d e f"]), items).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0).count() == 0
