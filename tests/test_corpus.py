"""Tokenisation rules and word-vector lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import write_table
from tributary.operators import corpus as cpo
from tributary.plans import corpus as cp


def test_tokenize_odd_lines(spark, scratch):
    # Made-up corpus lines for each splitting rule.
    texts = ["a b", "", "   ", "a  b  ", " a", "a\tb c.", "Café café"]
    write_table(scratch, "corpus_lines", {"line_id": pa.array(range(len(texts)), pa.int64()),
                                           "text": pa.array(texts, pa.string())})
    got = {}
    for r in cp.tokenize_corpus_lines(spark, scratch).collect():
        got.setdefault(r["line_id"], []).append((r["pos"], r["token"]))
    tokens = {k: [t for _, t in sorted(v)] for k, v in got.items()}
    assert tokens == {0: ["a", "b"], 1: [""], 3: ["a", "", "b"], 4: ["", "a"],
                      5: ["a\tb", "c."], 6: ["Café", "café"]}
    counts = {r["token"]: (r["count"], r["lines"]) for r in cp.corpus_token_counts(spark, scratch).collect()}
    assert counts["a"] == (3, 3) and counts[""] == (3, 3)


def test_nearest_words_ranking(spark):
    # Fixed vectors: the neighbours of q are a, b, c, d in that order.
    vectors = spark.createDataFrame(
        [("q", [1.0, 0.0]), ("a", [2.0, 0.0]), ("b", [1.0, 1.0]), ("c", [0.0, 1.0]), ("d", [-1.0, 0.0])],
        "word string, vector array<double>")
    rows = cpo.nearest_words(vectors, vectors.where("word = 'q'"), k=4).orderBy("pos").collect()
    assert [r["synonym"] for r in rows] == ["a", "b", "c", "d"]
    assert [round(r["similarity"], 6) for r in rows] == [1.0, 0.707107, 0.0, -1.0]


def test_similar_words_invariants(spark, small_root, scratch):
    path = f"{scratch}/vectors"
    rows = cp.similar_words_from(spark, small_root, path).collect()
    vectors = {r["word"]: np.array(r["vector"]) for r in spark.read.parquet(path).collect()}
    vocab = {r["token"] for r in cp.corpus_vocabulary(spark, small_root).collect()}
    assert set(vectors) == vocab
    unknown = {r["lookup_id"] for r in cp.unknown_lookup_words(spark, small_root).collect()}
    by_id = {}
    for r in rows:
        by_id.setdefault(r["lookup_id"], []).append(r)
    assert not (set(by_id) & unknown)
    for lookup_id, group in by_id.items():
        group.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in group] == [1, 2, 3, 4, 5]
        sims = [r["similarity"] for r in group]
        assert sims == sorted(sims, reverse=True)
        for r in group:
            assert r["synonym"] != r["word"] and r["synonym"] in vocab
            a, b = vectors[r["word"]], vectors[r["synonym"]]
            assert r["similarity"] == pytest.approx(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), abs=1e-6)


def test_synonyms_of_sample_corpus(spark, scratch):
    # Lines made up for the test: tide occurs once too rarely to be learned.
    lines = ["salt wind over harbour salt", "wind over harbour tide", "salt harbour tide over wind", "tide salt wind",
             "harbour over salt tide wind", "over harbour"]
    write_table(scratch, "corpus_lines", {"line_id": pa.array(range(6), pa.int64()),
                                           "text": pa.array(lines, pa.string())})
    write_table(scratch, "lookup_words", {"lookup_id": pa.array([1, 2], pa.int64()),
                                           "word": pa.array(["salt", "tide"], pa.string())})
    vocab = {r["token"] for r in cp.corpus_vocabulary(spark, scratch).collect()}
    assert vocab == {"salt", "wind", "over", "harbour"}
    rows = cp.similar_words_from(spark, scratch, f"{scratch}/vectors").collect()
    assert {r["lookup_id"] for r in rows} == {1}
    assert {r["synonym"] for r in rows} == {"wind", "over", "harbour"}
    assert [r["word"] for r in cp.unknown_lookup_words(spark, scratch).collect()] == ["tide"]


def test_all_synonyms_match_brute_force(spark, small_root, scratch):
    path = f"{scratch}/vectors"
    got = {}
    for r in cp.all_synonyms_from(spark, small_root, path).collect():
        got.setdefault(r["word"], []).append((r["pos"], r["synonym"], r["similarity"]))
    rows = spark.read.parquet(path).collect()
    words = [r["word"] for r in rows]
    mat = np.array([r["vector"] for r in rows])
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = unit @ unit.T
    assert set(got) == set(words)
    for i, w in enumerate(words):
        order = sorted((j for j in range(len(words)) if j != i), key=lambda j: (-sims[i, j], words[j]))[:5]
        mine = sorted(got[w])
        assert [s for _, s, _ in mine] == [words[j] for j in order]
        assert [round(x, 9) for _, _, x in mine] == [round(sims[i, j], 9) for j in order]


def test_training_tasks_grow_with_the_text(spark, scratch, monkeypatch):
    # Lines made up for the test: no single one holds a word five times.
    tasks = []
    monkeypatch.setattr(cpo, "fit_word_vectors", lambda *args: tasks.append(args[8:]))
    monkeypatch.setattr(cp, "TASK_BYTES", 10, raising=False)
    for lines in (5, 50):
        root = f"{scratch}/{lines}"
        write_table(root, "corpus_lines", {"line_id": pa.array(range(lines), pa.int64()), "text": pa.array(["salt wind"] * lines, pa.string())})
        cp._train(spark, root)
    assert tasks == [(16,), (45,)]
    assert cp._has_vocabulary(spark, root, sample=1)


def test_tokens_keep_final_line_terminator(spark, scratch):
    # Made-up line ending in a newline after a space.
    write_table(scratch, "corpus_lines", {"line_id": pa.array([0], pa.int64()),
                                           "text": pa.array(["a \n"], pa.string())})
    rows = sorted((r["pos"], r["token"]) for r in cp.tokenize_corpus_lines(spark, scratch).collect())
    assert rows == [(0, "a"), (1, "\n")]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_lines_closest_to_lookup_words(spark, request, which, scratch):
    root, path = request.getfixturevalue(which), f"{scratch}/vectors"
    found = {}
    for r in cp.search_corpus_lines_from(spark, root, path).collect():
        found.setdefault(r.lookup_id, []).append((r.pos, r.line_id, r.similarity))
    vectors = {r.word: np.array(r.vector) for r in spark.read.parquet(path).collect()}
    sums = {}
    for r in cp.tokenize_corpus_lines(spark, root).collect():
        if r.token in vectors:
            sums[r.line_id] = sums.get(r.line_id, 0) + vectors[r.token]
    lines = {i: v / np.linalg.norm(v) for i, v in sums.items() if np.linalg.norm(v) > 0}
    known = {r.lookup_id: vectors[r.word] for r in spark.read.parquet(f"{root}/lookup_words.parquet").collect() if r.word in vectors}
    assert known and found.keys() == known.keys()
    for lookup, rows in found.items():
        word = known[lookup] / np.linalg.norm(known[lookup])
        best = sorted((float(v @ word) for v in lines.values()), reverse=True)[:5]
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(best) + 1)) and len({i for _, i, _ in rows}) == len(best)
        assert [s for _, _, s in rows] == pytest.approx(best, abs=1e-6)
        assert [s for _, _, s in rows] == pytest.approx([float(lines[i] @ word) for _, i, _ in rows], abs=1e-6)


@pytest.mark.parametrize("which", ["small_root", "medium_root", "odd_root"])
def test_vectors_tell_neighbouring_words_from_others(spark, request, which):
    """Words that stand side by side are more similar than random pairs, by 0.05 on average."""
    root = request.getfixturevalue(which)
    vectors = {r.word: np.array(r.vector) / np.linalg.norm(r.vector) for r in cp.word_vectors_fit(spark, root).collect()}
    lines = {}
    for r in cp.tokenize_corpus_lines(spark, root).collect():
        if r.token in vectors:
            lines.setdefault(r.line_id, []).append((r.pos, r.token))
    pairs = [(a, b) for line in lines.values() for (_, a), (_, b) in zip(sorted(line), sorted(line)[1:]) if a != b]
    words, rng = sorted(vectors), np.random.default_rng(0)
    near = np.mean([vectors[a] @ vectors[b] for a, b in pairs])
    far = np.mean([vectors[words[i]] @ vectors[words[j]] for i, j in rng.integers(len(words), size=(20000, 2)) if i != j])
    assert near - far > 0.05
