"""Similarity operators against plain comparisons of all pairs, on random text
made up for the tests."""

from __future__ import annotations

import random

import pytest

from tributary.llm import decontaminate, line_dedup, ngram_join, text_blocks

WORDS = [f"w{i}" for i in range(2000)]


def near(a: list[str], b: list[str]) -> bool:
    """Whether two lines of five words or more differ by at most one word."""
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_line_dedup_equals_comparison_of_all_lines(spark):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(rng.choice("abcd") for _ in range(rng.randint(3, 11))) for _ in range(rng.randint(1, 6)))
             for _ in range(200)]
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            if not any(near(words, other) for other in seen):
                kept.append(line)
            seen.append(words)
        want[i] = "\n".join(kept)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(texts)
    assert all(r.removed_lines == texts[r.doc_id].count("\n") + 1 - (want[r.doc_id].count("\n") + 1 if want[r.doc_id] else 0) for r in got)


@pytest.mark.parametrize("block", [512, 16])
def test_near_duplicate_classes_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(text_blocks, "BLOCK", block)
    rng = random.Random(6)
    texts = []
    for size in (1, 1, 2, 5, 20, 120):
        base = rng.choices(WORDS, k=120)
        for _ in range(size):
            copy = base.copy()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(copy)
    grams = [{tuple(t[i: i + 5]) for i in range(len(t) - 4)} for t in texts]
    alike = [[j for j in range(len(texts)) if texts[i] != texts[j] and 5 * len(grams[i] & grams[j]) >= 4 * len(grams[i] | grams[j])]
             for i in range(len(texts))]
    classes = list(range(len(texts)))
    changed = True
    while changed:
        best = [min([classes[i], *(classes[j] for j in range(len(texts)) if texts[i] == texts[j]), *(classes[j] for j in alike[i])])
                for i in range(len(texts))]
        changed, classes = best != classes, best
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_join.near_duplicate_classes(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == classes
    for i, others in enumerate(alike):
        assert got[i].similar_to in others if others else got[i].similar_to is None
        assert got[i].links == len({tuple(texts[j]) for j in others})


def test_short_benchmark_items_are_all_found(spark):
    rng = random.Random(7)
    items = [rng.choices(WORDS, k=5 + i % 4) for i in range(400)]
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 400)) + item + rng.choices(WORDS, k=rng.randint(0, 400))) for item in items]
    few = [(1000, "yes it is"), (1001, "no")]
    docs = spark.createDataFrame([*enumerate(texts), (1000, "yes  it is\n"), (1001, "no it is not so"), (1002, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + few, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, bench).collect()}
    assert found == {(i, i) for i in range(400)} | {(1000, 1000)}
