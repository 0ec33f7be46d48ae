"""Repetition rules against a plain count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tributary.llm import repetition

WORD = r"[^\x20\x09-\x0D]+"


def plain(text: str | None) -> tuple[int, ...]:
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    runs = lambda k: Counter(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    eight = runs(8)
    covered = {j for i in range(len(words) - 7) if eight[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
    longest = max((k for k in range(8, len(words)) if max(runs(k).values()) > 1), default=0)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), sum(len(words[i]) for i in covered), longest)


def test_counts_equal_a_plain_count():
    rng = random.Random(5)
    texts = [None, "", "\n\n", " a\n a\na\n", "x " * 90, "q\n" * 50, "a b c d e f g h i\n" * 2]
    texts += ["".join(rng.choice(["a", "B", "b", "é", "日", "#", " ", " ", "\n"]) for _ in range(rng.randint(0, 200))) for _ in range(150)]
    found = repetition.measure(pa.array(texts))
    for i, text in enumerate(texts):
        assert tuple(int(found[c][i]) for c in repetition._COUNTS) == plain(text), text
        assert sum(s["end"] - s["start"] for s in found["repeats"][i].as_py()) == found["n_repeat_words"][i]


def test_verdicts_and_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(words[:60])
    texts = {1: " ".join(words), 2: "one two", 3: None, 4: "", 5: " ".join(words[:30] * 3),
             # A repeat of 60 words takes under 30% of the text, but is too long.
             6: f"{passage} {' '.join(words[60:])} {passage}", 7: " ".join(words + words[:20]), None: " ".join(words)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = repetition.with_repetition(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (True, False), 6: (False, False),
        7: (False, True), None: (False, True)}
    assert repetition.with_repetition(docs.limit(0)).count() == 0
