"""Token alignment against a plain merge of each text's tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from tributary.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATHS[0]), reason="TOKENIZER_DIR names no tokenizer files")


def plain(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    with open(PATHS[0], encoding="utf-8") as one, open(PATHS[1], "rb") as two:
        tools = token_alignment.load_tokenizers(one.read(), two.read())
    found, counts = [], Counter()
    for text in texts:
        links, groups, whole = [], [], (" " + (text or "")).encode()
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(table[i] for i in side) != whole for side, table in zip(ids, (tools.bytes_a, tools.bytes_b))):
            ids = [], []
        ends, upto = [{}, {}], (0, 0)
        for side in (0, 1):
            at = 0
            for k, i in enumerate(ids[side]):
                at += len((tools.bytes_a, tools.bytes_b)[side][i])
                ends[side][at] = k + 1
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, x)) for x in (ids[0][upto[0]: i], ids[1][upto[1]: j])))
            links.append((ids[0][i - 1], ids[1][j - 1]))
            upto = i, j
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    top = Counter()
    for (_, b_id), n in counts.items():
        top[b_id] = max(top[b_id], n)
    return [(i, x, y, g, len(l), sum(counts[p] == top[p[1]] for p in l), sum(counts[p] for p in l), sha) for i, (x, y, g, l, sha) in enumerate(found)]


@pytest.mark.parametrize("most", [token_alignment.PAIRS, 30, 0])
def test_alignment_equals_a_plain_merge(spark, most):
    rng = random.Random(4)
    parts = ["a", "B", " ", "  ", "\n", "\t", " ", "　", "é", "漢字", "▁", "'s", "123", " the", "<s>", "<|endoftext|>", "👍", "\0", "\r\n", "\u0085"]
    texts = [None, "", " ", "\n", "a", "word " * 3000, "x" * 5000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found, pairs = token_alignment.align_tokenizers(docs, *PATHS, most_pairs=most)
    found = sorted(map(tuple, found.collect()))
    assert found == plain(texts)
    assert pairs.selectExpr("sum(n)").first()[0] == sum(r[4] for r in found)


def test_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    found, _ = token_alignment.align_tokenizers(docs, *PATHS)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert token_alignment.align_tokenizers(docs.limit(0), *PATHS)[0].count() == 0
