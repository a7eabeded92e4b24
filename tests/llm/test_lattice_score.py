"""Subword likelihood: the lattice against all splits, and documents against plain counts."""

import math
import os
import re
import zlib
from collections import Counter

import pytest

from follownet.llm import lattice_score
from follownet.llm.lattice_score import Lattice, score_texts


def splits(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        for rest in splits(text[end:]):
            yield [text[:end], *rest]


def test_forward_sums_over_all_splits():
    weights = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.05, "ab": 0.2, "ba": 0.1, "aba": 0.02}
    lattice = Lattice({p: math.log(w) for p, w in weights.items()}, [math.log(0.001)] * 256)
    for word in ("a", "abab", "babaab"):
        want, pieces = 0.0, Counter()
        for split in splits("▁" + word):
            p = math.prod(weights.get(part, 0.0) for part in split)
            want += p
            for part in split:
                pieces[part] += p
        assert lattice.log_probability(word) == pytest.approx(math.log(want))
        expected = {}
        lattice.expected_pieces(word, 3, expected)
        assert expected == pytest.approx({part: 3 * p / want for part, p in pieces.items() if p})
    assert lattice.log_probability("é") == pytest.approx(math.log(0.1) + 2 * math.log(0.001))


def test_documents_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice_score, "FREQUENT_WORDS", 20)
    texts = ["The cat sat", "the CAT\tran \n far", None, "", "  ", "Étude étude", "the the the"] * 5 + ["long " * 30_000, "far", "unseenword"]
    rows = [(i, t, "kept", 1.0) for i, t in enumerate(texts)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], lattice_score.VOCABULARY_FILE)
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, score double")
    got = {r.doc_id: r for r in score_texts(docs, path).collect()}

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]

    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    train = Counter(w for i, t, *_ in rows if not held[i] for w in tokens(t))
    total = train.total()
    assert len(got) == len(rows) and any(held.values())
    for i, text, *_ in rows:
        found = tokens(text)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held[i], len(found), total)
        assert got[i].n_known == sum(train[w] > 0 for w in found)
        assert got[i].base_score == pytest.approx(sum(math.log10((train[w] + 0.1) / (total + 0.1 * (len(train) + 1))) for w in found))
        assert got[i].score < 0
    assert got[0].score == pytest.approx(got[7].score)
    assert got[0].score / got[0].n_tokens > got[37].score / got[37].n_tokens  # seen words against an unseen one
    assert score_texts(docs.limit(0), path).collect() == []
