"""Ranked search against a plain count over small rows."""

import math
import random
import re
from collections import Counter

import pytest

from follownet.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, top):
    texts = {}
    for doc_id, text in documents:
        texts[doc_id] = texts.get(doc_id, []) + terms(text)
    texts = {d: Counter(t) for d, t in texts.items() if t and d is not None}
    n_docs, length = len(texts), sum(map(Counter.total, texts.values()))
    df = Counter(t for found in texts.values() for t in found)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, wanted in asked.items():
        scores = []
        for d, found in texts.items():
            m = 50 + 50 * found.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 20 * m)) for t in wanted & set(found))
            if score > 0:
                scores.append((-score, d))
        out += [(item_id, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], start=1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("owners,per_block", [(1, 1000), (3, 7)])
def test_ranking_matches_brute_force(spark, owners, per_block):
    draw = random.Random(owners)
    words = ["the", "Éa", "ÉA", "x1"] + [f"w{i}" for i in range(60)]
    weights = [60, 9, 9, 9] + [60 / (i + 1) for i in range(60)]
    def text(n):
        return draw.choice([" ", ". ", "-"]).join(w.upper() if draw.random() < 0.2 else w for w in draw.choices(words, weights, k=n))
    documents = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(90)]
    documents += [(90, None), (91, ""), (92, "?! "), (5, "again w3"), (None, "w1 w2"), (93, documents[3][1]), (94, "w7 " * 30_000)]
    items = [(f"i{j}", text(12)) for j in range(9)] + [("none", "absent"), ("null", None), ("i2", "w9 w9"), (None, "w5")]
    docs = spark.createDataFrame([(*d, "kept", "kept") for d in documents], "doc_id long, text string, score string, term string")
    got = rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), 6, owners, per_block)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(documents, items, 6)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
