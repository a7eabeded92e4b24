"""Hand-derived examples: small graphs whose answers can be checked by eye."""

import pytest

from follownet.operators import degrees, edges as E, pagerank
from follownet.sources import lines as L

from helpers import edges, lines, rows

TRIANGLE = [(1, 2), (2, 3), (3, 4), (3, 1)]
CYCLIC = [(1, 2), (2, 3), (3, 4), (4, 5), (2, 5), (5, 1)]


def test_follower_counts_keep_listed_users_without_edges(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 31)], "id long")
    out = {1: 5, 3: 51, 20: 64, 41: 880}
    e = edges(spark, [(s, 1000 + j) for s, n in out.items() for j in range(n)])
    got = dict(rows(degrees.follower_counts(nodes, e), "id", "followers"))
    assert len(got) == 31
    assert {k: got[k] for k in out} == out
    assert all(v == 0 for k, v in got.items() if k not in out)


def test_mutual_follows_and_duplicates(spark):
    e = edges(spark, [(1, 2), (2, 1), (1, 2), (3, 3), (3, 4)])
    assert rows(E.mutual_follows(e)) == [(1, 2)]
    assert rows(E.duplicate_edges(e)) == [(1, 2, 2)]
    assert rows(E.symmetrize(e, flag=None)).count((3, 3)) == 2


def test_pagerank_on_chains_that_end_in_the_sink(spark, scratch):
    e = edges(spark, [(1, 2), (2, 0), (3, 4), (4, 0)])
    run = pagerank.RankRun(e, run_dir=f"{scratch}/chains")
    assert dict(rows(run.run(1))) == pytest.approx({0: 0.5, 1: 0.25, 2: 0.375, 3: 0.25, 4: 0.375})
    assert [t for _, t in rows(run.mass_history(2))] == pytest.approx([1.75, 2.125])
    assert [c for _, c in rows(run.change_history(2))] == pytest.approx([0.125, 0.0625])
    with pytest.raises(ValueError):
        pagerank.pagerank(edges(spark, [(0, 1)]), 1)


def test_pagerank_without_edges_into_the_sink(spark, scratch):
    pairs = [(1, 2), (2, 9), (3, 4), (4, 9)]
    got = dict(rows(pagerank.pagerank(edges(spark, pairs), iterations=2, run_dir=f"{scratch}/ok")))
    assert got == pytest.approx(_brute_pagerank(pairs, 2))


def _brute_pagerank(pairs, rounds, sink=0):
    vs = sorted({v for p in pairs for v in p})
    n = len(vs)
    out = {v: sum(1 for s, _ in pairs if s == v) for v in vs}
    has_in = {d for _, d in pairs}
    rank = {v: 1.0 / n for v in vs}
    rank[sink] = 0.0
    for _ in range(rounds):
        inflow = {v: 0.0 for v in vs}
        for s, d in pairs:
            inflow[d] += rank[s] / out[s]
        dangling = sum(rank[v] for v in vs if out[v] == 0)
        new = {v: (inflow[v] + dangling / n if v in has_in else rank[v]) for v in vs}
        new[sink] = dangling
        rank = new
    return rank


def test_bad_edge_lines_drop_or_fail(spark):
    texts = ["1,2", "2,3", "7", "4,x", "5,6,9", ""]
    ok = L.parse_edge_lines(lines(spark, texts))
    assert rows(ok, "src", "dst") == [(1, 2), (2, 3), (5, 6)]
    assert rows(ok.select("src")) == [(1,), (2,), (5,)]
    bad = L.quarantine_edge_lines(lines(spark, texts))
    assert sorted(r["line"] for r in bad.collect()) == ["", "4,x", "7"]
    with pytest.raises(Exception):
        L.parse_edge_lines(lines(spark, texts), on_malformed="fail").select("src").collect()


def test_padded_and_odd_edge_lines(spark):
    # Made-up dirty lines: CRLF, byte-order mark, zero padding, overflow.
    texts = [" 1 ,\t2\r", "﻿3,4", "007,8", "9;10", "11\t12", "99999999999999999999,1", "-5,+6"]
    got = rows(L.parse_edge_lines(lines(spark, texts)), "src", "dst")
    assert got == [(-5, 6), (1, 2), (7, 8)]


def test_padded_count_lines(spark):
    texts = ["1\t500\t", "\t2\t7", "3,9,", "6610101     1448", "4\t5\t6", "8", ""]
    got = rows(L.parse_count_lines(lines(spark, texts, "setup/counts/part-0")), "id", "degree")
    assert got == [(1, 500), (2, 7), (3, 9), (6610101, 1448)]
