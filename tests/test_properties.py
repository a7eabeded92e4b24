"""Operators on seeded random graphs against plain-Python brute force."""

import itertools
import random
from collections import deque

import pytest

from pyspark.sql import functions as F

from follownet.operators import approx, degrees, pagerank, spread, suggestions

from helpers import edges, rows


def random_pairs(seed, n=25, m=90):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(1, n + 1), rnd.randrange(1, n + 1)) for _ in range(m)]
    pairs += pairs[:5]          # repeated rows
    pairs += [(3, 3), (7, 7)]   # self-loops
    return pairs


def simple(pairs):
    return {(s, d) for s, d in pairs if s != d}


def bfs_all(pairs):
    adj = {}
    for s, d in simple(pairs):
        adj.setdefault(s, set()).add(d)
    out = {}
    for s in adj:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for t, h in dist.items():
            if t != s:
                out[(s, t)] = h
    return out


def undirected_triangles(pairs):
    und = {frozenset(p) for p in simple(pairs)}
    vs = sorted({v for p in und for v in p})
    return {(a, b, c) for a, b, c in itertools.combinations(vs, 3)
            if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= und}


def directed_triangles(pairs):
    p = simple(pairs)
    found = set()
    for a, b in p:
        for c in {d for s, d in p if s == b}:
            if (c, a) in p and len({a, b, c}) == 3:
                found.add(tuple(sorted((a, b, c))))
    return found


SEEDS = [1, 2, 3]


@pytest.mark.parametrize("seed", SEEDS)
def test_degrees_sum_to_edge_rows(spark, seed):
    pairs = random_pairs(seed)
    e = edges(spark, pairs)
    assert sum(n for _, n in rows(degrees.degree_counts(e, "src"))) == len(pairs)
    assert sum(n for _, n in rows(degrees.degree_counts(e, "dst"))) == len(pairs)
    hist = rows(degrees.degree_histogram(degrees.degree_counts(e)))
    assert sum(d * n for d, n in hist) == len(pairs)


@pytest.mark.parametrize("seed", SEEDS)
def test_pagerank_matches_the_recurrence(spark, scratch, seed):
    pairs = random_pairs(seed)
    vs = sorted({v for p in pairs for v in p})
    n = len(vs)
    out = {v: sum(1 for s, _ in pairs if s == v) for v in vs}
    has_in = {d for _, d in pairs}
    rank = {v: 1.0 / n for v in vs}
    rank[0] = 0.0
    totals = []
    for _ in range(10):
        inflow = dict.fromkeys(vs, 0.0)
        for s, d in pairs:
            inflow[d] += rank[s] / out[s]
        dangling = sum(rank[v] for v in vs if out[v] == 0)
        rank = {v: (inflow[v] + dangling / n if v in has_in else rank[v]) for v in vs}
        rank[0] = dangling
        totals.append(sum(rank.values()))
    e = edges(spark, pairs)
    got = dict(rows(pagerank.pagerank(e, 10, run_dir=f"{scratch}/pr")))
    assert got == pytest.approx(rank)
    mass = rows(pagerank.rank_mass(e, 10, run_dir=f"{scratch}/pr"))
    assert [t for _, t in mass] == pytest.approx(totals)


def test_pagerank_with_salted_hubs_is_unchanged(spark, scratch):
    pairs = random_pairs(4) + [(1, v) for v in range(2, 26)]
    e = edges(spark, pairs)
    plain = dict(rows(pagerank.RankRun(e, run_dir=f"{scratch}/a").run(5)))
    salted = dict(rows(pagerank.RankRun(e, run_dir=f"{scratch}/b", hub_edges=3).run(5)))
    assert salted == pytest.approx(plain)


@pytest.mark.parametrize("seed", SEEDS[:2])
def test_triangle_estimate_is_close_for_any_draw(spark, seed):
    pairs = random_pairs(9, n=160, m=7000)  # has more pairs of neighbours than are drawn
    exact = len(undirected_triangles(pairs))
    est = approx.approx_triangle_count(edges(spark, pairs), wedges=60_000, seed=seed).first()[0]
    assert est != exact and abs(est - exact) <= 0.02 * exact
    assert approx.approx_triangle_count(edges(spark, pairs), wedges=10_000_000, seed=seed).first()[0] == exact
    assert approx.approx_triangle_count(edges(spark, [(1, 2), (2, 2)])).first()[0] == 0


def test_near_equal_ranks_are_ties(spark):
    ranks = spark.createDataFrame([(5, 0.1 + 0.2), (3, 0.3), (9, 0.4), (1, 0.2999)], "id long, rank double")
    assert [r.id for r in pagerank.top_ranks(ranks, 3).collect()] == [9, 3, 5]


def test_edges_stay_in_place_when_ranks_are_sent(spark):
    graph = spread.PlacedEdges(edges(spark, random_pairs(7)), hub_edges=3)
    with graph.layout():
        plan = graph.send(spark.range(30).withColumn("rank", F.rand(1)))._jdf.queryExecution().executedPlan().toString()
    # The rows that are sent are shuffled and sorted; the edges are only scanned.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count(" Sort [") == 1, plan


def components(pairs):
    reach = set(bfs_all(pairs))
    out = {}
    for v in sorted({v for p in pairs for v in p}):
        group = [u for u in {v} | {t for s, t in reach if s == v} if u == v or (u, v) in reach]
        out[v] = (min(group), len(group))
    return out


@pytest.mark.parametrize("paths_per_slice", [5, 1_000_000])
def test_suggestions_match_counted_paths(spark, paths_per_slice):
    pairs = random_pairs(8) + [(1, v) for v in range(2, 20)] + [(v, 1) for v in range(5, 25)]
    p = simple(pairs)
    want = []
    for a in {a for a, _ in p}:
        shared = {}
        for b in {b for x, b in p if x == a}:
            for c in {c for x, c in p if x == b and c != a and (a, c) not in p}:
                shared[c] = shared.get(c, 0) + 1
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:4]
        want += [(a, i, c, k) for i, (c, k) in enumerate(best, start=1)]
    got = suggestions.follow_suggestions(edges(spark, pairs), 4, paths_per_slice=paths_per_slice, groups=3)
    assert rows(got) == sorted(want)
