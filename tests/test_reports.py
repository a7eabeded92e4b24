"""Reports on activity, reach, cores and hops against plain-Python versions, and jobs on text files."""

import datetime
import random

import pytest

from follownet.__main__ import JOBS, run_job
from follownet.operators import approx, coverage, events, hops
from follownet.sources.lines import read_centres, read_counts, read_pairs

from helpers import edges, rows
from test_properties import bfs_all, random_pairs, simple


def neighbours(pairs):
    found = {v: set() for p in pairs for v in p}
    for s, d in simple(pairs):
        found[s].add(d)
        found[d].add(s)
    return found


def peeled(pairs):
    """Core numbers by taking away the user with fewest neighbours left, one at a time."""
    left = neighbours(pairs)
    core, k = {}, 0
    while left:
        v = min(left, key=lambda u: (len(left[u]), u))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return core


HUB = [(0, i) for i in range(100, 160)] + [(i, i + 1) for i in range(200, 230)]


def test_hop_distribution_is_exact_with_few_users_and_close_with_a_sample(spark):
    pairs = random_pairs(3, 150, 420) + [(1, i) for i in range(200, 320)]
    distances = list(bfs_all(pairs).values())
    want = [(h, float(sum(d <= h for d in distances))) for h in range(1, max(distances) + 1)]
    got = hops.hop_distribution(edges(spark, pairs))
    assert rows(got) == want
    assert rows(hops.effective_diameter(got)) == [(min(h for h, n in want if n >= 0.9 * want[-1][1]),)]
    sampled = dict(rows(hops.hop_distribution(edges(spark, pairs), starts=90)))
    assert all(abs(sampled[h] - n) <= max(0.15 * n, 100) for h, n in want if h in sampled) and max(sampled) > len(want) // 2
    assert rows(hops.hop_distribution(edges(spark, []))) == []


@pytest.mark.parametrize("candidates", [1000, 2])
def test_widest_reach(spark, candidates):
    pairs = random_pairs(4, 40, 160) + [(i, 999) for i in range(50, 80)]
    audience = {}
    for s, d in simple(pairs):
        audience.setdefault(d, set()).add(s)
    reached, want = set(), []
    for position in range(1, 21):
        best = min(audience, key=lambda a: (-len(audience[a] - reached), a))
        new = audience[best] - reached
        if not new:
            break
        reached |= new
        want.append((position, best, len(audience[best]), len(new), len(reached)))
    assert rows(coverage.widest_reach(edges(spark, pairs), 20, candidates)) == want
    assert rows(coverage.widest_reach(edges(spark, []))) == []


def test_triangle_estimate_draws_until_enough_are_closed(spark):
    # 1,000 separate triangles among many open pairs of neighbours.
    pairs = [p for i in range(1000) for p in ((3 * i, 3 * i + 1), (3 * i + 1, 3 * i + 2), (3 * i + 2, 3 * i))]
    pairs += [(10_000 + 300 * h + i, 10_000 + 300 * ((h + i) % 150 + 150) + h % 7) for h in range(150) for i in range(100)]
    for seed in (1, 2, 3):
        [(estimate,)] = rows(approx.approx_triangle_count(edges(spark, pairs), wedges=2000, seed=seed))
        assert abs(estimate - 1000) <= 100


def event_rows(seed, n=400):
    rnd = random.Random(seed)
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    found = []
    for i in range(n):
        at = start + datetime.timedelta(minutes=rnd.choice([rnd.randrange(300), 60, 120]), microseconds=rnd.choice([0, 0, 1]))
        row = (i, rnd.randrange(4), rnd.randrange(5), rnd.choice([" Follow", "follow", "UNFOLLOW", "block", None]), at, at)
        found += [row, row] if i % 9 == 0 else [row]
    return found


EVENTS = "event_id long, src long, dst long, action string, event_time timestamp, ingest_time timestamp"


def test_busiest_hour_of_following(spark):
    found = event_rows(5)
    follows = {(e, s, d, t) for e, s, d, a, t, _ in found if a and a.strip().lower() == "follow"}
    want, hour = [], datetime.timedelta(hours=1)
    for user in sorted({f[1] for f in follows}):
        own = [f for f in follows if f[1] == user]
        n, start = min((-sum(s <= f[3] < s + hour for f in own), s) for s in {f[3] for f in own})
        want.append((user, -n, start.timestamp(), len({f[2] for f in own if start <= f[3] < start + hour})))
    got = events.follow_bursts(spark.createDataFrame(found, EVENTS)).selectExpr("id", "n_follows", "unix_micros(hour_start) / 1000000 at", "n_accounts")
    assert rows(got) == want


def test_follow_periods_give_the_graph_of_any_moment(spark):
    found = event_rows(6)
    base = spark.createDataFrame([(1, 2, None), (1, 2, None), (3, 1, found[0][4]), (9, 9, None)], "src long, dst long, followed_at timestamp")
    log = spark.createDataFrame(found, EVENTS)
    periods = events.follow_periods(base, log)
    end = datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)
    now = rows(events.follow_event_merge(base.select("src", "dst"), log), "src", "dst")
    assert rows(events.followed_at(periods, end)) == now == rows(periods.where("followed_to is null"), "src", "dst")
    middle = found[0][4]
    early = rows(events.follow_event_merge(base.select("src", "dst"), log.where(log.event_time <= middle)), "src", "dst")
    assert [p for p in rows(events.followed_at(periods, middle)) if p != (3, 1)] == [p for p in early if p != (3, 1)]


@pytest.fixture()
def text_folder(tmp_path):
    folder = tmp_path / "in"
    files = {
        "edges/a.csv": "1,2\n2,3\n3,1\n1,3\nbad line\n4,1\n", "nodes/n.txt": "1\n2\n3\n4\n5\n",
        "setup/counts/part-0": "1\t5\n2, 1\n 3 1 \n1 9\nonly\n1 2 3\n", "setup/counts/other": "7 7\n",
        "centroids/good.tsv": "1\t1.0\r\n2\t3.5\n\n", "centroids/bad.tsv": "1\t100\n",
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, newline="")
    return folder


def test_pairs_are_read_from_a_file_or_by_name_prefix(spark, text_folder):
    counts = str(text_folder / "setup/counts")
    assert rows(read_counts(spark, counts, "part-")) == rows(read_counts(spark, f"{counts}/part-0")) == [(1, 5), (1, 9), (2, 1), (3, 1)]
    assert len(rows(read_counts(spark, counts))) == 5
    assert rows(read_centres(spark, str(text_folder / "centroids"), "good")) == [("good", 1, 1.0), ("good", 2, 3.5)]
    assert rows(read_pairs(spark, counts, "other")) == [("other", "7", "7")]


@pytest.mark.parametrize("job,want", [
    ("follower-counts", [(1, 2), (2, 1), (3, 1), (4, 1), (5, 0)]),
    ("degree-setup", [(1, 2), (2, 1), (3, 1), (4, 1)]),
    ("kmeans", [(1, 1.25, 4)]),
    ("cluster-movement", [(0, 1, 1), (1, 1, 2), (2, 0, 1), (2, 1, 1)]),
    ("directed-triangles", [(1,)]),
    ("undirected-triangles", [(1, 2, 3)]),
    ("diameter", [(2,)]),
    ("pagerank", None),
])
def test_jobs_run_on_text_files(spark, text_folder, tmp_path, job, want):
    got = rows(run_job(spark, job, str(text_folder), str(tmp_path / "out")))
    assert got == want if want is not None else len(got) == 6
    with pytest.raises(ValueError):
        run_job(spark, job, str(text_folder), str(tmp_path / "out"))


def test_every_job_is_tested():
    assert len(JOBS) == 8
