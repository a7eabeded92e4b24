"""Tables and run folders that are used again, and jobs that start from text files."""

import os
from follownet.plans import events, jobs
from follownet.sources.lines import read_text_lines

from helpers import edges, rows


def event(spark, event_id, dst, action, hour):
    """One made-up event of user 1."""
    return spark.sql(f"""SELECT {event_id}L event_id, 1L src, {dst}L dst, '{action}' action,
        timestamp'2020-06-01 0{hour}:00:00' event_time, timestamp'2020-06-02 00:00:00' ingest_time""")


def test_an_unfollow_empties_its_shard_and_outlives_older_events(spark, scratch):
    path = f"{scratch}/table"
    events.create_edge_table(edges(spark, [(1, 2), (1, 2)]), path)
    newer, older = event(spark, 8, 2, "unfollow", 5), event(spark, 7, 2, "follow", 3)
    for batch in (newer, newer, older):
        events.merge_events_into_table(spark, path, batch)
        assert rows(events.read_follow_table(spark, path)) == []
    events.merge_events_into_table(spark, path, event(spark, 9, 2, "follow", 6))
    assert rows(events.read_follow_table(spark, path)) == [(1, 2, True)]


def test_shards_without_events_stay(spark, scratch):
    path = f"{scratch}/table"
    events.create_edge_table(edges(spark, [(1, d) for d in range(2, 42)]), path, pairs_per_shard=5)
    events.merge_events_into_table(spark, path, event(spark, 1, 2, "unfollow", 1))
    assert rows(events.read_follow_table(spark, path)) == [(1, d, False) for d in range(3, 42)]


def test_follower_counts_from_text_files(spark, scratch):
    root = f"{scratch}/in put"
    for name, text in (("edges/a.csv", "1,2\n1,3\nbad\n"), ("nodes/n.txt", "1\n2\n")):
        os.makedirs(os.path.dirname(f"{root}/{name}"))
        with open(f"{root}/{name}", "w") as out:
            out.write(text)
    lines = read_text_lines(spark, root, root=root)
    assert {r.file for r in lines.select("file").collect()} == {"edges/a.csv", "nodes/n.txt"}
    assert rows(jobs.run_follower_count_job(lines, f"{scratch}/out")) == [(1, 2), (2, 0)]
    assert rows(spark.read.parquet(f"{scratch}/out/quarantine"), "line") == [("bad",)]
