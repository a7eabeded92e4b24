"""Streaming jobs: the result equals the batch answer however input is split,
and a job stopped between arrivals resumes without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from follownet.operators import degrees, events as ev
from follownet.sources import lines as L
from follownet.sources.tables import read_edges_table, read_events_table, read_raw_lines
from follownet.streaming import jobs as S

from helpers import rows


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, one folder per arrival."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, inbox, upto):
    """Move the first ``upto`` arrivals' part files into the watched folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_follow_state_resumes_and_matches_batch(spark, small_dir, scratch):
    events = read_events_table(spark, small_dir)
    arrivals = split_into_files(events, f"{scratch}/staged", 4, ["ingest_time", "event_id"])
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    land(arrivals, inbox, 2)
    S.start_follow_state(S.read_stream(spark, inbox, S.EVENTS_SCHEMA, files_per_batch=1), out)
    land(arrivals, inbox, 4)
    S.start_follow_state(S.read_stream(spark, inbox, S.EVENTS_SCHEMA, files_per_batch=1), out)
    got = rows(S.read_follow_state(spark, out), "src", "dst", "following", "updated_at")
    want = rows(ev.latest_pair_state(events), "src", "dst", "following", "updated_at")
    assert got == want


def test_follow_state_does_not_depend_on_arrival_order(spark, small_dir, scratch):
    events = read_events_table(spark, small_dir)
    arrivals = split_into_files(events, f"{scratch}/staged", 3, [F.desc("event_id")])
    land(arrivals, f"{scratch}/inbox", 3)
    S.start_follow_state(S.read_stream(spark, f"{scratch}/inbox", S.EVENTS_SCHEMA, files_per_batch=1),
                         f"{scratch}/out")
    got = rows(S.read_follow_state(spark, f"{scratch}/out"), "src", "dst", "following", "updated_at")
    want = rows(ev.latest_pair_state(events), "src", "dst", "following", "updated_at")
    assert got == want


def test_follower_counts_resume_without_double_counting(spark, small_dir, scratch):
    export = spark.read.parquet(os.path.join(small_dir, "follow_edges.parquet"))
    arrivals = split_into_files(export, f"{scratch}/staged", 3, ["edge_id"])
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    land(arrivals, inbox, 1)
    S.start_follower_counts(S.read_stream(spark, inbox, S.EDGES_SCHEMA), out)
    S.start_follower_counts(S.read_stream(spark, inbox, S.EDGES_SCHEMA), out)
    land(arrivals, inbox, 3)
    S.start_follower_counts(S.read_stream(spark, inbox, S.EDGES_SCHEMA, files_per_batch=1), out)
    got = rows(S.read_follower_counts(spark, out))
    want = rows(degrees.degree_counts(read_edges_table(spark, small_dir, False)))
    assert got == want


def test_edge_ingest_keeps_every_line_once(spark, small_dir, scratch):
    raw = read_raw_lines(spark, small_dir)
    arrivals = split_into_files(raw, f"{scratch}/staged", 3, ["file", "line_no"])
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    land(arrivals, inbox, 2)
    S.start_edge_ingest(S.read_stream(spark, inbox, S.RAW_LINES_SCHEMA), out)
    land(arrivals, inbox, 3)
    S.start_edge_ingest(S.read_stream(spark, inbox, S.RAW_LINES_SCHEMA), out)
    edge_lines = read_raw_lines(spark, small_dir, L.EDGE_PREFIX)
    assert rows(spark.read.parquet(f"{out}/edges")) == rows(L.parse_edge_lines(edge_lines))
    assert rows(spark.read.parquet(f"{out}/quarantine")) == rows(L.quarantine_edge_lines(edge_lines))


def test_hourly_follows_drop_only_late_rows(spark, small_dir, scratch):
    events = read_events_table(spark, small_dir)
    arrivals = split_into_files(events, f"{scratch}/staged", 6, ["ingest_time", "event_id"])
    land(arrivals, f"{scratch}/inbox", 6)
    S.start_hourly_follows(S.read_stream(spark, f"{scratch}/inbox", S.EVENTS_SCHEMA, files_per_batch=1),
                           f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out/hourly")
    assert got.where((F.unix_seconds("window_end") - F.unix_seconds("window_start")) != 3600).count() == 0
    batch = (ev.kept_events(events).where(F.col("is_follow"))
             .groupBy("dst", F.window("event_time", "1 hour").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("all_follows")))
    joined = got.join(batch, ["dst", "window_start"], "left")
    assert joined.where(F.col("all_follows").isNull() | (F.col("follows") > F.col("all_follows"))).count() == 0
    assert got.count() > 0


def test_compaction_between_arrivals_changes_nothing(spark, small_dir, scratch):
    events = read_events_table(spark, small_dir)
    export = spark.read.parquet(os.path.join(small_dir, "follow_edges.parquet"))
    ev_arrivals = split_into_files(events, f"{scratch}/staged-ev", 3, ["ingest_time", "event_id"])
    ed_arrivals = split_into_files(export, f"{scratch}/staged-ed", 3, ["edge_id"])
    for upto in (1, 2, 3):
        land(ev_arrivals, f"{scratch}/ev", upto)
        land(ed_arrivals, f"{scratch}/ed", upto)
        S.start_follow_state(S.read_stream(spark, f"{scratch}/ev", S.EVENTS_SCHEMA), f"{scratch}/state")
        S.start_follower_counts(S.read_stream(spark, f"{scratch}/ed", S.EDGES_SCHEMA), f"{scratch}/counts")
        if upto < 3:
            assert S.compact_follow_state(spark, f"{scratch}/state") >= 0
            assert S.compact_follower_counts(spark, f"{scratch}/counts") >= 0
    got = rows(S.read_follow_state(spark, f"{scratch}/state"), "src", "dst", "following", "updated_at")
    assert got == rows(ev.latest_pair_state(events), "src", "dst", "following", "updated_at")
    got = rows(S.read_follower_counts(spark, f"{scratch}/counts"))
    assert got == rows(degrees.degree_counts(read_edges_table(spark, small_dir, False)))


def test_stored_tables_may_be_folders_of_part_files(spark, small_dir, scratch):
    for name in ("raw_lines", "follow_edges", "follow_events"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (S.streaming_edge_ingest, S.streaming_follower_counts, S.streaming_follow_state):
        assert rows(job(spark, scratch)) == rows(job(spark, small_dir))
    assert S.hourly_follows_watermarked(spark, scratch).count() > 0


def test_follow_state_takes_the_earliest_copy_of_an_event(spark, scratch):
    # Made-up events: the first copy of event 2 is a block, its later copy a follow.
    base = "SELECT {}L event_id, 1L src, 2L dst, '{}' action, timestamp'2020-06-01 0{}:00:00' event_time, " \
           "timestamp'2020-06-01 1{}:00:00' ingest_time"
    for values in ((2, "follow", 2, 5), (1, "unfollow", 1, 1), (2, "block", 2, 2)):
        spark.sql(base.format(*values)).write.mode("append").parquet(f"{scratch}/inbox")
        S.start_follow_state(S.read_stream(spark, f"{scratch}/inbox", S.EVENTS_SCHEMA), f"{scratch}/out")
    assert rows(S.read_follow_state(spark, f"{scratch}/out"), "src", "dst", "following") == [(1, 2, False)]
