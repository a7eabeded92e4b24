"""Event-stream reports and the merge of events into the edge table.

The merge keeps the follow graph as a Parquet table split into hash shards
of ``(src, dst)``.  Applying a batch of events rewrites only the shards the
events touch (dynamic partition overwrite), so an upsert costs in proportion
to the events, not to the whole graph; re-applying the same events leaves
the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import events as ev
from follownet.session import materialize, new_run_dir
from follownet.sources.tables import FOLLOW_EDGES, read_edges_table, read_events_table, read_table

PAIRS_PER_SHARD = 1_000_000
TABLE_SCHEMA = ("src long, dst long, present boolean, from_events boolean, event_time timestamp, event_id long, "
                "shards long, shard int")

_DEDUP = """(SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM follow_events) t
  WHERE rn = 1)"""
_KEPT = f"""(SELECT event_id, src, dst, event_time, lower(trim(action)) = 'follow' AS is_follow
  FROM {_DEDUP} d WHERE lower(trim(action)) IN ('follow', 'unfollow'))"""


def dedup_follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest-ingested copy."""
    return ev.dedup_events(read_events_table(spark, tables_dir))


DEDUP_FOLLOW_EVENTS_SQL = f"""
SELECT event_id, src, dst, action, event_time, ingest_time FROM {_DEDUP} d
"""


def daily_follow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows gained, lost and net per account and UTC day."""
    return ev.daily_follow_balance(read_events_table(spark, tables_dir))


DAILY_FOLLOW_BALANCE_SQL = f"""
SELECT dst, CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(*) FILTER (WHERE is_follow) AS follows,
       COUNT(*) FILTER (WHERE NOT is_follow) AS unfollows,
       COUNT(*) FILTER (WHERE is_follow) - COUNT(*) FILTER (WHERE NOT is_follow) AS net
FROM {_KEPT} k GROUP BY 1, 2
"""


def _write_shards(pairs: DataFrame, path: str) -> None:
    """Replace the shards that ``pairs`` has rows of; each is written by one task."""
    shard = F.pmod(F.xxhash64("src", "dst"), F.col("shards")).cast("int")
    (pairs.withColumn("shard", shard).repartition("shard")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(path))


def create_edge_table(edges: DataFrame, path: str, pairs_per_shard: int = PAIRS_PER_SHARD) -> None:
    """Store the distinct ``(src, dst)`` pairs as a sharded follow table.

    The number of shards follows from the number of edges and is stored with
    every row, so later merges use the same one.
    """
    shards = edges.count() // pairs_per_shard + 1
    _write_shards(edges.select(
        "src", "dst", F.lit(True).alias("present"), F.lit(False).alias("from_events"),
        F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("long").alias("event_id"),
        F.lit(shards).cast("long").alias("shards")).distinct(), path)


def merge_events_into_table(spark: SparkSession, path: str, events: DataFrame) -> None:
    """Upsert follow/unfollow events into the sharded table at ``path`` in place.

    A pair keeps the event that decided it, also when that was an unfollow, so
    an older event that arrives in a later batch does not override a newer one.
    Shards without events are not rewritten.
    """
    table = spark.read.schema(TABLE_SCHEMA).parquet(path)
    first = table.select("shards").first()
    shards = first["shards"] if first else 1
    decided = ev.latest_pair_state(events).select(
        "src", "dst", F.col("following").alias("present"), F.lit(True).alias("from_events"),
        F.col("updated_at").alias("event_time"), "event_id", F.lit(shards).cast("long").alias("shards"))
    decided = materialize(decided.withColumn("shard", F.pmod(F.xxhash64("src", "dst"), "shards").cast("int")))
    current = table.join(decided.select("shard").distinct(), "shard", "left_semi")
    verdict = F.max(F.struct("from_events", "event_time", "event_id", "present")).alias("last")
    merged = current.unionByName(decided).groupBy("src", "dst", "shards").agg(verdict).select(
        "src", "dst", "last.*", "shards")
    # Stored first, so that the overwrite never reads files it replaces.
    _write_shards(materialize(merged), path)


def read_follow_table(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst, from_events)`` of the pairs that follow now."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).where("present").select("src", "dst", "from_events")


def follow_event_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who follows whom after the event week, via an in-place sharded upsert."""
    path = new_run_dir(spark, "follow-table")
    create_edge_table(read_edges_table(spark, tables_dir, False), path)
    merge_events_into_table(spark, path, read_events_table(spark, tables_dir))
    return read_follow_table(spark, path)


FOLLOW_EVENT_MERGE_SQL = f"""
WITH last AS (
  SELECT src, dst, is_follow FROM (
    SELECT src, dst, is_follow,
           ROW_NUMBER() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) AS rn
    FROM {_KEPT} k) t WHERE rn = 1),
base AS (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL)
SELECT COALESCE(b.src, l.src) AS src, COALESCE(b.dst, l.dst) AS dst, l.is_follow IS NOT NULL AS from_events
FROM base b FULL OUTER JOIN last l ON b.src = l.src AND b.dst = l.dst
WHERE COALESCE(l.is_follow, b.src IS NOT NULL)
"""


def follower_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers of every account before and after the event week."""
    return ev.follower_count_changes(read_edges_table(spark, tables_dir, False), read_events_table(spark, tables_dir))


FOLLOWER_COUNT_CHANGES_SQL = f"""
SELECT id, CAST(sum(b) AS BIGINT) AS followers_before, CAST(sum(a) AS BIGINT) AS followers_after, CAST(sum(a) - sum(b) AS BIGINT) AS change
FROM (SELECT dst AS id, 1 AS b, 0 AS a FROM (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL) p
      UNION ALL SELECT dst, 0, 1 FROM ({FOLLOW_EVENT_MERGE_SQL}) m) t
GROUP BY id
"""


def run_follow_history_job(edges: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Write every follow period to ``out_dir/periods`` and return the table.

    :func:`follownet.operators.events.followed_at` reads the graph of any moment from it.
    """
    ev.follow_periods(edges, events).write.parquet(f"{out_dir}/periods")
    return edges.sparkSession.read.parquet(f"{out_dir}/periods")


def follow_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which one user followed another, from the export and the events."""
    edges = read_table(spark, tables_dir, FOLLOW_EDGES).where("dst is not null")
    return run_follow_history_job(edges, read_events_table(spark, tables_dir), new_run_dir(spark, "follow-history"))


FOLLOW_HISTORY_JOB_SQL = f"""
WITH turns AS (
  SELECT src, dst, min(followed_at) AS moment, NULL AS event_id, true AS is_follow, 0 AS later
  FROM follow_edges WHERE dst IS NOT NULL GROUP BY src, dst
  UNION ALL SELECT src, dst, event_time, event_id, is_follow, 1 FROM {_KEPT} k),
changes AS (
  SELECT * FROM (
    SELECT *, COALESCE(lag(is_follow) OVER (PARTITION BY src, dst ORDER BY later, moment, event_id), false) AS was FROM turns) t
  WHERE is_follow <> was)
SELECT src, dst, CAST(row_number() OVER (PARTITION BY src, dst ORDER BY later, moment, event_id) AS INTEGER) AS period,
       moment AS followed_from, ended AS followed_to
FROM (SELECT *, lead(moment) OVER (PARTITION BY src, dst ORDER BY later, moment, event_id) AS ended FROM changes) c
WHERE is_follow
"""


def follow_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's busiest 60 minutes of following."""
    return ev.follow_bursts(read_events_table(spark, tables_dir))


FOLLOW_BURSTS_SQL = f"""
WITH f AS (SELECT src, dst, event_time AS moment FROM {_KEPT} k WHERE is_follow),
hours AS (SELECT src, moment, count(*) OVER (PARTITION BY src ORDER BY moment
            RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS n FROM f),
best AS (SELECT src, moment, n FROM hours QUALIFY row_number() OVER (PARTITION BY src ORDER BY n DESC, moment) = 1)
SELECT b.src AS id, b.n AS n_follows, b.moment AS hour_start, count(DISTINCT f.dst) AS n_accounts
FROM best b JOIN f ON f.src = b.src AND f.moment >= b.moment AND f.moment < b.moment + INTERVAL 1 HOUR
GROUP BY b.src, b.n, b.moment
"""
