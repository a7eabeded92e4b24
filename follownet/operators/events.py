"""Follow and unfollow events: deduplication, daily balances and merges.

Events may arrive late, out of order and more than once.  Every operator
here is an aggregate whose result does not depend on arrival order:
repeated deliveries collapse to the earliest-ingested copy, and a pair's
state is decided by its last event, ordered by ``(event_time, event_id)``.
Because "latest wins" is associative and idempotent, applying the same
events twice leaves a merged edge table unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.edges import simple_pairs
from follownet.session import materialize

EVENT_COLUMNS = ["event_id", "src", "dst", "action", "event_time", "ingest_time"]


def normalized_action(col: str = "action") -> Column:
    """``follow`` / ``unfollow`` after trimming and lower-casing; null otherwise."""
    a = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(a.isin("follow", "unfollow"), a)


def utc_day(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``ingest_time``.

    A single hash aggregate with a map-side partial: no sort and no window.
    """
    first = F.min(F.struct("ingest_time", "src", "dst", "action", "event_time")).alias("e")
    return events.groupBy("event_id").agg(first).select(
        "event_id", "e.src", "e.dst", "e.action", "e.event_time", "e.ingest_time")


def kept_events(events: DataFrame) -> DataFrame:
    """Deduplicated events with a recognised action, as ``is_follow``."""
    d = dedup_events(events).withColumn("act", normalized_action())
    return d.where(F.col("act").isNotNull()).withColumn("is_follow", F.col("act") == "follow")


def daily_follow_balance(events: DataFrame) -> DataFrame:
    """``(dst, day, follows, unfollows, net)`` per followed account and UTC event day."""
    kept = kept_events(events)
    out = kept.groupBy("dst", utc_day("event_time").alias("day")).agg(
        F.count_if(F.col("is_follow")).alias("follows"),
        F.count_if(~F.col("is_follow")).alias("unfollows"))
    return out.withColumn("net", F.col("follows") - F.col("unfollows"))


def latest_pair_state(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``(src, dst, following, updated_at, event_id)``: each pair's last recognised event.

    The last event has the latest ``event_time``, ties to the larger id.
    """
    kept = kept_events(events) if deduplicate else events.withColumn(
        "act", normalized_action()).where(F.col("act").isNotNull()).withColumn("is_follow", F.col("act") == "follow")
    last = F.max(F.struct("event_time", "event_id", "is_follow")).alias("last")
    return kept.groupBy("src", "dst").agg(last).select(
        "src", "dst", F.col("last.is_follow").alias("following"),
        F.col("last.event_time").alias("updated_at"), F.col("last.event_id").alias("event_id"))


def merge_follow_state(base_pairs: DataFrame, state: DataFrame) -> DataFrame:
    """``(src, dst, from_events)``: pairs present after applying the decided state.

    ``base_pairs`` may carry a ``from_events`` flag from an earlier merge; a
    pair the events decide takes the event's verdict.
    """
    base = base_pairs.select("src", "dst", (F.col("from_events") if "from_events" in base_pairs.columns
                                            else F.lit(False)).alias("base_flag"), F.lit(True).alias("in_base"))
    decided = state.select("src", "dst", F.col("following"))
    joined = base.join(decided, ["src", "dst"], "full_outer")
    present = F.when(F.col("following").isNotNull(), F.col("following")).otherwise(F.coalesce(F.col("in_base"), F.lit(False)))
    flag = F.when(F.col("following").isNotNull(), F.lit(True)).otherwise(F.coalesce(F.col("base_flag"), F.lit(False)))
    return joined.where(present).select("src", "dst", flag.alias("from_events"))


def follow_event_merge(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Who follows whom after the events, starting from the distinct exported pairs."""
    base = edges.select("src", "dst").distinct()
    return merge_follow_state(base, latest_pair_state(events))


def follower_count_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """``(id, followers_before, followers_after, change)`` per account with a follower before or after the events.

    Pairs of both sides meet in one aggregate, so no join is needed and a pair
    that is repeated many times is combined before it is shuffled.
    """
    last = F.struct("event_time", "event_id", "is_follow").alias("last")
    base = edges.select("src", "dst", F.lit(True).alias("before"), F.lit(None).cast("struct<event_time:timestamp,event_id:long,is_follow:boolean>").alias("last"))
    pairs = (base.unionByName(kept_events(events).select("src", "dst", F.lit(None).cast("boolean").alias("before"), last))
             .groupBy("src", "dst").agg(F.coalesce(F.max("before"), F.lit(False)).alias("before"), F.max("last").alias("last")))
    after = F.coalesce(F.col("last.is_follow"), F.col("before"))
    return (pairs.groupBy(F.col("dst").alias("id"))
            .agg(F.count_if("before").alias("followers_before"), F.count_if(after).alias("followers_after"))
            .where("followers_before + followers_after > 0").withColumn("change", F.col("followers_after") - F.col("followers_before")))


def follow_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """``(src, dst, period, followed_from, followed_to)``: every period in which ``src`` followed ``dst``.

    Exported pairs come before all events, from their earliest ``followed_at``, or
    from null if none is known.  A follow opens a period unless one is open, an
    unfollow closes it, and an open period ends with null.
    """
    base = (edges.groupBy("src", "dst").agg(F.min("followed_at").alias("event_time"))
            .select("src", "dst", "event_time", F.lit(None).cast("long").alias("event_id"), F.lit(True).alias("is_follow"), F.lit(0).alias("later")))
    changes = kept_events(events).select("src", "dst", "event_time", "event_id", "is_follow", F.lit(1).alias("later"))
    pair = Window.partitionBy("src", "dst").orderBy("later", "event_time", "event_id")
    # What changes nothing is left out, so follows and unfollows take turns and every unfollow ends the row before it.
    turns = (base.unionByName(changes).withColumn("was", F.coalesce(F.lag("is_follow").over(pair), F.lit(False)))
             .where("is_follow <> was").withColumn("followed_to", F.lead("event_time").over(pair)).where("is_follow"))
    return turns.select("src", "dst", F.row_number().over(pair).alias("period"), F.col("event_time").alias("followed_from"), "followed_to")


def followed_at(periods: DataFrame, moment: datetime) -> DataFrame:
    """``(src, dst)`` pairs followed at ``moment``, from :func:`follow_periods`; a period includes its start, not its end."""
    when = F.lit(moment)
    return periods.where((F.col("followed_from").isNull() | (F.col("followed_from") <= when))
                         & (F.col("followed_to").isNull() | (F.col("followed_to") > when))).select("src", "dst").distinct()


def follow_bursts(events: DataFrame, minutes: int = 60) -> DataFrame:
    """``(id, n_follows, hour_start, n_accounts)``: each user's busiest span of ``minutes`` of following.

    A span starts at one of the user's follows.  Time is cut into pieces as long as
    a span, and a span lies in two of them at most, so the follows of a very busy
    user are counted piece by piece in different tasks.
    """
    span = minutes * 60_000_000
    at = F.unix_micros("event_time")
    follows = materialize(kept_events(events).where("is_follow").select("src", "dst", at.alias("at"), F.floor(at / span).alias("piece")))
    # A follow can start a span in its own piece, and be counted in one that starts in the piece before.
    seen = follows.select("src", "at", F.explode(F.array(F.col("piece"), F.col("piece") - 1)).alias("p"), "piece")
    ahead = Window.partitionBy("src", "p").orderBy("at").rangeBetween(0, span - 1)
    best = (seen.withColumn("n", F.count(F.lit(1)).over(ahead)).where("p = piece").groupBy("src")
            .agg(F.max(F.struct("n", (-F.col("at")).alias("start"))).alias("best"))
            .select("src", F.col("best.n").alias("n_follows"), (-F.col("best.start")).alias("start")))
    places = best.select("*", F.explode(F.array(F.floor(F.col("start") / span), F.floor(F.col("start") / span) + 1)).alias("piece"))
    held = follows.join(places, ["src", "piece"]).where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
    return (held.groupBy("src", "n_follows", "start").agg(F.count_distinct("dst").alias("n_accounts"))
            .select(F.col("src").alias("id"), "n_follows", F.timestamp_micros("start").alias("hour_start"), "n_accounts"))


__all__ = ["daily_follow_balance", "dedup_events", "follow_bursts", "follow_event_merge", "follow_periods", "followed_at",
           "follower_count_changes", "kept_events", "latest_pair_state", "merge_follow_state", "normalized_action",
           "simple_pairs", "utc_day"]
