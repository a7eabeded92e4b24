"""Readers for the stored follower-graph tables.

Each reader selects only the columns the graph operators use, so the Parquet
scan reads no other column, and applies the one cleaning rule every query
shares: an export row without a followed user (null ``dst``) is not an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLLOW_EDGES = "follow_edges"
USER_NODES = "user_nodes"
RAW_LINES = "raw_lines"
FOLLOW_EVENTS = "follow_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def edge_rows(export: DataFrame, with_id: bool = True) -> DataFrame:
    """Edges of an edge export: rows with a non-null ``dst``.

    Repeated pairs and self-loops are kept; operators that need a simple
    graph call :func:`follownet.operators.edges.simple_pairs`.
    """
    cols = ["edge_id", "src", "dst"] if with_id else ["src", "dst"]
    return export.where(F.col("dst").isNotNull()).select(*cols)


def read_edges_table(spark: SparkSession, tables_dir: str, with_id: bool = True) -> DataFrame:
    return edge_rows(read_table(spark, tables_dir, FOLLOW_EDGES), with_id)


def read_nodes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_NODES).select("id")


def read_raw_lines(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Raw text lines, optionally only those of files under ``prefix``.

    The prefix test is a ``startswith`` on a stored column, which Spark pushes
    into the Parquet scan.
    """
    lines = read_table(spark, tables_dir, RAW_LINES).select("file", "line_no", "line")
    if prefix is not None:
        lines = lines.where(F.col("file").startswith(prefix))
    return lines


def read_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FOLLOW_EVENTS).select(
        "event_id", "src", "dst", "action", "event_time", "ingest_time")
