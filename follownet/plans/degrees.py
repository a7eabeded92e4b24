"""Degree reports over the stored edge export and node list.

Each function takes the folder holding the tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables named ``follow_edges`` and ``user_nodes``; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.operators import approx, degrees
from follownet.sources.tables import read_edges_table, read_nodes_table


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows per first-column user; every listed node present, zero if none."""
    return degrees.follower_counts(read_nodes_table(spark, tables_dir), read_edges_table(spark, tables_dir, False))


FOLLOWER_COUNTS_SQL = """
SELECT id, CAST(SUM(n) AS BIGINT) AS followers
FROM (SELECT id, 0 AS n FROM user_nodes
      UNION ALL
      SELECT src AS id, 1 AS n FROM follow_edges WHERE dst IS NOT NULL) t
GROUP BY id
"""


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows per source user."""
    return degrees.degree_counts(read_edges_table(spark, tables_dir, False), "src")


OUT_DEGREES_SQL = """
SELECT src AS id, COUNT(*) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY src
"""


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows per followed user."""
    return degrees.degree_counts(read_edges_table(spark, tables_dir, False), "dst")


IN_DEGREES_SQL = """
SELECT dst AS id, COUNT(*) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst
"""


def active_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of users that follow someone."""
    return degrees.active_user_count(read_edges_table(spark, tables_dir, False))


ACTIVE_USER_COUNT_SQL = """
SELECT COUNT(DISTINCT src) AS n_users FROM follow_edges WHERE dst IS NOT NULL
"""


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have each exact out-degree."""
    return degrees.degree_histogram(out_degrees(spark, tables_dir))


OUT_DEGREE_HISTOGRAM_SQL = """
SELECT degree, COUNT(*) AS n_users
FROM (SELECT src, COUNT(*) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY src) d
GROUP BY degree
"""


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users receive each exact number of follows."""
    return degrees.degree_histogram(in_degrees(spark, tables_dir))


IN_DEGREE_HISTOGRAM_SQL = """
SELECT degree, COUNT(*) AS n_users
FROM (SELECT dst, COUNT(*) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst) d
GROUP BY degree
"""


def top_followed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-followed accounts, ties by id, with their position."""
    return degrees.top_by_degree(in_degrees(spark, tables_dir), 100, "degree", "in_degree")


TOP_FOLLOWED_USERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS position, id, in_degree
FROM (SELECT dst AS id, COUNT(*) AS in_degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst) d
ORDER BY in_degree DESC, id
LIMIT 100
"""


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of users that follow someone."""
    return approx.approx_distinct_users(read_edges_table(spark, tables_dir, False))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate out-degree quantiles 0.5, 0.9, 0.99 and 0.999."""
    return approx.approx_degree_quantiles(read_edges_table(spark, tables_dir, False))


def approx_top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 accounts receiving the most follow rows, with their counts."""
    return approx.approx_top_followed(read_edges_table(spark, tables_dir, False), 100)
