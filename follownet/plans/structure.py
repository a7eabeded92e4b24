"""Edge-table views, neighbourhoods and samples over the stored export.

Fixed parameters of the reports: the id cap 3000010000, and sampling with
seed 42 at fraction 0.3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.operators import edges as ops
from follownet.operators import components, cores, coverage, neighbors, sampling, suggestions
from follownet.sources.tables import read_edges_table

MAX_ID = 3000010000
SEED = 42
FRACTION = 0.3
SUGGESTIONS = 10
CAMPAIGN_ACCOUNTS = 20

# u(42, k) in SQL: the first 8 hex digits of md5('42:' || k) over 2^32.
_U = "(('0x' || substr(md5('42:' || CAST({k} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-neighbour list per user, repeats kept, ascending."""
    return neighbors.adjacency_lists(read_edges_table(spark, tables_dir, False))


ADJACENCY_LISTS_SQL = """
SELECT src AS id, list(dst ORDER BY dst) AS neighbors
FROM follow_edges WHERE dst IS NOT NULL GROUP BY src
"""


def out_neighbor_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts each user follows."""
    return neighbors.neighbor_sets(read_edges_table(spark, tables_dir, False), "out")


OUT_NEIGHBOR_SETS_SQL = """
SELECT src AS id, list(DISTINCT dst ORDER BY dst) AS neighbors
FROM follow_edges WHERE dst IS NOT NULL GROUP BY src
"""


def in_neighbor_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers of each account."""
    return neighbors.neighbor_sets(read_edges_table(spark, tables_dir, False), "in")


IN_NEIGHBOR_SETS_SQL = """
SELECT dst AS id, list(DISTINCT src ORDER BY src) AS neighbors
FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst
"""


def all_neighbor_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users adjacent in either direction."""
    return neighbors.neighbor_sets(read_edges_table(spark, tables_dir, False), "both")


ALL_NEIGHBOR_SETS_SQL = """
SELECT id, list(DISTINCT v ORDER BY v) AS neighbors
FROM (SELECT src AS id, dst AS v FROM follow_edges WHERE dst IS NOT NULL
      UNION ALL
      SELECT dst AS id, src AS v FROM follow_edges WHERE dst IS NOT NULL) t
GROUP BY id
"""


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different users who follow each other."""
    return ops.mutual_follows(read_edges_table(spark, tables_dir, False))


MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT e1.src AS a, e1.dst AS b
FROM follow_edges e1 JOIN follow_edges e2 ON e1.src = e2.dst AND e1.dst = e2.src
WHERE e1.src < e1.dst
"""


def edges_up_to_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with both ends at or below the id cap."""
    return ops.filter_max_id(read_edges_table(spark, tables_dir), MAX_ID)


EDGES_UP_TO_ID_SQL = f"""
SELECT edge_id, src, dst FROM follow_edges
WHERE dst IS NOT NULL AND src <= {MAX_ID} AND dst <= {MAX_ID}
"""


def drop_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from a user to a different user."""
    return ops.drop_self_loops(read_edges_table(spark, tables_dir))


DROP_SELF_LOOPS_SQL = """
SELECT edge_id, src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst
"""


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge pointing from the followed user to the follower."""
    return ops.reverse_edges(read_edges_table(spark, tables_dir))


REVERSE_EDGES_SQL = """
SELECT edge_id, dst AS src, src AS dst FROM follow_edges WHERE dst IS NOT NULL
"""


def symmetrize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge and its reverse, flagged."""
    return ops.symmetrize(read_edges_table(spark, tables_dir), "reversed")


SYMMETRIZE_SQL = """
SELECT edge_id, src, dst, false AS reversed FROM follow_edges WHERE dst IS NOT NULL
UNION ALL
SELECT edge_id, dst AS src, src AS dst, true AS reversed FROM follow_edges WHERE dst IS NOT NULL
"""


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users at either end of an edge."""
    return ops.vertices(read_edges_table(spark, tables_dir, False))


VERTICES_SQL = """
SELECT src AS id FROM follow_edges WHERE dst IS NOT NULL
UNION
SELECT dst AS id FROM follow_edges WHERE dst IS NOT NULL
"""


def duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs carried by more than one edge row."""
    return ops.duplicate_edges(read_edges_table(spark, tables_dir, False))


DUPLICATE_EDGES_SQL = """
SELECT src, dst, COUNT(*) AS n_rows FROM follow_edges WHERE dst IS NOT NULL
GROUP BY src, dst HAVING COUNT(*) > 1
"""


def sample_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli sample of edge rows keyed by edge id."""
    return sampling.sample_edges(read_edges_table(spark, tables_dir), FRACTION, SEED, "edge_id")


SAMPLE_EDGES_SQL = f"""
SELECT edge_id, src, dst FROM follow_edges
WHERE dst IS NOT NULL AND {_U.format(k='edge_id')} < {FRACTION}
"""


def sample_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli sample of the users at either end of an edge."""
    return sampling.sample_vertices(read_edges_table(spark, tables_dir, False), FRACTION, SEED)


SAMPLE_VERTICES_SQL = f"""
SELECT id FROM (SELECT src AS id FROM follow_edges WHERE dst IS NOT NULL
                UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL) v
WHERE {_U.format(k='id')} < {FRACTION}
"""


def induced_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with both ends in the vertex sample."""
    return sampling.sampled_induced_subgraph(read_edges_table(spark, tables_dir), FRACTION, SEED)


INDUCED_SUBGRAPH_SQL = f"""
WITH v AS ({SAMPLE_VERTICES_SQL})
SELECT edge_id, src, dst FROM follow_edges
WHERE dst IS NOT NULL AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
"""


def incident_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with at least one end in the vertex sample."""
    return sampling.sampled_incident_subgraph(read_edges_table(spark, tables_dir), FRACTION, SEED)


INCIDENT_SUBGRAPH_SQL = f"""
WITH v AS ({SAMPLE_VERTICES_SQL})
SELECT edge_id, src, dst FROM follow_edges
WHERE dst IS NOT NULL AND (src IN (SELECT id FROM v) OR dst IN (SELECT id FROM v))
"""


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of users who can all reach one another along follows."""
    return components.strong_components(read_edges_table(spark, tables_dir, False))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every user sits in the densely connected part of the follow graph."""
    return cores.core_numbers(read_edges_table(spark, tables_dir, False))


def campaign_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose followers together make up a large audience with little overlap."""
    return coverage.widest_reach(read_edges_table(spark, tables_dir, False), CAMPAIGN_ACCOUNTS)


def reciprocity_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how many of the accounts it follows follow it back."""
    return ops.reciprocity(read_edges_table(spark, tables_dir, False))


RECIPROCITY_BY_USER_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst)
SELECT p.src AS id, COUNT(*) AS n_following, COUNT(b.src) AS n_mutual, COUNT(b.src) / COUNT(*) AS reciprocity
FROM p LEFT JOIN p b ON b.src = p.dst AND b.dst = p.src GROUP BY p.src
"""


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the ten accounts that most of the accounts it follows do follow."""
    return suggestions.follow_suggestions(read_edges_table(spark, tables_dir, False), SUGGESTIONS)


FOLLOW_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst),
counted AS (SELECT a.src AS id, b.dst AS suggested_id, COUNT(*) AS n_shared FROM p a JOIN p b ON b.src = a.dst
            WHERE b.dst <> a.src GROUP BY a.src, b.dst),
fresh AS (SELECT c.* FROM counted c ANTI JOIN p ON p.src = c.id AND p.dst = c.suggested_id)
SELECT id, ROW_NUMBER() OVER w AS position, suggested_id, n_shared FROM fresh
WINDOW w AS (PARTITION BY id ORDER BY n_shared DESC, suggested_id) QUALIFY position <= {SUGGESTIONS}
"""
