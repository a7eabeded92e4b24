"""Whole batch jobs over raw text lines: read, clean, compute, write.

Each ``run_*`` function takes a DataFrame of raw lines ``(file, line_no,
line)`` - from the stored line table or from :func:`read_text_lines` - and
an output folder, writes its results there as part files, and returns the
headline result.  The ``(spark, tables_dir)`` functions run them on the
stored ``raw_lines`` table with a fresh output folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.hashing import uniform
from follownet.operators import degrees, kmeans, pagerank, paths, triangles
from follownet.operators.edges import filter_max_id
from follownet.session import new_run_dir
from follownet.sources import lines as L
from follownet.sources.tables import read_raw_lines
from follownet.sources.writers import read_delimited, write_delimited

TRIANGLE_MAX_ID = 3000010000
DIAMETER_FRACTION = 1.0
SEED = 42
ROUNDS = 10
K = 4


def _lines(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    return read_raw_lines(spark, tables_dir, prefix)


# ---------------------------------------------------------------- parsing

def parse_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edge lines as typed ``(file, line_no, src, dst)`` rows."""
    return L.parse_edge_lines(_lines(spark, tables_dir, L.EDGE_PREFIX))


def edge_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed edge lines, written to their own table and read back."""
    target = new_run_dir(spark, "edge-quarantine")
    L.quarantine_edge_lines(_lines(spark, tables_dir, L.EDGE_PREFIX)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_node_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid node-list lines as typed ids."""
    return L.parse_node_lines(_lines(spark, tables_dir, L.NODE_PREFIX))


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the earlier degree export as ``(id, degree)``."""
    return L.parse_count_lines(_lines(spark, tables_dir, L.COUNT_PREFIX))


def parse_centroid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting-centre files as ``(seed_set, cluster_id, center)``."""
    return L.parse_centroid_lines(_lines(spark, tables_dir, L.CENTROID_PREFIX))


# ---------------------------------------------------------------- follower counts

def run_follower_count_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Count edge lines per first-column user over node and edge files.

    Writes ``quarantine/`` (malformed edge lines) and ``followers/``
    (``id TAB followers`` text) under ``out_dir``; returns the counts read
    back from the text output.
    """
    spark = lines.sparkSession
    edge_lines = lines.where(F.col("file").startswith(L.EDGE_PREFIX))
    node_lines = lines.where(F.col("file").startswith(L.NODE_PREFIX))
    L.quarantine_edge_lines(edge_lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = degrees.follower_counts(L.parse_node_lines(node_lines), L.parse_edge_lines(edge_lines))
    write_delimited(counts, f"{out_dir}/followers", "tsv")
    return read_delimited(spark, f"{out_dir}/followers", ["id", "followers"], "tsv")


def follower_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_raw_lines(spark, tables_dir).where(
        F.col("file").startswith(L.EDGE_PREFIX) | F.col("file").startswith(L.NODE_PREFIX))
    return run_follower_count_job(lines, new_run_dir(spark, "follower-count"))


# ---------------------------------------------------------------- degree setup

def run_degree_setup_job(edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """Out-degree per user from edge lines, plus histogram and active-user total.

    Writes ``counts/`` (``user TAB degree``), ``histogram/`` (Parquet) and
    ``active_users/`` (one row) under ``out_dir``.  Returns the counts.
    """
    spark = edge_lines.sparkSession
    valid = L.parse_edge_lines(edge_lines)
    counts = degrees.degree_counts(valid, "src")
    write_delimited(counts, f"{out_dir}/counts", "tsv")
    stored = read_delimited(spark, f"{out_dir}/counts", ["id", "degree"], "tsv")
    degrees.degree_histogram(stored).write.mode("overwrite").parquet(f"{out_dir}/histogram")
    stored.agg(F.count(F.lit(1)).alias("n_users")).write.mode("overwrite").parquet(f"{out_dir}/active_users")
    return stored


def degree_setup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_degree_setup_job(_lines(spark, tables_dir, L.EDGE_PREFIX), new_run_dir(spark, "degree-setup"))


# ---------------------------------------------------------------- clustering

def degree_points_from_lines(edge_lines: DataFrame) -> DataFrame:
    return degrees.degree_counts(L.parse_edge_lines(edge_lines), "src")


def centres_from_lines(lines: DataFrame, seed_set: str) -> list[tuple[int, float]]:
    parsed = L.parse_centroid_lines(lines).where(F.col("seed_set") == seed_set)
    return kmeans.centres_of(parsed)


def run_kmeans_job(lines: DataFrame, out_dir: str, seed_set: str = "good",
                   max_iter: int = ROUNDS) -> kmeans.ClusteringRun:
    """Cluster users by out-degree from the named centre file; every round is saved."""
    points = degree_points_from_lines(lines.where(F.col("file").startswith(L.EDGE_PREFIX)))
    init = centres_from_lines(lines.where(F.col("file").startswith(L.CENTROID_PREFIX)), seed_set)
    run = kmeans.ClusteringRun(points, "degree", out_dir)
    run.run(init, max_iter)
    return run


def _job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_lines(spark, tables_dir).where(
        F.col("file").startswith(L.EDGE_PREFIX) | F.col("file").startswith(L.CENTROID_PREFIX))


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds from ``centroids/good.tsv``; the final surviving centres."""
    run = run_kmeans_job(_job_lines(spark, tables_dir), new_run_dir(spark, "kmeans-good"), "good")
    return run.final_centres()


def kmeans_error_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round error for the good and the bad starting centres."""
    lines = _job_lines(spark, tables_dir)
    rows = []
    for seed_set in ("good", "bad"):
        run = run_kmeans_job(lines, new_run_dir(spark, f"kmeans-{seed_set}"), seed_set)
        rows += [(seed_set, it, err) for it, err in run.error_history()]
    return spark.createDataFrame(rows, "seed_set string, iteration int, error long")


def kmeans_sampled_seeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds from four centres drawn from the distinct out-degree values."""
    out_dir = new_run_dir(spark, "kmeans-sampled")
    points = degree_points_from_lines(_lines(spark, tables_dir, L.EDGE_PREFIX))
    run = kmeans.ClusteringRun(points, "degree", out_dir)
    seeds = kmeans.sample_centroids(run.points, "degree", K, SEED)
    seeds.write.mode("overwrite").parquet(f"{out_dir}/seeds")
    run.run(spark.read.parquet(f"{out_dir}/seeds"), ROUNDS)
    return run.final_centres()


def kmeans_snapped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten medoid-style rounds over the distinct out-degree values from ``good.tsv``."""
    lines = _job_lines(spark, tables_dir)
    points = degree_points_from_lines(lines.where(F.col("file").startswith(L.EDGE_PREFIX)))
    values = points.select(F.col("degree").alias("value")).distinct()
    init = centres_from_lines(lines.where(F.col("file").startswith(L.CENTROID_PREFIX)), "good")
    return kmeans.snapped_kmeans(values, init, ROUNDS, "value")


def run_cluster_movement_job(before: DataFrame, now: DataFrame, centres: DataFrame, out_dir: str,
                             max_iter: int = ROUNDS) -> DataFrame:
    """How many users moved between activity clusters since an earlier degree export.

    ``before`` and ``now`` have ``id, degree``; a user who is repeated in
    ``before`` counts once, with the largest degree.  The clusters are fitted on
    ``before`` from ``centres (cluster_id, center)`` and applied to both sides; a
    user whom one side lacks is in cluster 0 there.  Writes ``centres/``
    (``cluster_id TAB center`` text, a possible start of later runs) and
    ``movement/`` (Parquet) under ``out_dir`` and returns the latter.
    """
    spark = before.sparkSession
    run = kmeans.ClusteringRun(before.groupBy("id").agg(F.max("degree").alias("degree")), "degree", f"{out_dir}/fit")
    fitted = run.run(centres, max_iter)
    write_delimited(fitted.select("cluster_id", "center").coalesce(1), f"{out_dir}/centres", "tsv", mode="error")
    old = kmeans.assign_clusters(run.points, fitted).select("id", F.col("cluster_id").alias("old"), F.lit(None).cast("int").alias("new"))
    new = kmeans.assign_clusters(now, fitted).select("id", F.lit(None).cast("int").alias("old"), F.col("cluster_id").alias("new"))
    users = old.unionByName(new).groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    movement = (users.groupBy(F.coalesce("old", F.lit(0)).alias("cluster_before"), F.coalesce("new", F.lit(0)).alias("cluster_now"))
                .agg(F.count(F.lit(1)).alias("n_users")))
    movement.write.parquet(f"{out_dir}/movement")
    return spark.read.parquet(f"{out_dir}/movement")


def run_cluster_movement_on_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Movement between the degree export and the edge files among ``lines``, from ``centroids/good.tsv``."""
    def under(prefix: str) -> DataFrame:
        return lines.where(F.col("file").startswith(prefix))

    centres = L.parse_centroid_lines(under(L.CENTROID_PREFIX)).where("seed_set = 'good'")
    return run_cluster_movement_job(L.parse_count_lines(under(L.COUNT_PREFIX)), degree_points_from_lines(under(L.EDGE_PREFIX)),
                                    centres, out_dir)


def cluster_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who moved between clusters since the stored degree export."""
    return run_cluster_movement_on_lines(read_raw_lines(spark, tables_dir), new_run_dir(spark, "cluster-movement"))


# ---------------------------------------------------------------- triangles

def run_directed_triangle_job(edge_lines: DataFrame, out_dir: str, max_id: int | None = TRIANGLE_MAX_ID) -> DataFrame:
    """Directed triangles with both ends of every edge at or below ``max_id``.

    Writes the sorted triples as ``a,b,c`` text under ``triangles/`` and
    returns the one-row count.
    """
    spark = edge_lines.sparkSession
    edges = L.parse_edge_lines(edge_lines).select("src", "dst")
    if max_id is not None:
        edges = filter_max_id(edges, max_id)
    tri = triangles.directed_triangles(edges)
    tri.select(F.concat_ws(",", "a", "b", "c").alias("value")).write.mode("overwrite").text(f"{out_dir}/triangles")
    written = spark.read.text(f"{out_dir}/triangles")
    return written.agg(F.count(F.lit(1)).alias("n_triangles"))


def directed_triangle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_directed_triangle_job(_lines(spark, tables_dir, L.EDGE_PREFIX), new_run_dir(spark, "directed-triangles"))


def run_undirected_triangle_job(edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """Undirected triangles, written as ``a,b,c`` text and returned as typed rows."""
    spark = edge_lines.sparkSession
    edges = L.parse_edge_lines(edge_lines).select("src", "dst")
    tri = triangles.undirected_triangles(edges)
    tri.select(F.concat_ws(",", "a", "b", "c").alias("value")).write.mode("overwrite").text(f"{out_dir}/triangles")
    parts = F.split(F.col("value"), ",")
    return spark.read.text(f"{out_dir}/triangles").select(
        *[F.get(parts, i).cast("long").alias(n) for i, n in enumerate("abc")])


def undirected_triangle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_undirected_triangle_job(_lines(spark, tables_dir, L.EDGE_PREFIX), new_run_dir(spark, "undirected-triangles"))


# ---------------------------------------------------------------- ranks

def run_pagerank_job(lines: DataFrame, out_dir: str, rounds: int = ROUNDS, show: bool = True) -> DataFrame:
    """Rank every user of the node and edge files, and write ranks and the total of each round.

    Id 0 is the sink: edge lines may lead into it, but a line out of it fails the
    job.  Writes ``ranks/`` (Parquet) and ``mass/`` (``iteration TAB total`` text)
    under ``out_dir``, and prints the totals and the 100 highest ranks.
    """
    spark = lines.sparkSession
    edges = L.parse_edge_lines(lines.where(F.col("file").startswith(L.EDGE_PREFIX))).select("src", "dst")
    nodes = L.parse_node_lines(lines.where(F.col("file").startswith(L.NODE_PREFIX)))
    run = pagerank.RankRun(edges, run_dir=f"{out_dir}/rounds", users=nodes)
    run.run(rounds).write.parquet(f"{out_dir}/ranks")
    write_delimited(run.mass_history(rounds).coalesce(1).sort("iteration"), f"{out_dir}/mass", "tsv")
    ranks = spark.read.parquet(f"{out_dir}/ranks")
    if show:
        spark.read.text(f"{out_dir}/mass").show(rounds, truncate=False)
        pagerank.top_ranks(ranks, 100).show(100, truncate=False)
    return ranks


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after ten rounds over the stored node and edge files."""
    lines = read_raw_lines(spark, tables_dir).where(
        F.col("file").startswith(L.EDGE_PREFIX) | F.col("file").startswith(L.NODE_PREFIX))
    return run_pagerank_job(lines, new_run_dir(spark, "pagerank-job"))


# ---------------------------------------------------------------- diameter

def run_diameter_job(edge_lines: DataFrame, out_dir: str, fraction: float = DIAMETER_FRACTION,
                     seed: int = SEED, show: bool = True) -> DataFrame:
    """Sample edge lines, search all pair distances round by round, report the largest.

    Each round is stored under ``out_dir/search`` so a stopped run resumes;
    all distances are written to ``out_dir/distances``; the first 20 pair
    distances by ``(src, dst)`` are shown.
    """
    spark = edge_lines.sparkSession
    valid = L.parse_edge_lines(edge_lines)
    if fraction < 1.0:
        key = F.concat_ws(":", F.col("file"), F.col("line_no").cast("string"))
        valid = valid.where(uniform(seed, key) < F.lit(fraction))
    dist = paths.shortest_distances(valid.select("src", "dst"), run_dir=f"{out_dir}/search")
    dist.write.mode("overwrite").parquet(f"{out_dir}/distances")
    stored = spark.read.parquet(f"{out_dir}/distances")
    if show:
        paths.path_report(stored, 20, ["src", "dst"]).show(20, truncate=False)
    return paths.diameter(stored)


def diameter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_diameter_job(_lines(spark, tables_dir, L.EDGE_PREFIX), new_run_dir(spark, "diameter"))


# ---------------------------------------------------------------- reference SQL

# Valid edge lines in SQL: first two comma fields, trimmed of space, tab and CR.
_FIELD = "regexp_replace(split_part(line, ',', {i}), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
_EDGE_LINES = f"""(SELECT file, line_no, TRY_CAST({_FIELD.format(i=1)} AS BIGINT) AS src,
       TRY_CAST({_FIELD.format(i=2)} AS BIGINT) AS dst,
       regexp_matches({_FIELD.format(i=1)}, '^[+-]?[0-9]+$') AND regexp_matches({_FIELD.format(i=2)}, '^[+-]?[0-9]+$')
         AND strpos(line, ',') > 0 AS ok, line
  FROM raw_lines WHERE starts_with(file, 'edges/'))"""

PARSE_EDGE_LINES_SQL = f"""
SELECT file, line_no, src, dst FROM {_EDGE_LINES} e WHERE ok AND src IS NOT NULL AND dst IS NOT NULL
"""

EDGE_LINE_QUARANTINE_SQL = f"""
SELECT file, line_no, line FROM {_EDGE_LINES} e WHERE NOT (ok AND src IS NOT NULL AND dst IS NOT NULL)
"""

_NODE = "regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
PARSE_NODE_LINES_SQL = f"""
SELECT TRY_CAST({_NODE} AS BIGINT) AS id FROM raw_lines
WHERE starts_with(file, 'nodes/') AND regexp_matches({_NODE}, '^[+-]?[0-9]+$') AND TRY_CAST({_NODE} AS BIGINT) IS NOT NULL
"""

_TOKENS = "(SELECT file, regexp_extract_all(line, '[^, \\t\\r]+') AS tok FROM raw_lines WHERE starts_with(file, '{p}'))"
PARSE_COUNT_LINES_SQL = f"""
SELECT TRY_CAST(tok[1] AS BIGINT) AS id, TRY_CAST(tok[2] AS BIGINT) AS degree FROM {_TOKENS.format(p='setup/counts/')} t
WHERE len(tok) = 2 AND regexp_matches(tok[1], '^[+-]?[0-9]+$') AND regexp_matches(tok[2], '^[+-]?[0-9]+$')
  AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
"""

PARSE_CENTROID_LINES_SQL = f"""
SELECT regexp_extract(file, '([^/]+?)(\\.[^./]*)?$', 1) AS seed_set, CAST(tok[1] AS INTEGER) AS cluster_id,
       CAST(tok[2] AS DOUBLE) AS center
FROM {_TOKENS.format(p='centroids/')} t
WHERE len(tok) = 2 AND regexp_matches(tok[1], '^[+-]?[0-9]+$')
  AND regexp_matches(tok[2], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""

_VALID = f"({PARSE_EDGE_LINES_SQL})"

FOLLOWER_COUNT_JOB_SQL = f"""
SELECT id, CAST(SUM(n) AS BIGINT) AS followers FROM (
  SELECT id, 0 AS n FROM ({PARSE_NODE_LINES_SQL}) nodes
  UNION ALL SELECT src, 1 FROM {_VALID} v) t
GROUP BY id
"""

DEGREE_SETUP_JOB_SQL = f"SELECT src AS id, COUNT(*) AS degree FROM {_VALID} v GROUP BY src"

_PAIRS = f"(SELECT DISTINCT src, dst FROM {_VALID} v WHERE src <> dst)"
_CAPPED = f"(SELECT * FROM {_PAIRS} p WHERE src <= {TRIANGLE_MAX_ID} AND dst <= {TRIANGLE_MAX_ID})"

DIRECTED_TRIANGLE_JOB_SQL = f"""
SELECT COUNT(*) AS n_triangles FROM (
  SELECT DISTINCT least(p1.src, p1.dst, p2.dst) AS a, greatest(p1.src, p1.dst, p2.dst) AS c,
         p1.src + p1.dst + p2.dst AS s
  FROM {_CAPPED} p1 JOIN {_CAPPED} p2 ON p2.src = p1.dst
  JOIN {_CAPPED} p3 ON p3.src = p2.dst AND p3.dst = p1.src) t
"""

_UND = f"(SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_PAIRS} p)"
UNDIRECTED_TRIANGLE_JOB_SQL = f"""
SELECT u1.a AS a, u1.b AS b, u2.b AS c
FROM {_UND} u1 JOIN {_UND} u2 ON u2.a = u1.b JOIN {_UND} u3 ON u3.a = u1.a AND u3.b = u2.b
"""
