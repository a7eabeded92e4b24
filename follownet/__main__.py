"""Run a whole job on a folder of text files: ``spark-submit follownet/__main__.py JOB INPUT OUTPUT``.

INPUT holds ``edges/``, ``nodes/``, ``setup/counts/`` and ``centroids/`` as far as the
job needs them, on any file system that Spark can read.  OUTPUT is a new folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.plans import jobs
from follownet.session import build_session, path_exists
from follownet.sources import lines as L


def _edges(job: Callable[[DataFrame, str], DataFrame]) -> Callable[[DataFrame, str], DataFrame]:
    """A job on edge files, given all files."""
    return lambda lines, out: job(lines.where(F.col("file").startswith(L.EDGE_PREFIX)), out)


JOBS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "follower-counts": jobs.run_follower_count_job,
    "degree-setup": _edges(jobs.run_degree_setup_job),
    "kmeans": lambda lines, out: jobs.run_kmeans_job(lines, out).final_centres(),
    "cluster-movement": jobs.run_cluster_movement_on_lines,
    "pagerank": jobs.run_pagerank_job,
    "directed-triangles": _edges(jobs.run_directed_triangle_job),
    "undirected-triangles": _edges(jobs.run_undirected_triangle_job),
    "diameter": _edges(jobs.run_diameter_job),
}


def run_job(spark: SparkSession, job: str, source: str, target: str) -> DataFrame:
    """Run ``job`` on the text files below ``source``; results go below ``target``, which must not exist."""
    if path_exists(spark, target):
        raise ValueError(f"{target} exists already")
    return JOBS[job](L.read_text_lines(spark, source, root=source), target)


def main() -> None:
    parser = argparse.ArgumentParser(prog="follownet", description="Run a job on a folder of text files.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder with edges/, nodes/, setup/counts/ and centroids/")
    parser.add_argument("output", help="new folder for the results")
    args = parser.parse_args()
    run_job(build_session(app_name=f"follownet {args.job}"), args.job, args.input, args.output).show(20, truncate=False)


if __name__ == "__main__":
    main()
