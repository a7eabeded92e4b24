"""Session helpers: shared work folders and restartable iteration.

Iterative jobs cut their lineage every round by writing the round's result
as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  A finished round is never recomputed: a job
given the same run folder resumes after the last round it completed.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 1_000_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "follownet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  In local mode, where no shared
    storage exists, a private folder is created and registered once.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="follownet-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan refers to the same derived table several times (the
    oriented edge table of the triangle search, for example): every later
    use scans the stored copy instead of recomputing it from the source,
    and a lost executor re-reads the copy instead of re-running its lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, object]) -> Iterator[None]:
    """Change session settings for the jobs that run inside the ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sized_shuffles(spark: SparkSession, rows: int):
    """Settings under which shuffles of ``rows`` rows get a partition per million rows at least.

    A task's memory then stays the same on larger tables, whatever the session's
    number of partitions.  Results must be stored inside the ``with`` block.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return settings(spark, {"spark.sql.shuffle.partitions": max(usual, math.ceil(rows / ROWS_PER_PARTITION))})


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class RoundStore:
    """Parquet snapshots of an iterative job, one folder per finished round.

    ``save`` writes a round and returns it read back from storage, which both
    truncates the query plan and makes the round durable; ``last_round``
    finds where a stopped run should resume.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = "state"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    def round_path(self, round_no: int) -> str:
        return f"{self.path}/{self.name}/round={round_no:05d}"

    def has(self, round_no: int) -> bool:
        return is_complete(self.spark, self.round_path(round_no))

    def last_round(self, max_round: int | None = None) -> int:
        """Highest finished round (at most ``max_round``), or -1 if none.

        Lists the store's folder once; a round counts only if its write
        finished, so a round interrupted mid-write is redone.
        """
        fs, root = fs_and_path(self.spark, f"{self.path}/{self.name}")
        if not fs.exists(root):
            return -1
        rounds = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("round="):
                try:
                    rounds.append(int(name.split("=", 1)[1]))
                except ValueError:
                    continue
        for r in sorted(rounds, reverse=True):
            if (max_round is None or r <= max_round) and self.has(r):
                return r
        return -1

    def save(self, df: DataFrame, round_no: int) -> DataFrame:
        target = self.round_path(round_no)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def load(self, round_no: int) -> DataFrame:
        return self.spark.read.parquet(self.round_path(round_no))

    def rounds(self, first: int, last: int) -> DataFrame:
        """Rounds ``first..last`` as one scan with an integer ``round`` column.

        The rounds are partitions of one folder, so the plan is a single
        file scan whose partition filter skips the other rounds, however
        many rounds the job has run.
        """
        root = f"{self.path}/{self.name}"
        found = self.spark.read.option("basePath", root).parquet(root)
        return found.where((F.col("round") >= first) & (F.col("round") <= last))
