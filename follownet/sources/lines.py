"""Parsing of raw text lines: edge lists, node lists, degree exports, centres.

Lines arrive as a DataFrame of ``(file, line_no, line)``; the same shape
comes from :func:`read_text_lines` for files on any Hadoop file system.
Validity is decided by column expressions on both fields of a line, so a
later projection that keeps only ``src`` still drops a line whose ``dst``
is bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.parsing import (
    INTEGER_PATTERN,
    is_decimal_token,
    line_tokens,
    strict_long,
)
from follownet.session import fs_and_path

EDGE_PREFIX = "edges/"
NODE_PREFIX = "nodes/"
COUNT_PREFIX = "setup/counts/"
CENTROID_PREFIX = "centroids/"


def read_text_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read text files into ``(file, line_no, line)``.

    ``file`` is the path relative to ``root`` when given.  ``line_no`` is a
    position key that increases through each file split; it identifies a
    line but is not a 1-based line count.  A trailing CR is kept, as in the
    stored line tables.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    file_col = F.col("_metadata.file_path")
    if root is not None:
        fs, path = fs_and_path(spark, root)
        prefix = fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"
        inside = F.regexp_replace(file_col, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")  # without scheme and host
        file_col = F.when(inside.startswith(prefix), F.substring(inside, len(prefix) + 1, 2**31 - 1)).otherwise(file_col)
    return df.select(file_col.alias("file"),
                     F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("line"))


def _edge_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("src", strict_long(F.get(fields, 0))) \
                .withColumn("dst", strict_long(F.get(fields, 1)))


def parse_edge_lines(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed ``(file, line_no, src, dst)`` rows of the valid edge lines.

    A line is valid when its first two comma-separated fields, trimmed of
    spaces, tabs and CR, are 64-bit integers; further fields are ignored.
    ``on_malformed="fail"`` raises at execution time if any line is bad.
    """
    parsed = _edge_fields(lines)
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    if on_malformed == "fail":
        parsed = parsed.where(F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("file"), F.lit(":"),
                                   F.col("line_no").cast("string")))))
        return parsed.select("file", "line_no", "src", "dst")
    if on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return parsed.where(valid).select("file", "line_no", "src", "dst")


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """The malformed edge lines, unchanged, with their file and line number."""
    parsed = _edge_fields(lines)
    bad = F.col("src").isNull() | F.col("dst").isNull()
    return parsed.where(bad).select("file", "line_no", "line")


def parse_node_lines(lines: DataFrame) -> DataFrame:
    """One ``id`` per valid node line: the whole trimmed line is an integer."""
    return lines.select(strict_long("line").alias("id")).where(F.col("id").isNotNull())


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """``(id, degree)`` from lines holding exactly two integer tokens.

    Tokens are split on commas and white space, so padded, tab-led or
    comma-trailed lines still count; one or three tokens give no row.
    """
    tok = line_tokens("line")
    return (lines.select(tok.alias("tok"))
            .where((F.size("tok") == 2)
                   & F.get("tok", 0).rlike(INTEGER_PATTERN)
                   & F.get("tok", 1).rlike(INTEGER_PATTERN))
            .select(F.get("tok", 0).try_cast("long").alias("id"),
                    F.get("tok", 1).try_cast("long").alias("degree"))
            .where(F.col("id").isNotNull() & F.col("degree").isNotNull()))


def read_pairs(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """``(file, key, value)`` texts from a file, or from a folder's files whose names begin with ``prefix``.

    Lines are split on commas and white space; those without exactly two fields
    are left out.  Cast the columns, or use :func:`read_counts` and
    :func:`read_centres`.
    """
    found = spark.read.option("lineSep", "\n").option("pathGlobFilter", f"{prefix}*").text(path)
    tok = line_tokens("value")
    return (found.select(F.col("_metadata.file_name").alias("file"), tok.alias("tok")).where(F.size("tok") == 2)
            .select("file", F.get("tok", 0).alias("key"), F.get("tok", 1).alias("value")))


def _pair_lines(pairs: DataFrame) -> DataFrame:
    return pairs.select("file", F.concat_ws("\t", "key", "value").alias("line"))


def read_counts(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """``(id, degree)`` from a degree export: a file, or a folder's files by name prefix."""
    return parse_count_lines(_pair_lines(read_pairs(spark, path, prefix)))


def read_centres(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """``(seed_set, cluster_id, center)`` from centre files: a file, or a folder's files by name prefix."""
    return parse_centroid_lines(_pair_lines(read_pairs(spark, path, prefix)))


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """``(seed_set, cluster_id, center)`` from ``cluster_id TAB center`` lines.

    ``seed_set`` is the file name without folder and extension.  Lines that
    are not exactly an integer and a decimal number are skipped.
    """
    tok = line_tokens("line")
    name = F.regexp_extract(F.col("file"), r"([^/]+?)(\.[^./]*)?$", 1)
    return (lines.select(name.alias("seed_set"), tok.alias("tok"))
            .where((F.size("tok") == 2)
                   & F.get("tok", 0).rlike(INTEGER_PATTERN)
                   & is_decimal_token(F.get("tok", 1)))
            .select("seed_set",
                    F.get("tok", 0).try_cast("int").alias("cluster_id"),
                    F.get("tok", 1).try_cast("double").alias("center"))
            .where(F.col("cluster_id").isNotNull() & F.col("center").isNotNull()))


def read_edges(spark: SparkSession, paths: str | list[str], on_malformed: str = "fail") -> DataFrame:
    """``(src, dst)`` edges from headerless ``a,b`` text files."""
    return parse_edge_lines(read_text_lines(spark, paths), on_malformed).select("src", "dst")


def read_nodes(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(id)`` rows from node-list text files, one id per line."""
    return parse_node_lines(read_text_lines(spark, paths))
