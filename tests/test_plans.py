"""Physical plans: work stays in the JVM, scans read only what they need,
and no plan pairs two large inputs without a join key."""

import pytest
from follownet.plans import degrees, jobs, structure

from helpers import edges


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(degrees.out_degrees(spark, small_dir))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text
    assert "followed_at" not in text.split("ReadSchema")[1]


def test_prefix_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.parse_edge_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(file), StringStartsWith(file,edges/)]" in text


def test_id_cap_reaches_the_scan(spark, small_dir):
    text = plan_text(structure.edges_up_to_id(spark, small_dir))
    assert "LessThanOrEqual(src," in text and "LessThanOrEqual(dst," in text


def rows_joined(plan):
    """The rows that the joins of an executed plan put out."""
    children = plan.children()
    own = plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0
    return own + sum(rows_joined(children.apply(i)) for i in range(children.size()))
