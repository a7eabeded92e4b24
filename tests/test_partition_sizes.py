"""Larger graphs are dealt over more tasks, whatever the session's number of partitions."""

from pathlib import Path

from follownet import session
from follownet.operators import suggestions

from helpers import edges, rows
from test_properties import random_pairs


def test_suggestions_are_dealt_over_more_groups_on_a_larger_graph(spark, scratch, monkeypatch):
    e = edges(spark, random_pairs(4, n=60, m=400))
    expected = rows(suggestions.follow_suggestions(e))
    monkeypatch.setattr(suggestions, "PATHS_PER_GROUP", 50)
    monkeypatch.setattr(suggestions, "new_run_dir", lambda spark, job: f"{scratch}/{job}")
    assert rows(suggestions.follow_suggestions(e)) == expected
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(Path(scratch, "suggestions").glob("part-*"))) > usual


def test_shuffles_of_many_rows_get_more_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    with session.sized_shuffles(spark, 30 * session.ROWS_PER_PARTITION):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
