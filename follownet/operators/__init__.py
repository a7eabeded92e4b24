"""Graph operators: functions from DataFrames to DataFrames."""

from follownet.operators import (
    approx,
    degrees,
    edges,
    events,
    neighbors,
    pagerank,
    skew,
)

__all__ = ["approx", "degrees", "edges", "events", "neighbors", "pagerank",
            "skew"]
