"""Readers and writers for follower-graph data."""

from follownet.sources.lines import (
    parse_centroid_lines,
    parse_count_lines,
    parse_edge_lines,
    parse_node_lines,
    quarantine_edge_lines,
    read_edges,
    read_nodes,
    read_text_lines,
)
from follownet.sources.tables import (
    edge_rows,
    read_edges_table,
    read_events_table,
    read_nodes_table,
    read_raw_lines,
    read_table,
)

__all__ = [
    "edge_rows", "parse_centroid_lines", "parse_count_lines", "parse_edge_lines",
    "parse_node_lines", "quarantine_edge_lines", "read_edges",
    "read_edges_table", "read_events_table", "read_nodes", "read_nodes_table",
    "read_raw_lines", "read_table", "read_text_lines",
]
