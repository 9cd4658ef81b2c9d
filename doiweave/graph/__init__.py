"""Iterative algorithms on the citation graph, implemented with joins and aggregations."""
