"""Exact join, ordering, ranking and graph operations that tolerate heavily skewed keys."""
