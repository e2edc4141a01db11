"""Predefined queries. Each takes a SparkSession and a landing directory, and returns a DataFrame.

A plan only wires sources, operators and jobs together. Plans that write tables do so under
`output_dir`, which defaults to a new subdirectory of the cluster's shared directory.
"""
