"""DataFrame operators: each takes and returns DataFrames over the whole fleet."""
