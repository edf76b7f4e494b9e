"""Table operators: DataFrames in, DataFrames out, no actions unless documented."""
