"""DataFrame operators of the expression workflow (take and return DataFrames)."""
