"""DataFrame operators. Each takes and returns DataFrames and adds no driver-side loops over rows."""
