"""Jobs and queries: tables or folders in, DataFrames or files out."""
