"""Sources and sinks: Parquet tables, text files and tab-separated count files."""
