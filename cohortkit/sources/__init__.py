"""Sources and sinks: CSV and Parquet folders, raw CSV extracts held as text, the document store."""
