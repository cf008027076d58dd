"""Sources and sinks: input tables, providers, CSV folders, Parquet stores and catalog tables."""
