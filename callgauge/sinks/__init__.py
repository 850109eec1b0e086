"""Output sinks: partitioned Parquet, versioned tables with atomic upserts, and CSV extracts."""
