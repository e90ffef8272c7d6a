"""Writers: bounded Parquet and JSON Lines exports, partitioned slices, samples, a search index."""
