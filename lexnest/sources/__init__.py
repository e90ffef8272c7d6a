"""Readers: bulk CSV dumps, the court lookup CSV, dump listings and staged Parquet copies."""
