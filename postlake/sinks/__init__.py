"""Writers: raw landing, partitioned Parquet and format conversion."""
