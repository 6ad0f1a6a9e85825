"""Writers: staged Parquet, CSV exports, the run log and the warehouse table."""
