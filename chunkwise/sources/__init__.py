"""Sources and sinks: landed CSV files, Parquet and CSV datasets, copies between locations."""
