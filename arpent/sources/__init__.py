"""Sources and sinks: Parquet layouts, the catalog, incoming text files and external databases."""
