"""WARC (ISO 28500) web archive support: record encoding and parsing, a Spark data source, and page archiving."""
