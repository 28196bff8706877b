"""Corpus tables, each stored as a Parquet file or directory under a common base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read a corpus table. Each table has at least the following columns.

    * ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    * ``labels``, for a subset of the documents: ``doc_id``, ``quality`` (0 or 1), ``toxic`` (0 or 1)
    * ``embeddings``: ``vec_id``, ``embedding``
    * ``pages``: ``page_id``, ``url``, ``html``
    * ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{base_path}/{table}.parquet")
