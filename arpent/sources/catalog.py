"""Manage tables in the Spark session catalog."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from arpent import folders
from arpent.operators.comparisons import union_with_source_tag

# Table property that stores the original source name, which may not be a valid catalog identifier.
SOURCE_NAME = "source_name"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> str:
    """Create a schema if it does not exist, and return its storage location."""
    location_clause = (
        f" LOCATION {_quote_sql_string(folders.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_name(schema)}{location_clause}")
    return unquote(spark.catalog.getDatabase(schema).locationUri)


def table_names(spark: SparkSession, schema: str) -> list[str]:
    """List the tables in a schema, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_name(schema)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def table_name_for(source: str) -> str:
    """Return ``source`` if it is a valid table name, otherwise a sanitized name with a hash suffix for uniqueness."""
    sanitized = re.sub("[^a-z0-9_]+", "_", source.lower())[:100]
    return (
        source
        if source == sanitized
        else f"{sanitized}__{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    )


def source_name(spark: SparkSession, table: str) -> str | None:
    """Return the source name recorded by ``register_folder``, or ``None`` for any other table."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_name(table)}").collect()).get(
        SOURCE_NAME
    )


def register_folder(
    spark: SparkSession, table: str, table_schema: StructType, folder: str, source: str
) -> None:
    """Create an external table over a folder's Parquet files (recursively) if it does not exist, then refresh it."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_name(table)} ({table_schema.toDDL()}) USING parquet"
        f" OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(folder)} TBLPROPERTIES ({SOURCE_NAME} = {_quote_sql_string(source)})"
    )
    spark.catalog.refreshTable(_name(table))


def unregister_folder(spark: SparkSession, table: str) -> None:
    """Drop an external table created by ``register_folder`` without deleting its files."""
    spark.sql(f"DROP TABLE {_name(table)}")


def save_table(
    df: DataFrame,
    table: str,
    description: str | None = None,
    column_descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table ``schema.name`` with ``df``, set its table and column comments, and return it."""
    spark = df.sparkSession
    schema, _, name = table.rpartition(".")
    for column, comment in (column_descriptions or {}).items():
        df = df.withMetadata(column, {"comment": comment})
    # An explicit path lets the table be overwritten even if it is missing from this session's catalog.
    folder = f"{create_schema(spark, schema or spark.catalog.currentDatabase())}/{name}"
    folders.require_safe_overwrite(folder, df)
    df.write.format("parquet").mode("overwrite").option("path", folder).saveAsTable(
        _name(table)
    )
    if description is not None:
        spark.sql(
            f"COMMENT ON TABLE {_name(table)} IS {_quote_sql_string(description)}"
        )
    return spark.table(_name(table))


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per table column, with catalog comments, the row count and the non-null count."""
    df = spark.table(_name(table))
    description = lit(spark.catalog.getTable(_name(table)).description).cast("string")
    column_profiles = (
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
            description.alias("table_description"),
            count("*").alias("n_rows"),
            count_if(df[field.name].isNotNull()).alias("n_filled"),
        )
        for position, field in enumerate(df.schema, 1)
    )
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def append_rows(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Append rows to an existing table and return it. ``columns`` are matched by name; all others are null."""
    spark = df.sparkSession
    target_schema = spark.table(_name(table)).schema
    missing = [name for name in columns if name not in target_schema.names]
    if missing:
        raise ValueError(f"{table} has no column {', '.join(missing)}.")
    values = (
        df[field.name] if field.name in columns else lit(None).cast(field.dataType)
        for field in target_schema
    )
    df.select(*values).toDF(*target_schema.names).write.insertInto(_name(table))
    return spark.table(_name(table))


def union_tables(
    spark: SparkSession, schema: str, tag_col: str = "source_file"
) -> DataFrame:
    """Union all tables in a schema, tagging each row with its source name. The tables are not modified."""
    tables = {name: f"{schema}.{name}" for name in table_names(spark, schema)}
    dfs_by_source = {
        source_name(spark, table) or name: spark.table(_name(table))
        for name, table in tables.items()
    }
    return union_with_source_tag(dfs_by_source, tag_col)


def _name(qualified_name: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in qualified_name.split(".")
    )


def _quote_sql_string(value: str) -> str:
    """Quote a SQL string literal. Braces are escaped too, to prevent Spark's ``${name}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
