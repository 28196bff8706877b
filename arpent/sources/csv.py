"""Read and write CSV in the database export dialect: embedded quotes are doubled and backslashes are literal.

An unquoted empty field is null, and a quoted one is an empty string.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from arpent import folders
from arpent.errors import require_no_rows
from arpent.functions import geometry, numbers, projection, topology
from arpent.functions.columns import evaluate_once
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import add_running_aggregates
from arpent.plans.stages import materialize
from arpent.sources import inbox, parquet

EXTENSION = "csv"

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 2**28

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvLoadResult(NamedTuple):
    """Records from the accepted files, and one row per rejected file with a ``reason`` and an example line."""

    records: DataFrame
    refused: DataFrame


def parse_records(
    lines_df: DataFrame,
    schema: StructType,
    columns: Sequence[str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Parse the ``content`` column as one CSV record, adding the schema's columns and ``reason``.

    Fields map by position to ``columns`` (all by default); other columns are null. ``reason`` is null for
    a well-formed record, and otherwise reports the first error: invalid quoting, a wrong field count, a
    string longer than its ``VarcharType``, or a type mismatch. Spark's built-in reader validates little of
    this, and silently skips blank lines.
    """
    input_fields = [schema[name] for name in columns or schema.names]
    escaped_separator = re.escape(separator)
    field_pattern = (
        rf'\G("[^"]*+(?:""[^"]*+)*+"|[^"{escaped_separator}]*+){escaped_separator}'
    )
    raw_values = col("_fields")
    errors = [
        when(
            (array_size(raw_values) == 0)
            | (array_join(raw_values, separator) != col("content")),
            "stray quote",
        ),
        when(
            array_size(raw_values) != len(input_fields),
            f"expected {len(input_fields)} fields",
        ),
    ]
    values = {
        field.name: _cast_to_field_type(lit(None).cast("string"), field)
        for field in schema
    }
    for position, field in enumerate(input_fields):
        raw = get(raw_values, position)
        values[field.name] = _cast_to_field_type(_unquote_field(raw), field)
        cast_failed = (raw != "") & col(field.name).isNull()
        type_name = (
            "shape"
            if field.dataType == geometry.GEOMETRY
            else field.dataType.simpleString()
        )
        errors.append(when(cast_failed, f"{field.name} is not a {type_name}"))
    tokens = regexp_extract_all(concat("content", lit(separator)), lit(field_pattern))
    typed_df = lines_df.withColumn("_fields", evaluate_once(tokens)).withColumns(values)
    return typed_df.withColumn("reason", coalesce(*errors)).drop("_fields")


def load_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    *,
    header: bool = True,
    separator: str = ",",
) -> CsvLoadResult:
    """Load an inbox folder's CSV files, one record per line. Any malformed line rejects its entire file."""
    parsed_df = parse_records(
        inbox.read_lines(spark, folder, EXTENSION), schema, columns, separator
    )
    parsed_df = parsed_df.withColumn(
        "content", when(col("reason").isNotNull(), col("content"))
    )
    parsed_df = inbox.drop_headers(parsed_df) if header else materialize(parsed_df)
    rejected_files_df = materialize(
        parsed_df.where(col("reason").isNotNull())
        .groupBy("file_path", "delivery", "file_name")
        .agg(
            count("*").alias("n_bad_lines"),
            F.min(struct("reason", "content")).alias("example"),
        )
    )
    accepted_df = salted_lookup_join(
        parsed_df, rejected_files_df, ["file_path"], "left_anti"
    )
    records_df = accepted_df.select("delivery", "file_name", *schema.names)
    return CsvLoadResult(
        records_df,
        rejected_files_df.select("delivery", "file_name", "n_bad_lines", "example.*"),
    )


def load_table(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    target_path: str,
    columns: Sequence[str] | None = None,
    *,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Load a CSV file or folder into the table at ``target_path`` and return it. The inverse of ``export_csv``.

    Fields map to columns as in ``parse_records``. Quoted fields may span lines, and geometries are
    hex-encoded WKB. A malformed record raises ``ConstraintViolation`` and leaves any existing table unchanged.
    """
    records_df = _merge_multiline_records(
        inbox.read_lines(spark, source_path, EXTENSION, "\n")
    ).where(col("_line") > int(header))
    parsed_df = parse_records(records_df, schema, columns, separator)
    checked_df = materialize(
        parsed_df.select("file_path", "_line", "reason", *schema.names)
    )
    malformed_df = checked_df.where(col("reason").isNotNull())
    require_no_rows(
        malformed_df.select("file_path", col("_line").alias("line"), "reason"),
        "A record is malformed",
    )
    return parquet.write_table(checked_df.select(*schema.names), target_path)


def points_from_lonlat(
    df: DataFrame,
    lon: str,
    lat: str,
    srid: int = projection.LON_LAT,
    geom: str = "geom",
) -> DataFrame:
    """Add a point geometry column from coordinate columns. A null coordinate gives a null geometry."""
    return df.withColumn(geom, geometry.point(lon, lat, srid))


def export_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    separator: str = ";",
    header: bool = True,
) -> DataFrame:
    """Write columns to a folder of UTF-8 CSV files, overwriting any previous export, and read it back.

    Geometries are written as hex-encoded EWKB, which spatial databases can load directly.
    """
    df = df.select(*(columns or df.columns))
    geometry_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == geometry.GEOMETRY.simpleString()
    ]
    encoded_df = df.withColumns(
        {name: F.hex(topology.to_wkb(name)) for name in geometry_columns}
    )
    options = _DIALECT | {"sep": separator, "header": header}
    folders.require_safe_overwrite(path, encoded_df)
    encoded_df.write.mode("overwrite").options(**options).csv(path)
    # Spark reads a quoted empty string as null unless nullValue is set, so use a sentinel that matches no field.
    null_sentinel = uuid.uuid4().hex
    reader = df.sparkSession.read.schema(encoded_df.schema).options(**options)
    exported_df = reader.csv(
        path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
    return exported_df.withColumns(
        {name: topology.from_wkb(unhex(name)) for name in geometry_columns}
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field, returning each record's ``content`` and first ``_line``.

    Record boundaries come from a running quote count, so even a single large file is read in parallel.
    """
    n_quotes = octet_length("content") - octet_length(replace("content", lit('"')))
    indexed_df = lines_df.select(
        "file_path",
        "content",
        "split_start",
        monotonically_increasing_id().alias("_order"),
    )
    sums = {"_line": lit(1), "_flips": n_quotes % 2}
    numbered_df = add_running_aggregates(
        materialize(indexed_df), ["file_path"], ["split_start", "_order"], sums=sums
    )

    is_multiline = (col("_flips") % 2 == 1) | (n_quotes % 2 == 1)
    record_groups = numbered_df.where(is_multiline).groupBy(
        "file_path", ceil(col("_flips") / 2)
    )
    first_line = F.min("_line")
    is_unclosed = (F.max("_flips") % 2 == 1) | (
        F.sum(octet_length("content")) > MAX_RECORD_BYTES
    )
    unclosed_df = record_groups.agg(
        first_line.alias("line"), is_unclosed.alias("is_open")
    ).where("is_open")
    require_no_rows(unclosed_df.select("file_path", "line"), "A quote is never closed")

    content = array_join(
        sort_array(collect_list(struct("_line", "content")))["content"], "\n"
    )
    merged_df = record_groups.agg(
        first_line.alias("_line"), content.alias("content")
    ).select("file_path", "_line", "content")
    records_df = (
        numbered_df.where(~is_multiline).select(*merged_df.columns).union(merged_df)
    )
    return records_df.withColumn("content", regexp_replace("content", r"\r\z", ""))


def _unquote_field(raw: Column) -> Column:
    unquoted = replace(substring(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).when(raw != "", raw)


def _cast_to_field_type(value: Column, field: StructField) -> Column:
    if field.dataType == geometry.GEOMETRY:
        return topology.try_from_wkb(unhex(value))
    if isinstance(field.dataType, VarcharType):
        return when(length(value) <= field.dataType.length, value)
    return numbers.try_convert(value, StringType(), field.dataType)
