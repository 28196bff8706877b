"""Jobs that ingest noise complaint files. They read from a landing directory instead of the table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType, VarcharType

from arpent.sources import csv
from arpent.sources.parquet import replace_table, write_table
from arpent.streaming.batches import DEFAULT_FILES_PER_BATCH
from arpent.streaming.deliveries import count_records_by_zone

# Complaint file schema: place name, complaint type, description, borough and coordinates.
COMPLAINT = (
    StructType()
    .add("name", VarcharType(100))
    .add("complaint", VarcharType(100))
    .add("descript", VarcharType(100))
    .add("boro", VarcharType(50))
    .add("lat", DoubleType())
    .add("lon", DoubleType())
)


def load_complaints(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load complaint files into the point layer ``output_dir/complaints`` and record rejected files in ``refused``."""
    result = csv.load_csv(spark, input_dir, COMPLAINT)
    replace_table(result.refused, f"{output_dir}/refused")
    return write_table(
        csv.points_from_lonlat(result.records, "lon", "lat"), f"{output_dir}/complaints"
    )


def count_complaints(
    input_dir: str,
    communes: DataFrame,
    output_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Process new files incrementally and return the updated complaint counts per municipality and type."""
    checkpoint_dir = f"{output_dir}/progress"
    query, counts = count_records_by_zone(
        input_dir,
        COMPLAINT,
        ["complaint"],
        communes,
        "commune",
        output_dir,
        checkpoint_dir,
        files_per_batch=files_per_batch,
    )
    query.awaitTermination()
    return counts.read().withColumnRenamed("n_records", "n_complaints")
