"""Output locations for job tables.

If ``spark.arpent.output.dir`` is set, each job writes to a subdirectory named after the job, and a rerun
overwrites its output. Otherwise, each run gets a new directory under the shared checkpoint directory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from arpent import folders
from arpent.sources import catalog, parquet

OUTPUT_DIR_CONF_KEY = "spark.arpent.output.dir"


def get_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return the output directory for a job run."""
    root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    return f"{root}/{job_name}" if root else folders.new_scratch_path(spark, job_name)


def ensure_output_schema(spark: SparkSession, output_dir: str, prefix: str) -> str:
    """Create a catalog schema under a job's output directory if it does not exist, and return its name."""
    schema = f"{prefix}_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"
    catalog.create_schema(spark, schema, f"{output_dir}/{prefix}")
    return schema


def save(df: DataFrame, job_name: str) -> DataFrame:
    """Write a job's single output table and return a DataFrame that reads from it."""
    return parquet.write_table(df, get_output_folder(df.sparkSession, job_name))
