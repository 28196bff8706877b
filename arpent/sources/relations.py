"""External relations, each read with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from arpent.functions import geometry, topology


class Relation(Protocol):
    """A source that can be read as a DataFrame. If ``is_live`` is true, repeated scans may return different rows."""

    is_live: ClassVar[bool]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the relation with its declared schema."""


@dataclass(frozen=True)
class ParquetRelation:
    """A Parquet table with a declared schema."""

    path: str
    schema: StructType
    is_live: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class RemoteQuery:
    """A JDBC query on a remote database, with predicate pushdown and column pruning.

    The query's columns map to the schema by position, and geometry columns must be selected as
    well-known binary (WKB). ``options`` are Spark JDBC options, such as ``user`` and ``password``.
    Set ``split_by`` to a numeric or date column to partition the read across ``n_splits`` connections.
    """

    url: str = field(repr=False)
    query: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    n_splits: int = 16
    is_live: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the query result and cast it to the declared schema."""
        df = self._load(spark, self.query, self._splitting(spark))
        if len(df.columns) != len(self.schema):
            raise ValueError(
                f"The query returns {df.columns}, but {self.schema.names} are declared."
            )
        cast_exprs = {
            schema_field.name: (
                topology.from_wkb(schema_field.name)
                if schema_field.dataType == geometry.GEOMETRY
                else col(schema_field.name).cast(schema_field.dataType)
            )
            for schema_field in self.schema
        }
        return df.toDF(*self.schema.names).withColumns(cast_exprs)

    def _splitting(self, spark: SparkSession) -> dict[str, object]:
        if self.split_by is None:
            return {}
        bounds_query = f"SELECT MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest FROM ({self.query}) whole"
        low, high = self._load(spark, bounds_query, {}).first()
        if low is None:
            return {}
        return {
            "partitionColumn": self.split_by,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.n_splits,
        }

    def _load(
        self, spark: SparkSession, query: str, partition_options: Mapping[str, object]
    ) -> DataFrame:
        options = {
            "fetchsize": 10_000,
            **self.options,
            **partition_options,
            "url": self.url,
            "dbtable": f"({query}) remote",
        }
        return spark.read.format("jdbc").options(**options).load()
