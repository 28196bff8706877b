"""Ingest delivered vector files into one table per layer, then consolidate and repair them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Literal
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    regexp_replace,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from arpent import folders
from arpent.errors import require_no_rows
from arpent.functions import boxes, geometry, projection
from arpent.functions.columns import is_finite, is_true
from arpent.operators.quality import RepairedLayer, repair_layer
from arpent.operators.reshaping import promote_to_multi, reproject
from arpent.sources import catalog, geojson, inbox, parquet

DEFAULT_PROPERTIES = ("id", "nature")
SOURCE_TAG = "source_file"


class LayerSchema:
    """A catalog schema of layer tables, each named after its source files, plus their rejected records.

    A layer table has the columns ``delivery``, the ``properties`` and ``geom``. Features and rejects are
    written as partitions of one dataset, so all layers are loaded in a single pass over the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        properties: Sequence[str] = DEFAULT_PROPERTIES,
    ) -> None:
        self.spark = spark
        self.name = name
        self._columns = _build_string_schema("delivery", *properties).add(
            "geom", geometry.GEOMETRY
        )
        self._folder = f"{catalog.create_schema(spark, name)}/delivered"
        # Layers loaded by an earlier session may be missing from this session's catalog.
        self._register_layers()

    def replace(self, features: DataFrame) -> None:
        """Overwrite all layers and rejects with the output of ``prepare_features``."""
        routed_df = self._routed(features)
        for table in catalog.table_names(self.spark, self.name):
            if catalog.source_name(self.spark, f"{self.name}.{table}") is not None:
                catalog.unregister_folder(self.spark, f"{self.name}.{table}")
        parquet.replace_table(routed_df, self._folder, ["outcome", "layer"])
        self._register_layers()

    def append(self, features: DataFrame, batch_id: int | str) -> None:
        """Append a batch idempotently, creating tables for any new layers."""
        routed_df = self._routed(features).withColumn("batch", lit(batch_id))
        parquet.replace_partitions(
            routed_df, self._folder, ["outcome", "layer", "batch"]
        )
        self._register_layers()

    def stacked(self, layer_col: str = SOURCE_TAG) -> DataFrame:
        """Union all tables in the schema, with each row's layer name in ``layer_col``."""
        if catalog.table_names(self.spark, self.name):
            return catalog.union_tables(self.spark, self.name, layer_col)
        return parquet.create_empty_df(self.spark, self._columns).withColumn(
            layer_col, lit("")
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records: ``layer``, ``delivery``, ``file_name``, ``content`` and ``reason``."""
        schema = _build_string_schema("delivery", "file_name", "content", "reason")
        rejected_df = parquet.read_or_empty(
            self.spark, f"{self._folder}/outcome=rejected", schema, recursive=True
        )
        return rejected_df.select(_layer_name().alias("layer"), "*")

    def load_report(self) -> DataFrame:
        """Return ``n_loaded``, ``n_rejected`` and the bounding box of loaded features per layer and delivery."""
        loaded_df = self.stacked("layer").select(
            "layer", "delivery", boxes.bounds("geom").alias("box")
        )
        records = loaded_df.unionByName(
            self.rejects().select("layer", "delivery", "reason"),
            allowMissingColumns=True,
        )
        counts = count_if(col("reason").isNull()).alias("n_loaded"), count(
            "reason"
        ).alias("n_rejected")
        report = records.groupBy("layer", "delivery").agg(
            *counts, boxes.union_agg("box").alias("box")
        )
        return report.select("*", "box.*").drop("box")

    def _routed(self, features: DataFrame) -> DataFrame:
        is_rejected = col("reason").isNotNull()
        return features.select(
            *self._columns.names,
            *(
                when(is_rejected, col(name)).alias(name)
                for name in ("file_name", "content", "reason")
            ),
            when(is_rejected, "rejected").otherwise("loaded").alias("outcome"),
            url_encode(_layer_name()).alias("layer"),
        )

    def _register_layers(self) -> None:
        loaded_path = f"{self._folder}/outcome=loaded"
        for partition_dir in folders.list_entry_names(self.spark, loaded_path):
            # Decode twice: ``_routed`` URL-encodes the name to keep it ASCII, and Spark escapes it again.
            layer = unquote_plus(unquote(partition_dir.removeprefix("layer=")))
            table = f"{self.name}.{catalog.table_name_for(layer)}"
            catalog.register_folder(
                self.spark,
                table,
                self._columns,
                f"{loaded_path}/{partition_dir}",
                layer,
            )


def prepare_features(
    lines: DataFrame, srid: int | None, properties: Sequence[str] = DEFAULT_PROPERTIES
) -> DataFrame:
    """Parse inbox lines as GeoJSON. If ``srid`` is set, reproject the geometries and promote them to MULTI."""
    return _reproject_features(geojson.parse_features(lines, properties), srid)


def ingest_layers(
    spark: SparkSession,
    inbox_dir: str,
    schema_name: str,
    srid: int | None = projection.LAMBERT_93,
    properties: Sequence[str] = DEFAULT_PROPERTIES,
    *,
    file_format: Literal["geojsonl", "parquet"] = geojson.EXTENSION,
    append: bool = False,
    skip_failures: bool = True,
) -> LayerSchema:
    """Load an inbox's vector files into one table per layer, overwriting earlier loads unless ``append`` is set.

    Geometries are reprojected to ``srid`` and promoted to MULTI, or left unchanged if it is ``None``. Invalid
    features are stored as rejects, and the rest of the file still loads. If ``skip_failures`` is false, an
    invalid feature instead raises ``ConstraintViolation`` before anything is written.
    """
    if file_format == geojson.EXTENSION:
        features = prepare_features(
            inbox.read_lines(spark, inbox_dir, file_format), srid, properties
        )
    elif file_format == "parquet":
        df = inbox.read_parquet_files(
            spark,
            inbox_dir,
            _build_string_schema(*properties).add("geom", geometry.GEOMETRY),
        )
        features = _reproject_features(
            df.withColumns(
                dict.fromkeys(("content", "reason"), lit(None).cast("string"))
            ),
            srid,
        )
    else:
        raise ValueError(f"Unknown file format {file_format}.")
    if not skip_failures:
        failures = features.where(col("reason").isNotNull())
        require_no_rows(
            failures.select("delivery", "file_name", "reason"),
            "A feature cannot be loaded",
        )
    layers = LayerSchema(spark, schema_name, properties)
    if append:
        layers.append(features, uuid.uuid4().hex)
    else:
        layers.replace(features)
    return layers


def consolidate_layers(layers: LayerSchema, target_table: str) -> DataFrame:
    """Union all tables of a staging schema into one table in another schema, adding ``source_file``."""
    if target_table.rpartition(".")[0].lower() == layers.name.lower():
        raise ValueError(
            "The consolidated table must lie outside the staging schema, or it would stack itself."
        )
    return catalog.save_table(layers.stacked(), target_table)


def load_consolidate_repair(
    spark: SparkSession,
    inbox_dir: str,
    staging_schema: str,
    target_schema: str,
    srid: int = projection.LAMBERT_93,
) -> RepairedLayer:
    """Ingest an inbox, consolidate its layers and repair the result.

    Writes the tables ``consolidated``, ``audits``, ``reasons`` and ``repaired`` to the target schema. Each
    stage rebuilds its tables from the previous stage's output, so an interrupted job can simply be rerun.
    """
    layers = ingest_layers(spark, inbox_dir, staging_schema, srid)
    consolidated_df = consolidate_layers(layers, f"{target_schema}.consolidated")
    result = repair_layer(consolidated_df, SOURCE_TAG, "delivery", "id")
    audits = catalog.save_table(result.audits, f"{target_schema}.audits")
    reasons = catalog.save_table(result.reasons, f"{target_schema}.reasons")
    return RepairedLayer(
        catalog.save_table(result.layer, f"{target_schema}.repaired"), audits, reasons
    )


def _reproject_features(features: DataFrame, srid: int | None) -> DataFrame:
    if srid is None:
        return features
    has_finite_coords = forall(
        geometry.vertices("geom"),
        lambda v: is_true(is_finite(v["x"]) & is_finite(v["y"])),
    )
    reprojected_df = promote_to_multi(reproject(features, srid))
    return reprojected_df.withColumn(
        "reason",
        coalesce("reason", when(~has_finite_coords, "position cannot be converted")),
    )


def _layer_name() -> Column:
    return regexp_replace("file_name", r"\.[^.]*\z", "")


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
