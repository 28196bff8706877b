"""Jobs that compute the drop and rebuild order of the views that depend on a table."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from arpent.jobs.outputs import get_output_folder
from arpent.jobs.tables import read_table
from arpent.operators import lineage
from arpent.plans.lookups import lookup_join
from arpent.plans.stages import stage_table
from arpent.sources import parquet

BOUNDARIES_TABLE = ("socle", "t_limites")

_DEPENDENTS_SCHEMA = """dep_schema string, dep_name string, dep_type string, depth int, drop_order bigint,
    rebuild_order bigint"""


def dependency_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dependent views of each base table with their drop and rebuild order.

    Writes the result to ``order``, sorted by base table. Views whose order is undefined because of a
    dependency cycle are also written to ``cyclic``.
    """
    dependents_df = _get_ordered_dependents(read_table(spark, data_dir, "view_deps"))
    return _write_dependents(
        dependents_df,
        get_output_folder(spark, "dependency_rebuild_order"),
        "root_schema",
        "root_name",
    )


DEPENDENCY_REBUILD_ORDER_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT [ref_schema, ref_name] AS a, [dep_schema, dep_name] AS b, dep_type FROM view_deps WHERE a <> b),
reach(origin, node) AS (SELECT a, b FROM edges UNION SELECT origin, b FROM reach JOIN edges ON node = a),
rooted AS (FROM reach WHERE origin NOT IN (SELECT b FROM edges)),
cyclic AS (
    SELECT DISTINCT rooted.origin, onward.node FROM rooted
    JOIN reach AS around ON around.origin = rooted.node AND around.node = rooted.node
    JOIN reach AS onward ON onward.origin = rooted.node),
acyclic AS (FROM rooted EXCEPT FROM cyclic),
walks(origin, node, steps) AS (
    SELECT DISTINCT origin, origin, 0 FROM rooted
    UNION SELECT walks.origin, b, steps + 1 FROM walks JOIN edges ON walks.node = a
    JOIN acyclic ON acyclic.origin = walks.origin AND acyclic.node = b),
depths AS (SELECT origin, node, max(steps) AS depth FROM rooted LEFT JOIN walks USING (origin, node) GROUP BY ALL)
SELECT origin[1] AS root_schema, origin[2] AS root_name, node[1] AS dep_schema, node[2] AS dep_name, dep_type, depth,
    row_number() OVER (PARTITION BY origin ORDER BY depth DESC NULLS FIRST, node) AS drop_order,
    row_number() OVER (PARTITION BY origin ORDER BY depth NULLS LAST, node DESC) AS rebuild_order
FROM depths JOIN (SELECT DISTINCT b AS node, dep_type FROM edges) USING (node)
"""


def dependents_of_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dependent views of the boundaries table with their drop and rebuild order."""
    folder = get_output_folder(spark, "dependents_of_object")
    return save_dependents(
        read_table(spark, data_dir, "view_deps"), *BOUNDARIES_TABLE, folder
    )


DEPENDENTS_OF_OBJECT_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT [ref_schema, ref_name] AS a, [dep_schema, dep_name] AS b, dep_type FROM view_deps WHERE a <> b),
reach(origin, node) AS (SELECT a, b FROM edges UNION SELECT origin, b FROM reach JOIN edges ON node = a),
reached AS (SELECT node FROM reach WHERE origin = ['socle', 't_limites']),
acyclic AS (
    FROM reached EXCEPT SELECT node FROM reach
    WHERE origin IN (SELECT node FROM reach WHERE origin = node INTERSECT FROM reached)),
walks(node, steps) AS (
    SELECT ['socle', 't_limites'], 0
    UNION SELECT b, steps + 1 FROM walks JOIN edges ON walks.node = a JOIN acyclic ON acyclic.node = b),
depths AS (SELECT node, max(steps) AS depth FROM reached LEFT JOIN walks USING (node) GROUP BY ALL)
SELECT node[1] AS dep_schema, node[2] AS dep_name, dep_type, depth,
    row_number() OVER (ORDER BY depth DESC NULLS FIRST, node) AS drop_order,
    row_number() OVER (ORDER BY depth NULLS LAST, node DESC) AS rebuild_order
FROM depths JOIN (SELECT DISTINCT b AS node, dep_type FROM edges) USING (node) WHERE node <> ['socle', 't_limites']
"""


def save_dependents(
    view_deps: DataFrame, schema: str, name: str, base_dir: str
) -> DataFrame:
    """Write and return the ordered dependents of a table or view, leaving other objects' results intact.

    Each object has its own folder under ``base_dir`` with the tables ``order`` and ``cyclic``.
    """
    root_df = view_deps.sparkSession.range(1).select(
        _object_key(lit(schema), lit(name))
    )
    dependents_df = _get_ordered_dependents(view_deps, root_df).drop(
        "root_schema", "root_name"
    )
    return _write_dependents(dependents_df, _get_object_folder(base_dir, schema, name))


def pop_dependents(
    spark: SparkSession, schema: str, name: str, base_dir: str
) -> DataFrame:
    """Return an object's saved dependents in rebuild order and truncate its ``order`` table."""
    path = f"{_get_object_folder(base_dir, schema, name)}/order"
    table_schema = StructType.fromDDL(_DEPENDENTS_SCHEMA)
    saved_df = stage_table(parquet.read_or_empty(spark, path, table_schema))
    parquet.replace_table(parquet.create_empty_df(spark, table_schema), path)
    return saved_df.orderBy("rebuild_order")


def _object_key(schema: Column, name: Column) -> Column:
    return struct(schema.alias("schema"), name.alias("name"))


def _get_ordered_dependents(
    view_deps: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    source, dependent = (
        _object_key(col(f"{prefix}_schema"), col(f"{prefix}_name"))
        for prefix in ("ref", "dep")
    )
    edges_df = view_deps.select(
        source.alias("source"), dependent.alias("dependent"), "dep_type"
    )
    ordered_df = lineage.rebuild_order(lineage.dependency_closure(edges_df, roots))
    dep_types_df = edges_df.groupBy("dependent").agg(
        F.min("dep_type").alias("dep_type")
    )
    return lookup_join(ordered_df, dep_types_df, ["dependent"]).select(
        *(col("root")[field].alias(f"root_{field}") for field in ("schema", "name")),
        *(
            col("dependent")[field].alias(f"dep_{field}")
            for field in ("schema", "name")
        ),
        "dep_type",
        "depth",
        "drop_order",
        "rebuild_order",
    )


def _write_dependents(
    dependents_df: DataFrame, folder: str, *root_cols: str
) -> DataFrame:
    saved_df = parquet.write_sorted(
        dependents_df, f"{folder}/order", [*root_cols, "rebuild_order"]
    )
    cyclic_df = (
        saved_df.where(col("depth").isNull())
        .select("dep_schema", "dep_name")
        .distinct()
    )
    parquet.replace_table(cyclic_df, f"{folder}/cyclic")
    return saved_df


def _get_object_folder(base_dir: str, schema: str, name: str) -> str:
    """Return an object's folder, named by a hash because names may contain any character or differ only in case."""
    return f"{base_dir}/{hashlib.sha256(json.dumps([schema, name]).encode()).hexdigest()[:32]}"
