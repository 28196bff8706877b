"""Job input tables, each stored as ``<name>.parquet`` in the data directory and read with an explicit schema.

``map_features`` is in Web Mercator. All other layers are in Lambert-93, even where the SRID is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from arpent.functions.geometry import GEOMETRY

_GEOM = f"geom {GEOMETRY.simpleString()}"

COLUMNS = {
    "addresses": f"""gid bigint, identifiant string, st_num string, st_address string, city string,
        commune string, nom_sro string, nature string, {_GEOM}""",
    "parcels": f"gid bigint, commune string, nature string, {_GEOM}",
    "buildings": f"""gid bigint, id string, commune string, hauteur string, elevation int, start_date int,
        end_date int, desti_dom string, zone string, puiss_tot double, source string, date_modif timestamp, {_GEOM}""",
    "communes": f"commune string, nom string, dpt string, opp string, {_GEOM}",
    "roads": f"gid bigint, id string, type string, emprise string, nom string, {_GEOM}",
    "network_lines": f"""gid bigint, layer string, cab_id string, code_cb string, chambre_a string,
        chambre_b string, classement int, trch_nb_f int, compositio string, phase string, start_date string,
        end_date string, {_GEOM}""",
    "chambers": f"""gid bigint, code_cov string, id_tronc string, id_coord string, mission_moe string,
        url string, {_GEOM}""",
    "heat_zones": f"gid bigint, range_id int, {_GEOM}",
    "map_features": f"id bigint, layer string, name string, class string, population bigint, {_GEOM}",
    "opportunity_changes": """seq bigint, id_opp string, op string, url string, changed_at timestamp,
        logged_at timestamp""",
    "view_deps": "ref_schema string, ref_name string, dep_schema string, dep_name string, dep_type string",
}
LAYERS = tuple(name for name, columns in COLUMNS.items() if _GEOM in columns)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(COLUMNS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(COLUMNS[name]).parquet(table_path(data_dir, name))


def read_layer(spark: SparkSession, data_dir: str, name: str, layer: str) -> DataFrame:
    """Read a single layer from ``network_lines`` or ``map_features``."""
    return read_table(spark, data_dir, name).where(col("layer") == layer)
