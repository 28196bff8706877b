"""Jobs that check for duplicate, missing and inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arpent.jobs import sql
from arpent.jobs.tables import read_layer, read_table
from arpent.operators import comparisons, duplicates, keys

_XY_COORDS = "[[[[v.x, v.y] FOR v IN r] FOR r IN m.rings] FOR m IN geom.members]"
_REVERSED_XY_COORDS = (
    "[[[[v.x, v.y] FOR v IN list_reverse(r)] FOR r IN m.rings] FOR m IN geom.members]"
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry IDs shared by multiple addresses."""
    duplicate_ids = keys.find_duplicate_keys(
        read_table(spark, data_dir, "addresses"), "identifiant"
    )
    return duplicate_ids.withColumnRenamed("n_filled", "nbr_doublon")


DUPLICATE_KEYS_SQL = """
SELECT identifiant, count(*) AS n_rows, count(identifiant) AS nbr_doublon FROM addresses GROUP BY ALL HAVING n_rows > 1
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations (nulls and duplicates) in the supplier's building IDs."""
    return keys.check_primary_key(
        read_table(spark, data_dir, "buildings"), ["id"], "gid"
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT id, if(id IS NULL, 'null', 'repeated') AS problem, count(*) AS n_rows, min(gid) AS first_gid
FROM buildings GROUP BY id HAVING id IS NULL OR n_rows > 1
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate addresses by municipality, street and number, excluding the first occurrence."""
    key_cols = ["commune", "st_address", "st_num"]
    addresses = read_table(spark, data_dir, "addresses").select("gid", *key_cols)
    return duplicates.find_duplicate_rows(addresses, key_cols, "gid").select(
        "gid", "row_no", "first_gid"
    )


DUPLICATE_ROWS_SQL = """
SELECT gid, row_number() OVER place AS row_no, min(gid) OVER place AS first_gid
FROM addresses WINDOW place AS (PARTITION BY commune, st_address, st_num ORDER BY gid) QUALIFY row_no > 1
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that duplicate the vertices of a road with a lower ``gid``, in either direction."""
    return duplicates.find_duplicate_lines(read_table(spark, data_dir, "roads"), "gid")


DUPLICATE_LINES_SQL = f"""
WITH drawn AS (
    SELECT gid, geom.gtype AS gtype, unnest([{_XY_COORDS}, {_REVERSED_XY_COORDS}]) AS path FROM roads WHERE {sql.IS_PRESENT})
SELECT later.gid, min(earlier.gid) AS kept_gid
FROM drawn AS later JOIN drawn AS earlier USING (gtype, path) WHERE earlier.gid < later.gid GROUP BY ALL
"""


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chambers whose opportunity ID is missing from the change log."""
    chambers, changes = (
        read_table(spark, data_dir, name)
        for name in ("chambers", "opportunity_changes")
    )
    return keys.find_missing_keys(chambers, changes, "id_coord", "id_opp").select(
        "gid", "code_cov", "id_coord"
    )


MISSING_KEYS_SQL = """
SELECT gid, code_cov, id_coord FROM chambers WHERE id_coord NOT IN (SELECT id_opp FROM opportunity_changes)
"""


def common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chamber codes referenced at the start of a line that exist in ``chambers``."""
    start_codes = read_table(spark, data_dir, "network_lines").select(
        col("chambre_a").alias("code")
    )
    return comparisons.intersect_tables(
        start_codes, read_table(spark, data_dir, "chambers").select("code_cov")
    )


COMMON_VALUES_SQL = "SELECT chambre_a AS code FROM network_lines INTERSECT SELECT code_cov FROM chambers"


def only_in_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chamber codes referenced at the end of a line that are missing from ``chambers``."""
    end_codes = read_table(spark, data_dir, "network_lines").select(
        col("chambre_b").alias("code")
    )
    return comparisons.subtract_tables(
        end_codes, read_table(spark, data_dir, "chambers").select("code_cov")
    )


ONLY_IN_FIRST_SQL = (
    "SELECT chambre_b AS code FROM network_lines EXCEPT SELECT code_cov FROM chambers"
)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each trench's declared duct count with the number of ducts that have identical geometry."""
    trenches, ducts = (
        read_layer(spark, data_dir, "network_lines", layer)
        for layer in ("trench", "duct")
    )
    reconciled = comparisons.reconcile_counts(trenches, ducts, "trch_nb_f")
    return reconciled.select(
        "gid", "trch_nb_f", col("n_children").alias("n_ducts"), "is_equal"
    )


RECONCILE_COUNTS_SQL = f"""
WITH drawn AS (SELECT gid, layer, trch_nb_f, geom.gtype AS gtype, {_XY_COORDS} AS path FROM network_lines)
SELECT trench.gid, trench.trch_nb_f, count(*) AS n_ducts, count(*) = trench.trch_nb_f AS is_equal
FROM drawn AS trench JOIN drawn AS duct USING (gtype, path)
WHERE trench.layer = 'trench' AND duct.layer = 'duct' GROUP BY trench.gid, trench.trch_nb_f
"""
