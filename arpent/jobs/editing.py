"""Jobs that edit the rows and columns of a table and write the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import DecimalType, DoubleType

from arpent.jobs.opportunities import OPPORTUNITY_LOG
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.tables import read_table
from arpent.operators import duplicates, edits, keys
from arpent.operators.edits import Replacement
from arpent.plans.stages import materialize
from arpent.sources.parquet import replace_table, write_table

# Old-to-new network section names, and chamber code prefix replacements by section LIKE pattern.
SECTION_NAMES = {"LCR1": "A_S8"}
CHAMBER_CODE_RULES = (
    Replacement("A_S8", "CH-413", "CH-320"),
    Replacement("S8", "CH-413", "CH-108"),
    Replacement("S7", "CH-413", "CH-107"),
    Replacement("R28", "CH-413", "CH-228"),
)


def backfill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null building years and uses with defaults, and add a null column for a secondary use."""
    backfilled = (
        read_table(spark, data_dir, "buildings")
        .transform(edits.backfill_column, "start_date", "int", 2015)
        .transform(edits.backfill_column, "desti_dom", "string", "nc")
        .transform(edits.backfill_column, "usage_1", "string")
    )
    return save(backfilled, "backfill_columns").select(
        "gid", "start_date", "desti_dom", "usage_1"
    )


BACKFILL_COLUMNS_SQL = """
SELECT gid, coalesce(start_date, 2015) AS start_date, coalesce(desti_dom, 'nc') AS desti_dom, NULL::TEXT AS usage_1
FROM buildings
"""


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast heating power to decimal(10, 2) and elevation to double, writing rows that fail to ``errors``."""
    buildings = read_table(spark, data_dir, "buildings").withColumn(
        "elevation_float", col("elevation")
    )
    target_types = {"puiss_tot": DecimalType(10, 2), "elevation_float": DoubleType()}
    result = edits.retype_columns(
        buildings, target_types, renames={"desti_dom": "main_use"}
    )
    output_dir = get_output_folder(spark, "retype_columns")
    replace_table(
        result.errors.select("gid", "error_column", "error_value"),
        f"{output_dir}/errors",
    )
    converted = write_table(result.converted, f"{output_dir}/buildings")
    return converted.select("gid", "puiss_tot", "elevation_float", "main_use")


RETYPE_COLUMNS_SQL = """
SELECT gid, power AS puiss_tot, elevation::DOUBLE AS elevation_float, desti_dom AS main_use
FROM (SELECT *, try_cast(round(try_cast(printf('%.15g', puiss_tot) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS power
      FROM buildings)
WHERE puiss_tot IS NULL OR power IS NOT NULL
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas between zoning codes with hyphens, keeping the original value in ``previous_zone``."""
    zone = col("zone")
    assignments = {"zone": replace(zone, lit(","), lit(" -")), "previous_zone": zone}
    updated = edits.update_where(
        read_table(spark, data_dir, "buildings"), zone.contains(","), assignments
    )
    was_updated = col("previous_zone").isNotNull().alias("updated")
    return save(updated, "update_where").select(
        "gid", "zone", "previous_zone", was_updated
    )


UPDATE_WHERE_SQL = """
SELECT gid, replace(b.zone, ',', ' -') AS zone, if(b.zone LIKE '%,%', b.zone, NULL) AS previous_zone,
    coalesce(b.zone LIKE '%,%', false) AS updated
FROM buildings AS b
"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete buildings demolished before 2015, keeping those with a null ``end_date``."""
    remaining = edits.delete_where(
        read_table(spark, data_dir, "buildings"), col("end_date") < 2015
    )
    return save(remaining, "delete_where").select("gid", "id", "end_date")


DELETE_WHERE_SQL = (
    "SELECT gid, id, end_date FROM buildings WHERE (end_date < 2015) IS NOT TRUE"
)


def rename_chamber_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each chamber's network section to its new name and update the code prefix to match."""
    renamed = (
        read_table(spark, data_dir, "chambers")
        .transform(edits.recode, "id_tronc", "idtroncon", SECTION_NAMES)
        .transform(
            edits.replace_by_rule, "code_cov", "codcov", "idtroncon", CHAMBER_CODE_RULES
        )
    )
    return save(renamed, "rename_chamber_codes").select("gid", "idtroncon", "codcov")


RENAME_CHAMBER_CODES_SQL = """
SELECT gid, if(id_tronc = 'LCR1', 'A_S8', id_tronc) AS idtroncon,
    replace(code_cov, 'CH-413', if(regexp_full_match(idtroncon, '(?s)A.S8'), 'CH-320',
        MAP {'S8': 'CH-108', 'S7': 'CH-107', 'R28': 'CH-228'}[idtroncon])) AS codcov
FROM chambers
"""


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each chamber's URL from its opportunity's latest record, unless the opportunity was deleted."""
    active_opportunities = OPPORTUNITY_LOG.snapshot(
        read_table(spark, data_dir, "opportunity_changes")
    ).where("is_live")
    chambers = read_table(spark, data_dir, "chambers")
    updated = keys.update_from(
        chambers,
        materialize(active_opportunities),
        "id_coord",
        "id_opp",
        ["url"],
        flag="matched",
    )
    return save(updated, "update_from").select("gid", "url", "matched")


UPDATE_FROM_SQL = """
WITH latest AS (SELECT DISTINCT ON (id_opp) * FROM opportunity_changes ORDER BY id_opp, seq DESC)
SELECT gid, if(id_opp IS NULL, chambers.url, latest.url) AS url, id_opp IS NOT NULL AS matched
FROM chambers LEFT JOIN latest ON id_coord = id_opp AND op <> 'delete'
"""


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete addresses that reference a nonexistent municipality code."""
    addresses, communes = (
        read_table(spark, data_dir, name) for name in ("addresses", "communes")
    )
    return save(
        keys.drop_orphans(addresses, communes, "commune", "commune"), "drop_orphans"
    ).select("gid", "commune")


DROP_ORPHANS_SQL = """
SELECT gid, commune FROM addresses WHERE commune IS NULL OR commune IN (SELECT commune FROM communes)
"""


def drop_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete digitisation orders for opportunities that also have another work type."""
    chambers = read_table(spark, data_dir, "chambers")
    remaining = duplicates.drop_superseded(
        chambers, "id_coord", "mission_moe", weak_value="Numerisation"
    )
    return save(remaining, "drop_superseded").select("gid", "id_coord", "mission_moe")


DROP_SUPERSEDED_SQL = """
SELECT gid, id_coord, mission_moe FROM chambers
QUALIFY id_coord IS NULL OR mission_moe IS DISTINCT FROM 'Numerisation'
    OR count(DISTINCT mission_moe) OVER (PARTITION BY id_coord) = 1
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to buildings, starting at 1 and ordered by the supplier's ID."""
    order_by = [col("id").asc_nulls_last(), "gid"]
    with_ids = keys.assign_ids(
        read_table(spark, data_dir, "buildings"), order_by, "ogc_fid"
    )
    return save(with_ids, "assign_ids").select("gid", "id", "ogc_fid")


ASSIGN_IDS_SQL = "SELECT gid, id, row_number() OVER (ORDER BY id NULLS LAST, gid) AS ogc_fid FROM buildings"
