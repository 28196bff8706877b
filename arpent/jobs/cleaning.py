"""Jobs that clean free-text columns and estimate missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from arpent.functions import measures, text
from arpent.jobs.outputs import get_output_folder
from arpent.jobs.tables import read_layer, read_table
from arpent.operators import cleaning, estimation
from arpent.plans.stages import materialize
from arpent.sources.parquet import replace_table, write_table

# Maps each marker in a trench description to the start position of its duct count.
DUCT_MARKERS = {"Ø": 0, "Ciment:": 8, "PEHD:": 6}

MAX_HEIGHT = 300
# A heating power of this many kW or more is a placeholder for "unknown".
PLACEHOLDER_POWER = 1_000_000


def slugify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert street names to lower-case, accent-free URL slugs."""
    return cleaning.slugify_names(
        read_table(spark, data_dir, "addresses"), "st_address", "slug"
    ).select("gid", "slug")


SLUGIFY_NAMES_SQL = f"""
SELECT gid, if(words = [], '', array_to_string(words, '-')) AS slug
FROM (
    SELECT gid, translate(lower(replace(st_address, 'İ', 'i ')), '{text.ACCENTED}', '{text.UNACCENTED}') AS folded,
        regexp_extract_all(folded, '[a-z0-9-]+') AS words
    FROM addresses)
"""


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each building's free-text height as an integer and as a decimal, or null if it is not numeric."""
    return (
        read_table(spark, data_dir, "buildings")
        .transform(cleaning.clean_int_columns, {"hauteur": "as_int"})
        .transform(cleaning.clean_numeric_columns, {"hauteur": "as_decimal"})
        .select("gid", "as_int", "as_decimal")
    )


CLEAN_NUMBERS_SQL = r"""
WITH typed AS (SELECT gid, regexp_extract(hauteur, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS digits
    FROM buildings),
read AS (SELECT gid, try_cast(digits AS DOUBLE) AS raw,
    if(isfinite(raw) AND (raw <> 0 OR NOT regexp_matches(digits, '^[^eE]*[1-9]')), raw, NULL) AS number FROM typed)
SELECT gid, try_cast(round_even(number, 0) AS INT) AS as_int,
    try_cast(printf('%.15g', number) AS DECIMAL(38, 15)) AS as_decimal
FROM read
"""


def classify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the second character of each house number as digit, letter or other."""
    classified = cleaning.classify_codes(
        read_table(spark, data_dir, "addresses"), "st_num", position=2
    )
    return classified.select(
        "gid", col("character").alias("second_char"), col("kind").alias("carac")
    )


CLASSIFY_CODES_SQL = f"""
SELECT gid, st_num[2] AS second_char,
    if(second_char ~ '[0-9]', '{text.DIGIT}', if(second_char ~ '[A-Za-z]', '{text.LETTER}', '{text.OTHER}')) AS carac
FROM addresses
"""


def code_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two characters and the length of each cable code."""
    cables = read_layer(spark, data_dir, "network_lines", "cable")
    return cleaning.add_code_suffixes(cables, "code_cb").select(
        "gid", "code_cb", "suffix", "n_chars"
    )


CODE_SUFFIXES_SQL = """
SELECT gid, code_cb, code_cb[-2:] AS suffix, length(code_cb)::INT AS n_chars FROM network_lines WHERE layer = 'cable'
"""


def marker_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract duct counts from the distinct trench descriptions by marker position."""
    return cleaning.extract_by_markers(
        read_table(spark, data_dir, "network_lines"), "compositio", DUCT_MARKERS
    )


MARKER_EXTRACTS_SQL = """
SELECT marker, compositio,
    if(instr(compositio, marker) = 0, '', compositio[greatest(start, 1):start + instr(compositio, marker) - 1])
        AS extracted,
    row_number() OVER (PARTITION BY marker ORDER BY compositio NULLS LAST) AS sort_no
FROM (SELECT DISTINCT compositio FROM network_lines), (VALUES ('Ø', 0), ('Ciment:', 8), ('PEHD:', 6)) t(marker, start)
"""


def estimate_building_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's height from its use category, footprint area and heating power.

    A fifth of the valid heights is held out as a test set. The ``errors`` table reports the model's mean
    absolute error on that set, alongside that of a baseline predicting the median height per use category.
    """
    parsed_height = regexp_extract("hauteur", r"\A *(\d+(\.\d+)?) *\z", 1).try_cast(
        "double"
    )
    known_height = col("known_height")
    subset = col("subset")
    buildings = (
        read_table(spark, data_dir, "buildings")
        .withColumn(
            "known_height",
            when((parsed_height > 0) & (parsed_height <= MAX_HEIGHT), parsed_height),
        )
        .withColumn(
            "subset",
            when(known_height.isNull(), "unknown")
            .when(col("gid") % 5 == 0, "test")
            .otherwise("train"),
        )
    )
    power = when(col("puiss_tot") < PLACEHOLDER_POWER, col("puiss_tot")).alias("power")
    model_input = materialize(
        buildings.select(
            "gid",
            subset,
            known_height,
            "desti_dom",
            measures.area("geom").alias("area"),
            power,
        )
    )
    is_training = subset == "train"
    estimated = estimation.estimate_by_category(
        model_input, "known_height", is_training, "desti_dom", ("area", "power")
    )
    output_dir = get_output_folder(spark, "estimate_building_heights")
    heights = write_table(
        estimated.select("gid", subset, known_height, "estimate", "baseline"),
        f"{output_dir}/heights",
    )
    replace_table(
        estimation.compute_mean_absolute_errors(
            heights.where(subset == "test"), "known_height"
        ),
        f"{output_dir}/errors",
    )
    return heights.drop("baseline")
