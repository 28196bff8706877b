"""Tests for text and numeric column cleaning."""

from decimal import Decimal

from pyspark.sql.functions import col

from arpent.functions import text
from arpent.operators import cleaning
from tests.helpers import assert_same_rows, table


def run_operator(spark, operator, cases, *columns):
    rows = (
        operator(table(spark, "value string", *cases))
        .select("value", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_slugify_names(spark):
    cases = {
        "Été à Nîmes!": "ete-a-nimes",
        "a - b": "a---b",
        "Cœur": "c-ur",
        "Straße": "strase",
        "Lætitia": "letitia",
        "été": "e-te",
        " ?\t": "",
        "x" * 5000 + " Ý": "x" * 5000 + "-y",
        None: None,
    }
    assert (
        run_operator(
            spark, lambda df: cleaning.slugify_names(df, "value", "slug"), cases, "slug"
        )
        == cases
    )


def test_clean_int_columns(spark):
    cases = {
        "2.5": 2,
        "3.5": 4,
        "2.7": 3,
        "1e3": 1000,
        " \t7.\n": 7,
        "-.5": 0,
        "-2147483648.5": -(2**31),
        "0e-999": 0,
    }
    cases |= dict.fromkeys(
        ["1,5", "1d", "2147483647.5", "NaN", "Infinity", "1e400", "1e-400"]
    )
    cases |= dict.fromkeys([".", "", "٣", "0x1", None])
    assert (
        run_operator(
            spark, lambda df: cleaning.clean_int_columns(df, {"value": "n"}), cases, "n"
        )
        == cases
    )


def test_decimals_keep_15_significant_digits_of_nearest_double(spark):
    raw_values = [
        "0.1234567890123456789",
        "2.675",
        "6192453196166245",
        "0.1234567890123455",
        "1.000000000000005",
        "9e22",
    ]
    cases = {value: Decimal(f"{float(value):.15g}") for value in raw_values}
    cases |= {
        "5e-16": Decimal("1e-15"),
        "1e-300": Decimal(0),
        "1e23": None,
        "1e300": None,
        "12 m": None,
    }
    assert (
        run_operator(
            spark,
            lambda df: cleaning.clean_numeric_columns(df, {"value": "n"}),
            cases,
            "n",
        )
        == cases
    )


def test_classifies_codes_by_second_character(spark):
    cases = {"12": text.DIGIT, "1b": text.LETTER, "😀Z": text.LETTER}
    cases |= dict.fromkeys(["1é", "1 b", "1٣", "1_", "1", "", None], text.OTHER)
    assert (
        run_operator(
            spark, lambda df: cleaning.classify_codes(df, "value"), cases, "kind"
        )
        == cases
    )


def test_suffixes_count_code_points(spark):
    cases = {"CB-😀é": ("😀é", 5), "a": ("a", 1), "": ("", 0), None: (None, None)}
    assert (
        run_operator(
            spark,
            lambda df: cleaning.add_code_suffixes(df, "value"),
            cases,
            "suffix",
            "n_chars",
        )
        == cases
    )


def test_extract_by_markers(spark):
    df = table(spark, "value string", "12Ø45", "12Ø45", "12ø45", None, "x PE:345678")
    actual = cleaning.extract_by_markers(df, "value", {"Ø": 0, "PE:": 6}).where(
        ~col("extracted").eqNullSafe("")
    )
    expected = [
        ("Ø", "12Ø45", "12", 1),
        ("PE:", "x PE:345678", "345", 3),
        ("Ø", None, None, 4),
        ("PE:", None, None, 4),
    ]
    assert_same_rows(actual.collect(), expected)
