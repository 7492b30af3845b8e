import math

import pytest

from farelake.operators.conform import conform, require_columns
from farelake.operators.drift import cast_failures, required_column_report, schema_drift
from tests.comparison import assert_same_rows
from tests.rows import at, make_df_from_tuples

# Synthetic examples of the dirty values commonly found in numeric columns.
VALID_NUMERIC_STRINGS = {" 2.0 ": 2.0, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0}
VALID_NUMERIC_STRINGS |= {"1.5E+002": 150.0, "1e100": 1e100, "1e-999999999999": 0.0}
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "N/A",
    "$9.50",
    "9,50",
    "1 2",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1\n",
    "٣",
]


def test_conform_ignores_case_adds_missing_and_drops_extra_columns(spark):
    source_df = make_df_from_tuples(
        spark, "FEE double, note.text string, Id bigint", (1.5, "x", 7)
    )
    result_df = conform(source_df, {"id": "int", "fee": "double", "flag": "string"})
    assert result_df.dtypes == [("id", "int"), ("fee", "double"), ("flag", "string")]
    assert result_df.collect() == [(7, 1.5, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_casts_return_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})

    def cast_values(source_type: str, target_type: str, values: list) -> list:
        source_df = make_df_from_tuples(
            spark, f"x {source_type}", *[(value,) for value in values]
        )
        return [value for (value,) in conform(source_df, {"x": target_type}).collect()]

    assert cast_values("string", "double", list(VALID_NUMERIC_STRINGS)) == list(
        VALID_NUMERIC_STRINGS.values()
    )
    assert set(cast_values("string", "double", INVALID_NUMERIC_STRINGS)) == {None}
    assert cast_values("string", "double", ["1e309", "-1e999999999999"]) == [None, None]
    bigint_inputs = ["1.5E+002", "1e-999999999", "1e999999999", "9007199254740993"]
    assert cast_values("string", "bigint", bigint_inputs) == [150, 0, None, 2**53 + 1]
    assert cast_values("string", "int", [" 2.9", "-1.9", "3000000000"]) == [2, -1, None]
    assert cast_values("double", "int", [1.9, -1.9, 3e10, math.nan]) == [
        1,
        -1,
        None,
        None,
    ]
    assert cast_values("bigint", "int", [2**31 - 1, 2**31]) == [2**31 - 1, None]
    assert cast_values("bigint", "timestamp_ntz", [1]) == [None]
    times = cast_values("string", "timestamp_ntz", ["2023-03-12 02:30:00", "soon"])
    assert times == [at("03-12 02:30"), None]


def test_rejects_columns_differing_only_by_case(spark):
    with pytest.raises(ValueError, match="fee and Fee"):
        conform(spark.range(1).selectExpr("1 AS fee", "2 AS Fee"), {"fee": "int"})


def test_error_lists_all_missing_required_columns(spark):
    source_df = make_df_from_tuples(
        spark, "VENDORID int, total_amount double, tpep_pickup_datetime string"
    )
    with pytest.raises(ValueError, match="passenger_count, tpep_dropoff_datetime$"):
        require_columns(source_df)


def test_reports_schema_drift_per_column(spark):
    rows = [(1, None, ""), (2, 1.0, None)]
    source_df = make_df_from_tuples(
        spark, "ID bigint, fee double, it's new string", *rows
    )
    report_df = schema_drift(
        {"may": source_df}, {"id": "int", "fee": "double", "flag": "string"}
    )
    assert_same_rows(
        report_df.drop("source").collect(),
        [
            ("id", "ID", "bigint", "int", "retyped", 2),
            ("fee", "fee", "double", "double", "same_type", 1),
            ("flag", None, None, "string", "missing", 0),
            ("it's new", "it's new", "string", None, "unknown", 1),
        ],
    )


def test_cast_failures_reports_values_nulled_by_conform(spark):
    rows = [(2**31, " 2.0 "), (10**10, "N/A"), (1, "$9"), (None, None)]
    may_df = make_df_from_tuples(spark, "Id bigint, fee string", *rows)
    sources = {"may": may_df, "odd": spark.range(1).toDF("x")}
    assert_same_rows(
        cast_failures(
            sources, {"id": "int", "fee": "double", "flag": "string"}
        ).collect(),
        [("may", "id", 3, 2, "10000000000"), ("may", "fee", 3, 2, "$9")],
    )


def test_required_column_report_continues_after_rejected_source(spark):
    sources = {
        "unrelated": make_df_from_tuples(spark, "x int", (1,), (2,)),
        "complete": make_df_from_tuples(
            spark, "A string, b int", ("", None), (None, None)
        ),
    }
    assert_same_rows(
        required_column_report(sources, ["a", "b"]).collect(),
        [
            ("unrelated", "a", False, None, False),
            ("unrelated", "b", False, None, False),
            ("complete", "a", True, 1, True),
            ("complete", "b", True, 2, True),
        ],
    )
