import pytest

from farelake.operators import joins
from farelake.queries import audits, lineage, restating
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import physical_plan
from tests.rows import make_df_from_tuples

SKEWED_JOIN_KEYS = (
    ["hot"] * 30 + [None] * 20 + ["hot, but unknown"] * 10 + ["rare", "rare", "unknown"]
)
LOOKUP_ENTRIES = {"hot": 1, None: 2, "rare": 3, "unused": 4}


@pytest.fixture
def nothing_fits(monkeypatch, settings):
    """Treat every table as too large to broadcast and limit hot keys to three."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "inner",
            [
                (key, LOOKUP_ENTRIES[key])
                for key in SKEWED_JOIN_KEYS
                if key in LOOKUP_ENTRIES
            ],
        ),
        ("left", [(key, LOOKUP_ENTRIES.get(key)) for key in SKEWED_JOIN_KEYS]),
        ("semi", [(key,) for key in SKEWED_JOIN_KEYS if key in LOOKUP_ENTRIES]),
        ("anti", [(key,) for key in SKEWED_JOIN_KEYS if key not in LOOKUP_ENTRIES]),
    ],
)
def test_lookup_join_result_is_independent_of_table_size(
    request, spark, is_large, how, expected
):
    if is_large:
        request.getfixturevalue("nothing_fits")
    skewed_df = make_df_from_tuples(
        spark, "key string", *[(key,) for key in SKEWED_JOIN_KEYS]
    )
    lookup_df = make_df_from_tuples(
        spark, "key string, value int", *LOOKUP_ENTRIES.items()
    )
    joined_df = joins.LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    assert ("SortMergeJoin" in physical_plan(joined_df)) == is_large
    assert_same_rows(joined_df.collect(), expected)


def test_fits_broadcast_accounts_for_string_byte_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(
        make_df_from_tuples(spark, "path string", ("x" * 900,), (None,))
    )
    assert not joins.fits_broadcast(
        make_df_from_tuples(spark, "path string", ("é" * 900,))
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (audits.route_amount_outliers, audits.ROUTE_AMOUNT_OUTLIERS_SQL),
        (lineage.duplicate_trip_audit, lineage.DUPLICATE_TRIP_AUDIT_SQL),
        (restating.monthly_report_as_of, restating.MONTHLY_REPORT_AS_OF_SQL),
        (
            restating.silver_replace_reissued_files,
            restating.SILVER_REPLACE_REISSUED_FILES_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_when_tables_exceed_broadcast_limit(
    spark, awkward_folder, query, sql
):
    assert_matches_sql(query(spark, awkward_folder), awkward_folder, sql)
