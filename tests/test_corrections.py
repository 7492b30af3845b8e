import pytest

from farelake import clean_trips
from farelake.operators import joins
from farelake.operators.corrections import find_changed_trips, upsert_trips
from farelake.schema import TRIP_KEY
from tests.comparison import assert_same_rows
from tests.rows import make_bronze_df, row


@pytest.mark.parametrize("filter_words", [1, 4, 1 << 20])
def test_corrections_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    keys = [
        {"vendorid": v, "pulocationid": zone} for zone in range(80) for v in (None, 1)
    ]
    trips_df = clean_trips(make_bronze_df(spark, *[row(**key) for key in keys[:120]]))
    updates = [row(total_amount=10.0 + i % 3, **key) for i, key in enumerate(keys[80:])]
    updates_df = clean_trips(make_bronze_df(spark, *updates))
    before = set(trips_df.collect())
    updated_keys = set(updates_df.select(*TRIP_KEY).collect())
    unmatched = {
        trip
        for trip in before
        if tuple(trip[name] for name in TRIP_KEY) not in updated_keys
    }
    after = unmatched | set(updates_df.collect())
    assert_same_rows(upsert_trips(trips_df, updates_df).collect(), after)
    assert_same_rows(find_changed_trips(trips_df, updates_df).collect(), before ^ after)
