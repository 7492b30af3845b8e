import pytest

from farelake.operators import differences
from farelake.operators.cleaning import filter_valid_rows
from tests.comparison import assert_same_rows
from tests.rows import generate_edge_case_rows, make_bronze_df


@pytest.mark.parametrize("broadcast_hashes", [0, 40, 1000])
def test_finds_new_trips_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(differences, "MAX_BROADCAST_HASHES", broadcast_hashes)
    records = generate_edge_case_rows(600, seed=5, files=["a"], loads=["06-01"])
    existing_df = filter_valid_rows(make_bronze_df(spark, *records[:350])).distinct()
    incoming_df = filter_valid_rows(make_bronze_df(spark, *records[250:]))
    new_trips_df = differences.find_new_trips(
        incoming_df, existing_df, differences.count_rows_per_day(incoming_df)
    )
    assert_same_rows(
        new_trips_df.collect(), set(incoming_df.collect()) - set(existing_df.collect())
    )
