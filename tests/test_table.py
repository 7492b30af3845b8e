import shutil
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from farelake.sources.table import RewritePendingError, Table
from tests.comparison import assert_same_rows
from tests.lakes import (
    sorted_column_values,
    get_file_mtimes,
    get_table_path,
    stop_mid_swap,
)
from tests.rows import at, make_df_from_tuples

SCHEMA = "value int, part int"


@pytest.fixture(params=["managed", "reattached"])
def table(request, spark, tmp_path) -> Table:
    """Return a table with values 10, 20 and 30 in three partitions.

    The table is either managed or reattached from existing files, as after an application restart.
    """
    namespace = f"space_{uuid4().hex}"
    table = Table(spark, f"{namespace}.numbers", ("part",))
    df = make_df_from_tuples(spark, SCHEMA, (10, 1), (20, 2), (30, 3))
    if request.param == "managed":
        table.overwrite(df)
    else:
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{tmp_path}/with space'")
        df.write.partitionBy("part").parquet(f"{tmp_path}/with space/numbers")
    assert table.partitions() == [(1,), (2,), (3,)]
    return table


def warehouse_folder(table: Table) -> Path:
    warehouse_dir = table.spark.conf.get("spark.sql.warehouse.dir").removeprefix(
        "file:"
    )
    return Path(warehouse_dir, table.name.replace(".", ".db/"))


def failing(rows):
    return rows.withColumn("value", expr("IF(value > 0, raise_error('lost'), value)"))


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_partitions_preserves_other_partitions(
    spark, settings, table, session_mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": session_mode})
    unaffected_mtimes = get_file_mtimes(table, (3,))
    table.replace_partitions(
        make_df_from_tuples(spark, "part int, value int", (1, 11)), [(1,), (2,)]
    )
    assert_same_rows(table.read().collect(), [(11, 1), (30, 3)])
    assert table.partitions() == [(1,), (3,)]
    assert get_file_mtimes(table, (2,), (3,)) == unaffected_mtimes


def test_overwrite_replaces_all_rows_and_schema(spark, table):
    table.overwrite(make_df_from_tuples(spark, SCHEMA, (40, 4)))
    assert table.read().collect() == [(40, 4)]
    table.overwrite(make_df_from_tuples(spark, "word string, part int", ("five", 5)))
    assert table.read().collect() == [("five", 5)]
    assert len(get_file_mtimes(table)) == 1


def test_failed_write_preserves_existing_rows(spark, table):
    mtimes_before = get_file_mtimes(table)
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(
            failing(spark.range(1, 3).selectExpr("INT(id) value", "INT(id) part"))
        )
    with pytest.raises(PySparkException, match="lost"):
        table.rewrite_partitions([(1,)], failing)
    with pytest.raises(ValueError, match="displace other partitions"):
        table.rewrite_partitions([(1,)], lambda rows: rows.replace(1, 2))
    assert sorted_column_values(table.read(), "value") == [10, 20, 30]
    assert get_file_mtimes(table) == mtimes_before


def test_rewrite_can_read_the_partitions_it_replaces(table):
    table.rewrite_partitions(
        [(1,), (2,)], lambda rows: rows.filter("value = 10").replace(10, 11)
    )
    assert sorted_column_values(table.read(), "value") == [11, 30]
    assert list((get_table_path(table) / "_staging").iterdir()) == []


def test_next_write_recovers_interrupted_rewrite_exactly_once(spark, table):
    with stop_mid_swap(table):
        table.rewrite_partitions([(1,), (2,)], lambda rows: rows.replace(10, 11))
    with pytest.raises(RewritePendingError):
        table.read()
    table.append(make_df_from_tuples(spark, SCHEMA, (12, 1)))
    table.recover()
    assert sorted_column_values(table.read(), "value") == [11, 12, 20, 30]
    assert list((get_table_path(table) / "_staging").rglob("part-*")) == []


def test_overwrite_discards_rows_from_interrupted_rewrite(spark, table):
    with stop_mid_swap(table):
        table.rewrite_partitions([(1,)])
    table.overwrite(make_df_from_tuples(spark, SCHEMA, (40, 4)))
    assert table.read().collect() == [(40, 4)]


def test_recover_completes_rewrite_after_partial_file_move(table):
    with stop_mid_swap(table):
        table.rewrite_partitions(
            [(1,), (2,)], lambda rows: rows.union(rows.replace(10, 11))
        )
    first_file, *remaining_files = get_table_path(table).glob(
        "_staging/*/rows/part=1/part-*"
    )
    assert remaining_files
    (get_table_path(table) / "part=1").mkdir(exist_ok=True)
    first_file.rename(get_table_path(table) / "part=1" / first_file.name)
    table.recover()
    assert sorted_column_values(table.read(), "value") == [10, 11, 20, 20, 30]


@pytest.mark.parametrize("table", ["reattached"], indirect=True)
def test_reattached_table_recovers_rewrite_that_dropped_all_partitions(spark, table):
    with stop_mid_swap(table):
        table.rewrite_partitions(table.partitions())
    spark.sql(f"DROP TABLE {table.name}")
    table.append(make_df_from_tuples(spark, SCHEMA, (12, 1)))
    assert sorted_column_values(table.read(), "value") == [10, 12, 20, 30]


def test_table_is_reattached_from_warehouse_even_when_empty(spark):
    table = Table(spark, f"space_{uuid4().hex}.marks", ("year", "month"))
    table_path = warehouse_folder(table)
    df = make_df_from_tuples(spark, "value int, year int, month int", (1, 2023, 1))
    df.write.partitionBy("year", "month").parquet(str(table_path))
    table.drop_partitions([(2023, 1)])
    assert [path.name for path in table_path.rglob("[!._]*")] == ["year=2023"]
    spark.sql(f"DROP TABLE {table.name}")
    table.append(df.replace(1, 2))
    assert table.read().collect() == [(2, 2023, 2)]


@pytest.mark.parametrize("storage_format", ["parquet", "orc", "json", "csv"])
def test_storage_formats_round_trip_timestamps_numbers_and_strings(
    spark, lake, storage_format
):
    schema = "moment timestamp_ntz, amount double, note string, part int"
    rows = [
        (at("03-12 02:30:00.000001"), 0.1 + 0.2, ' "é",\nback\\slash ', 1),
        (at("2031-11-02 01:30"), -1e-300, "", 1),
        (None, None, None, 2),
    ]
    table = replace(lake.bronze, partition_by=("part",), storage_format=storage_format)
    table.overwrite(make_df_from_tuples(spark, schema, *rows[:1]))
    table.append(make_df_from_tuples(spark, schema, *rows[1:]))
    table.rewrite_partitions([(1,), (2,)])
    assert set(table.read().collect()) == set(rows)
    assert all(f".{storage_format}" in path.name for path in get_file_mtimes(table))

    # Simulate an application restart: the copied table directory is not registered in the catalog.
    reattached_table = replace(table, name=f"{table.name}_later")
    shutil.copytree(get_table_path(table), warehouse_folder(reattached_table))
    reattached_table.append(make_df_from_tuples(spark, schema, *rows))
    assert_same_rows(reattached_table.read().collect(), rows * 2)


def test_table_name_can_have_one_two_or_three_parts(spark):
    for name_template in ("t{}", "n{0}.t", "spark_catalog.n{0}.t"):
        table = Table(spark, name_template.format(uuid4().hex))
        table.overwrite(spark.range(2))
        assert table.read().count() == 2


def test_invalid_names_and_missing_tables_raise_errors(spark, lake):
    with pytest.raises(ValueError, match="table name"):
        Table(spark, "trips; DROP TABLE other")
    with pytest.raises(LookupError, match="not been built"):
        lake.silver.read()
    assert not warehouse_folder(lake.silver).parent.exists()
