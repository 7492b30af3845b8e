"""Test helpers for lake setup, inspection and fault injection."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from farelake import Lake, clean_trips
from farelake.plans.silver import build_silver
from farelake.sources.table import Partition, Table
from tests.comparison import assert_same_rows
from tests.rows import make_bronze_df


class Stopped(Exception):
    """Raised to simulate an application crash."""


def populate_lake(lake: Lake, *rows: Mapping) -> None:
    """Write the rows to bronze and build the silver table from them."""
    lake.bronze.overwrite(make_bronze_df(lake.spark, *rows))
    build_silver(lake)


def sorted_column_values(df: DataFrame, name: str = "total_amount") -> list:
    """Return a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]


def get_table_path(table: Table) -> Path:
    return Path(table.location().path.removeprefix("file:"))


def get_file_mtimes(table: Table, *partitions: Partition) -> dict[Path, int]:
    """Return the modification time of each data file in a table, or in the given partitions."""
    folders = [
        "/".join(
            f"{name}={value}" for name, value in zip(table.partition_by, partition)
        )
        for partition in partitions
    ]
    paths = [
        path
        for folder in folders or [""]
        for path in (get_table_path(table) / folder).rglob("part-*")
    ]
    return {path: path.stat().st_mtime_ns for path in paths}


def assert_silver_matches_bronze(lake: Lake) -> None:
    assert_same_rows(
        lake.trips().collect(), clean_trips(lake.bronze.read(), lake.rules).collect()
    )


@contextmanager
def stop_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before or after the nth call to a function; expect the block to fail."""
    original, calls = getattr(owner, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, failing_wrapper)
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped on purpose"
        ):
            yield


@contextmanager
def stop_mid_swap(table: Table) -> Iterator[None]:
    """Inject a crash between dropping old and adding new partitions; expect the block to fail."""
    original_swap = Table._swap
    original_move_in = Table._move_in

    def failing_swap(self: Table, df: DataFrame, partitions: list[Partition]) -> None:
        if self.name != table.name:
            return original_swap(self, df, partitions)
        self.drop_partitions(partitions)
        raise Stopped("Stopped on purpose")

    def failing_move_in(self: Table, *args: object) -> None:
        if self.name != table.name:
            return original_move_in(self, *args)
        raise Stopped("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_swap", failing_swap)
        patch.setattr(Table, "_move_in", failing_move_in)
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped on purpose"
        ):
            yield
