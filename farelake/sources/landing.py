"""The landing zone: unmodified source parquet files in year=YYYY/month=MM folders."""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    sha2,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from farelake.periods import Period
from farelake.schema import FILE_PERIOD, LINEAGE_COLUMNS, SOURCE_FILE
from farelake.sources import file_tasks
from farelake.sources.parallel import run_concurrently
from farelake.sources.storage import Location, escape_glob

log = logging.getLogger(__name__)

# A schema, and the paths that can be read with it.
SchemaGroup = tuple[StructType, list[str]]

PERIOD_FOLDER_PATTERN = "year=([0-9]{4})/month=(0?[1-9]|1[0-2])"
_DATA_FILE_GLOB = "[^._]*.parquet"
_STAGED_FILE_GLOB = f"_arriving-*/files/{_DATA_FILE_GLOB}"


@dataclass(frozen=True)
class LandingZone:
    """The landing folders of one dataset."""

    spark: SparkSession
    path: str

    @property
    def root(self) -> Location:
        return Location(self.spark, self.path)

    def periods(self) -> list[Period]:
        """Return the periods that have at least one data file, oldest first."""
        return sorted({period for period, _ in self._folders()})

    def land(self, source_pattern: str, periods: Sequence[Period]) -> list[Period]:
        """Copy the source files of any periods that have not landed yet, and return those periods.

        `source_pattern` is the path template of a month's file or folder, for example
        ``/published/trips_{year}-{month:02d}.parquet``. Executors copy into a hidden staging folder
        and a month is committed only once complete, so a failed run never exposes a partial month.

        Files are copied byte for byte; those in subfolders are prefixed to avoid name collisions.
        If only Spark can access the storage, or the source has partition folders such as
        ``vendor=1``, they are rewritten instead, with the same rows, column names and types.
        """
        for period in periods:
            _commit_staged_files(self.root / period.folder)
        missing = sorted(
            set(periods) - {period for period, _ in self._folders(periods)}
        )
        if not missing:
            return []
        sources = {
            period: self._source_of(source_pattern, period) for period in missing
        }
        staging = self.root.new_folder("_incoming")
        try:
            locations = [staging, *sources.values()]
            accessible = all(
                file_tasks.is_accessible(loc.qualified()) for loc in locations
            )
            copies = [
                (source, staging / period.folder) for period, source in sources.items()
            ]
            rewrites = [
                copy for copy in copies if not accessible or copy[0].holds("*=*/*")
            ]
            self._copy_bytes([copy for copy in copies if copy not in rewrites])
            run_concurrently(self.spark, lambda copy: self._copy_rows(*copy), rewrites)
            for period in missing:
                _move_folder(staging / period.folder, self.root / period.folder)
        finally:
            staging.remove()
        log.info("Landed %s in %s", ", ".join(map(str, missing)), self.path)
        return missing

    def scan(self, periods: Collection[Period] | None = None) -> list[DataFrame]:
        """Read landed rows with period and source file columns, one DataFrame per schema."""
        folders = self._folders(periods)
        missing = sorted(set(periods or ()) - {period for period, _ in folders})
        if missing or not folders:
            period_names = ", ".join(map(str, missing)) or "any period"
            raise FileNotFoundError(
                f"No parquet file has landed in {self.path} for {period_names}"
            )
        return self._scan_groups([_build_data_glob(folder)] for _, folder in folders)

    def scan_files(self, paths: Iterable[str]) -> list[DataFrame]:
        """Like `scan`, but read individual files in this landing zone."""
        paths_by_folder = defaultdict(list)
        for path in paths:
            paths_by_folder[path.rpartition("/")[0]].append(escape_glob(path))
        return self._scan_groups(paths_by_folder.values())

    def sources(self) -> dict[str, DataFrame]:
        """Return raw DataFrames by period, with a numbered key for each additional schema."""
        periods = self.periods()
        if not periods:
            raise FileNotFoundError(f"No parquet file has landed in {self.path}")
        return {
            f"{period} ({index})" if index > 1 else str(period): df.drop(
                *LINEAGE_COLUMNS
            )
            for period in periods
            for index, df in enumerate(self.scan([period]), start=1)
        }

    def contents(self, periods: Iterable[Period]) -> DataFrame:
        """Return one row per period, with its folder, row count and column count."""
        summaries = []
        for period in periods:
            dfs = self.scan([period])
            columns = {name.lower() for df in dfs for name in df.columns} - {
                *LINEAGE_COLUMNS
            }
            summaries.append(
                reduce(
                    DataFrame.union, [df.select(*FILE_PERIOD) for df in dfs]
                ).selectExpr(
                    f"{period.year} AS year",
                    f"{period.month} AS month",
                    f"'{period.folder}' AS folder",
                    "count(*) AS row_count",
                    f"{len(columns)} AS column_count",
                )
            )
        return reduce(DataFrame.union, summaries)

    def _folders(
        self, periods: Collection[Period] | None = None
    ) -> list[tuple[Period, Location]]:
        folders = [
            (period_of(folder.path), folder)
            for folder in self.root.glob("year=*/month=*")
        ]
        return [
            (period, folder)
            for period, folder in folders
            if period and (periods is None or period in periods)
            if folder.holds(_DATA_FILE_GLOB) and not folder.holds(_STAGED_FILE_GLOB)
        ]

    def _source_of(self, source_pattern: str, period: Period) -> Location:
        source = Location(self.spark, source_pattern.format(**period._asdict()))
        if not (source.exists() and self._list_files([source.pattern]).inputFiles()):
            raise FileNotFoundError(
                f"Nothing is published for {period} at {source.path}"
            )
        return source

    def _copy_bytes(self, copies: Sequence[tuple[Location, Location]]) -> None:
        """Copy each source's files to its target folder, and verify file count and total size."""
        if not copies:
            return
        listings = [
            self._list_files([source.pattern]).withColumn(
                "target", _target(source, folder)
            )
            for source, folder in copies
        ]
        src_df = reduce(DataFrame.union, listings)
        src_df.foreachPartition(file_tasks.copy_files)
        dst_df = self._list_files([folder.pattern for _, folder in copies])
        diff_df = src_df.selectExpr("1 files", "length").union(
            dst_df.selectExpr("-1", "-length")
        )
        if any(diff_df.groupBy().sum().first()):
            raise OSError(
                f"The files copied to {self.path} differ from those published"
            )

    def _copy_rows(self, source: Location, folder: Location) -> None:
        log.warning(
            "%s cannot be copied byte for byte; its rows are written anew", source.path
        )
        is_partitioned = source.holds("*=*/*")
        options = (
            {"basePath": source.path}
            if is_partitioned
            else {"recursiveFileLookup": True}
        )
        for schema, paths in self._layouts([source.pattern]):
            reader = self.spark.read.schema(schema).options(**options)
            reader.parquet(*paths, pathGlobFilter="*.parquet").write.parquet(
                folder.path, "append"
            )
        if self._count_rows(source) != self._count_rows(folder):
            raise OSError(
                f"The rows copied from {source.path} differ from those published"
            )

    def _count_rows(self, location: Location) -> int:
        return (
            self._files_reader().schema(StructType()).parquet(location.pattern).count()
        )

    def _list_files(self, paths: Sequence[str]) -> DataFrame:
        return (
            self._files_reader()
            .load(list(paths), "binaryFile")
            .select("path", "length")
        )

    def _files_reader(self) -> DataFrameReader:
        return self.spark.read.options(
            pathGlobFilter="*.parquet", recursiveFileLookup=True
        )

    def _scan_groups(self, path_groups: Iterable[list[str]]) -> list[DataFrame]:
        """Build one scan per distinct schema, so the plan does not grow with the file count."""
        groups = chain.from_iterable(
            run_concurrently(self.spark, self._layouts, path_groups)
        )
        return [
            self._scan(schema, paths)
            for schema, paths in _merge_groups_by_schema(groups)
        ]

    def _layouts(self, paths: list[str]) -> list[SchemaGroup]:
        """Split the files of one folder into groups that can each be read with one schema.

        Parquet footers are read on the executors. Spark can usually merge the schemas of a month's
        files; they are inspected individually only when their column types conflict.
        """
        try:
            return [(self._schema_of(*paths), paths)]
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        groups = _group_files_by_footer(self._list_files(paths).select("path"))
        schemas = run_concurrently(
            self.spark, lambda files: self._schema_of(files[0]), groups
        )
        return _merge_groups_by_schema(zip(schemas, groups))

    def _schema_of(self, *paths: str) -> StructType:
        return self._files_reader().parquet(*paths, mergeSchema=True).schema

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        read_schema = StructType(
            [f for f in schema if f.name.lower() not in LINEAGE_COLUMNS]
        )
        for name in FILE_PERIOD:
            read_schema.add(name, "integer")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        df = reader.parquet(*paths, pathGlobFilter="*.parquet")
        return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def period_of(path: str) -> Period | None:
    """Parse the period from the path of a landing folder, a data file or one of its part files."""
    match = re.search(rf"/{PERIOD_FOLDER_PATTERN}(/[^/]+\.parquet){{0,2}}\Z", path)
    return Period(int(match[1]), int(match[2])) if match else None


def _build_data_glob(folder: Location) -> str:
    """Match the whole folder, which Spark lists fastest, unless it has subfolders to exclude."""
    return (
        f"{folder.pattern}/{_DATA_FILE_GLOB}" if folder.holds("*/*") else folder.pattern
    )


def _group_files_by_footer(files: DataFrame) -> list[list[str]]:
    """Group files by footer schema, or return one group per file if PyArrow cannot access them."""
    if not file_tasks.is_accessible(files.first().path):
        return [[escape_glob(path)] for (path,) in files.collect()]
    footers_df = files.mapInArrow(file_tasks.read_layouts, "path string, layout string")
    paths_by_digest = defaultdict(list)
    for path, digest in footers_df.select("path", sha2("layout", 256)).collect():
        paths_by_digest[digest].append(escape_glob(path))
    return list(paths_by_digest.values())


def _merge_groups_by_schema(groups: Iterable[SchemaGroup]) -> list[SchemaGroup]:
    paths_by_schema = defaultdict(list)
    for schema, paths in groups:
        paths_by_schema[schema].extend(paths)
    return list(paths_by_schema.items())


def _target(source: Location, folder: Location) -> Column:
    """Build the target for each source `path`, prefixing nested files to avoid name collisions."""
    is_nested = size(split("path", "/+")) > len(re.split("/+", source.qualified())) + 1
    name = substring_index("path", "/", -1)
    unique_name = when(is_nested, concat_ws("-", md5("path"), name)).otherwise(name)
    return concat_ws("/", lit(folder.qualified()), unique_name)


def _move_folder(source: Location, target: Location) -> None:
    """Move all files so they become visible together, even if the target folder already exists."""
    if not target.exists():
        source.move_to(target)
        return
    staging = target.new_folder("_arriving")
    source.move_to(staging / "files")
    _commit_staged_files(target)
    staging.remove()


def _commit_staged_files(folder: Location) -> None:
    """Move staged files into the month's folder. It counts as landed once all have been moved."""
    for file in folder.glob(_STAGED_FILE_GLOB):
        file.move_to(folder / file.name)
