"""Read, write and partition management operations for catalog tables.

Data files are only ever deleted by Spark's own table statements. A table has one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, struct
from pyspark.sql.types import StringType, StructField, StructType

from farelake.functions.quoting import quoted, string_literal_sql
from farelake.session import writing_as_rows_arrive
from farelake.sources import catalog
from farelake.sources.storage import Location

log = logging.getLogger(__name__)

Partition = tuple[int | str, ...]
Transform = Callable[[DataFrame], DataFrame]

# A staged rewrite's marker file is renamed to track its state: pending, then cleared, then applied.
_REWRITE_MARKER_GLOB = "_staging/*/{pending,cleared}.json"

# The formats whose tables are plain folders of files.
FILE_FORMATS = ("parquet", "orc", "json", "csv")

# By default, text formats truncate timestamps to milliseconds; CSV alters padded or empty strings.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Uncompressed text is up to 15 times the size of parquet. Gzip files are not splittable,
# but each contains no more than a single task wrote.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_FORMAT_OPTIONS = {
    # Predicate pushdown skips whole pages, so small pages limit the rows read from adjacent days.
    "parquet": {"parquet.page.row.count.limit": "2000"},
    "json": {**_TIMESTAMP_OPTIONS, **_COMPRESSION_OPTIONS},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        **_COMPRESSION_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": r"\N",
    },
    "delta": {"overwriteSchema": "true"},
}


class TableNotBuiltError(LookupError):
    """Raised when a required table has not been created yet."""


class RewritePendingError(RuntimeError):
    """Raised when a table may be missing rows because a rewrite is running or was interrupted."""


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate on the partition columns that Spark can use for partition pruning."""
    predicates = [
        f"({' AND '.join(_format_partition_spec(columns, p))})" for p in partitions
    ]
    return expr(" OR ".join(predicates) or "FALSE")


def _format_partition_spec(columns: Sequence[str], values: Partition) -> list[str]:
    return [
        f"{column} = {value!r}" for column, value in zip(columns, values, strict=True)
    ]


@dataclass(frozen=True)
class Table:
    """A named catalog table. Its partition values are integers or simple strings, never null.

    Every write adds the `generated` columns, given as {name: SQL expression}. If `root` is set, a
    new table is external, stored under `root` in a folder named after it that survives a drop.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    storage_format: str = "parquet"
    generated: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None

    def __post_init__(self) -> None:
        catalog.validate_table_name(self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) or self._reattach()

    def require(self) -> None:
        """Raise if the table does not exist or has a pending rewrite."""
        if not self.exists():
            raise TableNotBuiltError(f"The table {self.name} has not been built yet")
        if self._pending_rewrites():
            raise RewritePendingError(
                f"A rewrite of {self.name} is under way or was stopped; its next job finishes it"
            )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.require()
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.filter(build_partition_filter(self.partition_by, partitions))

    def partitions(self) -> list[Partition]:
        """List the table's partitions using only catalog metadata."""
        if not self.exists():
            return []
        folders = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(_parse_partition_values(folder) for (folder,) in folders)

    def location(self) -> Location:
        return Location(
            self.spark, catalog.describe_table(self.spark, self.name)["Location"]
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table and its schema, creating the table and namespace if needed.

        If the table is registered with the same partitioning and columns, the old rows remain
        readable until the new ones are written, and are preserved if the write fails.
        """
        df = self._completed(df)
        if self.partition_by and self._has_layout_of(df):
            self.recover()
            self._swap(df, self.partitions())
            return
        catalog.create_namespace(self.spark, self.name)
        writer = self._writer(df)
        if folder := self._unmanaged_folder():
            writer = writer.options(path=folder.path, partitionOverwriteMode="static")
        with writing_as_rows_arrive(df.sparkSession):
            writer.saveAsTable(self.name, mode="overwrite")
        self.spark.catalog.refreshTable(self.name)
        self._note_schema()

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self.overwrite(df)
            return
        self.recover()
        self._insert(f"INTO {self.name}", self._completed(df))

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the partitions present in `df`; drop any of `partitions` that receive no rows.

        `df` must not read from this table, so that a rerun can recompute it. To derive the new rows
        from the table itself, use `rewrite_partitions`.
        """
        if not self.exists():
            self.overwrite(df)
            return
        self.recover()
        self._swap(df, partitions)

    def rewrite_partitions(
        self,
        partitions: Collection[Partition],
        transform: Transform = lambda df: df,
        layout: Transform = lambda df: df,
    ) -> None:
        """Rewrite partitions in place with `transform`; `layout` distributes the rows across files.

        The table holds the only copy of these rows, and swapping a partition is not atomic, so the
        new files are written once to a hidden staging folder and then moved into place. The table
        is unreadable until all have been moved; `recover` completes an interrupted rewrite.
        """
        self.recover()
        if not partitions:
            return
        old_df = self.read(partitions)
        new_df = layout(self._completed(transform(old_df.drop(*self.generated))))
        if self.storage_format not in FILE_FORMATS:
            self._swap(new_df, partitions)
            return
        staging = (self.location() / "_staging").new_folder("rewrite")
        try:
            written = self._stage(new_df, staging / "rows", partitions)
        except Exception:
            staging.remove()
            raise
        plan = {
            "replaced": list(partitions),
            "written": written,
            "schema": old_df.schema.toDDL(),
        }
        (staging / "pending.json").write_text(json.dumps(plan))
        self._apply_staged(staging / "pending.json")
        staging.remove()

    def recover(self) -> None:
        """Finish any rewrite that an earlier run staged but did not commit."""
        for marker in self._pending_rewrites() if self.exists() else ():
            self._apply_staged(marker)
            log.warning("Finished an interrupted rewrite of %s", self.name)

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions and delete their data, ignoring any that do not exist."""
        existing = set(partitions).intersection(self.partitions()) if partitions else ()
        if not existing:
            return
        # An external table would keep the files, and the rows would reappear on re-registration.
        is_external = (
            catalog.describe_table(self.spark, self.name)["Type"] == "EXTERNAL"
        )
        for partition in existing:
            spec = self._spec(partition)
            if is_external:
                self._insert(self._overwrite_clause("static") + spec, self._no_rows())
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting any files; existing rows read as null in them."""
        if fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(fields).toDDL()})"
            )
            self._note_schema()

    def _reattach(self) -> bool:
        """Re-register the table from an earlier application's files; return True on success."""
        folder = self._folder_in_root() or catalog.find_orphaned_table_folder(
            self.spark, self.name
        )
        if not folder or not (schema := self._schema_left_in(folder)):
            return False
        catalog.create_namespace(self.spark, self.name)
        partitions = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        options = self._options(StructType.fromDDL(schema)) | {"path": folder.path}
        options_sql = ", ".join(
            f"{string_literal_sql(k)} {string_literal_sql(v)}"
            for k, v in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema}) USING {self.storage_format} "
            f"OPTIONS ({options_sql}) {partitions}"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def _folder_in_root(self) -> Location | None:
        if not self.root:
            return None
        return (
            Location(self.spark, Location(self.spark, self.root).qualified())
            / self.name.lower()
        )

    def _schema_left_in(self, folder: Location) -> str | None:
        if schema := catalog.read_schema_sidecar(folder, self.storage_format):
            return schema
        if folder.holds("_SUCCESS") and folder.holds(
            "*=*/" * len(self.partition_by) + "[^._]*"
        ):
            return catalog.infer_schema_from_files(folder, self.storage_format)
        markers = folder.glob(_REWRITE_MARKER_GLOB)
        return json.loads(markers[0].read_text())["schema"] if markers else None

    def _pending_rewrites(self) -> list[Location]:
        folder = catalog.describe_table(self.spark, self.name).get("Location")
        return Location(self.spark, folder).glob(_REWRITE_MARKER_GLOB) if folder else []

    def _stage(
        self, df: DataFrame, folder: Location, partitions: Collection[Partition]
    ) -> list[str]:
        """Stage `df` with the table's schema and format, and return the partition subfolders."""
        columns = [
            col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in self._schema()
        ]
        with writing_as_rows_arrive(df.sparkSession):
            self._writer(df.select(*columns)).save(folder.path)
        depth = len(self.partition_by)
        paths = [subfolder.path for subfolder in folder.glob("/".join(["*=*"] * depth))]
        written = ["/".join(path.split("/")[-depth:]) for path in paths]
        if extra := set(map(_parse_partition_values, written)).difference(partitions):
            raise ValueError(
                f"The changed rows would displace other partitions: {sorted(extra)}"
            )
        return written

    def _apply_staged(self, marker: Location) -> None:
        """Commit a staged rewrite.

        Each step is idempotent, and no partition is dropped once it may contain new files.
        """
        staging = marker.parent
        plan = json.loads(marker.read_text())
        written = [_parse_partition_values(folder) for folder in plan["written"]]
        if marker.name == "pending.json":
            self.drop_partitions([*map(tuple, plan["replaced"]), *written])
            marker.move_to(staging / "cleared.json")
        self._move_in(staging / "rows", plan["written"])
        if written:
            specs = " ".join(map(self._spec, written))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)
        (staging / "cleared.json").move_to(staging / "applied.json")

    def _move_in(self, staging: Location, folders: Iterable[str]) -> None:
        table_location = self.location()
        for source, target in (
            (staging / folder, table_location / folder) for folder in folders
        ):
            if not target.exists():
                source.move_to(target)
            # Folder renames are not atomic on object stores, so a crash may have left files behind.
            for file in source.glob("[^._]*"):
                if not (target / file.name).exists():
                    file.move_to(target / file.name)

    def _completed(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: expr(sql) for name, sql in self.generated.items()})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.storage_format).partitionBy(*self.partition_by)
        return writer.options(**self._options(df.schema))

    def _options(self, schema: StructType) -> dict[str, str]:
        options = _FORMAT_OPTIONS.get(self.storage_format, {})
        if self.storage_format != "csv":
            return options
        # Only string columns can contain line breaks, and multiLine makes files unsplittable.
        return options | {
            "multiLine": str(any(f.dataType == StringType() for f in schema))
        }

    def _note_schema(self) -> None:
        if self.storage_format in FILE_FORMATS:
            catalog.write_schema_sidecar(
                self.location(), self._schema(), self.storage_format
            )

    def _schema(self) -> StructType:
        return self.spark.table(self.name).schema

    def _spec(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(_format_partition_spec(self.partition_by, partition))})"

    def _swap(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Run a dynamic partition overwrite, then drop any of `partitions` that received no rows.

        A dynamic overwrite leaves such partitions untouched, so the written ones are tracked.
        """
        observation = Observation()
        written = collect_set(struct(*self.partition_by)).alias("written")
        observed_df = self._completed(df).observe(observation, written)
        self._insert(self._overwrite_clause("dynamic"), observed_df)
        self.drop_partitions(
            set(partitions) - {tuple(row) for row in observation.get["written"]}
        )

    def _overwrite_clause(self, mode: str) -> str:
        # DataFrameWriter.insertInto ignores this option and would overwrite the whole table.
        return f"OVERWRITE {self.name} WITH ('partitionOverwriteMode' = '{mode}') "

    def _insert(self, clause: str, df: DataFrame) -> None:
        # A micro-batch has its own session, whose writes are only visible to ours after a refresh.
        with writing_as_rows_arrive(df.sparkSession):
            df.sparkSession.sql(
                f"INSERT {clause} BY NAME SELECT * FROM {{rows}}", rows=df
            )
        self.spark.catalog.refreshTable(self.name)

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self._schema()).drop(*self.partition_by)

    def _has_layout_of(self, df: DataFrame) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        info = catalog.describe_table(self.spark, self.name)
        if (
            info.get("Partition Provider") != "Catalog"
            or info["Provider"] != self.storage_format
        ):
            return False
        columns = self.spark.catalog.listColumns(self.name)
        existing = {
            (column.name, column.dataType, column.isPartition) for column in columns
        }
        return existing == {
            (name, dtype, name in self.partition_by) for name, dtype in df.dtypes
        }

    def _unmanaged_folder(self) -> Location | None:
        """Return the table's folder if the catalog will not clear it when recreating the table."""
        if not self.spark.catalog.tableExists(self.name):
            return self._folder_in_root() or catalog.find_existing_table_folder(
                self.spark, self.name
            )
        is_external = (
            catalog.describe_table(self.spark, self.name).get("Type") == "EXTERNAL"
        )
        return self.location() if is_external else None


def _parse_partition_values(folder: str) -> Partition:
    values = [segment.partition("=")[2] for segment in folder.split("/")]
    return tuple(
        int(value) if value.lstrip("-").isdigit() else value for value in values
    )
