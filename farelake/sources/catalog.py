"""Catalog helpers for table metadata, schemas and storage locations."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.sources.storage import Location

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)

# These file formats do not store column types.
_TEXT_FORMATS = ("json", "csv")


class WrongFormatError(ValueError):
    """Raised when a table is opened with a different format than it was written in."""


def validate_table_name(name: str) -> None:
    """Accept only plain identifiers, since table names are interpolated into SQL statements."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Expected a table name like [catalog.][namespace.]table, got {name!r}"
        )


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create the table's namespace if it does not exist."""
    namespace = name.rpartition(".")[0]
    if namespace and not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its Type, Provider and Location."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in rows}


def find_existing_table_folder(spark: SparkSession, name: str) -> Location | None:
    """Return the table's default location if it already exists, e.g. from a previous run."""
    namespace, _, table = name.lower().rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    if spark.catalog.databaseExists(namespace):
        db_path = unquote(spark.catalog.getDatabase(namespace).locationUri or "")
    else:
        db_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace.rpartition('.')[2]}.db"
    folder = Location(spark, db_path) / table
    return folder if db_path and folder.exists() else None


def find_orphaned_table_folder(spark: SparkSession, name: str) -> Location | None:
    """Return the folder of a table written by a previous application but no longer registered.

    Without a metastore, Spark loses table metadata when the application exits, but the data files
    remain in the warehouse. An incremental job must not treat such a table as new.
    """
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return None
    folder = find_existing_table_folder(spark, name)
    return folder if folder and folder.holds("_SUCCESS") else None


def write_schema_sidecar(
    folder: Location, schema: StructType, storage_format: str
) -> None:
    """Write a schema sidecar file. Columns are only added, so the widest schema is the latest."""
    sidecar = folder / "_schema" / f"{len(schema):06d}-{storage_format}.ddl"
    if not sidecar.exists():
        sidecar.write_text(schema.toDDL())


def read_schema_sidecar(folder: Location, storage_format: str) -> str | None:
    """Return the latest sidecar schema as DDL, if any. Raise if the storage format differs."""
    if not (sidecars := folder.glob("_schema/*.ddl")):
        return None
    actual_format = (
        sidecars[-1].name.removesuffix(".ddl").partition("-")[2] or storage_format
    )
    if actual_format != storage_format:
        raise WrongFormatError(
            f"{folder.path} is stored as {actual_format}, not {storage_format}"
        )
    return sidecars[-1].read_text()


def infer_schema_from_files(folder: Location, storage_format: str) -> str:
    """Infer the DDL schema of a table that has no sidecar. This opens every data file."""
    if storage_format in _TEXT_FORMATS:
        raise RuntimeError(
            f"The columns of the {storage_format} table {folder.path} are unknown"
        )
    return folder.spark.read.load(
        folder.pattern, storage_format, mergeSchema=True
    ).schema.toDDL()
