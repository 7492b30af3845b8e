"""Executor-side tasks for copying files and reading Parquet footers."""

import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import Row

# Pickle these functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_CHUNK_BYTES = 8 << 20


def is_accessible(path: str) -> bool:
    """Return whether PyArrow, which uses its own filesystems and credentials, can find a path."""
    try:
        filesystem, resolved_path = _resolve_filesystem(path)
        return (
            filesystem.get_file_info(resolved_path).type != pyarrow.fs.FileType.NotFound
        )
    except (OSError, pa.ArrowException):
        return False


def copy_files(files: Iterable[Row]) -> None:
    """Copy each row's `path` to its `target`, byte for byte.

    Safe under task retries and speculative execution.
    """
    for file in files:
        source_fs, source = _resolve_filesystem(file.path)
        target_fs, target = _resolve_filesystem(file.target)
        folder = target.rpartition("/")[0]
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        target_fs.create_dir(folder)
        with (
            source_fs.open_input_stream(source, compression=None) as reader,
            target_fs.open_output_stream(temp_path, compression=None) as writer,
        ):
            while chunk := reader.read_buffer(_COPY_CHUNK_BYTES):
                writer.write(chunk)
        target_fs.move(temp_path, target)


def read_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a `layout` column with the schema fingerprint of the Parquet file at each `path`."""
    for batch in batches:
        fingerprints = [
            _read_schema_fingerprint(path) for path in batch["path"].to_pylist()
        ]
        yield batch.append_column("layout", pa.array(fingerprints, pa.string()))


def _read_schema_fingerprint(path: str) -> str:
    filesystem, resolved_path = _resolve_filesystem(path)
    schema = pyarrow.parquet.read_metadata(resolved_path, filesystem=filesystem).schema
    return repr(sorted((c.path, c.physical_type, str(c.logical_type)) for c in schema))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = quote(path, safe="/:@=")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
