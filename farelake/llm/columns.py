"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farelake.functions.quoting import quoted
from farelake.llm.arrays import iter_text_slices
from farelake.operators.joins import fits_broadcast

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps an array of texts to one result array per output column.
TextKernel = Callable[[pa.Array], Iterable]
BatchKernel = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row rather than once per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure materialized rows of numbers and strings, and add a broadcast hint if they fit."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def map_batches(
    kernel: BatchKernel, schema: StructType | str, rows: DataFrame
) -> DataFrame:
    """Apply `kernel` to each partition, in Arrow batches limited by byte size."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(kernel, schema)


def map_groups(
    kernel: Callable[..., pa.Table], schema: StructType | str, *inputs: GroupedData
) -> DataFrame:
    """Apply `kernel` to each group of one input or cogroup of two. Group sizes must be bounded.

    Unlike `applyInArrow`, this does not mistake a method's `self` for a grouping key parameter.
    """
    if len(inputs) == 1:
        return inputs[0].applyInArrow(lambda rows: kernel(rows), schema)
    return (
        inputs[0]
        .cogroup(inputs[1])
        .applyInArrow(lambda left, right: kernel(left, right), schema)
    )


class PassthroughColumns:
    """Input columns passed through an operator, aliased to avoid collisions with its own."""

    def __init__(self, rows: DataFrame, replaced: Iterable[str]):
        replaced_cols = {name.lower() for name in replaced}
        retained_cols = [
            name for name in rows.columns if name.lower() not in replaced_cols
        ]
        self.names = [f"carried_{i}" for i in range(len(retained_cols))]
        self.hidden = [
            column(name).alias(alias) for name, alias in zip(retained_cols, self.names)
        ]
        self.restored = [
            col(alias).alias(name) for name, alias in zip(retained_cols, self.names)
        ]


def annotate_texts(
    docs: DataFrame,
    text_col: str,
    kernel: TextKernel,
    schema: str,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to one slice of whole texts at a time.

    Only the text column is sent to Python, and only once, however often the results are referenced.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(kernel(texts)), result_schema.names
        ).cast(arrow_type)

    @arrow_udf(result_schema)
    def annotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                apply_kernel(texts[span])
                for span in iter_text_slices(texts, slice_bytes)
            ]
            yield pa.chunked_array(chunks, arrow_type).combine_chunks()

    _limit_arrow_batch_size(docs.sparkSession)
    passthrough = PassthroughColumns(docs, result_schema.names)
    annotated_df = docs.select(
        *passthrough.hidden, inline(array(annotate(sanitize_text(text_col))))
    )
    return annotated_df.select(*passthrough.restored, *result_schema.names)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 1 MiB of whole rows, unless the session already sets a size.

    By default a batch holds 10,000 texts. It is copied off-heap in both the JVM and the Python
    worker, and both retain that memory for later tasks. Spark only reads the setting at execution
    time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
