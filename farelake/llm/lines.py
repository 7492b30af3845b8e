"""Dropping lines that many documents share, such as menus and notices, with built-in functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.columns import (
    WHITE_SPACE,
    PassthroughColumns,
    bind_once,
    column,
    sanitize_text,
)
from farelake.llm.tasks import Tasks
from farelake.operators.joins import join_null_safe
from farelake.sources.scratch import materialize

# Rows that agree in these lose the same lines.
_ROW_KEY = ["doc", "text_hash"]


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    *,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the lines whose key is in `min_documents` or more documents.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case.
    Keys shorter than `min_length` code points always stay, and with `keep_first` so do the lines of
    the smallest id that holds a key. The text becomes its remaining lines, unchanged and in order.
    Adds n_lines (before) and n_dropped.

    Only 128-bit hashes of the keys are shuffled, and they are counted in each task first. Texts
    meet the positions to drop in one join.

    A null or empty text is one empty line. Rows with the same id count as one document, and each
    is returned; null is an id that comes after all others. Work is linear in the length of a text.
    An empty table gives no rows.
    """
    carried = PassthroughColumns(docs, [text_col, "n_lines", "n_dropped"])
    rows = docs.select(
        column(id_col).alias("doc"),
        xxhash64(column(text_col)).alias("text_hash"),
        sanitize_text(text_col).alias("text"),
        *carried.hidden,
    )
    lines = materialize(_hash_lines(rows, min_length))
    shared = (
        lines.select("line_hash", "doc")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("documents"), F.min("doc").alias("first_doc"))
        .filter(col("documents") >= min_documents)
    )
    dropped = Tasks.for_rows(lines).join(lines, shared, "line_hash")
    if keep_first:
        dropped = dropped.filter("NOT doc <=> first_doc")
    positions = dropped.groupBy(*_ROW_KEY).agg(collect_set("position").alias("dropped"))

    text = col("text")
    untouched = isnull("dropped")
    results = {
        "kept": when(untouched, text).otherwise(_remove_lines_at(text, col("dropped"))),
        "n_lines": size(split(text, "\n")).cast("long"),
        "n_dropped": when(untouched, 0).otherwise(size("dropped")).cast("long"),
    }
    cut = join_null_safe(rows, positions, _ROW_KEY, "left").withColumns(results)
    return cut.select(
        *carried.restored, col("kept").alias(text_col), "n_lines", "n_dropped"
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    lines = rows.select(
        *_ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    line_hash = unhex(substring(sha2(key, 256), 1, 32))
    long_enough = lines.filter(length(stripped) >= min_length)
    return long_enough.select(*_ROW_KEY, "position", line_hash.alias("line_hash"))


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def reassemble(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(sort_array(kept), lambda at: lines[at]), "\n")

    return bind_once(split(text, "\n"), reassemble)
