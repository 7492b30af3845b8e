"""Synthetic test documents. All words, insults and chat turns in these tests are fictional."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.llm.columns import WORD_PATTERN, column

# Blank texts, unusual whitespace, scripts without case or spaces, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 \x1c\x1f     \u0085 ﻿",
    "ΟΔΟΣ İstanbul é ǅ ß ẞ",
    "漢字かな交じり文。 🚕🚕 한글",
    "12345 !!! ...",
    "ab" * 50_000,
]

# Names that collide with the operators' temporary columns, and names that need quoting.
COLLIDING_COLUMNS = (
    "block row node key count doc text_hash dropped line position value draw label cuts carried_0 "
    "signature component tilt a.b `q`"
).split()


def make_docs_df(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless provided."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_colliding_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns an operator must preserve, plus columns named after its outputs."""
    return docs_df.select(
        "*", *[lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)]
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert set(df.select(*map(column, COLLIDING_COLUMNS)).collect()) == {
        tuple(COLLIDING_COLUMNS)
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by doc_id, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(seed: object, count: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    return " ".join(random_words(seed, count, alphabet))
