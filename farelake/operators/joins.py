"""Joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    expr,
    shiftright,
)

from farelake.functions.counts import total
from farelake.functions.hashes import row_hash
from farelake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 20_000

# Each 64-bit word of a Bloom filter is a row of about 32 bytes in its broadcast.
_FILTER_WORDS = MAX_BROADCAST_BYTES // 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join on equally named keys, in which null matches null."""
    renamed = {key: f"_right_{key}" for key in keys}
    matches = expr(" AND ".join(f"{key} <=> {other}" for key, other in renamed.items()))
    return left.join(right.withColumnsRenamed(renamed), matches, how).drop(
        *renamed.values()
    )


def split_by_possible_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur among the `others`, and those whose key certainly does not.

    No row is shuffled for this, and only the first kind needs to be for a join. Keys must have the
    same types on both sides; null matches null. The others are broadcast as a Bloom filter of
    bounded size, which past some ten million keys lets more and more rows through in vain.
    """
    hashed = row_hash(keys)
    word = shiftright(hashed, 18).bitwiseAND(_FILTER_WORDS - 1)
    first, second, third = (
        call_function("shiftleft", expr("1L"), shiftright(hashed, at).bitwiseAND(63))
        for at in (0, 6, 12)
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    bloom = others.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    probed = rows.join(broadcast(bloom), word == col("_word"), "left")
    may_occur = expr("coalesce(_bits, 0L)").bitwiseAND(bits) == bits
    possible = probed.filter(may_occur)
    impossible = probed.filter(~may_occur)
    return possible.drop(*bloom.columns), impossible.drop(*bloom.columns)


def fits_broadcast(rows: DataFrame) -> bool:
    """Run a job that tells whether rows of numbers, times and text fit in a broadcast."""
    fixed_bytes = 8 * (len(rows.columns) + 2)
    texts = [
        f"coalesce(octet_length({name}), 0)"
        for name, kind in rows.dtypes
        if kind == "string"
    ]
    size = rows.agg(total(" + ".join([f"{fixed_bytes}L", *texts]))).first()[0]
    return size <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key, for joins with rows that may be skewed to any degree.

    The table is measured once, and broadcast if it is small. Otherwise only its entries for the
    `HOT_KEYS` most frequent keys are, and the other rows are shuffled: none of their keys can hold
    more than one in `HOT_KEYS` of all rows.
    """

    table: DataFrame
    keys: Sequence[str]

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.table)

    def join(
        self, rows: DataFrame, how: str = "inner", key_counts: DataFrame | None = None
    ) -> DataFrame:
        """`join_null_safe` of the rows with the table.

        `key_counts`, the `count` of each repeated key in `rows`, saves a pass if it is at hand.
        """
        join = partial(join_null_safe, keys=self.keys)
        if self.is_small:
            return join(rows, broadcast(self.table), how=how)
        if key_counts is None:
            key_counts = rows.groupBy(*self.keys).count()
        busiest = key_counts.orderBy(desc("count"), *self.keys).limit(HOT_KEYS)
        hot_keys = broadcast(materialize(busiest.select(*self.keys)))
        hot_entries = broadcast(join(self.table, hot_keys, how="semi"))
        hot = join(join(rows, hot_keys, how="semi"), hot_entries, how=how)
        others = join(join(rows, hot_keys, how="anti"), self.table, how=how)
        return hot.unionByName(others)
