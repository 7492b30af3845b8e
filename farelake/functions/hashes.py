"""Row hashes and checksums."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, expr


def row_hash(columns: Collection[str]) -> Column:
    """Return a 64-bit hash of the columns, including null flags because xxhash64 skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})")


def checksum(columns: Collection[str]) -> Column:
    """Aggregate rows into an order-independent checksum. Assumes the rows are distinct."""
    return bit_xor(row_hash(columns))
