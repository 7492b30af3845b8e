"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken), with built-in functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.columns import WORD_PATTERN, bind_once, sanitize_text

# The unit for scripts that put no spaces between words.
CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Winnowing:
    """Hashes every `k` consecutive units, and picks the least of every `window` such hashes.

    `unit` is a regular expression. Texts that share `guarantee` consecutive units share a picked
    hash within them, and runs shorter than `k` never match.
    """

    k: int = 4
    window: int = 8
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.k <= 32 or self.window < 1:
            raise ValueError("k must be from 1 to 32, and window positive")

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """The picks in order, each a position (its first unit's number, from 0) and a hash."""
        units = regexp_extract_all(coalesce(text, lit("")), lit(self.unit), 0)
        grams = _reduce_sliding_windows(
            transform(units, lambda unit: xxhash64(unit)),
            self.k,
            _combine_rolling_hashes,
        )
        return bind_once(grams, self._picks)

    def _picks(self, hashes: Column) -> Column:
        def least(left: Column, right: Column, _: int) -> Column:
            return when(hashes[right] <= hashes[left], right).otherwise(left)

        winners = _reduce_sliding_windows(
            transform(hashes, lambda _, position: position), self.window, least
        )
        return transform(
            array_distinct(winners),
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )


def add_fingerprints(
    docs: DataFrame, winnowing: Winnowing = Winnowing(), *, text_col: str = "text"
) -> DataFrame:
    """Add each whole text's `fingerprint`, without a shuffle and in time linear in its length.

    Of equal least hashes in a window, the rightmost is picked. A text of fewer than k units is
    padded to one k-gram, and fewer hashes than a window are one window, so only null and blank
    texts have an empty fingerprint. No other column is read, so repeated rows get equal results. An
    empty table gives no rows.
    """
    return docs.withColumn(
        "fingerprint", winnowing.fingerprint(sanitize_text(text_col))
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    shared = size(array_intersect(first["hash"], second["hash"]))
    either = size(array_union(first["hash"], second["hash"]))
    return coalesce(try_divide(shared, either), lit(1.0))


def shared_positions(first: Column, second: Column) -> Column:
    """Where in the first text the picks lie that the second has too."""
    halvings = lit([1 << bit for bit in reversed(range(31))])

    def is_among(value: Column, ordered: Column) -> Column:
        def advance(at: Column, step: Column) -> Column:
            return when(get(ordered, at + step) <= value, at + step).otherwise(at)

        return get(ordered, aggregate(halvings, lit(-1), advance)) == value

    def shared(ordered: Column) -> Column:
        return F.filter(first, lambda pick: is_among(pick["hash"], ordered))

    return bind_once(sort_array(second["hash"]), shared)["position"]


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as `position:hash` for each pick, with hexadecimal hashes."""
    picks = transform(
        fingerprint, lambda pick: concat_ws(":", pick["position"], F.hex(pick["hash"]))
    )
    return array_join(picks, " ")


def _combine_rolling_hashes(left: Column, right: Column, right_width: int) -> Column:
    """Continue the rolling hash `h = (h << 1) ^ unit` over the units that `right` stands for."""
    return shiftleft(left, right_width).bitwiseXOR(coalesce(right, lit(0)))


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold every `width` consecutive values, in about log(width) passes that double the span.

    `combine` gets the folds of two adjacent spans and the width of the second, which is null
    beyond the end. Fewer values than `width` are folded as one span.
    """

    def joined(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        following = F.slice(right, left_width + 1, size(right))
        return zip_with(
            left, following, lambda one, other: combine(one, other, right_width)
        )

    def folded(singles: Column, span: int) -> Column:
        if span == 1:
            return singles
        if span % 2:
            return joined(folded(singles, span - 1), span - 1, singles, 1)
        half = span // 2
        return bind_once(
            folded(singles, half), lambda halves: joined(halves, half, halves, half)
        )

    def whole_spans(singles: Column) -> Column:
        count = greatest(size(singles) - width + 1, lit(1))
        return F.slice(folded(singles, width), 1, count)

    return bind_once(values, whole_spans)
