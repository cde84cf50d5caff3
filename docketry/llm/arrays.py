"""Array column expressions that operate within a single row and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Inside higher-order functions, Spark would otherwise re-evaluate it at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Each append copies the array, so the sums are computed in blocks of sqrt(n) elements.
    """

    def prefix_sums_from_zero(values: Column) -> Column:
        initial = F.array(F.lit(0))
        return F.aggregate(
            values, initial, lambda acc, x: F.array_append(acc, _last(acc) + x)
        )

    def block_prefix_sums(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), block_size)
        return F.transform(
            starts,
            lambda start: prefix_sums_from_zero(F.slice(values, start, block_size)),
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)), lambda total: total + offset
        )

    def merge_blocks(blocks: Column) -> Column:
        return let(
            prefix_sums_from_zero(F.transform(blocks, _last)),
            lambda offsets: F.flatten(
                F.transform(blocks, lambda block, i: add_offset(block, offsets[i]))
            ),
        )

    return let(let(numbers, block_prefix_sums), merge_blocks)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `match` and its `end` offset."""

    def with_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = F.when(F.size(matches) > 0, cumulative_sums(lengths)).otherwise(
            F.array()
        )
        return F.arrays_zip(matches.alias("match"), end_offsets.alias("end"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_end_offsets)


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
