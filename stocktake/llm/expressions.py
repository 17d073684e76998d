"""Column expression helpers for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def hash_to_uniform(*key_cols: Column) -> Column:
    """Hash ``key_cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)


def running_sum(numbers: Column) -> Column:
    """Return the prefix sums of an array, computed in blocks because each append copies the array."""
    zero = lit(0).cast("bigint")

    def accumulate(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def accumulate_block(block: Column, offset: Column) -> Column:
        return F.slice(accumulate(offset, block), 2, _PREFIX_SUM_BLOCK_SIZE)

    def compute_prefix_sums(blocks: Column) -> Column:
        offsets = accumulate(
            zero,
            transform(
                blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
            ),
        )
        return flatten(
            zip_with(blocks, F.slice(offsets, 1, size(blocks)), accumulate_block)
        )

    return let(let(numbers, split_into_blocks), compute_prefix_sums)
