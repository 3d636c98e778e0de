"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirehouse.functions.columns import let


def split_into_runs(
    items: Column, starts_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs wherever ``starts_run(previous, item)`` is true, in linear time."""

    def split_array(array: Column) -> Column:
        run_starts = F.transform(
            array,
            lambda item, i: F.when((i == 0) | starts_run(F.get(array, i - 1), item), i),
        )
        return let(
            F.array_compact(run_starts), lambda starts: _split_at_starts(array, starts)
        )

    return let(items, split_array)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, discarding the remainder, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def seeded_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def _split_at_starts(array: Column, starts: Column) -> Column:
    def slice_run(start: Column, run_idx: Column) -> Column:
        stop = F.coalesce(F.get(starts, run_idx + 1), F.size(array))
        return F.slice(array, start + 1, stop - start)

    return F.transform(starts, slice_run)
