"""Column expression helpers shared across operators."""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds expressions from schemas and simple options.

    Building rules for every field of every table takes thousands of JVM calls. Columns are
    immutable and hold no data, so later jobs and restarted streams can safely reuse them.
    """
    cache = {}

    @wraps(build)
    def wrapper(*args):
        key = tuple(tuple(a.items()) if isinstance(a, Mapping) else a for a in args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return wrapper


def quote_identifier(name: str) -> str:
    """Quote a column or field name for Spark SQL, allowing dots and backticks in the name."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return F.col(quote_identifier(name))


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row; use at the top level of a ``select``.

    Catalyst inlines a projected expression into every downstream filter that references it, so a
    parser would rerun for each field tested. It does not push these filters through a generator.
    """
    return F.explode(F.array(expression))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how ``func`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def sum_where(name: str, condition: Column) -> Column:
    """Sum a column over the rows matching ``condition``; 0 if none match."""
    return F.sum(F.when(condition, F.col(name)).otherwise(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return F.try_divide(part * 100, total)


def format_percent(part: Column, total: Column) -> Column:
    """Format a percentage like ``6.2%``, using decimal arithmetic for exact half-even rounding."""
    percentage = (part * 100).cast("decimal(20,0)") / total.cast("decimal(20,0)")
    return F.concat(F.bround(percentage, 1).cast("string"), F.lit("%"))
