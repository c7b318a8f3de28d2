"""Column expressions shared by the reports and audits: ratios, timestamps and comparisons."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    concat,
    day,
    hour,
    isnull,
    lit,
    make_timestamp_ntz,
    md5,
    month,
    nullifzero,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    when,
    year,
)

DIGEST_BYTES = 32


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals; null if ``denominator`` is 0.

    Rounding uses integer arithmetic, so exact ties are not affected by floating-point error.
    """
    basis_points = call_function(
        "div", 20_000 * numerator + denominator, nullifzero(2 * denominator)
    )
    return basis_points / 100.0


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two ``timestamp_ntz`` columns as an exact decimal."""
    return (
        (col(end_col) - col(start_col)).cast("interval second").cast("decimal(20, 6)")
    )


def hour_start(ts_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return make_timestamp_ntz(
        year(ts_col), month(ts_col), day(ts_col), hour(ts_col), lit(0), lit(0)
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in the tables. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


@cache
def fingerprint(column: str) -> Column:
    """Compute a null-safe fingerprint of at most 32 bytes for comparing strings for equality.

    Short strings are stored inline and long ones are replaced by their SHA-256 digest, so jobs that only
    compare documents avoid shuffling the full text.
    """
    return (
        when(isnull(column), lit(b""))
        .when(
            octet_length(column) < DIGEST_BYTES - 1,
            concat(lit("="), column).cast("binary"),
        )
        .otherwise(unhex(sha2(column, 256)))
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )


def name_based_uuid(name: Column) -> Column:
    """Generate a deterministic version 3 UUID from ``name``, so task retries produce the same value."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
