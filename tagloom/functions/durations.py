"""Parse ISO 8601 video durations, such as ``PT1H2M3S``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_replace,
    split,
    struct,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from tagloom.functions.evaluation import let

# P[nW][nD][T[nH][nM][n[.n]S]]. Months and years have no fixed length, so they are not valid.
DURATION_PATTERN = (
    r"\AP(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?\z"
)
SECONDS_PER_PART = [604_800, 86_400, 3_600, 60, 1]


def duration_seconds(text: Column) -> Column:
    """Return the duration in whole seconds, or null on invalid input or overflow."""
    return _total_seconds(_parse_duration_parts(text))


def duration_parts(text: Column) -> Column:
    """Parse a duration into a struct of ``days, hours, minutes, seconds`` and total ``duration``.

    Weeks count as seven days, and components are not carried into larger units. The struct is null
    if the total is null.
    """

    def to_struct(parts: Column) -> Column:
        weeks, days, hours, minutes, seconds = (
            parts[i] for i in range(len(SECONDS_PER_PART))
        )
        total = _total_seconds(parts)
        fields = struct(
            (weeks * 7 + days).alias("days"),
            hours.alias("hours"),
            minutes.alias("minutes"),
            seconds.alias("seconds"),
            total.alias("duration"),
        )
        return when(total.isNotNull(), fields)

    return let(_parse_duration_parts(text), to_struct)


def _parse_duration_parts(text: Column) -> Column:
    # Leading zeros default missing components to 0, so a null component always means overflow.
    numbers = split(regexp_replace(text, DURATION_PATTERN, "0$1 0$2 0$3 0$4 0$5"), " ")
    return when(text.rlike(DURATION_PATTERN), numbers.try_cast("array<bigint>"))


def _total_seconds(parts: Column) -> Column:
    seconds = zip_with(parts, lit(SECONDS_PER_PART), try_multiply)
    return aggregate(seconds, lit(0).cast("bigint"), try_add)
