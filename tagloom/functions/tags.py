"""Tag list normalization shared by all metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    concat,
    lit,
    when,
)

# Placeholder for a missing tag. Downstream code treats it like any other tag.
MISSING_TAG = "unknown-marker"


def distinct_tags(tags: Column) -> Column:
    """Deduplicate tags by exact match. The result is never empty and contains no nulls.

    Null arrays, empty arrays and null elements all produce ``MISSING_TAG``.
    """
    placeholder = array(lit(MISSING_TAG))
    non_null_tags = array_except(tags, array(lit(None).cast("string")))
    # array_contains returns null exactly when the array lacks the placeholder and contains a null.
    skip_placeholder = array_contains(tags, MISSING_TAG).isNotNull()
    normalized = when(skip_placeholder, non_null_tags).otherwise(
        concat(non_null_tags, placeholder)
    )
    return when(array_size(tags) > 0, normalized).otherwise(placeholder)
