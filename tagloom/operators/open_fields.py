"""Extract every field of the landed videos, whether or not a schema declares it.

JSON is flattened one level at a time as string maps, so no schema inference is needed and a
field's type may vary between entries. Every string is first prefixed with an apostrophe to
distinguish real objects from strings that look like objects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode_outer,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from tagloom.scaling.actions import collect_bounded
from tagloom.scaling.scratch import stage
from tagloom.sources import landed_files

ENTRY_KEY = ("file_id", "response_no", "item_no")
MAX_FIELDS = 10_000

_LEVELS_PER_PASS = 4
_JSON_STRING_PATTERN = r'((?:[^"\\]++|\\.)*+)"'


def extract_field_values(files: DataFrame) -> DataFrame:
    """Flatten accepted files into one row per entry and non-null field.

    Returns ``ENTRY_KEY, field_name, value_text, value_list``. A field name is the dot-separated
    path to the value. Arrays are not exploded. Each entry also gets a row with a null name, so
    that entries without fields are preserved.
    """
    accepted = landed_files.parse_video_files(files).where(landed_files.is_accepted())
    prefixed_body = regexp_replace("body", f'"{_JSON_STRING_PATTERN}', '"\'$1"')
    responses = from_json(prefixed_body, "array<struct<`'items`: array<string>>>")[
        "'items"
    ]
    pending = (
        accepted.select("file_id", posexplode(responses).alias("response_at", "items"))
        .select("file_id", "response_at", posexplode("items").alias("item_at", "item"))
        .where("item IS NOT NULL")
        .selectExpr(
            "file_id",
            "response_at + 1 AS response_no",
            "item_at + 1 AS item_no",
            "string(NULL) AS field_name",
            "explode(array(item, '')) AS value",
        )
    )
    is_object, is_list = (col("value").startswith(bracket) for bracket in "{[")
    leaves = []
    while pending is not None:
        for _ in range(_LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        staged = stage(pending, n_objects=count_if(is_object))
        leaves.append(staged.frame.where(~is_object))
        pending = (
            staged.frame.where(is_object) if staged.measures["n_objects"] else None
        )

    elements = transform(from_json("value", "array<string>"), _decode_value)
    return reduce(DataFrame.unionByName, leaves).select(
        *ENTRY_KEY,
        "field_name",
        when(~is_list, _decode_value(col("value"))).alias("value_text"),
        when(is_list, elements).alias("value_list"),
    )


def pivot_fields(field_values: DataFrame) -> DataFrame:
    """Pivot to one row per entry and one column per field.

    Each column is a string, an array, or a struct of both if the field's type varies. It is named
    after its field, with a numeric suffix on a case-insensitive collision. The exact field name is
    stored in the column metadata. More than ``MAX_FIELDS`` distinct fields raise an error.
    """
    type_counts = (
        field_values.dropna(subset="field_name")
        .groupBy("field_name")
        .agg(count("value_text").alias("n_texts"), count("value_list").alias("n_lists"))
    )
    used_names, columns = set(ENTRY_KEY), []
    for name, n_texts, n_lists in sorted(
        collect_bounded(type_counts, MAX_FIELDS, "distinct fields")
    ):
        column_name = name
        while not column_name or column_name.lower() in used_names:
            column_name = f"{column_name}~{len(used_names)}"
        used_names.add(column_name.lower())
        value_struct = get("fields", array_position("names", name).cast("int") - 1)[
            "value"
        ]
        value = (
            value_struct
            if n_texts and n_lists
            else value_struct["value_text" if n_texts else "value_list"]
        )
        columns.append(value.alias(column_name, metadata={"field": name}))

    field = struct("field_name", struct("value_text", "value_list").alias("value"))
    entries = field_values.groupBy(*ENTRY_KEY).agg(
        sort_array(collect_list(field)).alias("fields")
    )
    return entries.withColumn("names", col("fields.field_name")).select(
        *ENTRY_KEY, *columns
    )


def select_fields(pivoted: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Select the named fields (default: all) from ``pivot_fields`` output, pruning the rest."""
    fields = [
        f
        for f in _get_pivoted_fields(pivoted)
        if names is None or f.metadata["field"] in names
    ]
    return pivoted.select(*ENTRY_KEY, *map(_quoted_column, fields))


def unpivot_fields(pivoted: DataFrame) -> DataFrame:
    """Invert ``pivot_fields``, returning one row per entry and non-null field."""
    null_text = lit(None).cast("string")
    null_list = lit(None).cast("array<string>")

    def to_struct(field: StructField) -> Column:
        value = _quoted_column(field)
        if isinstance(field.dataType, StringType):
            text, elements = value, null_list
        elif isinstance(field.dataType, ArrayType):
            text, elements = null_text, value
        else:
            text = value["value_text"]
            elements = value["value_list"]
        return _build_field_struct(lit(field.metadata["field"]), text, elements)

    structs = array(
        _build_field_struct(null_text, null_text, null_list),
        *map(to_struct, _get_pivoted_fields(pivoted)),
    )
    unpivoted = pivoted.select(*ENTRY_KEY, inline(structs))
    return unpivoted.where("value_text IS NOT NULL OR value_list IS NOT NULL")


def _flatten_one_level(df: DataFrame) -> DataFrame:
    """Explode each JSON object into its non-null members. Other values pass through unchanged."""
    is_object = col("value").startswith("{")
    members = when(is_object, from_json("value", "map<string, string>"))
    exploded = df.select("*", explode_outer(members).alias("key", "member"))
    field_path = concat_ws(".", "field_name", substr("key", lit(2)))
    return exploded.select(
        *ENTRY_KEY,
        when(is_object, field_path).otherwise(col("field_name")).alias("field_name"),
        when(is_object, col("member")).otherwise(col("value")).alias("value"),
    ).where("value IS NOT NULL")


def _decode_value(value: Column) -> Column:
    as_json = regexp_replace(value, f"\"'{_JSON_STRING_PATTERN}", '"$1"')
    return when(value.startswith("'"), substr(value, lit(2))).otherwise(as_json)


def _build_field_struct(name: Column, text: Column, elements: Column) -> Column:
    return struct(
        name.alias("field_name"), text.alias("value_text"), elements.alias("value_list")
    )


def _get_pivoted_fields(pivoted: DataFrame) -> list[StructField]:
    return [field for field in pivoted.schema if "field" in field.metadata]


def _quoted_column(field: StructField) -> Column:
    return col(f"`{field.name.replace('`', '``')}`")
