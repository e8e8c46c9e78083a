"""Tests for flattening fields not declared in any schema. The inline bodies are synthetic."""

import json

import pandas as pd

from tagloom.plans import raw_data
from tests.brute_force import run_reference_sql
from tests.building import file, collect_sorted_tuples, write_tables

ITEMS = [
    {
        "id": "a",
        "Id": 1,
        "file_id": True,
        "": "no name",
        "a `b`, c": 'say "\\"',
        "empty": {},
    },
    {
        "size": 10**45,
        "looks": '{"like": "json"}',
        "quote": "'",
        "nothing": None,
        "text": "",
    },
    {"size": [1, None, "x", {"k": ["'v"]}, []], "none": [], "é😀": {"ratio": 1.5}},
    None,
    {},
    {"size": {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": "deep"}}}}}}}}},
]


def flatten_fields(value, path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_fields(child, (*path, key))
    elif value is not None:
        yield ".".join(path), value


def matches_serialized_value(text, value):
    return (
        text == value
        if value is None or isinstance(value, str)
        else json.loads(text) == value
    )


def assert_all_fields_preserved(rows, bodies):
    expected = {
        (file_id, response_no, item_no, name): value
        for file_id, body in bodies.items()
        for response_no, response in enumerate(json.loads(body), start=1)
        for item_no, item in enumerate((response or {}).get("items") or [], start=1)
        for name, value in flatten_fields(item)
    }
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for *key, text, elements in rows:
        value = expected[tuple(key)]
        if isinstance(value, list):
            assert text is None and all(
                matches_serialized_value(*pair)
                for pair in zip(elements, value, strict=True)
            )
        else:
            assert elements is None and matches_serialized_value(text, value)


def test_unusual_field_names_and_mixed_types_round_trip(spark, tmp_path, out):
    document = [None, {"items": ITEMS}, {"error": {"code": 500}}]
    bodies = {
        1: json.dumps(document, indent=2),
        2: json.dumps(document, ensure_ascii=False),
    }
    files = [
        *(file(*entry) for entry in bodies.items()),
        file(3, {"items": [{"rejected": 1}]}),
    ]
    data_dir = write_tables(tmp_path / "in", video_files=files)
    assert_all_fields_preserved(
        raw_data.flatten_all_fields(spark, data_dir, out).collect(), bodies
    )
    assert len(pd.read_parquet(out)) == 2 * 5

    selected_df = raw_data.flatten_all_fields(
        spark, data_dir, out, fields=["id", "é😀.ratio"]
    )
    assert set(
        collect_sorted_tuples(selected_df.select("field_name", "value_text"))
    ) == {("id", "a"), ("é😀.ratio", "1.5")}


def test_preserves_all_fields_in_sample_files(spark, small_dir):
    bodies = (
        pd.read_parquet(f"{small_dir}/video_files.parquet").set_index("file_id").body
    )
    accepted_bodies = bodies[
        run_reference_sql(small_dir, "accepted_video_files").file_id
    ]
    assert_all_fields_preserved(
        raw_data.flatten_all_fields(spark, small_dir).collect(), accepted_bodies
    )
