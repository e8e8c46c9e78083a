"""Tests for parsing and validating landed files. The invalid bodies are synthetic."""

import json

from tagloom.plans import raw_data
from tagloom.sources import landed_files
from tests.building import file, table, collect_sorted_tuples, make_video

VIDEO_BODIES = {
    "[]": "ok",
    ' [null, {}, {"error": {"code": 500}}, {"items": [null]}]\n': "ok",
    '[{"other": [true, {"a": 1.5}], "items": [{"id": 7, "snippet": null}]}]': "ok",
    '[{"items": [{"id": "true", "snippet": {"title": "[live]", "tags": ["{x}", null]}}]}]': "ok",
    None: "blank",
    " \t\r\n": "blank",
    '[{"items": [': "malformed",
    "<html></html>": "malformed",
    "[] trailing": "malformed",
    "[], []": "malformed",
    "[]]": "malformed",
    '[]], "smuggled": [1': "malformed",
    '[]],"values":[[{"items":[{"id":"ghost"}]}]': "malformed",
    '[],null],"other":[1': "malformed",
    '[],null],"sealed":true} rest': "malformed",
    "[{'items': []}]": "malformed",
    '[{"n": NaN}]': "malformed",
    '[{"n": 01.5}]': "malformed",
    '[{"n": 1.5, 2: 3}]': "malformed",
    '[{"text": "a\tb"}]': "malformed",
    '{"error": {"code": 403}}': "error",
    '{"error": null}': "wrong_shape",
    '{"items": []}': "wrong_shape",
    "null": "wrong_shape",
    '"text"': "wrong_shape",
    "[1]": "wrong_shape",
    "[[]]": "wrong_shape",
    '[{"items": {}}]': "wrong_shape",
    '[{"items": [{"snippet": {"tags": "one"}}]}]': "wrong_shape",
    '[{"items": [{"id": {"videoId": "a"}}]}]': "wrong_shape",
    '[{"items": [{"snippet": {"tags": [true]}}]}]': "wrong_shape",
}
SEARCH_BODIES = {
    "{}": "ok",
    '{"error": null, "items": [{"id": {"videoId": 7}}]}': "ok",
    '{"error": {"code": 403}}': "error",
    '{"error": "quota", "items": []}': "error",
    '[{"error": {"code": 403}}]': "wrong_shape",
    '{"items": [{"id": "a"}]}': "wrong_shape",
    "{} {}": "malformed",
}


def make_files_df(spark, bodies):
    return table(
        spark,
        "video_files",
        [file(file_id, body) for file_id, body in enumerate(bodies)],
    )


def test_parse_video_files_assigns_status(spark):
    parsed_df = landed_files.parse_video_files(make_files_df(spark, VIDEO_BODIES))
    assert dict(parsed_df.select("body", "status").collect()) == VIDEO_BODIES


def test_parse_search_files_assigns_status(spark):
    parsed_df = landed_files.parse_search_files(make_files_df(spark, SEARCH_BODIES))
    assert dict(parsed_df.select("body", "status").collect()) == SEARCH_BODIES


def test_search_page_with_error_retains_hits(spark):
    body = {"error": {"code": 206}, "items": [{"id": {"videoId": "a"}}]}
    parsed_df = landed_files.parse_search_files(make_files_df(spark, [body]))
    assert collect_sorted_tuples(
        parsed_df.select("status", "payload.items.id.videoId")
    ) == [("error", ["a"])]


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.50", "1e3", "-0", "99999999999999999999", "12"]
    body = '[{"items": [{"snippet": {"tags": ["a \\" 1.50, ", %s]}}]}]' % ", ".join(
        numbers
    )
    parsed_row = landed_files.parse_video_files(make_files_df(spark, [body])).first()
    assert parsed_row.responses[0]["items"][0].snippet.tags == ['a " 1.50, ', *numbers]


def test_reads_nested_directory_as_files_table(spark, tmp_path, out):
    document = [{"items": [make_video("é😀", ["a", "b"], "PT1M", [5])]}]
    bodies = {
        "video_files/plain.json": json.dumps(document, ensure_ascii=False),
        "video_files/a/b=1/escaped.json": json.dumps(document, indent=2),
        "video_files/a/cut off.json": json.dumps(document)[:-5],
        "video_files/a/blank.json": "\n",
        "video_files/a/no byte+é%20.json": "",
        "video_files/a/_b.json": json.dumps(document),
        "video_files/.c/d/e.json": json.dumps(document),
        "search_files/x/page.json": '{"items": [{"id": {"videoId": "a"}}]}',
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body, encoding="utf-8")
    data_dir = str(tmp_path)

    cleaned_df = raw_data.clean_videos(spark, data_dir, out)
    rows = collect_sorted_tuples(
        cleaned_df.select("id", "tag", "duration", "viewCount")
    )
    assert rows == [("é😀", "a", 60, 5)] * 2 + [("é😀", "b", 60, 5)] * 2
    quarantined_rows = spark.read.parquet(f"{out}/quarantine").collect()
    assert {row.file_path.split("/")[-1]: row.reason for row in quarantined_rows} == {
        "cut off.json": "malformed",
        "blank.json": "blank",
        "no byte+é%20.json": "blank",
        "_b.json": "hidden",
        "e.json": "hidden",
    }
    assert (
        raw_data.scan_video_json(spark, data_dir).select("file_id").distinct().count()
        == 2
    )
    assert collect_sorted_tuples(
        raw_data.scan_search_json(spark, data_dir).select("video_id")
    ) == [("a",)]
