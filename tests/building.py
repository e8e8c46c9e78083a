"""Factories for small test rows and tables. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.functions.counters import COUNTERS
from tagloom.sources.schemas import TABLE_SCHEMAS


def at(days=0.0, **timedelta_kwargs):
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def make_video(video_id, tags=None, duration=None, counters=(), topics=None, **snippet):
    """Build a ``payload.items`` element. ``counters`` follows ``COUNTERS`` order, views first."""
    counter_strings = [None if value is None else str(value) for value in counters]
    return {
        "id": video_id,
        "snippet": {"tags": tags, **snippet},
        "contentDetails": {"duration": duration},
        "statistics": dict(zip(COUNTERS, counter_strings)),
        "topicDetails": {"topicCategories": topics},
    }


def make_response(response_id, *items, fetched_at=None, **overrides):
    """Build a ``video_responses`` row."""
    fetched_at = fetched_at or at()
    return {
        "response_id": response_id,
        "page_id": 1,
        "keyword": "python",
        "requested_id": items[0]["id"] if items and items[0] else None,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "payload": {"items": list(items)},
        **overrides,
    }


def make_responses_from_tags(tag_lists):
    """Build one response per tag list, with video ids v0, v1 and so on."""
    return [
        make_response(index, make_video(f"v{index}", tags))
        for index, tags in enumerate(tag_lists)
    ]


def make_search_page(
    page_id,
    video_ids=(),
    run_id=1,
    token=None,
    next_token=None,
    fetched_at=None,
    **overrides,
):
    """Build a ``search_pages`` row."""
    fetched_at = fetched_at or at()
    hits = [{"id": {"videoId": video_id}} for video_id in video_ids]
    return {
        "page_id": page_id,
        "run_id": run_id,
        "page_token": token,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "payload": {"nextPageToken": next_token, "items": hits},
        **overrides,
    }


def run(run_id, keyword="python", max_results=500, max_per_request=50, started_at=None):
    """Build a ``search_runs`` row."""
    return {
        "run_id": run_id,
        "keyword": keyword,
        "max_results": max_results,
        "max_per_request": max_per_request,
        "started_at": started_at or at(),
    }


def file(file_id, body, landed_at=None, **overrides):
    """Build a ``video_files`` or ``search_files`` row.

    ``body`` is serialized as JSON unless it is a string or None.
    """
    return {
        "file_id": file_id,
        "file_path": f"batch/{file_id}.json",
        "landed_at": landed_at or at(),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[name]), TABLE_SCHEMAS[name]
    )


def frame(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(schema.names, r)) for r in rows], schema), schema
    )


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_sorted_tuples(rows):
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, rows.collect()), key=repr)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
