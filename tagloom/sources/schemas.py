"""Explicit schemas. Nothing is inferred: missing fields are null and unknown fields are ignored."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tagloom.functions.counters import COUNTERS

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_leaf_paths(schema: StructType) -> dict[str, str]:
    """Map the name of each leaf (non-struct) field to its dotted path."""
    paths = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested_paths = get_leaf_paths(field.dataType)
            paths.update(
                {name: f"{field.name}.{path}" for name, path in nested_paths.items()}
            )
        else:
            paths[field.name] = field.name
    return paths


# Response schemas of the video API.
VIDEO_SCHEMA = build_struct(
    id=STRING,
    snippet=build_struct(
        publishedAt=STRING,
        channelId=STRING,
        title=STRING,
        description=STRING,
        tags=ArrayType(STRING),
    ),
    contentDetails=build_struct(duration=STRING),
    statistics=build_struct(**dict.fromkeys(COUNTERS, STRING)),
    topicDetails=build_struct(topicCategories=ArrayType(STRING)),
)
VIDEO_PAYLOAD_SCHEMA = build_struct(items=ArrayType(VIDEO_SCHEMA))
SEARCH_HIT_SCHEMA = build_struct(
    id=build_struct(kind=STRING, videoId=STRING), snippet=build_struct(title=STRING)
)
SEARCH_PAYLOAD_SCHEMA = build_struct(
    nextPageToken=STRING, items=ArrayType(SEARCH_HIT_SCHEMA)
)

# Input tables: five landed by the fetcher and three maintained manually.
TABLE_SCHEMAS = {
    "video_responses": build_struct(
        response_id=BIGINT,
        page_id=BIGINT,
        keyword=STRING,
        requested_id=STRING,
        fetched_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        payload=VIDEO_PAYLOAD_SCHEMA,
    ),
    "search_pages": build_struct(
        page_id=BIGINT,
        run_id=BIGINT,
        page_token=STRING,
        fetched_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        payload=SEARCH_PAYLOAD_SCHEMA,
    ),
    "search_runs": build_struct(
        run_id=BIGINT,
        keyword=STRING,
        max_results=INT,
        max_per_request=INT,
        started_at=TIMESTAMP,
    ),
    "search_files": build_struct(
        file_id=BIGINT, file_path=STRING, landed_at=TIMESTAMP, body=STRING
    ),
    "video_files": build_struct(
        file_id=BIGINT,
        search_file_id=BIGINT,
        file_path=STRING,
        landed_at=TIMESTAMP,
        body=STRING,
    ),
    "video_labels": build_struct(label_id=BIGINT, video_id=STRING, category=STRING),
    "stop_words": build_struct(word=STRING),
    "preset_centres": build_struct(category_code=INT, term=STRING, weight=DoubleType()),
}

# Record schemas of the JSON Lines datasets written by the jobs.
RAW_SEARCH_PAGE_SCHEMA = TABLE_SCHEMAS["search_pages"]
RAW_VIDEO_DETAILS_SCHEMA = build_struct(
    page_id=BIGINT,
    hit_no=INT,
    video_id=STRING,
    response_id=BIGINT,
    payload=VIDEO_PAYLOAD_SCHEMA,
)
ARCHIVED_RESPONSE_SCHEMA = build_struct(
    file_id=BIGINT, response_no=INT, payload=VIDEO_PAYLOAD_SCHEMA
)
