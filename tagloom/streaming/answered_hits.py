"""Join search hits to their video detail responses.

Either side can arrive arbitrarily late, so a watermark could not safely evict the state of a
stream-stream join. Both sides are persisted in a table instead, and each batch looks up only the
time range it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.times import MICROS_PER_HOUR
from tagloom.operators import search
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import skew_join
from tagloom.sources.keyed_tables import KeySpec, KeyedTables, build_deletes
from tagloom.streaming.runtime import AVAILABLE_NOW, Trigger, start_upserts

MAX_WAIT_MICROS = MICROS_PER_HOUR

_HIT_KEY_COLUMNS = ["page_id", "video_id"]
# In both tables, a row with a null response_id represents the search hit itself.
TABLE_LAYOUTS = {
    "events": KeySpec([*_HIT_KEY_COLUMNS, "response_id", "at"]),
    "hits": KeySpec([*_HIT_KEY_COLUMNS, "response_id"]),
}


def start(
    pages: DataFrame,
    responses: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a left join of hits to responses. Unmatched hits have null response columns."""
    event_time_expr = "unix_micros(fetched_at) AS at"
    hits = search.explode_hits(pages).selectExpr(*_HIT_KEY_COLUMNS, event_time_expr)
    response_events = responses.where("payload IS NOT NULL").selectExpr(
        "page_id",
        "requested_id AS video_id",
        event_time_expr,
        "response_id",
        "zeroifnull(array_size(payload.items.id)) AS n_items",
    )
    events = hits.unionByName(response_events, allowMissingColumns=True).where(
        "video_id IS NOT NULL"
    )
    return start_upserts(events, folder, TABLE_LAYOUTS, _compute_changes, trigger)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored hits, both matched and unmatched."""
    return KeyedTables(spark, folder, TABLE_LAYOUTS).read("hits")


def _compute_changes(batch: StagedTable, tables: KeyedTables) -> dict[str, DataFrame]:
    new_events = stage(batch.frame.distinct(), first=F.min("at"), last=F.max("at"))
    events = new_events.frame
    if tables.exists("events"):
        stored_events = tables.read(
            "events", matching=new_events.select(*_HIT_KEY_COLUMNS)
        )
        in_join_window = col("at").between(
            new_events.measures["first"] - MAX_WAIT_MICROS,
            new_events.measures["last"] + MAX_WAIT_MICROS,
        )
        events = stage(
            events.unionByName(stored_events.where(in_join_window)).distinct()
        ).frame

    hits = events.where("response_id IS NULL").select(
        *_HIT_KEY_COLUMNS, col("at").alias("hit_at")
    )
    matches = (
        skew_join(events.where("response_id IS NOT NULL"), hits, _HIT_KEY_COLUMNS)
        .selectExpr(
            *_HIT_KEY_COLUMNS, "response_id", "at - hit_at AS wait_micros", "n_items"
        )
        .where(col("wait_micros").between(0, MAX_WAIT_MICROS))
    )
    matched_keys = matches.select(*_HIT_KEY_COLUMNS).distinct()
    new_hits = new_events.frame.where("response_id IS NULL").select(*_HIT_KEY_COLUMNS)
    unmatched_hits = new_hits.join(matched_keys, _HIT_KEY_COLUMNS, "left_anti")
    changes = matches.unionByName(unmatched_hits, allowMissingColumns=True).unionByName(
        build_deletes(matched_keys), allowMissingColumns=True
    )
    return {"events": new_events.frame, "hits": changes}
