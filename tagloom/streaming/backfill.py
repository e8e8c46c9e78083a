"""Backfill a streaming job from existing tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tagloom import filesystem
from tagloom.filesystem import ManagedDirectory
from tagloom.functions.ranges import build_range_predicates
from tagloom.sources.datasets import remove_owned_dataset, replace_tables
from tagloom.streaming.runtime import read_parquet_stream

N_WAVES = 3


def replay(
    start_query: Callable[..., StreamingQuery],
    folder: str,
    *sources: DataFrame,
    n_waves: int = N_WAVES,
) -> None:
    """Replay tables through a streaming job in ``landed_at`` order. Call again to resume.

    Rows are split into waves (``landed_at`` ranges) of roughly equal size. For each wave, the job
    is started from its checkpoint with ``start_query(*streams, folder)`` and runs until it has
    caught up. The wave's temporary input files are then deleted.
    """
    spark = sources[0].sparkSession
    progress_path = f"{folder}/inbox/_progress.json"
    progress = filesystem.read_marker(spark, progress_path) or _plan_wave_boundaries(
        sources[0], n_waves
    )
    inputs = {f"{folder}/inbox/{index}": df for index, df in enumerate(sources)}
    boundaries = [timestamp_micros(lit(micros)) for micros in progress["cuts"]]
    for wave, in_wave in enumerate(
        build_range_predicates(col("landed_at"), boundaries), start=1
    ):
        if wave > progress["n_delivered"]:
            wave_tables = {
                f"{input_dir}/{wave}": df.where(in_wave)
                for input_dir, df in inputs.items()
            }
            for path in wave_tables:
                ManagedDirectory.claim(spark, path)
            replace_tables(wave_tables)
            progress["n_delivered"] = wave
            filesystem.write_marker(spark, progress_path, progress)
        if wave == progress["n_delivered"]:
            streams = [
                read_parquet_stream(spark, input_dir, df.schema)
                for input_dir, df in inputs.items()
            ]
            start_query(*streams, folder).awaitTermination()
            for processed_dir in ManagedDirectory.claimed_below(
                spark, f"{folder}/inbox"
            ):
                remove_owned_dataset(processed_dir)


def _plan_wave_boundaries(df: DataFrame, n_waves: int) -> dict[str, Any]:
    """Compute the wave boundary timestamps. They are approximate, so a restart must reuse them."""
    quantiles = [wave / n_waves for wave in range(1, n_waves + 1)]
    upper_bounds = percentile_approx(unix_micros("landed_at"), quantiles)
    return {"cuts": (df.agg(upper_bounds).first()[0] or [])[:-1], "n_delivered": 0}
