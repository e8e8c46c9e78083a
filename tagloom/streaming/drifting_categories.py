"""Update category centroids and labels incrementally from a stream of videos.

Implements mini-batch k-means with exponential decay. New or retagged videos in each batch are
assigned to their nearest centroid, which is then updated to the weighted mean of those videos and
its previous position. Weights halve every ``half_life`` of fetch time, so the decay rate is
independent of data volume. Previously assigned videos are not reclustered.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.tags import MISSING_TAG, distinct_tags
from tagloom.functions.words import WordRules
from tagloom.operators import centres as centre_ops
from tagloom.operators import naming, tokens
from tagloom.operators.videos import flatten_entries
from tagloom.scaling.ranking import first_per_group, top_per_group
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables
from tagloom.streaming.runtime import AVAILABLE_NOW, Trigger, start_upserts

TABLE_LAYOUTS = {
    "videos": KeySpec(["id"]),
    "frequencies": KeySpec(["term"]),
    "centres": KeySpec(),
    "history": KeySpec(["batch_no", "category_code"]),
}
N_TOP_WORDS = 8

# Sentinel key in ``frequencies`` for the number of videos with terms. Real terms are never empty.
_VIDEO_COUNT_TERM = ""
_VERSION_COLUMNS = ("id", "fetched_at", "response_id", "tags_hash")


@dataclass(frozen=True)
class DriftConfig:
    """Initial centroids (``category_code, term, weight``) and the settings for updating them.

    ``inertia`` is the prior weight of each initial centroid, expressed as a number of videos.
    """

    initial_centres: DataFrame
    rules: WordRules
    half_life: timedelta = timedelta(days=7)
    inertia: float = 100

    def changes(self, batch: StagedTable, tables: KeyedTables) -> dict[str, DataFrame]:
        """Run one k-means update on a batch of video snapshots and return the table changes."""
        updates = stage(
            _get_newer_versions(batch, tables), clock=F.max(unix_micros("fetched_at"))
        )
        is_retagged = expr("NOT tags_hash <=> known.tags_hash")
        retagged = tokens.with_terms(
            updates.spread("id").where(is_retagged), self.rules
        )
        videos = stage(
            retagged.withColumn("terms", expr("if(size(tags) > 0, terms, array())"))
        )
        updated_counts = tables.incremented(
            "frequencies", _compute_doc_frequency_deltas(videos.frame)
        )
        frequencies = stage(updated_counts, n_videos=F.max("df"))
        total_videos = frequencies.measures["n_videos"] or 0
        vectors = stage(
            tokens.build_unit_vectors(videos, frequencies, total_videos)
        ).frame

        old_centroids = self._centres(tables)
        nearest = centre_ops.assign_vectors(
            vectors, centre_ops.centroids_from_rows(old_centroids)
        )
        assigned = stage(
            videos.frame.drop("tags", "known").join(nearest, "id", "left")
        ).frame
        as_of = old_centroids.agg(
            greatest(F.max("clock"), lit(updates.measures["clock"]))
        ).first()[0]
        as_of = lit(as_of).cast("long")
        sample_weight = self._fading(unix_micros("fetched_at"), as_of).alias("worth")
        members = vectors.join(
            assigned.select("id", "category_code", sample_weight).dropna(), "id"
        )
        decayed = old_centroids.withColumn(
            "mass", col("mass") * self._fading(col("clock"), as_of)
        )
        new_centroids = stage(self._moved(decayed, members, videos)).frame

        refetched = updates.frame.where(~is_retagged).select(
            *_VERSION_COLUMNS, "known.terms", "known.category_code", "known.distance"
        )
        return {
            "videos": assigned.unionByName(refetched),
            "frequencies": frequencies.frame.withColumn(
                "deleted", when(col("df") == 0, True)
            ),
            "centres": new_centroids.withColumn("clock", as_of).select(
                *old_centroids.columns
            ),
            "history": _summarize_centroids(new_centroids).select(
                lit(tables.n_commits + 1).alias("batch_no"), "*"
            ),
        }

    def _fading(self, since: Column, as_of: Column) -> Column:
        """Return the decay factor from ``since`` to ``as_of``, or 1 if either is null."""
        return F.pow(
            0.5, zeroifnull(as_of - since) / (1e6 * self.half_life.total_seconds())
        )

    def _centres(self, tables: KeyedTables) -> DataFrame:
        """Load the stored centroids, falling back to the initial ones.

        ``mass`` is the effective video count as of ``clock``; ``word`` is the stem's display form.
        """
        if tables.exists("centres"):
            return tables.read("centres")
        return self.initial_centres.selectExpr(
            "*",
            f"double({self.inertia}) AS mass",
            "bigint(NULL) AS clock",
            "string(NULL) AS word",
        )

    def _moved(
        self, centroids: DataFrame, members: DataFrame, videos: StagedTable
    ) -> DataFrame:
        """Return updated centroids with each coordinate's ``step`` and ``n_videos`` assigned."""
        term_sums = stage(
            centroids.unionByName(
                members.withColumnRenamed("weight", "added"), allowMissingColumns=True
            )
            .groupBy("category_code", "term")
            .agg(
                expr("zeroifnull(sum(weight)) AS former"),
                expr("zeroifnull(sum(worth * added)) AS added"),
                expr("sum(if(is_first, worth, 0)) AS added_mass"),
                expr("count_if(is_first) AS n_first"),
                expr("max(mass) AS former_mass"),
            )
        ).frame
        cluster_weights = term_sums.groupBy("category_code").agg(
            greatest(F.max("former_mass"), lit(1.0)).alias("kept"),
            F.sum("added_mass").alias("gained"),
            F.sum("n_first").alias("n_videos"),
        )
        # Safe to broadcast: one row per centroid, and centroids_from_rows has validated the count.
        weighted = term_sums.join(broadcast(cluster_weights), "category_code")
        return weighted.join(
            self._words(centroids, videos.frame), "term", "left"
        ).selectExpr(
            "category_code",
            "term",
            "kept + gained AS mass",
            "(kept * former + added) / mass AS weight",
            "weight - former AS step",
            "word",
            "n_videos",
        )

    def _words(self, centroids: DataFrame, videos: DataFrame) -> DataFrame:
        """Map each ``term`` to its most frequent ``word`` in the batch, or to its previous one."""
        current = tokens.build_vocabulary(videos, self.rules).withColumnRenamed(
            "stem", "term"
        )
        previous = centroids.selectExpr("word", "term", "0L AS n_videos").dropna()
        frequency_order = [desc("n_videos"), "word"]
        return first_per_group(current.union(previous), ["term"], frequency_order).drop(
            "n_videos"
        )


def start(
    responses: DataFrame,
    folder: str,
    drift: DriftConfig,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``centres``, the categorized ``videos`` and a ``history`` of category labels."""
    snapshots = flatten_entries(responses).select(
        "id", "tags", "fetched_at", "response_id", "item_no"
    )
    return start_upserts(snapshots, folder, TABLE_LAYOUTS, drift.changes, trigger)


def read(spark: SparkSession, folder: str, table: str = "history") -> DataFrame:
    """Read one of the stored tables."""
    return KeyedTables(spark, folder, TABLE_LAYOUTS).read(table)


def _get_newer_versions(snapshots: StagedTable, tables: KeyedTables) -> DataFrame:
    """Return each video's latest snapshot, if it is new or newer than the stored ``known`` row."""
    latest_first = [desc("fetched_at"), desc("response_id"), "item_no"]
    valid_tags = sort_array(array_remove(distinct_tags(col("tags")), MISSING_TAG))
    videos = (
        first_per_group(snapshots.frame, ["id"], latest_first)
        .select("id", "fetched_at", "response_id", valid_tags.alias("tags"))
        .withColumn("tags_hash", xxhash64("tags"))
    )
    if not tables.exists("videos"):
        stored_schema = "struct<tags_hash:long,terms:array<string>,category_code:int,distance:double>"
        return videos.withColumn("known", lit(None).cast(stored_schema))
    stored = tables.read("videos", matching=snapshots.select("id").distinct())
    return videos.join(
        stored.selectExpr("id", "struct(*) AS known"), "id", "left"
    ).where(
        "known IS NULL OR (fetched_at, response_id) > (known.fetched_at, known.response_id)"
    )


def _compute_doc_frequency_deltas(videos: DataFrame) -> DataFrame:
    """Return ``term, df`` deltas: +1 for each video's current terms, -1 for its previous terms."""
    signed_terms = videos.selectExpr(
        "stack(2, 1, terms, -1, known.terms) AS (sign, terms)"
    )
    term = explode(array_append(array_distinct("terms"), _VIDEO_COUNT_TERM)).alias(
        "term"
    )
    deltas = signed_terms.where("array_size(terms) > 0").select("sign", term)
    return deltas.groupBy("term").agg(F.sum("sign").alias("df"))


def _summarize_centroids(centroids: DataFrame) -> DataFrame:
    """Return each centroid's label, top words, video count in this batch and distance moved."""
    scored_words = centroids.dropna(subset="word").withColumn(
        "score", expr("bigint(weight * mass)")
    )
    top_words = top_per_group(
        scored_words, ["category_code"], [desc("weight"), "word"], N_TOP_WORDS
    )
    totals = centroids.groupBy("category_code").agg(
        expr("-max(mass) AS precedence"),
        expr("max(n_videos) AS n_videos"),
        expr("sqrt(sum(step * step)) AS shift"),
    )
    candidates = top_words.groupBy("category_code").agg(naming.collect_candidates())
    clusters = stage(totals.join(candidates, "category_code", "left")).frame
    return clusters.join(
        naming.assign_unique_labels(clusters), "category_code"
    ).selectExpr(
        "category_code",
        "category",
        "coalesce(candidates.word, array()) AS top_words",
        "n_videos",
        "shift",
    )
