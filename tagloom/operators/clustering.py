"""Cluster tags into categories and evaluate cluster quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tagloom.functions.words import WordRules
from tagloom.operators import centres as centre_ops
from tagloom.operators import kmeans, naming, tokens
from tagloom.operators.centres import Centroids, build_slot_array
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.metrics import tag_totals
from tagloom.scaling.actions import collect_bounded
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import cached, stage
from tagloom.scaling.skew import skew_join


@dataclass(frozen=True)
class ClusteringResult:
    """The output tables of a clustering run.

    ``members`` holds the clustered rows with their ``category_code`` and ``category``. ``centres``
    has ``category_code, term, weight``, and ``labels`` has one row per code. ``of_videos`` has the
    distinct ``id, category_code, category``.
    """

    members: DataFrame
    centres: DataFrame
    labels: DataFrame
    of_videos: DataFrame


def categorize_stems(
    videos: DataFrame, rules: WordRules, options: KMeansOptions
) -> ClusteringResult:
    """Cluster each video's stems individually, so a video can belong to several categories."""
    stems = stage(tokens.stems(videos, rules)).frame
    points, centres = fit_stems(stems, [options.k], options).best()
    # Nearly all stems are rare and stay in cluster 0. Excluding them keeps the lookup table small.
    cluster_lookup = points.where("category_code != 0").selectExpr(
        "id AS point", "category_code"
    )
    assignments = skew_join(
        stems.withColumn("point", _stem_point_id()), cluster_lookup, ["point"], "left"
    )
    by_video = stage(
        naming.group_by_video(assignments.fillna({"category_code": 0}))
    ).frame
    code = explode(array_distinct("rows.category_code")).alias("category_code")
    members = by_video.select("id", inline("rows"))
    video_categories = by_video.select("id", code)
    return _build_clustering_result(
        members, video_categories, naming.label_grouped_assignment(by_video), centres
    )


def categorize_whole(
    videos: DataFrame, rules: WordRules, options: KMeansOptions
) -> ClusteringResult:
    """Cluster the TF-IDF vectors of whole tag lists, so each video gets one category."""
    videos = stage(videos.select("id", "tags")).frame
    members, centres = kmeans.cluster_vectors(
        tokens.compute_tfidf(videos, rules), options
    ).best()
    clustered_videos = videos.join(members, "id")
    labels = naming.labels(
        tokens.stems(clustered_videos, rules, ["id", "category_code"])
    )
    return _build_clustering_result(
        members, members.select("id", "category_code"), labels, centres
    )


def cluster_tags(
    videos: DataFrame, rules: WordRules, options: KMeansOptions
) -> DataFrame:
    """Cluster the distinct tags by their text, treating each tag as one document."""
    # The id is repeated for every term, so use a hash instead of the possibly long tag.
    tags = stage(tag_totals(videos.select("tags")).withColumn("id", md5("tag")))
    vectors = tokens.compute_tfidf(
        tags.spread("id").selectExpr("id", "array(tag) AS tags"), rules
    )
    members, _ = kmeans.cluster_vectors(vectors, options).best()
    return tags.frame.join(members, "id").drop("id")


def fit_stems(
    stems: DataFrame, k_values: Sequence[int], options: KMeansOptions
) -> kmeans.KMeansFits:
    """Fit k-means for each k and initialization, merging equal stems into one count-weighted point."""
    counts = stems.groupBy(_stem_point_id().alias("stem")).agg(
        count("*").alias("copies")
    )
    points = stage(counts).spread("stem").withColumn("weight", centre_ops.stem_weight())
    points = points.selectExpr(
        "stem AS id", "stem AS term", "weight", "true AS is_first", "copies"
    )
    k_per_fit = [k for k in k_values for _ in range(options.n_starts)]
    initial_members = _init_stem_clusters(points, k_values, options)
    return kmeans.run_lloyd(points, initial_members, k_per_fit, options.max_iterations)


def compute_elbow_costs(
    stems: DataFrame, k_values: Sequence[int], options: KMeansOptions
) -> DataFrame:
    """Cluster the stems for each k and return ``k, n_rows, cost``. All fits share the same passes."""
    members = fit_stems(stems, k_values, options).members
    fit_costs = members.groupBy("fit").agg(
        F.sum("copies").alias("n_rows"), expr("sum(copies * distance) AS cost")
    )
    k = get(lit(list(k_values)), expr(f"int(fit DIV {options.n_starts})")).alias("k")
    return fit_costs.groupBy(k, "n_rows").agg(F.min("cost").alias("cost")).orderBy("k")


def compute_silhouettes(vectors: DataFrame, centres: Centroids) -> DataFrame:
    """Assign vectors to centroids and return each cluster's size, mean silhouette and cost.

    No pairwise distances are needed: a point's mean squared distance to the members of a cluster
    equals its squared distance to the cluster mean plus the cluster's variance.
    """
    with centre_ops.persist_points(centre_ops.vectors_to_points(vectors)) as points:
        assignments = centre_ops.measure(points, centres).selectExpr(
            "id", "nearest AS slot"
        )
        with cached(assignments):
            # Materialize both caches now, or each side of the join would compute the points.
            assignments.count()
            # A point's slot is co-partitioned with its terms, so the join needs no shuffle.
            slots = assignments.dropna().hint("shuffle_hash")
            means = centre_ops.means(points.join(slots, "id"), centres.codes)
            point_distances = stage(
                centre_ops.measure(points, means)
                .join(slots, "id")
                .select("slot", "distances"),
                sizes=build_slot_array("count_if(slot = {slot})", centres.slots),
                variances=build_slot_array(
                    "avg(if(slot = {slot}, distances[slot], NULL))", centres.slots
                ),
            )
    slot = col("slot")
    cluster_size = lit(point_distances.measures["sizes"])[slot]
    variances = lit(point_distances.measures["variances"]).cast("array<double>")
    mean_distances = zip_with(
        "distances", variances, lambda distance, variance: distance + variance
    )
    intra_dist = try_divide(mean_distances[slot] * cluster_size, cluster_size - 1)
    inter_dist = array_min(F.filter(mean_distances, lambda _, index: index != slot))
    is_defined = greatest(intra_dist, inter_dist) > centre_ops.TIE_TOLERANCE
    silhouette = zeroifnull(
        when(is_defined, (inter_dist - intra_dist) / greatest(intra_dist, inter_dist))
    )
    return point_distances.frame.groupBy(
        centres.code_of("slot").alias("category_code")
    ).agg(
        count("*").alias("n_videos"),
        avg(silhouette).alias("silhouette"),
        expr("sum(distances[slot]) AS cost"),
    )


def _build_clustering_result(
    members: DataFrame,
    video_categories: DataFrame,
    labels: DataFrame,
    centres: DataFrame,
) -> ClusteringResult:
    staged_labels = stage(labels)

    def join_labels(df: DataFrame) -> DataFrame:
        return skew_join(df, staged_labels, ["category_code"], "left").select(
            *df.columns, "category"
        )

    return ClusteringResult(
        join_labels(members),
        centres,
        staged_labels.frame,
        join_labels(video_categories),
    )


def _stem_point_id() -> Column:
    """Return a stem's point id. All one-letter stems map to the origin, with the empty string as id."""
    return expr("if(length(stem) > 1, stem, '')")


def _init_stem_clusters(
    points: DataFrame, k_values: Sequence[int], options: KMeansOptions
) -> DataFrame:
    """Replicate the points per ``fit``, giving k - 1 seed stems their own ``slot`` and the rest slot 0.

    Distinct stems are equidistant, so k-means++ reduces to sampling them in proportion to their
    counts. The first initialization takes the most frequent stems instead of sampling.
    """
    start = explode(lit(list(range(options.n_starts))))
    uniform = (pmod(xxhash64("id", "start", lit(options.seed)), lit(2**40)) + 1) / 2**40
    exponential = when(col("start") > 0, -log(uniform)).otherwise(1)
    order = [desc("weight"), exponential / col("copies"), "id"]
    samples = top_per_group(
        points.withColumn("start", start), ["start"], order, max(k_values)
    )
    seed_ids: list[list[str]] = [[] for _ in range(options.n_starts)]
    sampled_rows = collect_bounded(samples, options.n_starts * max(k_values), "draws")
    for row in sorted(sampled_rows, key=itemgetter("place")):
        seed_ids[row.start].append(row.id)

    start_seed_ids = lit(seed_ids).cast("array<array<string>>")[col("start")]
    seed_rank = array_position(start_seed_ids, col("id")).cast("int")
    replicated = points.withColumn("start", start).withColumn("place", seed_rank)
    return replicated.select(
        "*", posexplode(lit(list(k_values))).alias("k_position", "k")
    ).selectExpr(
        *points.columns,
        f"k_position * {options.n_starts} + start AS fit",
        "if(place < k, place, 0) AS slot",
    )
