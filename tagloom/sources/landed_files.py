"""Read and parse landed JSON files, from a table of file bodies or a nested directory.

Each file is accepted or rejected as a whole, and a malformed file never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tagloom import filesystem
from tagloom.functions.documents import (
    get_parse_failure_reason,
    parse_document,
    has_error_field,
)
from tagloom.functions.evaluation import evaluate_once
from tagloom.sources import tables
from tagloom.sources.schemas import SEARCH_PAYLOAD_SCHEMA, VIDEO_PAYLOAD_SCHEMA

MAX_FILES_PER_BATCH = 100_000


def load_files(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Load ``search_files`` or ``video_files`` from an input directory.

    Reads the table ``NAME.parquet`` if it exists, otherwise the files under the directory ``NAME``.
    """
    if filesystem.exists(spark, f"{input_dir}/{name}.parquet"):
        return tables.load(spark, input_dir, name)
    return read_folder(spark, f"{input_dir}/{name}")


def read_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read a directory's files as ``file_id, file_path, landed_at, body``.

    The ID is a hash of the path. Empty and hidden files are included with a null body.
    """
    binary_df = spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True)
    return _to_file_records(binary_df).unionByName(
        _find_unread_files(binary_df, landing_dir)
    )


def list_skipped_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``read_folder`` rows for files that Spark's batch and streaming readers skip."""
    return _find_unread_files(
        spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True),
        landing_dir,
    )


def watch_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream landed files, except those in ``list_skipped_files``. Files must land atomically."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
    return _to_file_records(
        reader.load(landing_dir, "binaryFile", schema, recursiveFileLookup=True)
    )


def parse_search_files(files_df: DataFrame) -> DataFrame:
    """Parse search files, adding ``payload`` (the file's single page, or null) and ``status``."""
    # An error response also matches the page schema: it parses as a page without items.
    is_error = is_accepted() & has_error_field(col("body"))
    status = when(is_error, "error").otherwise(col("status"))
    return _parse_json_files(files_df, "payload", SEARCH_PAYLOAD_SCHEMA).withColumn(
        "status", status
    )


def parse_video_files(files_df: DataFrame) -> DataFrame:
    """Parse video files, adding ``responses`` (the file's response array, or null) and ``status``."""
    return _parse_json_files(files_df, "responses", ArrayType(VIDEO_PAYLOAD_SCHEMA))


def explode_responses(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed video files to one row per response: 1-based ``response_no`` and ``payload``.

    With ``keep_empty``, a file without responses keeps one row in which both columns are null.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [
        name for name in parsed_df.columns if name not in ("body", "responses")
    ]
    responses_df = parsed_df.select(
        *passthrough_cols, explode_fn("responses").alias("response_no", "payload")
    )
    return responses_df.withColumn("response_no", col("response_no") + 1)


def is_accepted() -> Column:
    """Return a predicate that is true for accepted files."""
    return col("status") == "ok"


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id, file_path, reason`` for the files to quarantine."""
    rejected_df = parsed_df.where(~is_accepted())
    return rejected_df.select("file_id", "file_path", col("status").alias("reason"))


def _to_file_records(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
        lit(False).alias("is_hidden"),
    )


def _find_unread_files(binary_df: DataFrame, landing_dir: str) -> DataFrame:
    """Find files in the directory listing that the scan skipped. ``landed_at`` is the current time."""
    spark = binary_df.sparkSession
    jvm = binary_df.sparkSession._jvm

    def create_paths_df(paths) -> DataFrame:
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        return DataFrame(
            spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
        )

    # Spark's file listing is already in the JVM, so build the DataFrame without copying it to Python.
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        binary_df._jdf.inputFiles()
    )
    decoded_path = url_decode(replace("value", lit("+"), lit("%2B")))
    visible_df = create_paths_df(input_files).select(decoded_path, lit(False))
    hidden_df = create_paths_df(
        list(filesystem.list_hidden_files(spark, landing_dir))
    ).select("value", lit(True))
    all_files_df = visible_df.union(hidden_df).toDF("path", "is_hidden")
    all_files_df = all_files_df.withColumn(
        "path", regexp_replace("path", r"^(\w+):///", "$1:/")
    )
    return all_files_df.join(binary_df.select("path"), "path", "left_anti").selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_path",
        "current_timestamp() AS landed_at",
        "string(NULL) AS body",
        "is_hidden",
    )


def _parse_json_files(
    files_df: DataFrame, output_col: str, schema: DataType
) -> DataFrame:
    body = col("body")
    parsed_df = files_df.select(
        "*", evaluate_once(parse_document(body, schema)).alias(output_col)
    )
    status = when(col(output_col).isNotNull(), "ok")
    if "is_hidden" in files_df.columns:
        status = status.when(col("is_hidden"), "hidden")
    return parsed_df.withColumn(
        "status", status.otherwise(get_parse_failure_reason(body))
    ).drop("is_hidden")
