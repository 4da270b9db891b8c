"""Streaming jobs over arriving files, each restartable from its checkpoint.

Each ``run_*`` function processes the files available at its source folder from the
position recorded in ``checkpoint_dir`` and stops; calling it again after more files
arrive continues where it left off, without loss or double counting. Running counts and
sums live in Spark's state store (use the RocksDB provider for large state), and each
micro-batch's output is written idempotently (see ``state_log``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.functions.rounding import half_up_mean
from tablewright.operators.orders import dedupe_lines
from tablewright.operators.ratings import title_means
from tablewright.operators.sinks import exists
from tablewright.streaming.state_log import batch_writer, latest_by_key, run_available

ORDER_LINE_SCHEMA = "order_id bigint, product_id bigint, add_to_cart_order int, reordered_by_user boolean"


def _lines_stream(spark: SparkSession, source_dir: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files)
        .load(source_dir)
        .withColumnRenamed("value", "line")
    )


def _parquet_stream(spark: SparkSession, source_dir: str, schema: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


# Order lines -------------------------------------------------------------------------


def run_product_counts(spark: SparkSession, source_dir: str, out_dir: str, max_files: int = 1) -> None:
    """Running count of order lines per product over arriving Parquet files."""
    counts = (
        _parquet_stream(spark, source_dir, ORDER_LINE_SCHEMA, max_files)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(os.path.join(out_dir, "counts")))
    run_available(writer, os.path.join(out_dir, "_checkpoint"))


def product_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``(product_id, line_count)``."""
    return latest_by_key(spark, os.path.join(out_dir, "counts"), ["product_id"], "product_id bigint, line_count bigint")


def run_order_line_ingest(spark: SparkSession, source_dir: str, out_dir: str, max_files: int = 1) -> None:
    """Append the order lines of arriving Parquet files to the log of the line table.

    Repeats are settled when the table is read (:func:`ingested_order_lines`): neither a
    repeated line nor a replayed file changes a smallest position, so no running state
    of all lines seen is needed.
    """
    lines = _parquet_stream(spark, source_dir, ORDER_LINE_SCHEMA, max_files)
    writer = lines.writeStream.foreachBatch(batch_writer(os.path.join(out_dir, "lines")))
    run_available(writer, os.path.join(out_dir, "_checkpoint"))


def ingested_order_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated line table as of the last processed file: per (order, product) the
    smallest non-null cart position and the reorder flag of a row at that position."""
    log = os.path.join(out_dir, "lines")
    if not exists(spark, log):
        return spark.createDataFrame([], ORDER_LINE_SCHEMA)
    return dedupe_lines(spark.read.parquet(log))


def write_line_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compact the log of arrived lines into a new version of the line table (one row per
    order and product) under ``out_dir/line_table`` and return it."""
    target = os.path.join(out_dir, "line_table", f"v-{uuid.uuid4().hex[:12]}")
    ingested_order_lines(spark, out_dir).write.parquet(target)
    return spark.read.parquet(target)


# Ratings ------------------------------------------------------------------------------


def run_rating_totals(
    spark: SparkSession, source_dir: str, out_dir: str, link_lines: DataFrame | None = None, max_files: int = 1
) -> None:
    """Running exact sum and count of accepted ratings per movie over arriving line files.

    With ``link_lines``, every micro-batch also publishes the current title averages to
    ``out_dir/published/batch_id=<n>`` (a complete table per micro-batch, see
    :func:`published_title_ratings`).
    """
    parsed = L.enrichment_ratings(_lines_stream(spark, source_dir, max_files))
    totals = (
        L.accepted(parsed)
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings"))
    )
    write_totals = batch_writer(os.path.join(out_dir, "totals"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, batch_id)
        if link_lines is not None:
            target = os.path.join(out_dir, "published", f"batch_id={batch_id}")
            current_title_ratings(spark, out_dir, link_lines).write.mode("append").parquet(target)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    run_available(writer, os.path.join(out_dir, "_checkpoint"))


def published_title_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published table of title averages (``title_id, ratings, movielens_rating``)."""
    folder = os.path.join(out_dir, "published")
    if not exists(spark, folder):
        return spark.createDataFrame([], "title_id string, ratings bigint, movielens_rating double")
    rows = spark.read.parquet(folder)
    newest = rows.agg(F.max("batch_id"))
    return (
        rows.filter(F.col("batch_id") == newest.scalar())
        .select("title_id", "ratings", "movielens_rating")
        .distinct()
    )


def current_title_ratings(spark: SparkSession, out_dir: str, link_lines: DataFrame) -> DataFrame:
    """``(title_id, ratings, movielens_rating)`` from the running totals: each reached title
    gets its linked movie's mean (highest movie id if several), rounded half up."""
    totals = latest_by_key(
        spark, os.path.join(out_dir, "totals"), ["movie_id"], "movie_id bigint, total decimal(38,6), ratings bigint"
    )
    means = totals.select("movie_id", "ratings", half_up_mean(F.col("total"), F.col("ratings")).alias("mean"))
    return title_means(means, L.links(link_lines)).select(
        "title_id", "ratings", F.col("mean").alias("movielens_rating")
    )


def run_hourly_rating_counts(
    spark: SparkSession, source_dir: str, out_dir: str, lateness: str | None = None, max_files: int = 1
) -> None:
    """Ratings per hour of event time over arriving line files.

    Hour windows are bounded by the time span, not by the data volume, so the running
    counts are kept for every window and no line is ever dropped as late; each
    micro-batch writes the windows it changed (see ``state_log``). With ``lateness``
    set, Spark's event-time watermark also closes windows that far behind the largest
    time seen and drops lines arriving after that.
    """
    clean = L.clean_ratings(_lines_stream(spark, source_dir, max_files))
    if lateness:
        clean = clean.withWatermark("rated_at", lateness)
    hourly = (
        clean.groupBy(F.window("rated_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
        .select(F.col("w.start").alias("window_start"), "ratings", "rating_sum")
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(batch_writer(os.path.join(out_dir, "windows")))
    run_available(writer, os.path.join(out_dir, "_checkpoint"))


def hourly_rating_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``(window_start, ratings, mean_rating)`` of every hour with ratings."""
    rows = latest_by_key(
        spark, os.path.join(out_dir, "windows"), ["window_start"], "window_start timestamp, ratings bigint, rating_sum double"
    )
    return rows.select("window_start", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


# Tags ---------------------------------------------------------------------------------


def run_title_tag_inserts(
    spark: SparkSession, source_dir: str, link_lines: DataFrame, out_dir: str, max_files: int = 1
) -> None:
    """Insert each new (title_id, tag) pair once as tag lines arrive.

    Pairs are deduplicated in state across micro-batches; each micro-batch also skips
    pairs already in the table (from earlier batches) and appends its new pairs under its
    own batch id, so a replayed micro-batch can only repeat its own pairs, which readers
    of the table collapse.
    """
    links = L.links(link_lines).select("movie_id", "title_id").distinct()
    pairs = (
        L.movie_tags(_lines_stream(spark, source_dir, max_files))
        .join(links, "movie_id")
        .select("title_id", "tag")
        .dropDuplicates(["title_id", "tag"])
    )
    table = os.path.join(out_dir, "title_tags")

    def insert(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table, f"batch_id={batch_id}")
        if exists(spark, table):
            existing = spark.read.parquet(table).filter(F.col("batch_id") != batch_id)
            batch = batch.join(existing.select("title_id", "tag"), ["title_id", "tag"], "left_anti")
        batch.write.mode("append").parquet(target)

    writer = pairs.writeStream.outputMode("append").foreachBatch(insert)
    run_available(writer, os.path.join(out_dir, "_checkpoint"))


def title_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    """The title tag table written by the stream."""
    table = os.path.join(out_dir, "title_tags")
    if not exists(spark, table):
        return spark.createDataFrame([], "title_id string, tag string")
    return spark.read.parquet(table).select("title_id", "tag").distinct()
