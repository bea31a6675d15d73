"""Streaming play totals over history files as they arrive.

Each job is a stateful streaming aggregation without a watermark, so rows that arrive
late (days behind others) still update their own user or day cell. Each micro-batch adds its
changed cells to a change log, and the end of a run merges what is new there into a versioned
totals table by key, the batch id deciding which version of a cell is newest. The streaming
checkpoint holds the offsets and the aggregation state, so a restart resumes after the last
committed batch; a batch that is replayed after a failure logs the same cells again, which
the merge absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.genres import primary_genre
from cadenza.operators.catalog import catalogue_view
from cadenza.operators.upsert import merge_latest
from cadenza.sources.tables import SCHEMAS, path_exists, read_latest_version


def history_stream(spark: SparkSession, folder: str, pattern: str = "history*.parquet",
                   files_per_trigger: int = 1000) -> DataFrame:
    """History files in ``folder`` read as a stream, oldest file first."""
    return (spark.readStream.schema(SCHEMAS["history"]).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", "false").parquet(folder))


def user_totals(stream: DataFrame) -> DataFrame:
    """Per user: rows, plays (null as 0), first and last logged_at."""
    return stream.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("playcount"), F.lit(0)).cast("bigint").alias("plays"),
        F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"))


def daily_track_cells(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows and plays per (track_id, day), distinct listeners per (track_id, day)) as two streaming aggregates.

    Distinct listeners come from a streaming de-duplication of (track, day, user) followed by a
    count, because a distinct count is not available as a streaming aggregate.
    """
    dated = stream.withColumn("day", F.to_date(F.col("logged_at")))
    volume = dated.groupBy("track_id", "day").agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("playcount"), F.lit(0)).cast("bigint").alias("plays"))
    listeners = (dated.select("track_id", "day", "user_id").dropDuplicates(["track_id", "day", "user_id"])
                 .groupBy("track_id", "day").agg(F.count("*").alias("listeners")))
    return volume, listeners


def run_into_table(aggregate: DataFrame, key: list[str], table_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate over all available input and bring the table at ``table_path`` up to date.

    The table is rewritten once a run, not once a batch. Without any input it is empty.
    """
    spark, log = aggregate.sparkSession, f"{table_path}/changes"

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{log}/batch_id={batch_id}")

    query = (aggregate.writeStream.outputMode("update").foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    table = read_latest_version(spark, table_path)
    if path_exists(spark, log):
        merged = -1 if table is None else table.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        fresh = spark.read.schema(T.StructType([*aggregate.schema, T.StructField("batch_id", T.LongType())])).parquet(log)
        fresh = fresh.where(F.col("batch_id") > merged)
        if table is None or not fresh.isEmpty():
            table = merge_latest(fresh, table_path, key, "batch_id")
    return spark.createDataFrame([], aggregate.schema) if table is None else table.drop("batch_id")


def user_play_totals(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                     pattern: str = "history*.parquet") -> DataFrame:
    """Bring the per-user totals table up to date with every history file in ``folder``."""
    return run_into_table(user_totals(history_stream(spark, folder, pattern)), ["user_id"], table_path, checkpoint)


def daily_track_plays(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                      pattern: str = "history*.parquet") -> DataFrame:
    """Bring the per-(track, day) table up to date: rows, plays and distinct listeners."""
    volume, listeners = daily_track_cells(history_stream(spark, folder, pattern))
    key = ["track_id", "day"]
    vol = run_into_table(volume, key, f"{table_path}/volume", f"{checkpoint}/volume")
    lis = run_into_table(listeners, key, f"{table_path}/listeners", f"{checkpoint}/listeners")
    return vol.join(lis, key).select("track_id", "day", "rows", "plays", "listeners")


def genre_shares(spark: SparkSession, folder: str, tracks: DataFrame, table_path: str, checkpoint: str,
                 pattern: str = "history*.parquet") -> DataFrame:
    """Bring the per-(user, genre family) table up to date: plays, share of the user's plays, last logged_at.

    The table keeps plays; shares follow from the current totals, so a new row changes one cell and not all of a user's.
    """
    families = catalogue_view(tracks).select("track_id", primary_genre(F.col("tags"), "unknown").alias("family"))
    counted = history_stream(spark, folder, pattern).where("playcount is not null").join(families, "track_id")
    cells = counted.groupBy("user_id", "family").agg(F.sum("playcount").alias("plays"), F.max("logged_at").alias("last_logged_at"))
    table = run_into_table(cells, ["user_id", "family"], table_path, checkpoint).where("plays > 0")
    totals = table.groupBy("user_id").agg(F.sum("plays").alias("total"))
    return table.join(totals, "user_id").select(
        "user_id", "family", "plays", (F.lit(100.0) * F.col("plays") / F.col("total")).alias("share"), "last_logged_at")
