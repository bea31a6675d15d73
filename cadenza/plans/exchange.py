"""Jobs that move rows between tables and tools: checked history, stacked songs, monthly counts, CSV copies, trial samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.catalog import distinct_history, latest_listeners
from cadenza.operators.columns import conform_columns, repair_ids, sample_rows, unpivot_counts
from cadenza.sources.tables import AUDIO_FEATURES, SCHEMAS, RunTables, load, nan_to_null, work_dir, write_table


def ingest_listening_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every distinct history row with what is wrong with it; accepted and set-aside rows are written apart.

    Under ``out``, ``accepted`` holds the rows without faults and ``quarantine`` the others with their reasons. Both are
    overwritten as a whole, so a rerun after a stop gives the same tables.
    """
    out = out or work_dir(spark, "listening_history")
    known = load(spark, base, "tracks").select("track_id").distinct().withColumn("known", F.lit(True))
    rows = distinct_history(load(spark, base, "history")).join(known, "track_id", "left")
    reasons = F.array_compact(F.array(F.when(F.col("playcount").isNull(), "missing_playcount"),
                                      F.when(F.col("known").isNull(), "unknown_track")))
    checked = rows.select("user_id", "track_id", "playcount", "logged_at", reasons.alias("reasons"))
    checked = RunTables(spark, "checked_history").write(checked, "rows")
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), f"{out}/accepted")
    write_table(checked.where(F.size("reasons") > 0), f"{out}/quarantine")
    accepted = spark.read.parquet(f"{out}/accepted").withColumn("reasons", F.array().cast("array<string>"))
    return accepted.unionByName(spark.read.parquet(f"{out}/quarantine")).select(
        "user_id", "track_id", "playcount", "logged_at", (F.size("reasons") == 0).alias("accepted"), "reasons")


INGEST_LISTENING_HISTORY_SQL = """
SELECT user_id, track_id, playcount, logged_at, playcount IS NOT NULL AND known AS accepted,
  list_filter([CASE WHEN playcount IS NULL THEN 'missing_playcount' END, CASE WHEN NOT known THEN 'unknown_track' END],
              lambda x: x IS NOT NULL) AS reasons
FROM (SELECT DISTINCT *, track_id IN (SELECT track_id FROM tracks) AS known FROM history)"""


def missing_columns(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """(table, missing): which of ``columns`` each table lacks."""
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(name, [c for c in columns if c not in df.columns]) for name, df in tables.items()],
                                 "table string, missing array<string>")


def unified_song_table(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Catalogue tracks and chart songs under one set of columns, null numbers as -1.

    The audio columns that the chart lacks are 0 there. A report of the columns each table lacks is written to ``report_path``.
    """
    tracks, chart = load(spark, base, "tracks"), load(spark, base, "chart")
    catalogue = tracks.select(F.lit("catalogue").alias("source"), F.col("track_id").alias("song_id"), F.col("artist").alias("artist_name"),
                              F.col("name").alias("song_name"), "genre", "year", "playcount", *AUDIO_FEATURES)
    title = F.get(F.split("artist_and_title", " - ", -1), F.lit(1))
    songs = chart.select(F.lit("chart").alias("source"), F.col("row_no").cast("string").alias("song_id"),
                         F.col("artist").alias("artist_name"), title.alias("song_name"), F.col("main_genre").alias("genre"), "year",
                         F.col("streams").alias("playcount"))
    write_table(missing_columns({"catalogue": catalogue, "chart": songs}, catalogue.columns),
                report_path or work_dir(spark, "unified_song_columns"))
    filled = songs.select("*", *[F.lit(0).cast(catalogue.schema[c].dataType).alias(c) for c in AUDIO_FEATURES])
    return catalogue.unionByName(filled).fillna(-1)


UNIFIED_SONG_TABLE_SQL = f"""
SELECT 'catalogue' AS source, track_id AS song_id, artist AS artist_name, name AS song_name, genre, coalesce(year, -1) AS year,
  coalesce(playcount, -1) AS playcount, {', '.join(f'coalesce({c}, -1)' for c in AUDIO_FEATURES)} FROM tracks
UNION ALL SELECT 'chart', row_no::VARCHAR, artist, string_split(artist_and_title, ' - ')[2], main_genre, coalesce(year, -1),
  coalesce(streams, -1), {', '.join('0' for _ in AUDIO_FEATURES)} FROM chart"""


def monthly_listener_plays(spark: SparkSession, base: str) -> DataFrame:
    """Plays of every profiled listener in every month of the history, from a wide user-by-month table.

    Listeners without history get one row with neither month nor plays. The wide table has one column for each month
    that the history covers.
    """
    rows = distinct_history(load(spark, base, "history")).select(
        "user_id", F.coalesce("playcount", F.lit(0)).alias("plays"), F.date_format("logged_at", "yyyy-MM-01").alias("month"))
    months = sorted(r.month for r in rows.select("month").distinct().collect())  # one for each calendar month
    wide = rows.groupBy("user_id").pivot("month", months).agg(F.sum("plays")).fillna(0)
    long = unpivot_counts(wide, ["user_id"], "month", "plays").withColumn("month", F.to_date("month"))
    profiles = latest_listeners(load(spark, base, "listeners")).select("user_id", "region")
    return profiles.join(long, "user_id", "left").select("user_id", "region", "month", "plays")


MONTHLY_LISTENER_PLAYS_SQL = """
WITH h AS (SELECT DISTINCT * FROM history),
m AS (SELECT DISTINCT date_trunc('month', logged_at)::DATE AS month FROM h),
s AS (SELECT user_id, date_trunc('month', logged_at)::DATE AS month, sum(playcount) AS plays FROM h GROUP BY ALL),
g AS (SELECT u.user_id, m.month, coalesce(s.plays, 0)::BIGINT AS plays FROM (SELECT DISTINCT user_id FROM h) u CROSS JOIN m
      LEFT JOIN s ON s.user_id = u.user_id AND s.month = m.month),
p AS (SELECT user_id, arg_max(region, updated_at) AS region FROM (SELECT user_id, updated_at, coalesce(region, '<none>') AS region
      FROM listeners) GROUP BY user_id)
SELECT p.user_id, nullif(p.region, '<none>') AS region, g.month, g.plays FROM p LEFT JOIN g ON g.user_id = p.user_id"""


_NULL = "\\N"  # no text looks like it, since texts have their backslashes doubled


def _one_line(text: F.Column) -> F.Column:
    """Text without line breaks, so that CSV files can be split: backslash escapes for them and for itself."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(out, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _lines_back(text: F.Column) -> F.Column:
    # A doubled backslash is set aside first, so that the letter behind it isn't taken for an escape.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(text.isNotNull(), F.array_join(parts, "\\"))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header: nulls as \\N, line breaks in texts as \\n and \\r."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    (df.select(*[_one_line(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])
     .write.mode("overwrite").options(header=True, escape='"', nullValue=_NULL, ignoreLeadingWhiteSpace=False,
                                      ignoreTrailingWhiteSpace=False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote, with declared types; the files are read in splits."""
    df = spark.read.schema(schema).options(header=True, escape='"', nullValue=_NULL, ignoreLeadingWhiteSpace=False,
                                           ignoreTrailingWhiteSpace=False, mode="FAILFAST", maxCharsPerColumn=-1).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return nan_to_null(df.select(*[_lines_back(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns]))


def catalog_csv_exchange(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The track catalogue written as CSV files and read back from them alone."""
    path = write_csv(load(spark, base, "tracks"), out or work_dir(spark, "catalogue_csv"))
    return read_csv(spark, path, SCHEMAS["tracks"])


CATALOG_CSV_EXCHANGE_SQL = "SELECT * FROM tracks"


def sample_tracks(spark: SparkSession, base: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` catalogue rows drawn uniformly without replacement, the same for one seed however the table is stored."""
    tracks = load(spark, base, "tracks")
    return sample_rows(tracks, n, tracks.columns, seed)


_EMPTY = "\x00"  # stands for quoted empty text while a file is read, as Spark takes both that and nothing for null
_BROKEN = "__broken"


def import_songs(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """(music_id, song_name, artist_name, year, playcount) of every whole record in delivered CSV files.

    The files have the header "Track ID,Title,Artist,Year,Streams"; other headers are an error. Quoted fields may hold commas, quotes
    and line breaks. Numbers that can't be read become null. If ids repeat, all are replaced by the hash of the title. Records with
    missing fields go to the table ``out``/quarantine with their text.
    """
    out = out or work_dir(spark, "imported_songs")
    names = {"Track ID": "music_id", "Title": "song_name", "Artist": "artist_name", "Year": "year", "Streams": "playcount"}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*names, _BROKEN)])
    rows = spark.read.schema(schema).options(
        header=True, enforceSchema=False, multiLine=True, escape='"', emptyValue=_EMPTY, maxCharsPerColumn=-1, ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord=_BROKEN).csv(path)
    rows = spark.read.parquet(write_table(conform_columns(rows, rename=names), f"{out}/records"))
    write_table(rows.where(F.col(_BROKEN).isNotNull()).select(F.col(_BROKEN).alias("record")), f"{out}/quarantine")
    whole = rows.where(F.col(_BROKEN).isNull())
    texts = [F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in ("music_id", "song_name", "artist_name")]
    return repair_ids(whole.select(*texts, F.col("year").try_cast("int").alias("year"), F.col("playcount").try_cast("bigint").alias("playcount")),
                      "music_id", "song_name")
