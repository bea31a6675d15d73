"""Publishing jobs: validated catalogue, cleaned listening export and the wide user-track table.

Each job writes its result as Parquet under a folder it is given (by default a folder for
the job under the shared ``spark.checkpoint.dir``) and returns the written table read back.
Writes use ``overwrite`` through Spark's commit protocol, so a rerun after a stop replaces
a partial attempt with the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ids import sha256_hex
from cadenza.operators import cleaning
from cadenza.operators.catalog import catalogue_view, distinct_history, latest_listeners
from cadenza.plans.cleaning import pseudonymize
from cadenza.plans.taste import CATALOGUE_CTE_SQL
from cadenza.sources.tables import AUDIO_FEATURES, SCHEMAS, UNIT_7, load, work_dir, write_table

TRACK_COLUMNS = [f.name for f in SCHEMAS["tracks"].fields]


def track_checks() -> list[tuple[str, Column]]:
    """Row checks of the catalogue: (check name, condition that holds for a valid row)."""
    checks = [(f"{c}_in_unit_range", F.col(c).isNull() | F.col(c).between(0.0, 1.0)) for c in UNIT_7]
    checks += [
        ("tempo_positive", F.col("tempo").isNull() | (F.col("tempo") > 0)),
        ("duration_positive", F.col("duration_ms").isNull() | (F.col("duration_ms") > 0)),
        ("year_in_range", F.col("year").isNull() | F.col("year").between(1900, 2025)),
    ]
    return checks


def validate_tracks(tracks: DataFrame) -> DataFrame:
    """Distinct catalogue rows with ``failed_checks``: names of the checks the row fails (empty when valid)."""
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in track_checks()]), lambda x: x.isNotNull())
    return tracks.dropDuplicates().withColumn("failed_checks", failed)


def ingest_track_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validated catalogue: distinct valid rows written as a table; failing rows go to a quarantine table.

    The checked rows are written once (``checked``) and both outputs are split from that
    copy, so the catalogue is read and de-duplicated once however many outputs follow.
    """
    out = out or work_dir(spark, "track_catalog")
    checked_path = write_table(validate_tracks(load(spark, base, "tracks")), f"{out}/checked")
    checked = spark.read.parquet(checked_path)
    write_table(checked.where(F.size("failed_checks") > 0), f"{out}/quarantine")
    clean_path = write_table(checked.where(F.size("failed_checks") == 0).select(*TRACK_COLUMNS), f"{out}/catalog")
    return spark.read.parquet(clean_path)


INGEST_TRACK_CATALOG_SQL = f"""
SELECT DISTINCT * FROM tracks WHERE
  {' AND '.join(f"({c} IS NULL OR {c} BETWEEN 0 AND 1)" for c in UNIT_7)}
  AND (tempo IS NULL OR tempo > 0) AND (duration_ms IS NULL OR duration_ms > 0)
  AND (year IS NULL OR year BETWEEN 1900 AND 2025)"""

EXPORT_COLUMNS = ["user_key", "music_id", "artist_id", "music", "artist_name", "genre", "age", "plays", "duration",
                  "release_year", "time_signature"]


def clean_export(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct export rows re-keyed by hashes, with placeholder genres filled from the lookup.

    Tracks and artists are keyed by the SHA-256 of their title and name, users by the
    SHA-256 of their rank among distinct user ids; the lookup is reduced to one genre per
    (title, artist) before the join, so it never changes the row count.
    """
    filled = cleaning.backfill_genres(raw, lookup)
    users = pseudonymize(raw.select("user_id"))
    return (filled.join(users, "user_id")
            .select(F.col("user_key"), sha256_hex(F.col("music")).alias("music_id"),
                    sha256_hex(F.col("artist_name")).alias("artist_id"), *EXPORT_COLUMNS[3:]))


def clean_listening_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaned listening export, written as a table and read back."""
    out = out or work_dir(spark, "listening_export")
    df = clean_export(load(spark, base, "listening_raw"), load(spark, base, "genre_lookup"))
    return spark.read.parquet(write_table(df, f"{out}/clean"))


CLEAN_LISTENING_EXPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM listening_raw),
u AS (SELECT user_id, sha256(CAST(row_number() OVER (ORDER BY user_id) AS VARCHAR)) AS user_key
      FROM (SELECT DISTINCT user_id FROM listening_raw)),
l AS (SELECT music, artist_name, min(CASE WHEN service_genre <> 'Unknown' THEN service_genre END) AS sg
      FROM genre_lookup GROUP BY music, artist_name)
SELECT u.user_key, sha256(r.music) AS music_id, sha256(r.artist_name) AS artist_id, r.music, r.artist_name,
  CASE WHEN r.genre IS NULL OR r.genre IN ('Unknown', 'Other') THEN coalesce(l.sg, 'Unknown') ELSE r.genre END AS genre,
  r.age, r.plays, r.duration, r.release_year, r.time_signature
FROM r JOIN u USING (user_id) LEFT JOIN l ON r.music = l.music AND r.artist_name = l.artist_name"""

WIDE_TRACK_COLUMNS = ["name", "artist", "tags", "genre", "year", "duration_ms", *AUDIO_FEATURES]
WIDE_LISTENER_COLUMNS = ["age", "gender", "region", "country", "monthly_hours"]
WIDE_COLUMNS = ["track_id", "user_id", "playcount", *WIDE_TRACK_COLUMNS, *WIDE_LISTENER_COLUMNS]


def pair_plays(history: DataFrame) -> DataFrame:
    """Summed plays of distinct rows per (track, user)."""
    return distinct_history(history).groupBy("track_id", "user_id").agg(F.sum("playcount").alias("playcount"))


def complete_dataset(history: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Summed plays per (track, user) with catalogue attributes (left) and the latest profile (inner).

    History dealt out by user serves the sums and the profiles alike; the long catalogue texts come last, so that no
    join has to move them.
    """
    catalogue = catalogue_view(tracks).select("track_id", *WIDE_TRACK_COLUMNS)
    people = latest_listeners(listeners).select("user_id", *WIDE_LISTENER_COLUMNS)
    plays = (history.repartition("user_id").dropDuplicates().groupBy("track_id", "user_id")
             .agg(F.sum("playcount").alias("playcount")))
    return plays.join(people, "user_id", "inner").join(catalogue, "track_id", "left").select(*WIDE_COLUMNS)


def user_bucket(user_id: Column, buckets: int) -> Column:
    """Folder bucket of a user: reading one user's rows touches one bucket folder."""
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def build_complete_dataset(spark: SparkSession, base: str, out: str | None = None, buckets: int = 64,
                           files: int | None = None) -> DataFrame:
    """Wide user-track table, written in ``buckets`` user folders, each file sorted by user_id.

    Folders are a fixed number of hash buckets rather than one per user, so the folder count
    does not grow with the users. Rows are range-partitioned on (bucket, user, track) into
    ``files`` tasks (the shuffle partition count by default), so the write is as parallel
    as any shuffle, a bucket spreads over several files, and even a user with a large share
    of the rows is split; sorted files give row-group statistics that let a single-user
    read skip most of its folder.
    """
    out = out or work_dir(spark, "complete_dataset")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    wide = complete_dataset(load(spark, base, "history"), load(spark, base, "tracks"), load(spark, base, "listeners"))
    bucketed = (wide.withColumn("user_bucket", user_bucket(F.col("user_id"), buckets))
                .repartitionByRange(files, "user_bucket", "user_id", "track_id")
                .sortWithinPartitions("user_bucket", "user_id", "track_id"))
    path = write_table(bucketed, f"{out}/wide", partition_by=["user_bucket"])
    return spark.read.parquet(path).select(*WIDE_COLUMNS)


def read_user_rows(spark: SparkSession, path: str, user_id: str, buckets: int = 64) -> DataFrame:
    """One user's rows of a written wide table, reading only that user's bucket folder."""
    wide = spark.read.parquet(path)
    bucket = spark.range(1).select(user_bucket(F.lit(user_id), buckets)).first()[0]
    return wide.where((F.col("user_bucket") == bucket) & (F.col("user_id") == user_id)).select(*WIDE_COLUMNS)


BUILD_COMPLETE_DATASET_SQL = f"""
WITH {CATALOGUE_CTE_SQL},
p AS (SELECT track_id, user_id, sum(playcount) AS playcount FROM (SELECT DISTINCT * FROM history)
      GROUP BY track_id, user_id),
lp AS (SELECT * FROM listeners QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)
SELECT p.track_id, p.user_id, p.playcount, {', '.join('c.' + c for c in WIDE_TRACK_COLUMNS)},
  {', '.join('lp.' + c for c in WIDE_LISTENER_COLUMNS)}
FROM p LEFT JOIN cat c ON p.track_id = c.track_id JOIN lp ON p.user_id = lp.user_id"""
