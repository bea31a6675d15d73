"""Reading and writing the music tables.

Every table has a declared schema; nothing is inferred. Doubles stored as NaN are read
as NULL so that comparisons and aggregates follow SQL null rules.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIO_FEATURES: list[str] = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]
# The 11 modelled features (all audio columns but time_signature).
AUDIO_11: list[str] = AUDIO_FEATURES[:-1]
# The 9 continuous features used for similarity and preprocessing.
CONTINUOUS_9: list[str] = [
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]
# The 7 features that live in [0, 1].
UNIT_7: list[str] = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
]
# The 6 exploration features.
EXPLORE_6: list[str] = ["danceability", "energy", "acousticness", "instrumentalness", "valence", "tempo"]

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIO_FIELDS = [(c, _I if c in ("key", "mode", "time_signature") else _D) for c in AUDIO_FEATURES]

SCHEMAS: dict[str, T.StructType] = {
    "tracks": _schema(
        ("track_id", _S), ("name", _S), ("artist", _S), ("preview_url", _S), ("external_id", _S),
        ("tags", _S), ("genre", _S), ("year", _I), ("duration_ms", _L), ("playcount", _L), *_AUDIO_FIELDS),
    "history": _schema(("user_id", _S), ("track_id", _S), ("playcount", _L), ("logged_at", _TS)),
    "chart": _schema(
        ("row_no", _L), ("artist_and_title", _S), ("artist", _S), ("streams", _L), ("daily", _D),
        ("year", _I), ("genres", _S), ("main_genre", _S), ("first_genre", _S), ("second_genre", _S),
        ("third_genre", _S)),
    "listening_raw": _schema(
        ("user_id", _S), ("music_id", _S), ("music", _S), ("artist_name", _S), ("id_artists", _S),
        ("featured_artists", _S), ("genre", _S), ("age", _I), ("plays", _L), ("duration", _D),
        ("release_year", _I), ("time_signature", _I), ("danceability", _D), ("energy", _D),
        ("loudness", _D), ("speechiness", _D), ("acousticness", _D), ("instrumentalness", _D),
        ("liveness", _D), ("valence", _D), ("tempo", _D)),
    "genre_lookup": _schema(("music", _S), ("artist_name", _S), ("service_genre", _S)),
    "listeners": _schema(
        ("user_id", _S), ("age", _I), ("gender", _S), ("region", _S), ("country", _S),
        ("monthly_hours", _D), ("updated_at", _TS)),
    "genre_queries": _schema(("query_id", _L), ("typed", _S)),
    "taxonomy_lines": _schema(("file", _S), ("line_no", _I), ("line", _S)),
    "word_vectors": T.StructType([
        T.StructField("line_no", _L, True), T.StructField("word", _S, True),
        T.StructField("vector", T.ArrayType(T.FloatType(), True), True)]),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in every double column into NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema, NaN as NULL."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(base, name))
    return nan_to_null(df)


def read_table(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
               fmt: str | None = None, na_values: tuple[str, ...] = ("", "NA", "NaN", "nan", "null")) -> DataFrame:
    """Read CSV (header, quoted commas) or Parquet with a declared schema; NA tokens become NULL."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    fmt = fmt or ("parquet" if paths[0].rstrip("/").endswith(".parquet") else "csv")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV input needs a declared schema")
        df = (reader.option("header", True).option("escape", '"').option("multiLine", True)
              .option("mode", "PERMISSIVE").csv(paths))
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.select(*[
            F.when(F.col(c).isin(list(na_values)), None).otherwise(F.col(c)).alias(c) if c in text_cols else F.col(c)
            for c in df.columns])
    else:
        df = reader.format(fmt).load(paths)
    return nan_to_null(df)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df``; array and map columns become JSON text for CSV, which cannot hold them."""
    if fmt == "csv":
        df = df.select(*[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
            for f in df.schema.fields])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.format(fmt).save(path)
    return path


def publish_dataset(df: DataFrame, path: str, job: str, version: str, arguments: dict,
                    partition_by: list[str] | None = None) -> str:
    """Write a dataset and a one-row JSON manifest (job, version, UTC time, arguments) beside it."""
    write_table(df, f"{path}/data", partition_by=partition_by)
    spark = df.sparkSession
    manifest = spark.createDataFrame(
        [(job, version, _dt.datetime.now(_dt.timezone.utc).isoformat(), json.dumps(arguments, sort_keys=True))],
        "job string, version string, generated_at string, arguments string",
    ).withColumn("arguments", F.from_json("arguments", "map<string,string>"))
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under ``spark.checkpoint.dir`` or the context's checkpoint dir.

    Every call names another folder, so runs never overwrite each other. When neither setting
    is there and Spark runs in local mode, a temporary folder is made and registered as the
    checkpoint dir; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="cadenza-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending (a version counts once its _SUCCESS exists)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    versions = table_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def write_next_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of a versioned table; older versions stay readable."""
    versions = table_versions(df.sparkSession, path)
    target = f"{path.rstrip('/')}/v={(versions[-1] + 1) if versions else 1}"
    df.write.mode("errorifexists").parquet(target)
    return target


class RunTables:
    """Intermediate tables of one run, written to a new shared folder and read back.

    A written table cuts the lineage: its plan runs once, and a lost executor costs a re-read.
    ``drop`` removes tables that this object wrote, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.path, self._written = spark, work_dir(spark, job), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                fs, path = _fs(self.spark, f"{self.path}/{name}")
                fs.delete(path, True)
                self._written.discard(name)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back (one table of :class:`RunTables`)."""
    return RunTables(df.sparkSession, job).write(df, "table")
