"""Column-level building blocks: conform names, align predictor sets, coerce types, fill, scale,
sample, repair ids, melt wide counts and score labels.

Each takes and returns a DataFrame and plans as projections or one small aggregate, so
it fuses into whatever stage it lands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.ids import keyed_uniform, sha256_hex


def conform_columns(df: DataFrame, drop: tuple[str, ...] = (), rename: dict[str, str] | None = None,
                    strip_prefix: str | None = None) -> DataFrame:
    """Drop columns by name, rename some, and strip a prefix (such as 'avg_') from the rest."""
    rename = rename or {}
    out = []
    for c in df.columns:
        if c in drop:
            continue
        name = rename.get(c, c)
        if strip_prefix and name.startswith(strip_prefix) and c not in rename:
            name = name[len(strip_prefix):]
        out.append((c, name))
    names = [name for _, name in out]
    if len(set(names)) < len(names):
        raise ValueError(f"columns would share a name: {sorted({n for n in names if names.count(n) > 1})}")
    return df.select(*[F.col(f"`{c}`").alias(name) for c, name in out])


def align_features(df: DataFrame, columns: list[str], absent: float = 0.0, null: float = -1.0) -> DataFrame:
    """The predictor columns in order: absent ones added as ``absent``, then nulls filled with ``null``.

    Other columns of ``df`` are kept in front.
    """
    keep = [c for c in df.columns if c not in columns]
    cols = [(F.col(c).cast("double") if c in df.columns else F.lit(absent)) for c in columns]
    return df.select(*keep, *[F.coalesce(v, F.lit(null)).alias(c) for v, c in zip(cols, columns)])


def coerce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types. Bad numeric text becomes null; a column bound for an integer type is
    left as it is when any non-null value would not parse (one aggregate counts them); integer casts
    truncate."""
    ints = [c for c, t in types.items() if c in df.columns and t in ("int", "bigint", "smallint", "tinyint")]
    bad = {}
    if ints:
        row = df.agg(*[F.count(F.when(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull(), 1)).alias(c)
                       for c in ints]).first()
        bad = {c: row[c] for c in ints}
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None or bad.get(c, 0) > 0:
            out.append(F.col(c))
        elif c in ints:
            # Whole numbers go straight to the integer type: a double would round those above 2^53.
            out.append(F.coalesce(F.col(c).try_cast(t), F.col(c).try_cast("double").try_cast(t)).alias(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return df.select(*out)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls per column by a constant; columns not named are unchanged."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in values else F.col(c) for c in df.columns])


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x − min) / (max − min) per column from one aggregate; a constant column gives null."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
            span = F.lit(None).cast("double") if lo is None or hi == lo else F.lit(float(hi - lo))
            out.append(((F.col(c) - F.lit(lo)) / span).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def sample_rows(df: DataFrame, n: int | None, key: list[str], seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows chosen uniformly by a keyed hash of ``key``; all rows when n is 0 or None.

    A top-n by the hash: each task keeps its n smallest before the merge, so memory is
    bounded by n, not by the table. Rows that repeat a key are drawn one by one.
    """
    if not n:
        return df
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(1)))
    u = keyed_uniform(seed, "sample_rows", F.xxhash64(*key), F.md5(F.to_json(F.struct(*key))), F.col("__copy"))
    return df.withColumn("__copy", copy).withColumn("__u", u).orderBy("__u", *key).limit(n).drop("__u", "__copy")


def repair_ids(df: DataFrame, id_col: str, name_col: str, only_if_not_unique: bool = True) -> DataFrame:
    """Replace ``id_col`` by the SHA-256 of ``name_col``; with ``only_if_not_unique``, only when the ids
    are not unique over the rows (rows that share a name then share an id)."""
    if only_if_not_unique:
        row = df.agg(F.count("*").alias("n"), F.countDistinct(id_col).alias("d")).first()
        if row.n == row.d:
            return df
    return df.withColumn(id_col, sha256_hex(F.col(name_col)))


def unpivot_counts(wide: DataFrame, keys: list[str], var: str = "track_id", value: str = "playcount") -> DataFrame:
    """Melt a wide table (one column per item) into (keys, item, count) rows, skipping null cells."""
    items = [c for c in wide.columns if c not in keys]
    return wide.unpivot(keys, items, var, value).where(F.col(value).isNotNull())


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, accuracy and micro precision of predictions rounded half to even (equal for single-label rows)."""
    hit = (F.rint(F.col(prediction)) == F.col(label).cast(T.DoubleType())).cast("long")
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.agg(F.count("*").alias("n"), F.avg(hit).alias("accuracy"),
                    (F.sum(hit) / F.count("*")).alias("micro_precision"))
