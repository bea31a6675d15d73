"""Merge of new rows into a keyed table where the newest row per key wins.

The table is stored as numbered versions; a merge reads the newest, unites it with the
incoming rows, keeps the latest row per key and writes the next version. Readers of
an older version are never disturbed, a failed write leaves no committed version, and
merging the same rows again gives an equal table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.operators.catalog import latest_by
from cadenza.sources.tables import read_latest_version, write_next_version


def merge_latest(updates: DataFrame, table_path: str, key: str | list[str], ts: str) -> DataFrame:
    """Merge ``updates`` into the table at ``table_path`` by ``key``, newer ``ts`` wins; returns the new version."""
    spark = updates.sparkSession
    current = read_latest_version(spark, table_path)
    rows = updates if current is None else current.select(*updates.columns).unionByName(updates)
    target = write_next_version(latest_by(rows, key, ts), table_path)
    return spark.read.parquet(target)
