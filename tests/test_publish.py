import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.plans import publish
from cadenza.sources.tables import load
from conftest import compare, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (publish.ingest_track_catalog, publish.INGEST_TRACK_CATALOG_SQL),
    (publish.clean_listening_export, publish.CLEAN_LISTENING_EXPORT_SQL),
    (publish.build_complete_dataset, publish.BUILD_COMPLETE_DATASET_SQL),
])
def test_publish_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    compare(job(spark, base, out=tempfile.mkdtemp(prefix="publish-")), base, sql)


def test_quarantine_covers_the_rest(spark, small):
    out = tempfile.mkdtemp(prefix="catalog-")
    clean = publish.ingest_track_catalog(spark, small, out=out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    distinct = duck(small, "SELECT count(*) FROM (SELECT DISTINCT * FROM tracks)")[0][0]
    assert clean.count() + quarantine.count() == distinct
    assert quarantine.where(F.size("failed_checks") == 0).count() == 0
    assert quarantine.count() > 0
    first = sorted(map(tuple, clean.collect()))
    # a rerun into the same folder leaves the same table
    again = publish.ingest_track_catalog(spark, small, out=out)
    assert sorted(map(tuple, again.collect())) == first


def test_checks_name_each_failure(spark):
    # made-up catalogue rows for the test, one failing three checks
    rows = [("t1", "a", 2020, 1000, 0.5, 100.0), ("t2", "b", 1800, 0, 1.5, 120.0), ("t3", "c", None, None, None, None)]
    df = spark.createDataFrame(rows, "track_id string, name string, year int, duration_ms long, energy double, "
                                     "tempo double")
    for c in ["danceability", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = {r.track_id: sorted(r.failed_checks) for r in publish.validate_tracks(df).collect()}
    assert got == {"t1": [], "t2": ["duration_positive", "energy_in_unit_range", "year_in_range"], "t3": []}


def test_wide_table_reads_one_user(spark, small):
    out = tempfile.mkdtemp(prefix="wide-")
    wide = publish.build_complete_dataset(spark, small, out=out)
    user = wide.select("user_id").first()[0]
    one = publish.read_user_rows(spark, os.path.join(out, "wide"), user)
    assert one.count() == wide.where(F.col("user_id") == user).count() > 0


def test_catalogue_texts_are_joined_last(spark, tiny):
    """Nothing but the final layout moves rows that hold catalogue texts."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = publish.complete_dataset(*[load(spark, tiny, t) for t in ("history", "tracks", "listeners")])
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 2 and "track_id" in joins[0] and "user_id" in joins[1]
    assert plan.index("SortMergeJoin") < plan.index("Exchange")
