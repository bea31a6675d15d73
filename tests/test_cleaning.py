import pytest
from pyspark.sql import functions as F
from cadenza.operators.ids import dense_codes
from cadenza.plans import cleaning
from conftest import compare


@pytest.mark.parametrize("job,sql", [
    (cleaning.dedupe_tracks_by_key, cleaning.DEDUPE_TRACKS_BY_KEY_SQL),
    (cleaning.dedupe_rows, cleaning.DEDUPE_ROWS_SQL),
    (cleaning.impute_audio_means, cleaning.IMPUTE_AUDIO_MEANS_SQL),
    (cleaning.missing_genre_rows, cleaning.MISSING_GENRE_ROWS_SQL),
    (cleaning.pseudonymize_users, cleaning.PSEUDONYMIZE_USERS_SQL),
    (cleaning.backfill_genres, cleaning.BACKFILL_GENRES_SQL),
    (cleaning.enrich_history, cleaning.ENRICH_HISTORY_SQL),
    (cleaning.artist_audio_stats, cleaning.ARTIST_AUDIO_STATS_SQL),
    (cleaning.latest_listener_profiles, cleaning.LATEST_LISTENER_PROFILES_SQL),
    (cleaning.active_users, cleaning.ACTIVE_USERS_SQL),
    (cleaning.play_totals, cleaning.PLAY_TOTALS_SQL),
    (cleaning.attach_pair_totals, cleaning.ATTACH_PAIR_TOTALS_SQL),
    (cleaning.collect_history, cleaning.COLLECT_HISTORY_SQL),
    (cleaning.duplicate_report, cleaning.DUPLICATE_REPORT_SQL),
    (cleaning.name_id_consistency, cleaning.NAME_ID_CONSISTENCY_SQL),
    (cleaning.encode_track_ids, cleaning.ENCODE_TRACK_IDS_SQL),
    (cleaning.popularity_weights_job, cleaning.POPULARITY_WEIGHTS_SQL),
])
def test_cleaning_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_dense_codes_many_partitions(spark):
    keys = spark.createDataFrame([(f"k{i:05d}",) for i in range(997)] + [("k00003",), (None,)], "k string")
    got = dense_codes(keys, "k", partitions=13).orderBy("k").collect()
    assert [r.code for r in got] == list(range(997))
    assert got[5].k == "k00005"


def test_upsert_is_idempotent(spark, tmp_path):
    from cadenza.operators.upsert import merge_latest
    rows = spark.createDataFrame([("u1", 1, "2024-01-01"), ("u1", 2, "2024-02-01"), ("u2", 3, "2024-01-05")],
                                 "user_id string, v int, ts string").withColumn("ts", F.to_timestamp("ts"))
    path = str(tmp_path / "profiles")
    first = merge_latest(rows, path, "user_id", "ts").orderBy("user_id").collect()
    again = merge_latest(rows.where(F.col("v") == 1), path, "user_id", "ts").orderBy("user_id").collect()
    assert [(r.user_id, r.v) for r in first] == [("u1", 2), ("u2", 3)]
    assert first == again
