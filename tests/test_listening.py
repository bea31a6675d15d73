import pytest

from cadenza.plans import listening
from conftest import compare


@pytest.mark.parametrize("job,sql", [
    (listening.merge_track_releases, listening.MERGE_TRACK_RELEASES_SQL),
    (listening.temporal_listening_features, listening.TEMPORAL_LISTENING_FEATURES_SQL),
    (listening.recent_listening_history, listening.RECENT_LISTENING_HISTORY_SQL)])
def test_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_times_do_not_follow_the_session_clock(spark, tiny):
    there = sorted(listening.temporal_listening_features(spark, tiny).drop("first_at", "last_at").collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(listening.temporal_listening_features(spark, tiny).drop("first_at", "last_at").collect()) == there
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_songs_without_artist_stay_apart(spark):
    rows = [("b", "Song", "X"), ("a", "Song", "X"), ("c", "Song", None), ("d", "Song", None), ("e", "song", "X")]
    got = {r.track_id: r.song_id for r in listening.song_ids(spark.createDataFrame(rows, "track_id string, name string, artist string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "e"}
