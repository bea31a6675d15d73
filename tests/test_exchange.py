import hashlib

import pytest
from pyspark.sql import functions as F

from cadenza.operators import taste
from cadenza.operators.ids import global_positions
from cadenza.plans import exchange, modelling, streams
from cadenza.sources.tables import SCHEMAS, load
from conftest import assert_same_rows, compare


@pytest.mark.parametrize("job,sql", [
    (exchange.ingest_listening_history, exchange.INGEST_LISTENING_HISTORY_SQL),
    (exchange.unified_song_table, exchange.UNIFIED_SONG_TABLE_SQL),
    (exchange.monthly_listener_plays, exchange.MONTHLY_LISTENER_PLAYS_SQL),
    (exchange.catalog_csv_exchange, exchange.CATALOG_CSV_EXCHANGE_SQL),
    (modelling.preprocess_listening_export, modelling.PREPROCESS_LISTENING_EXPORT_SQL),
    (streams.streaming_genre_shares, streams.STREAMING_GENRE_SHARES_SQL),
])
def test_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_csv_keeps_awkward_texts(spark, tmp_path):
    # Deliberately awkward texts, made up for the test.
    texts = [None, "", " a ", '"', '""x,"', "a,b", "line\nbreak\r\n", "\\", "\\n", "\\\\n\n", "null", "007", "n/a", "#x", "é語🎵", '\\"', "\t"]
    df = spark.createDataFrame([(t, u) for t in texts for u in texts], "a string, b string")
    back = exchange.read_csv(spark, exchange.write_csv(df, str(tmp_path / "csv")), df.schema)
    assert_same_rows(back.collect(), df.collect())


def test_sample_is_exact_and_independent_of_storage(spark, small, tiny):
    first = exchange.sample_tracks(spark, small)
    assert first.count() == 100 and first.columns == SCHEMAS["tracks"].names
    tracks = load(spark, small, "tracks")
    other = exchange.sample_rows(tracks.repartition(5), 100, tracks.columns)
    assert_same_rows(first.collect(), other.collect())
    assert first.exceptAll(tracks).count() == 0


def test_taste_profile_agrees_with_its_parts(spark, small):
    history, tracks = load(spark, small, "history"), load(spark, small, "tracks")
    got = taste.listener_profile(history, tracks)
    matrix = taste.genre_preference_matrix(history, tracks)
    assert_same_rows(got.select(*matrix.columns).collect(), matrix.collect())
    means = taste.weighted_audio_means(history, tracks)
    assert_same_rows(got.select(*means.columns).collect(), means.collect())
    diversity = taste.user_genre_diversity(history, tracks).select("user_id", "genre_diversity")
    assert_same_rows(got.select("user_id", "genre_diversity").collect(), diversity.collect())


def test_positions_are_gapless_on_large_tables(spark):
    df = spark.range(60000).select(F.xxhash64("id").alias("k"), F.md5(F.col("id").cast("string")).alias("other"))
    got = global_positions(df, ["k"], "pos").orderBy("k").collect()
    assert [r.pos for r in got] == list(range(60000))


def test_streams_read_tables_of_many_files(spark, small, tmp_path):
    load(spark, small, "history").repartition(5).write.parquet(str(tmp_path / "history.parquet"))
    compare(streams.streaming_user_play_totals(spark, str(tmp_path)), small, streams.STREAMING_USER_PLAY_TOTALS_SQL)


def test_song_import_keeps_whole_records_and_sets_broken_ones_aside(spark, tmp_path):
    # made-up delivery with quotes, a line break, null and empty text, an unreadable number and a short record
    (tmp_path / "in.csv").write_bytes(b'Track ID,Title,Artist,Year,Streams\n"a","One, ""two""\r\n three","",2001,5\n"b"," Two ",,x,many\n"c","Three"\n"d","Four","N",,7\n')
    rows = exchange.import_songs(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == [("a", 'One, "two"\r\n three', "", 2001, 5), ("b", " Two ", None, None, None), ("d", "Four", "N", None, 7)]
    assert [r.record for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == ['"c","Three"']


def test_song_import_replaces_ids_that_repeat(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Track ID,Title,Artist,Year,Streams\na,One,X,1,1\na,Two,X,1,1\n")
    ids = {r.song_name: r.music_id for r in exchange.import_songs(spark, str(tmp_path / "in.csv")).collect()}
    assert ids == {t: hashlib.sha256(t.encode()).hexdigest() for t in ("One", "Two")}
    (tmp_path / "other.csv").write_text("Title,Track ID,Artist,Year,Streams\na,One,X,1,1\n")
    with pytest.raises(Exception):
        exchange.import_songs(spark, str(tmp_path / "other.csv"))
