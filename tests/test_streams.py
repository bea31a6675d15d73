import pytest

from cadenza.plans import streams
from cadenza.sources.tables import load
from cadenza.streaming import plays
from conftest import assert_same_rows, compare, duck


@pytest.mark.parametrize("job,sql", [
    (streams.streaming_user_play_totals, streams.STREAMING_USER_PLAY_TOTALS_SQL),
    (streams.streaming_daily_track_plays, streams.STREAMING_DAILY_TRACK_PLAYS_SQL),
])
def test_stream_equals_batch(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_restart_counts_each_file_once(spark, small, tmp_path):
    from pyspark.sql import functions as F
    history = load(spark, small, "history")
    first = history.where(F.col("logged_at") < "2024-06-01")
    later = history.where(F.col("logged_at") >= "2024-06-01")
    folder = tmp_path / "in"
    first.coalesce(1).write.parquet(str(tmp_path / "a"))
    later.coalesce(1).write.parquet(str(tmp_path / "b"))
    folder.mkdir()
    part_a = next((tmp_path / "a").glob("*.parquet"))
    part_b = next((tmp_path / "b").glob("*.parquet"))
    (folder / "history-1.parquet").write_bytes(part_a.read_bytes())
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    plays.user_play_totals(spark, str(folder), table, cp)
    # Restart twice on the same checkpoint: once with a new file, once with nothing new.
    (folder / "history-2.parquet").write_bytes(part_b.read_bytes())
    plays.user_play_totals(spark, str(folder), table, cp)
    got = plays.user_play_totals(spark, str(folder), table, cp)
    assert_same_rows(got.collect(), duck(small, streams.STREAMING_USER_PLAY_TOTALS_SQL))


def test_stream_without_files_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    got = plays.user_play_totals(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp"))
    assert got.columns == ["user_id", "rows", "plays", "first_logged_at", "last_logged_at"] and got.isEmpty()
