import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.plans import features
from conftest import compare, duck


@pytest.mark.parametrize("job,sql", [
    (features.top_tag_indicators, features.TOP_TAG_INDICATORS_SQL),
    (features.tag_tfidf, features.TAG_TFIDF_SQL),
    (features.load_word_vectors, features.LOAD_WORD_VECTORS_SQL),
    (features.vector_search, features.VECTOR_SEARCH_SQL),
    (features.genre_target_encoding, features.GENRE_TARGET_ENCODING_SQL),
    (features.recent_catalog, features.RECENT_CATALOG_SQL),
    (features.catalog_overlap, features.CATALOG_OVERLAP_SQL),
    (features.calibrate_engagement, features.CALIBRATE_ENGAGEMENT_SQL),
    (features.compare_play_distributions, features.COMPARE_PLAY_DISTRIBUTIONS_SQL),
    (features.quality_checks, features.QUALITY_CHECKS_SQL),
    (features.reweight_by_audio, features.REWEIGHT_BY_AUDIO_SQL),
    (features.reweight_counts, features.REWEIGHT_COUNTS_SQL),
])
def test_features_match_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_mean_embedding_brute_force(spark, small):
    vecs = {w: np.asarray(v, dtype=float) for w, v in duck(small, features.LOAD_WORD_VECTORS_SQL)}
    tracks = spark.read.parquet(f"{small}/tracks.parquet")
    from cadenza.functions.text import normalize_text
    texts = {r.track_id: r.t for r in tracks.select("track_id", normalize_text(F.col("tags")).alias("t")).collect()}
    got = features.mean_tag_embedding(spark, small).collect()
    assert len(got) == tracks.count()
    single = {r.track_id for r in tracks.groupBy("track_id").count().where("count = 1").collect()}
    for r in [g for g in got if g.track_id in single][:300]:
        toks = [t for t in texts[r.track_id].split(" ") if t in vecs] if texts[r.track_id] else []
        want = np.mean([vecs[t] for t in toks], axis=0) if toks else np.zeros(100)
        assert len(r.embedding) == 100 and np.allclose(r.embedding, want, atol=1e-9)


def test_one_hot_sorted_vocabulary(spark, small):
    rows = features.one_hot_genres(spark, small).collect()
    vocab = sorted({r.family for r in rows})
    assert all(r.one_hot == [1 if v == r.family else 0 for v in vocab] for r in rows)
    unseen = spark.range(1).select(features.one_hot(F.lit("polka"), vocab).alias("o")).first().o
    assert unseen == [0] * len(vocab)


def test_tfidf_small_example(spark):
    # Made-up tag texts for the test.
    rows = spark.createDataFrame([("a", "rock rock indie"), ("b", "indie pop"), ("c", "")], "track_id string, t string")
    w = {(r.t, r.term): r.weight for r in features.tfidf(rows, "t", 300).collect()}
    idf = {"rock": np.log(4 / 2) + 1, "indie": np.log(4 / 3) + 1, "pop": np.log(4 / 2) + 1}
    a = np.array([2 * idf["rock"], idf["indie"]])
    assert abs(w[("rock rock indie", "rock")] - a[0] / np.linalg.norm(a)) < 1e-12
    assert ("", "rock") not in w


@pytest.mark.parametrize("rows", [1, 4, 7, 9, 20])
def test_newest_tracks_by_counting_years(spark, tmp_path, rows):
    years = [2009, 2008, 2008, 2008, 2007, 2007, None, None, 2009]
    tracks = [(f"t{i % 7}", f"n{i}", y) for i, y in enumerate(years)]
    spark.createDataFrame(tracks, "track_id string, name string, year int").write.parquet(f"{tmp_path}/tracks.parquet")
    got = features.recent_catalog(spark, str(tmp_path), min_rows=rows).collect()
    order = sorted(tracks, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1]))
    assert sorted(map(tuple, got), key=str) == sorted(order[:rows], key=str)
