import numpy as np
from pyspark.sql import functions as F

from cadenza.operators import cluster
from cadenza.plans import segments
from cadenza.sources.tables import EXPLORE_6, load
from conftest import compare, duck


def test_segment_summary_matches_sql(spark, small):
    compare(segments.segment_summary(spark, small), small, segments.SEGMENT_SUMMARY_SQL)


def test_track_clusters_nearest_centroid(spark, small):
    tc = segments.track_clusters(load(spark, small, "tracks"), starts=2)
    centres = cluster.centroid_matrix(tc.model)
    labels = tc.labels.toPandas()
    z = labels[segments.TRACK_FEATURES].to_numpy(dtype=float)
    z = (z - z.mean(axis=0)) / np.where(z.std(axis=0) > 0, z.std(axis=0), 1.0)
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-6).mean() > 0.999
    prof = segments.cluster_profile(tc.labels).collect()
    assert sum(r.size for r in prof) == len(labels) and all(len(r.top_genres) == 3 for r in prof)


def test_elbow_k1_and_pca(spark, small):
    cat = duck(small, f"""WITH {segments.FAMILY_PLAYS_SQL.strip()[5:].split('h AS')[0].rstrip().rstrip(',')}
      SELECT track_id, {', '.join(EXPLORE_6)} FROM cat WHERE """ + " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan({c})" for c in EXPLORE_6))
    x = np.array([r[1:] for r in cat], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    curve = segments.elbow_curve(spark, small, max_k=2, starts=1).orderBy("k").collect()
    assert abs(curve[0].wcss - len(z) * 6) < 1e-6 * len(z) and curve[1].wcss < curve[0].wcss
    lam, vec = np.linalg.eigh(np.cov(z, rowvar=False))
    lead = vec[:, np.argsort(lam)[::-1][:2]]
    want = dict(zip([r[0] for r in cat], z @ lead))
    for r in segments.pca_projection(spark, small).collect():
        w = want[r.track_id]
        for got, ref in ((r.pc1, w[0]), (r.pc2, w[1])):
            assert min(abs(got - ref), abs(got + ref)) <= 1e-6 * max(1.0, abs(ref))


def test_user_segments_laws(spark, small):
    seg = segments.segment_users(load(spark, small, "history"), load(spark, small, "tracks"), starts=2)
    users = seg.users.toPandas()
    shares = users[[f"share_{i}" for i in range(segments.TRACK_K)]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 100.0)
    assert users.user_cluster.between(0, 7).all() and users.diversity.between(0, np.log2(20) + 1e-9).all()
    assert (users.top_cluster.to_numpy() == shares.argmax(axis=1)).all()
    rows = segments.segment_priors_rows([r.asDict() for r in segments.user_cluster_profiles(seg).collect()])
    sums = {}
    for c, attr, _, p in rows:
        sums[(c, attr)] = sums.get((c, attr), 0.0) + p
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())


def test_centroid_importance_follows_the_clusters(spark, small):
    labels = segments.track_clusters(load(spark, small, "tracks")).labels.toPandas()
    z = labels[segments.TRACK_FEATURES].astype(float)
    z = (z - z.mean()) / z.std(ddof=0).where(z.std(ddof=0) > 0, 1.0)
    expected = z.groupby(labels.cluster).mean().abs().mean()
    got = {r.feature: r.importance for r in segments.centroid_importance(spark, small).collect()}
    assert set(got) == set(segments.TRACK_FEATURES) and all(abs(got[f] - expected[f]) < 0.05 for f in got)


def test_runs_together_do_as_well_as_single_fits(spark, small):
    cat = load(spark, small, "tracks").dropna(subset=EXPLORE_6)
    z, _ = cluster.zscore_columns(cat, EXPLORE_6)
    curve = cluster.least_spread(z, EXPLORE_6, [1, 3, 6], starts=5)
    for k in (3, 6):
        single = cluster.best_kmeans(cluster.assemble(z, EXPLORE_6), k, 5).summary.trainingCost
        assert curve[k] <= 1.01 * single
    assert curve[1] > curve[3] > curve[6]
    same = spark.createDataFrame([(1.0, 2.0)] * 5, "a double, b double")
    assert cluster.least_spread(same, ["a", "b"], [1, 3], 2) == {1: 0.0, 3: 0.0} == cluster.least_spread(same.limit(0), ["a", "b"], [1, 3], 2)


def test_segments_are_read_from_written_tables(spark, tiny):
    """Profiles and results read what was worked out once, not the history and the catalogue again."""
    seg = segments.segment_users(load(spark, tiny, "history"), load(spark, tiny, "tracks"), starts=1)
    for table in (seg.users, seg.tracks.labels):
        assert table.count() and not [f for f in table.inputFiles() if "/history.parquet" in f or "/tracks.parquet" in f]


def test_cluster_sums_by_hand():
    x = np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 0.0], [6.0, 1.0]])
    two, same = cluster.cluster_sums(x, [np.array([[1.0, 0.0], [5.0, 1.0]]), np.zeros((3, 2))])
    assert two.tolist() == [[2, 2, 2, 0], [2, 2, 11, 1]]
    assert same.tolist() == [[4, 66, 13, 1], [0, 0, 0, 0], [0, 0, 0, 0]]  # equal centres: the first has all


def test_history_is_added_up_once(spark, tiny):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(plays):
        read.add(1)
        return plays

    history = load(spark, tiny, "history")
    segments.segment_users(history.withColumn("playcount", counted("playcount")), load(spark, tiny, "tracks"), starts=1)
    assert read.value == history.count()


def test_large_inputs_are_fitted_one_start_at_a_time():
    assert [cluster.starts_at_once(n, 4) for n in (0, 1000, 1_000_000, 50_000_000)] == [4, 4, 2, 1]
