import numpy as np

from cadenza.functions import text
from cadenza.plans import labels as L
from cadenza.plans.features import load_vectors
from cadenza.sources.tables import load


def _brute_groups(keys, vecs, max_d):
    parent = list(range(len(keys)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    d = np.sqrt(np.maximum(((vecs[:, None, :] - vecs[None, :, :]) ** 2).sum(-1), 0))
    for i, j in zip(*np.nonzero(d <= max_d + 1e-12)):
        parent[find(i)] = find(j)
    groups = {}
    for i, k in enumerate(keys):
        groups.setdefault(find(i), []).append(k)
    return {k: min(g) for g in groups.values() for k in g}


def test_groups_match_brute_force(spark, small):
    vectors = L.label_vectors(L.subgenre_labels(spark, small))
    rows = vectors.collect()
    keys = [r.subgenre for r in rows]
    vecs = np.array([r.vec for r in rows])
    assert np.allclose(np.linalg.norm(vecs, axis=1)[np.linalg.norm(vecs, axis=1) > 0], 1.0)
    got = {r.subgenre: r.group_id for r in L.group_similar(vectors).collect()}
    assert got == _brute_groups(keys, vecs, 0.5)
    assert len(set(got.values())) < len(got)


def test_clusters_cover_labels_and_equal_vectors_agree(spark, small):
    clusters = {r.subgenre: r.cluster for r in L.cluster_genre_labels(spark, small).collect()}
    vectors = {r.subgenre: tuple(r.vec) for r in L.label_vectors(L.subgenre_labels(spark, small)).collect()}
    assert set(clusters) == set(vectors)
    assert len(set(clusters.values())) <= 20
    by_vec = {}
    for k, v in vectors.items():
        by_vec.setdefault(v, set()).add(clusters[k])
    assert all(len(s) == 1 for s in by_vec.values())


def test_label_map(spark, small):
    words = {r.word: np.array(r.vector, float) for r in load_vectors(load(spark, small, "word_vectors"))[0].collect()}
    names = L.subgenre_labels(spark, small).select("subgenre", text.tokens(text.normalize_text("subgenre")).alias("t")).collect()
    vector = {r.subgenre: np.mean([words[t] for t in r.t if t in words] or [np.zeros(100)], axis=0) for r in names}
    rows = L.genre_label_map(spark, small).collect()
    got = {r.subgenre: r for r in rows}
    assert len(rows) == len(vector) and set(got) == set(vector) and {r.cluster for r in rows} == set(range(20))
    x = np.array([vector[s] for s in got])
    spread = lambda m: ((m - m.mean(axis=0)) ** 2).sum()
    of = np.array([r.cluster for r in rows])
    assert sum(spread(x[of == c]) for c in range(20)) <= 0.75 * spread(x)
    _, _, directions = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    for mine, axis in ((np.array([r.x for r in rows]), 0), (np.array([r.y for r in rows]), 1)):
        expected = (x - x.mean(axis=0)) @ directions[axis]
        assert min(abs(mine - expected).max(), abs(mine + expected).max()) < 1e-6
    same = {}
    for s, r in got.items():
        same.setdefault(vector[s].tobytes(), set()).add((r.cluster, r.x, r.y))
    assert all(len(v) == 1 for v in same.values())
