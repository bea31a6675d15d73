import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import exact_dedup, linking, near_vectors, ngram_join
from cadenza.sources.tables import RunTables
from corpus_rows import no_docs, odd_docs, write


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_equal_texts_keep_one_row(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = exact_dedup.duplicate_groups(odd_docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(_plain(r.text), []).append((-len(r.text or ""), r.doc_id is not None, r.doc_id))
    best = {r.doc_id: min(groups[_plain(r.text)])[2] for r in rows}
    assert len(got) == len(rows) and all(r.keep_id == best[r.doc_id] for r in got)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


def test_shared_identifiers_lead_to_another_seed(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, "xyz"), (3, "a b c")], "doc_id long, text string")
    weak = lambda chunk, seed: exact_dedup.chunk_id(F.lit("same") if seed == 0 else chunk, seed)
    assert exact_dedup.verified_seed(docs, weak) == 1
    assert {r.doc_id: r.keep_id for r in exact_dedup.duplicate_groups(docs, identify=weak).collect()} == {1: 3, 2: 2, 3: 3}


def test_chunks_join_to_the_text(spark, write):
    text = _plain(write(5, 5000)) + "日" * 5000
    row = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks(F.col("t")).alias("c")).first()
    assert "".join(row.c) == text and len(row.c) > 20


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    a, b = np.array(pairs, int).reshape(-1, 2).T
    root = linking.local_roots(len(rows), a, b)
    return {(rows[i][0], len(sets[i]), rows[root[i]][0]) for i in range(len(rows))}


@pytest.mark.parametrize("share,block", [(0.002, 4096), (0.2, 7)])
def test_similar_documents_match_brute_force(spark, write, share, block):
    """Near copies in chains, a passage that half of all texts share, and short texts; also with small blocks."""
    rng, rows = random.Random(4), []
    for i in range(160):
        words = write(i // 8, 60 + i // 8 * 15).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(words[:rng.choice([3, 10, 500, 500, 500])]) + (" " + write(99, 40) if i % 2 else "")))
    rows += [(200, None), (201, " "), (202, "One"), (203, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.similar_documents(docs, share=share, block=block).collect()
    assert {tuple(r) for r in got} == _expected(rows) and len(got) == len(rows)


def test_repeated_ids_keep_the_links_of_each_text(spark, write):
    texts = [write(i, 80) for i in range(20)]
    rows = [(i % 10, t) for i, t in enumerate(texts)] + [(100 + i, t + " tail") for i, t in enumerate(texts)]
    rows += [(i, None) for i in (3, 110)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and all(r.component_id == r.doc_id % 10 for r in got)


def test_blocks_of_long_texts_change_nothing(write):
    text = write(8, 3000)
    assert (ngram_join.Shingler(block=64)(text) == ngram_join.Shingler()(text)).all()
    assert len(ngram_join.Shingler()(text)) == len(_shingles(text))


def test_odd_documents(odd_docs, no_docs):
    kept = ngram_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {None, 0, 1, 2, 3, 4, 6, 8, 9, 10}
    for run in (ngram_join.keep_one_of_each, ngram_join.similar_documents, exact_dedup.duplicate_groups, exact_dedup.drop_duplicates):
        assert run(no_docs).count() == 0


@pytest.mark.parametrize("block", [2048, 20])
def test_vector_links_match_brute_force(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    x = np.repeat(centres, 25, axis=0) + rng.standard_normal((300, 16)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [None] + [1.0] * 15), (304, [float("nan")] * 16), (305, [1.0, 2.0]), rows[7]]
    got = near_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block=block).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.95, 1)
    links, root = (near | near.T).sum(1), linking.local_roots(300, *np.nonzero(near))
    expected = {(i, int(links[i]), int(root[i]), bool(root[i] == i)) for i in range(300)} | {(i, 0, i, True) for i in range(300, 306)}
    assert {tuple(r) for r in got} == expected and len(got) == 306 and links.sum() > 1000
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_copies_of_a_vector_are_counted_without_pairing_them(spark):
    """100,000 copies (zeros of either sign), ten copies of a close vector, one far from both, and a row without key."""
    vector = (F.when(F.col("id") < 50_000, F.array(F.lit(1.0), F.lit(0.0))).when(F.col("id") < 100_000, F.array(F.lit(1.0), F.lit(-0.0)))
              .when(F.col("id") < 100_010, F.array(F.lit(1.0), F.lit(0.1))).otherwise(F.array(F.lit(0.0), F.lit(1.0))))
    rows = spark.range(100_012).select(F.when(F.col("id") < 100_011, F.col("id")).alias("vec_id"), vector.alias("embedding"))
    got = near_vectors.link_vectors(rows).groupBy("n_links", "component_id").agg(F.count("*"), F.sum(F.col("kept").cast("int"))).collect()
    assert {tuple(r) for r in got} == {(100_009, 0, 100_010, 1), (0, 100_010, 1, 1), (0, None, 1, 1)}


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 300)] + [(5, i) for i in range(400, 600)] + [(7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.component_id for r in linking.components(links, RunTables(spark, "test")).collect()}
    assert got == {**{i: 100 for i in range(100, 301)}, **{i: 5 for i in (5, *range(400, 600))}}


def test_shared_shingles_are_counted_for_many_sets_at_once():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 400, n).astype(np.uint64)) for n in rng.integers(1, 300, 60)]
    shared = ngram_join.SharedShingles(sets, most=1000)
    others = np.array([i for i in range(60) if i != 7 and i % 3])
    assert shared(7, others).tolist() == [len(np.intersect1d(sets[7], sets[i])) for i in others]
    some = shared.portions(others)
    assert 1 <= some < len(others) and sum(len(sets[i]) for i in others[:some]) <= 1000


def test_pairs_of_a_large_group_are_never_held_all_at_once():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.append(shared[rng.random(300) < 0.97], np.uint64(i))) for i in range(3000)]
    sizes, points = np.array([len(s) for s in sets]), [ngram_join.counted(s) for s in sets]
    tracemalloc.start()
    found = sum(len(a) for a, _ in ngram_join.candidate_pairs(sizes, points))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 3000 * 2999 // 2
    assert peak < 80e6  # all pairs together take 72 MB, and several times that while they are being found
