import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from cadenza.llm import resampling
from corpus_rows import no_docs, odd_docs, write

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def by_hand(docs, target, longest, buckets, percent, least_words):
    """The same ranks from plain CRCs of every n-gram."""
    found = [(k, *features(t, longest)) for k, t in docs]
    count = lambda lists: Counter(crc32(f.encode()) % buckets for fs in lists for f in fs)
    corpus, wanted = count(f for *_, f in found), count(features(t, longest)[1] for t in target)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)]
    out = {}
    for k, words, fs in found:
        weight = sum(gain[crc32(f.encode()) % buckets] for f in fs) // max(1, len(fs))
        h = int(hashlib.sha256(f"2024:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        out[k] = [words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in out if out[k][0] >= least_words), key=lambda k: (-out[k][3], k is not None, k))
    for rank, k in enumerate(able[:len(able) * percent // 100], 1):
        out[k][4] = rank
    return {k: tuple(v[1:]) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_crcs(spark, write, longest, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK", 100)
    docs = [(i, write(i, 5 + i % 60, ["en", "de"][i % 2])) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "A-B_c `Ärger` {x}~\x7f" * 9), (503, "z" * 500 + " end"), (None, write(3, 30))]
    target = [write(f"t{i}", 50) for i in range(5)] + [None]
    got = resampling.importance_ranks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(t,) for t in target], "text string"), 25, 97, longest)
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert rows == by_hand(docs, target, longest, 97, 25, 20)


def test_resampling_prefers_the_target(spark, write):
    docs = spark.createDataFrame([(i, write(i, 60, ["en", "de"][i % 2]), 1) for i in range(1000)], "doc_id long, text string, score int")
    target = spark.createDataFrame([(write(f"t{i}", 60, "de"),) for i in range(50)], "text string")
    got = resampling.resample(docs, target)
    ids = [r.doc_id for r in got.collect()]
    assert got.columns == docs.columns and len(ids) == 100 and sum(i % 2 for i in ids) > 80


def test_odd_rows(spark, odd_docs, no_docs):
    got = resampling.importance_ranks(odd_docs, no_docs, percent=100).collect()
    assert len(got) == odd_docs.count() and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, sum(r.n_features >= 20 for r in got) + 1))
    assert resampling.importance_ranks(no_docs, odd_docs).count() == 0 and resampling.resample(odd_docs, odd_docs).columns == odd_docs.columns


def test_document_importance(spark, tmp_path, write):
    docs, target = [(i, write(i, 30)) for i in range(20)], [write("t", 40)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, t) for t in target], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in resampling.document_importance(spark, str(tmp_path)).collect()}
    assert rows == by_hand(docs, target, 1, 10000, 10, 20)
