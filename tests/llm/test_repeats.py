import random

import numpy as np
import pytest

from cadenza.llm import repeats
from corpus_rows import no_docs, odd_docs, write


def cut_by_hand(texts, least):
    """What stays of each text, found by looking every string up in order."""
    seen, out = set(), []
    for body in texts:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - least + 1):
            if body[i:i + least] in seen:
                gone[i:i + least] = True
            seen.add(body[i:i + least])
        out.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
    return out


def check(rows, got, least):
    """``rows`` (key, text) against the operator's (key, kept, spans), compared in the order that the operator documents."""
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    expected = cut_by_hand([(t or "").encode() for _, t in ordered], least)
    assert sorted((str(k), x) for (k, _), x in zip(ordered, expected)) == sorted((str(r.doc_id), bytes(r.kept)) for r in got)


@pytest.mark.parametrize("least", [16, 20, 100])
def test_matches_brute_force(spark, write, least):
    rng = random.Random(least)
    passages = [write(f"p{i}", 40) for i in range(6)]
    rows = []
    for i in range(120):
        parts = [write(f"d{i}-{j}", rng.randrange(1, 40), rng.choice(["en", "de"])) for j in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages)[rng.randrange(40):])
        rows.append((i, " ".join(parts)))
    rows += [(200 + i, rows[i][1]) for i in range(10)] + [(300, "ab" * 400), (301, "x" + "ab" * 300), (302, "é" * 150 + "ab" * 60)]
    rng.shuffle(rows)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), least).collect()
    check(rows, got, least)
    lengths = dict((k, len(t.encode())) for k, t in rows)
    assert all(lengths[r.doc_id] - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got)


def test_odd_rows(odd_docs, no_docs):
    got = repeats.remove_repeats(odd_docs)
    assert got.columns == ["doc_id", "lang", "source", "size", "passes", "member", "kept", "spans"]
    check([(r.doc_id, r.text) for r in odd_docs.collect()], got.collect(), 100)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_blocks_do_not_change_the_result(spark, write, monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK", 257)
    rows = [(1, write(1, 600)), (2, write(2, 30) + write(1, 600)[300:2500]), (3, write(2, 80))]
    check(rows, repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect(), 100)


def test_removed_runs_end_with_their_document(spark, write):
    body = write(9, 40)
    docs = spark.createDataFrame([(i, body if i % 3 else None) for i in range(10)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.remove_repeats(docs).collect()}
    assert got == {i: [(0, len(body))] if i % 3 and i > 1 else [] for i in range(10)}


def test_document_columns(spark, tmp_path, write):
    body = write(5, 60)
    spark.createDataFrame([(1, body), (2, body), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second, empty = sorted(repeats.document_repeats(spark, str(tmp_path)).collect())
    assert (first.n_removed, first.n_spans) == (0, 0) and (second.n_removed, second.n_spans) == (len(body), 1)
    assert (empty.n_bytes, second.kept_sha256) == (0, empty.kept_sha256)
