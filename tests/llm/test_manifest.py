import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cadenza.llm import manifest
from corpus_rows import no_docs, odd_docs, write


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes, fanout):
    """(root, for each node its runs of siblings (before, after) from the bottom up)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
    root, above = tree([H(*r) for r in runs], fanout)
    return root, [[("".join(r[:i]), "".join(r[i + 1:]))] + above[j] for j, r in enumerate(runs) for i in range(len(r))]


def by_hand(rows, fanout):
    """{leaf: (subroot, root, proof)} of rows (group, key, leaf)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = list(dict.fromkeys(r[0] for r in rows))
    trees = {g: tree([r[2] for r in rows if r[0] == g], fanout) for g in groups}
    root, tops = tree([trees[g][0] for g in groups], fanout)
    return sorted((str(r[1]), r[2], trees[g][0], root, trees[g][1][i] + tops[j])
                  for j, g in enumerate(groups) for i, r in enumerate(r for r in rows if r[0] == g))


def check(docs, columns, fanout):
    got = manifest.merkle_manifest(docs.repartition(5), columns, fanout=fanout).withColumn(
        "again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in got)
    rows = [(r.source, r.doc_id, leaf(*[r[c] for c in columns])) for r in docs.collect()]
    assert by_hand(rows, fanout) == sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got)


@pytest.mark.parametrize("fanout", [3, 16])
def test_matches_a_plain_tree(spark, fanout):
    sizes = {None: 1, "a": 1, "hot": 300, "é": 17, "z": 16, **{f"s{i}": 2 for i in range(20)}}
    rows = [(i * 1000 + j, s, f"text {j}") for i, (s, n) in enumerate(sizes.items()) for j in range(n)]
    check(spark.createDataFrame(rows, "doc_id long, source string, text string"), ["doc_id", "source", "text"], fanout)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs, ["doc_id", "lang", "text"], 4)
    assert manifest.merkle_manifest(no_docs, ["text"]).count() == 0


def test_document_manifest(spark, tmp_path, write):
    rows = [(i, f"s{i % 2}", None if i % 3 else "en", i, None if i == 7 else write(i, 5).title()) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    plain = {int(k): (x, sub, root, H(*[a + b for a, b in proof]))
             for k, x, sub, root, proof in by_hand([(r[1], r[0], leaf(*r)) for r in rows], 16)}
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in got.items()} == plain
    assert {k for k, r in got.items() if not r.verified} == {i for i in range(40) if crc32(str(i).encode()) % 5 == 0 and i != 7}
