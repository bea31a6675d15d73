"""Jaccard self-join of documents on word shingles through trees of count vectors.

The hashed shingles of a document fall into groups, and the number in each group is a coordinate of a point. Two
documents share at most the sum of their smaller coordinates, and the same holds for boxes around points, so an
R-tree of such boxes rules out most pairs at once. Survivors are verified on the full sets.

To build many small trees instead of one, documents first gather around leaders. Linked documents must
share one of the first shingles of their sets in any common order (the prefix principle), so the
least document of each such shingle leads all that have it there. The order puts shingles that many documents have last.
Everything is exact up to collisions of 64-bit hashes: no link is lost, whatever the order or the leaders.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.linking import components, gathered, pair_blocks, runs
from cadenza.llm.pieces import small_batches
from cadenza.sources.tables import RunTables, table_path

_U = np.uint64
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FAN = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Shingler:
    """Sorted distinct 64-bit hashes of the word shingles of a text, letters A-Z in lower case."""

    def __init__(self, words: int = 5, block: int = 1 << 18) -> None:
        rng = np.random.default_rng(7)
        self.words, self.block = words, block
        self.letters = rng.integers(1, 1 << 63, 256, dtype=_U)
        self.letters[65:91] = self.letters[97:123]
        self.space = np.isin(np.arange(256), [32, *range(9, 14)])
        self.place = rng.integers(1, 1 << 63, words, dtype=_U) | _U(1)
        self.powers = np.ones(0, _U)

    def _words(self, data: np.ndarray) -> np.ndarray:
        """Hash of each word: a polynomial in its bytes, brought to the same power wherever the word stands."""
        gap = np.concatenate([[True], self.space[data], [True]])
        first, last = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        if len(self.powers) <= len(data):
            step = np.full(max(len(data) + 1, 1 << 16), 0x9E3779B97F4A7C15, _U)
            step[0] = 1
            self.powers = np.cumprod(step, dtype=_U)
            back = np.full(len(step), pow(0x9E3779B97F4A7C15, -1, 1 << 64), _U)
            back[0] = 1
            self.back = np.cumprod(back, dtype=_U)
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(self.letters[data] * self.powers[:len(data)], dtype=_U)])
        return _mixed((sums[last] - sums[first]) * self.back[first] + (last - first).astype(_U))

    def __call__(self, text: str) -> np.ndarray:
        raw, found, start = text.encode("utf-8", "surrogatepass"), [], 0
        while start < len(raw):
            stop = start + self.block
            if stop < len(raw):  # a block ends where a word ends
                stop = m.end() if (m := _WORD.match(raw, stop)) else stop
            found.append(self._words(np.frombuffer(raw[start:stop], np.uint8)))
            start = stop
        w = np.concatenate(found) if found else np.zeros(0, _U)
        n = min(len(w), self.words)
        if not n:
            return w
        total = np.full(len(w) - n + 1, n, _U)
        for i in range(n):
            total += w[i:len(w) - n + 1 + i] * self.place[i]
        return np.unique(_mixed(total))


def counted(shingles: np.ndarray) -> np.ndarray:
    """The point of a set: shingles in each of 64 groups, or more groups for larger sets, about 8 to a group at most."""
    bits = 6 + max(0, int(np.ceil(np.log2(max(1, len(shingles)) / 512))))
    return np.bincount((shingles >> _U(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


def _may_link(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` elements with ``shared`` in common have a Jaccard similarity of 0.75 or more."""
    return 7 * shared >= 3 * (a + b)


def tree_pairs(sizes: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points whose summed coordinate minima allow a link, from a join of their R-tree with itself.

    The join follows a few pairs of boxes down to the points before it takes up the next, so it holds little at any time.
    """
    slabs = np.argsort(np.argsort(sizes, kind="stable")) // (_FAN * _FAN)
    order = np.lexsort((points[:, :points.shape[1] // 2].sum(1), slabs))
    levels = [(points[order], sizes[order], sizes[order])]
    while len(levels[-1][0]) > _FAN:
        cut = np.arange(0, len(levels[-1][0]), _FAN)
        high, least, most = levels[-1]
        levels.append((np.maximum.reduceat(high, cut), np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut)))
    step, waiting = max(1, (1 << 19) // points.shape[1]), [(len(levels) - 1, *np.triu_indices(len(levels[-1][0])))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > step:
            waiting.append((depth, a[step:], b[step:]))
            a, b = a[:step], b[:step]
        high, least, most = levels[depth]
        keep = (4 * most[a] >= 3 * least[b]) & (4 * most[b] >= 3 * least[a])
        a, b = a[keep], b[keep]
        keep = _may_link(np.minimum(high[a], high[b]).sum(1), least[a], least[b])
        a, b = a[keep], b[keep]
        if depth and len(a):
            below = len(levels[depth - 1][0])
            child = np.arange(_FAN)
            x = np.repeat(a[:, None] * _FAN + child, _FAN, axis=1).ravel()
            y = np.tile(b[:, None] * _FAN + child, (1, _FAN)).ravel()
            real = (x < below) & (y < below) & (x <= y)
            waiting.append((depth - 1, x[real], y[real]))
        elif len(a):
            yield order[a[a != b]], order[b[a != b]]


def candidate_pairs(sizes: np.ndarray, points: list[np.ndarray], most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`tree_pairs` over points of different resolution: sets that may link differ by one step at most.

    Pairs come in portions of about ``most``.
    """
    width, held, size = np.array([len(p) for p in points]), [], 0
    for w in np.unique(width):
        near = np.flatnonzero((width == w) | (width == 2 * w))
        for a, b in tree_pairs(sizes[near], np.array([points[i].reshape(w, -1).sum(1) for i in near])):
            own = (width[near[a]] == w) | (width[near[b]] == w)
            held.append((near[a[own]], near[b[own]]))
            size += len(held[-1][0])
            if size >= most:
                yield np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held])
                held, size = [], 0
    if size:
        yield np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held])


def frequent_shingles(texts: DataFrame, share: float, block: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that at least ``share`` of all documents have, and a document that has each.

    A shingle with that share of all documents has it in some block of documents too, so every block only reports
    those that reach half of it there. Some with half the share are kept as well; there are never more than
    twice the mean set size over ``share``, whatever the number of documents.
    """
    def report(batches):
        import pyarrow as pa
        shingler, held, ids, size = Shingler(), [], [], 0

        def close():
            found = np.concatenate(held)
            owner = np.repeat(ids, [len(x) for x in held])
            order = np.lexsort((owner, found))
            found, first, n = np.unique(found[order], return_index=True, return_counts=True)
            often = n >= max(4, share / 2 * len(held))
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often]),
                                               pa.array(owner[order][first][often])], names=["shingle", "n", "leader"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingler(text.as_py() or "")
                held.append(found)
                ids.append(key)
                size += len(found)
                if size >= block:
                    yield close()
                    held, ids, size = [], [], 0
        if held:
            yield close()

    least = max(4, share / 2 * texts.count())
    found = (texts.mapInArrow(report, "shingle long, n long, leader long").groupBy("shingle")
             .agg(F.sum("n").alias("n"), F.min("leader").alias("leader")).where(F.col("n") >= least).toArrow())
    shingles = found["shingle"].to_numpy().view(_U)
    order = np.argsort(shingles)
    return shingles[order], found["leader"].to_numpy()[order]


def _points(texts: DataFrame, often: np.ndarray, leaders: np.ndarray) -> DataFrame:
    """For each document (member, text, id) its set size, a digest of the set, its point, and where the first shingles of the set lead."""
    def run(batches):
        import pyarrow as pa
        shingler = Shingler()
        for batch in batches:
            out = []
            for member, text, key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                s = shingler(text.as_py() or "")
                first = len(s) - -(-3 * len(s) // 4) + (len(s) > 0)
                at = np.minimum(np.searchsorted(often, s), max(0, len(often) - 1))
                known = often[at] == s if len(often) else np.zeros(len(s), bool)
                rare = s[~known][:first]
                led = np.unique(leaders[at[known]][:first - len(rare)])
                out.append((member, len(s), hashlib.md5(s.tobytes()).digest(), counted(s).astype("<u2").tobytes(), rare.view(np.int64), led, key))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out) if out else [[]] * 7, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()))],
                names=["member", "n", "digest", "point", "rare", "led", "id"])

    return texts.mapInArrow(run, "member long, n long, digest binary, point binary, rare array<long>, led array<long>, id long")


def _partnered(batches) -> Iterator:
    """Rows of each set that have a possible partner in it."""
    import pyarrow as pa
    for group in runs(batches, 3):
        part, across = group["part"].to_numpy(), group["low"][0] != group["high"][0]
        met = np.zeros(len(part), bool)
        for a, b in candidate_pairs(group["n"].to_numpy(), [np.frombuffer(x, "<u2").astype(np.int32) for x in group["point"].to_pylist()]):
            new = part[a] != part[b] if across else slice(None)
            met[a[new]] = met[b[new]] = True
        if met.any():
            yield from group.drop(["n", "point"]).take(pa.array(np.flatnonzero(met))).to_batches()


class SharedShingles:
    """How many elements one set of a group shares with each of several others, counted for all of them at once."""

    def __init__(self, sets: list[np.ndarray], most: int = 1 << 20) -> None:
        self.sizes, self.most = np.array([len(s) for s in sets]), most
        self.ends = np.cumsum(self.sizes)
        found, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes, self.mine = codes.astype(np.int32), np.zeros(len(found), bool)

    def portions(self, others: np.ndarray) -> int:
        """How many of the first ``others`` can be counted together, one at least."""
        return max(1, int(np.searchsorted(np.cumsum(self.sizes[others]), self.most, "right")))

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.codes[self.ends[one] - self.sizes[one]:self.ends[one]]
        self.mine[own] = True
        ends = np.cumsum(self.sizes[others])
        at = np.arange(ends[-1]) + np.repeat(self.ends[others] - ends, self.sizes[others])
        shared = np.diff(np.concatenate([[0], np.cumsum(self.mine[self.codes[at]])[ends - 1]]))
        self.mine[own] = False
        return shared


def _verified(batches) -> Iterator:
    """Links (a, b) that join all documents of each set whose full shingle sets are similar, directly or in steps.

    Documents with one ``label`` are known to be joined already."""
    import pyarrow as pa
    shingler = Shingler()
    for group in runs(batches, 3):
        sets = [shingler(x.as_py()) for x in group["text"]]
        ids, part, across = group["member"].to_numpy(), group["part"].to_numpy(), group["low"][0] != group["high"][0]
        sizes, points = np.array([len(s) for s in sets]), [counted(s) for s in sets]
        _, first, same = np.unique(group["label"].to_numpy(), return_index=True, return_inverse=True)
        root, shared = first[same], SharedShingles(sets)
        del group, sets
        for a, b in candidate_pairs(sizes, points):
            new = root[a] != root[b]  # what is joined already needs no further proof
            if across:
                new &= part[a] != part[b]
            a, b = np.minimum(a[new], b[new]), np.maximum(a[new], b[new])
            order = np.lexsort((a, b))
            a, b = a[order], b[order]
            ends = np.append(np.flatnonzero(np.concatenate([[True], b[1:] != b[:-1]])), len(b)) if len(b) else [0]
            for i, j in zip(ends, ends[1:]):
                mine, left = b[i], a[i:j]
                while len(left := left[root[left] != root[mine]]):
                    some = left[:shared.portions(left)]
                    left = left[len(some):]
                    alike = some[_may_link(shared(mine, some), sizes[some], sizes[mine])]
                    if len(alike):
                        joined = np.unique(root[np.append(alike, mine)])
                        root[np.isin(root, joined)] = joined[0]
        moved = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])


def _links(rows: DataFrame, texts: DataFrame) -> DataFrame:
    wanted = texts.join(rows.select("member").distinct(), "member", "left_semi")
    met = rows.join(wanted, "member").select("group", "low", "high", "part", "member", "label", "text")
    return gathered(met).mapInArrow(_verified, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", share: float = 0.002, block: int = 4096) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``, keys being integers.

    Words are runs of anything but ASCII white space, A-Z in lower case; a set holds the distinct 5-word shingles of the
    whole text, or its whole word sequence when that is shorter. Documents link at a Jaccard similarity of 0.75 or more,
    and ``component_id`` is the smallest key that links lead to, the row's own included. Null texts and those without
    words have an empty set and link with nothing. Rows that repeat a key are given each and linked together
    with all that either links to; rows with a null key link with nothing. Other columns are dropped.
    """
    small_batches(docs.sparkSession)
    run = RunTables(docs.sparkSession, "ngram_join")
    # A key may repeat with other texts, so key and text together name a member.
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).select(
        F.when(F.col("id").isNotNull(), F.xxhash64("id", "text")).alias("member"), "text", "id")
    known = texts.where("id is not null and text is not null").select("member", "text")
    points = run.write(_points(texts, *frequent_shingles(known, share)), "points")

    # Equal sets are linked outright; only the least document of each goes on.
    full = points.where("n > 0 and member is not null")
    first = full.groupBy("digest").agg(F.min("member").alias("first"))
    copies = run.write(full.select("member", "digest").join(first, "digest").select("member", "first").distinct(), "copies")
    alone = copies.where("member = first").select("member")

    cells = Window.partitionBy("shingle")  # frequent shingles aren't here, so no cell is large
    rare = (full.select("member", F.explode("rare").alias("shingle"))
            .withColumn("group", F.min("member").over(cells)).withColumn("last", F.max("member").over(cells))
            .where(F.col("group") != F.col("last")).select("group", "member"))
    led = full.select(F.explode("led").alias("group"), "member")
    groups = run.write(rare.unionByName(led).distinct().join(alone, "member", "left_semi").select("group", "member"), "groups")
    near = pair_blocks(groups, block).join(full.select("member", "n", "point").dropDuplicates(["member"]), "member")
    kept = run.write(gathered(near.select("group", "low", "high", "part", "member", "n", "point")).mapInArrow(
        _partnered, "group long, low int, high int, part int, member long"), "kept")

    # Each document is first compared under its least leader only. Most sets are then joined throughout, and
    # just those that still hold several components need their texts again.
    main = kept.join(kept.groupBy("member").agg(F.min("group").alias("group")), ["member", "group"]).withColumn("label", F.col("member"))
    joined = run.write(_links(main, known), "joined")
    labels = components(joined, run).select(F.col("node").alias("member"), F.col("component_id").alias("label"))
    named = kept.join(labels, "member", "left").withColumn("label", F.coalesce("label", "member"))
    sets = ["group", "low", "high"]
    open_sets = named.groupBy(sets).agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select(sets)
    links = joined.unionByName(_links(named.join(open_sets, sets), known))
    repeated = (points.where("id is not null").groupBy("id").agg(F.min("member").alias("b"), F.max("member").alias("last"))
                .where("b != last").select("id", "b"))
    links = (links.unionByName(copies.select(F.col("member").alias("a"), F.col("first").alias("b")))
             .unionByName(points.join(repeated, "id").select(F.col("member").alias("a"), "b")))
    found = points.select("member", "id", "n").join(components(links, run).withColumnRenamed("node", "member"), "member", "left")
    least = found.where("component_id is not null").groupBy("component_id").agg(F.min("id").alias("least"))
    return (found.join(least, "component_id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles, directly or in steps."""
    return similar_documents(spark.read.parquet(table_path(base, "documents")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of least id of each group of near-duplicates, columns unchanged."""
    gone = similar_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
