"""Removing passages that occur earlier in the corpus, by prefix doubling.

A start is a byte position with ``least`` bytes of its document from there on; it is repeated when the same bytes also start
earlier. As in building a suffix array by prefix doubling, starts are ranked by prefixes of growing length, the rank of a
longer prefix being made from a pair of ranks at an offset, and a start leaves as soon as its rank is unique.

Neighbouring starts travel together. The prefixes of length k inside the ``least`` bytes of a start have ranks, and the start is
filed under the least of them, which equal strings share; a run of starts filed under one prefix is a stretch. A stretch whose
prefix occurs once holds no repeat. Of equal stretches, which agree in every byte, all but the first are repeats. The others are
ranked again by longer prefixes, in shorter stretches, until prefixes have the full length and a stretch one start.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.pieces import small_batches
from cadenza.operators.ids import global_positions
from cadenza.sources.tables import RunTables, table_path

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 17  # starts ranked at a time, so that their ranks stay in the processor's cache


def prefix_lengths(least: int) -> list[int]:
    """Growing prefix lengths, the last one ``least``: doubled while they fit, with a step between before the last."""
    lengths = [8]
    while 3 * 2 * lengths[0] <= least:
        lengths[0] *= 2
    while 2 * lengths[-1] < least:
        lengths.append(2 * lengths[-1])
    return sorted({*lengths, (lengths[-1] + 3 * least) // 4, least})


def _paired(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of the prefixes made of one string at each position and one ``offset`` further."""
    both = (ranks[:len(ranks) - offset] ^ (ranks[:len(ranks) - offset] >> np.uint64(31))) * _PAIR + ranks[offset:]
    both ^= both >> np.uint64(29)
    both *= _MIX
    return both


def prefix_ranks(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each of the ascending ``lengths`` (8 or more), a 64-bit rank of the string of that length at each position of ``data``."""
    held, size, found = np.zeros(max(0, len(data) - 7), np.uint64), 8, []
    for i in range(8 if len(held) else 0):
        held = (held << np.uint64(8)) | data[i:len(data) - 7 + i]
    held = held * _MIX
    for length in lengths:
        while 2 * size <= length:
            held, size = _paired(held, size), 2 * size
        found.append(_paired(held, length - size) if length > size else held)
    return found


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:len(values) - size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _edges(inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First positions and ends of the runs of True, which also end at ``breaks``."""
    change = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    if breaks is None:
        return change[::2], change[1::2]
    inner = np.unique(breaks[(breaks > 0) & (breaks < len(inside))])
    inner = inner[inside[inner] & inside[inner - 1]]
    return np.sort(np.r_[change[::2], inner]), np.sort(np.r_[change[1::2], inner])


def stretches(data: np.ndarray, is_start: np.ndarray, length: int, least: int) -> tuple[np.ndarray, ...]:
    """(first, count, key, digest) of the stretches among the starts that ``is_start`` marks in ``data``.

    ``key`` stands for the shared prefix of ``length`` bytes and ``digest`` for all bytes of the stretch. A stretch ends where the
    starts pass its prefix, even if the same bytes follow, so its own strings all differ.
    """
    short, full = (prefix_ranks(data, [length, least]) if length < least else prefix_ranks(data, [least]) * 2)
    keys = _sliding_min(short, least + 1 - length)
    cut = np.r_[True, (keys[1:] != keys[:-1]) | (short[:len(keys) - 1] == keys[:-1])]
    first = np.flatnonzero(is_start & (cut | ~np.r_[False, is_start[:-1]]))
    last = np.flatnonzero(is_start & ~np.r_[is_start[1:] & ~cut[1:], False])
    count = last - first + 1
    ends = full[first] * _PAIR + full[last]
    return first, count, keys[first], (ends ^ (ends >> np.uint64(32))) * _MIX + count.astype(np.uint64)


def _bodies(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow binary column in a row, and where each value begins and ends in them."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return held, at - at[0]


def _ranked(texts: DataFrame, length: int, least: int) -> DataFrame:
    """(key, digest, doc, part, at, n): the stretches of ``texts`` (doc, part, body), ``part`` being the place of ``body`` in its document."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            data, edges = _bodies(batch.column(2))
            doc, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a in range(0, len(data) - least + 1, _BLOCK):
                block = data[a:a + _BLOCK + least - 1]
                row = np.arange(np.searchsorted(edges, a, "right") - 1, min(np.searchsorted(edges, a + _BLOCK), batch.num_rows))
                begin, end = np.maximum(edges[row], a) - a, np.minimum(edges[row + 1] - least + 1, a + _BLOCK) - a
                begin, end = begin[end > begin], end[end > begin]
                marks = np.zeros(len(block) - least + 2, np.int8)
                marks[begin] += 1
                marks[end] -= 1
                first, count, key, digest = stretches(block, np.cumsum(marks[:-1], dtype=np.int8) > 0, length, least)
                at = np.searchsorted(edges, first + a, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(doc[at]), pa.array(part[at]),
                    pa.array((first + a - edges[at] + part[at]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["key", "digest", "doc", "part", "at", "n"])

    return texts.select("doc", "part", "body").mapInArrow(run, "key long, digest long, doc long, part int, at int, n int")


def _binary(data: np.ndarray, sizes: np.ndarray):
    """An Arrow binary column of values of the given sizes, which stand one after another in ``data``."""
    import pyarrow as pa
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _marked(size: int, first: np.ndarray, count: np.ndarray, sign: np.ndarray | int = 1) -> np.ndarray:
    """Which of ``size`` positions the ranges hold, those of sign -1 taking away from the others."""
    marks = np.zeros(size + 1, np.int32)
    np.add.at(marks, first, sign)
    np.add.at(marks, first + count, -sign)
    return np.cumsum(marks[:-1], dtype=np.int32) > 0


def _placed(column, edges: np.ndarray, part: np.ndarray | int = 0) -> tuple[np.ndarray, ...]:
    """The ranges in a column of lists, their places counted from the first byte of the batch."""
    row = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    at, *others = [x.to_numpy() for x in column.flatten().flatten()]
    return at + (edges[:-1] - part)[row], *others


def _cut_out(texts: DataFrame, ranges: DataFrame, on: list[str], least: int, outside: bool) -> DataFrame:
    """(doc, part, body): the parts of ``texts`` whose starts lie inside ``ranges`` (on, at, n), or all ``outside`` of them."""
    lists = ranges.groupBy(*on).agg(F.collect_list(F.struct("at", "n")).alias("ranges"))
    met = texts.join(lists, on, "left" if outside else "inner").select(
        "doc", "part", "body", F.coalesce("ranges", F.array().cast("array<struct<at:int,n:int>>")).alias("ranges"))

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            data, edges = _bodies(batch.column(2))
            doc, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            inside = _marked(len(data), *_placed(batch.column(3), edges, part))
            if outside:
                inside = _marked(len(data), edges[:-1], np.maximum(np.diff(edges) - least + 1, 0)) & ~inside
            first, end = _edges(inside)
            row, end = np.searchsorted(edges, first, "right") - 1, end + least - 1
            bodies = [data[a:b] for a, b in zip(first.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[row]), pa.array((first - edges[row] + part[row]).astype(np.int32)),
                _binary(np.concatenate(bodies) if bodies else data[:0], end - first)], names=["doc", "part", "body"])

    return met.mapInArrow(run, "doc long, part int, body binary")


def repeated_starts(texts: DataFrame, least: int, run: RunTables) -> DataFrame:
    """(doc, at, n, sign): ranges of starts that add up to the repeated ones of ``texts`` (doc, body), ``doc`` being unique and in order.

    Ranges of sign 1 hold all starts that may be repeated; those of sign -1 lie inside them and hold the first occurrences.
    """
    first_length, *lengths = prefix_lengths(least)
    whole = texts.select("doc", F.lit(0).alias("part"), "body")
    # A prefix that occurs once tells its own place, so one combined aggregate settles most of the corpus.
    alone = _ranked(whole, first_length, least).groupBy("key").agg(
        F.count("*").alias("times"), F.min("doc").alias("doc"), F.min("at").alias("at"), F.min("n").alias("n")).where("times = 1")
    left = run.write(_cut_out(whole, alone, ["doc"], least, outside=True), "left0")
    found = left.select("doc", F.col("part").alias("at"), (F.octet_length("body") - least + 1).alias("n"), F.lit(1).alias("sign"))
    for step, length in enumerate(lengths):
        firsts = run.write(_ranked(left, length, least).groupBy("key", "digest").agg(
            F.min(F.struct("doc", "at", "n", "part")).alias("first")).select("key", "first.*"), f"firsts{step}")
        if length == least:
            settled = firsts
        else:
            tied = firsts.groupBy("key").count().where("count > 1").select("key")
            settled = firsts.join(tied, "key", "left_anti")
            left = run.write(_cut_out(left, firsts.join(tied, "key", "left_semi"), ["doc", "part"], least, outside=False), f"left{step + 1}")
        found = found.unionByName(settled.select("doc", "at", "n", F.lit(-1).alias("sign")))
    return found


def remove_repeats(docs: DataFrame, least: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``kept`` (binary), the bytes left of it, and ``spans``, the (start, end) of the removed runs.

    Each byte is removed that lies in a string of ``least`` bytes (16 or more) which also starts earlier: in a document of smaller
    key, or further ahead in the same one. Strings may overlap, never cross documents, and are judged on the input. A null text
    counts as empty. Null keys come first, and rows that share a key follow each other in the order of their texts, so of repeated
    rows one keeps its bytes. Bytes, not text, because a removed run may begin or end inside a character. Columns named ``kept`` or
    ``spans`` are replaced.
    """
    if least < 16:
        raise ValueError("passages must have 16 bytes or more")
    small_batches(docs.sparkSession)
    run = RunTables(docs.sparkSession, "repeats")
    others = [c for c in docs.columns if c not in (text, "kept", "spans")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{key}`").alias("doc"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    one_each = isinstance(docs.schema[key].dataType, (T.LongType, T.IntegerType)) and (
        rows.groupBy("doc").count().where("doc is null or count > 1").isEmpty())
    rows = (rows.withColumn("doc", F.col("doc").cast("long")) if one_each
            else global_positions(rows.withColumnRenamed("doc", "id"), ["id", "body"], "doc").drop("id"))
    starts = repeated_starts(rows.select("doc", "body"), least, run)
    lists = starts.groupBy("doc").agg(F.collect_list(F.struct("at", "n", "sign")).alias("ranges"))
    met = rows.join(lists, "doc", "left").select(
        "row", "body", F.coalesce("ranges", F.array().cast("array<struct<at:int,n:int,sign:int>>")).alias("ranges"))
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

    def cut(batches):
        import pyarrow as pa
        for batch in batches:
            data, edges = _bodies(batch.column(1))
            first, end = _edges(_marked(len(data), *_placed(batch.column(2), edges)))
            gone = _marked(len(data), first, end - first + least - 1)
            first, end = _edges(gone, edges)
            row = np.searchsorted(edges, first, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array((x - edges[row]).astype(np.int32)) for x in (first, end)], ["start", "end"])
            left = np.r_[0, np.cumsum(~gone)][edges]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _binary(data[~gone], np.diff(left)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(edges))).astype(np.int32)), runs)],
                names=["row", "kept", "spans"])

    schema = T.StructType([met.schema["row"], T.StructField("kept", T.BinaryType()), T.StructField("spans", spans)])
    return met.mapInArrow(cut, schema).select("row.*", "kept", "spans")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and the digest of what stays."""
    docs = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))
