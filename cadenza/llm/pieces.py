"""Cutting long texts where a byte-level BPE split pattern always starts a new match.

The pattern never lets a match run from a visible character into white space, and what follows a
cut doesn't change the matches before it. So a text may be cut before a space or line feed that
follows a visible character, and the tokens of the pieces are the tokens of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_CUT = re.compile(r"(?<=\S)[ \n]")


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python a few megabytes at a time, unless the session sets a batch size of its own.

    Tasks hold several copies of a batch, and Spark's 64 MB are meant for rows of numbers.
    """
    if spark.conf.get(_BATCH, None) is None:
        spark.conf.set(_BATCH, str(4 << 20))


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or more, cut only at safe places (a text without any stays whole)."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def balanced(texts: Iterable[str], piece_chars: int, batch_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts, with the position of each piece's text, in batches of about equal length."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in safe_pieces(text, piece_chars):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= batch_chars:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces
