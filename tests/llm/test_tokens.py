import os
import random

import pytest
from tokenizers import Tokenizer

from cadenza.llm import bpe, pieces, token_counts
from corpus_rows import no_docs, odd_docs, write

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, RANKS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_join_to_the_text_and_keep_its_tokens():
    rng = random.Random(3)
    text = "".join(rng.choice(["ab", " ", "  ", "\n", "\t", "12", "!?", "'s", "é", "\xa0", "<|endoftext|>", "語"]) for _ in range(4000))
    tokenizer, encoding = Tokenizer.from_file(JSON), bpe._encoding(bpe.read_ranks(RANKS))
    for size in (1, 7, 100):
        parts = list(pieces.safe_pieces(text, size))
        assert "".join(parts) == text and len(parts) > 10
        assert [i for p in parts for i in tokenizer.encode(p).ids] == tokenizer.encode(text).ids
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_counts_match_the_library(odd_docs):
    tokenizer = Tokenizer.from_file(JSON)
    texts = odd_docs.select("doc_id", "text").collect()
    got = token_counts.count_tokens(odd_docs, JSON, piece_chars=50, batch_chars=1000).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "").ids)) for r in texts]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_encoding_decodes_to_the_text(odd_docs):
    rows = bpe.encode_documents(odd_docs, RANKS).collect()
    assert len(rows) == odd_docs.count() and all(r.round_trip and r.n_tokens == len(r.tokens) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1)} == {0}
    assert all(r["member"] == 3 for r in rows)


@pytest.mark.parametrize("run", [lambda d: bpe.encode_documents(d, RANKS), lambda d: token_counts.count_tokens(d, JSON)])
def test_empty_table(no_docs, run):
    assert run(no_docs).count() == 0
