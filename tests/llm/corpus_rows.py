"""Rows for the corpus operators; all texts are made up for the tests."""

import random

import pytest

WORDS = {"en": "the of and river stone window carries morning letters through quiet garden while seven boats wait".split(),
         "de": "der die und nicht straße fenster trägt morgen briefe durch ruhigen garten während sieben schiffe warten".split()}


@pytest.fixture(scope="session")
def write():
    """A function giving ``n`` seeded random words of a language."""
    def text(seed, n, lang="en"):
        rng = random.Random(f"{seed}-{lang}")
        return " ".join(rng.choice(WORDS[lang]) + (str(rng.randrange(90)) if rng.random() < 0.1 else "") for _ in range(n))
    return text


@pytest.fixture(scope="session")
def odd_docs(spark, write):
    """Documents with nulls, empty, long and repeated texts, a repeated row, and columns named like the operators' own."""
    texts = [None, "", "  \n\t ", "word", write(1, 30), write(1, 30), write(2, 400), write(2, 400) + " tail", write(3, 20000),
             "x" * 300000, "日本語のテキスト 🎵", write(1, 30).replace(" ", "\n ")]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 3}", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id here at all, really", "en", "s1", 1, 2, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, passes int, member long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
