"""Rows for the document operators, made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Made-up texts with the cases that break text code: nothing, only spaces,
#: one word, other scripts, characters beyond 16 bits, ties and repeated lines.
TEXTS = [
    None, "", " \n\t ", "one", "two words", "Déjà vu straße 　 漢字 😀 😀\u0085x",
    "a b c d e a b c d e a b c d e", "same line\nsame line\n\n \nother\nsame line",
    "x" * 5000, "w " * 3000, "# * $ % & | < >", "<|endoftext|> it's I'LL  \r\n  end",
    "Mail ann.lee@example.org or call +44 20 7946 0958, card 4111 1111 1111 1111, host 10.0.0.1.",
]
SCHEMA = ("doc_id long, text string, source string, n_chars long, spans int, kept string, bits int, "
          "word string, host string, next int, place int, is_toxic int")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one of them repeated under its id, one without an id, and
    columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 4 == 0 else "s", 1, 1, "k", 2, "w", "h", 3, 4, 5) for i, t in enumerate(TEXTS)]
    rows += [rows[6], (None, *rows[7][1:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def noise():
    """Random texts over an alphabet: noise(alphabet, how many, longest)."""

    def make(alphabet: list[str], count: int, longest: int) -> list[str]:
        draw = random.Random(7)
        return ["".join(draw.choices(alphabet, k=draw.randint(0, longest))) for _ in range(count)]

    return make
