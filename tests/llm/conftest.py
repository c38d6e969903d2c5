"""A small made-up corpus with the odd cases every corpus operator must handle."""

from __future__ import annotations

import random

import pytest

from rentlens.session import materialize

SCHEMA = "doc_id long, text string, maybe string, kept string, id int, n_words int"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, marks, long, empty and null texts; all invented."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)] + ["été", "größe", "日本", "I'm", "don't"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(220), text(14)
    near = base.split(" ")
    near[5] = "changed"
    texts = [text(rng.randint(1, 120)) for _ in range(25)]
    texts += [base, base, base.replace(" ", "  \t"), " ".join(near), base.upper(), text(20) + " " + passage,
              text(9) + "\n" + passage + " end", passage, None, "", "   \n\t ", "x", "a b", "a b", "b a",
              "same " * 900, "same " * 800 + text(60), text(6000), "<|endoftext|> <b> x's 'll ''s 12ab 　 y  \n z ",
              "\x00nul\x1f café CAFÉ 🙂🙂 " * 30]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """Ids are out of order; further columns have names that operators use themselves."""
    rows = [(i * 37 % 1009, t, "m", "k", 1, 2) for i, t in enumerate(made_up_texts())]
    return materialize(spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id"))


@pytest.fixture(scope="session")
def texts():
    return {i * 37 % 1009: t or "" for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
