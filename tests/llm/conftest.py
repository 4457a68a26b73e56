"""Small made-up corpora for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from texts; ids count from 0. The extra column ``score`` must not disturb anything."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, text, None, 0.5) for i, text in zip(ids, texts)], SCHEMA)

    return build


@pytest.fixture
def prose():
    """Random sentences from a fixed seed."""
    source = random.Random(7)
    names = ["".join(source.choices("abdeiklmnorstu", k=source.randint(2, 9))) for _ in range(900)]

    def write(words):
        return " ".join(source.choice(names) + ("." if source.random() < 0.1 else "") for _ in range(words))

    return write
