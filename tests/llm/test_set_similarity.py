"""The n-gram similarity join against brute force."""

import random

import numpy as np
import pytest

from demandcast.llm import set_similarity


def _sets(texts, size):
    for text in texts:
        words = (text or "").lower().split()
        yield {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}


def _groups(texts, size, percent):
    """Smallest index reachable from each text by links between similar sets."""
    sets, parent = list(_sets(texts, size)), list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(a), root(i)) for i, a in enumerate(sets)}


def _family(source, words, members, changes):
    """Variants of one made-up text, each with some words replaced."""
    base = [f"w{source.randrange(5000)}" for _ in range(words)]
    for _ in range(members):
        text = list(base)
        for k in source.sample(range(words), source.randint(0, changes)):
            text[k] = f"x{source.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("percent,tile", [(90, 2048), (80, 16)])
def test_groups_equal_brute_force(corpus, percent, tile, monkeypatch):
    monkeypatch.setattr(set_similarity, "TILE", tile)
    monkeypatch.setattr(set_similarity, "FIRST_PARTNERS", 1)
    source = random.Random(percent)
    texts = [None, "", " \n ", "one", "One", "two words", "a b c d"]
    for words, members, changes in [(300, 60, 12), (120, 40, 4), (60, 40, 2), (25, 30, 1), (12, 20, 1), (900, 12, 30)]:
        texts += _family(source, words, members, changes)
    source.shuffle(texts)
    found = set_similarity.similar_documents(corpus(texts), 3, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(texts, 3, percent)


def test_similar_sets_share_a_key():
    source, edges = np.random.default_rng(3), set_similarity.band_edges(90)
    for n in (10, 19, 20, 57, 58, 400, 1500):
        for _ in range(20):
            pool = np.unique(source.integers(0, 1 << 63, 2 * n).astype(np.uint64) * np.uint64(2))
            source.shuffle(pool)
            gone = int(source.integers(0, n // 20 + 1))
            a, b = pool[:n], pool[gone : n + gone + int(source.integers(0, n // 20 + 1))]
            both = len(np.intersect1d(a, b))
            if 100 * both >= 90 * (len(a) + len(b) - both) and len(a) + len(b) > 2 * both:
                assert len(np.intersect1d(*(set_similarity.tile_keys(np.sort(x), edges, 90) for x in (a, b))))


def test_odd_ids_and_empty_tables(corpus):
    text = " ".join(map(str, range(50)))
    rows = set_similarity.similar_documents(corpus([text, text + " more", text, "other words here"], [None, 7, 7, 7])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 7), (7, 7), (7, 7), (7, 7)]
    assert set_similarity.similar_documents(corpus([])).count() == 0
