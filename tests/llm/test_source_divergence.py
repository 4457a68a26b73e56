"""Divergence of sources against plain Python with whole numbers of any size."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandcast.llm import source_divergence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "text string, lang string, source string, rank int"


def _expected(rows, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    apart = lambda p, q: (p - q) ** 2 // q
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= 3]
        share = lambda n: {t: 1 + 10**9 * (n[t] + 1) // (sum(n[t] for t in kept) + len(kept)) for t in kept}
        sources = {source: n for (name, source), n in counts.items() if name == lang}
        p, q = {source: share(n) for source, n in sources.items()}, share(sum(sources.values(), Counter()))
        for source in sources:
            pairs = [(-sum(apart(p[source][t], p[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(-apart(p[source][t], q[t]), t.encode()) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for rank, (value, item) in enumerate(found, 1):
                    yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize("cells,held", [(10**6, 10**6), (20, 4)])
def test_divergence_equals_plain_python(spark, cells, held, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
    monkeypatch.setattr(source_divergence, "HELD_ROWS", held)
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 4)
    pick = random.Random(2)
    words = ["the", "The", "ÉTÉ", "été", "ab c", "x1y", "日本", "zebra", "Q", "q-r", "\x00", "rare" * 9]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(30))), pick.choice(["en", "fr", None]), pick.choice(["a", "b", "ü", None])) for _ in range(80)]
    rows += [(None, "en", "a"), ("", "xx", "only"), ("once", "yy", "a"), (None, "yy", "b")]
    found = source_divergence.source_divergence(spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, 4))


def test_shares_of_huge_counts_are_exact():
    counts, totals = np.array([0, 5 * 10**14, 10**15 - 1]), np.array([10**15, 10**15 + 7, 10**15])
    assert list(source_divergence.shares(counts, totals)) == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]


def test_an_empty_table_has_no_divergences(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
