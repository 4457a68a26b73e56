"""Duplicate removal at the level of documents, lines, sentences and bytes, against brute force."""

import re

import numpy as np
import pytest

from demandcast.llm import near_duplicates, repeated_spans, repeated_units
from demandcast.llm.components import components
from demandcast.llm.staging import new_folder


def _changed(text, every):
    words = text.split(" ")
    words[::every] = ["changed"] * len(words[::every])
    return " ".join(words)


def test_components_of_chains_and_loops(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(10, 40)] + [(5, 5), (3, 1), (1, 2), (1, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges, new_folder(spark)).collect()}
    assert found == {**{k: 10 for k in range(11, 41)}, 2: 1, 3: 1}


def test_near_duplicate_groups_equal_brute_force(corpus, prose):
    texts = [prose(120) for _ in range(12)]
    texts += [_changed(texts[k % 4], 40 + 10 * k) for k in range(12)] + [texts[0]] * 3 + [None, "", "  ", "two words", "TWO words"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))})
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates.near_duplicate_groups(corpus(texts), 3, 85).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"], r["kept"]) for r in rows} == {
        i: (parent[i], len(sets[i]), parent[i] == i) for i in range(len(texts))
    }


@pytest.mark.parametrize("crowd", [1000, 40])
def test_links_inside_a_crowd_are_found(corpus, crowd, monkeypatch):
    """Documents of one made-up template, 0.8 alike, among which pairs are more alike."""
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    source = np.random.default_rng(1)
    base, texts = [f"t{k}" for k in range(400)], []
    for pair in range(150):
        text = list(base)
        for k in source.choice(400, 15, replace=False):
            text[k] = f"p{pair}x{k}"
        for copy in range(2):
            own = list(text)
            for k in source.choice(400, 4, replace=False):
                own[k] = f"c{pair}x{copy}x{k}"
            texts.append(" ".join(own))
    rows = near_duplicates.near_duplicate_groups(corpus(texts), 3, 85).collect()
    together = {r["doc_id"]: r["component_id"] for r in rows}
    assert sum(together[2 * k] == together[2 * k + 1] for k in range(150)) >= (150 if crowd == 1000 else 148)
    assert len(set(together.values())) >= 140


def test_near_duplicates_of_odd_ids_and_of_nothing(corpus):
    rows = near_duplicates.near_duplicate_groups(corpus(["a b c d e f"] * 4, [None, 3, 3, 9])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True), (9, 3, False)]
    assert near_duplicates.near_duplicate_groups(corpus([])).count() == 0


def test_repeated_sentences_go_and_offsets_point_to_them(corpus):
    passage = "Here is one sentence that was pasted into several different texts. "
    texts = ["Start. " + passage + "End é.", "Ünlike. " + passage + "Other.", None, "", passage.strip()]
    rows = {r["doc_id"]: r for r in repeated_units.without_repeated_units(corpus(texts)).collect()}
    assert [rows[k]["text"] for k in range(5)] == [texts[0], "Ünlike. Other.", None, "", ""]
    span = rows[1]["removed"][0]
    assert texts[1][span["start"] : span["stop"]] == passage


def test_repeated_passages_of_short_sentences_go(corpus):
    passage = "It rained. We stayed in. Nobody came.\nThe fire went out. Then it was dark. We slept. "
    texts = ["Before. " + passage + "After that.", "Quite another start! " + passage + "Other end.", passage, "Row on. " * 12, "Too short. "] + ["Too short. "]
    rows = {r["doc_id"]: r for r in repeated_units.without_repeated_units(corpus(texts)).collect()}
    assert [rows[k]["text"] for k in range(6)] == [texts[0], "Quite another start! Other end.", "", "Row on. " * 4, texts[4], texts[5]]
    assert [tuple(span) for span in rows[1]["removed"]] == [(21, 21 + len(passage))]


def test_longest_matches_equal_brute_force():
    texts = [b"abracadabra", b"", b"cadabrab", b"bbbbbb", b"a"]
    best, at = repeated_spans.longest_matches(texts), 0
    starts = [(i, j) for i, text in enumerate(texts) for j in range(len(text))]
    for i, text in enumerate(texts):
        for j in range(len(text)):
            others = [texts[a][b:] for a, b in starts if (a, b) != (i, j)]
            assert best[at + j] == max(len(re.match(b"".join(b"(?:%c" % c for c in text[j:]) + b")?" * len(text[j:]), other)[0]) for other in others)
        at += len(text) + 1


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages_equal_brute_force(corpus, prose, crowd, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    shared, border = prose(60), prose(33)[:198]
    texts = [prose(30) + shared + prose(9), prose(50), shared + prose(40), prose(20) + shared[50:] + "é" * 150, "x" * 500, border, border, None, ""]
    raw = [(text or "").encode() for text in texts]
    seen = {}
    for i, text in enumerate(raw):
        for j in range(len(text) - 199):
            seen.setdefault(text[j : j + 200], []).append((i, j))
    gone = [np.zeros(len(text), bool) for text in raw]
    for places in seen.values():
        for i, j in places if len(places) > 1 else ():
            gone[i][j : j + 200] = True
    rows = repeated_spans.without_repeats(corpus(texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {i: bytes(np.frombuffer(text, np.uint8)[~gone[i]]) for i, text in enumerate(raw)}
