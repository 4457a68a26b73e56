"""Periodic runs against brute force."""

import hashlib
import random

from demandcast.llm import periodic_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop), period)
            start = stop - period + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _kept(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def test_runs_equal_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GRID", 64)
    source = random.Random(1)
    texts = [None, "", " \t\n", "a", "é " * 5, "é " * 6, "a b " * 4 + "a", "ab ab ab " * 9, "x " * 5000]
    for _ in range(150):
        text = [source.choice("abc") for _ in range(source.randrange(40))]
        for _ in range(source.randrange(4)):
            block = [source.choice("ab") for _ in range(source.randint(1, 40))]
            text += (block * 12)[: source.randint(1, 12 * len(block))]
        texts.append(source.choice([" ", "\n", "  "]).join(text))
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(corpus(texts)).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = _runs(words)
        assert [tuple(run) for run in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == (_kept(words, runs) if runs else None)
        assert report[i]["collapsed_sha256"] == hashlib.sha256(_kept(words, runs).encode()).hexdigest()
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (report[i]["start"], report[i]["length"], report[i]["period"]) == best


def test_repeated_rows_and_empty_tables(corpus):
    rows = periodic_runs.run_report(corpus(["a " * 9, "a " * 9, "b"], [None, None, None])).collect()
    assert sorted(r["n_runs"] for r in rows) == [0, 1, 1]
    assert periodic_runs.run_report(corpus([])).count() == 0
