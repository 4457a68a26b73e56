"""Benchmark phrases in documents, against plain Python."""

import random
import re

from demandcast.llm import decontamination


def test_hits_equal_brute_force(spark, corpus):
    source, window = random.Random(11), 3
    write = lambda most: "".join(source.choice(["a", "B", "c", "é"]) + source.choice([" ", ", ", "\n"]) for _ in range(source.randint(0, most)))
    texts = [write(40) for _ in range(60)] + ["", None, "a"]
    items = [(k, write(8)) for k in range(25)] + [(90, None), (91, "..."), (92, "b")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            size = min(window, len(phrase))
            for part in (phrase[k : k + size] for k in range(len(phrase) - size + 1) if size):
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == part:
                        found.add(item)
                        hit.update(range(at, at + size))
        expected[i] = (len(doc), len(hit), sorted(found))
    rows = decontamination.contamination(corpus(texts), spark.createDataFrame(items, "item_id long, text string"), window=window)
    rows = rows.select("doc_id", "n_words", decontamination.covered().alias("n_hit"), "items").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in rows} == expected
