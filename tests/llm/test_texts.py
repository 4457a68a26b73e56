"""Scoring, searching, fingerprinting, extracting, pseudonymizing and packing texts."""

import datetime
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import decontamination, fingerprints, main_text, packing, pseudonyms, quality

KEY = b"0123456789abcdef"


def test_quality_is_learnt_from_labels(spark, corpus, prose):
    texts = [prose(60) if k % 2 else " ".join(w + "###" for w in prose(60).split()) for k in range(80)] + [None, ""]
    docs = corpus(texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(41, None), (None, 1)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == bool(k % 2) for k in range(40, 80))
    assert 0 <= scores[80] == scores[81] <= 1


def test_held_out_accuracy_on_labelled_documents(spark, sf_dir):
    found = quality.document_quality(spark, sf_dir).where("held_out").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_phrases_are_found_exactly_and_in_proximity(spark, corpus):
    texts = ["We saw: One two THREE four, then left.", "one two", "three four", "one two big three four", None, ""]
    items = spark.createDataFrame([(7, "one two three four"), (8, ""), (9, None), (None, "we saw")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(corpus(texts), items).collect()}
    assert {k: r["items"] for k, r in found.items() if r["items"]} == {0: [7]}
    assert [tuple(s) for s in found[0]["spans"]] == [(2, 6)]
    near = decontamination.contamination(corpus(texts), items, slop=1).where("size(items) > 0").collect()
    assert {r["doc_id"] for r in near} == {0, 3}


def test_phrases_in_several_blocks_are_merged(spark, corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "PHRASES_PER_BLOCK", 2)
    items = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(5)], "item_id long, text string")
    row = decontamination.contamination(corpus(["w0 w1 w2 w3 w4 w5 end"]), items, window=2).select("items", decontamination.covered().alias("n")).first()
    assert (sorted(row["items"]), row["n"]) == ([0, 1, 2, 3, 4], 6)


def test_fingerprints_follow_the_next_document(corpus, prose):
    texts = [prose(200), prose(300), "", None, prose(200), "tiny"]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprints(corpus(texts, [4, 10, 11, 12, 30, 31])).collect()}
    assert len(rows) == 6 and rows[11]["fingerprint"] == rows[12]["fingerprint"] == ""
    assert rows[4]["near_edited"] > 0.3 > rows[4]["near_next"]
    assert rows[11]["near_next"] == 1.0 and rows[31]["n_chars"] == 4
    assert fingerprints.fingerprints(corpus([])).count() == 0


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    page = """<body><header>Site</header><div class="menu">Home</div><div class="post-{0}"><h1>Title {0}</h1><p>A <b>lo</b>ng
      paragraph &amp; more text here<br>next</p><script>var a = "<p>";</script><div class="ads">Buy</div><form>Mail</form>
      <div id="comments"><p>{1}</p></div></div><aside>Side</aside><footer>End"""
    pages = [(k, "http://a.example/x", page.format(k, "a reader wrote this " * k)) for k in range(3)] + [(3, None, None), (4, "http://b.example", "")]
    rows = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {**{k: f"Title {k} A long paragraph & more text here next" for k in range(3)}, 3: "", 4: ""}


def test_main_text_keeps_the_whole_article(spark):
    body, intro = "body text " * 100, "intro text " * 20
    nested = f"<body><main><p>Top</p><article><h1>Title</h1><p>{intro}</p><div class='body'>{body}</div></article></main></body>"
    sections = f"<body><div class='part'>{body}</div><div class='ads'>Buy</div><div class='part'>{intro}</div><div class='part'><a>Link</a></div></body>"
    headed = f"<body><header>Site</header><main><header><h1>Title</h1></header><div>{body}</div></main></body>"
    pages = [(1, "http://a.example", nested), (2, "http://b.example", sections), (3, "http://c.example", headed)]
    rows = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {1: f"Title {intro}{body}".strip(), 2: f"{body}{intro}".strip(), 3: f"Title {body}".strip()}


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "192.168.10.7", "2001-02-28", "28.2.2001", "+1 (212) 555-0134", "123-45-6789", "DE89370400440532013000"])
def test_pseudonyms_keep_the_format_and_link_equal_values(value):
    """The values are made up or published examples."""
    text = f"a {value}, b {value}"
    first, second = pseudonyms.replacements(text, KEY)
    assert first[3] == second[3] != value
    assert [c.isdigit() for c in first[3] if not c.isdigit() or "." not in value] == [c.isdigit() for c in value if not c.isdigit() or "." not in value]
    again = pseudonyms.replacements(first[3], KEY)
    assert [(a[0], a[1], a[2]) for a in again] == [(0, len(first[3]), first[2])]


@pytest.mark.parametrize(
    "text, values",
    [
        ("4111111111111111 12/27", ["4111111111111111"]),
        ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
        ("7536784127813050 4845168114407329", ["7536784127813050", "4845168114407329"]),
        ("+1 212 555 0134 4111111111111111", ["+1 212 555 0134", "4111111111111111"]),
    ],
)
def test_values_followed_by_other_numbers_are_changed(text, values):
    """The values are made up or published examples."""
    assert [text[a:b] for a, b, *_ in pseudonyms.replacements(text, KEY)] == values


def test_no_digits_of_overlapping_cards_stay():
    """Both the first four and the last four groups pass the check digit; the numbers are made up."""
    card = "4111 1111 1111 1111"
    year = next(y for y in range(1000, 9999) if pseudonyms.check_digit(f"{y}41111111111") == "1" and pseudonyms.check_digit(f"{y}411111111111111") != "1")
    found = pseudonyms.replacements(f"{year} {card}", KEY)
    assert found[0][0] == 0 and found[-1][1] == len(card) + 5


@pytest.mark.parametrize("text", ["+٩٦٦ ٥٠ ١٢٣ ٤٥٦٧", "४१११ ११११ ११११ ११११", "иван.7@example.com", "٢٠٠١-٠٢-٢٨"])
def test_every_reported_value_changes_within_its_script(text):
    """The values are made up or published examples in other digits."""
    ((start, stop, _, new),) = pseudonyms.replacements(text, KEY)
    assert new != text[start:stop] and [pseudonyms.kind_of(c) for c in new] == [pseudonyms.kind_of(c) for c in text[start:stop]]


def test_permutation_is_one_to_one_and_invalid_values_stay(corpus):
    assert sorted(pseudonyms.permute(k, 997, KEY, "t") for k in range(997)) == list(range(997))
    texts = ["card 4111 1111 1111 1112, 2001-02-30, 300.1.1.1", None, "", "mail ann.b7@example.com"]
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymized(corpus(texts), KEY).collect()}
    assert [rows[k]["text"] for k in range(3)] == texts[:3]
    assert rows[3]["text"] != texts[3] and rows[3]["text"].endswith("@example.com")
    assert datetime.date.fromisoformat(pseudonyms.replacements("1999-12-31", KEY)[0][3])


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_word_ids_equal_the_tokenizer_on_many_scripts():
    from tokenizers import Tokenizer

    source, tokenizer = random.Random(5), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    letters = "aBzéßİıŞΣςσДйשنक्षत한日本ﬁ０1٣²½'’.,!?-–…()  \n\t\u00a0\u0301😀"
    texts = ["İZMİRLİ.", "TATİLİ,", *("".join(source.choices(letters, k=source.randint(1, 12))) for _ in range(20_000))]
    ids = packing.WordIds(packing.vocabulary_file()).encode(texts)
    for text, own, code in zip(texts, ids, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert own == struct.pack(f"<{len(code.ids)}I", *code.ids), text


def test_packed_ids_round_trip(corpus, prose):
    from tokenizers import Tokenizer

    texts = [prose(k * 37) for k in range(40)] + [None, "", "ΣΑΣ, it's <|endoftext|> café.　³4 ''x", "don't.stop!!"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    pieces = packing.pack(corpus(texts), packing.vocabulary_file(), length=256).toPandas()
    for doc, text in enumerate(texts):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert b"".join(own.ids) == struct.pack(f"<{len(ids)}I", *ids)
    full = pieces.sort_values("offset").groupby("sequence_id").length.sum()
    assert all(n <= 256 and n & (n - 1) == 0 for n in full)
