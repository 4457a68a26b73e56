"""Remove sentences and lines that occur earlier in the corpus.

Texts are cut after every line feed and after every full stop, exclamation or question
mark that white space follows, so passages are found wherever they were pasted into a
line. A unit is the shortest run of neighbouring sentences that has ``MIN_WORDS`` words,
from each sentence on and up to each sentence. So the units of a repeated passage cover
all its sentences, however short they are and whatever stands around it.

A unit's lower-cased words are hashed, equal digests are grouped over all documents, and
the occurrence with the smallest document id and offset stays. Occurrences that overlap
that one stay too. The removed spans are returned as offsets into the original text.

Passages of fewer than ``MIN_WORDS`` words always stay. Null and empty texts have no
units. Repeated rows are one document and get the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

MIN_WORDS = 8
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True
STOPS = np.isin(np.arange(256), [33, 46, 63])
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def runs(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last edge of the shortest runs of enough words that begin or end at each sentence.

    ``firsts`` counts the words before each edge between sentences.
    """
    filled = np.flatnonzero(np.diff(firsts))
    after = np.searchsorted(firsts, firsts[filled] + MIN_WORDS)
    before = np.searchsorted(firsts, firsts[filled + 1] - MIN_WORDS, "right") - 1
    ahead, back = after < len(firsts), before >= 0
    pairs = np.concatenate([filled[ahead] * len(firsts) + after[ahead], before[back] * len(firsts) + filled[back] + 1])
    return np.divmod(np.unique(pairs), len(firsts))


def unit_hashes(docs: DataFrame) -> DataFrame:
    """``doc, doc_id, start, stop, unit`` of every unit of enough words; offsets count characters."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            data, offsets = bytesops.flat(block.column("text"))
            if not len(data):
                continue
            after = data == 10
            after[1:] |= STOPS[data[:-1]] & SPACES[data[1:]]
            edges = np.union1d(np.flatnonzero(after) + 1, offsets)
            low = bytesops.LOWER[data]
            starts, ends, _ = bytesops.words(low, edges, IS_WORD)
            hashes = bytesops.span_hash(bytesops.rolling(low), starts, ends)
            firsts = np.searchsorted(starts, edges)
            sums = np.append(np.uint64(0), np.cumsum(hashes * bytesops.powers(bytesops.BASE, len(hashes))))
            begins, stops = runs(firsts)
            text = np.searchsorted(offsets, edges[begins], "right") - 1
            inside = edges[stops] <= offsets[text + 1]
            begins, stops, text = begins[inside], stops[inside], text[inside]
            a, b = firsts[begins], firsts[stops]
            digest = bytesops.mix((sums[b] - sums[a]) * bytesops.powers(bytesops.INVERSE, len(sums))[a] + (b - a).astype(np.uint64))
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            begin = chars[offsets[text]]
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc").take(owner), block.column("doc_id").take(owner), pa.array(chars[edges[begins]] - begin), pa.array(chars[edges[stops]] - begin), pa.array(digest.view(np.int64))],
                ["doc", "doc_id", "start", "stop", "unit"],
            )

    return in_tasks(docs.select(_row_key(), F.col("doc_id").cast("long"), "text"), cut, "doc long, doc_id long, start long, stop long, unit long")


def joined(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Sorted spans with those that overlap made one."""
    out: list[dict[str, int]] = []
    for span in spans:
        if out and span["start"] < out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], span["stop"])
        else:
            out.append(span)
    return out


def without_repeated_units(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the ``removed`` spans of every row."""
    units = staged(unit_hashes(docs), new_folder(docs.sparkSession), "units")
    again = units.groupBy("unit").agg(F.count("*").alias("n")).where("n > 1").select("unit")
    units = units.join(again, "unit")
    first = units.groupBy("unit").agg(F.min(F.struct("doc_id", "start", "doc", "stop")).alias("first"))
    later = (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.stop"))
    spans = units.join(first, "unit").where(later).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("removed"))
    rows = docs.select("doc_id", _row_key(), "text").join(spans, "doc", "left")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            texts, spans = [], []
            for text, removed in zip(block.column("text").to_pylist(), block.column("removed").to_pylist()):
                removed = joined(removed) if removed else removed
                spans.append(removed)
                if removed:
                    ends = [0, *(span["stop"] for span in removed)]
                    text = "".join(text[a:b] for a, b in zip(ends, [*(span["start"] for span in removed), len(text)]))
                texts.append(text)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, block.column("removed").type)], ["doc_id", "text", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_tasks(rows.select("doc_id", "text", "removed"), rest, f"doc_id {kind}, text string, removed array<struct<start:long,stop:long>>")


def documents_without_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without sentences and lines that occur earlier, and the spans removed."""
    clean = without_repeated_units(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return clean.withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<start:long,stop:long>>")))
