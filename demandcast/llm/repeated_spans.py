"""Remove byte passages that occur more than once in a corpus.

Every window of ``LEAST`` bytes names as its anchor the k-gram in it with the smallest
hash, so equal windows name equal anchors. Neighbouring windows with one anchor form
a stretch of text. Only stretches whose anchor occurs again can hold repeats. Equal
stretches settle each other. The different stretches of one anchor are indexed together:
a run-length Burrows-Wheeler transform keeps, at both ends of every run, the text
position and its neighbour in sorted order, and from those samples the length of the
longest match elsewhere is streamed along the text.

An anchor with more than ``CROWD`` different stretches, such as a phrase in a third of
all documents, would not fit one index; the windows of those stretches are counted by
hash across the cluster instead. Every repeated window is found either way.

Null and empty texts, and those shorter than a window, have no repeats. Repeated rows
repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

LEAST = 200
GRAM = 64
CROWD = 2000
INDEX_BYTES = 1 << 20
STRETCH = "doc long, start long, windows int, anchor long, content long"


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def stretches(docs: DataFrame) -> DataFrame:
    """Runs of neighbouring windows with one anchor, with hashes of the anchor and of their text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            data, offsets = bytesops.flat(block.column("text"))
            if len(data) < LEAST:
                continue
            sums = bytesops.rolling(data)
            grams = bytesops.span_hash(sums, np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
            anchor = bytesops.smallest_within(grams, LEAST - GRAM + 1)
            step = np.zeros(len(data) + 1, np.int8)
            long = np.diff(offsets) >= LEAST
            np.add.at(step, offsets[:-1][long], 1)
            np.add.at(step, offsets[1:][long] - LEAST + 1, -1)
            inside = np.cumsum(step[: len(anchor)]) > 0
            turn = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
            starts = np.flatnonzero(turn)
            ends = np.append(starts[1:], len(anchor))
            starts, ends = starts[inside[starts]], ends[inside[starts]]
            owner = np.searchsorted(offsets, starts, "right") - 1
            content = bytesops.span_hash(sums, starts, ends - 1 + LEAST)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc").take(pa.array(owner)),
                    pa.array(starts - offsets[owner]),
                    pa.array((ends - starts).astype(np.int32)),
                    pa.array(grams[anchor[starts]].view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                ["doc", "start", "windows", "anchor", "content"],
            )

    return in_tasks(docs.select(_row_key(), "text"), cut, STRETCH)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the last symbols of different texts must differ."""
    ranks, span = symbols.astype(np.uint64), 1
    while True:
        shifted = np.zeros_like(ranks)
        shifted[: len(ranks) - span] = ranks[span:] + np.uint64(1)
        keys = ranks << np.uint64(32) | shifted
        order = np.argsort(keys)
        keys = keys[order]
        new = np.append(False, keys[1:] != keys[:-1])
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(new)
        span *= 2
        if new[1:].all():
            return order


def longest_matches(texts: list[bytes]) -> np.ndarray:
    """For each position of the texts, each followed by one end mark, the longest match starting elsewhere."""
    lengths = np.array([len(text) for text in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    marks = np.cumsum(lengths + 1) - 1
    symbols = data.astype(np.int64) + len(texts)
    symbols[marks] = np.arange(len(texts))
    left = np.repeat(marks, lengths + 1) - np.arange(len(data))

    order = suffix_order(symbols)
    transform = symbols[order - 1]
    ends = np.flatnonzero(transform[1:] != transform[:-1])
    best = np.zeros(len(data), np.int64)
    for at, other in ((order[ends + 1], order[ends]), (order[ends], order[ends + 1])):
        samples = np.zeros(len(data), np.int64)
        samples[at] = _common(data, at, other, np.minimum(left[at], left[other])) + at
        known = np.zeros(len(data), np.int64)
        known[at] = at
        known[marks[:-1] + 1] = marks[:-1] + 1
        reach = samples[np.maximum.accumulate(known)]
        best = np.maximum(best, reach - np.arange(len(data)))
    return best


def _common(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``most``."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = np.zeros(len(a), np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        same = eights[a[active] + length[active]] == eights[b[active] + length[active]]
        run = np.where(same.all(1), 8, np.argmin(same, 1))
        length[active] += run
        active = active[(run == 8) & (length[active] < most[active])]
    return np.minimum(length, most)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches that arrive sorted by anchor; an index ends between two anchors."""

    def matched(rows: list[dict]) -> pa.RecordBatch:
        best = longest_matches([row["bytes"] for row in rows]) >= LEAST
        out, at = [], 0
        for row in rows:
            n = len(row["bytes"])
            if row["copies"] == 1:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], best[at : at + n].astype(np.int8), [0]])))
                out += [(row["doc"], row["start"] + int(a), row["start"] + int(b) - 1 + LEAST) for a, b in zip(edges[::2], edges[1::2])]
            at += n + 1
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3, ["doc", "start", "stop"])

    rows: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= INDEX_BYTES and row["anchor"] != rows[-1]["anchor"]:
                yield matched(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row["bytes"])
    if rows:
        yield matched(rows)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window of the stretches."""
    for block in bytesops.blocks(batches, "bytes", 1 << 18):
        data, offsets = bytesops.flat(block.column("bytes"))
        counts = np.diff(offsets) - LEAST + 1
        row = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[row] + inner
        hashes = bytesops.span_hash(bytesops.rolling(data), starts, starts + LEAST)
        start = block.column("start").to_numpy()[row] + inner
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), block.column("doc").take(pa.array(row)), pa.array(start), block.column("copies").take(pa.array(row))],
            ["window", "doc", "start", "copies"],
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, start, stop`` of byte spans made of repeated windows; spans may overlap."""
    folder = new_folder(docs.sparkSession)
    found = staged(stretches(docs), folder, "stretches")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = staged(found.join(again, "anchor"), folder, "repeated-anchors")
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("first"))
    contents = staged(contents.select("anchor", "content", "copies", "first.*"), folder, "contents")
    copied = found.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    copied = copied.select("doc", "start", (F.col("start") + F.col("windows") - 1 + LEAST).alias("stop"))

    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = contents.join(kinds, "anchor").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows", "copies", "kinds")).alias("part"))
    bytes_ = docs.select(_row_key(), F.col("text").cast("binary").alias("bytes"))
    parts = bytes_.join(open_, "doc").select("doc", "bytes", F.explode("part").alias("part")).select("doc", "part.*", F.expr("substring(bytes, cast(part.start as int) + 1, part.windows - 1 + " + str(LEAST) + ")").alias("bytes"))
    parts = staged(parts.dropDuplicates(["doc", "start"]), folder, "parts")
    indexed = parts.where(F.col("kinds") <= CROWD).repartition("anchor").sortWithinPartitions("anchor")
    indexed = in_tasks(indexed, _indexed, "doc long, start long, stop long")
    windows = in_tasks(parts.where(F.col("kinds") > CROWD), _windows, "window long, doc long, start long, copies long")
    several = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    crowded = windows.where("copies = 1").join(several, "window", "left_semi").select("doc", "start", (F.col("start") + LEAST).alias("stop"))
    return copied.unionByName(indexed).unionByName(crowded)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining bytes as ``kept``, ``n_bytes`` and the removed ``spans`` of every row."""
    spans = repeated_spans(docs).distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    rows = docs.select("doc_id", _row_key(), F.coalesce(F.col("text"), F.lit("")).alias("text")).join(spans, "doc", "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            kept, sizes, gone = [], [], []
            for text, found in zip(block.column("text").cast(pa.binary()).to_pylist(), block.column("found").to_pylist()):
                parts, spans, at = [], [], 0
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if spans and span["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], span["stop"])
                    else:
                        spans.append(dict(span))
                for span in spans:
                    parts.append(text[at : span["start"]])
                    at = span["stop"]
                kept.append(b"".join([*parts, text[at:]]))
                sizes.append(len(text))
                gone.append(spans)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, kind)], ["doc_id", "kept", "n_bytes", "spans"]
            )

    return in_tasks(rows.select("doc_id", "text", "found"), removed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, spans array<struct<start:long,stop:long>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    clean = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return clean.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
