"""Find benchmark phrases in training documents with a positional inverted index.

The index is a stored table of segments. A segment covers a few megabytes of
documents and holds, for each term, the positions at which it stands. A search
takes a phrase's terms from the rarest of the segment to the most frequent and
keeps the positions at which every list, shifted by the term's offset, agrees;
with a slop the lists may disagree by so many words, which finds proximity matches.

Only terms that can occur in a test phrase are stored: a bitmap of fixed size
tells them, so nothing that tasks are given grows with the test set. Phrases are
searched in blocks of a fixed number, each against all segments.

Null or empty documents have no words and no matches. Items without words match
nothing. Repeated rows are separate documents; items with equal ids count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True
BITMAP_BITS = 22
PHRASES_PER_BLOCK = 20_000
WINDOW = 10
SEGMENT_BYTES = 1 << 21
SEGMENT = "segment long, doc_ids array<long>, firsts binary, terms binary, ends binary, positions binary"
MATCHES = "segment long, row int, doc_id long, n_words long, items array<long>, spans array<struct<start:int,stop:int>>"


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all words of the texts, lower-cased, and each text's first word."""
    data, offsets = bytesops.flat(column)
    data = bytesops.LOWER[data]
    starts, ends, firsts = bytesops.words(data, offsets, IS_WORD)
    return bytesops.span_hash(bytesops.rolling(data), starts, ends), firsts


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All runs of ``window`` consecutive words of every item, as ``item_id`` and term hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            terms, firsts = terms_of(block.column("text"))
            ids, runs = [], []
            for item, a, b in zip(block.column("item_id").to_pylist(), firsts[:-1], firsts[1:]):
                for k in range(a, max(b - window + 1, a + (b > a))):
                    ids.append(item)
                    runs.append(terms[k : min(k + window, b)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, pa.binary())], ["item_id", "terms"])

    return in_tasks(items.select("item_id", "text").where("item_id is not null"), cut, "item_id long, terms binary").distinct()


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def bitmap(tests: DataFrame) -> np.ndarray:
    """Which hash slots hold a term of a test phrase."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = b"".join(batch.column("terms").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(np.frombuffer(runs, np.uint64))))], ["slot"])

    marks = np.zeros(1 << BITMAP_BITS, bool)
    marks[in_tasks(tests.select("terms"), slots, "slot long").distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return marks


def build_index(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """Segments with the positions of all words whose hash slot is marked."""
    packed = np.packbits(marks)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        wanted = np.unpackbits(packed).astype(bool)
        number = TaskContext.get().partitionId() << 32
        for block in bytesops.blocks(batches, limit=SEGMENT_BYTES):
            terms, firsts = terms_of(block.column("text"))
            at = np.flatnonzero(wanted[_slots(terms)])
            order = np.argsort(terms[at], kind="stable")
            found = terms[at][order]
            ends = np.flatnonzero(np.append(found[1:] != found[:-1], True)) if len(found) else np.zeros(0, np.int64)
            binary = [firsts.astype(np.int32), found[ends], (ends + 1).astype(np.int32), at[order].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in binary)],
                ["segment", "doc_ids", "firsts", "terms", "ends", "positions"],
            )
            number += 1

    return in_tasks(docs.select(F.col("doc_id").cast("long"), "text"), segments, SEGMENT)


def find(tests: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and start of every match in one segment.

    ``tests`` has a row of term hashes for each phrase, filled up with zeros.
    """
    if not len(terms) or not len(tests):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    known = np.minimum(np.searchsorted(terms, tests), len(terms) - 1)
    used = tests != 0
    alive = np.flatnonzero(((terms[known] == tests) | ~used).all(1))
    known, used = known[alive], used[alive]
    begins = np.append(0, ends[:-1])
    lengths = np.where(used, (ends - begins)[known], np.iinfo(np.int64).max)
    order = np.argsort(lengths, axis=1, kind="stable")
    rarest = known[np.arange(len(alive)), order[:, 0]] if len(alive) else np.zeros(0, np.int64)
    counts = (ends - begins)[rarest]
    phrase = np.repeat(np.arange(len(alive)), counts)
    entry = np.arange(counts.sum()) + np.repeat(begins[rarest] - np.cumsum(counts) + counts, counts)
    starts = positions[entry].astype(np.int64) - order[phrase, 0]
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), ends - begins) << 32 | positions
    for k in range(1, tests.shape[1]):
        offset = order[phrase, k]
        wanted = (known[phrase, offset] << 32) + starts + offset
        near = np.searchsorted(keys, wanted - slop)
        hit = (near < len(keys)) & (keys[np.minimum(near, len(keys) - 1)] <= wanted + slop) | ~used[phrase, offset]
        phrase, starts = phrase[hit], starts[hit]
    return alive[phrase], starts


def search(index: DataFrame, tests: DataFrame, slop: int = 0) -> DataFrame:
    """The matching items and the matched word spans of every document of the index.

    ``slop`` 0 asks for exact phrases; otherwise each word may stand up to so many
    words away from its place relative to the phrase's rarest word.
    """
    rows = tests.select("item_id", "terms").toLocalIterator(prefetchPartitions=False)
    found = None
    while True:
        block = [row for _, row in zip(range(PHRASES_PER_BLOCK), rows)]
        if found is not None and not block:
            return found
        part = _search_block(index, block, slop)
        found = part if found is None else _merged(found.unionByName(part))


def _merged(found: DataFrame) -> DataFrame:
    return found.groupBy("segment", "row", "doc_id", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.flatten(F.collect_list("spans")).alias("spans")
    )


def _search_block(index: DataFrame, block: list, slop: int) -> DataFrame:
    runs = [np.frombuffer(row["terms"], np.uint64) for row in block]
    widths = np.array([len(run) for run in runs], np.int64)
    tests = np.zeros((len(runs), max([1, *widths])), np.uint64)
    for i, run in enumerate(runs):
        tests[i, : len(run)] = run
    items = np.array([row["item_id"] for row in block], np.int64)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                firsts, ends, positions = (np.frombuffer(segment[c], np.int32).astype(np.int64) for c in ("firsts", "ends", "positions"))
                phrase, starts = find(tests, np.frombuffer(segment["terms"], np.uint64), ends, positions, slop)
                low, high = starts - slop, starts + widths[phrase] + slop
                doc = np.searchsorted(firsts, starts, "right") - 1
                inside = (starts >= 0) & (starts + widths[phrase] <= firsts[np.minimum(doc + 1, len(firsts) - 1)])
                n = len(segment["doc_ids"])
                hits: list[tuple[set, list]] = [(set(), []) for _ in range(n)]
                for d, p, a, b in zip(doc[inside], phrase[inside], low[inside], high[inside]):
                    hits[d][0].add(int(items[p]))
                    hits[d][1].append({"start": int(max(a, firsts[d]) - firsts[d]), "stop": int(min(b, firsts[d + 1]) - firsts[d])})
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": [segment["segment"]] * n,
                        "row": pa.array(range(n), pa.int32()),
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "n_words": np.diff(firsts),
                        "items": pa.array([sorted(h[0]) for h in hits], pa.list_(pa.int64())),
                        "spans": pa.array([_union(h[1]) for h in hits], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    }
                )

    return in_tasks(index, matched, MATCHES)


def _union(spans: list[dict]) -> list[dict]:
    """Overlapping spans joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], span["stop"])
        else:
            out.append(dict(span))
    return out


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """For every document the test items it has phrases of, and the spans of those phrases."""
    folder = new_folder(docs.sparkSession)
    tests = staged(phrases(items, window), folder, "phrases")
    return search(staged(build_index(docs, bitmap(tests)), folder, "index"), tests, slop)


def covered(spans: str = "spans") -> F.Column:
    """How many words the spans cover, overlaps counted once."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n"))

    def add(done: F.Column, span: F.Column) -> F.Column:
        more = F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))
        return F.struct(F.greatest(done["stop"], span["stop"]).alias("stop"), (done["n"] + more).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, hit words and matching benchmark items of every document."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        covered().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))).cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any phrase of the benchmark, with their columns unchanged."""
    hits = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("size(items) > 0")
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
