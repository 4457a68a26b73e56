"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of consecutive words in which every word equals the one ``period``
words before, with the smallest such period, that spans at least ``MIN_REPEATS`` periods
and ``MIN_WORDS`` words and can't be extended. Periods are handled by octave: for periods
from p to 2p - 1 a document is laid out in tiles of 8p words, a new one every 2p words.
A run is long enough to put two equal blocks of one period on both sides of some tile's
middle. From there the longest matches to the right and to the left (the values of the
Z-function at that border) give the part of the run inside the tile. Tiles are solved
independently; the parts meet again by document and period, where overlapping ones are
joined.

Null, empty and blank texts have no words and no runs. Every row is a document of its
own, whatever its id, so repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

MIN_REPEATS, MIN_WORDS = 4, 6
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
GRID = 1 << 18
PARTS = "array<struct<period:long,start:long,stop:long>>"
RUNS = "array<struct<start:long,length:long,period:long>>"


class Spans:
    """Compares any two equally long stretches of a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * bytesops.powers(bytesops.BASE, len(hashes)), out=self.sums[1:])
        self.shifts = bytesops.powers(bytesops.BASE, len(hashes) + 1)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` equal those from ``b``, for a <= b."""
        return (self.sums[a + length] - self.sums[a]) * self.shifts[b - a] == self.sums[b + length] - self.sums[b]

    def match(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, up to ``most``, agree from ``a`` and ``b`` onwards, or before them."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(a - middle, b - middle, middle) if back else self.same(a, b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def primitive(spans: Spans, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` are no repetition of a shorter block."""
    out = np.ones(len(at), bool)
    rest, factor = period.copy(), 2
    while (rest > 1).any():
        if factor * factor > rest.max():
            # What is left of each period is 1 or a prime.
            divides, divisor = rest > 1, rest
            rest = np.ones_like(rest)
        else:
            divides, divisor = rest % factor == 0, np.full_like(rest, factor)
            while (more := rest % factor == 0).any():
                rest[more] //= factor
            factor += 1
        i = np.flatnonzero(divides)
        shorter = period[i] // divisor[i]
        out[i] &= ~spans.same(at[i], at[i] + shorter, period[i] - shorter)
    return out


def tile_parts(spans: Spans, middles: np.ndarray, first: np.ndarray, end: np.ndarray, low: int) -> tuple[np.ndarray, ...]:
    """Parts of runs with periods ``low`` to ``2 * low - 1`` in the tiles around ``middles``.

    ``first`` and ``end`` bound each tile's document. Returns tile number, period, start and stop.
    """
    tile = np.repeat(np.arange(len(middles)), low)
    period = np.tile(np.arange(low, 2 * low), len(middles))
    fits = (middles[tile] - period >= first[tile]) & (middles[tile] + period <= end[tile])
    tile, period = tile[fits], period[fits]
    twice = spans.same(middles[tile] - period, middles[tile], period)
    tile, period = tile[twice], period[twice]
    middle = middles[tile]
    new = primitive(spans, middle - period, period)
    tile, period, middle = tile[new], period[new], middle[new]
    left, right = np.maximum(middle - 4 * low, first[tile]), np.minimum(middle + 4 * low, end[tile])
    stop = middle + spans.match(middle - period, middle, right - middle)
    start = middle - period - spans.match(middle - period, middle, middle - period - left, back=True)
    # A part that ends inside its tile is a whole run and must be long enough by itself.
    cut = ((start == left) & (left > first[tile])) | ((stop == right) & (right < end[tile]))
    keep = cut | (stop - start >= np.maximum(MIN_REPEATS * period, MIN_WORDS))
    return tile[keep], period[keep], start[keep], stop[keep]


def run_parts(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document number, period, start and stop of the parts of runs in documents laid end to end.

    Equal parts of neighbouring tiles are given once. Starts and stops count from the document's first word.
    """
    spans, counts, found = Spans(hashes), np.diff(firsts), [np.zeros((4, 0), np.int64)]
    low = 1
    while len(counts) and counts.max() >= max(MIN_REPEATS * low, MIN_WORDS):
        step = 2 * low
        tiles = np.where(counts >= MIN_REPEATS * low, (counts - 1) // step, 0)
        ends = np.cumsum(tiles)
        for k in range(0, int(ends[-1]), max(GRID // low, 1)):
            number = np.arange(k, min(k + max(GRID // low, 1), int(ends[-1])))
            doc = np.searchsorted(ends, number, "right")
            middles = firsts[doc] + (number - ends[doc] + tiles[doc] + 1) * step
            tile, period, start, stop = tile_parts(spans, middles, firsts[doc], firsts[doc + 1], low)
            found.append(np.stack([doc[tile], period, start - firsts[doc[tile]], stop - firsts[doc[tile]]]))
        low *= 2
    return tuple(joined(np.concatenate(found, 1)))


def joined(parts: np.ndarray) -> np.ndarray:
    """Parts of one document and period that overlap by a period or more, made one."""
    parts = parts[:, np.lexsort(parts[::-1])]
    if parts.shape[1] < 2:
        return parts
    doc, period, start, stop = parts
    # Both ends of such parts grow together, so comparing neighbours is enough.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (period[1:] != period[:-1]) | (start[1:] + period[1:] > stop[:-1])
    at = np.flatnonzero(new)
    return np.stack([doc[at], period[at], start[at], np.maximum.reduceat(stop, at)])


def _parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words and parts of runs; a text without any is digested at once."""
    for block in bytesops.blocks(batches):
        data, offsets = bytesops.flat(block.column("text"))
        starts, ends, firsts = bytesops.words(data, offsets, NOT_SPACE)
        doc, *parts = run_parts(bytesops.span_hash(bytesops.rolling(data), starts, ends), firsts)
        order = np.argsort(doc, kind="stable")
        edges = np.searchsorted(doc[order], np.arange(block.num_rows + 1))
        values = pa.StructArray.from_arrays([pa.array(part[order]) for part in parts], ["period", "start", "stop"])
        whole = edges[1:] == edges[:-1]
        texts = block.column("text").to_pylist()
        digests = [hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest() if plain else None for text, plain in zip(texts, whole)]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("row"),
                block.column("doc_id"),
                pa.array([None if plain else text for text, plain in zip(texts, whole)], pa.string()),
                pa.array(np.diff(firsts)),
                pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), values),
                pa.array(digests, pa.string()),
            ],
            ["row", "doc_id", "text", "n_words", "parts", "collapsed_sha256"],
        )


def stitched(parts: DataFrame) -> DataFrame:
    """``row, start, length, period`` of the runs made of ``parts(row, period, start, stop)``."""
    along = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", (before.isNull() | (F.col("start") + F.col("period") > before)).cast("int"))
    runs = parts.withColumn("run", F.sum("new").over(along)).groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.select("row", "start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return runs.where(F.col("length") >= F.greatest(MIN_REPEATS * F.col("period"), F.lit(MIN_WORDS)))


def collapse(text: str | None, runs: list[dict]) -> str:
    """The words of ``text`` joined by spaces, each run reduced to its first period."""
    words = (text or "").encode().split()
    drop = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return b" ".join(word for word, gone in zip(words, np.cumsum(drop)) if not gone).decode()


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in bytesops.blocks(batches):
        texts = [collapse(text, runs or []) for text, runs in zip(block.column("text").to_pylist(), block.column("runs").to_pylist())]
        yield pa.RecordBatch.from_arrays([block.column("row"), block.column("runs"), pa.array(texts, pa.string())], ["row", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, runs`` (``start, length, period`` in words, by start, then period),
    ``collapsed``, the text with its runs reduced to one period, and ``collapsed_sha256``.
    ``collapsed`` is null where a text has no runs: then it is its words joined by single spaces.
    """
    folder = new_folder(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(in_tasks(rows, _parted, f"row long, doc_id {id_type}, text string, n_words long, parts {PARTS}, collapsed_sha256 string"), folder, "parts")
    runs = stitched(rows.select("row", F.inline("parts")))
    runs = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    texts = rows.where("text is not null").select("row", "text").join(runs, "row", "left")
    texts = in_tasks(texts, _collapsed, f"row long, runs {RUNS}, collapsed string")
    out = rows.drop("text", "parts").join(texts, "row", "left")
    return out.select(
        "doc_id",
        "n_words",
        F.coalesce("runs", F.array().cast(RUNS)).alias("runs"),
        F.when(F.size("runs") > 0, F.col("collapsed")).alias("collapsed"),
        F.coalesce("collapsed_sha256", F.sha2("collapsed", 256)).alias("collapsed_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's longest run, the number of its runs and digests of them and of the collapsed text.

    Of equally long runs the first one counts, then the one of the smallest period. Without
    runs the four columns of the longest are null.
    """
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )
