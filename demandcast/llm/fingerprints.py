"""Document fingerprints from improbable features, for finding texts that share parts.

Every window of 16 bytes is ranked by how rare its entropy is in the whole corpus.
Windows that stay the rarest of their surroundings are features. They set bits in a
chain of Bloom filters, a new one after every 160 features, and two fingerprints are
compared by how many bits their filters share beyond chance.

Null counts as empty text. An empty text has an empty fingerprint, which is like
another empty one (1.0) and unlike any other (0.0). A text shorter than a window is
one feature. Equal texts have equal fingerprints. Rows with equal ids follow each
other in the order of a hash of their texts, and rows without id come first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks

WINDOW = 16
SURROUNDINGS = 16
LEAST_WINS = 4
FILTER_FEATURES, FILTER_BITS, BITS_EACH = 160, 2048, 5
LEVELS = 1024
CHANCE = 0.1
#: n log2 n for the count n of a byte in a window, scaled so that a window's sum stays below LEVELS.
PARTS = np.array([0.0] + [n * np.log2(n) for n in range(1, WINDOW + 1)]) * (LEVELS - 1) / (WINDOW * np.log2(WINDOW))
GAINS = np.round(np.diff(PARTS) * 64).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of every window; 0 is the highest entropy."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    gained, lost = np.cumsum(GAINS[before]), np.cumsum(GAINS[after])
    sums = gained[WINDOW - 1 :]
    sums[1:] -= lost[: len(sums) - 1]
    return np.clip(sums >> 6, 0, LEVELS - 1)


def rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, the rarest in the corpus first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for block in bytesops.blocks(batches):
            counts += np.bincount(entropy_levels(bytesops.flat(block.column("text"))[0]), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    found = in_tasks(docs.select("text"), counted, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LEVELS, np.int64)
    counts[found["level"]] = found["n"]
    ranks = np.empty(LEVELS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def filters(column: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one packed filter a row."""
    data, offsets = bytesops.flat(column)
    lengths = np.diff(offsets)
    sums = bytesops.rolling(data)
    short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    places, hashes = [offsets[short]], [bytesops.span_hash(sums, offsets[short], offsets[short + 1])]
    if len(data) >= WINDOW:
        windows = bytesops.span_hash(sums, np.arange(len(data) - WINDOW + 1), np.arange(WINDOW, len(data) + 1))
        order = ranks[entropy_levels(data)] << np.uint64(54) | windows >> np.uint64(10)
        for text in np.flatnonzero((lengths >= WINDOW) & (lengths < WINDOW + SURROUNDINGS - 1)):
            rarest = offsets[text] + np.argmin(order[offsets[text] : offsets[text + 1] - WINDOW + 1])
            places.append([rarest]), hashes.append(windows[[rarest]])
        if len(order) >= SURROUNDINGS:
            best = bytesops.smallest_within(order, SURROUNDINGS)
            text = np.searchsorted(offsets, np.arange(len(best)), "right") - 1
            best = best[np.arange(len(best)) + SURROUNDINGS + WINDOW - 1 <= offsets[text + 1]]
            wins = np.bincount(best, minlength=len(order))
            count = lengths - WINDOW - SURROUNDINGS + 2
            some = np.flatnonzero(wins)
            text = np.searchsorted(offsets, some, "right") - 1
            some = some[wins[some] >= np.minimum(LEAST_WINS, (count[text] + 1) // 2)]
            places.append(some), hashes.append(windows[some])
    place, code = np.concatenate(places).astype(np.int64), np.concatenate(hashes)
    order = np.argsort(place, kind="stable")
    place, code = place[order], code[order]
    firsts = np.searchsorted(place, offsets)
    chain = -(-np.diff(firsts) // FILTER_FEATURES)
    begins = np.append(0, np.cumsum(chain))
    text = np.repeat(np.arange(len(column)), np.diff(firsts))
    row = begins[text] + (np.arange(len(place)) - firsts[text]) // FILTER_FEATURES
    bits = np.zeros((begins[-1], FILTER_BITS), bool)
    for k in range(BITS_EACH):
        bits[row, (code >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, 1)
    return [packed[a:b] for a, b in zip(begins[:-1], begins[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared bits beyond chance, 0 to 1: each filter of the shorter chain against its best match."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.tobytes() == b.tobytes():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    left, right = (np.unpackbits(x, 1).astype(np.float32) for x in (a, b))
    most_left, most_right = left.sum(1)[:, None], right.sum(1)[None, :]
    chance = most_left * most_right / FILTER_BITS
    least = np.minimum(most_left, most_right)
    floor = chance + CHANCE * (least - chance)
    score = np.clip((left @ right.T - floor) / np.maximum(least - floor, 1e-6), 0, 1)
    return float((score.max(1) * most_left[:, 0]).sum() / most_left.sum())


def text_of(chain: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(chain.tobytes()).decode()


def with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt and sorted so that each is followed by the next document by id, the last one by the first.

    ``docs(doc_id, text)`` gets the columns ``range`` and ``guest``. A range ends with a
    guest, the first document of the following range.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.withColumn("place", place)
    bounds = docs.agg(F.percentile_approx("place", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    limits = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<long>")
    docs = docs.withColumn("range", F.size(F.filter(limits, lambda limit: limit <= F.col("place"))))
    heads = dict(docs.groupBy("range").agg(F.min("place")).collect())
    used = sorted(heads)
    before = dict(zip(used, used[-1:] + used[:-1]))
    everyone = range(max(used, default=0) + 1)
    head = F.get(F.array(*[F.lit(heads.get(k)).cast("long") for k in everyone]), F.col("range"))
    host = F.get(F.array(*[F.lit(before.get(k)).cast("int") for k in everyone]), F.col("range"))
    seat = lambda where, guest: F.struct(where.alias("range"), F.lit(guest).alias("guest"))
    seats = F.when(head == F.col("place"), F.array(seat(F.col("range"), False), seat(host, True))).otherwise(F.array(seat(F.col("range"), False)))
    rows = docs.select("doc_id", "text", "place", F.inline(seats))
    return rows.repartition("range").sortWithinPartitions("range", "guest", "place", F.xxhash64("text")).drop("place")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of its edited version, and how alike they and the next text's are.

    The edited version has its last half replaced by the beginning of the next document.
    """
    ranks = rarity(docs)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for block in bytesops.blocks(batches):
            column = block.column("text")
            rows = list(zip(block.column("range").to_pylist(), block.column("guest").to_pylist(), block.column("doc_id").to_pylist(), (x or "" for x in column.to_pylist()), filters(column, ranks)))
            pairs = []
            for row in rows:
                if last is not None and last[0] == row[0] and not last[1]:
                    pairs.append((last, row))
                last = row
            edited = []
            for (*_, text, _), (*_, following, _) in pairs:
                half = len(text) // 2
                edited.append(text[: len(text) - half] + following[:half])
            chains = filters(pa.array(edited, pa.large_string()), ranks)
            columns = {
                "doc_id": pa.array([row[2] for row, _ in pairs], block.schema.field("doc_id").type),
                "n_chars": pa.array([len(row[3]) for row, _ in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                "fingerprint": pa.array([text_of(row[4]) for row, _ in pairs], pa.string()),
                "edited_fingerprint": pa.array(map(text_of, chains), pa.string()),
                "near_edited": pa.array([likeness(row[4], chain) for (row, _), chain in zip(pairs, chains)], pa.float64()),
                "near_next": pa.array([likeness(row[4], following[4]) for row, following in pairs], pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_tasks(with_next(docs.select("doc_id", "text")), compared, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
