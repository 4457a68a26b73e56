"""Document quality scores from a linear model over naive-Bayes-scaled n-gram indicators.

Each n-gram indicator is scaled by the log ratio of its frequencies in good and
bad labelled documents; a linear hinge-loss model is fitted on the scaled,
length-normalised indicators by dual coordinate descent. The indicators are byte
pairs, hashed byte quadruples and levels of how many neighbouring words are equal, so
the model reads any language and needs no tokenizer.

Nulls and empty texts have no indicators and get the model's bias as score. Rows
without a label, or with a null one, are only scored. Repeated rows count as often
as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

PAIRS = 1 << 16
WIDTH = 2 * PAIRS + 16
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
COUNT_ROWS, FIT_ROWS = 50_000, 8000
STEEPNESS = 6.0


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted indices of the n-grams that occur in each text."""
    data, offsets = bytesops.flat(column)
    wide = data.astype(np.uint32)
    pairs = wide[:-1] | wide[1:] << np.uint32(8)
    quads = pairs[:-2] | pairs[2:] << np.uint32(16)
    quads = (quads * np.uint32(0x9E3779B1) >> np.uint32(16)) + np.uint32(PAIRS)
    starts, ends, firsts = bytesops.words(data, offsets, NOT_SPACE)
    hashes = bytesops.span_hash(bytesops.rolling(data), starts, ends)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    seen = np.zeros(WIDTH, bool)
    for i in range(len(column)):
        a, b = offsets[i], offsets[i + 1]
        seen[pairs[a : max(a, b - 1)]] = True
        seen[quads[a : max(a, b - 3)]] = True
        n = firsts[i + 1] - firsts[i]
        if n > 1:
            repeats = same[firsts[i + 1] - 1] - same[firsts[i]]
            seen[2 * PAIRS : 2 * PAIRS + int(16 * repeats / (n - 1))] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The indicators of sampled rows, and once per task the document counts of each n-gram."""
    counts = np.zeros((2, WIDTH), np.int64)
    for block in bytesops.blocks(batches):
        labels = block.column("label").to_numpy(zero_copy_only=False)
        sampled = block.column("sampled").to_numpy(zero_copy_only=False)
        rows = []
        for found, label, keep in zip(indicators(block.column("text")), labels, sampled):
            counts[int(label), found] += 1
            if keep:
                rows.append((int(label), found.astype(np.int32).tobytes()))
        if rows:
            none = pa.nulls(len(rows), pa.int64())
            label, found = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.array(label, pa.int64()), pa.array(found, pa.binary())],
                ["feature", "bad", "good", "label", "found"],
            )
    some = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some]), pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.binary())],
        ["feature", "bad", "good", "label", "found"],
    )


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled indicators, by dual coordinate descent.

    The rarer class counts in proportion more. The last weight is the bias.
    """
    weights = np.zeros(len(scale) + 1)
    alphas = np.zeros(len(rows))
    norms = [max(np.sqrt(scale[found] @ scale[found]), 1e-9) for found in rows]
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.array([max((labels == k).mean(), 1e-9) for k in (0, 1)])
    caps = cost * np.minimum(0.5 / share, 10.0)[labels]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            # A vector has length 1, and 1 more for the bias.
            x = scale[rows[i]] / norms[i]
            gradient = signs[i] * (weights[rows[i]] @ x + weights[-1]) - 1.0
            new = min(max(alphas[i] - gradient / 2.0, 0.0), caps[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * signs[i]
                weights[rows[i]] += step * x
                weights[-1] += step
                alphas[i] = new
    return weights


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, count_rows: int = COUNT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``labels(doc_id, label)``; returns the n-gram scales and the weights.

    The log-count ratios come from at most ``count_rows`` labelled documents and the
    hinge-loss model from at most ``fit_rows`` of them, chosen by a hash of their ids. So the
    labels in use fit into every task, and no text is moved. With fewer than two classes
    every document gets the score of the only class.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    order = F.xxhash64("doc_id")
    last = labels.select(order.alias("h")).orderBy("h").limit(fit_rows).agg(F.max("h")).first()[0]
    labels = labels.orderBy(order).limit(count_rows).withColumn("sampled", order <= F.lit(last if last is not None else 0))
    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    found = staged(
        in_tasks(rows.select("text", "label", "sampled"), _training_rows, "feature long, bad long, good long, label long, found binary"),
        new_folder(docs.sparkSession),
        "indicators",
    )
    counts = found.where("feature is not null").groupBy("feature").agg(F.sum("bad"), F.sum("good")).toPandas().to_numpy()
    sample = found.where("label is not null").select("label", "found").toPandas()
    totals = np.ones((2, WIDTH))
    if len(counts):
        totals[:, counts[:, 0]] += counts[:, 1:].T
    scale = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())
    sample = sample.sort_values(["label", "found"])
    classes = sample["label"].to_numpy(dtype=np.int64)
    if len(set(classes)) < 2:
        weights = np.zeros(WIDTH + 1)
        weights[-1] = 1.0 if not len(classes) or classes[0] else -1.0
        return scale, weights
    return scale, fit_hinge([np.frombuffer(x, np.int32) for x in sample["found"]], classes, scale)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "score") -> DataFrame:
    """Add the column ``name`` (0 to 1, higher is better) to every row, in place of one so named."""
    scale, weights = model
    by_feature = (scale * weights[:-1]).astype(np.float32)
    squares, bias = (scale * scale).astype(np.float32), float(weights[-1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            margins = [
                by_feature[found].sum() / max(float(np.sqrt(squares[found].sum())), 1e-9) + bias
                for found in indicators(block.column("text"))
            ]
            scores = 1.0 / (1.0 + np.exp(-STEEPNESS * np.array(margins, np.float64)))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], [*block.schema.names, name])

    docs = docs.drop(name)
    return in_tasks(docs, scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """The model learnt from the quality labels of ``data_dir`` outside the held-out third."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scores = score(docs, fitted(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality model accepts, with their columns unchanged."""
    name = "quality" + "_" * max(map(len, docs.columns))
    return score(docs, fitted(spark, docs, data_dir), name).where(F.col(name) >= 0.5).drop(name)
