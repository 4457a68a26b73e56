"""Compare the vocabulary of a corpus's sources within each language.

Tasks count terms with Arrow's compute functions: texts are lower-cased, split, dictionary
encoded and grouped, so that only counts per language, source and term leave a task. Merged
by Spark, the counts form shards of terms. For each shard, the divergence of every pair of
sources, and the terms typical of a source, follow from one table of shares, and the shards'
sums are added up.

Shares are whole billionths, rounded down, plus one, of counts that start at one, and every
sum is of whole numbers, so results don't depend on how rows are spread.

A null text, language or source counts as an empty one. Repeated rows count as often as they
occur. A language without frequent terms has divergences of zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks, new_folder, staged

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 3
TOP_TERMS = 200
HELD_ROWS = 400_000
SHARD_CELLS = 1_000_000
KEYS = ["lang", "source", "term"]


def term_counts(block: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs`` of a block: occurrences, and documents with the term."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(block.column("text"), "")), BETWEEN_TERMS)
    terms = pc.dictionary_encode(lists.flatten())
    rows = pa.table({"row": pc.list_parent_indices(lists), "term": terms.indices})
    rows = rows.group_by(["row", "term"]).aggregate([([], "count_all")])
    groups = [pc.dictionary_encode(pc.fill_null(block.column(c), "")) for c in KEYS[:2]]
    lang, source = (pc.take(g.indices, rows["row"]) for g in groups)
    rows = pa.table({"lang": lang, "source": source, "term": rows["term"], "n": rows["count_all"]})
    rows = rows.group_by(KEYS).aggregate([("n", "sum"), ("n", "count")])
    names = [pc.take(values.dictionary, rows[c]) for values, c in zip([*groups, terms], KEYS)]
    out = pa.table([*names, rows["n_sum"], rows["n_count"]], names=[*KEYS, "n", "docs"])
    return out.filter(pc.not_equal(out["term"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables(tables).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return rows.rename_columns([*KEYS, "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, merged as long as they stay few."""
    held, rows = [], 0
    for block in bytesops.blocks(batches, limit=1 << 22):
        held.append(term_counts(block))
        rows += len(held[-1])
        if rows > HELD_ROWS:
            merged = _merged(held)
            held, rows = [merged], len(merged)
            if 2 * rows > HELD_ROWS:
                yield from merged.to_batches(max_chunksize=50_000)
                held, rows = [], 0
    if held:
        yield from _merged(held).to_batches(max_chunksize=50_000)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), by long division so that no product overflows."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _shard(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Partial divergences of all pairs of sources, and each source's most typical terms.

    ``terms`` has the counts of a shard's terms in one language, ``groups`` all its sources with their totals.
    """
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()
    coded = pc.dictionary_encode(terms["term"].combine_chunks())
    counts = np.zeros((len(sources), len(coded.dictionary)), np.int64)
    counts[pc.index_in(terms["source"].combine_chunks(), sources).to_numpy(), coded.indices.to_numpy()] = terms["n"].to_numpy()
    parts = []
    lang = groups["lang"][0].as_py() if len(groups) else ""
    p = shares(counts, totals[:, None]) if counts.size else counts
    for k, name in enumerate(sources):
        others = np.arange(len(sources)) != k
        parts.append(("pair", name, sources.filter(pa.array(others)), divergence(p[k], p[others]).sum(1)))
    if counts.size:
        all_p = shares(counts.sum(0), groups["lang_total"].to_numpy()[:1])
        for k, name in enumerate(sources):
            at = np.flatnonzero((counts[k] > 0) & (p[k] > all_p))
            value = divergence(p[k, at], all_p[at])
            if len(at) > TOP_TERMS:
                # Ties with the last place stay until all shards are ranked.
                more = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                at, value = at[more], value[more]
            parts.append(("term", name, coded.dictionary.take(pa.array(at)), value))
    sizes = [len(value) for *_, value in parts]
    column = lambda k: pa.array(np.repeat(np.array([str(part[k]) for part in parts], object), sizes), pa.string())
    items = pa.concat_arrays([part[2].cast(pa.string()) for part in parts]) if parts else pa.array([], pa.string())
    values = np.concatenate([part[3] for part in parts]) if parts else np.zeros(0)
    return pa.table({"lang": pa.array([lang] * sum(sizes), pa.string()), "source": column(1), "part": column(0), "item": items, "value": pa.array(values, pa.int64())})


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs(text, lang, source)``.

    Part ``pair`` has each other source of the language with the divergence from it, over all terms in at
    least ``MIN_DOCUMENTS`` documents of the language. Part ``term`` has the ``TOP_TERMS`` terms that
    the source uses most in excess of the language as a whole.
    """
    folder = new_folder(docs.sparkSession)
    docs = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in KEYS[:2]])
    counts = in_tasks(docs, _counted, "lang string, source string, term string, n long, docs long")
    # Dealt by term, a term's counts in all sources meet without another shuffle.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = staged(terms.where(F.col("docs") >= MIN_DOCUMENTS).select("lang", "term", F.posexplode("counts").alias("k", "count")).select("lang", "term", "k", "count.*"), folder, "terms")

    groups = docs.select("lang", "source").distinct()
    sums = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum((F.col("k") == 0).cast("long")).alias("terms"))
    groups = groups.join(sums, ["lang", "source"], "left").fillna(0, ["n", "terms"])
    whole = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.sum("terms").alias("v"), F.count("*").alias("sources"))
    groups = groups.join(whole, "lang").select("lang", "source", (F.col("n") + F.col("v")).alias("total"), (F.col("lang_n") + F.col("v")).alias("lang_total"), "v", "sources")
    groups = staged(groups, folder, "groups")
    cells = groups.agg(F.max(F.col("v") * F.col("sources"))).first()[0] or 0
    shards = cells // SHARD_CELLS + 1

    left = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards))).groupBy("lang", "shard")
    right = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).groupBy("lang", "shard")
    found = left.cogroup(right).applyInArrow(_shard, "lang string, source string, part string, item string, value long")
    found = staged(found, folder, "shards")
    names = ["lang", "source", "part", "item"]
    found = found.groupBy(*names).agg(F.sum("value").alias("value"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*names[:3]).orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, and the terms typical of each."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
