"""Join documents whose sets of word n-grams are similar, missing no pair.

Two sets of bounded size that are similar enough differ in at most D n-grams. If the range of
n-gram hashes is cut into D + 1 parts, the sets agree entirely in one of them. So documents are
put into tiles by size band, part and the part's content, and only members of one tile can be
similar. A document near the lower edge of the next band also joins that band's tiles.

Equal sets are one class from the start. Each class is first compared with the lowest class
of its tiles, which links large groups of near copies without pairing them all. Where a tile
still holds several linked groups, all pairs across them are compared by bitmaps: each n-gram
flips one bit, and as many bits as two bitmaps differ in, as many n-grams differ at least.
Pairs that pass are confirmed by intersecting the sorted n-gram hashes.

Null, empty and blank texts have no n-grams and are linked with nothing. A text of fewer words
than an n-gram has all of them as its only one. Every row is a document of its own; rows of one
set are linked. A component is named by its smallest ``doc_id``, which is null only without any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.components import components
from demandcast.llm.staging import in_tasks, new_folder, staged

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
TILE = 2048
FIRST_PARTNERS, MORE_PARTNERS = 4, 16
WHOLE = 1 << 64
MARKS = 1024


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    data, offsets = bytesops.flat(column)
    data = bytesops.LOWER[data]
    starts, ends, firsts = bytesops.words(data, offsets, NOT_SPACE)
    hashes, offsets = bytesops.shingles(bytesops.span_hash(bytesops.rolling(data), starts, ends), firsts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def band_edges(percent: int, most: int = 1 << 40) -> list[int]:
    """Smallest sizes of the bands. A set is similar to sets of its own and the two nearest bands only."""
    growth, edges = max(1.45, 105 / percent), [1]
    while edges[-1] < most:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * growth))))
    return edges


def most_different(a: int, b: int, percent: int) -> int:
    """In how many elements similar sets of these sizes differ at most."""
    return (a + b) * (100 - percent) // (100 + percent)


@cache
def borders(parts: int) -> np.ndarray:
    """Where the range of hashes is cut into equal parts."""
    return np.array([k * WHOLE // parts for k in range(1, parts)], np.uint64)


def part_keys(found: np.ndarray, parts: int, tag: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each part's content and place, and the number of its elements."""
    at = np.concatenate([[0], np.searchsorted(found, borders(parts)), [len(found)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(bytesops.mix(found), dtype=np.uint64)])
    place = bytesops.mix(np.arange(parts, dtype=np.uint64) + np.uint64(tag << 32))
    return bytesops.mix((sums[at[1:]] - sums[at[:-1]]) ^ place), np.diff(at)


def tile_keys(found: np.ndarray, edges: list[int], percent: int) -> np.ndarray:
    """Keys of which two similar, but not equal, sets share one at least."""
    n, keys = len(found), []
    own = int(np.searchsorted(edges, n, "right"))
    for band in (own, own + 1) if 100 * n >= percent * edges[own] else (own,):
        largest = edges[band] - 1
        parts = most_different(largest, largest, percent) + 1
        if parts == 1:
            continue
        some, sizes = part_keys(found, parts, 2 * band)
        if not sizes.all():
            # Empty parts say nothing. Whoever has one is also cut in another way.
            other, _ = part_keys(np.sort(bytesops.mix(found)), parts, 2 * band + 1)
            some = np.concatenate([some[sizes > 0], other])
        keys.append(some)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def bitmap(found: np.ndarray) -> bytes:
    """Four to eight bits for each element; an element flips one bit."""
    width = 8 << max(len(found) - 1, 15).bit_length() >> 1
    flips = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, the wider ones folded to the narrowest width."""
    width = min(map(len, bits))
    rows = [np.bitwise_xor.reduce(np.frombuffer(row, np.uint64).reshape(-1, width // 8), axis=0) for row in bits]
    return np.stack(rows)


def class_of(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(bytesops.mix(bytesops.mix(found).sum(keepdims=True) ^ np.uint64(len(found))).view(np.int64)[0])


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, class, keys`` of every row; the last two are null without n-grams."""
    edges = band_edges(percent)

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            sizes, classes, keys = [], [], []
            for found in shingle_sets(block.column("text"), size):
                sizes.append(len(found))
                some = len(found) > 0
                classes.append(class_of(found) if some else None)
                keys.append(tile_keys(found, edges, percent).view(np.int64) if some else None)
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "class", "keys"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return in_tasks(rows, profiled, "row long, doc_id long, n_shingles long, class long, keys array<long>")


def tile_search(percent: int, skip: int, take: int) -> Callable[[pa.Table], pa.Table]:
    return lambda tile: similar_in_tile(tile, percent, skip, take)


def similar_in_tile(tile: pa.Table, percent: int, skip: int, take: int) -> pa.Table:
    """Pairs of a tile that bitmaps can't rule out, for each member only its ``take`` nearest after ``skip``.

    Only pairs of different ``origin`` are compared, and those of equal ``component`` are left out
    after counting. A member with still more partners is also paired with itself.
    """
    order = np.argsort(tile["origin"].to_numpy(), kind="stable")
    ids, origin, component, n, chunk = (tile[c].to_numpy()[order] for c in ("class", "origin", "component", "n_shingles", "chunk"))
    rows = tile["bits"].to_pylist()
    bits = folded([rows[k] for k in order])
    crossing = chunk.min() != chunk.max()
    near = [np.zeros((3, 0), np.int64)]
    next_origin = np.searchsorted(origin, origin, "right")
    for i, start in enumerate(next_origin):
        if start == len(ids):
            break
        apart = np.bitwise_count(bits[start:] ^ bits[i]).sum(1, dtype=np.int64)
        fits = apart * (100 + percent) <= (n[start:] + n[i]) * (100 - percent)
        if crossing:
            fits &= chunk[start:] != chunk[i]
        j = np.flatnonzero(fits)
        near.append(np.stack([np.full(len(j), i), j + start, apart[j]]))
    a, b, apart = np.concatenate(near, 1)
    ends, others, apart = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(apart, 2)
    order = np.lexsort((ids[others], apart, ends))
    ends, others = ends[order], others[order]
    rank = np.arange(len(ends)) - np.searchsorted(ends, ends)
    apart = component[ends] != component[others]
    now = apart & (rank >= skip) & (rank < skip + take)
    later = np.unique(ends[apart & (rank >= skip + take)])
    x, y = ids[np.concatenate([ends[now], later])], ids[np.concatenate([others[now], later])]
    return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least ``percent`` percent of their union."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches, "text_b"):
            keep = []
            for x, y in zip(*(shingle_sets(block.column(f"text_{end}"), size) for end in ("a", "b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Written first, a few pairs are known to be few, and then only their texts are moved.
    ends = staged(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), folder, "ends")
    texts = texts.select("class", "text").join(ends, "class", "left_semi")
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("class").alias(end), F.col("text").alias(f"text_{end}")), end)
    return staged(in_tasks(pairs.select("a", "b", "text_a", "text_b"), linked, "a long, b long"), folder, "links")


def marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc`` may be in ``wanted``, by a table of hashed bits that never exceeds 4 MB.

    The more documents are wanted, the more others pass too; none of the wanted is missed.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(MARKS * 32768))
    bits = wanted.select(place.alias("place")).selectExpr("place div 32768 as bucket", "place % 32768 as bit")
    bits = bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    rows = rows.withColumn("place", place).withColumn("bucket", F.expr("place div 32768"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(place % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), "bucket").where(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1).drop("place", "bucket", "bits")


def texts_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``class, n_shingles, bits, text`` for ``wanted(class, doc)``, each from one of its documents."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            found = shingle_sets(block.column("text"), size)
            # Another document of the same id may have another text.
            right = pa.array([len(x) > 0 and class_of(x) == name for x, name in zip(found, block.column("class").to_pylist())], pa.bool_())
            columns = [pa.array(map(len, found), pa.int64()), pa.array(map(bitmap, found), pa.binary()), block.column("text")]
            yield pa.RecordBatch.from_arrays([block.column("class"), *columns], ["class", "n_shingles", "bits", "text"]).filter(right)

    # Dealt by document already, equal rows meet without another shuffle.
    rows = marked(docs.select(_doc(), "text"), wanted).join(wanted, "doc").select("doc", "class", "text").distinct()
    return in_tasks(rows, hashed, "class long, n_shingles long, bits binary, text string")


def _doc() -> F.Column:
    """``doc_id`` as a key that is never null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("doc")


def tile_members(members: DataFrame, folder: str) -> DataFrame:
    """``tile, class, low, weight`` for the ``members(class, tile)`` of all tiles of two classes or more.

    Of tiles with the same members one is kept, and their number is its ``weight``. ``low`` is the lowest member.
    """
    tiles = members.groupBy("tile").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("all"))
    tiles = tiles.where("low < high").groupBy("low", "high", "n", "all").agg(F.min("tile").alias("tile"), F.count("*").alias("weight"))
    return members.join(staged(tiles.select("tile", "low", "weight"), folder, "tiles"), "tile")


def crowded(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of the tiles that hold more than one of ``groups``, with their bitmaps, by blocks of ``TILE`` members."""
    members = members.select("tile", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    members = members.select("tile", "class", F.coalesce("component", "class").alias("origin"))
    mixed = members.groupBy("tile").agg(F.min("origin").alias("low"), F.max("origin").alias("high"), F.count("*").alias("n")).where("low < high")
    members = members.join(mixed.select("tile", (F.expr(f"n div {TILE}") + 1).alias("chunks")), "tile")
    members = members.withColumn("chunk", F.pmod(F.xxhash64("class"), F.col("chunks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    block = [F.least("chunk", "other").alias("block_a"), F.greatest("chunk", "other").alias("block_b")]
    return members.select("tile", *block, "class", "origin", "chunk").join(texts.select("class", "n_shingles", "bits"), "class")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their sets share at least ``percent`` percent of their union, and
    are of one component when links lead from one to the other.
    """
    folder = new_folder(docs.sparkSession)
    every = staged(profiles(docs, size, percent), folder, "profiles")
    tiles = lambda rows: rows.select("class", F.explode("keys").alias("tile"))
    found = linked_by_tiles(docs, every, tiles, size, percent, folder)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_by_tiles(docs: DataFrame, every: DataFrame, tiles: Callable[[DataFrame], DataFrame], size: int, percent: int, folder: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for ``every(row, doc_id, n_shingles, class)`` row of ``docs``.

    ``tiles`` gives ``class, tile`` for one row of each class; only classes that share a tile are compared.
    """
    some = every.where("class is not null")
    first = staged(some.groupBy("class").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")), folder, "classes")
    rows = some.join(first.select("row"), "row", "left_semi")
    members = staged(tile_members(tiles(rows), folder), folder, "members")
    wanted = staged(rows.select("class", _doc()).join(members.select("class").distinct(), "class", "left_semi"), folder, "wanted")
    texts = staged(texts_of(docs, wanted, size), folder, "texts")

    lowest = members.where("class <> low").groupBy("class", "low").agg(F.sum("weight").alias("weight"))
    lowest = lowest.groupBy("class").agg(F.max(F.struct("weight", "low")).alias("best"))
    links = confirmed(lowest.select(F.col("best.low").alias("a"), F.col("class").alias("b")), texts, size, percent, f"{folder}/with-lowest")
    groups = components(links, f"{folder}/lowest")

    crowds = staged(crowded(members, groups, texts), folder, "crowds")
    skip, take = 0, FIRST_PARTNERS
    while True:
        now = crowds.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
        pairs = staged(now.groupBy("tile", "block_a", "block_b").applyInArrow(tile_search(percent, skip, take), "a long, b long").distinct(), folder, f"pairs-{skip}")
        new = confirmed(pairs.where("a <> b"), texts, size, percent, f"{folder}/after-{skip}")
        if not new.isEmpty():
            links = links.unionByName(new)
            groups = components(links, f"{folder}/{skip}")
        waiting = pairs.where("a = b").select(F.col("a").alias("class"))
        if waiting.isEmpty():
            break
        open_tiles = crowds.join(waiting, "class", "left_semi").select("tile").distinct()
        skip, take = skip + take, MORE_PARTNERS * take
        crowds = staged(crowds.join(open_tiles, "tile", "left_semi"), folder, f"crowds-{skip}")

    named = first.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.select("class", "component").join(names, "component").select("class", "component_id")
    return every.select("doc_id", "n_shingles", "class").join(named, "class", "left").drop("class")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
