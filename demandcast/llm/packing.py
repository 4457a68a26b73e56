"""Pack tokenized documents into training sequences in the order of a space-filling curve.

Hashed word vectors are projected to a few dimensions, whose position on a Hilbert
curve is the sort key, so that similar documents become neighbours in a sequence.
Each range of the curve is tokenized and cut into sequences where it lies.

Cuts fall anywhere. The rest at the end of a range is cut at powers of two, lengths
that need no padding, so no sequence is padded. Null or empty documents consist of
the end token alone. Equal documents and repeated rows are spread over ranges by a
hash of their id when a range would hold too many of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks

DIMENSIONS, BITS = 4, 10
VOCABULARY = "word_bpe_49k.json"
END_ID, LENGTH = 2, 4096
KNOWN_WORDS = 1_000_000
#: Punctuation that the vocabulary's split pattern always parts from the letters before it.
TRAILING = ".,;:!?*#$%&()[]{}/+=-\""
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit coordinates, one point a row."""
    x = [c.copy() for c in cells.astype(np.int64).T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            high = x[axis] >> bit & 1
            swap = (x[0] ^ x[axis]) & low * (1 - high)
            x[0] ^= swap | low * high
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= ((1 << bit) - 1) * (x[-1] >> bit & 1)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            key = key << 1 | (value ^ turn) >> bit & 1
    return key


def curve_keys(column: pa.Array) -> np.ndarray:
    """Curve position of each text: words vote along hashed directions, independent of their order."""
    data, offsets = bytesops.flat(column)
    starts, ends, firsts = bytesops.words(data, offsets, NOT_SPACE)
    hashes = bytesops.span_hash(bytesops.rolling(data), starts, ends)
    counts = np.diff(firsts)
    cells = np.empty((len(column), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        votes = np.append(0, np.cumsum((hashes >> np.uint64(16 * d) & np.uint64(0xFFFF)).astype(np.int64) - 0x8000))
        spread = np.tanh((votes[firsts[1:]] - votes[firsts[:-1]]) / np.maximum(np.sqrt(counts), 1) / 0x8000)
        cells[:, d] = np.clip((spread + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert(cells)


def in_curve_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, range-partitioned and sorted by curve position."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(curve_keys(block.column("text")))], ["doc_id", "text", "place"])

    keys = in_tasks(docs.select(F.col("doc_id").cast("long"), "text"), keyed, "doc_id long, text string, place long")
    order = ["place", F.xxhash64("doc_id"), "doc_id"]
    return keys.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


@lru_cache(maxsize=1)
def word_ids(vocabulary: bytes) -> WordIds:
    """The encoder of a vocabulary, kept with its known words for the next tasks of a worker."""
    return WordIds(vocabulary)


class WordIds:
    """Token ids of texts, keeping those of frequent words.

    The vocabulary never joins characters across a space or line feed, nor letters with
    the punctuation behind them, and ignores case. So a text's ids are the ids of its
    parts, one after another.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [_lower(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*parts).difference(self.known)
        ends = {word: stem for word in new if (stem := word.rstrip(TRAILING)) != word and stem.isalpha() and _latin(stem)}
        self._learn(new.difference(ends) | set(ends.values()) | {word[len(stem) :] for word, stem in ends.items()})
        known = self.known
        for word, stem in ends.items():
            known[word] = known[stem] + known[word[len(stem) :]]
        return [b"".join(map(known.__getitem__, part)) for part in parts]

    def _learn(self, words: set[str]) -> None:
        words = words.difference(self.known)
        plain = [word for word in words if word.isalpha() and _latin(word)]
        if plain:
            code = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            ids = np.array(code.ids, "<u4")
            ends = np.searchsorted(np.array(code.word_ids), np.arange(len(plain) + 1)) * 4
            joined = ids.tobytes()
            self.known.update((word, joined[a:b]) for word, a, b in zip(plain, ends.tolist(), ends[1:].tolist()))
        other = list(words.difference(plain))
        for word, code in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(code.ids, "<u4").tobytes()


def _latin(text: str) -> bool:
    """Whether all characters are Latin-1, whose case doesn't depend on what surrounds them."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _lower(text: str) -> str:
    return text.lower() if _latin(text) else text


def pack(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their ids and their place in a sequence.

    ``vocabulary`` is the content of a tokenizer file. ``length`` is a power of two.
    """
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = word_ids(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        room = length

        def place(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for block in bytesops.blocks(batches):
            done = []
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), words.encode(block.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                start = 0
                while start < total:
                    n = min(room, total - start)
                    waiting.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], total, sequence, length - room))
                    start, room = start + n, room - n
                    if not room:
                        done += waiting
                        waiting, room, sequence = [], length, sequence + 1
            yield place(done)
        left, room, offset, done = length - room, 0, 0, []
        for doc_id, start, n, ids, total, _, _ in waiting:
            cut = 0
            while cut < n:
                if not room:
                    room = size = 1 << left.bit_length() - 1
                    left, offset, sequence = left - size, 0, sequence + 1
                m = min(room, n - cut)
                done.append((doc_id, start + cut, m, ids[4 * cut : 4 * (cut + m)], total, sequence, offset))
                cut, room, offset = cut + m, room - m, offset + m
        yield place(done)

    return in_tasks(in_curve_order(docs), packed, PIECE)


def vocabulary_file(folder: str | None = None) -> bytes:
    """Content of the tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed pieces with their token ids as little-endian unsigned 32-bit integers."""
    return pack(docs, vocabulary_file())
