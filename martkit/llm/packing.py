"""Best-fit packing of tokenized documents into sequences of one length.

The plan is made over the number of pieces of each length, not over the pieces: best-fit
decreasing places all pieces of a length at once, in groups of sequences that are filled
alike. Its size depends on the sequence length, not on the corpus. Each piece then takes the
planned slot that matches its rank among the pieces of its length. Ranks are counted within
hash buckets of a length, so a length that many documents share is no single task.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import flat_text, text_slices, word_bounds, word_hashes, worker_state
from .storage import stored

BUCKETS = 64
KNOWN_WORDS = 2_000_000  # words whose ids a Python worker remembers
ENCODED_WORDS = 5_000    # words tokenized at once; their encodings take much more room than their ids
PIECES = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut what is longer than ``length``.

    Returns doc_id, piece (from 0), start (tokens before it), length, ids, and ids_crc32 over
    the ids as little-endian 32-bit numbers. A null text counts as empty: one piece that is
    the end id alone. Repeated rows give repeated pieces; other columns are ignored. The
    tokenizer must not join text across white space.
    """
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_tokenized(model, length, end_id), PIECES))


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: no sequence holds more than ``length`` tokens.

    ``pieces`` has doc_id, piece and a length of 1 to ``length``; it should be a stored table,
    as it is read twice. Other columns are kept.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)).cast("int")
    pieces = pieces.drop("sequence_id", "offset").withColumn("_bucket", bucket)
    counts = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket")
    counts = stored(counts.withColumn("_before", F.sum("_n").over(before) - F.col("_n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = best_fit(histogram, length)
    rank = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    # At most BUCKETS rows for each length, so this table is small whatever the corpus.
    ranked = (pieces.withColumn("_rank", rank - 1)
              .join(F.broadcast(counts.drop("_n")), ["length", "_bucket"])
              .withColumn("_slot", _slot_of(plan)("length", F.col("_rank") + F.col("_before"))))
    return ranked.select(*[c for c in pieces.columns if c != "_bucket"], "_slot.*")


def best_fit(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``histogram[length]`` pieces of each length, longest first, where they fit best.

    Returns rows (length, first rank, pieces, first sequence, offset): the pieces of that rank
    and the following ones go to that sequence and the following ones, all at that offset.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: sequences like it
    rows, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, room = 0, histogram[length], length
        while left:
            while room < capacity and not free.get(room):
                room += 1
            if room < capacity:
                first, n = free[room].pop()
                placed = min(n, left)
                if placed < n:
                    free[room].append((first + placed, n - placed))
                rows.append((length, rank, placed, first, capacity - room))
                free[room - length].append((first, placed))
                rank, left = rank + placed, left - placed
                room = length  # what is left of these sequences may fit the next piece best
                continue
            each = capacity // length  # nothing has room: fill new sequences with this length
            for n, of_each in ((left // each, each), (1, left % each)):
                if n and of_each:
                    for k in range(of_each):
                        rows.append((length, rank, n, sequences, k * length))
                        rank += n
                    free[capacity - of_each * length].append((sequences, n))
                    sequences += n
            left = 0
    return np.array(rows, np.int64).reshape(-1, 5)


def _slot_of(plan: np.ndarray):
    order = np.lexsort((plan[:, 1], plan[:, 0])) if len(plan) else []
    lengths, ranks, _, sequences, offsets = plan[order].T
    keys = (lengths << 48) + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def slot_of(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at],
                             "offset": offsets[at]})

    return slot_of


class _Words:
    """Token ids of the words seen so far, by the words' hashes in a sorted array."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.clear()

    def clear(self):
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begin = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data``, one after the other, and where each text's begin."""
        starts, ends, first = word_bounds(data, at)
        # Special tokens are told by their case, all other words are lower-cased anyway.
        plain = b"<|" not in data.tobytes()
        words, where, number = np.unique(word_hashes(data, starts, lower=plain), return_index=True,
                                         return_inverse=True)
        if len(self.keys) + len(words) > KNOWN_WORDS:
            self.clear()
        near = np.searchsorted(self.keys, words)
        known = np.zeros(len(words), bool)
        inside = near < len(self.keys)
        known[inside] = self.keys[near[inside]] == words[inside]
        new = np.flatnonzero(~known)
        if len(new):
            text = [data[starts[w]:ends[w]].tobytes().decode() for w in where[new]]
            found = [e.ids for k in range(0, len(text), ENCODED_WORDS) for e in
                     self.tokenizer.encode_batch_fast(text[k:k + ENCODED_WORDS], add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            slots = len(self.begin) - 1 + np.arange(len(new))
            self.ids = np.concatenate((self.ids, np.fromiter((i for f in found for i in f), np.int32,
                                                             sizes.sum())))
            self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(sizes)))
            self.keys = np.insert(self.keys, near[new], words[new])
            self.slots = np.insert(self.slots, near[new], slots)
        slot = self.slots[np.searchsorted(self.keys, words)][number]
        begin, size = self.begin[slot], self.begin[slot + 1] - self.begin[slot]
        done = np.cumsum(size)
        ids = self.ids[np.repeat(begin - done + size, size) + np.arange(done[-1] if len(done) else 0)]
        return ids, np.append(0, done)[first]


def _tokenized(model, length: int, end_id: int):
    def work(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        name = f"words_{zlib.crc32(model.value)}"
        words = worker_state(name, lambda: _Words(model.value))
        for batch in text_slices(batches, keeps=name):
            ids, cuts = words.encode(*flat_text(batch.column("text")))
            ids = np.insert(ids, cuts[1:], end_id)
            cuts = cuts + np.arange(len(cuts))
            pieces = -(-np.diff(cuts) // length)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = cuts[doc] + piece * length
            size = np.minimum(length, cuts[doc + 1] - begin)
            check = [zlib.crc32(ids[a:a + n].astype("<u4").tobytes()) for a, n in zip(begin, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(piece * length), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids)),
                 pa.array(check, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return work


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``: the pieces with their ids, sequence and place in it.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, file, length)), length)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the documents table goes among sequences of 2048 tokens."""
    return packed_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
