"""Near-duplicate documents: MinHash signatures joined by their Hamming distance.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold. Their signatures, ``chunks * width`` MinHash values of one byte each, then
differ in few places. The join finds every pair that differs in fewer than ``2 * chunks``
places: by the pigeonhole principle one chunk of such a pair has at most one error, so the
pair shares the chunk's values with the erroneous place left out. Every document is
therefore listed under each chunk with each place left out once.

Pairs are never written out. Tasks that see the documents of one list keep just enough
links to connect those within the distance. That gives families, which the next step
compares on their full shingle sets, again keeping just enough links to connect what is
similar. Both steps cut large groups into blocks of bounded size. Documents with equal
shingle sets are one text throughout.

At the threshold of 0.85 a pair differs in 3.6 of 24 places on average, and in 12 or more
with a probability of about 5 in 100,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import (flat_text, mixed, runs, text_slices, whole_groups, window_hashes, word_bounds,
                     word_hashes)
from .blocks import pair_blocks
from .components import connected_components
from .storage import stored

LIST_LIMIT = 50_000      # signatures compared in one task
FAMILY_LIMIT = 2_000_000  # shingles compared in one task


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85, chunks: int = 6,
                    width: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Words are runs of bytes other than white space, A-Z lower-cased. A document's set holds
    its distinct runs of ``shingle`` words; a shorter text is one run; a text without words
    (or null) has an empty set and is linked with nothing. Documents are linked when
    ``100 * intersection >= percent * union``. ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the document that bears it. Rows with a null id are left
    out; rows that repeat an id and text get the same answer. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text")).where(F.col("doc_id").isNotNull())
    signed = stored(texts.mapInArrow(
        _signer(shingle, chunks * width),
        "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    full = signed.where(F.col("n_shingles") > 0)
    # One representative for all documents with the same set; its id is the smallest.
    same = full.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    same = stored(same)
    families = stored(_families(same, chunks, width))
    found = families.join(texts.withColumnRenamed("doc_id", "first_id"), "first_id")
    blocks = pair_blocks(found, "family", "first_id", F.col("n_shingles"), FAMILY_LIMIT)
    links = (blocks.select("family", "block", "first_id", "text")
             .repartition("family", "block").sortWithinPartitions("family", "block", "first_id")
             .mapInArrow(_similar(shingle, percent), "a long, b long"))
    merged = connected_components(links)
    answer = (same.drop("signature")
              .join(merged.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("n_shingles", "set_a", "set_b",
                      F.coalesce("component", "first_id").alias("component_id")))
    return (signed.drop("signature").join(answer, ["n_shingles", "set_a", "set_b"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def _families(same: DataFrame, chunks: int, width: int) -> DataFrame:
    """Group texts so that any two within the signature distance share a family."""
    places = range(chunks * width)
    keys = []
    for left_out in places:
        chunk = left_out // width
        rest = [p for p in places if p // width == chunk and p != left_out]
        keys.append(F.xxhash64(F.lit(left_out),
                               *(F.substring("signature", p + 1, 1) for p in rest)))
    lists = same.select(F.explode(F.array(*keys)).alias("list"), "first_id", "signature")
    lists = pair_blocks(lists, "list", "first_id", F.lit(1), LIST_LIMIT)
    near = (lists.select("list", "block", "first_id", "signature")
            .repartition("list", "block").sortWithinPartitions("list", "block")
            .mapInArrow(_within(2 * chunks - 1), "a long, b long").distinct())
    members = connected_components(near).select(F.col("node").alias("first_id"),
                                                F.col("component").alias("family"))
    return members.join(same.select("first_id", "n_shingles"), "first_id")


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, at = flat_text(column)
    starts, _, first = word_bounds(data, at)
    words = word_hashes(data, starts, lower=True)
    grams = window_hashes(words, size)
    out = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= size:
            out.append(np.unique(grams[begin:end - size + 1]))
        else:  # the whole text is one shingle; its length sets it apart from longer ones
            out.append(mixed(window_hashes(words[begin:end], end - begin) + np.uint64(end - begin))
                       if end > begin else np.zeros(0, np.uint64))
    return out


def _signer(size: int, places: int):
    factors = np.random.default_rng(7).integers(0, 2**63, places, dtype=np.uint64) * np.uint64(2)

    def sign(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            n = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(n)
            low = np.zeros((len(n), places), np.uint8)
            check = np.zeros((2, len(n)), np.uint64)
            if len(some):
                flat = np.concatenate([sets[k] for k in some])
                begin = np.cumsum(n[some]) - n[some]
                check[0, some] = np.add.reduceat(flat, begin)
                check[1, some] = np.add.reduceat(mixed(flat), begin)
                for k, factor in enumerate(factors):
                    value = (flat ^ factor) * np.uint64(0x9FB21C651E98DF25)
                    value ^= value >> np.uint64(32)
                    least = np.minimum.reduceat(value * np.uint64(0xD6E8FEB86659FD93), begin)
                    low[some, k] = mixed(least) & np.uint64(255)
            signature = [row.tobytes() for row in low]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(check[0].view(np.int64)),
                 pa.array(check[1].view(np.int64)), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return sign


def spanning_links(n: int, near) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by ``near`` among items 0 .. n-1.

    ``near(k, others)`` tells which of ``others`` are close to item k. Items that are already
    connected are not compared again, so a group of close items costs little.
    """
    links, unseen = [], np.arange(n)
    while len(unseen) > 1:
        seed, unseen = unseen[0], unseen[1:]
        waiting = [seed]
        while waiting and len(unseen):
            close = near(waiting.pop(), unseen)
            if close.any():
                found = unseen[close]
                links += [(k, seed) for k in found]
                waiting += list(found)
                unseen = unseen[~close]
    return links


def _links_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _within(distance: int):
    """Connect the members of each list whose signatures differ in at most ``distance`` places."""

    def connect(batches):
        for table in whole_groups(batches, ["list", "block"]):
            ids = table.column("first_id").to_numpy()
            text = table.column("signature").combine_chunks()
            signs = flat_text(text)[0].reshape(len(ids), -1)
            cuts = runs(table.column("list").to_numpy(), table.column("block").to_numpy())
            size = np.diff(cuts)
            two = cuts[:-1][size == 2]
            two = two[(signs[two] != signs[two + 1]).sum(1) <= distance]
            links = [np.stack([ids[two], ids[two + 1]], 1)]
            for begin, n in zip(cuts[:-1][size > 2], size[size > 2]):
                own = signs[begin:begin + n]
                found = spanning_links(n, lambda k, others, own=own: (
                    (own[others] != own[k]).sum(1) <= distance))
                if found:
                    links.append(ids[begin + np.array(found)])
            yield _links_batch(links)

    return connect


def _similar(shingle: int, percent: int):
    """Connect the texts of each block whose full shingle sets are similar enough."""

    def connect(batches):
        for table in whole_groups(batches, ["family", "block"]):
            ids = table.column("first_id").to_numpy()
            cuts = runs(table.column("family").to_numpy(), table.column("block").to_numpy())
            texts, links = table.column("text").combine_chunks(), []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if end - begin > 1:
                    sets = shingle_sets(texts.slice(begin, end - begin), shingle)
                    found = spanning_links(end - begin, _Overlap(sets, percent))
                    if found:
                        links.append(ids[begin + np.array(found)])
            yield _links_batch(links)

    return connect


class _Overlap:
    """Tells which sets are similar to a given one, by counting its members in all of them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.size = np.array([len(s) for s in sets])
        self.end = np.cumsum(self.size)
        flat = np.concatenate(sets)
        values, self.flat = np.unique(flat, return_inverse=True)
        self.mark = np.zeros(len(values), np.int32)
        self.percent = percent
        self.others, self.part = np.arange(len(sets)), self.flat

    def __call__(self, k: int, others: np.ndarray) -> np.ndarray:
        if len(others) < 0.8 * len(self.others):  # keep only the sets still asked for
            size, last = self.size[self.others], np.isin(self.others, others)
            self.part, self.others = self.part[np.repeat(last, size)], others
        own = self.flat[self.end[k] - self.size[k]:self.end[k]]
        self.mark[own] = 1
        size = self.size[self.others]
        shared = np.add.reduceat(self.mark[self.part], np.cumsum(size) - size)
        self.mark[own] = 0
        close = 100 * shared >= self.percent * (size + self.size[k] - shared)
        return close if len(others) == len(self.others) else close[np.isin(self.others, others)]


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table, on three-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
