"""Benchmark items that occur in training texts, whole, edited or in part.

Runs of three words of each item are counted over all texts. Those in few texts are the
item's seeds, and always the rarer half, so an item that leaked into very many texts has
seeds too. Wherever a text has a seed, it is aligned with the item by the Smith-Waterman
algorithm, word by word, so that changed, added and missing words only lower the score. Only
places whose words can't reach the least score in any order are left out. Benchmarks are small next to a corpus: they travel to the tasks in parts of at
most ``PART_WORDS`` words, one pass over the texts for each part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import flat_text, joined, runs, text_slices, window_hashes, word_bounds, word_hashes

PART_WORDS = 5_000_000
SEED = 3
FEW_TEXTS, FEW_SHARE = 100, 0.01  # a run of words in more texts than either is common
MISMATCH = GAP = 0.5  # against 1 for a word that matches
MATCHES = "doc_id long, item_id long, score double, first_word int, last_word int"


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Return each (doc_id, item_id) whose best alignment scores ``least`` or more.

    The score is that of the alignment divided by the item's number of words: 1 for a full
    copy. ``first_word`` and ``last_word`` tell where it lies in the text. Words are compared
    in lower case without ASCII punctuation. Null and empty texts and items match nothing,
    items of fewer than three words are one seed, and repeated rows are reported again.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = words // PART_WORDS + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        matches = texts.mapInArrow(_aligned(_seeded(texts, rows), least), MATCHES)
        found = matches if found is None else found.union(matches)
    return found


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = flat_text(column)
    starts, _, first = word_bounds(data, at)
    return word_hashes(data, starts, bare=True), first


def _seeded(texts: DataFrame, rows: pd.DataFrame):
    """Items as word hashes, and their rarer seeds as sorted (hash, item, place)."""
    words, first = _words(pa.array(rows["text"], pa.string()))
    seeds = []
    for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
        grams = window_hashes(words[a:b], min(SEED, b - a)) if b > a else np.zeros(0, np.uint64)
        seeds.append(np.rec.fromarrays([grams, np.full(len(grams), item), np.arange(len(grams))],
                                       names="gram,item,place"))
    seeds = np.concatenate(seeds) if seeds else np.rec.fromarrays([np.zeros(0, np.uint64), *np.zeros(
        (2, 0), np.int64)], names="gram,item,place")
    known = np.unique(seeds["gram"])
    sizes = sorted({min(SEED, int(n)) for n in np.diff(first) if n})
    counts = (texts.select("text").mapInArrow(_counted(known, sizes), "seed int, n long")
              .groupBy("seed").agg(F.sum("n").alias("n")).toPandas())
    often = np.zeros(len(known), np.int64)
    total = counts.loc[counts["seed"] < 0, "n"].sum()
    counts = counts[counts["seed"] >= 0]
    often[counts["seed"]] = counts["n"]
    often = often[np.searchsorted(known, seeds["gram"])]
    order = np.lexsort((seeds["place"], often, seeds["item"]))
    cuts = runs(seeds["item"][order]) if len(order) else [0]
    rare = often[order] <= max(FEW_TEXTS, FEW_SHARE * total)
    keep = [order[a:a + max(int(rare[a:b].sum()), (b - a + 1) // 2)] for a, b in zip(cuts[:-1], cuts[1:])]
    seeds = np.sort(seeds[joined(keep, np.int64)], order="gram")
    return (rows["item_id"].to_numpy(np.int64), words, first, sizes,
            tuple(np.ascontiguousarray(seeds[n]) for n in ("gram", "item", "place")))


def _hits(words: np.ndarray, first: np.ndarray, known: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Words of the texts where a known run of words begins, and its place in ``known``."""
    if not len(known) or not len(words):
        return np.zeros((2, 0), np.int64)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for size in sizes:
        grams = window_hashes(words, size)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        same = np.flatnonzero((known[at] == grams))
        same = same[of[same] == of[same + size - 1]]
        found.append(np.stack([same, at[same]]))
    return np.concatenate(found, 1)


def _counted(known: np.ndarray, sizes: list[int]):
    """How many texts have each seed; the number of all texts under -1."""
    def work(batches):
        total, texts = np.zeros(len(known), np.int64), 0
        for batch in text_slices(batches):
            texts += batch.num_rows
            words, first = _words(batch.column("text"))
            place, seed = _hits(words, first, known, sizes)
            text = np.searchsorted(first, place, "right") - 1
            total += np.bincount(np.unique(text * len(known) + seed) % max(len(known), 1),
                                 minlength=len(known)).astype(np.int64)[:len(known)]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1), pa.int32()),
                                          pa.array(np.append(total[some], texts))], ["seed", "n"])

    return work


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score, and the first and last place of ``text`` it covers."""
    steps = GAP * np.arange(len(text) + 1)
    above, began = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        score, start = np.zeros_like(above), np.arange(len(text) + 1)
        across = above[:-1] + np.where(text == word, 1.0, -MISMATCH)
        better = across > 0
        score[1:][better], start[1:][better] = across[better], began[:-1][better]
        down = above - GAP > score
        score[down], start[down] = above[down] - GAP, began[down]
        # A gap in the item carries the best score so far along the row.
        raised = score + steps
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, np.arange(len(top)), 0))
        score, start = top - steps, start[source]
        last = int(score.argmax())
        if score[last] > best[0]:
            best = (float(score[last]), int(start[last]), last - 1)
        above, began = score, start
    return best


def highest_score(item: np.ndarray, text: np.ndarray) -> float:
    """What no alignment can exceed: words of the item that the text lacks never match."""
    there = (item[:, None] == text).any(1) if len(item) * len(text) < 10_000 else np.isin(item, text)
    total = np.append(0, np.cumsum(np.where(there, 1.0, -min(MISMATCH, GAP))))
    return float((total - np.minimum.accumulate(total)).max())


def _aligned(index, least: float):
    names, items, bounds, sizes, (grams, item_of, place_of) = index

    def work(batches):
        known = np.unique(grams)
        for batch in text_slices(batches):
            words, first = _words(batch.column("text"))
            place, seed = _hits(words, first, known, sizes)
            low, high = (np.searchsorted(grams, known[seed], side) for side in ("left", "right"))
            entry = np.repeat(low, high - low) + joined([np.arange(n) for n in high - low], np.int64)
            place = np.repeat(place, high - low)
            text, item = np.searchsorted(first, place, "right") - 1, item_of[entry]
            length = np.diff(bounds)[item]
            # Seeds of one copy lie near one diagonal; each stretch of an item's length is tried.
            stretch = (place - place_of[entry] - first[text]) // np.maximum(length, 1)
            tries = np.unique(np.stack([text, item, stretch], 1).astype(np.int64), axis=0)
            best: dict[tuple[int, int], tuple] = {}
            for t, i, s in tries.tolist():
                own, n = items[bounds[i]:bounds[i + 1]], int(bounds[i + 1] - bounds[i])
                begin = max(first[t], first[t] + s * n - n // 2)
                there = words[begin:min(first[t + 1], first[t] + (s + 2) * n + n // 2)]
                if highest_score(own, there) < least * n:
                    continue
                score, a, b = align(own, there)
                found = (score / n, int(begin - first[t]) + a, int(begin - first[t]) + b)
                if found[0] >= least and found > best.get((t, i), (0,)):
                    best[t, i] = found
            ids = batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
            rows = list(best.values())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([int(names[i]) for _, i in best], pa.int64()),
                 *(pa.array([r[k] for r in rows], kind) for k, kind in
                   enumerate((pa.float64(), pa.int32(), pa.int32())))],
                ["doc_id", "item_id", "score", "first_word", "last_word"])

    return work


def benchmark_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where items of the benchmark table occur in the documents table."""
    return find_benchmark_text(read_table(spark, base_dir, "documents"),
                               read_table(spark, base_dir, "benchmark"))
