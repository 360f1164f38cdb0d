"""Character language models with interpolated Kneser-Ney smoothing.

Several models (one for each language, say) share their tables: sorted hashes of character
n-grams, each with one log probability per model. Words are modelled one by one, so a word
is scored once however often it occurs in a batch. Spark computes the tables from the counts of
the whole corpus. Tasks hold them up to a fixed size; what is beyond it is found by a join, with
the same values.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import flat_text, give_back_memory, mixed, text_slices, window_hashes, word_bounds, word_hashes
from .storage import stored

SPACE, BREAK = 32, 10
BETWEEN = b" \n "  # ends a word and is the context of the next one's first letters
DISCOUNT = 0.75
HELD_GRAMS = 1_000_000  # rows of a model that every task holds; the others are joined
UNKNOWN = 1 / 4096
OUTPUT_ROWS = 50_000
COUNTED_GRAMS = 250_000  # counts that a task holds before it adds them up


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter or one of the two characters between words."""
    table = np.zeros(0x110000, bool)
    table[:0x32000] = [unicodedata.category(chr(c))[0] == "L" for c in range(0x32000)]
    table[[SPACE, BREAK]] = True
    return table


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray):
    """Lower-case letters of the given words as code points, and the word each belongs to."""
    raw = data.tobytes()
    text = BETWEEN.join([b"", *(raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())), b""])
    codes = np.frombuffer(text.decode().lower().encode("utf-32-le"), np.uint32)
    codes = codes[letters[codes]]
    return codes, np.cumsum(codes == BREAK) - 1


def scored_places(codes: np.ndarray) -> np.ndarray:
    """Letters, and the space after a word's last letter."""
    letter = (codes != SPACE) & (codes != BREAK)
    end = (codes == SPACE) & np.append(False, letter[:-1])
    return np.flatnonzero(letter | end)


def distinct_words(batch: pa.RecordBatch):
    """Each text's words by number, and one occurrence of each different word."""
    data, at = flat_text(batch.column("text"))
    starts, ends, first = word_bounds(data, at)
    _, where, number = np.unique(word_hashes(data, starts), return_index=True, return_inverse=True)
    return data, starts[where], ends[where], number, first


def count_grams(texts: DataFrame, order: int = 4) -> DataFrame:
    """(model, gram, n): how often each run of ``order`` characters occurs in each model's texts.

    ``texts`` has columns text and model. Tasks add up their own counts first, as far as these fit
    their memory.
    """
    def count(batches):
        letters, held = letter_table(), []
        for batch in text_slices(batches):
            names, model = np.unique(batch.column("model").to_numpy(zero_copy_only=False).astype(str),
                                     return_inverse=True)
            data, starts, ends, number, first = distinct_words(batch)
            if not len(starts):
                continue
            codes, word = word_codes(data, starts, ends, letters)
            place = scored_places(codes)
            grams, where, gram = np.unique(window_hashes(codes.astype(np.uint64), order)
                                           [place - order + 1], return_index=True, return_inverse=True)
            rows = codes[place[where][:, None] + np.arange(1 - order, 1)]
            texts_of = np.repeat(model, np.diff(first))
            for k, name in enumerate(names):
                times = np.bincount(number[texts_of == k], minlength=len(starts))
                n = np.bincount(gram, times[word[place]], len(grams)).astype(np.int64)
                held.append((name, rows[n > 0], n[n > 0]))
            if sum(len(n) for _, _, n in held) > COUNTED_GRAMS:
                held = list(_added_up(held, order))
                if sum(len(n) for _, _, n in held) > COUNTED_GRAMS // 2:  # mostly different ones
                    yield from _count_rows(held, order)
                    held = []
        yield from _count_rows(_added_up(held, order), order)
        held = []
        give_back_memory()

    return (texts.select("text", "model").mapInArrow(count, "model string, gram string, n long")
            .groupBy("model", "gram").agg(F.sum("n").alias("n")))


def _count_rows(counts, order: int):
    for name, rows, n in counts:
        for first in range(0, len(n), OUTPUT_ROWS):
            own = n[first:first + OUTPUT_ROWS]
            text = rows[first:first + OUTPUT_ROWS].astype(np.uint32).tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(own)), pa.array([text[k:k + order] for k in range(0, len(text), order)]),
                 pa.array(own)], ["model", "gram", "n"])


def _added_up(held, order: int):
    for name in sorted({h[0] for h in held}):
        rows = np.concatenate([r for m, r, _ in held if m == name])
        n = np.concatenate([x for m, _, x in held if m == name])
        _, where, gram = np.unique(_ending_at(rows.ravel(), np.arange(1, len(rows) + 1) * order - 1, order),
                                   return_index=True, return_inverse=True)
        yield name, rows[where], np.bincount(gram, n).astype(np.int64)


@dataclass
class CharModel:
    """Tables for orders 1 to n: n-gram hashes with log probabilities, contexts with weights.

    If not ``complete``, only the commonest of the longest n-grams are held, and places where
    another one ends are ``beyond`` the model; ``look_up`` finds their values.
    """

    names: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    complete: bool = True

    def tables(self) -> tuple:
        """What a broadcast carries; ``CharModel(*tables)`` is the model again."""
        return self.names, self.grams, self.contexts, self.complete

    def beyond(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        if self.complete:
            return np.zeros(len(place), bool)
        return ~_find(self.grams[-1][0], _ending_at(codes.astype(np.uint64), place, len(self.grams)))[0]

    def log_probability(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One row for each place, one column for each model."""
        return self._at(codes.astype(np.uint64), place, len(self.grams))

    def _at(self, codes, place, order):
        if not order:
            return np.full((len(place), len(self.names)), np.log(UNKNOWN), np.float32)
        keys, values = self.grams[order - 1]
        found, at = _find(keys, _ending_at(codes, place, order))
        out = values[at]
        missing = np.flatnonzero(~found)
        if len(missing):  # the weight of the context times the probability in a shorter one
            place = place[missing]
            out[missing] = self._at(codes, place, order - 1)
            keys, values = self.contexts[order - 1]
            known, at = _find(keys, _ending_at(codes, place - 1, order - 1))
            out[missing[known]] += values[at[known]]
        return out


def _ending_at(codes: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    if not order:
        return np.zeros(len(place), np.uint64)
    total = codes[place - order + 1].astype(np.uint64)
    for k in range(order - 2, -1, -1):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + codes[place - k]
    return mixed(total)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def model_table(counts: DataFrame, names: list[str], order: int = 4) -> DataFrame:
    """(gram, context, value, n): the whole model, one value in each array for every name.

    Rows hold the log probability of an n-gram's last letter after the others or, where
    ``context`` is true, the log weight that shorter n-grams have after these letters. ``n`` is
    how often a longest n-gram occurs. Every grouping and join is on n-grams, so no key has
    more rows than there are letters.
    """
    if not names:
        return counts.sparkSession.createDataFrame([], "gram string, context boolean, value array<float>, n long")
    each = range(len(names))
    n, total, kinds, rest = (F.col(c) for c in ("n", "total", "kinds", "rest"))
    different = F.array(*[F.sum((n[i] > 0).cast("long")) for i in each])
    levels = [stored(counts.groupBy("gram").agg(F.array(
        *[F.sum(F.when(F.col("model") == name, n).otherwise(0)) for name in names]).alias("n")))]
    for size in range(order - 1, 0, -1):
        # Shorter n-grams count the different letters in front of them, not their occurrences.
        levels.append(stored(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram"))
                             .agg(different.alias("n"))))
    weight = [F.when(total[i] > 0, DISCOUNT * kinds[i] / total[i]).otherwise(1.0) for i in each]
    chance = [F.greatest(n[i] - DISCOUNT, F.lit(0.0)) / F.greatest(total[i], F.lit(1)) + weight[i] * rest[i]
              for i in each]
    parts = []
    shorter = counts.sparkSession.range(1).select(F.lit("").alias("end"), F.array(
        *[F.lit(UNKNOWN)] * len(names)).alias("rest"))
    for size, level in enumerate(reversed(levels), 1):
        before = F.substring("gram", 1, size - 1).alias("before")
        contexts = level.groupBy(before).agg(F.array(*[F.sum(n[i]) for i in each]).alias("total"),
                                             different.alias("kinds"))
        found = stored(level.select("gram", "n", before, F.substring("gram", 2, size - 1).alias("end"))
                       .join(contexts, "before").join(shorter, "end")
                       .select("gram", "n", F.array(*chance).alias("chance")))
        shorter = found.select(F.col("gram").alias("end"), F.col("chance").alias("rest"))
        parts += [found.select("gram", F.lit(False).alias("context"), _logs([F.col("chance")[i] for i in each]),
                               sum((n[i] for i in each), F.lit(0)).alias("n")),
                  contexts.select(F.col("before").alias("gram"), F.lit(True).alias("context"), _logs(weight),
                                  F.lit(0).cast("long").alias("n"))]
    return stored(reduce(DataFrame.unionAll, parts))


def _logs(values: list[Column]) -> Column:
    return F.array(*[F.log(v).cast("float") for v in values]).alias("value")


def model_names(counts: DataFrame) -> list[str]:
    return sorted(r.model for r in counts.select("model").distinct().collect())


def held_model(table: DataFrame, names: list[str], order: int = 4, limit: int = HELD_GRAMS) -> CharModel:
    """The model for use in tasks: all of ``table`` or, above ``limit`` rows, its commonest part."""
    if not names:
        return CharModel([], [], [])
    complete = table.count() <= limit
    if not complete:
        table = (table.where(~F.col("context") & (F.length("gram") == order))
                 .orderBy(F.col("n").desc(), "gram").limit(limit))
    rows = table.select("gram", "context", "value").toArrow().combine_chunks()
    size = pc.utf8_length(rows["gram"]).to_numpy()
    context = rows["context"].to_numpy()

    def level(wanted, size):
        own = rows.filter(pa.array(wanted)).combine_chunks()
        codes = np.frombuffer("".join(own["gram"].to_pylist()).encode("utf-32-le"), np.uint32)
        keys = _ending_at(codes.astype(np.uint64), np.arange(1, own.num_rows + 1) * size - 1, size)
        values = pc.list_flatten(own["value"]).to_numpy().reshape(-1, len(names))
        by_key = np.argsort(keys)
        return keys[by_key], values[by_key]

    return CharModel(names, [level(~context & (size == k), k) for k in range(1, order + 1)],
                     [level(context & (size == k), k) for k in range(order)], complete)


def look_up(grams: DataFrame, table: DataFrame, names: list[str], order: int = 4) -> DataFrame:
    """(gram, value) for different n-grams that need not be in the table.

    The value is that of the longest end of the n-gram in the table, plus the weights of all
    longer contexts.
    """
    keys = [F.struct(F.lit(bool(context)).alias("context"), F.lit(size).alias("size"),
                     F.substring("gram", order - size + 1, size - context).alias("part"))
            for size in range(1, order + 1) for context in (0, 1)]
    wanted = grams.select("gram", F.explode(F.array(*keys)).alias("key")).select("gram", "key.*")
    entries = table.select(F.col("gram").alias("part"), "context", "value")
    unknown = F.array(*[F.lit(float(np.log(UNKNOWN))).cast("float")] * len(names))
    longest = F.max(F.when(~F.col("context"), F.struct("size", "value")))
    weights = F.collect_list(F.when(F.col("context"), F.struct("size", "value")))  # one for each size
    found = (wanted.join(entries, ["part", "context"], "left").where("value is not null or size = 1")
             .groupBy("gram").agg(longest.alias("longest"), weights.alias("weights")))
    return found.select("gram", F.aggregate(
        F.filter("weights", lambda w: w["value"].isNotNull() & (w["size"] > F.when(
            F.col("longest.value").isNotNull(), F.col("longest.size")).otherwise(0))),
        F.coalesce("longest.value", unknown),
        lambda total, w: F.zip_with(total, w["value"], lambda a, b: (a + b).cast("float"))).alias("value"))
