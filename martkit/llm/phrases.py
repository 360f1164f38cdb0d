"""Phrases whose words occur together more often than by chance, counted in quotient filters.

An n-gram is packed as the ids of its words, 64 bits each. ``permuted`` mixes the other words
into the first one. This can be undone, and it spreads n-grams evenly over the numbers below
2**64. The leading bits of that number, the quotient, say where an n-gram stands in a counting
quotient filter; only the remainder is stored beside its count. So a filter is smaller than the
n-grams in it, and yet none is lost or taken for another. Filters are sorted, and those of all
tasks are merged part by part.

No n-gram is more frequent than its parts. N-grams are counted one length after the other, and
only where both parts that are one word shorter may be frequent. Tasks look this up in a bit map
of at most ``MAP_BITS`` bits. It never misses a frequent part; what it lets through by mistake is
counted and then dropped like everything that is rare.

Word ids are 64-bit hashes of word and language: over n different words, two share an id with a
chance of n**2 in 2**65.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import flat_text, give_back_memory, mixed, runs, text_slices, whole_groups, word_bounds, word_hashes
from .storage import stored

MAP_BITS = 1 << 29
TASK_ENTRIES = 2_000_000    # different n-grams that a task holds before it sends its filters
PART_BYTES = 24_000_000     # text whose n-grams are merged together
BIG = 255                   # counts from here on are kept apart

_BREAKS = np.zeros(256, bool)   # signs that end a piece
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[_BREAKS] = 0x0A

FILTERS = "part int, bits int, slots binary, remainders binary, others binary, counts binary, big binary"


def permuted(grams: np.ndarray) -> np.ndarray:
    """Mix the other words of each n-gram (a row) into its first. Doing it again undoes it."""
    rest = np.zeros(len(grams), np.uint64)
    for k in range(grams.shape[1] - 1, 0, -1):
        rest = mixed(rest + grams[:, k] + np.uint64(k))
    return np.column_stack((grams[:, 0] ^ rest, grams[:, 1:]))


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Permuted n-grams in order, with the counts of equal ones added up."""
    order = np.argsort(grams[:, 0], kind="stable")
    first = runs(grams[order, 0])[:-1]
    leader = np.repeat(order[first], np.diff(np.append(first, len(order))))
    if (grams[order, 1:] != grams[leader, 1:]).any():  # different n-grams that begin alike
        order = np.lexsort(grams.T[::-1])
        first = runs(*grams[order].T)[:-1]
    return grams[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(grams: np.ndarray, counts: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """Counting quotient filters of sorted, permuted n-grams: one for each part that has any.

    The first ``part_bits`` bits are the part. The quotient has so many whole bytes that there
    are about as many n-grams as quotients or more. ``slots`` tells how many n-grams have each.
    """
    lead = max(1, -(-part_bits // 8), (len(grams).bit_length() - 1) // 8)
    quotient = (grams[:, 0] >> np.uint64(64 - 8 * lead)).astype(np.int64)
    slots = 1 << (8 * lead - part_bits)
    remainders = grams[:, :1].copy().view(np.uint8)[:, :8 - lead]
    cuts, rows = runs(quotient // slots), []
    for a, b in zip(cuts[:-1], cuts[1:]):
        big = counts[a:b] >= BIG
        rows.append((quotient[a] // slots, 8 * lead,
                     np.bincount(quotient[a:b] % slots, minlength=slots).astype(np.uint32).tobytes(),
                     remainders[a:b].tobytes(), grams[a:b, 1:].tobytes(),
                     np.where(big, BIG, counts[a:b]).astype(np.uint8).tobytes(), counts[a:b][big].tobytes()))
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    columns = list(zip(*rows)) or [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["part", "bits", "slots", "remainders", "others", "counts", "big"])


def unpacked(row: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted n-grams of a filter and their counts."""
    slots = np.frombuffer(row["slots"], np.uint32)
    quotient = row["part"] * len(slots) + np.repeat(np.arange(len(slots)), slots)
    counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    counts[counts == BIG] = np.frombuffer(row["big"], np.int64)
    grams = np.zeros((len(counts), size), np.uint64)
    low = np.zeros((len(counts), 8), np.uint8)
    low[:, :8 - row["bits"] // 8] = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), -1)
    grams[:, 0] = low.view(np.uint64)[:, 0] | quotient.astype(np.uint64) << np.uint64(64 - row["bits"])
    grams[:, 1:] = np.frombuffer(row["others"], np.uint64).reshape(len(counts), -1)
    return grams, counts


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Return each language's ``top`` phrases: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z. Phrases of 2 to ``longest`` words that occur at least ``least`` times
    within pieces of text are candidates. Cutting one in two gives floor(1000 * a * n / (l * r)),
    from the frequencies of the phrase and its two parts and the number of words of the language;
    the cut with the lowest value (the first of equal ones) gives the score. A phrase is dropped if
    a longer one holds it and has at least ``absorbed`` percent of its frequency. Ties go to the
    more frequent phrase, then to the first in byte order.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count
    each time, and other columns are ignored.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(lang_column, F.lit("und")).alias("lang"))
    amount = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = (amount // PART_BYTES).bit_length()
    levels, known = [], None
    for size in range(1, longest + 1):
        counted = (texts.mapInArrow(_counted(size, known, part_bits), FILTERS)
                   .repartition(1 << part_bits, "part").sortWithinPartitions("part")
                   .mapInArrow(_merged(size, least), "words array<long>, place long, f long"))
        levels.append(stored(counted))
        known = _bit_map(levels[-1], "place") if size < longest else None
    phrases = stored(reduce(DataFrame.union, levels).drop("place"))
    long = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
    # Whatever absorbs a phrase has a part with one word more than it that does so too.
    inner = phrases.where(F.size("words") > 2).select("f", F.explode(F.array(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))).alias("words"))
    held = inner.groupBy("words").agg(F.max("f").alias("most"))
    left = long.join(held, "words", "left").where(F.coalesce(100 * F.col("most") < absorbed * F.col("a"), F.lit(True)))
    spelled = _spelled(texts, left)
    named = (left.select("words", "a", F.posexplode("words").alias("at", "id")).join(spelled, "id")
             .groupBy("words", "a").agg(F.max("lang").alias("lang"), F.array_join(F.transform(
                 F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    totals = (spelled.where("word is null").withColumn("words", F.array("id"))
              .join(phrases.withColumnRenamed("f", "n"), "words").select("lang", "n"))
    cuts = named.join(totals, "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for side, part in (("l", F.slice("words", 1, F.col("cut"))),
                       ("r", F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))):
        cuts = cuts.withColumn(f"{side}_words", part).join(
            phrases.select(F.col("words").alias(f"{side}_words"), F.col("f").alias(side)), f"{side}_words")
    # Decimals of 38 digits: the products may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(16))) div (cast(l as decimal(19)) * r)")
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _language_id(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _words(part: pa.RecordBatch):
    """The words of some texts: all bytes, where words start and end, their ids, where a piece ends, and languages.

    The number of words of a language is counted as the frequency of one more id, ``totals``.
    """
    data, at = flat_text(part.column("text"))
    starts, ends, first = word_bounds(_SPACED[data], at)
    languages = part.column("lang").to_pylist()
    hashes = np.array([_language_id(lang) for lang in languages], np.uint64)
    amount = np.diff(first)
    ids = mixed(word_hashes(_SPACED[data], starts, lower=True) + np.repeat(hashes, amount))
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data], dtype=np.int32)))
    apart = np.ones(len(ids), bool)  # from the next word
    apart[:-1] = breaks[ends[:-1]] != breaks[starts[1:]]
    apart[first[1:][first[1:] > 0] - 1] = True
    return data, starts, ends, ids, apart, languages, mixed(hashes), amount


def _possible(known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit map has the n-grams with these permuted first numbers."""
    bit = places >> np.uint64(64 - (len(known) * 64).bit_length() + 1)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _grams(part: pa.RecordBatch, size: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Permuted n-grams of some texts whose parts may be frequent, and counts."""
    _, _, _, ids, apart, _, totals, amount = _words(part)
    if size == 1:
        counts = np.concatenate((np.ones(len(ids), np.int64), amount))
        return np.concatenate((ids, totals))[:, None], counts
    start = np.arange(max(0, len(ids) - size + 1))
    for k in range(size - 1):
        start = start[~apart[start + k]]
    grams = np.column_stack([ids[start + k] for k in range(size)]) if len(start) else np.zeros((0, size), np.uint64)
    grams = grams[_possible(known, permuted(grams[:, :-1])[:, 0])]
    grams = permuted(grams[_possible(known, permuted(grams[:, 1:])[:, 0])])
    return grams, np.ones(len(grams), np.int64)


def _counted(size: int, known: np.ndarray | None, part_bits: int):
    """Filters of the n-grams of a task."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for part in text_slices(batches):
            held.append(summed(*_grams(part, size, known)))
            entries += len(held[-1][0])
            if entries > TASK_ENTRIES:
                held = [summed(*map(np.concatenate, zip(*held)))]
                entries = len(held[0][0])
                if entries > TASK_ENTRIES // 2:
                    yield packed(*held[0], part_bits)
                    held, entries = [], 0
        if held:
            yield packed(*summed(*map(np.concatenate, zip(*held))), part_bits)
        give_back_memory()

    return work


def _merged(size: int, least: int):
    """Merge the filters of a part; leave out what is rare."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part"]):
            grams, counts = summed(*map(np.concatenate, zip(*[unpacked(row, size) for row in table.to_pylist()])))
            grams, counts = grams[counts >= least], counts[counts >= least]
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(grams) + 1) * size, pa.int32()),
                                             pa.array(permuted(grams).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([words, pa.array(grams[:, 0].view(np.int64)), pa.array(counts)],
                                             ["words", "place", "f"])

    return work


def _bit_map(grams: DataFrame, place: str) -> np.ndarray:
    """A bit for the first bits of each place, at most ``MAP_BITS``; the more n-grams, the more bits."""
    bits = min(max(1 << 16, 1 << (64 * grams.count()).bit_length()), MAP_BITS)
    own = grams.select(F.shiftrightunsigned(place, 65 - bits.bit_length()).alias("bit"))
    words = own.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    known = np.zeros(bits // 64, np.uint64)
    known[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return known


def _spelled(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of ``phrases`` (id, lang, word), and the id that counts all words of each language (word null)."""
    wanted = phrases.select(F.explode("words").alias("id")).distinct()
    found = texts.mapInArrow(_spelling(_bit_map(wanted, "id")), "id long, lang string, word string")
    return stored(found.distinct())


def _spelling(known: np.ndarray):
    def work(batches) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part in text_slices(batches):
            data, starts, ends, ids, _, languages, totals, amount = _words(part)
            at = np.flatnonzero(_possible(known, ids))
            _, first = np.unique(ids[at], return_index=True)
            own = np.repeat(np.arange(len(languages)), amount)
            new = {(int(n), lang, None) for n, lang in zip(totals.view(np.int64), languages)}
            new |= {(int(ids[k].view(np.int64)), languages[own[k]], data[starts[k]:ends[k]].tobytes().lower().decode())
                    for k in at[first]}
            rows = list(new - seen)
            seen |= new
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * 3, (pa.int64(), pa.string(), pa.string()))], ["id", "lang", "word"])

    return work


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of 2 to 5 words of each language of the documents table."""
    return collocations(read_table(spark, base_dir, "documents"))
