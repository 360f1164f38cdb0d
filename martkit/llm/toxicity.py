"""Toxicity of texts whose words may be disguised.

A disguised word is read as a noisy message: digits and signs may stand for letters
(``1d10t``), letters may be repeated (``idioooot``) or set apart (``i d i o t``). Viterbi
decoding finds the likeliest plain word on the lattice of readings, under a character model
that is counted from the whole corpus. The restored words and their beginnings are the
features of a logistic regression, which is fitted on at most ``SAMPLE`` labelled texts. That
many labels fit into every task, so no text is shuffled.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import POWERS, flat_text, joined, mixed, runs, text_slices, word_bounds, word_hashes
from .charmodel import CharModel, count_grams, held_model, letter_table, model_names, model_table
from .language import held_out
from .storage import stored

SAMPLE = 40_000     # labelled texts that the classifier is fitted on
BEGINNINGS = (5, 6, 7)
ALPHABET = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüßœ"
# Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b",
         "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
_SIGN = "".join(re.escape(c) for c in SIGNS)
DISGUISED = re.compile(rf"[{_SIGN}]|([^\W\d_])\1\1")
NUMBER = re.compile(r"[($+]*\d[\d.,:%)!-]*")  # a plain number or price hides no word
KEPT_SIGN = -1.0     # log probability that a sign is a letter's disguise, or a repeat meant
LOST_SIGN = -8.0     # that an unusual sign before or after a word is punctuation
PUNCTUATION = "!|+("  # signs that are usual before and after a word
REMEMBERED = 100_000  # decoded words that a task keeps


class Decoder:
    """Viterbi decoding of one word at a time; the state is the last two letters."""

    def __init__(self, model: CharModel):
        size = len(ALPHABET) + 1  # the last symbol is what lies between words
        codes = np.array([*map(ord, ALPHABET), 32], np.uint32)
        a, b, c = np.meshgrid(*[np.arange(size)] * 3, indexing="ij")
        text = np.stack([codes[a].ravel(), codes[b].ravel(), codes[c].ravel()], 1).ravel()
        value = model.log_probability(text, np.arange(2, len(text), 3)) if model.names else 0
        self.table = np.zeros((size, size, size), np.float32)
        self.table += np.reshape(value, (size, size, size)) if model.names else 0
        self.number = {c: k for k, c in enumerate(ALPHABET)}
        self.remembered = lru_cache(REMEMBERED)(self._decoded)

    def __call__(self, word: str, several: bool = False) -> str:
        """The likeliest plain form, in lower case; signs that stand for no letter go.

        With ``several``, the letters may be those of more than one word. A word with letters
        of other alphabets stays as it is.
        """
        return self.remembered(word.lower(), several)

    def _decoded(self, word: str, several: bool) -> str:
        if any(c.isalpha() and c not in self.number for c in word):
            return word
        plain = [k for k, c in enumerate(word) if c in self.number]
        begin = (len(ALPHABET),) * 2
        # Letters, and the place of the one before each, so that no state copies a text.
        trail = array("q", [0]), [""]
        states = {begin: (0.0, 0)}
        for match in re.finditer(r"(.)\1*", word, re.DOTALL):
            sign, times = match[1], len(match[0])
            letters = sign if sign in self.number else SIGNS.get(sign, "")
            if not letters:
                continue
            cost = 0.0 if sign in self.number else KEPT_SIGN
            if several and begin not in states:  # a new word may begin here
                score, at = max((score + float(self.table[(*last, -1)]), at) for last, (score, at) in states.items())
                states = states | {begin: (score, self._noted(trail, at, " "))}
            before = states
            once = self._step(states, letters, cost, trail)
            states = once
            if times > 1:  # a run of the same letter is one letter or two
                states = self._step(once, letters, cost, trail)
                if times > 2:
                    states = self._better(once, states)
            if not plain or not plain[0] <= match.start() <= plain[-1]:  # it may be punctuation
                usual = sign in PUNCTUATION and (plain or set(word) <= set(PUNCTUATION))
                lost = 0.0 if usual else LOST_SIGN * times
                states = self._better(states, {k: (score + lost, at) for k, (score, at) in before.items()})
        at = max((score + self.table[(*last, -1)], at) for last, (score, at) in states.items())[1]
        text = []
        while at:
            text.append(trail[1][at])
            at = trail[0][at]
        return "".join(reversed(text))

    @staticmethod
    def _noted(trail, at: int, letter: str) -> int:
        trail[0].append(at)
        trail[1].append(letter)
        return len(trail[1]) - 1

    def _step(self, states, letters, cost, trail):
        out = {}
        for (a, b), (score, at) in states.items():
            for letter in letters:
                c = self.number[letter]
                new = score + float(self.table[a, b, c]) + cost
                if (b, c) not in out or out[b, c][0] < new:
                    out[b, c] = new, self._noted(trail, at, letter)
        return out

    @staticmethod
    def _better(one, two):
        return {k: max(x for x in (one.get(k), two.get(k)) if x) for k in one | two}


def restored_words(batch: pa.RecordBatch, decode, letters: np.ndarray):
    """The different restored words of a batch as letters, and the words of each text.

    Returns code points with a break after each word, word numbers, and the text of each.
    """
    data, at = flat_text(batch.column("text"))
    starts, ends, first = word_bounds(data, at)
    text = np.repeat(np.arange(len(at) - 1), np.diff(first))
    _, where, number = np.unique(word_hashes(data, starts), return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())]
    words = [decode(w) if DISGUISED.search(w) and not NUMBER.fullmatch(w) else w for w in words]
    # Three or more single letters in a row may be a word that was spread out, or several, or
    # have one-letter words beside it. Both readings count.
    single = ends - starts == 1
    cuts = runs(text, single)
    apart = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 2 and single[a]]
    spread = ["".join(raw[starts[k]:ends[k]].decode() for k in range(a, b)) for a, b in apart]
    readings = [sorted({decode(w), *decode(w, True).split()}) for w in spread]
    words += [w for own in readings for w in own]
    number = np.append(number, np.arange(len(where), len(words)))
    text = np.append(text, [text[a] for (a, _), own in zip(apart, readings) for _ in own]).astype(np.int64)
    codes = np.frombuffer("\n".join([*words, ""]).lower().encode("utf-32-le"), np.uint32)
    return codes[letters[codes] & (codes != 32)], number, text


def word_features(codes: np.ndarray) -> np.ndarray:
    """For each word, a hash of it and of its first letters; 0 where it has too few."""
    stop = np.flatnonzero(codes == 10)
    begin = np.append(0, stop[:-1] + 1)[:len(stop)]
    size = stop - begin
    place = np.arange(len(codes)) - np.repeat(begin, size + 1)
    value = np.where(codes == 10, np.uint64(0), mixed(codes.astype(np.uint64)) * POWERS[place % len(POWERS)])
    total = np.append(np.uint64(0), np.cumsum(value, dtype=np.uint64))
    out = np.zeros((len(stop), 1 + len(BEGINNINGS)), np.uint64)
    out[:, 0] = np.where(size > 0, mixed(total[stop] - total[begin]), 0)
    for k, n in enumerate(BEGINNINGS, 1):
        long = size > n
        out[long, k] = mixed(total[begin[long] + n] - total[begin[long]] + np.uint64(n))
    return out


def _text_features(batch, decode, letters, known: np.ndarray | None = None):
    """Different (text, feature) pairs; with ``known``, features are places in that sorted array."""
    codes, number, text = restored_words(batch, decode, letters)
    features = word_features(codes)
    keep = features != 0
    if known is not None:
        at = np.minimum(np.searchsorted(known, features), max(len(known) - 1, 0))
        keep &= (known[at] == features) if len(known) else False
        features = at.astype(np.uint64)
    some = keep.any(1)[number] if len(number) else np.zeros(0, bool)
    number, text = number[some], text[some]
    pairs = keep[number]
    text = np.repeat(text, pairs.sum(1))
    feature = features[number][pairs]
    order = np.lexsort((feature, text))
    cut = runs(text[order], feature[order])[:-1] if len(order) else order
    return text[order][cut], feature[order][cut]


def _counted(shared):
    def work(batches):
        decode, letters = Decoder(CharModel(*shared.value)), letter_table()
        held = []

        def summed():
            keys = joined([h[0] for h in held], np.uint64)
            keys, at = np.unique(keys, return_inverse=True)
            toxic = joined([h[1] for h in held], np.int64)
            n = joined([h[2] for h in held], np.int64)
            return (keys, np.bincount(at, toxic, len(keys)).astype(np.int64),
                    np.bincount(at, n, len(keys)).astype(np.int64))

        for batch in text_slices(batches):
            text, feature = _text_features(batch, decode, letters)
            held.append((feature, batch.column("toxic").to_numpy()[text].astype(np.int64),
                         np.ones(len(text), np.int64)))
            if sum(len(h[0]) for h in held) > 2_000_000:
                held = [summed()]
        keys, toxic, n = summed()
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(n)],
                                         ["feature", "toxic", "n"])

    return work


def _hits(shared, known: np.ndarray):
    def work(batches):
        decode, letters = Decoder(CharModel(*shared.value)), letter_table()
        for batch in text_slices(batches):
            text, feature = _text_features(batch, decode, letters, known)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(
                    feature.astype(np.int32)))], ["toxic", "features"])

    return work


def fit_weights(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    """Logistic regression on sparse 0/1 features; the last weight is the constant.

    Toxic texts are rare, so each counts three times.
    """
    weight, mean, square = np.zeros((3, n + 1))
    weight[-1] = -2
    for step in range(1, 301):
        error = (_probability(weight, row, feature, len(toxic)) - toxic) * (1 + 2 * toxic)
        slope = np.append(np.bincount(feature, error[row], n), error.sum()) / max(len(toxic), 1)
        slope[:-1] += 2e-4 * weight[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weight


def _probability(weight, row, feature, n) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.bincount(row, weight[feature], n) + weight[-1], -30, 30)))


def _scored(shared, known: np.ndarray, weight: np.ndarray):
    def work(batches):
        decode, letters = Decoder(CharModel(*shared.value)), letter_table()
        for batch in text_slices(batches):
            text, feature = _text_features(batch, decode, letters, known)
            score = _probability(weight, text, feature.astype(np.int64), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)],
                                             ["doc_id", "score"])

    return work


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Return doc_id and score (0 to 1) for every row of ``docs``.

    Labels (doc_id, toxic 0 or 1) are used where ``learn``, a condition on doc_id, is true;
    rows without a label or text teach nothing. A text without words gets the score that the fitted
    constant gives. Without any toxic label all scores are low. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = stored(count_grams(texts.withColumn("model", F.lit("text")), 3))
    names = model_names(counts)
    # The decoder only asks for its own letters, so there is a fixed number of n-grams to hold.
    own = model_table(counts, names, 3).where(~F.col("gram").rlike(f"[^{ALPHABET} \\n]"))
    plain = held_model(own, names, 3)
    shared = docs.sparkSession.sparkContext.broadcast(plain.tables())
    sample = (labels.where(learn & F.col("toxic").isNotNull())
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    taught = stored(texts.where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
                    .select("toxic", "text"))
    counts = stored(taught.mapInArrow(_counted(shared), "feature long, toxic long, n long")
                    .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    total = taught.agg(F.sum("toxic"), F.count("*")).first()
    usual = (total[0] or 0) / max(total[1], 1)
    # Features of at least two toxic texts, and of those twice as often as usual. The labelled
    # texts are bounded, and so are their features.
    chosen = counts.where((F.col("toxic") >= 2) & (F.col("toxic") > 2 * usual * F.col("n")))
    known = np.sort(np.array([r.feature for r in chosen.select("feature").collect()],
                             np.int64).view(np.uint64))
    rows = taught.mapInArrow(_hits(shared, known), "toxic int, features array<int>").toPandas()
    size = rows["features"].map(len).to_numpy(np.int64)
    weight = fit_weights(rows["toxic"].to_numpy(float), np.repeat(np.arange(len(rows)), size),
                         joined(list(rows["features"]), np.int64).astype(np.int64), len(known))
    return texts.mapInArrow(_scored(shared, known, weight), "doc_id long, score double")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    scored = score_toxicity(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "labels"), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
