"""Language identification by character language models.

One interpolated Kneser-Ney model is counted for each language. A text gets the language
whose model has the lowest cross-entropy per letter. Texts that even that model finds much
more surprising than the texts it was counted from are rejected; how much surprise is usual,
and how it depends on a text's length, is measured for each language on all those texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import text_slices
from .charmodel import (HELD_GRAMS, CharModel, count_grams, distinct_words, held_model, letter_table, look_up,
                        model_names, model_table, scored_places, word_codes)
from .storage import stored

UNDETERMINED = "und"
TOTALS = "row long, doc_id long, learned boolean, totals array<double>, letters long, beyond array<string>"
TOLERANCE = 10  # standard deviations of cross-entropy


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from every kind of learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, learn: Column, held_grams: int = HELD_GRAMS) -> DataFrame:
    """Return doc_id, lang_pred, score and accepted for every row of ``docs``.

    Models are counted from the rows where ``learn`` is true and ``lang`` and ``text`` are not
    null. A text that is null or has no letter is ``und`` with score 0 and is not accepted.
    The score is the share of the best language among all, weighted by likelihood per letter
    over at most 20 letters. Rows are judged one by one, so repeated rows agree. Tasks hold up to
    ``held_grams`` rows of the models; the number changes where values are found, not the result.
    """
    known = F.coalesce(learn & F.col("lang").isNotNull() & F.col("text").isNotNull(), F.lit(False))
    counts = stored(count_grams(docs.where(known).select("text", F.col("lang").alias("model"))))
    names = model_names(counts)
    table = model_table(counts, names)
    model = held_model(table, names, limit=held_grams)
    shared = docs.sparkSession.sparkContext.broadcast(model.tables())
    totals = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias(
        "doc_id"), "text", known.alias("learned")).mapInArrow(_added(shared), TOTALS))
    if not model.complete:
        totals = _with_joined_grams(totals, table, names)
    found = stored(_compared(totals, names))
    usual = (found.where(F.col("learned") & (F.col("letters") > 0)).groupBy("lang_pred")
             .agg(F.avg("entropy").alias("mean"), F.var_pop("entropy").alias("spread")))
    noise = (found.join(F.broadcast(usual), "lang_pred").where("learned and letters > 0")
             .groupBy("lang_pred").agg(F.avg(F.pow(F.col("entropy") - F.col("mean"), 2)
                                             * F.col("letters")).alias("noise")))
    # One row for each language, so both tables are small.
    usual = usual.join(F.broadcast(noise), "lang_pred")
    limit = F.col("mean") + TOLERANCE * F.sqrt(F.col("spread") + F.col("noise") / F.col("letters"))
    return (found.join(F.broadcast(usual), "lang_pred", "left")
            .select("doc_id", "lang_pred", "score",
                    F.coalesce((F.col("letters") > 0) & (F.col("entropy") <= limit), F.lit(False))
                    .alias("accepted")))


def _added(shared):
    """Log probability of each text under every model, and the n-grams whose values tasks don't hold."""
    def work(batches):
        model = CharModel(*shared.value)
        letters = letter_table()
        size, order = len(model.names), max(len(model.grams), 1)
        for batch in text_slices(batches):
            data, starts, ends, number, first = distinct_words(batch)
            codes, word = word_codes(data, starts, ends, letters)
            place = scored_places(codes)
            total = np.zeros((len(starts), size + 1))  # the last column counts letters
            total[:, -1] = np.bincount(word[place], minlength=len(starts))
            beyond = model.beyond(codes, place)
            missing, place = place[beyond], place[~beyond]
            if size and len(place):
                value = np.cumsum(model.log_probability(codes, place), 0, np.float64)
                value = np.concatenate((np.zeros((1, size)), value))
                cut = np.searchsorted(word[place], np.arange(len(starts) + 1))
                total[:, :-1] = value[cut[1:]] - value[cut[:-1]]
            each = np.concatenate((np.zeros((1, size + 1)), np.cumsum(total[number], 0)))
            each = each[first[1:]] - each[first[:-1]]
            # The missing n-grams of every occurrence of a word, in the order of the texts.
            cut = np.searchsorted(word[missing], np.arange(len(starts) + 1))
            times = np.diff(cut)[number]
            end = np.append(0, np.cumsum(times))
            which = np.arange(end[-1]) + np.repeat(cut[number] - end[:-1], times)
            text = codes[missing[:, None] + np.arange(1 - order, 1)].tobytes().decode("utf-32-le")
            grams = pa.array([text[k:k + order] for k in range(0, len(text), order)], pa.string())
            rows = np.arange(batch.num_rows + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("learned"),
                 pa.ListArray.from_arrays(pa.array((rows * size).astype(np.int32)), pa.array(each[:, :-1].ravel())),
                 pa.array(each[:, -1].astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(end[first].astype(np.int32)), grams.take(pa.array(which)))],
                ["row", "doc_id", "learned", "totals", "letters", "beyond"])

    return work


def _with_joined_grams(totals: DataFrame, table: DataFrame, names: list[str]) -> DataFrame:
    """Add the values of n-grams that were too rare to be held by every task."""
    missing = stored(totals.select("row", F.explode("beyond").alias("gram")).groupBy("row", "gram")
                     .agg(F.count("*").alias("times")))
    values = stored(look_up(missing.select("gram").distinct(), table, names))
    more = missing.join(values, "gram").groupBy("row").agg(F.array(
        *[F.sum(F.col("value")[i].cast("double") * F.col("times")) for i in range(len(names))]).alias("more"))
    both = F.zip_with("totals", "more", lambda a, b: a + b)
    return totals.join(more, "row", "left").withColumn("totals", F.coalesce(both, "totals"))


def _compared(totals: DataFrame, names: list[str]) -> DataFrame:
    """The language with the lowest cross-entropy per letter; the first of equal ones."""
    letters = F.col("letters")
    some = (letters > 0) & F.lit(bool(names))
    entropy = totals.withColumn("each", F.transform("totals", lambda t: -t / F.greatest(letters, F.lit(1))))
    least = F.array_min("each")
    odds = F.aggregate("each", F.lit(0.0), lambda total, e: total + F.exp(
        (F.array_min("each") - e) * F.least(letters, F.lit(20))))
    best = F.array(*map(F.lit, [*names, UNDETERMINED]))[F.array_position("each", least).cast("int") - 1]
    return entropy.select("doc_id", "learned", F.when(some, best).otherwise(UNDETERMINED).alias("lang_pred"),
                          F.when(some, 1 / odds).otherwise(0.0).alias("score"),
                          F.when(some, least).otherwise(0.0).alias("entropy"), "letters")


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document from models that saw four in five of them."""
    docs = read_table(spark, base_dir, "documents")
    return (identify_languages(docs, ~held_out(F.col("doc_id")))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                    "accepted"))
