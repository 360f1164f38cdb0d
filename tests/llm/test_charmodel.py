"""Character models against plain Kneser-Ney formulas, and with most n-grams left to joins."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import arrays, charmodel, language


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "ta", "é"], "bb": ["str", "engo", "ux", "ka", "中文"]}
    return [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randrange(1, 12))), lang)
            for k, lang in enumerate(["aa", "bb"] * 40)]


def plain_probability(texts, order):
    """A function of (n-gram), by the textbook recursion over dictionaries."""
    levels = [Counter()]
    for text in texts:
        for word in text.split():
            padded = " \n " .join(["", word, ""])[:len(word) + 4]
            levels[0].update(padded[k - order + 1:k + 1] for k in range(3, len(padded)) if k >= order - 1)
    for _ in range(order - 1):
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    followers = defaultdict(Counter)
    for level in levels:
        for gram, n in level.items():
            followers[gram[:-1], len(gram)][gram] = n

    def probability(gram):
        if not gram:
            return charmodel.UNKNOWN
        own = followers.get((gram[:-1], len(gram)))
        if not own:
            return probability(gram[1:])
        total = sum(own.values())
        return (max(own[gram] - charmodel.DISCOUNT, 0) / total
                + charmodel.DISCOUNT * len(own) / total * probability(gram[1:]))

    return probability


def test_values_follow_the_formulas_whether_held_or_joined(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, model string")
    counts = charmodel.count_grams(docs)
    names = charmodel.model_names(counts)
    table = charmodel.model_table(counts, names)
    held = charmodel.held_model(table, names)
    assert held.complete and not charmodel.held_model(table, names, limit=20).complete
    draw = random.Random(6)
    grams = sorted({r.gram for r in counts.collect()} | {"".join(draw.choices("kalostré中qx", k=4)) for _ in range(300)})
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
    in_tasks = held.log_probability(codes, np.arange(3, len(codes), 4))
    joined = {r.gram: r.value for r in charmodel.look_up(
        spark.createDataFrame([(g,) for g in grams], "gram string"), table, names).collect()}
    assert set(joined) == set(grams)
    for i, name in enumerate(names):
        plain = plain_probability([t for _, t, lang in texts if lang == name], 4)
        for gram, values in zip(grams, in_tasks):
            want = math.log(plain(gram))
            assert abs(values[i] - want) < 1e-4 and abs(joined[gram][i] - want) < 1e-4, (name, gram)


def test_languages_are_the_same_however_few_grams_tasks_hold(spark, texts):
    odd = [(500, None, "aa"), (501, "12 %", None), (502, "qqq 中中中中 qqq", None), (502, "qqq", None)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string")
    few, all_held = (sorted(map(tuple, language.identify_languages(docs, F.col("doc_id") % 3 > 0, held).collect()))
                     for held in (10, 1_000_000))
    assert len(few) == len(docs.collect())
    for a, b in zip(few, all_held):
        assert (a[0], a[1], a[3]) == (b[0], b[1], b[3]) and abs(a[2] - b[2]) < 1e-4


def test_counts_are_whole_however_few_a_task_holds(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "doc_id long, text string, model string")
    whole = sorted(map(tuple, charmodel.count_grams(docs).collect()))
    monkeypatch.setattr(charmodel, "COUNTED_GRAMS", 10)
    assert sorted(map(tuple, charmodel.count_grams(docs).collect())) == whole


def test_what_tasks_keep_is_dropped_when_texts_are_read_for_another_purpose():
    texts = pa.RecordBatch.from_pydict({"text": ["one", "two"]})
    kept = arrays.worker_state("ids", lambda: ["some", "ids"])
    assert [b.num_rows for b in arrays.text_slices([texts], keeps="ids")] == [2]
    assert arrays.worker_state("ids", list) is kept
    assert [b.num_rows for b in arrays.text_slices([texts])] == [2]
    assert arrays.worker_state("ids", list) == []
