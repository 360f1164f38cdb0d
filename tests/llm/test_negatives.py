"""Hard negatives, compared with scores of all pairs in whole numbers."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import negatives


def plain(rows, is_anchor, least_percent=80, scale=256):
    rows = [(n, label, [math.floor(scale * float(x)) for x in v]) for n, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    for n, label, v in rows:
        if not is_anchor(n):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), m, other) for m, other, w in rows if m != n)
        for score, m, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and least_percent * -score <= -100 * s[0] <= 100 * -score]
            for rank, (other, k, _) in enumerate(near[:5], 1):
                yield n, m, rank, k, -score, -other


@pytest.mark.parametrize("spread", [0.05, 1.0, 3000.0])
def test_all_pairs_give_the_same_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)  # many blocks, so that some are not read
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 8))
    rows = [(n, [float(x) for x in centres[n % 6] + spread * draw.standard_normal(8)], int(draw.integers(3)))
            for n in range(500)]
    rows += [(1000 + n, rows[0][1], n % 2) for n in range(90)]  # many equal vectors
    rows += [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [math.nan] * 8, 1), (2030, [None] * 8, 1),
             (2040, [math.inf] * 8, 1), (2050, [0.0] * 8, 1), (2060, [2.0] * 8, 77)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1))
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, lambda n: n % 10 == 0))


def test_no_rows_and_a_single_row(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0], 1)], [(0, [], 1)]):
        assert negatives.hard_negatives(spark.createDataFrame(rows, schema), F.lit(True)).collect() == []


def test_the_curve_visits_every_cell_by_steps_of_one():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = negatives.hilbert_positions(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_all_vectors_of_a_zone():
    draw = np.random.default_rng(2)
    x, zone = draw.integers(-9, 9, (40, 5)), draw.integers(-9, 9, (30, 5))
    least, most = negatives.score_bounds(x, zone.min(0)[None], zone.max(0)[None])
    assert (x @ zone.T >= least).all() and (x @ zone.T <= most).all()
