"""Mushroom mart: each query against its reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from martkit.plans import mushrooms

JOBS = {
    "mushroom_dim_family": mushrooms.dim_family_job,
    "mushroom_dim_habitat": mushrooms.dim_habitat_job,
    "mushroom_dim_season": mushrooms.dim_season_job,
    "mushroom_dim_class": mushrooms.dim_class_job,
    "mushroom_fact": mushrooms.fact_job,
    "mushroom_class_labels": mushrooms.class_labels_job,
    "mushroom_family_labels": mushrooms.family_labels_job,
    "mushroom_season_labels": mushrooms.season_labels_job,
    "mushroom_habitat_labels": mushrooms.habitat_labels_job,
    "mushroom_counts_by_habitat_class": mushrooms.counts_by_habitat_class_job,
    "mushroom_lookup_fanout": mushrooms.lookup_fanout_job,
    "mushroom_unknown_codes": mushrooms.unknown_codes_job,
    "mushroom_row_reconciliation": mushrooms.row_reconciliation_job,
}


SCHEMA = "name string, family string, class string, season string, habitat string"


def test_decoding_and_null_keys(spark):
    rows = [
        ("Amanita", None, "p", "[s, u]", "[d, h]"),
        ("Amanita", None, "p", "[s, u]", "[h,d]"),
        ("Boletus", "A", None, None, None),
        ("Boletus", "A", "x", "[w]", "[d, g]"),
        ("Cantharellus", "B", "e", "[x]", "[h, d]"),
        ("Cantharellus", "B", "e", "[x]", "[h, d]"),
    ]
    mart = mushrooms.build(spark.createDataFrame(rows, SCHEMA))
    assert sorted((tuple(r) for r in mart.family.df.collect()), key=lambda r: r[0]) == [(101, None), (102, "A"), (103, "B")]
    assert sorted(tuple(r) for r in mart.habitat.df.collect()) == [(201, "ERROR"), (202, "Woods/Heaths")]
    assert sorted(tuple(r) for r in mart.season.df.collect()) == [(301, "ERROR"), (302, "Spring/Summer")]
    assert sorted(tuple(r) for r in mart.klass.df.collect()) == [(-99, "Err"), (0, "Edible"), (1, "Poisonous/Unknown Toxicity")]
    fact = sorted((tuple(r) for r in mart.fact.collect()), key=str)
    assert fact == sorted([
        ("Amanita", 1, 302, None, 202),
        ("Boletus", None, None, 102, 201),
        ("Boletus", -99, 301, 102, 201),
        ("Cantharellus", 0, 301, 103, 202),
    ], key=str)
    fanout = {(r["lookup"], r["label"]): (r["codes"], r["sample_rows"])
              for r in mushrooms.lookup_fanout(mart.samples).collect()}
    assert fanout[("habitat", "Woods/Heaths")] == (3, 4)
    assert fanout[("season", "ERROR")] == (3, 4)
    assert fanout[("class", "Err")] == (2, 2)
