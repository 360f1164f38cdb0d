"""Which texts count as bad values, on rows made up for the test."""

from martkit.operators.convert import Field, column_profile, split_bad_rows, typed_or_raw

FIELDS = [Field("n", "bigint"), Field("d", "double"), Field("t", "timestamp"), Field("s", "text", 3)]
GOOD = [("12", "1.5", "2019-12-31 23:59:59", "abc"), (None, None, None, None), ("-7", ".5", "2020-02-29 00:00:00", "")]
BAD = [(("12\n", None, None, None), "n", "not a number"), ((None, "1.5\n", None, None), "d", "not a number"),
       ((None, None, "2019-12-31 23:59:60", None), "t", "not a date"),
       ((None, None, "2019-12-31 23:59:59\n", None), "t", "not a date"),
       ((None, None, "2019-02-29 00:00:00", None), "t", "not a date"), ((None, None, None, "abcd"), "s", "too long"),
       (("x", "n/a", None, None), "n", "not a number")]


def test_bad_values_are_set_aside_with_their_column_and_reason(spark):
    rows = spark.createDataFrame([*GOOD, *(r for r, _, _ in BAD)], "n string, d string, t string, s string")
    good, bad = split_bad_rows(rows, FIELDS)
    assert sorted(r.n for r in good.collect() if r.n is not None) == [-7, 12] and good.count() == len(GOOD)
    assert {tuple(r) for r in bad.collect()} == {(*row, column, reason) for row, column, reason in BAD}
    profile = {r.column_name: (r.too_long, r.bad_type) for r in column_profile(rows, FIELDS).collect()}
    assert profile == {"n": (0, 2), "d": (0, 2), "t": (0, 3), "s": (1, 0)}


def test_each_value_is_converted_once(spark):
    rows = spark.createDataFrame(GOOD, "n string, d string, t string, s string")
    for result in (typed_or_raw(rows, FIELDS), split_bad_rows(rows, FIELDS)[0]):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") == 3


def test_numbers_dates_and_widths_follow_the_declared_rules(spark):
    # Made-up texts: each is right or wrong by one rule.
    whole = {"5": 5, "-5": -5, "007": 7, "-0": 0, "-": None, "+5": None, " 5": None, "5.0": None, "9" * 19: None, "5\n": None}
    days = {c: c for c in ("2019-05-01 23:59:59", "2020-02-29 00:00:00", "0001-01-01 00:00:00")} | dict.fromkeys(
        ["2019-02-29 00:00:00", "2019-05-01 24:00:00", "2019-05-01 10:00:60", "2019-05-01", "2019-05-01T10:00:00"])
    names = {"ab": "ab", "éü": "éü", "éüa": None, "abc": None}
    for field, cases in ((Field("c", "bigint"), whole), (Field("c", "timestamp"), days), (Field("c", "text", 2), names)):
        good, bad = split_bad_rows(spark.createDataFrame([(c,) for c in cases], "c string"), [field])
        assert {str(r.c) for r in good.collect()} == {str(v) for v in cases.values() if v is not None}
        assert {r.c for r in bad.collect()} == {c for c, v in cases.items() if v is None}
