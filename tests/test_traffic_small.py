"""The traffic mart over a few count rows made up for the test, with answers worked out by hand."""

import pytest
from martkit.plans import traffic


def count_row(**values):
    row = dict.fromkeys(traffic.FIELD_NAMES)
    row.update(Count_point_id="1", Direction_of_travel="N", Count_date="2019-05-01 00:00:00", hour="7",
               Region_id="1", Region_name="West", Local_authority_id="10", Local_authority_name="Avon",
               Road_category="PA", Road_type="Major", Cars_and_taxis="5")
    row.update(values)
    return tuple(row[n] for n in traffic.FIELD_NAMES)


ROWS = [
    count_row(),
    count_row(),                                          # delivered twice
    count_row(Direction_of_travel="n", Cars_and_taxis=None),
    count_row(hour=None),                                 # finds no hour
    count_row(hour="8", Road_type="Minor"),               # one category with two types
    count_row(Local_authority_name="AVON"),               # another spelling of one authority
    count_row(Count_date="2019-05-01 10:30:00"),          # finds no calendar day
    count_row(Count_date="1999-05-01 00:00:00"),
    count_row(Local_authority_id=None),
    count_row(Cars_and_taxis="x"),                        # bad value
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{n} string" for n in traffic.FIELD_NAMES))


def test_dimensions_and_fact(spark, raw):
    mart = traffic.build(spark, raw)
    assert {tuple(r) for r in mart.dims.direction.df.collect()} == {(101, "N", "North"), (102, "n", "Err")}
    assert {(r.k_Hour, r.Hour, r.Time_of_Day) for r in mart.dims.hour.df.collect() if r.Hour} == {
        (202, 7, "07:00AM-07:59AM"), (203, 8, "08:00AM-08:59AM")}
    assert [(r.Road_Category, r.Road_Types) for r in mart.dims.road.df.orderBy("k_Road_Category").collect()] == [
        ("PA", "Major"), ("PA", "Minor")]
    assert [(r.Local_Authority_ID, r.Local_Authority_Name) for r in mart.dims.authority.dim.df.collect()] == [
        (10, "AVON")]
    refused = {(r.Local_Authority_ID, r.Local_Authority_Name, r.reject_reason)
               for r in mart.dims.authority.rejected.collect()}
    assert refused == {(10, "Avon", "duplicate key"), (None, "Avon", "null key")}
    facts = sorted((r.kDate, r.k_Direction_of_Travel, r.Cars_and_taxis) for r in mart.fact.collect())
    assert facts == [(20190501, 101, 5)] * 4 + [(20190501, 102, 0)]
    lost = {r["lookup"]: r.unmatched_rows for r in traffic.unmatched_lookups(mart).collect()}
    assert lost == {"direction": 0, "hour": 1, "authority": 1, "road": 0, "date": 2, "any": 4}
