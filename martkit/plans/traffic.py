"""Traffic mart: hourly road traffic counts staged, keyed and checked as a star schema.

Raw count rows arrive as text. Staging converts them by the declared field rules and
sets aside rows with a bad value. Four dimensions (direction, hour, local authority,
road category) and a generated calendar are built from the staged rows, and the fact
resolves every staged row through five lookups.

Plan shape for a whole mart: one scan of the raw rows finds the members of all four
dimensions at once (grouping sets, partially aggregated before the shuffle), the small
member table is checkpointed and ranked, and a second scan resolves the fact through
five broadcast joins whose sizes are known from the ranking. A hot authority costs
nothing extra: members are reduced on each task before any exchange, and the fact
joins are map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import audit_columns, utc_now
from martkit.functions.decode import decode, fill_zero
from martkit.operators import calendar as cal
from martkit.operators.convert import Field, column_profile, converted, first_problem, split_bad_rows
from martkit.operators.keys import KeyedDimension, rank_keys
from martkit.operators.lookups import as_lookup
from martkit.operators.quality import distinct_variants, pk_violation_count
from martkit.session import checkpoint, materialize, run_concurrently
from martkit.sources.tables import read_table

RAW = "traffic_count_rows"

COUNTS = ["Pedal_cycles", "Two_wheeled_motor_vehicles", "Cars_and_taxis", "Buses_and_coaches", "LGVs",
          "HGVs_2_rigid_axle", "HGVs_3_rigid_axle", "HGVs_4_or_more_rigid_axle",
          "HGVs_3_or_4_articulated_axle", "HGVs_5_articulated_axle", "HGVs_6_articulated_axle"]
TOTALS = ["All_HGVs", "All_motor_vehicles"]
ZERO_FILLED = COUNTS[2:]  # cycles and two-wheelers keep their NULLs
HGVS = COUNTS[5:]

# The 35 fields of a count row in file order, with declared kinds and text widths.
FIELDS = [
    Field("Count_point_id", "bigint"), Field("Direction_of_travel", "text", 1), Field("Year", "bigint"),
    Field("Count_date", "timestamp"), Field("hour", "bigint"), Field("Region_id", "bigint"),
    Field("Region_name", "text", 40), Field("Region_ons_code", "text", 9),
    Field("Local_authority_id", "bigint"), Field("Local_authority_name", "text", 50),
    Field("Local_authority_code", "text", 9), Field("Road_name", "text", 20),
    Field("Road_category", "text", 10), Field("Road_type", "text", 5),
    Field("Start_junction_road_name", "text", 255), Field("End_junction_road_name", "text", 255),
    Field("Easting", "text", 50), Field("Northing", "text", 50), Field("Latitude", "text", 50),
    Field("Longitude", "text", 50), Field("Link_length_km", "double"), Field("Link_length_miles", "double"),
] + [Field(c, "bigint") for c in COUNTS + TOTALS]
FIELD_NAMES = [f.name for f in FIELDS]

# Direction codes and their names; anything else is 'Err'.
DIRECTION_NAMES = {"N": "North", "S": "South", "E": "East", "W": "West", "C": "Combined", "J": "Unknown"}
# Road category codes and their names; anything else is 'Err'.
ROAD_CATEGORY_NAMES = {
    "MB": "Class B Road", "MCU": "Class C Road", "PA": "Class A Principal Road",
    "PM": "Class A Principal Motorway", "TA": "Class A Truck Road", "TM": "Class A Truck Motorway",
}
# Hour of day and its twelve-hour range label; hours 2, 6 and 19-23 have none and get 'Err'.
HOUR_LABELS = {
    0: "12:00AM-12:59AM", 1: "01:00AM-1:59AM", 3: "03:00AM-03:59AM", 4: "04:00AM-04:59AM",
    5: "05:00AM-05:59AM", 7: "07:00AM-07:59AM", 8: "08:00AM-08:59AM", 9: "09:00AM-09:59AM",
    10: "10:00AM-10:59AM", 11: "11:00AM-11:59AM", 12: "12:00PM-12:59PM", 13: "01:00PM-01:59PM",
    14: "02:00PM-02:59PM", 15: "03:00PM-03:59PM", 16: "04:00PM-04:59PM", 17: "05:00PM-05:59PM",
    18: "06:00PM-06:59PM",
}
ERR = "Err"

CALENDAR_START = date(2000, 1, 1)
CALENDAR_YEARS = 25
DIRECTION_OFFSET, HOUR_OFFSET, ROAD_OFFSET = 100, 200, 300

AUTHORITY_SOURCE = ["Region_id", "Region_name", "Region_ons_code", "Local_authority_id",
                    "Local_authority_name", "Local_authority_code"]
AUTHORITY_COLUMNS = ["k_Local_Authority_ID", "Region_ID", "Region_Name", "Region_ons_Code",
                     "Local_Authority_ID", "Local_Authority_Name", "Local_Authority_Code"]
# Among spellings of one authority id the first in this order is kept.
AUTHORITY_PRECEDENCE = ["Local_authority_name", "Local_authority_code", "Region_id", "Region_name",
                        "Region_ons_code"]

MEMBER_SETS = {
    "direction": ["Direction_of_travel"],
    "hour": ["hour"],
    "road": ["Road_category", "Road_type"],
    "authority": AUTHORITY_SOURCE,
}

# What the dimensions and the fact read of a staged row.
MART_SOURCE = list(dict.fromkeys(
    ["Count_point_id", "Count_date", *(c for s in MEMBER_SETS.values() for c in s), "Latitude", "Longitude", *COUNTS]))

FACT_COLUMNS = ["Count_point_id", "kDate", "k_Direction_of_Travel", "k_Hour", "k_Local_Authority_ID",
                "k_Road_Category", "Latitude", "Longitude"] + COUNTS


# Staging ----------------------------------------------------------------------------------

def stage_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staged rows and quarantined rows (raw text, ``bad_column``, ``reason``)."""
    return split_bad_rows(raw, FIELDS)


def staged_rows(raw: DataFrame) -> DataFrame:
    return stage_split(raw)[0]


def column_check(raw: DataFrame) -> DataFrame:
    return column_profile(raw, FIELDS)


# Dimensions -------------------------------------------------------------------------------

def member_rows(staged: DataFrame) -> DataFrame:
    """Distinct members of all four dimensions from one pass over the staged rows.

    Grouping sets aggregate every set at once with map-side partial aggregation; ``_set``
    tells the sets apart. The result is small: one row per distinct member.
    """
    cols = list(dict.fromkeys(c for s in MEMBER_SETS.values() for c in s))
    return staged.groupingSets([list(s) for s in MEMBER_SETS.values()], *cols).agg(
        F.grouping_id().alias("_set"))


def split_members(grouped: DataFrame) -> dict[str, DataFrame]:
    """The member rows of ``member_rows`` as one DataFrame per dimension."""
    cols = list(dict.fromkeys(c for s in MEMBER_SETS.values() for c in s))
    members = {}
    for name, s in MEMBER_SETS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        members[name] = grouped.where(F.col("_set") == gid).select(*s)
    return members


def dimension_members(staged: DataFrame) -> dict[str, DataFrame]:
    """Members per dimension; checkpointed so each dimension reads them without another scan."""
    return split_members(checkpoint(member_rows(staged)))


def dim_direction(members: DataFrame, offset: int = DIRECTION_OFFSET) -> KeyedDimension:
    keyed = rank_keys(members.select(F.col("Direction_of_travel").alias("Direction_of_Travel")),
                      ["Direction_of_Travel"], offset, "k_Direction_of_Travel", "smallint")
    df = keyed.df.select("k_Direction_of_Travel", "Direction_of_Travel",
                         decode("Direction_of_Travel", DIRECTION_NAMES, ERR).alias("Direction_Name"))
    return KeyedDimension(df, keyed.rows)


def dim_hour(members: DataFrame, offset: int = HOUR_OFFSET) -> KeyedDimension:
    keyed = rank_keys(members.select(F.col("hour").alias("Hour")), ["Hour"], offset, "k_Hour")
    df = keyed.df.select("k_Hour", "Hour", decode("Hour", HOUR_LABELS, ERR).alias("Time_of_Day"))
    return KeyedDimension(df, keyed.rows)


def dim_road(members: DataFrame, offset: int = ROAD_OFFSET) -> KeyedDimension:
    pairs = members.select(F.col("Road_category").alias("Road_Category"), F.col("Road_type").alias("Road_Types"))
    keyed = rank_keys(pairs, ["Road_Category", "Road_Types"], offset, "k_Road_Category")
    df = keyed.df.select("k_Road_Category", "Road_Category",
                         decode("Road_Category", ROAD_CATEGORY_NAMES, ERR).alias("Category_Names"),
                         "Road_Types")
    return KeyedDimension(df, keyed.rows)


def as_authority(df: DataFrame) -> DataFrame:
    """Authority attributes of staged rows under the dimension's column names, with the key."""
    return df.select(
        F.col("Local_authority_id").alias("k_Local_Authority_ID"), F.col("Region_id").alias("Region_ID"),
        F.col("Region_name").alias("Region_Name"), F.col("Region_ons_code").alias("Region_ons_Code"),
        F.col("Local_authority_id").alias("Local_Authority_ID"),
        F.col("Local_authority_name").alias("Local_Authority_Name"),
        F.col("Local_authority_code").alias("Local_Authority_Code"))


@dataclass
class AuthorityDimension:
    dim: KeyedDimension
    rejected: DataFrame  # dimension columns plus reject_reason


def dim_authority(candidates: DataFrame) -> AuthorityDimension:
    """One row per authority id; other spellings and NULL ids are refused with a reason.

    ``candidates`` are the distinct attribute tuples, so each id's window holds only its
    few spellings however many count rows carry it.
    """
    order = [F.col(c).asc_nulls_first() for c in AUTHORITY_PRECEDENCE]
    no_id = F.col("Local_authority_id").isNull()
    # Tuples without an id need no rank, and would all meet in one task.
    ranked = candidates.where(~no_id).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("Local_authority_id").orderBy(*order)))
    kept = as_authority(ranked.where(F.col("_rank") == 1))
    rejected = ranked.where(F.col("_rank") > 1).drop("_rank").unionByName(candidates.where(no_id))
    rejected = as_authority(rejected).withColumn(
        "reject_reason", F.when(F.col("Local_Authority_ID").isNull(), F.lit("null key")).otherwise(F.lit("duplicate key")))
    kept = checkpoint(kept)
    return AuthorityDimension(KeyedDimension(kept, kept.count()), rejected)


def dim_calendar(spark: SparkSession, start: date = CALENDAR_START, years: int = CALENDAR_YEARS) -> KeyedDimension:
    return KeyedDimension(cal.traffic_calendar(spark, start, years), cal.spine_days(start, years))


@dataclass
class TrafficDimensions:
    calendar: KeyedDimension
    direction: KeyedDimension
    hour: KeyedDimension
    authority: AuthorityDimension
    road: KeyedDimension


def build_dimensions(spark: SparkSession, staged: DataFrame) -> TrafficDimensions:
    return dimensions_from_members(spark, dimension_members(staged))


def dimensions_from_members(spark: SparkSession, members: dict[str, DataFrame]) -> TrafficDimensions:
    built = run_concurrently({
        "direction": lambda: dim_direction(members["direction"]),
        "hour": lambda: dim_hour(members["hour"]),
        "authority": lambda: dim_authority(members["authority"]),
        "road": lambda: dim_road(members["road"]),
    })
    return TrafficDimensions(calendar=dim_calendar(spark), **built)


# Fact -------------------------------------------------------------------------------------

def _lookup_sides(dims: TrafficDimensions):
    """Each lookup: (name, dimension side with renamed columns, row count, join condition)."""
    return [
        ("direction", dims.direction.df.select("k_Direction_of_Travel", F.col("Direction_of_Travel").alias("_dir")),
         dims.direction.rows, F.col("Direction_of_travel") == F.col("_dir"), "k_Direction_of_Travel"),
        ("hour", dims.hour.df.select("k_Hour", F.col("Hour").alias("_hour")),
         dims.hour.rows, F.col("hour") == F.col("_hour"), "k_Hour"),
        ("authority", dims.authority.dim.df.select("k_Local_Authority_ID", F.col("Local_Authority_ID").alias("_la")),
         dims.authority.dim.rows, F.col("Local_authority_id") == F.col("_la"), "k_Local_Authority_ID"),
        ("road", dims.road.df.select("k_Road_Category", F.col("Road_Category").alias("_cat"),
                                     F.col("Road_Types").alias("_type")),
         dims.road.rows,
         (F.col("Road_category") == F.col("_cat")) & F.col("Road_type").eqNullSafe(F.col("_type")),
         "k_Road_Category"),
        ("date", dims.calendar.df.select("kDate", F.col("Date").alias("_day")),
         dims.calendar.rows, F.col("Count_date") == F.col("_day"), "kDate"),
    ]


def fact(staged: DataFrame, dims: TrafficDimensions, *also: str) -> DataFrame:
    """One row per staged row that finds all five lookups; nine counts zero-filled.

    Columns of the staged rows named in ``also`` come first.
    """
    joined = staged
    for _, side, rows, cond, _key in _lookup_sides(dims):
        joined = joined.join(as_lookup(side, rows), cond, "inner")
    return joined.select(
        *also, "Count_point_id", "kDate", "k_Direction_of_Travel", "k_Hour", "k_Local_Authority_ID", "k_Road_Category",
        "Latitude", "Longitude", "Pedal_cycles", "Two_wheeled_motor_vehicles",
        *[fill_zero(c).alias(c) for c in ZERO_FILLED])


def lookup_flags(staged: DataFrame, dims: TrafficDimensions) -> tuple[DataFrame, dict[str, Column]]:
    """Staged rows with one 'found' flag per lookup, from left joins on unique keys."""
    flagged, flags = staged, {}
    for name, side, rows, cond, key in _lookup_sides(dims):
        flagged = flagged.join(as_lookup(side, rows), cond, "left").drop(*[c for c in side.columns if c != key])
        flagged = flagged.withColumnRenamed(key, f"_found_{name}")
        flags[name] = F.col(f"_found_{name}").isNotNull()
    return flagged, flags


@dataclass
class TrafficMart:
    raw: DataFrame
    staged: DataFrame
    quarantined: DataFrame
    dims: TrafficDimensions
    fact: DataFrame


def build(spark: SparkSession, raw: DataFrame) -> TrafficMart:
    """Stage, build the dimensions and resolve the fact over ``raw``.

    Typing is the costly per-row step, and both the dimension members and the fact need
    the staged rows, so those are written once (typed, columnar) and read back by both,
    instead of typing every raw row twice. Only the columns that they use are written.
    """
    staged, quarantined = stage_split(raw)
    staged = materialize(staged.select(*MART_SOURCE))
    dims = build_dimensions(spark, staged)
    return TrafficMart(raw, staged, quarantined, dims, fact(staged, dims))


# Reports ----------------------------------------------------------------------------------

def rejects_authority(authority: AuthorityDimension, instant: datetime | None = None,
                      zone: str | None = None) -> DataFrame:
    """Refused authority candidates with the run's local time, UTC time and hour offset.

    ``instant`` is the run instant shared by every row (now by default) and ``zone`` the
    local time zone (the session's by default).
    """
    rejected = authority.rejected
    zone = zone or rejected.sparkSession.conf.get("spark.sql.session.timeZone")
    audit = audit_columns(instant or utc_now(), zone)
    return rejected.select(*AUTHORITY_COLUMNS, *[v.alias(k) for k, v in audit.items()], "reject_reason")


def unmatched_lookups(mart: TrafficMart) -> DataFrame:
    """Staged rows each lookup loses, and rows losing at least one, from one pass."""
    flagged, flags = lookup_flags(mart.staged, mart.dims)
    lost = {name: ~flag for name, flag in flags.items()}
    any_lost = reduce(lambda a, b: a | b, lost.values())
    counts = flagged.agg(*[F.count_if(c).alias(n) for n, c in lost.items()], F.count_if(any_lost).alias("any"))
    names = list(lost) + ["any"]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("lookup"), F.col(f"`{n}`").cast("bigint").alias("unmatched_rows")) for n in names])))


def row_reconciliation(mart: TrafficMart) -> DataFrame:
    """Input, quarantined, staged, fact and lookup-lost rows from one pass over the input.

    Every row is converted and flagged for its first bad value and for each lookup; the
    dimensions are unique on their lookup keys, so a staged row finding all five lookups
    is exactly one fact row.
    """
    classified = mart.raw.select(*[converted(f) for f in FIELDS], first_problem(FIELDS).alias("_problem"))
    flagged, flags = lookup_flags(classified, mart.dims)
    good = F.col("_problem").isNull()
    all_found = reduce(lambda a, b: a & b, flags.values())
    counts = flagged.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(~good).alias("quarantined_rows"),
                         F.count_if(good).alias("staged_rows"), F.count_if(good & all_found).alias("fact_rows"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("stage"), v.cast("bigint").alias("row_count")) for n, v in [
            ("input_rows", F.col("input_rows")), ("quarantined_rows", F.col("quarantined_rows")),
            ("staged_rows", F.col("staged_rows")), ("fact_rows", F.col("fact_rows")),
            ("lookup_lost_rows", F.col("staged_rows") - F.col("fact_rows"))]])))


def mart_checks(dims: TrafficDimensions, fact_df: DataFrame) -> DataFrame:
    """Ten rows: primary-key violations per dimension and foreign-key violations per lookup.

    The five foreign keys are checked in one pass over the fact with left joins against
    each dimension's distinct keys.
    """
    pk = [
        ("pk_calendar", dims.calendar.df, "kDate"),
        ("pk_direction", dims.direction.df, "k_Direction_of_Travel"),
        ("pk_hour", dims.hour.df, "k_Hour"),
        ("pk_authority", dims.authority.dim.df, "k_Local_Authority_ID"),
        ("pk_road", dims.road.df, "k_Road_Category"),
    ]
    parts = [pk_violation_count(df, key).select(F.lit(name).alias("check_name"), "violations")
             for name, df, key in pk]
    refs = [
        ("fk_date", "kDate", dims.calendar),
        ("fk_direction", "k_Direction_of_Travel", dims.direction),
        ("fk_hour", "k_Hour", dims.hour),
        ("fk_authority", "k_Local_Authority_ID", dims.authority.dim),
        ("fk_road", "k_Road_Category", dims.road),
    ]
    flagged = fact_df.select(*[k for _, k, _ in refs])
    for name, key, dim in refs:
        keys = dim.df.select(F.col(key).alias(f"_{name}")).where(F.col(f"_{name}").isNotNull()).distinct()
        flagged = flagged.join(as_lookup(keys, dim.rows), F.col(key) == F.col(f"_{name}"), "left")
    counts = flagged.agg(*[F.count_if(F.col(key).isNotNull() & F.col(f"_{name}").isNull()).alias(name)
                           for name, key, _ in refs])
    fk = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("violations"))
        for name, _, _ in refs])))
    return reduce(DataFrame.unionByName, parts + [fk])


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("bad_column", "reason").agg(F.count(F.lit(1)).alias("quarantined_rows"))


def authority_conflicts(staged: DataFrame) -> DataFrame:
    attrs = ["Region_id", "Region_name", "Region_ons_code", "Local_authority_name", "Local_authority_code"]
    return distinct_variants(staged, "Local_authority_id", attrs, "variants", "rows")


def road_fanout(staged: DataFrame) -> DataFrame:
    return distinct_variants(staged, "Road_category", ["Road_type"], "road_types", "staged_rows")


def _sum_of(cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def daily_volume_by_road(mart: TrafficMart) -> DataFrame:
    days = mart.dims.calendar.df.select("kDate", F.to_date("Date").alias("Date"))
    roads = mart.dims.road.df.select("k_Road_Category", "Road_Category")
    joined = (mart.fact.join(as_lookup(days, mart.dims.calendar.rows), "kDate")
              .join(as_lookup(roads, mart.dims.road.rows), "k_Road_Category"))
    return joined.groupBy("Date", "Road_Category").agg(
        F.sum(_sum_of(ZERO_FILLED)).cast("bigint").alias("vehicles"), F.count(F.lit(1)).alias("count_rows"))


def hourly_profile(mart: TrafficMart) -> DataFrame:
    joined = (mart.fact.join(as_lookup(mart.dims.hour), "k_Hour")
              .join(as_lookup(mart.dims.direction), "k_Direction_of_Travel"))
    return joined.groupBy("Hour", "Time_of_Day", "Direction_Name").agg(
        F.sum("Cars_and_taxis").cast("bigint").alias("cars"), F.count(F.lit(1)).alias("count_rows"))


def _fact_by_authority_year(mart: TrafficMart) -> DataFrame:
    years = mart.dims.calendar.df.select("kDate", "Year")
    return (mart.fact.join(as_lookup(mart.dims.authority.dim), "k_Local_Authority_ID")
            .join(as_lookup(years, mart.dims.calendar.rows), "kDate"))


def authority_year_totals(mart: TrafficMart) -> DataFrame:
    return _fact_by_authority_year(mart).groupBy("k_Local_Authority_ID", "Local_Authority_Name", "Year").agg(
        F.sum("Cars_and_taxis").cast("bigint").alias("cars"), F.sum(_sum_of(HGVS)).cast("bigint").alias("hgvs"),
        F.count(F.lit(1)).alias("count_rows"))


def region_year_totals(mart: TrafficMart) -> DataFrame:
    return _fact_by_authority_year(mart).groupBy("Region_ID", "Region_Name", "Year").agg(
        F.sum(_sum_of(ZERO_FILLED)).cast("bigint").alias("vehicles"),
        F.countDistinct("Count_point_id").alias("count_points"))


def count_points_approx(mart: TrafficMart, relative_sd: float = 0.01) -> DataFrame:
    return _fact_by_authority_year(mart).groupBy("Region_ID", "Region_Name", "Year").agg(
        F.approx_count_distinct("Count_point_id", rsd=relative_sd).cast("double").alias("count_points"))


# Jobs over a folder of input tables -------------------------------------------------------

def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw count rows as delivered."""
    return read_table(spark, base_dir, RAW)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir)


def _mart(spark: SparkSession, base_dir: str) -> TrafficMart:
    return build(spark, _raw(spark, base_dir))


def column_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_check(_raw(spark, base_dir))


def dim_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    members = staged_rows(_raw(spark, base_dir)).select("Direction_of_travel").distinct()
    return dim_direction(members).df


def dim_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_hour(staged_rows(_raw(spark, base_dir)).select("hour").distinct()).df


def dim_road_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_road(staged_rows(_raw(spark, base_dir)).select("Road_category", "Road_type").distinct()).df


def dim_authority_job(spark: SparkSession, base_dir: str) -> DataFrame:
    candidates = staged_rows(_raw(spark, base_dir)).select(*AUTHORITY_SOURCE).distinct()
    return dim_authority(candidates).dim.df


def fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mart(spark, base_dir).fact


def unmatched_lookups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_lookups(_mart(spark, base_dir))


def row_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_reconciliation(_mart(spark, base_dir))


def mart_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = _mart(spark, base_dir)
    return mart_checks(mart.dims, mart.fact)


def quarantine_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_summary(stage_split(_raw(spark, base_dir))[1])


def authority_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return authority_conflicts(staged_rows(_raw(spark, base_dir)))


def road_fanout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return road_fanout(staged_rows(_raw(spark, base_dir)))


def daily_volume_by_road_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_volume_by_road(_mart(spark, base_dir))


def hourly_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_profile(_mart(spark, base_dir))


def authority_year_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return authority_year_totals(_mart(spark, base_dir))


def region_year_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_year_totals(_mart(spark, base_dir))


def count_points_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_points_approx(_mart(spark, base_dir))
