"""Price mart: daily asset quotes cleaned, keyed by asset and calendar day.

Steps: keep quotes with all four prices, rank the
asset names into keys from 1001, generate the 2012-2025 calendar, and resolve the fact
through two inner lookups. The calendar's size follows from its bounds and the asset
dimension's size is counted while its keys are assigned, so both lookups broadcast only
within a known bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators import calendar as cal
from martkit.operators.cleaning import all_present, rows_complete, rows_with_any_null
from martkit.operators.keys import KeyedDimension, rank_keys
from martkit.operators.lookups import as_lookup
from martkit.operators.quality import counted_copy, duplicate_keys, named_counts, stage_counts
from martkit.sources.catalog import publish, store_for
from martkit.sources.tables import read_table

QUOTES = "asset_quotes"
PRICE_COLUMNS = ["open", "high", "low", "close"]
CALENDAR_START = date(2012, 1, 1)
CALENDAR_YEARS = 14
ASSET_KEY_OFFSET = 1000

FACT_COLUMNS = ["CryptoID", "bkDateKey", "OpenPrice", "HighPrice", "LowPrice", "ClosePrice",
                "Quantity", "MarketCap"]


def null_profile(raw: DataFrame) -> DataFrame:
    """Quotes missing any of the four prices, unchanged."""
    return rows_with_any_null(raw, PRICE_COLUMNS)


def stage(raw: DataFrame) -> DataFrame:
    """Quotes with all four prices present.

    Quotes with the same row number are copies, so this keeps the row numbers that have a
    complete quote, without a join.
    """
    return rows_complete(raw, PRICE_COLUMNS)


def dim_asset(staged: DataFrame) -> KeyedDimension:
    """Distinct asset names, keyed 1001, 1002, ... in binary name order."""
    members = staged.select(F.col("crypto_name").alias("Crypto")).distinct()
    return rank_keys(members, ["Crypto"], ASSET_KEY_OFFSET, "CryptoID")


def dim_calendar(spark: SparkSession, start: date = CALENDAR_START, years: int = CALENDAR_YEARS) -> KeyedDimension:
    return KeyedDimension(cal.price_calendar(spark, start, years), cal.spine_days(start, years))


def fact(staged: DataFrame, asset: KeyedDimension, calendar: KeyedDimension) -> DataFrame:
    """One row per staged quote that finds its calendar day and asset."""
    days = KeyedDimension(calendar.df.select("bkDateKey", F.col("Date").alias("_day")), calendar.rows)
    names = KeyedDimension(asset.df.select("CryptoID", F.col("Crypto").alias("_name")), asset.rows)
    joined = (staged
              .join(as_lookup(days), F.col("date") == F.col("_day"), "inner")
              .join(as_lookup(names), F.col("crypto_name") == F.col("_name"), "inner"))
    return joined.select(
        "CryptoID", "bkDateKey",
        F.col("open").alias("OpenPrice"), F.col("high").alias("HighPrice"),
        F.col("low").alias("LowPrice"), F.col("close").alias("ClosePrice"),
        F.col("volume").alias("Quantity"), F.col("marketCap").alias("MarketCap"))


@dataclass
class PriceMart:
    raw: DataFrame
    staged: DataFrame
    asset: KeyedDimension
    calendar: KeyedDimension
    fact: DataFrame


def build(spark: SparkSession, raw: DataFrame) -> PriceMart:
    staged = stage(raw)
    asset = dim_asset(staged)
    calendar = dim_calendar(spark)
    return PriceMart(raw, staged, asset, calendar, fact(staged, asset, calendar))


def quotes_in_calendar(staged: DataFrame, *columns: str) -> DataFrame:
    """Staged quotes of calendar days, with the given calendar columns.

    Reports by asset name need no asset keys: the asset dimension holds every staged name.
    """
    spark = staged.sparkSession
    days = dim_calendar(spark)
    side = KeyedDimension(days.df.select(F.col("Date").alias("date"), *columns), days.rows)
    return staged.join(as_lookup(side), "date", "inner").withColumnRenamed("crypto_name", "Crypto")


def year_end_close(staged: DataFrame) -> DataFrame:
    """Each asset's close on the last calendar day of each year (31 December)."""
    last = (F.month("date") == 12) & (F.dayofmonth("date") == 31)
    return quotes_in_calendar(staged.where(last), "Year").select(
        "Crypto", "Year", F.col("close").alias("ClosePrice"))


def row_reconciliation(raw: DataFrame) -> DataFrame:
    """Row counts per stage. The quotes are read once and counted while the staged ones are written."""
    staged, counts = counted_copy(
        raw.select("crypto_name", "date", all_present(PRICE_COLUMNS).alias("complete")),
        {"raw_rows": F.count(F.lit(1)), "incomplete_rows": F.count_if(~F.col("complete")),
         "staged_rows": F.count_if("complete")})
    staged = staged.where("complete")
    later = named_counts([("fact_rows", quotes_in_calendar(staged.where("crypto_name is not null"))),
                          ("assets", staged.select("crypto_name").distinct())])
    return stage_counts(raw.sparkSession, counts).unionByName(later)


def quote_key_check(raw: DataFrame) -> DataFrame:
    """Row numbers carried by more than one quote, and NULL row numbers."""
    return duplicate_keys(raw, ["column1"], "copies", always_report_null=True)


def fact_key_check(mart: PriceMart) -> DataFrame:
    """Asset and date key pairs carried by more than one fact row."""
    return duplicate_keys(mart.fact, ["CryptoID", "bkDateKey"], "copies")


def unmatched_dates(staged: DataFrame) -> DataFrame:
    """Staged quotes whose date finds no calendar day, per asset name and date."""
    calendar = dim_calendar(staged.sparkSession)
    days = calendar.df.select(F.col("Date").alias("date"))
    lost = staged.join(as_lookup(days, calendar.rows), "date", "left_anti")
    return lost.groupBy("crypto_name", "date").agg(F.count(F.lit(1)).alias("rows"))


def asset_year_high(staged: DataFrame) -> DataFrame:
    return quotes_in_calendar(staged, "Year").groupBy("Crypto", "Year").agg(F.max("high").alias("MaxHigh"))


def asset_coverage(staged: DataFrame) -> DataFrame:
    """Quotes per asset and year against the number of days in that year."""
    calendar = dim_calendar(staged.sparkSession)
    lengths = cal.calendar_year_length(calendar.df)
    per_year = (quotes_in_calendar(staged, "Year").groupBy("Crypto", "Year")
                .agg(F.count(F.lit(1)).alias("quote_rows")))
    return per_year.join(as_lookup(lengths, calendar.rows), "Year", "inner").select(
        "Crypto", "Year", "quote_rows", F.col("DaysInYear").cast("int"))


def weekly_bars(staged: DataFrame) -> DataFrame:
    """Open, high, low, close and traded quantity per asset and calendar week.

    A repeated row number counts once. The week opens with its earliest quote and closes
    with its latest, by date and then row number.
    """
    when = F.struct("date", "column1")
    return (quotes_in_calendar(staged.dropDuplicates(["column1"]), "Year", "Week")
            .groupBy("Crypto", "Year", "Week")
            .agg(F.min("date").alias("FirstDate"), F.max("date").alias("LastDate"),
                 F.min_by("open", when).alias("OpenPrice"), F.max("high").alias("HighPrice"),
                 F.min("low").alias("LowPrice"), F.max_by("close", when).alias("ClosePrice"),
                 F.sum("volume").alias("Quantity"), F.count_distinct("date").alias("QuoteDays")))


def weekday_returns(staged: DataFrame) -> DataFrame:
    """Mean and spread of the change since the day before, per asset and day of the week.

    The day before is found by an equi-join on asset and date, so one asset with very many
    quotes is spread over all tasks.
    """
    daily = (quotes_in_calendar(staged, "DayOfWeek", "DayName")
             .groupBy("Crypto", "date", "DayOfWeek", "DayName")
             .agg(F.max_by("close", "column1").alias("close")))
    before = daily.select("Crypto", F.date_add("date", 1).alias("date"), F.col("close").alias("_before"))
    change = F.col("close") / F.col("_before") - 1
    return (daily.join(before.where(F.col("_before") != 0), ["Crypto", "date"])
            .groupBy("Crypto", "DayOfWeek", "DayName")
            .agg(F.count(F.lit(1)).alias("Returns"), F.avg(change).alias("MeanReturn"),
                 F.stddev_samp(change).alias("StdDevReturn")))


def drawdowns(staged: DataFrame) -> DataFrame:
    """Each asset's deepest fall from an earlier peak of its close, and when it recovered.

    An asset has at most one close per calendar day, so its window is small however often its
    quotes were delivered.
    """
    daily = (quotes_in_calendar(staged, "Year").groupBy("Crypto", "date")
             .agg(F.max_by("close", "column1").alias("close"))
             .where((F.col("close") > 0) & (F.col("close") < float("inf"))))
    so_far = Window.partitionBy("Crypto").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    falls = (daily.withColumn("peak", F.max("close").over(so_far))
             .withColumn("peak_date", F.last(F.when(F.col("close") == F.col("peak"), F.col("date")), True).over(so_far))
             .withColumn("fall", F.col("close") / F.col("peak") - 1))
    worst = falls.groupBy("Crypto").agg(F.min_by(F.struct(*falls.columns[1:]), F.struct("fall", "date")).alias("w"))
    worst = worst.select("Crypto", "w.*").withColumnsRenamed({"date": "trough_date", "close": "trough"})
    later = daily.join(worst.where("fall < 0").select("Crypto", "trough_date", "peak"), "Crypto").where(
        "date > trough_date AND close >= peak")
    recovered = later.groupBy("Crypto").agg(F.min("date").alias("RecoveryDate"))
    fell = {"PeakDate": "peak_date", "PeakClose": "peak", "TroughDate": "trough_date", "TroughClose": "trough"}
    return worst.join(recovered, "Crypto", "left").select(
        "Crypto", F.col("fall").alias("Drawdown"),
        *[F.when(F.col("fall") < 0, F.col(c)).alias(name) for name, c in fell.items()], "RecoveryDate")


# Jobs over a folder of input tables -------------------------------------------------------

def _mart(spark: SparkSession, base_dir: str) -> PriceMart:
    return build(spark, read_table(spark, base_dir, QUOTES))


def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(read_table(spark, base_dir, QUOTES))


def stage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(read_table(spark, base_dir, QUOTES))


def dim_asset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_asset(stage(read_table(spark, base_dir, QUOTES))).df


def fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mart(spark, base_dir).fact


def year_end_close_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_end_close(stage_job(spark, base_dir))


def row_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_reconciliation(read_table(spark, base_dir, QUOTES))


def quote_key_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_key_check(read_table(spark, base_dir, QUOTES))


def fact_key_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_key_check(_mart(spark, base_dir))


def unmatched_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_dates(stage_job(spark, base_dir))


def asset_year_high_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_year_high(stage_job(spark, base_dir))


def asset_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_coverage(stage_job(spark, base_dir))


def weekly_bars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_bars(stage_job(spark, base_dir))


def weekday_returns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_returns(stage_job(spark, base_dir))


def drawdowns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdowns(stage_job(spark, base_dir))


def build_mart(spark: SparkSession, base_dir: str, store=None) -> DataFrame:
    """Publish staging, the asset and calendar dimensions and the fact as ``price_mart`` tables.

    The cleaned quotes are written once; the dimension and the fact read them back.
    Every table of a run is written first and swapped in afterwards, so a rerun or a run
    restarted after a stop ends with the same published tables and never appends.
    """
    store = store or store_for(spark, "prices")
    staged = publish(store, {"price_mart.stage": stage_job(spark, base_dir)})["price_mart.stage"]
    asset, calendar = dim_asset(staged), dim_calendar(spark)
    published = publish(store, {
        "price_mart.dim_asset": asset.df,
        "price_mart.dim_calendar": calendar.df,
        "price_mart.fact": fact(staged, asset, calendar),
    })
    return published["price_mart.fact"]
