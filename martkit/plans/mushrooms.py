"""Mushroom mart: raw samples decoded into four dimensions and a factless fact.

Dimensions are keyed on the decoded label, not the raw code, so several spellings of one
habitat or season give one dimension row and never multiply fact rows. Family, habitat
and season keys are ranks (from 101, 201 and 301); the class key is a fixed code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.decode import decode, encode_key
from martkit.operators.keys import KeyedDimension, fixed_keys, rank_keys
from martkit.operators.lookups import as_lookup
from martkit.operators.quality import code_fanout, counted_copy, named_counts, stage_counts
from martkit.session import run_concurrently
from martkit.sources.catalog import publish, store_for
from martkit.sources.tables import read_table

SAMPLES = "mushroom_samples"

# The 22 habitat codes that are recognised; any other text, spacing or order is an error.
HABITAT_CODES = [
    "[g]", "[g, l, m, d]", "[g, l, d]", "[g, m]", "[g, m, d]", "[g, u, d]", "[g, d]", "[g, d, h]",
    "[g, h, d]", "[l]", "[l, h]", "[l, d]", "[l, d, h]", "[m]", "[m, h]", "[m, d]", "[p, d]", "[w]",
    "[d]", "[d, h]", "[h,d]", "[h, d]",
]
# Habitat letters with their names, in the order the names appear in a label.
HABITAT_LETTERS = {"g": "Grass", "l": "Leaves", "m": "Meadows", "p": "Paths", "u": "Urban",
                   "d": "Woods", "h": "Heaths", "w": "Waste"}

# The ten recognised season codes; the full year has its own label.
SEASON_CODES = ["[s, u, a, w]", "[a]", "[a, w]", "[s]", "[s, a, w]", "[s, u]", "[s, u, a]", "[u]",
                "[u, a]", "[u, a, w]"]
SEASON_LETTERS = {"s": "Spring", "u": "Summer", "a": "Autumn", "w": "Winter"}
FULL_YEAR_CODE, FULL_YEAR_LABEL = "[s, u, a, w]", "All Year"

# Edibility class codes, their labels and the labels' fixed keys.
CLASS_LABELS = {"e": "Edible", "p": "Poisonous/Unknown Toxicity"}
CLASS_KEYS = {"Edible": 0, "Poisonous/Unknown Toxicity": 1}
CLASS_ERROR, CLASS_ERROR_KEY = "Err", -99
LIST_ERROR = "ERROR"

FAMILY_OFFSET, HABITAT_OFFSET, SEASON_OFFSET = 100, 200, 300


def _letters(code: str) -> list[str]:
    return [part.strip() for part in code.strip("[]").split(",")]


def habitat_label_of(code: str) -> str:
    """Label of a recognised habitat code: its letters' names in the fixed letter order."""
    order = list(HABITAT_LETTERS)
    letters = sorted(_letters(code), key=order.index)
    return "/".join(HABITAT_LETTERS[x] for x in letters)


def season_label_of(code: str) -> str:
    """Label of a recognised season code: its letters' names in code order."""
    if code == FULL_YEAR_CODE:
        return FULL_YEAR_LABEL
    return "/".join(SEASON_LETTERS[x] for x in _letters(code))


HABITAT_LABELS = {code: habitat_label_of(code) for code in HABITAT_CODES}
SEASON_LABELS = {code: season_label_of(code) for code in SEASON_CODES}


def habitat_label(c: Column | str = "habitat") -> Column:
    return decode(c, HABITAT_LABELS, LIST_ERROR)


def season_label(c: Column | str = "season") -> Column:
    return decode(c, SEASON_LABELS, LIST_ERROR)


def class_label(c: Column | str = "class") -> Column:
    return decode(c, CLASS_LABELS, CLASS_ERROR)


def class_key(label: Column) -> Column:
    return encode_key(label, CLASS_KEYS, CLASS_ERROR_KEY).cast("int")


def dim_family(samples: DataFrame) -> KeyedDimension:
    members = samples.select(F.col("family").alias("Family")).distinct()
    return rank_keys(members, ["Family"], FAMILY_OFFSET, "FamilyID")


def dim_habitat(samples: DataFrame) -> KeyedDimension:
    members = samples.select(habitat_label().alias("Habitats")).distinct()
    return rank_keys(members, ["Habitats"], HABITAT_OFFSET, "HabitatID")


def dim_season(samples: DataFrame) -> KeyedDimension:
    members = samples.select(season_label().alias("Seasons")).distinct()
    return rank_keys(members, ["Seasons"], SEASON_OFFSET, "SeasonID")


def dim_class(samples: DataFrame) -> KeyedDimension:
    """Decoded class labels with keys 0, 1 or -99; at most three rows."""
    members = samples.select(class_label().alias("Class")).distinct()
    keyed = fixed_keys(members, "Class", CLASS_KEYS, CLASS_ERROR_KEY, "MushroomClassID")
    return KeyedDimension(keyed, len(CLASS_KEYS) + 1)


@dataclass
class MushroomMart:
    samples: DataFrame
    family: KeyedDimension
    habitat: KeyedDimension
    season: KeyedDimension
    klass: KeyedDimension
    fact: DataFrame


def fact(samples: DataFrame, family: KeyedDimension, habitat: KeyedDimension,
         season: KeyedDimension) -> DataFrame:
    """Distinct species name with class, season, family and habitat keys.

    A NULL class, season or family gives a NULL key; an unknown season or a NULL or
    unknown habitat gets the ERROR member's key.
    """
    decoded = samples.select(
        F.col("name").alias("MushroomName"),
        F.when(F.col("class").isNull(), F.lit(None)).otherwise(class_key(class_label())).alias("MushroomClassID"),
        F.when(F.col("season").isNull(), F.lit(None)).otherwise(season_label()).alias("_season"),
        F.col("family").alias("_family"),
        habitat_label().alias("_habitat"),
    )
    seasons = KeyedDimension(season.df.select("SeasonID", F.col("Seasons").alias("_season")), season.rows)
    families = KeyedDimension(family.df.select("FamilyID", F.col("Family").alias("_family")), family.rows)
    habitats = KeyedDimension(habitat.df.select("HabitatID", F.col("Habitats").alias("_habitat")), habitat.rows)
    joined = (decoded
              .join(as_lookup(seasons), "_season", "left")
              .join(as_lookup(families), "_family", "left")
              .join(as_lookup(habitats), "_habitat", "left"))
    return joined.select("MushroomName", "MushroomClassID", "SeasonID", "FamilyID", "HabitatID").distinct()


def build(samples: DataFrame) -> MushroomMart:
    dims = run_concurrently({"family": lambda: dim_family(samples), "habitat": lambda: dim_habitat(samples),
                             "season": lambda: dim_season(samples)})
    family, habitat, season = dims["family"], dims["habitat"], dims["season"]
    klass = dim_class(samples)
    return MushroomMart(samples, family, habitat, season, klass, fact(samples, family, habitat, season))


def labels(mart: MushroomMart, which: str) -> DataFrame:
    """Round trip: each fact row's name with the label its key points to."""
    dim, key, label = {
        "class": (mart.klass, "MushroomClassID", "Class"),
        "family": (mart.family, "FamilyID", "Family"),
        "season": (mart.season, "SeasonID", "Seasons"),
        "habitat": (mart.habitat, "HabitatID", "Habitats"),
    }[which]
    return mart.fact.join(as_lookup(dim), key, "inner").select("MushroomName", label)


def counts_by_habitat_class(mart: MushroomMart) -> DataFrame:
    joined = (mart.fact
              .join(as_lookup(mart.habitat), "HabitatID", "inner")
              .join(as_lookup(mart.klass), "MushroomClassID", "inner"))
    return joined.groupBy("Habitats", "Class").agg(
        F.countDistinct("MushroomName").alias("mushrooms"), F.count(F.lit(1)).alias("fact_rows"))


_DECODINGS = [
    ("class", "class", class_label, CLASS_ERROR),
    ("season", "season", season_label, LIST_ERROR),
    ("habitat", "habitat", habitat_label, LIST_ERROR),
]


def lookup_fanout(samples: DataFrame) -> DataFrame:
    """Labels that several raw codes decode to, per decoding."""
    parts = [code_fanout(samples, column, label_fn(column))
             .select(F.lit(name).alias("lookup"), "label", "codes", "sample_rows")
             for name, column, label_fn, _ in _DECODINGS]
    return reduce(DataFrame.unionByName, parts)


def unknown_codes(samples: DataFrame) -> DataFrame:
    """Raw class, season and habitat values that decode to the error label."""
    parts = []
    for name, column, label_fn, error in _DECODINGS:
        per_code = samples.groupBy(column).agg(F.count(F.lit(1)).alias("sample_rows"))
        parts.append(per_code.where(label_fn(column) == F.lit(error))
                     .select(F.lit(name).alias("attribute"), F.col(column).alias("code"), "sample_rows"))
    return reduce(DataFrame.unionByName, parts)


def row_reconciliation(samples: DataFrame) -> DataFrame:
    """Row counts per stage. The samples are read once; later stages need each different one only once."""
    kinds = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("copies"))
    kinds, counts = counted_copy(kinds, {"source_rows": F.sum("copies"), "distinct_samples": F.count(F.lit(1))})
    later = named_counts([("distinct_names", kinds.select("name").distinct()), ("fact_rows", build(kinds).fact)])
    return stage_counts(samples.sparkSession, counts).unionByName(later)


# Jobs over a folder of input tables -------------------------------------------------------

def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SAMPLES)


def _mart(spark: SparkSession, base_dir: str) -> MushroomMart:
    return build(_samples(spark, base_dir))


def dim_family_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_family(_samples(spark, base_dir)).df


def dim_habitat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_habitat(_samples(spark, base_dir)).df


def dim_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_season(_samples(spark, base_dir)).df


def dim_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_class(_samples(spark, base_dir)).df


def fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mart(spark, base_dir).fact


def class_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels(_mart(spark, base_dir), "class")


def family_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels(_mart(spark, base_dir), "family")


def season_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels(_mart(spark, base_dir), "season")


def habitat_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels(_mart(spark, base_dir), "habitat")


def counts_by_habitat_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_by_habitat_class(_mart(spark, base_dir))


def lookup_fanout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_fanout(_samples(spark, base_dir))


def unknown_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_codes(_samples(spark, base_dir))


def row_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_reconciliation(_samples(spark, base_dir))


def build_mart(spark: SparkSession, base_dir: str, store=None) -> DataFrame:
    """Publish the four dimensions and the fact together as ``mushroom_mart`` tables.

    Rank keys shift when a new member sorts earlier, so dimensions and fact are always
    rebuilt and swapped in together.
    """
    store = store or store_for(spark, "mushrooms")
    mart = _mart(spark, base_dir)
    published = publish(store, {
        "mushroom_mart.dim_family": mart.family.df,
        "mushroom_mart.dim_habitat": mart.habitat.df,
        "mushroom_mart.dim_season": mart.season.df,
        "mushroom_mart.dim_class": mart.klass.df,
        "mushroom_mart.fact": mart.fact,
    })
    return published["mushroom_mart.fact"]
