"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, base_dir) and works on all that the one before it
kept. The first four return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.decontamination import find_benchmark_text
from martkit.llm.language import identify_languages
from martkit.llm.neardup import near_duplicates
from martkit.llm.packing import packed_documents
from martkit.llm.passages import cut_repeated_passages
from martkit.llm.storage import stored
from martkit.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Leave out the rejected ids. They are written first, so Spark knows how many there are."""
    return docs.join(stored(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language of the corpus."""
    return _without(docs, identify_languages(docs, F.lit(True)).where(~F.col("accepted")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: five-word shingles, similarity 0.8.

    At this similarity, ten chunks miss about 2 pairs in 100,000; the usual six would miss 94.
    """
    return _without(docs, near_duplicates(docs, shingle=5, percent=80, chunks=10).where(~F.col("kept")))


def cut_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    cut = cut_repeated_passages(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast("long")).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return _without(docs, find_benchmark_text(docs, read_table(spark, base_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
