"""Repeated lines: an index of sorted runs that grows batch by batch.

A line counts by its key: white space around it and the case of A-Z don't matter. The index
holds every key once, with the document that keeps the line, in runs sorted by a 128-bit
digest of the key. A new batch of documents is merged with all runs. Keys that none of them
holds make up a run of their own; keys that are already there are noted as repeats. As soon
as a level has ``RUNS`` runs they are merged into one run of the next level, so a batch
meets few runs however many batches came before.

Runs are tables bucketed by digest. Merging a batch with them shuffles the batch alone.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_id, shared_root
from martkit.sources.tables import read_table

from .arrays import text_slices
from .storage import stored

BATCHES = 4
RUNS = 3                # runs of a level that are merged into one of the next
BUCKET_KEYS = 2_000_000
SPACE = " \t\n\v\f\r"


def line_digest(line: str, shortest: int) -> bytes | None:
    """The digest of a line's key, or None if the key has fewer than ``shortest`` characters."""
    key = line.strip(SPACE)
    if len(key) < shortest:
        return None
    # Unlike str.lower, bytes.lower leaves all letters but A-Z alone.
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest()


class LineIndex:
    """The line keys of all batches added so far, and which document keeps each line."""

    def __init__(self, spark: SparkSession, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.name = f"line_runs_{new_run_id().replace('-', '_')}"
        self.written = 0
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (digest, doc) rows, one for each key of a document.

        Keys that are new to the index belong to the largest ``doc`` of the batch that has them.
        """
        met = lines.groupBy("digest").agg(F.max("doc").alias("doc"), F.count("*").alias("docs"))
        runs = [run for level in self.levels for run in level]
        for n, run in enumerate(runs):
            met = met.join(run.select("digest", F.struct("doc", "docs").alias(f"run{n}")), "digest", "left")
        held = F.coalesce(*[f"run{n}" for n in range(len(runs))], F.lit(None).cast("struct<doc:long,docs:long>"))
        batch = self._write(met.select("digest", F.coalesce(held["doc"], "doc").alias("doc"), "docs",
                                       held["docs"].alias("docs_before"), held.isNull().alias("fresh")))
        self.repeats.append(batch.where("not fresh"))
        self.levels[0].append(batch.where("fresh").select("digest", "doc", "docs"))
        for n, level in enumerate(self.levels):
            if len(level) == RUNS:
                self._merge(n)

    def _merge(self, n: int) -> None:
        """Replace the runs of level ``n`` by one run of the next level. No key is in two runs."""
        first, *others = self.levels[n]
        for run in others:
            first = first.union(run)
        if n + 1 == len(self.levels):
            self.levels.append([])
        self.levels[n + 1].append(self._write(first))
        self.levels[n] = []

    def _write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a table sorted by digest within each bucket."""
        self.written += 1
        table = f"{self.name}_{self.written}"
        # A bucket is one task's work, so it is one file, whatever the number of tasks.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (rows.repartition(4 * self.buckets, bucket).write.bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", f"{shared_root(self.spark)}/martkit-tables/{table}").saveAsTable(table))
        return self.spark.table(table)

    def close(self) -> None:
        """Remove the runs from the session's catalog. Their files stay where they are."""
        for n in range(1, self.written + 1):
            self.spark.sql(f"DROP TABLE {self.name}_{n}")

    def repeated(self, documents: int) -> DataFrame:
        """The keys found in at least ``documents`` documents: digest and the ``doc`` that keeps the line."""
        alone = None
        for run in (run for level in self.levels for run in level):
            many = run.where(F.col("docs") >= documents).select("digest", "doc")
            alone = many if alone is None else alone.union(many)
        later = None
        for batch in self.repeats:
            later = batch if later is None else later.union(batch)
        later = (later.groupBy("digest", "doc").agg((F.sum("docs") + F.max("docs_before")).alias("docs"))
                 .where(F.col("docs") >= documents).select("digest", "doc"))
        return alone.union(later).distinct()


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Return ``docs`` without lines that at least ``documents`` documents have.

    The document with the largest id keeps the line, as often as it has it. Keys with fewer than
    ``shortest`` characters are never dropped. The lines that stay are unchanged and joined by
    line feeds. Adds ``n_lines`` (before dropping) and ``n_dropped``; earlier columns with these
    names are replaced. A null text counts as one empty line and stays null. Rows with the same id
    count as documents of their own that keep or lose a line together; a null id is smaller than
    any other.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)).alias("doc"),
                       F.col(text_column).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    spark = docs.sparkSession
    # Later batches have smaller ids, so the first document that the index meets keeps a line.
    ends = sorted(set(rows.approxQuantile("doc", [k / BATCHES for k in range(1, BATCHES)], 0.01)))
    batch = sum((F.when(F.col("doc") <= end, 1).otherwise(0) for end in ends), F.lit(0))
    path = f"{shared_root(spark)}/martkit-tables/{new_run_id()}"
    (rows.select("doc", "text").mapInArrow(_keys(shortest), "doc long, digest binary")
     .withColumn("batch", batch).write.partitionBy("batch").parquet(path))
    lines = spark.read.schema("doc long, digest binary, batch int").parquet(path)
    index = LineIndex(spark, max(32, lines.count() // BUCKET_KEYS))
    for n in range(len(ends) + 1):
        index.add(lines.where(F.col("batch") == n).select("digest", "doc"))
    repeated = stored(index.repeated(documents).withColumnRenamed("doc", "keeps"))
    index.close()
    gone = stored(lines.join(repeated, "digest").where("doc <> keeps").groupBy("doc")
                  .agg(F.collect_set("digest").alias("gone")))
    # Only texts that lose a line are sent to Python.
    cut = _without(shortest)(F.when(F.col("gone").isNotNull(), F.col("text")), "gone")
    columns = [F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias(c)
               if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    feeds = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    # Without the hint, small inputs would broadcast ``gone``, which grows with the documents.
    return rows.join(gone.hint("merge"), "doc", "left").withColumn("cut", cut).select(
        *columns, (F.coalesce(feeds, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce("cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def _keys(shortest: int):
    def work(batches):
        for part in text_slices(batches):
            docs, digests = [], []
            for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                own = {line_digest(line, shortest) for line in (text or "").split("\n")} - {None}
                docs += [doc] * len(own)
                digests += own
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(digests, pa.binary())],
                                             ["doc", "digest"])

    return work


def _without(shortest: int):
    """A function of a text and the digests of the lines to drop: what is left, and how many went."""
    @F.pandas_udf("text string, n_dropped long")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, digests in zip(texts, gone):
            if digests is None or text is None:
                out.append((text, 0))
                continue
            digests, lines = {bytes(d) for d in digests}, text.split("\n")
            kept = [line for line in lines if line_digest(line, shortest) not in digests]
            out.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    return cut


def repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of 40 or more characters each document loses to later ones, and what it keeps."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
