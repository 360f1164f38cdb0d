"""Hard negatives: rows of other labels that are almost as near to an anchor as its positives.

Vectors are stored in blocks that follow a Hilbert curve within each label, so the vectors of
a block lie near each other. A block is one Parquet row: its packed vectors and, beside them, a
zone map with the least and greatest value of every dimension. Interval arithmetic on a zone
map bounds the score of every vector in the block. An anchor therefore reads only blocks whose
bounds reach the scores it looks for: first those that may hold one of its positives, then
those that meet the score window of a positive.

Components are rounded to whole numbers, and all scores are exact integers. Blocks are dealt to
parts, one task's work each. Blocks grow with the table, so the zone maps of all of them stay
small enough for every task; the choice of curve only decides how much is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import runs
from .storage import stored

BLOCK_ROWS = 1024
MOST_BLOCKS = 32_768
PART_ROWS = 100_000
LEAST_PARTS = 12
SAMPLE = 10_000         # vectors that set the grid of the curve
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
ANCHORS = 256           # compared with a block at once
EXACT = 2.0**26         # vectors of up to this length have exact scores in double precision
BLOCKS = ("part int, block long, n int, first_label long, last_label long, low binary, high binary, "
          "ids binary, labels binary, vectors binary")


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where grid cells (one row each, ``bits`` bits per dimension) lie on a Hilbert curve.

    Skilling's method: undo the rotation of each sub-cube from the coarsest down, then read
    the Gray code of the bits of all dimensions.
    """
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for row in x:
            flip = (row & bit) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ row) & below)
            x[0] ^= np.where(flip, below, swap)
            row ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    place = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << np.uint64(1) | row >> np.uint64(level) & np.uint64(1)
    return place.astype(np.int64)


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each vector with anything inside each zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components count as floor(scale * x), and a score is an inner product of such vectors. An
    anchor's positives are its ``positives`` best other rows of the same label. For each of them
    the ``negatives`` best rows of other labels follow whose score is at least ``least_percent``
    percent of the positive's and no more than it. Ties go to the smaller id. All are returned if
    there are fewer.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Neither do vectors with another number of dimensions than most, nor those with a rounded
    component above 2**26 / sqrt(dimensions), whose scores would not be exact. Rows with the same id are candidates of their own but never positives of their
    id; as an anchor, only the one with the largest label and vector counts. Other columns are
    ignored.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= EXACT / F.sqrt(F.size("vector"))))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.coalesce(finite, F.lit(False)))
            .select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"),
                    whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .where(F.coalesce(fit, F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()))
    rows = stored(rows.withColumn("vector", F.col("vector").cast("array<int>")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")
    ).orderBy(F.desc("n"), "size").first()
    if sizes is None or not sizes["size"]:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == sizes["size"])
    # The faster number type, if scores are exact in it.
    kind = np.float32 if sizes["size"] * (sizes["largest"] + 1)**2 < 2**24 else np.float64
    blocks = _blocks(rows, sizes["n"], np.int16 if sizes["largest"] < 2**15 else np.int32)
    zones = _Zones(blocks, sizes["size"])
    anchors = (rows.where("is_anchor").groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("own"))
               .select("vec_id", "own.*"))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = (_scan(blocks, anchors.withColumn("windows", F.lit(None).cast("array<double>")), zones, kind, positives, 0)
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    near = stored(near.select("anchor_id", "place", F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")))
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))),
        lambda p: p["positive_score"].cast("double")).alias("windows"))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    found = (_scan(blocks, anchors.join(wanted, "vec_id"), zones, kind, negatives, least_percent)
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives))
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(rows: DataFrame, n: int, width) -> DataFrame:
    """Write the vectors as blocks in the order of their labels and of a Hilbert curve."""
    x = np.stack(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"])
    widest = np.argsort(-x.var(0), kind="stable")[:CURVE_DIMENSIONS]
    grid = np.quantile(x[:, widest], np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS), axis=0)

    def placed(batches):
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("vector"))
                cells = np.stack([np.searchsorted(edges, own[:, k], "right") for edges, k in zip(grid.T, widest)], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(hilbert_positions(cells, CURVE_BITS)),
                     pa.array([v.tobytes() for v in own.astype(width)], pa.binary())],
                    ["vec_id", "label", "curve", "vector"])

    size = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))
    parts = max(LEAST_PARTS, -(-n // PART_ROWS))
    along = ["label", "curve", F.xxhash64("vec_id")]  # equal vectors may fill many parts
    return stored(rows.select("vec_id", "label", "vector")
                  .mapInArrow(placed, "vec_id long, label long, curve long, vector binary")
                  .repartitionByRange(parts, *along).sortWithinPartitions(*along)
                  .withColumn("part", F.spark_partition_id()).mapInArrow(_packed(size, width), BLOCKS))


def _packed(size: int, width):
    """Blocks of ``size`` sorted rows, with the zone map of each."""
    def block(part: int, number: int, table: pa.Table) -> pa.RecordBatch:
        x = np.frombuffer(b"".join(table.column("vector").to_pylist()), width).reshape(table.num_rows, -1)
        ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        row = {"part": part, "block": part << 32 | number, "n": len(x), "first_label": labels.min(),
               "last_label": labels.max(), "low": x.min(0).tobytes(), "high": x.max(0).tobytes(),
               "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": x.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("first_label", pa.int64()),
            ("last_label", pa.int64()), *((c, pa.binary()) for c in ("low", "high", "ids", "labels", "vectors"))]))

    def work(batches):
        held, number, part = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            while held.num_rows >= size:
                yield block(part, number, held.slice(0, size))
                held, number = held.slice(size), number + 1
        if held is not None and held.num_rows:
            yield block(part, number, held)

    return work


class _Zones:
    """The zone maps of all blocks: at most ``MOST_BLOCKS`` and one more for each part."""

    def __init__(self, blocks: DataFrame, size: int):
        table = blocks.select("part", "n", "first_label", "last_label", "low", "high").toArrow()
        self.part, self.n, self.first_label, self.last_label = (
            table.column(c).to_numpy() for c in ("part", "n", "first_label", "last_label"))
        width = np.int16 if len(table.column("low")[0].as_py()) == 2 * size else np.int32
        self.width = width
        self.low, self.high = (np.frombuffer(b"".join(table.column(c).to_pylist()), width).reshape(-1, size)
                               for c in ("low", "high"))


def _needed(labels, least, most, first_label, last_label, low, high, positives: bool) -> np.ndarray:
    """Which zones (columns) may hold a row that an anchor (row) looks for."""
    if positives:
        own = (first_label <= labels[:, None]) & (labels[:, None] <= last_label)
        return own & (high >= least[:, None])
    other = (first_label != labels[:, None]) | (labels[:, None] != last_label)
    return other & (high >= least[:, None]) & (low <= most[:, None])


def _scan(blocks: DataFrame, anchors: DataFrame, zones: _Zones, kind, k: int, percent: int) -> DataFrame:
    """The best ``k`` rows of each part for each anchor, or for each window of an anchor.

    Without windows, rows of the anchor's label count. Returns anchor_id, place (of the window,
    from 1), vec_id and score.
    """
    none = F.lit(None).cast("binary")
    members = blocks.select("part", F.lit(0).alias("kind"), F.col("block").alias("key"), "ids", "labels", "vectors",
                            "low", "high")
    asked = anchors.mapInArrow(_asking(zones, k, percent), "part int, key long, labels binary, "
                               "vectors binary, low binary").select(
        "part", F.lit(1).alias("kind"), "key", none.alias("ids"), "labels", "vectors", "low", none.alias("high"))
    return (members.union(asked).repartition(len(np.unique(zones.part)), "part").sortWithinPartitions("part", "kind", "key")
            .mapInArrow(_answering(zones.width, kind, k, percent),
                        "anchor_id long, place int, vec_id long, score long"))


def _asking(zones: _Zones, k: int, percent: int):
    """Send each anchor to the parts with a block that it must read.

    ``low`` carries the least score that can count (without windows) or the positives' scores.
    """
    def work(batches):
        low, high = zones.low.astype(np.float64), zones.high.astype(np.float64)
        order = np.argsort(zones.part, kind="stable")
        parts = zones.part[order]
        cuts = runs(parts)
        for batch in batches:
            for begin in range(0, batch.num_rows, ANCHORS):
                own = batch.slice(begin, ANCHORS)
                x, labels = _matrix(own.column("vector")), own.column("label").to_numpy()
                under, over = score_bounds(x, low, high)
                if percent:
                    told = [np.array(w, np.float64) for w in own.column("windows").to_pylist()]
                    least = np.array([w.min() * percent / 100 for w in told]) - 1
                    most = np.array([w.max() for w in told])
                else:
                    # Blocks that hold nothing but the label surely have k others at their lower bounds.
                    pure = (zones.first_label == labels[:, None]) & (zones.last_label == labels[:, None])
                    sure = np.where(pure, under, -np.inf)
                    down = np.argsort(-sure, 1)
                    enough = np.cumsum(zones.n[down], 1) > k  # one may be the anchor itself
                    at = np.take_along_axis(down, enough.argmax(1)[:, None], 1)[:, 0]
                    least = np.where(enough.any(1), sure[np.arange(len(x)), at], -np.inf)
                    most, told = np.full(len(x), np.inf), least[:, None]
                read = _needed(labels, least, most, zones.first_label, zones.last_label, under, over, not percent)
                who, part = np.nonzero(np.logical_or.reduceat(read[:, order], cuts[:-1], 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts[cuts[part]], pa.int32()), own.column("vec_id").take(pa.array(who)),
                     *(pa.array([v[i].tobytes() for i in who], pa.binary())
                       for v in (labels, x.astype(zones.width), told))],
                    ["part", "key", "labels", "vectors", "low"])

    return work


def _answering(width, kind, k: int, percent: int):
    """Hold the blocks of a part and compare the anchors that follow with those they need."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            cuts = runs(batch.column("part").to_numpy(), batch.column("kind").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(a, b - a)
                if own.column("part")[0].as_py() != part:
                    part, held = own.column("part")[0].as_py(), []
                if not own.column("kind")[0].as_py():
                    held += [_Block(row, width, kind) for row in own.to_pylist()]
                else:
                    for begin in range(0, len(own), ANCHORS):
                        yield _best(held, own.slice(begin, ANCHORS), width, kind, k, percent)

    return work


class _Block:
    def __init__(self, row: dict, width, kind):
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], width).reshape(len(self.ids), -1).astype(kind)
        self.low, self.high = (np.frombuffer(row[c], width).astype(np.float64)[None] for c in ("low", "high"))


def _best(blocks: list[_Block], anchors: pa.RecordBatch, width, kind, k: int, percent: int) -> pa.RecordBatch:
    ids = anchors.column("key").to_numpy()
    labels = np.frombuffer(b"".join(anchors.column("labels").to_pylist()), np.int64)
    x = np.frombuffer(b"".join(anchors.column("vectors").to_pylist()), width).reshape(len(ids), -1)
    told = [np.frombuffer(t, np.float64) for t in anchors.column("low").to_pylist()]
    places = max(len(t) for t in told)
    windows = np.full((len(ids), places), np.nan)
    for row, t in zip(windows, told):
        row[:len(t)] = t
    if percent:
        least, most = np.nanmin(windows, 1) * percent / 100 - 1, np.nanmax(windows, 1)
    else:
        least, most = windows[:, 0].copy(), np.full(len(ids), np.inf)
    best = [np.zeros(0, np.int64)] * 4  # anchor, place, id, score
    wide = x.astype(np.float64)
    for block in blocks:
        under, over = score_bounds(wide, block.low, block.high)
        read = np.flatnonzero(_needed(labels, least, most, block.labels.min(), block.labels.max(), under, over,
                                      not percent)[:, 0])
        if not len(read):
            continue
        score = x[read].astype(kind) @ block.vectors.T
        same = labels[read][:, None] == block.labels
        if percent:
            hit = ~same & (score >= least[read][:, None]) & (score <= most[read][:, None])
        else:
            hit = same & (ids[read][:, None] != block.ids) & (score >= least[read][:, None])
        who, at = np.nonzero(hit)
        score, who, found = score[who, at].astype(np.int64), read[who], block.ids[at]
        for place in range(places):
            if percent:
                top = windows[who, place]
                use = (100 * score >= percent * np.nan_to_num(top).astype(np.int64)) & (score <= top)
            else:
                use = np.ones(len(who), bool)
            new = (who[use], np.full(use.sum(), place + 1), found[use], score[use])
            best = [np.concatenate(c) for c in zip(best, new)]
        order = np.lexsort((best[2], -best[3], best[1], best[0]))
        best = [c[order] for c in best]
        first = runs(best[0], best[1])
        keep = np.arange(len(order)) - np.repeat(first[:-1], np.diff(first)) < k
        best = [c[keep] for c in best]
        if not percent:  # k rows found raise what the next blocks must reach
            first = runs(best[0])
            full = first[1:][np.diff(first) == k] - 1
            least[best[0][full]] = np.maximum(least[best[0][full]], best[3][full])
    return pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1], pa.int32()), pa.array(best[2]),
                                       pa.array(best[3])], ["anchor_id", "place", "vec_id", "score"])


def hard_negatives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector has the label after its own."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, base_dir, "embeddings").withColumn("label", relabelled),
                          F.col("vec_id") % 100 == 0)
