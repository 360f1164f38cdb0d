"""Nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors are dealt to lists around centroids. Each query scans the lists nearest to it. One
more dimension makes all vectors equally long, so the largest inner product is the smallest
distance, and a random rotation spreads every distance evenly over the dimensions. The scan
reads a block of dimensions at a time: from the part of a distance read so far, a
hypothesis test tells whether the whole can still be among the nearest, and most candidates
are abandoned after the first block. What remains is compared exactly on the given vectors.

How many lists a query needs depends on how clustered the vectors are and grows with the
table. Some queries are therefore compared with every vector first, and all queries then scan
as many lists as hold the share ``WANTED`` of the true neighbours of those.

Centroids are fitted on at most ``SAMPLE`` vectors; every vector is in a list. The lists are
dealt to parts of equal and bounded size, one task's work. A long list, such as one around a
vector that occurs very often, is spread over several parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .arrays import joined, mixed, runs
from .storage import stored

SAMPLE = 50_000
LIST_SIZE = 400
MOST_LISTS = 4096
LEAST_PROBES = 24
TRIALS = 200  # queries compared with every vector
WANTED = 0.98
PARTS = 32  # more if they would outgrow PART_SIZE
PART_SIZE = 20_000
COLUMNS = 16
TOGETHER = 256  # queries that scan a part together
PAIRS = 100_000  # compared exactly at once
DOUBT = 2.1  # standard deviations that a partial distance may lie off
PART_ROWS = "part int, kind int, vec_id long, list int, reach float, vector binary"


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score for the ``k`` nearest of each query.

    The score is the inner product in double precision. Ties go to the smaller id. A vector is
    no neighbour of its own id. Vectors that are not ``usable`` or whose length is not the
    commonest one take no part, and neither do null ids. Other columns are ignored.
    """
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
        .alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    space = _Space(sizes["size"], sizes["longest"])
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    centres = _centroids(space.placed(np.stack(sample["vector"])),
                         min(max(1, sizes["n"] // LIST_SIZE), MOST_LISTS))
    listed = stored(rows.mapInArrow(_listed(space, centres), "list int, vec_id long, vector binary, "
                                    "is_query boolean"))
    count = np.zeros(len(centres), np.int64)
    for r in listed.groupBy("list").count().collect():
        count[r["list"]] = r["count"]
    probes = _lists_needed(listed, space, centres, k)
    # Each list has its own stretch of places, and a part is a stretch of equal length.
    ends = np.cumsum(count)
    size = min(-(-int(ends[-1]) // PARTS), PART_SIZE)
    members = listed.mapInArrow(_parted(ends - count, count, size), PART_ROWS)
    queries = listed.where("is_query").mapInArrow(
        _probing(space, centres, ends - count, count, size, probes, k), PART_ROWS)
    found = (members.union(queries).repartition("part").sortWithinPartitions("part", "kind", "vec_id")
             .mapInArrow(_scanned(space, centres, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


class _Space:
    """Vectors made equally long by one more dimension, then rotated at random."""

    def __init__(self, size: int, longest: float):
        self.longest = longest
        draw = np.random.default_rng(11).standard_normal((size + 1, size + 1))
        self.rotation = np.linalg.qr(draw)[0].astype(np.float32)

    def placed(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        x = x.astype(np.float64)
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))
        return (np.column_stack((x, rest)) / self.longest**0.5).astype(np.float32) @ self.rotation


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[a:a + 4096], centres).argmin(1) for a in range(0, len(x), 4096)])


def _centroids(x: np.ndarray, n: int) -> np.ndarray:
    """Lloyd's algorithm from a random start; empty lists keep their centre."""
    different = np.unique(x, axis=0)
    n = min(n, len(different))
    centres = different[np.random.default_rng(13).choice(len(different), n, replace=False)].copy()
    for _ in range(12):
        near = _nearest(x, centres)
        order = np.argsort(near, kind="stable")
        cuts = runs(near[order])
        centres[near[order[cuts[:-1]]]] = np.add.reduceat(x[order], cuts[:-1]) / np.diff(cuts)[:, None]
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _packed(x: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(x)], pa.binary())


def _listed(space: _Space, centres: np.ndarray):
    def work(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nearest(space.placed(x), centres), pa.int32()), batch.column("vec_id"),
                     _packed(x), batch.column("is_query")], ["list", "vec_id", "vector", "is_query"])

    return work


def _lists_needed(listed: DataFrame, space: _Space, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must scan, by the true neighbours of some queries."""
    trials = (listed.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS)
              .select("vec_id", "vector").toArrow())
    if not len(trials):
        return LEAST_PROBES
    ids, x = trials.column("vec_id").to_numpy(), _matrix(trials.column("vector").combine_chunks())
    order = Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
    true = (listed.mapInArrow(_compared(ids, x, k), "trial int, list int, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("trial", "list").toPandas())
    if not len(true):
        return LEAST_PROBES
    place = _distances(space.placed(x, True), centres).argsort(1, kind="stable").argsort(1)
    place = np.sort(place[true["trial"], true["list"]])
    return max(LEAST_PROBES, int(place[int(np.ceil(WANTED * len(place))) - 1]) + 1)


def _compared(queries: np.ndarray, wanted: np.ndarray, k: int):
    """The k best vectors of a task for each query, by comparing all."""
    def work(batches):
        lists, ids, scores = (np.zeros((len(queries), 0), t) for t in (np.int32, np.int64, np.float64))
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("vec_id").to_numpy()
            score = wanted @ _matrix(batch.column("vector")).T
            score[queries[:, None] == own] = -np.inf
            scores = np.concatenate((scores, score), 1)
            ids = np.concatenate((ids, np.broadcast_to(own, score.shape)), 1)
            lists = np.concatenate((lists, np.broadcast_to(batch.column("list").to_numpy(), score.shape)), 1)
            best = np.lexsort((ids, -scores))[:, :k]
            lists, ids, scores = (np.take_along_axis(v, best, 1) for v in (lists, ids, scores))
        trial, at = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(trial.astype(np.int32)), *(pa.array(v[trial, at]) for v in (lists, ids, scores))],
            ["trial", "list", "vec_id", "score"])

    return work


def _part_rows(part, kind, ids, lists, reach, vectors) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(np.full(len(part), kind), pa.int32()), ids,
         pa.array(lists, pa.int32()), pa.array(reach, pa.float32()), vectors],
        ["part", "kind", "vec_id", "list", "reach", "vector"])


def _parted(first: np.ndarray, count: np.ndarray, size: int):
    """Give each vector a place in its list's stretch, drawn from its id."""
    def work(batches):
        for batch in batches:
            own = batch.column("list").to_numpy()
            draw = mixed(batch.column("vec_id").to_numpy().view(np.uint64)) >> np.uint64(1)
            place = first[own] + draw.astype(np.int64) % count[own]
            yield _part_rows(place // size, 0, batch.column("vec_id"), own, np.zeros(len(own)),
                             batch.column("vector"))

    return work


def _probing(space, centres, first, count, size: int, probes: int, k: int):
    """Send each query to the parts of its nearest lists, and of more if those hold fewer than k others.

    ``reach`` is the distance of the farthest of these lists.
    """
    def work(batches):
        low, high = first // size, (first + np.maximum(count, 1) - 1) // size
        parts = int(high.max()) + 1
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                own = batch.slice(begin, 1024)
                far = _distances(space.placed(_matrix(own.column("vector")), True), centres)
                order = far.argsort(1, kind="stable")
                before = np.cumsum(count[order], 1) - count[order]
                probed = (np.arange(len(centres)) < probes) | (before <= k)
                reach = np.where(probed, np.take_along_axis(far, order, 1), -np.inf).max(1)
                query, at = np.nonzero(probed & (count[order] > 0))
                lists = order[query, at]
                n = high[lists] - low[lists] + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                query, part = np.divmod(np.unique(np.repeat(query * parts + low[lists], n) + step), parts)
                yield _part_rows(part, 1, own.column("vec_id").take(pa.array(query)), np.full(len(part), -1),
                                 reach[query], own.column("vector").take(pa.array(query)))

    return work


def _scanned(space: _Space, centres: np.ndarray, k: int):
    def work(batches):
        part, held, ready = None, [], None
        for batch in batches:
            cuts = runs(batch.column("part").to_numpy(), batch.column("kind").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(a, b - a)
                if own.column("part")[0].as_py() != part:
                    part, held, ready = own.column("part")[0].as_py(), [], None
                ids, x = own.column("vec_id").to_numpy(), _matrix(own.column("vector"))
                if not own.column("kind")[0].as_py():
                    held.append((own.column("list").to_numpy(), ids, x))
                elif held:
                    if ready is None:
                        lists, *every = [np.concatenate(v) for v in zip(*held)]
                        lists, of = np.unique(lists, return_inverse=True)
                        ready = (centres[lists], of, *every, space.placed(every[1]))
                    yield _found(space, ids, x, own.column("reach").to_numpy(), *ready, k)

    return work


def _found(space, queries, wanted, reach, centres, of, ids, x, placed, k) -> pa.RecordBatch:
    out, targets = [], space.placed(wanted, True)
    # Rounding may differ from when the lists were chosen; rather one list too many.
    probed = _distances(targets, centres) <= reach[:, None] + 1e-5
    for begin in range(0, len(queries), TOGETHER):
        some = slice(begin, begin + TOGETHER)
        who, near = _adaptive_scan(targets[some], placed, probed[some][:, of], k + 1)
        who += begin
        other = ids[near] != queries[who]
        who, near = who[other], near[other]
        score = joined([(x[near[c:c + PAIRS]] * wanted[who[c:c + PAIRS]]).sum(1) for c in range(0, len(who), PAIRS)],
                       np.float64)
        order = np.lexsort((ids[near], -score, who))
        first = runs(who[order])
        best = order[np.arange(len(order)) - np.repeat(first[:-1], np.diff(first)) < k]
        out.append((queries[who[best]], ids[near[best]], score[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                      ["query_id", "vec_id", "score"])


def _adaptive_scan(targets: np.ndarray, x: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a target and a row of ``x`` that the tests leave: the k nearest, ties and near misses.

    ``left`` tells which rows count for each target. All targets read a block of dimensions
    together; rows that none of them needs any more are left out of the next.
    """
    size, at, k = x.shape[1], np.arange(len(x)), min(k, len(x))
    part = np.where(left, _distances(targets[:, :COLUMNS], x[:, :COLUMNS]), np.inf)
    first = np.argpartition(part, k - 1, 1)[:, :k]
    whole = ((x[first] - targets[:, None])**2).sum(2)
    whole[~np.take_along_axis(left, first, 1)] = np.inf
    limit = _with_margin(whole.max(1))
    for read in range(COLUMNS, size, COLUMNS):
        part[part > (limit * read / size * (1 + DOUBT / read**0.5)**2)[:, None]] = np.inf
        needed = np.isfinite(part).any(0)
        at, part = at[needed], part[:, needed]
        part += _distances(targets[:, read:read + COLUMNS], x[at, read:read + COLUMNS])
    if len(at) >= k:
        limit = np.minimum(limit, _with_margin(np.partition(part, k - 1, 1)[:, k - 1]))
    who, near = np.nonzero((part <= limit[:, None]) & np.isfinite(part))
    # The rows that set the limit may have failed a test.
    sure, place = np.nonzero(whole <= limit[:, None])
    place = first[sure, place]
    counts = left[sure, place]
    return np.divmod(np.unique(np.append(who * len(x) + at[near], (sure * len(x) + place)[counts])), len(x))


def _with_margin(distance: np.ndarray) -> np.ndarray:
    """A little more, as distances are rounded."""
    return distance * (1 + 1e-5) + 1e-5


def neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
