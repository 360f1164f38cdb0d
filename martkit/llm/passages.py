"""Repeated passages: documents are parsed into factors copied from earlier documents.

This is relative Lempel-Ziv parsing with the other documents as the reference. The index
of the reference holds every window of ``size`` words with an earlier document that has it and
its place there. It is cut into blocks by the windows' hashes, so each document's windows are looked up
in every block at the cost of one shuffle. Going through a document from the left, a factor
grows for as long as the next window is found at the next place of the same source. Windows
across the end of a factor are looked up like all others and begin factors of their own, so a
passage that is pieced together from several sources is found too. Factors are at least ``size``
words long and are cut out of the text.

Windows travel as packed arrays. A task first settles the repeats among its own documents,
so a passage that a third of all documents share is sent once per task. Windows are compared
by 64-bit hashes: over n different windows, one is taken for another with a chance of n in
2**64.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources.tables import read_table

from .arrays import (flat_text, give_back_memory, joined, runs, text_slices, whole_groups, window_hashes, word_bounds,
                     word_hashes)
from .storage import stored

TASK_WINDOWS = 1_000_000    # windows whose repeats are settled before they are sent
SORTED_WINDOWS = 200_000    # of these, about as many are sorted at once
SENT_BYTES = 4_000_000      # packed arrays that a task passes on together
INDEX_BYTES = 6_000_000     # text whose windows make up one block of the index
TEXT_BYTES = 24_000_000     # text that is rewritten together
LAST = 2**63 - 1
FOUND = "part int, docs binary, starts binary, sources binary, places binary, checks binary"
FOUND_TYPES = {"docs": np.int64, "starts": np.int32, "sources": np.int64, "places": np.int32, "checks": np.uint32}


def cut_repeated_passages(docs: DataFrame, size: int = 13, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Return ``docs`` without the passages that start in a document with a smaller id.

    A word goes if it lies in a run of ``size`` words that a document with a smaller id also
    has, as delivered. White space after a removed word goes with it; the rest of the text
    is unchanged. Adds ``n_words``, ``n_removed`` and ``factors``, an array of (first word,
    words, source id, place): these words also stand at that place of the source. Null and empty texts stay as they are,
    with no words. A null id counts as larger than any other; rows with the same id don't
    remove words from each other. All other columns are kept, except that earlier columns
    with the three added names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "factors")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("doc"),
                        F.col(text_column).alias("text"), row.alias("row"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, parts = total // INDEX_BYTES + 1, total // TEXT_BYTES * 2 + 1
    found = stored(texts.select("doc", "text")
                   .mapInArrow(_settled(size, blocks, parts), f"block int, hashes binary, {FOUND}")
                   .repartition("block").sortWithinPartitions("block")
                   .mapInArrow(_looked_up(parts), FOUND))
    added = T.StructType.fromDDL("n_words long, n_removed long, "
                                 "factors array<struct<first:int,words:int,source:long,place:int>>")
    out = T.StructType([*docs.schema.fields, *added.fields])
    both = found.select("part", F.lit(0).alias("kind"), *FOUND_TYPES).unionByName(
        texts.select(F.pmod("doc", F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("kind"),
                     "doc", "row"), allowMissingColumns=True)
    return (both.repartition("part").sortWithinPartitions("part", "kind")
            .mapInArrow(_rewritten(size, docs.columns.index(text_column)), out))


def _packed(values: np.ndarray) -> bytes:
    """An array byte by byte, all lowest bytes first: similar bytes compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype)[:, 0]


def _column(table, name: str, dtype) -> np.ndarray:
    return joined([_unpacked(x, dtype) for x in table.column(name).to_pylist()], dtype)


def _range(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` ranges of equal width each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _repeats(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray):
    """Windows that a document with a smaller id has too, and which of all windows are new.

    The first are arrays as in ``FOUND_TYPES``. The second are places in the input.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    cuts = runs(hashes)
    if not len(order):
        return [np.zeros(0, kind) for kind in FOUND_TYPES.values()], order
    source = np.repeat(np.minimum.reduceat(docs, cuts[:-1]), np.diff(cuts))
    own = np.flatnonzero(docs == source)
    place = np.repeat(starts[own[np.searchsorted(own, cuts[:-1])]], np.diff(cuts))
    again = np.flatnonzero(docs > source)
    # Low bits of the hash tell apart texts that share an id.
    return [x[again] for x in (docs, starts, source, place)] + [hashes[again].astype(np.uint32)], order[own]


def _by_part(found: list[np.ndarray], parts: int):
    """Repeated windows as packed rows, one for each part of the texts."""
    part = found[0] % parts
    order = np.argsort(part, kind="stable")
    cuts = runs(part[order])
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = order[a:b]
        yield int(part[own[0]]), *(_packed(x[own]) for x in found)


def _sent(rows, names: list[str]):
    """Packed rows in batches of about ``SENT_BYTES``."""
    kinds = [pa.int32() if n in ("block", "part") else pa.binary() for n in names]
    held, size = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in held], kind) for k, kind in enumerate(kinds)], names)

    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if size >= SENT_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _settled(size: int, blocks: int, parts: int):
    names = ["block", "hashes", "part", *FOUND_TYPES]

    def settle(held):
        """Equal windows lie in one range of hashes, so ranges are settled one after the other."""
        ranges = sum(len(hashes) for hashes, _, _ in held) // SORTED_WINDOWS + 1
        found = []
        for k in range(ranges):
            own = [np.flatnonzero(_range(hashes, ranges) == k) for hashes, _, _ in held]
            hashes, docs, starts = (np.concatenate([x[i] for x, i in zip(column, own)]) for column in zip(*held))
            again, new = _repeats(hashes, docs, starts)
            found.append(again)
            hashes, docs, starts = hashes[new], docs[new], starts[new]
            block = _range(hashes, blocks)
            cuts = runs(block)
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield (int(block[a]), _packed(hashes[a:b]), None, _packed(docs[a:b]), _packed(starts[a:b]),
                       None, None, None)
        held.clear()
        for row in _by_part([np.concatenate(x) for x in zip(*found)], parts):
            yield -1 - row[0], None, *row  # settled rows need no block and are dealt by their part

    def work(batches):
        held, count = [], 0
        for batch in text_slices(batches):
            data, at = flat_text(batch.column("text"))
            begins, _, first = word_bounds(data, at)
            hashes = window_hashes(word_hashes(data, begins), size)
            of = np.repeat(np.arange(len(at) - 1), np.diff(first))
            whole = np.flatnonzero(of[:len(hashes)] == of[size - 1:]) if len(hashes) else []
            if len(whole):
                docs = batch.column("doc").to_numpy()[of[whole]]
                held.append((hashes[whole], docs, (whole - first[of[whole]]).astype(np.int32)))
                count += len(whole)
            if count >= TASK_WINDOWS:
                yield from _sent(settle(held), names)
                held, count = [], 0
        if held:
            yield from _sent(settle(held), names)
        give_back_memory()

    return work


def _looked_up(parts: int):
    names = ["part", *FOUND_TYPES]

    def work(batches):
        batches = iter(batches)
        rest = None
        for batch in batches:  # settled rows come first and pass through batch by batch
            ready = pc.less(batch.column("block"), 0)
            yield batch.filter(ready).select(names)
            rest = batch.filter(pc.invert(ready))
            if rest.num_rows:
                break
        for table in whole_groups(chain([] if rest is None else [rest], batches), ["block"]):
            cuts = runs(table.column("block").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = table.slice(a, b - a)
                columns = [_column(own, "hashes", np.uint64), _column(own, "docs", np.int64),
                           _column(own, "starts", np.int32)]
                groups = len(columns[0]) // SORTED_WINDOWS + 1
                group = columns[0] % np.uint64(groups)  # equal windows share a group
                found = [_repeats(*(x[group == k] for x in columns))[0] for k in range(groups)]
                yield from _sent(_by_part([np.concatenate(x) for x in zip(*found)], parts), names)

    return work


def _rewritten(size: int, text_at: int):
    def rewrite(batch, found):
        docs, starts, sources, places, checks = found
        data, at = flat_text(batch.column("text"))
        begins, _, first = word_bounds(data, at)
        hashes = window_hashes(word_hashes(data, begins), size).astype(np.uint32)
        counts, removed, factors, texts = np.diff(first), [], [], []
        ids = batch.column("doc").to_numpy()
        lows, highs = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
        for k, (low, high) in enumerate(zip(lows, highs)):
            own = low + np.flatnonzero(starts[low:high] <= counts[k] - size)
            own = own[hashes[first[k] + starts[own]] == checks[own]]
            at_word, once = np.unique(starts[own], return_index=True)
            if not len(own):
                removed.append(0), factors.append([]), texts.append(None)
                continue
            source, place = sources[own[once]], places[own[once]]
            new = np.append(0, np.flatnonzero((np.diff(at_word) != 1) | (np.diff(source) != 0)
                                              | (np.diff(place) != 1)) + 1)
            words = np.diff(np.append(new, len(at_word))) + size - 1
            factors.append([tuple(map(int, f)) for f in zip(at_word[new], words, source[new], place[new])])
            change = np.zeros(counts[k] + 1, np.int64)
            np.add.at(change, at_word[new], 1)
            np.add.at(change, at_word[new] + words, -1)
            gone = (np.cumsum(change) > 0).astype(np.int8)
            removed.append(int(gone.sum()))
            edges = np.flatnonzero(np.diff(np.concatenate(([1], gone[:-1], [1]))))
            bounds = np.append(begins[first[k]:first[k + 1]], at[k + 1])
            texts.append(b"".join(data[bounds[i]:bounds[j]].tobytes()
                                  for i, j in zip(edges[::2], edges[1::2])))
        row = batch.column("row")
        row = row.combine_chunks() if isinstance(row, pa.ChunkedArray) else row
        columns = row.flatten()
        changed = pa.array([x is not None for x in texts])
        new_text = pa.array(texts, pa.binary()).cast(columns[text_at].type)
        columns[text_at] = pc.if_else(changed, new_text, columns[text_at])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("source", pa.int64()),
                                   ("place", pa.int32())]))
        columns += [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(factors, kind)]
        names = [f.name for f in row.type] + ["n_words", "n_removed", "factors"]
        return pa.RecordBatch.from_arrays(columns, names)

    def gathered(held):
        columns = [joined([_column(t, n, kind) for t in held], kind) for n, kind in FOUND_TYPES.items()]
        order = np.lexsort((columns[1], columns[0]))
        return [c[order] for c in columns]

    def work(batches):
        part, held, found = None, [], None
        for batch in batches:
            cuts = runs(batch.column("part").to_numpy(), batch.column("kind").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(a, b - a)
                if own.column("part")[0].as_py() != part:
                    part, held, found = own.column("part")[0].as_py(), [], None
                if not own.column("kind")[0].as_py():
                    held.append(own)
                    continue
                found = found or gathered(held)
                row = own.column("row")
                text = row.flatten()[text_at]
                own = pa.RecordBatch.from_arrays([own.column("doc"), text, row], ["doc", "text", "row"])
                for piece in text_slices([own]):
                    yield rewrite(piece, found)

    return work


def passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat passages of earlier ones, and a digest of the rest."""
    kept = cut_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
