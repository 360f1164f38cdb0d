"""Factors of repeated passages, held against the words of their sources."""

import tracemalloc

import numpy as np
import pyarrow as pa

from martkit.llm import passages


def words(letter, n):
    return [f"{letter}{k}" for k in range(n)]


def test_factors_occur_word_for_word_in_their_sources(documents):
    w = words("w", 14)
    texts = {1: [*w[:13], "x", *w[1:], *words("s", 20)], 2: [*w, "end"], 3: ["go", *words("s", 20), *w[:13], "x", *w[1:5]],
             4: words("s", 12)}
    rows = {r.doc_id: r for r in passages.cut_repeated_passages(
        documents([(k, " ".join(t)) for k, t in texts.items()])).collect()}
    assert [r.n_removed for _, r in sorted(rows.items())] == [0, 14, 38, 0]
    assert [(f.first, f.words, f.source, f.place) for f in rows[2].factors] == [(0, 13, 1, 0), (1, 13, 1, 14)]
    for n, row in rows.items():
        for f in row.factors:
            assert f.source < n and f.words >= 13
            assert texts[n][f.first:f.first + f.words] == texts[f.source][f.place:f.place + f.words]


def test_texts_that_share_an_id_lose_only_their_own_repeats(documents):
    common, other = " ".join(words("c", 15)), " ".join(words("o", 30))
    rows = passages.cut_repeated_passages(documents(
        [(1, common), (2, f"{common} tail"), (2, other), (None, f"{common} tail"), (None, f"a {other}"), (None, None),
         (2, f"{common} tail")])).collect()
    assert sorted((r.doc_id or 9, r.text or "") for r in rows) == [
        (1, common), (2, other), (2, "tail"), (2, "tail"), (9, ""), (9, ""), (9, "a ")]


def test_settled_rows_pass_through_batch_by_batch():
    kinds = [("block", pa.int32()), ("hashes", pa.binary()), ("part", pa.int32()),
             *((name, pa.binary()) for name in passages.FOUND_TYPES)]
    read = []

    def batches():
        for part in range(3):
            read.append(part)
            yield pa.RecordBatch.from_pylist([{"block": -1, "part": part}], pa.schema(kinds))

    found = passages._looked_up(parts=3)(batches())
    assert next(found).column("part").to_pylist() == [0] and read == [0]
    assert [batch.column("part").to_pylist() for batch in found] == [[1], [2]]


def batches_of(texts):
    return [pa.record_batch({"doc": pa.array([k], pa.int64()), "text": [text]}) for k, text in enumerate(texts)]


def test_settling_holds_little_more_than_the_windows_and_sends_them_in_small_batches():
    texts = [" ".join(map(str, range(k, k + 50_000))) for k in range(0, 1_000_000, 50_000)]
    settle, sizes = passages._settled(13, blocks=40, parts=4), []
    tracemalloc.start()
    for batch in settle(batches_of(texts)):
        sizes.append(batch.nbytes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) > 19_000_000 and max(sizes) < 6_000_000
    assert peak < 70_000_000


def test_repeats_are_the_same_however_many_windows_are_sorted_at_once(monkeypatch):
    kinds = {"hashes": np.uint64, **passages.FOUND_TYPES}

    def found():
        """Every repeated window, from settling two tasks and looking up what they send."""
        sent = [b for task in (batches_of(texts), batches_of(texts[::-1])) for b in passages._settled(3, 2, 3)(task)]
        rows = pa.Table.from_batches(sent).sort_by("block").to_batches()
        return sorted((row["part"], *window) for b in passages._looked_up(3)(rows) for row in b.to_pylist()
                      for window in zip(*(passages._unpacked(row[n], kinds[n]).tolist() for n in passages.FOUND_TYPES)))

    texts = [" ".join(words("w", n)) for n in (9, 30, 20, 40)]
    whole = found()
    monkeypatch.setattr(passages, "SORTED_WINDOWS", 7)
    monkeypatch.setattr(passages, "SENT_BYTES", 50)
    assert len(whole) > 80 and found() == whole
