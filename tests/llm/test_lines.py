"""Repeated lines, compared with a plain count of all lines."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.llm import lines

LOWER = {65 + k: 97 + k for k in range(26)}


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def plain(rows, shortest, documents):
    has = defaultdict(set)
    for n, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest:
                has[key(line)].add(n)
    for n, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(has[key(x)]) < documents or max(has[key(x)]) == n]
        yield n, (len(every), len(every) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("documents_with_it", [2, 3, 5])
def test_lines_match_a_plain_count(documents, documents_with_it):
    draw = random.Random(3)
    shared = [f"shared line {k} \u00c9t\u00e9" for k in range(12)] + ["short", "", "\u3000wide space stays"]
    rows = [(-7, None), (0, ""), (1, "\n\n"), (2, shared[0]), (3, "\n".join(shared[:3] * 400))]
    for n in range(4, 60):
        own = [draw.choice((str.upper, str, "\t{} \r".format))(draw.choice(shared)) for _ in range(draw.randrange(9))]
        rows.append((n * 10**15, "\n".join([*own, f"a line of document {n} alone"])))
    found = lines.drop_repeated_lines(documents(rows).withColumn("gone", F.lit("x")), 10, documents_with_it)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "gone", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == dict(
        plain(rows, 10, documents_with_it))


def test_an_index_remembers_lines_over_merged_runs(spark):
    index = lines.LineIndex(spark, 4)
    for batch in range(7):  # two levels of merged runs
        rows = [(b"always", batch), (f"only {batch}".encode(), batch), (b"odd" if batch % 2 else b"even", batch)]
        index.add(spark.createDataFrame(rows, "digest binary, doc long"))
    found = {bytes(r.digest): r.doc for r in index.repeated(4).collect()}
    index.close()
    assert found == {b"always": 0, b"even": 0}
    assert [len(level) for level in index.levels] == [1, 2]


def test_no_documents_and_repeated_ids(documents):
    assert lines.drop_repeated_lines(documents([])).collect() == []
    rows = lines.drop_repeated_lines(documents([(1, "same"), (1, "same"), (None, "same")]), 2, 3).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in rows) == [(0, "", 1), (1, "same", 0), (1, "same", 0)]


def test_job_returns_digests_of_what_is_kept(spark, tmp_path):
    line = "this line has forty characters or more, surely"
    rows = [(n, f"{line}\n{n}") for n in range(5)] + [(9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in lines.repeated_lines_job(spark, str(tmp_path)).collect()}
    for n, text in [*((n, str(n)) for n in range(4)), (4, f"{line}\n4"), (9, "")]:
        assert found[n].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
