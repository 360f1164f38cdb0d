"""Small tables with odd rows, each compared with a plain computation of the same result."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.llm import (addresses, decontamination, language, neighbours, packing, passages, shards,
                         toxicity, warc)

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(17)
    words = [f"{a}{b}" for a in "kmprst" for b in ("a", "e", "io", "un")]
    shared = [[draw.choice(words) for _ in range(n)] for n in (13, 14, 30)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, " ".join(words * 300)), (5, "One"), (60, "É é  é")]
    for k in range(6, 40):
        text = [draw.choice(words) + str(draw.randrange(50)) for _ in range(draw.randrange(60))]
        rows.append((k, "\n ".join([*text, *draw.choice(shared), *text[:5]])))
    return [*rows, (70, rows[-1][1])]


def test_passages_match_a_scan_in_id_order(documents, texts):
    found = passages.cut_repeated_passages(documents(texts).withColumn("part", F.lit("x"))).collect()
    first, rows = {}, {r.doc_id: r for r in found}
    for n, text in sorted(texts, key=lambda r: r[0]):
        words = SPLIT.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), n) < n:
                gone[k:k + 13] = [True] * 13
        assert SPLIT.findall(rows[n].text or "") == [w for w, g in zip(words, gone) if not g]
        assert (rows[n].n_words, rows[n].n_removed, rows[n].part) == (len(words), sum(gone), "x")
        assert (rows[n].text == text) if not any(gone) else all(f.source < n for f in rows[n].factors)


def test_packing_keeps_every_token_and_overfills_nothing(documents, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(TOKENIZER)
    texts = [*texts, (90, "A <|endoftext|> b <|EndOfText|>")]
    rows = packing.packed_documents(documents(texts), TOKENIZER, 64).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == {n: [*model.encode(t or "", add_special_tokens=False).ids, 0] for n, t in texts}
    for parts in places.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    room = []  # best-fit decreasing, one piece after the other
    for n in sorted((r.length for r in rows), reverse=True):
        best = min((r for r in room if r >= n), default=None)
        if best is not None:
            room.remove(best)
        room.append((64 if best is None else best) - n)
    assert len(places) == len(room)


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    many = [(k, t and f"{t} {k // 2}") for k, (_, t) in enumerate(texts * 12)] + [(9000 + k, "same " * 40) for k in range(900)]
    rows = shards.assign_shards(documents(many), 4).collect()
    size, slots, together = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        together[r.text].add(r.shard)
    assert len(rows) == len(many) and set(size) == {0, 1, 2, 3}
    assert max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in together.values()) <= 3  # groups that outgrow a quarter of a shard


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>x</p>"), (2, "http://b/ c\n", "<p>x</p>"), (3, None, None), (4, "u", ""),
             (-5, "http://e/", "WARC/1.1\r\n\r\n\r\né"), (6, "http://f/", "<p>x</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    first = {2: 1, 6: 1, 4: 3}
    for n, _, html in pages:
        html = (html or "").encode()
        assert rows[n].refers_to == first.get(n)
        assert rows[n].record_type == ("revisit" if n in first else "response")
        assert rows[n].payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert rows[n].payload is None if n in first else bytes(rows[n].payload) == html
    assert len(rows) == len(pages)


def test_block_decisions_reach_aliases_but_not_allowed_classes(spark):
    pages = spark.createDataFrame([
        (1, "https://spam.example.com/de/1", '<link rel="canonical" href="https://copy.net/x">'),
        (2, "http://copy.net/x/?utm_source=a#b", None), (3, "http://good.org/1", '<meta http-equiv="refresh" content="0; url=/2">'),
        (4, "HTTP://Shop.COM/de/", '<link href="http://good.org/1" rel=canonical>'), (5, "http://mirror.net/y",
         '<link rel="canonical" href="//good.org/2">'), (6, None, None), (7, "no address", ""), (8, "http://xorg/", "")],
        "page_id long, url string, html string")
    rows = {r.page_id: r for r in addresses.judge_addresses(pages, addresses.page_links(pages)).collect()}
    assert {n: (r.rule, r.verdict) for n, r in rows.items()} == {
        1: ("com/de/", "block"), 2: (None, "block"), 3: ("org/", "allow"), 4: ("com/de/", "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert (rows[4].host, rows[4].path, rows[6].host) == ("shop.com", "/de/", "")


def test_rules_reach_pages_through_targets_that_are_no_pages(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://copy.net/1", link("http://example.org/es/1")), (2, "http://copy.net/2", link("http://shop.com/de/2")),
        (3, "http://copy.net/3", link("http://www.shop.com/de/2")), (4, "http://shop.com/de/4", link("http://good.org/4")),
        (5, "http://copy.net/5", link("http://good.org/4"))], "page_id long, url string, html string")
    found = addresses.judge_addresses(pages, addresses.page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_benchmark_items_are_found_whole_and_edited(spark, documents):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(40)]
    edited = [w if k % 6 else word() for k, w in enumerate(item)]
    rows = [(1, " ".join([*(word() for _ in range(90)), *item, word()])), (2, " ".join(edited).upper() + "."),
            (3, " ".join(word() for _ in range(200))), (4, " ".join(item[:9])), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(documents(rows), benchmark).collect()}
    assert set(found) == {1, 2} and found[1].score == 1 and 0.6 < found[2].score < 1
    assert (found[1].first_word, found[1].last_word) == (90, 129)


def test_edited_copies_with_one_intact_run_are_found(spark, documents):
    import numpy as np

    item = [f"w{k}" for k in range(15)]
    edits = [(6, {2}), (6, {3}), (7, {2, 6}), (8, {3, 7}), (15, {2, 5, 8, 11})]
    benchmark = spark.createDataFrame([(n, " ".join(f"{n}{w}" for w in item[:n])) for n in (6, 7, 8, 15)],
                                      "item_id long, text string")
    rows = [(k, " ".join(["before", *(f"new{w}" if j in gone else f"{n}{w}" for j, w in enumerate(item[:n])), "after"]))
            for k, (n, gone) in enumerate(edits)]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_text(documents(rows), benchmark).collect()}
    assert found == {(k, n) for k, (n, _) in enumerate(edits)}
    draw = np.random.default_rng(6)
    for _ in range(300):
        a, b = draw.integers(0, 12, 9), draw.integers(0, 12, draw.integers(1, 20))
        assert decontamination.align(a, b)[0] <= decontamination.highest_score(a, b)


def test_neighbours_match_brute_force(spark):
    import numpy as np

    draw = np.random.default_rng(4)
    x = draw.standard_normal((3000, 16)) * draw.uniform(0.5, 1.5, (3000, 1))
    x[100:900] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for n in range(0, 3000, 20):
        score = (x * x[n]).sum(1)
        score[n] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(found[n]))
    assert len(found) == 150 and all(len(v) == 20 for v in found.values()) and hits >= 0.9 * 3000


def test_neighbours_are_found_among_many_lists(spark):
    import numpy as np
    import pyarrow as pa

    # Without clusters, true neighbours are spread over many of the 150 lists.
    x = np.random.default_rng(5).standard_normal((60_000, 64))
    x /= np.sqrt((x * x).sum(1))[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 200 == 0).collect():
        found[r.query_id].add(r.vec_id)
    score = x[::200] @ x.T
    score[np.arange(300), np.arange(0, len(x), 200)] = -np.inf
    true = score.argpartition(-20, 1)[:, -20:]
    recall = sum(len(found[200 * k] & set(t.tolist())) for k, t in enumerate(true)) / true.size
    assert recall >= 0.9, recall


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    draw = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["str", "engo", "ux", "ilp"]}
    rows = [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "12 %", None), (502, "", "bb"), (503, "жщ " * 60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") < 80).collect()}
    assert all(found[n].lang_pred == lang and found[n].accepted for n, _, lang in rows[:120])
    assert all(found[n].lang_pred == "und" and found[n].score == 0 for n in (500, 501, 502))
    assert not any(found[n].accepted for n in (500, 501, 502, 503))


def test_disguised_words_are_restored_and_scored(spark):
    # Invented texts; "grumbel" stands for an insult.
    draw = random.Random(3)
    plain = ["house", "river", "stone", "garden", "winter", "summer", "letter", "music"]
    rows = [(k, " ".join([*draw.choices(plain, k=20), *(["grumbel"] * (k % 4 == 0))])) for k in range(200)]
    hidden = {300: "gru3mbel".replace("3", "") + " river", 301: "river grumb3l stone", 302: "g r u m b e l river",
              303: "grummmmbel house", 304: "river stone", 305: None, 306: ""}
    docs = spark.createDataFrame([*rows, *hidden.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert all(score[n] >= 0.5 for n in (300, 301, 302, 303)), score
    assert all(score[n] < 0.5 for n in (304, 305, 306)) and len(score) == 207


def test_words_disguised_at_the_end_or_by_signs_alone_are_restored(spark):
    # Invented texts; "grumbel" and "toss" stand for insults.
    draw = random.Random(3)
    plain = ["house", "river", "stone", "garden", "winter", "summer", "letter", "music", "a", "you"]
    rows = [(k, " ".join([*draw.choices(plain, k=20), *(["grumbel", "toss"][k % 8 // 4:][:1] * (k % 4 == 0))]))
            for k in range(400)]
    hidden = {500: "river grumbe1", 501: "+0$$ river", 502: "you a g r u m b e l", 503: "stone to$$"}
    clean = {600: "river! (stone 2055", 601: "a river"}
    docs = spark.createDataFrame([*rows, *hidden.items(), *clean.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert all(score[n] >= 0.5 for n in hidden) and all(score[n] < 0.5 for n in clean), {
        n: score[n] for n in (*hidden, *clean)}


def test_empty_tables(spark, documents):
    empty = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (passages.cut_repeated_passages(empty), packing.packed_documents(empty, TOKENIZER),
                   shards.assign_shards(empty, 3), decontamination.find_benchmark_text(empty, benchmark),
                   addresses.judge_addresses(pages, addresses.page_links(pages)),
                   neighbours.nearest_neighbours(vectors, F.lit(True)),
                   language.identify_languages(empty, F.lit(True)),
                   toxicity.score_toxicity(empty, labels, F.lit(True))):
        assert result.count() == 0
