"""Near-duplicates against all pairs compared one by one."""

import random
import re

from martkit.llm.components import connected_components
from martkit.llm.neardup import near_duplicates


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def classes(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    links += [(1000 + k, 1001 + k) for k in range(60)] + [(5, 5), (2000, 2000)]
    found = connected_components(spark.createDataFrame([*links, (None, 4)], "a long, b long"))
    expected = classes(links, {n for link in links for n in link})
    assert {r.node: r.component for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_classes_match_all_pairs(documents):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "ONE two"),
            (906, "É x y"), (907, "é x y"), (908, "a b c"), (909, "a b c a b c a b c")]
    for base in range(12):
        text = [draw.choice(words) for _ in range(120)]
        for copy in range(9):
            edited = [draw.choice(words) if draw.random() < 0.004 * copy else w for w in text]
            rows.append((base * 20 + copy, " ".join(edited)))
    rows.append((910, rows[-1][1]))
    draw.shuffle(rows)
    sets = {n: shingles(text) for n, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = classes(links, sets)
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        n: (len(sets[n]), expected[n], expected[n] == n) for n in sets}
    assert len(found) == len(rows)


def test_groups_cut_into_blocks_keep_every_link(documents, monkeypatch):
    monkeypatch.setattr("martkit.llm.neardup.LIST_LIMIT", 5)
    monkeypatch.setattr("martkit.llm.neardup.FAMILY_LIMIT", 900)
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join([*words[:k], "other", *words[k + 1:]])) for k in range(40)]
    found = near_duplicates(documents(rows)).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 40


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
