import random
import re

import numpy as np
import pytest

from stocksync.llm.components import connected_components
from stocksync.llm.ngram_join import linked_rows, near_duplicate_components
from stocksync.llm.shingles import shingle_sets


def plain_shingles(text):
    """Shingle sets by their definition."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=60))
    out = ["", None, "  \n ", "One two", "one TWO", "one two three", "ÄB äb x y z   q", "word " * 500, "word " * 90]
    for _ in range(40):
        own = rng.choices(words, k=rng.randint(5, 400))
        out.append(" ".join(own))
        for _ in range(rng.randint(0, 6)):
            near = list(own)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append("\t".join(near).upper())
    out += [f"{passage} {' '.join(rng.choices(words, k=80))}" for _ in range(60)]
    return out


def test_shingle_sets_match_their_definition(texts):
    got, want = shingle_sets(texts), [plain_shingles(t) for t in texts]
    assert [len(s) for s in got] == [len(s) for s in want]
    for i in range(0, len(texts), 3):
        for j in range(len(texts)):
            assert len(np.intersect1d(got[i], got[j])) == len(want[i] & want[j])


def test_components_equal_brute_force(spark, texts):
    rows = [(1000 - i, t, i) for i, t in enumerate(texts)] + [(5000, texts[10], 0), (5000, texts[10], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").repartition(6)
    sets = {i: plain_shingles(t) for i, t, _ in rows}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    root = roots(sets, linked)
    want = sorted((i, len(sets[i]), root[i]) for i, _, _ in rows)
    assert len(set(root.values())) < len(root) - 20
    for group in (2_000_000, 300):  # the small one cuts groups into parts
        assert sorted(map(tuple, near_duplicate_components(docs, group_shingles=group).collect())) == want
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_linked_rows_follow_chains():
    base = np.arange(100, dtype=np.uint64)
    chain = [base + np.uint64(5 * k) for k in range(30)]
    assert set(linked_rows(chain + [base + np.uint64(10_000)], 80).tolist()) == {0, 30}


def test_connected_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 3)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)]
    root = roots({n for e in edges for n in e}, edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


def test_batches_without_any_words(spark):
    """Null and blank texts that fill whole partitions, beside none and beside some with words."""
    blank = spark.createDataFrame([(i, None if i % 2 else " ") for i in range(40)], "doc_id long, text string").repartition(8)
    words = spark.createDataFrame([(50, "a b c d e f"), (51, "A b c d e f")], "doc_id long, text string")
    for docs, ids in ((blank, {i: i for i in range(40)}), (blank.union(words), {i: i for i in range(40)} | {50: 50, 51: 50})):
        assert {r.doc_id: r.component_id for r in near_duplicate_components(docs).collect()} == ids
