import random
import re
from collections import Counter

import numpy as np
import pytest

from stocksync.llm.collocations import count_pairs, mine_collocations


def plain_collocations(rows, min_count, best):
    """The result by its definition, phrase by phrase."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    f[lang or "und", tuple(words[at : at + size])] += 1
    candidates = {key: a for key, a in f.items() if a >= min_count and len(key[1]) > 1}
    kept = []
    for (lang, phrase), a in candidates.items():
        inside = any(
            other == lang and len(longer) > len(phrase) and 100 * b >= 80 * a
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            for (other, longer), b in candidates.items()
        )
        if not inside:
            cuts = [(f[lang, phrase[:k]], f[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            kept.append((lang, -score, -a, " ".join(phrase).encode(), *cuts[k]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(kept):
        place[lang] += 1
        if place[lang] <= best:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["Ärger", "ä", "a b", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    out = [("en", None), (None, ""), ("de", " \t\n"), ("en", "w0 w0 w0 w0 w0 w0"), ("en", "x.y,z;x:y!z?x\x0by\x0cz\rx")]
    for i in range(300):
        text = "".join(rng.choices(words, weights)[0] + rng.choice(["  ", " ", " ", " ", "\t", ". ", ", ", "\n"]) for _ in range(rng.randint(1, 60)))
        out.append((("en", "en", "de", None)[i % 4], text))
    return out + [("und", "new york city hall"), *[("de", "new york city hall tower")] * 12]


@pytest.mark.parametrize("numbered", [1 << 18, 9, 1])
def test_equals_brute_force(spark, rows, numbered):
    docs = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n int").repartition(5)
    got = sorted(map(tuple, mine_collocations(docs, min_count=10, best=40, numbered=numbered, batch_chars=3_000).collect()))
    assert got == plain_collocations(rows, 10, 40)
    assert len({row[0] for row in got}) == 3


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 20_000), 5_000) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    for bits in (2, 5, 10):
        cells, n = count_pairs(left, right, bits)
        assert dict(zip(zip((cells >> 24).tolist(), (cells & 0xFFFFFF).tolist(), strict=True), n.tolist(), strict=True)) == want


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
