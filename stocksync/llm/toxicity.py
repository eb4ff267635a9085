"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Training finds word beginnings that mark toxic documents.  They form a trie;
a Levenshtein automaton runs over it letter by letter, so every word of a text
is compared with all terms at once.  Around each find a window of the text
decides whether it stands in a quotation, and a logistic model weighs finds of
each kind.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksync.session import new_run_dir

# Digits and signs that stand for a letter inside a word belong to it: "id1ot" is one edit from its term.
WORD = r"\p{L}+(?:[0-9@$*]\p{L}+)*"
_WORDS = regex.compile(WORD)
_QUOTES = regex.compile(r"[\"“”„«»]")
SHORTEST_TERM, LONGEST_TERM = 4, 12
FUZZY_FROM = 5  # shorter terms must be spelled right
CONTEXT_CHARS = 80
KINDS = 4  # right or misspelled, outside or inside a quotation
_CACHE_WORDS = 200_000


class LexiconAutomaton:
    """A trie of terms read with at most one edit; accepts words that begin with a term.

    States of the trie and the edits spent are merged into states of one
    deterministic automaton, made when a text first needs them.
    """

    def __init__(self, terms: dict[str, bool]):
        """``terms`` tells for each term whether misspellings count."""
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[int] = [-1]  # edits allowed to a term ending here; -1: none ends
        self._terms: list[str] = [""]
        for term, fuzzy in terms.items():
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._ends.append(-1)
                    self._terms.append(self._terms[node] + letter)
                node = self._children[node][letter]
            self._ends[node] = int(fuzzy and len(term) >= FUZZY_FROM)
        self._ids: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._best: list[tuple[int, str]] = []  # edits and term accepted in a state
        self._next: list[dict[str, int]] = []
        self._dead = self._state(set())
        self._start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        skipped = {(child, 1) for node, edits in reached if edits == 0 for child in self._children[node].values()}
        state = frozenset(reached | skipped)
        if state not in self._ids:
            self._ids[state] = len(self._states)
            self._states.append(state)
            self._best.append(min(((e, self._terms[node]) for node, e in state if e <= self._ends[node]), default=(2, "")))
            self._next.append({})
        return self._ids[state]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[state]:
            children = self._children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in children.values())
        self._next[state][letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> tuple[int, str]:
        """The term nearest to some beginning of the word, after its number of edits; 2 if over one."""
        state, best, steps, dead = self._start, (2, ""), self._next, self._dead
        for letter in word:
            known = steps[state].get(letter)
            state = self._step(state, letter) if known is None else known
            if state == dead:
                break
            if self._best[state] < best:
                best = self._best[state]
                if best[0] == 0:
                    break
        return best


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with whether their misspellings count, and the weights of finds."""

    terms: dict[str, bool] = field(default_factory=dict)
    bias: float = -4.0
    weights: tuple[float, ...] = (0.0,) * KINDS


def _finds(text: str, automaton: LexiconAutomaton, cache: dict[str, int]) -> list[int]:
    """Numbers of finds of each kind in a whole text."""
    lower, counts = text.lower(), [0] * KINDS
    words = _WORDS.findall(lower)
    distinct = set(words)
    new = [word for word in distinct if word not in cache]
    if len(cache) + len(new) > _CACHE_WORDS:
        cache.clear()
        new = distinct
    for word in new:
        cache[word] = automaton.match(word)[0]
    found = {word for word in distinct if cache[word] < 2}
    if found:
        for match in _WORDS.finditer(lower):
            if match[0] in found:
                before = _QUOTES.findall(lower, max(0, match.start() - CONTEXT_CHARS), match.start())
                after = _QUOTES.search(lower, match.end(), match.end() + CONTEXT_CHARS)
                counts[cache[match[0]] + 2 * (len(before) % 2 == 1 and after is not None)] += 1
    return counts


_READY: dict[str, tuple[LexiconAutomaton, dict[str, int]]] = {}


def _find_counts(text: Column, terms: dict[str, bool], spark) -> Column:
    shared = spark.sparkContext.broadcast(terms)
    name = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        if name not in _READY:
            _READY.clear()
            _READY[name] = LexiconAutomaton(shared.value), {}
        return pa.array([_finds(text.as_py() or "", *_READY[name]) for text in texts], pa.list_(pa.int32()))

    return count(text.cast("string"))


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get that of a text without finds."""
    finds = _find_counts(text, model.terms, spark)
    terms = [F.lit(w) * x for w, x in zip(model.weights, _features(finds), strict=True)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.bias))))


def _features(finds: Column) -> list[Column]:
    """Outside and inside quotations: all finds, then the misspelled ones again.

    Misspellings thus weigh as much as the terms until training shows otherwise.
    """
    n = [F.get(finds, kind).cast("double") for kind in range(KINDS)]
    return [F.log1p(x) for x in (n[0] + n[1], n[1], n[2] + n[3], n[3])]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, toxic_docs: int = 4_000, clean_docs: int = 8_000,
    min_evidence: float = 20.0, max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, toxic) of 0 or 1.

    At most ``toxic_docs`` and ``clean_docs`` of each class are used, drawn by a
    hash of their id.  A term needs a log-likelihood ratio of ``min_evidence``.
    Without documents of both classes nothing is found toxic.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "toxicity")
    drawn = [
        labels.where(F.col("toxic") == toxic).select(F.col("doc_id").alias("id"), "toxic")
        .orderBy(F.xxhash64("id"), "id").limit(limit)
        for toxic, limit in ((1, toxic_docs), (0, clean_docs))
    ]
    docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), F.col("doc_id") == F.col("id")).select(
        "doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")
    ).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    sample.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    ).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    terms = _terms(words, sizes, min_evidence, max_terms)

    # A term's misspellings don't count where clean documents hold more such words.
    near, balance = LexiconAutomaton(dict.fromkeys(terms, True)), dict.fromkeys(terms, 0)
    fuzzy = F.get(_find_counts(F.col("word"), dict.fromkeys(terms, True), spark), 1) > 0
    for row in words.where(fuzzy).toLocalIterator():
        balance[near.match(row.word)[1]] += row.bad - row.good
    lexicon = {term: balance[term] >= 0 for term in terms}

    rows = sample.select("toxic", *_features(_find_counts(F.col("text"), lexicon, spark))).collect()
    table = np.array([[float(x) for x in row] for row in rows])
    bias, *weights = _fit(table[:, 1:], table[:, 0])
    return ToxicityModel(lexicon, bias, tuple(weights))


def _terms(words: DataFrame, sizes: dict[int, int], min_evidence: float, max_terms: int) -> list[str]:
    """Beginnings of words that speak for toxicity, each as long as it loses no documents."""
    lengths = F.sequence(F.lit(SHORTEST_TERM), F.least(F.length("word"), F.lit(LONGEST_TERM)))
    stems = (
        words.where(F.length("word") >= SHORTEST_TERM)
        .select(F.explode(F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("term"), "bad", "good")
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    bad, good, share = F.col("bad"), F.col("good"), sizes[1] / (sizes[0] + sizes[1])
    evidence = 2 * sum(
        F.when(n > 0, n * F.log(n / ((bad + good) * expected))).otherwise(0.0)
        for n, expected in ((bad, share), (good, 1 - share))
    )
    clear = stems.where((evidence >= min_evidence) & (bad >= 3 * good)).withColumn("evidence", evidence)
    rows = clear.orderBy(F.desc("evidence"), "term").limit(4 * max_terms).collect()
    counts = {row.term: row.bad for row in rows}
    longer: dict[str, int] = {}
    for term, n in counts.items():
        longer[term[:-1]] = max(n, longer.get(term[:-1], 0))
    kept: set[str] = set()
    for term in sorted(counts, key=len):
        if longer.get(term, 0) < 0.9 * counts[term] and not any(term[:n] in kept for n in range(SHORTEST_TERM, len(term))):
            kept.add(term)
    return sorted(kept, key=lambda term: (-counts[term], term))[:max_terms]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> list[float]:
    """Logistic regression by Newton's method; the penalty keeps unseen kinds at zero."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if math.isclose(np.abs(step).max(), 0, abs_tol=1e-6):
            break
    return w.tolist()
