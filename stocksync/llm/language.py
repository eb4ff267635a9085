"""Language identification: known words first, character n-grams for the rest.

Training counts words per language in labelled documents.  A known word speaks
for each language by its log frequency there.  An unseen word is judged by its
character n-grams, the longest that are known: four letters, then three, two
and one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksync.session import new_run_dir

LONGEST_NGRAM = 4
UNDETERMINED = "und"
PREDICTION = "struct<lang:string,score:double>"
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_CACHE_WORDS = 150_000


@dataclass(frozen=True)
class LanguageModel:
    """``votes[terms[t]]`` is what term ``t`` says for each language, as log probabilities.

    N-grams are held as they stand in `` word ``; whole words have no blanks around them.
    """

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    votes: np.ndarray


def train_language_model(
    docs: DataFrame, docs_per_language: int = 1_000, max_words: int = 50_000, max_ngrams: int = 50_000
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``docs_per_language`` documents each.

    Rows without text or language are ignored.  The sample is drawn by a hash
    of ``doc_id``, so it is the same in every run; the model keeps the most
    frequent ``max_words`` words and ``max_ngrams`` n-grams.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    folder = new_run_dir(docs.sparkSession, "language-words")
    (
        labelled.where(drawn)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))).alias("term"))
        .groupBy("lang", "term").count().write.parquet(folder)
    )
    words = docs.sparkSession.read.parquet(folder)
    padded, size = F.concat(F.lit(" "), "term", F.lit(" ")), F.length("term") + 2
    ngrams = words.select(
        "lang", "count",
        F.explode(F.flatten(F.array(*[
            F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))), lambda at, n=n: F.substring(padded, at, n))
            for n in range(1, LONGEST_NGRAM + 1)
        ]))).alias("term"),
    )
    word_ids, word_votes = _most_frequent(words, languages, max_words)
    ngram_ids, ngram_votes = _most_frequent(ngrams, languages, max_ngrams)
    return LanguageModel(
        languages, word_ids, {term: len(word_ids) + i for term, i in ngram_ids.items()}, np.concatenate([word_votes, ngram_votes])
    )


def _most_frequent(terms: DataFrame, languages: list[str], limit: int) -> tuple[dict[str, int], np.ndarray]:
    """Rows of the model for the ``limit`` most frequent terms."""
    counts = [F.sum(F.when(F.col("lang") == lang, F.col("count")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    table = terms.groupBy("term").agg(F.sum("count").alias("n"), *counts)
    rows = table.orderBy(F.desc("n"), "term").limit(limit).drop("n").collect()
    if not rows:
        return {}, np.zeros((0, len(languages)))
    seen = np.array([row[1:] for row in rows], float)
    rate = np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * len(rows)))
    return {row.term: i for i, row in enumerate(rows)}, rate - np.logaddexp.reduce(rate, axis=1, keepdims=True)


class _Votes:
    """Votes of words, kept by word while a task runs."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.concatenate([model.votes, np.zeros((_CACHE_WORDS, len(model.languages)))])
        self.rows: dict[str, int] = dict(model.words)

    def _backed_off(self, word: str) -> np.ndarray:
        padded, ngrams = f" {word} ", self.model.ngrams
        for n in range(LONGEST_NGRAM, 0, -1):
            known = [ngrams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in ngrams]
            if known:
                return self.model.votes[known].mean(axis=0)
        return np.full(len(self.model.languages), -np.log(len(self.model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        """Summed votes of a text's words."""
        rows, total = self.rows, np.zeros(len(self.model.languages))
        for at in range(0, len(words), _CACHE_WORDS // 2):
            part = words[at : at + _CACHE_WORDS // 2]
            new = [word for word in set(part) if word not in rows]
            if len(rows) + len(new) > len(self.model.words) + _CACHE_WORDS:
                self.rows = rows = dict(self.model.words)
                new = [word for word in set(part) if word not in rows]
            for word in new:
                row = len(self.model.votes) + len(rows) - len(self.model.words)
                self.table[row], rows[word] = self._backed_off(word), row
            total += self.table[[rows[word] for word in part]].sum(axis=0)
        return total


_VOTES: dict[str, _Votes] = {}


def identify_language(text: Column, model: LanguageModel, spark, evidence_words: int = 30) -> Column:
    """``struct<lang, score>`` for a text: its likeliest language and how sure that is (0 to 1).

    A null text or one without letters is ``und`` with score 0, as is any text
    if nothing was learned.  Ties go to the first language by name.  The score
    is the probability that ``evidence_words`` words like the text's average
    one would give, so that length alone doesn't make it certain.
    """
    shared = spark.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        if name not in _VOTES:
            _VOTES.clear()
            _VOTES[name] = _Votes(shared.value)
        votes, languages, scores = _VOTES[name], [], []
        for text in texts:
            words = _WORDS.findall((text.as_py() or "").lower()) if votes.model.languages else []
            if not words:
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = votes.of(words)
            total *= min(len(words), evidence_words) / len(words)
            best = int(total.argmax())
            languages.append(votes.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text.cast("string"))
