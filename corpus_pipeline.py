"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents its predecessor kept and the
folder of the other tables.  Its result is written as Parquet and read again as
the next stage's documents, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.llm.decontamination import remove_contaminated
from stocksync.llm.language import UNDETERMINED, identify_language, train_language_model
from stocksync.llm.ngram_join import near_duplicate_components
from stocksync.llm.packing import pack_documents
from stocksync.llm.queries import TOXIC_FROM, corpus_toxicity_model, vocabulary_file
from stocksync.llm.toxicity import toxicity_score
from stocksync.session import new_run_dir
from stocksync.sources.tables import read_table

# Below this the language counts as unknown.
LANGUAGE_FROM = 0.5
# Words a packing worker keeps encoded; fewer than by default, as executors still hold what earlier stages needed.
CACHED_WORDS = 500_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are probably not toxic; those without text are not."""
    return docs.where(toxicity_score(F.col("text"), corpus_toxicity_model(docs, sf_dir), spark) < TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters have none."""
    found = identify_language(F.col("text"), train_language_model(docs), spark)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LANGUAGE_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Of rows that are equal in all columns one stays.  Documents without text
    are nobody's duplicates.
    """
    others = near_duplicate_components(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no window of ten words with the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; a document without text is an end mark alone."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), cached_words=CACHED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unknown_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
