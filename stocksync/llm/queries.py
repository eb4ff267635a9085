"""Jobs over whole corpus tables; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.llm.collocations import mine_collocations
from stocksync.llm.decontamination import with_benchmark_matches
from stocksync.llm.fingerprints import compare_with_edits
from stocksync.llm.html_text import extract_text
from stocksync.llm.language import identify_language, train_language_model
from stocksync.llm.ngram_join import near_duplicate_components
from stocksync.llm.packing import pack_documents
from stocksync.llm.quality import judge_quality
from stocksync.llm.token_files import read_token_files, write_token_files
from stocksync.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model
from stocksync.llm.url_filter import judge_urls
from stocksync.llm.warc import read_archives, write_archives
from stocksync.session import new_run_dir
from stocksync.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# A document is toxic from this probability on.
TOXIC_FROM = 0.3


def held_out() -> Column:
    """A quarter of the documents, by checksum of ``doc_id``, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def corpus_toxicity_model(docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A toxicity model from the labelled documents that aren't held out."""
    return train_toxicity_model(docs, read_table(docs.sparkSession, tables_dir, "labels").where(~held_out()))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_language(F.col("text"), train_language_model(docs.where(~held_out())), spark)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark: its words, those hit, and the items."""
    found = with_benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("found.matches.item_id"), lambda item: item.isNotNull())))
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.matches",
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity_score(F.col("text"), corpus_toxicity_model(docs, tables_dir), spark)
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and check them as read back."""
    index = write_token_files(
        read_table(spark, tables_dir, "documents"), new_run_dir(spark, "token-ids"), vocabulary_file("word_bpe_49k.json")
    )
    return read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list their records as read back."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "web-archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or refuse every document by its quality; documents labelled good and not held out are the trusted ones."""
    trusted = read_table(spark, tables_dir, "labels").where((F.col("quality") == 1) & ~held_out())
    return judge_quality(read_table(spark, tables_dir, "documents"), trusted)


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
