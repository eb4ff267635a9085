"""Stages of the corpus pipeline on real documents with odd rows put among them."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from stocksync.sources.tables import read_table
from tests.helpers import spark_rows, tables_dir

ODD = 10_000_000  # ids from here on belong to rows made up for these tests


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The given tables; documents with texts missing, empty, repeated, slightly changed and taken from the benchmark."""
    given, root = tables_dir("sf0.001"), tmp_path_factory.mktemp("tables")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{given}/{name}.parquet", root)
    docs = read_table(spark, given, "documents")
    item = read_table(spark, given, "benchmark").where("size(split(text, ' ')) >= 12").orderBy("item_id").first().text
    long = " ".join(f"harbour{i} lantern{i}" for i in range(200))
    rows = [(ODD, None), (ODD + 1, ""), (ODD + 2, long), (ODD + 2, long), (ODD + 3, long + " end"), (ODD + 4, f"Before. {item} After.")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("made up"), "n_chars": F.length("text").cast("long")}
    )
    docs.unionByName(odd.select(docs.columns)).write.parquet(f"{root}/documents.parquet")
    return str(root)


def odd_ids(docs):
    return sorted(row.doc_id - ODD for row in docs.where(F.col("doc_id") >= ODD).collect())


def test_toxic_documents_go(spark, tables):
    given = tables_dir("sf0.01")  # enough labels to learn from
    docs = read_table(spark, given, "documents").union(read_table(spark, tables, "documents").where(F.col("doc_id") >= ODD))
    kept = pipeline.drop_toxic(spark, docs, given)
    assert kept.columns == docs.columns and odd_ids(kept) == [0, 1, 2, 2, 3, 4]
    ids = {row.doc_id for row in kept.select("doc_id").collect()}
    labels = read_table(spark, given, "labels").where("toxic is not null").join(docs, "doc_id").collect()
    stayed = {toxic: [row.doc_id in ids for row in labels if row.toxic == toxic] for toxic in (0, 1)}
    assert sum(stayed[0]) >= 0.95 * len(stayed[0]) and sum(stayed[1]) <= 0.2 * len(stayed[1])


def test_documents_without_letters_have_no_language(spark, tables):
    docs = read_table(spark, tables, "documents")
    kept = pipeline.drop_unknown_language(spark, docs, tables)
    assert kept.columns == docs.columns and not {0, 1} & set(odd_ids(kept))
    given = F.col("doc_id") < ODD
    assert kept.where(given).count() >= 0.98 * docs.where(given & F.col("text").rlike(r"\p{L}")).count()


def test_one_of_near_and_equal_documents_stays(spark, tables):
    docs = read_table(spark, tables, "documents")
    kept = pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns and odd_ids(kept) == [0, 1, 2, 4]


def test_benchmark_text_goes(spark, tables):
    docs = read_table(spark, tables, "documents")
    kept = pipeline.drop_benchmark_text(spark, docs, tables)
    assert kept.columns == docs.columns and odd_ids(kept) == [0, 1, 2, 2, 3]


def test_packing_keeps_every_row(spark, tables):
    docs = read_table(spark, tables, "documents")
    pieces = pipeline.pack(spark, docs, tables)
    ends = pieces.where("start + length = doc_tokens").select("doc_id")
    assert spark_rows(ends) == spark_rows(docs.select("doc_id"))


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_no_documents(spark, tables, stage):
    assert stage(spark, read_table(spark, tables, "documents").limit(0), tables).count() == 0
