"""From raw documents to token ids: a pipeline of corpus preparation steps.

Texts without a recognisable language go, one document of each near-duplicate group stays,
documents that repeat test items go, and what is left is encoded. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_bpe import encode_texts
from tablewright.llm.decontaminate import drop_leaks
from tablewright.llm.languages import UNKNOWN, label_languages, learn_languages
from tablewright.llm.simhash import keep_one_each
from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language that the labelled documents teach."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = plain.columns[docs.columns.index("text")]
    labelled = label_languages(plain, learn_languages(docs), text)
    return labelled.filter(F.col("lang_pred") != UNKNOWN).select(*plain.columns).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the token ids of each text."""
    return encode_texts(docs, keep=["doc_id"])


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("test items", without_test_items),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
