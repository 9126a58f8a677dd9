"""Turn raw documents into token ids for training, in five stages.

    from corpus_pipeline import run
    run(spark, "/data/tables")

Each stage takes (spark, documents, tables_dir) and works on all that its
predecessor kept. Its result is stored as Parquet before the next one starts, so a
lost executor costs only work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm import decontamination, personal_data, pieces, quality, similar_texts
from ballotlens.llm.inputs import corpus_table
from ballotlens.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike trusted ones."""
    ratios = quality.learn_ratios(docs, quality.trusted_documents(spark, tables_dir), "doc_id", "text")
    return quality.keep_good_documents(docs, ratios, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.keep_one_of_each(docs, "doc_id", "text")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold much benchmark text."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, tables_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; the stored length follows the text."""
    clean = personal_data.remove_personal_data(docs, "doc_id", "text")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return pieces.encode_texts(docs, "doc_id", "text", pieces.default_model())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", remove_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the stored result of the last."""
    docs = corpus_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
