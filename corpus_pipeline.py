"""A training corpus from raw documents, stage by stage.

Documents of poor quality go, one of each group of near duplicates stays, those
that repeat benchmark items go, sources are mixed to their target weights, and
the rest is written as token ids. Each stage's result is stored and read again,
so a lost executor costs a stage's tasks, not the run.

    spark-submit --py-files dataward.zip corpus_pipeline.py <data folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from dataward.llm.decontamination import drop_contaminated
from dataward.llm.mixing import mix_sources
from dataward.llm.near_duplicates import drop_near_duplicates
from dataward.llm.quality import keep_good_documents
from dataward.llm.token_files import token_corpus
from dataward.session import build_session, new_run_dir

#: Documents that share this much of their text add little to a training corpus.
SIMILAR_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, SIMILAR_PERCENT)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_corpus(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus that all stages leave of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{new_run_dir(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).show()
