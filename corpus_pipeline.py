"""The corpus pipeline: from raw documents to packed training sequences.

STAGES are applied in order.  Each takes (spark, docs, tables_dir) and works on
all that the one before kept; its result is written as Parquet and read again,
so a lost executor costs one stage at most.  All stages but the last return the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import decontamination, language, near_duplicates, packing, repeated_passages
from parcelwatch.session import fresh_dir


#: Least language score of a document that stays.  Texts of one or two common words reach 0.15; other scripts and noise stay below 0.1.
RECOGNISED = 0.1


def _beside_text(docs: DataFrame) -> DataFrame:
    """text and, as `_doc`, all other columns, which no operator then takes for its own."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"))


def _as_before(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of docs again, some of them anew."""
    return found.select(*((F.col("text") if c == "text" else new.get(c, F.col(f"_doc.`{c}`"))).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null, have no letter or look like none of them go."""
    judged = language.identify(_beside_text(docs), language.fit_language(docs))
    return _as_before(judged.where((F.col("lang_pred") != "und") & (F.col("score") >= RECOGNISED)), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 35 words that occur more than once; documents of which nothing is left go."""
    left = repeated_passages.remove_repeats(_beside_text(docs)).where("n_words = 0 or n_removed < n_words")
    kind = dict(docs.dtypes).get("n_chars", "long")
    return _as_before(left, docs, n_chars=F.char_length("text").cast(kind))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't hold passages of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens; TOKENIZER_DIR holds the vocabulary."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_repeats", without_repeats),
    ("without_benchmarks", without_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of tables_dir; every stage's result is kept in the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(at := fresh_dir(spark, name))
        docs = spark.read.parquet(at)
    return docs
