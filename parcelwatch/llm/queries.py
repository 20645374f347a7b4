"""Runnable corpus jobs: (spark, tables_dir) -> DataFrame, over documents, pages, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import cotraining, decontamination, fingerprints, language, near_duplicates, packing, ppm, quality_rules, repeated_passages, toxicity, urls, whitening
from parcelwatch.llm.samples import labelled_sample, remainder

#: Rules that a data team has set by hand for the sites of its crawl.
URL_RULES = (
    urls.UrlRule("com/", True),
    urls.UrlRule("example.com/en/", False),
    urls.UrlRule("www.example.com/en/", True),
    urls.UrlRule("net/es/", False),
    urls.UrlRule("net/fr/", False),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _is(key: str, divisor: int, value: int) -> Column:
    """Whether a row belongs to the held-out fold of its key; a null key never does."""
    return F.coalesce(remainder(key, divisor) == value, F.lit(False))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled; URLs without a rule are judged by trees trained on the ruled ones."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    rule, verdict = urls.decide(URL_RULES, F.col("host"), F.col("path"))
    host, path = urls.host_and_path(F.col("url"))
    ruled = pages.withColumns({"host": host, "path": path}).select("url", (verdict == "block").cast("int").alias("blocked"))
    scored = urls.fit_url_model(ruled).score(pages)
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface counts of each document and whether it passes the quality rules."""
    judged = quality_rules.judge(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), ranks)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from the labelled ones by co-training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return cotraining.judge_quality(docs, labels, ["lang", "source"], "n_chars").withColumn("kept", F.col("quality_score") >= 0.5)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document; a seventh of the documents teaches nothing."""
    return ppm.score_documents(_table(spark, tables_dir, "documents"), _is("doc_id", 7, 2))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of the documents teaches nothing."""
    docs, held_out = _table(spark, tables_dir, "documents"), _is("doc_id", 3, 1)
    model = language.fit_language(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text").select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-copies that each document belongs to, named by its least doc_id."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 35 words, and a digest of the words that are left."""
    left = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document; labels of a third of the documents aren't used."""
    docs, held_out = _table(spark, tables_dir, "documents"), _is("doc_id", 3, 1)
    model = toxicity.fit_toxicity(labelled_sample(docs.where(~held_out), _table(spark, tables_dir, "labels"), "toxic", 1500))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of how many, and where."""
    found = decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), decontamination.items_digest().alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"), "passages")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's 32 first principal components, scaled to unit variance, one row for each."""
    white, fit = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    explained = F.get(F.array(*map(F.lit, fit["explained"])).cast("array<double>"), F.col("component") - 1)
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).withColumn("component", F.col("component") + 1)
    return rows.select("vec_id", "component", F.lit(fit["n"]).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(fit["identity_error"]).alias("identity_error"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of nearly equal ones that it belongs to."""
    return fingerprints.similar_fingerprints(_table(spark, tables_dir, "documents"))
