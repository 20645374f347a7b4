"""The corpus pipeline stage by stage on made-up documents, with odd rows and columns named like the operators' own."""

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, n_words long, lang_pred string, doc string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two languages of invented words, copies, a shared passage, benchmark text, noise, null and empty texts."""
    rng = np.random.default_rng(8)
    words = {"aa": [a + b for a in "bcdfg" for b in ("alo", "ari", "ano", "ela")], "bb": [a + b for a in "klmnp" for b in ("ung", "ost", "eit", "isch")]}
    write = lambda lang, n: " ".join(f"{rng.choice(words[lang])}{rng.choice(words[lang])}" for _ in range(n))
    passage, item = write("aa", 40), write("bb", 20)
    texts = [write("aa", 80) for _ in range(20)] + [write("bb", 80) for _ in range(20)]
    texts += [texts[0], texts[1] + " alo", write("aa", 60) + " " + passage, passage + " " + write("aa", 60), item + " " + write("bb", 30), item, None, "", "12 345", "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0"]
    lang = ["aa"] * 20 + ["bb"] * 20 + ["aa"] * 4 + ["bb"] * 2 + ["aa"] * 3 + [None]
    rows = [(i if i != 45 else None, text, lang[i], "s", len(text or ""), 0.5, 7, "zz", f"d{i}") for i, text in enumerate(texts)]
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_every_stage_does_its_work_and_keeps_all_columns(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and dict(kept.dtypes) == dict(docs.dtypes)
        assert kept.where("score = 0.5 and n_words = 7 and lang_pred = 'zz'").count() == kept.count()
        kept.write.parquet(at := f"{tables}/{name}")
        docs = spark.read.parquet(at)
        left.append({int(row.doc[1:]) for row in docs.select("doc").collect()})
    clean = set(range(40))
    assert left[0] == clean | {40, 41, 42, 43, 44, 45}  # no null, empty or unknown text
    assert left[1] == left[0] - {40, 41}
    assert left[2] == left[1] and docs.where(F.length("text") != F.col("n_chars")).count() == 0
    assert left[3] == left[2] - {44, 45}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens")).where("not `(sum(length) = max(doc_tokens))`").count() == 0
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == left[3]


def test_empty_tables(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
