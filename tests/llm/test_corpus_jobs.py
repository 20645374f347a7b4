"""Corpus operators against brute force, exact round trips and held-out documents, with odd rows among the input."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelwatch.llm import cotraining, decontamination, language, near_duplicates, packing, ppm, quality_rules, queries, repeated_passages, toxicity, urls
from parcelwatch.llm.text import NOT_ALPHANUMERIC, word_blocks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, block string, n_words long"


def words_of(text):
    return WORDS.findall(text or "")


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, blank, copies, shared passages, non-ASCII spaces, one very long word and one long text."""
    rng = np.random.default_rng(3)
    make = lambda n: " ".join("w%d" % k for k in rng.integers(0, 4000, n))
    passage, long = make(60), make(30000)
    near = make(200).split()
    edited = [*near[:100], "changed", *near[101:]]
    return [None, "", " \n\t ", "a", "a", make(300), make(300) + " " + passage, passage + "\n" + make(80), long, long, " ".join(near), " ".join(edited), "same " * 120, "x" * 50000, "É \u3000\u00a0 b\u2003c  d 'll <|endoftext|>", "tie tie tie"]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i if i != 3 else None, text, "en", "s", len(text or ""), 0.5, "k", "b", 1) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages_equal_brute_force(docs, odd_texts):
    size, texts = 35, [words_of(text) for text in odd_texts]
    seen = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    got = repeated_passages.remove_repeats(docs)
    assert got.columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "n_removed"]
    rows = {row.doc_id: row for row in got.collect()}
    for i, w in enumerate(texts):
        gone = {k for at in range(len(w) - size + 1) if seen[tuple(w[at : at + size])] > 1 for k in range(at, at + size)}
        row = rows[i if i != 3 else None]
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert words_of(row.text) == [x for k, x in enumerate(w) if k not in gone]


def test_near_duplicate_classes(docs):
    got = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert (got[9], got[11], got[4]) == (8, 10, 4)
    assert all(got[i] == i for i in (0, 1, 2, 5, 6, 7, 8, 10, 12, 13, 14, 15))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == {None, *range(16)} - {3, 9, 11}


def test_near_copies_in_a_large_group_equal_brute_force(spark):
    """Made-up copies of one form, too different to be near-copies of most others; each has a partner with three other words."""
    rng, texts = np.random.default_rng(5), []
    for i in range(800):
        at = rng.permutation(np.arange(2, 148, 5))[:6]
        for changed in (at[:3], at):
            texts.append(" ".join(f"new{i}" if k in changed else f"form{k}" for k in range(150)))
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(words_of, texts)]
    number = {x: k for k, x in enumerate(set().union(*shingles))}
    has = np.zeros((len(texts), len(number)), np.float32)
    for row, own in zip(has, shingles):
        row[[number[x] for x in own]] = 1
    common = has @ has.T
    near = common / (has.sum(1)[:, None] + has.sum(1) - common) >= 0.8
    least = np.arange(len(texts))
    while (least != (now := np.where(near, least, len(texts)).min(1))).any():
        least = now
    assert 600 < len(set(least)) < 800
    got = near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in got} == dict(enumerate(least.tolist()))


def test_weighted_signatures_are_unbiased():
    text = lambda pair, counts: " ".join(f"t{k} u{pair} v w x" for k, n in enumerate(counts) for _ in range(n))
    rng = np.random.default_rng(1)
    texts = [text(i // 2, rng.integers(0, 5, 12)) for i in range(800)]
    block = next(word_blocks(pa.array(texts, pa.large_string()), block_bytes=1 << 30))
    found = near_duplicates.signatures(*near_duplicates.shingles(block), len(block))
    assert abs((found[::2] == found[1::2]).mean() - near_duplicates.overlap(block).mean()) < 0.02


def test_packing_round_trip(docs, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, RANKS, open_windows=4).toPandas()
    for i, text in enumerate(odd_texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = pieces[pieces.doc_id.isna() if i == 3 else pieces.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 1024 for _, s in filled)


def test_language_model_base_and_whole_probability(docs, odd_texts, spark):
    got = ppm.score_documents(docs, docs["doc_id"] % 5 == 0).toPandas()
    tokens = [words_of((text or "").lower()) + ["\n"] for text in odd_texts]
    seen = Counter(w for i, t in enumerate(tokens) if i == 3 or i % 5 for w in t)
    total, kinds = sum(seen.values()), len(seen)
    for row in got.itertuples():
        t = tokens[3 if np.isnan(row.doc_id) else int(row.doc_id)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert row.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / (total + kinds + 1)) for w in t)) and row.score < 0


def slow_costs(seen, text):
    """log10 probability of each byte by the definition: longest context first, escapes by the number of kinds, exclusion."""
    pad = "\n" * ppm.DEPTH

    def distribution(context):
        shorter = distribution(context[1:]) if context else np.full(256, 1 / 256)
        counts = np.zeros(256)
        for (before, byte), n in seen.items():
            if before.endswith(context):
                counts[ord(byte)] += n
        if not counts.any():
            return shorter
        kinds, rest = (counts > 0).sum(), np.where(counts > 0, 0, shorter)
        return np.where(counts > 0, counts, kinds * rest / max(rest.sum(), 1e-9)) / (counts.sum() + kinds)

    whole = pad + text
    return [np.log10(distribution(whole[i - ppm.DEPTH : i])[ord(whole[i])]) for i in range(ppm.DEPTH, len(whole))]


def test_running_text_is_scored_as_defined(spark):
    texts = ["the cat sat on the mat", "The  mat sat\n on the", "", "cats", "a cat the hat zzz", None]
    run = ["".join(w + " " for w in words_of((text or "").lower())) + "\n" for text in texts]
    padded = ["\n" * ppm.DEPTH + text for text in run[:4]]
    seen = Counter((text[i - ppm.DEPTH : i], text[i]) for text in padded for i in range(ppm.DEPTH, len(text)))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row.score for row in ppm.score_documents(docs, docs["doc_id"] >= 4).collect()}
    assert got == pytest.approx({i: sum(slow_costs(seen, text)) for i, text in enumerate(run)}, rel=1e-5)
    for nodes in (0, 40):  # strings that tasks don't hold cost the same
        small = {row.doc_id: row.score for row in ppm.score_documents(docs, docs["doc_id"] >= 4, nodes=nodes).collect()}
        assert small == pytest.approx(got, rel=1e-9) and got[0] < 0


def test_shuffled_words_are_less_likely(spark):
    """Ordinary sentences, made from a few patterns, against the same words in another order."""
    rng = np.random.default_rng(2)
    pick = lambda *words: str(rng.choice(words))
    made = [" ".join(f"the {pick('cat', 'dog', 'old man')} {pick('sat on', 'looked at', 'walked to')} a {pick('mat', 'tree', 'river')}." for _ in range(6)) for _ in range(300)]
    mixed = [" ".join(rng.permutation(text.split())) for text in made[:50]]
    docs = spark.createDataFrame([*enumerate(made + mixed)], "doc_id long, text string")
    got = {row.doc_id: row.score for row in ppm.score_documents(docs, (docs["doc_id"] < 50) | (docs["doc_id"] >= 300)).collect()}
    assert all(got[i] > got[300 + i] for i in range(50))


@pytest.mark.parametrize("block_bytes", [32 << 20, 100])
def test_benchmark_matches_equal_brute_force(spark, docs, odd_texts, block_bytes):
    """With and without a benchmark that takes several blocks."""
    long = odd_texts[5].split()
    items = {"1": " ".join(long[10:40]), "2": "W1 other", "3": "", "4": None, "5": "tie tie", "6": " ".join(long[30:60] + long[100:120]), "7": "same " * 20}
    benchmark = spark.createDataFrame([*items.items(), ("5", "tie tie")], "item_id string, text string")
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {k: {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} for k, text in items.items() if (w := cut(text))}
    n_passages = 0
    for row in decontamination.benchmark_matches(docs, benchmark, block_bytes=block_bytes).collect():
        w, hit, passages = cut(odd_texts[3 if row.doc_id is None else row.doc_id]), set(), []
        for key, own in windows.items():
            size = len(next(iter(own)))
            found = [i for i in range(len(w) - size + 1) if tuple(w[i : i + size]) in own]
            hit |= {k for i in found for k in range(i, i + size)}
            for i in found:
                if size == 13 and passages and passages[-1][2] == key and passages[-1][0] + passages[-1][1] == i + 12:
                    passages[-1] = (passages[-1][0], passages[-1][1] + 1, key)
                else:
                    passages.append((i, size, key))
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted({key for _, _, key in passages}))
        assert [tuple(p) for p in row.passages] == sorted(passages)
        n_passages += len(passages)
    assert n_passages > 5
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == docs.count()


def test_quality_rules_equal_brute_force(docs, odd_texts):
    for row in quality_rules.judge(docs).collect():
        text = odd_texts[3 if row.doc_id is None else row.doc_id] or ""
        w = words_of(text)
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and (not row.kept or not row.base_failed)


def test_url_rules_and_odd_urls(spark):
    values = [None, "no scheme", "https://WWW.Example.com/en/1?x=1", "http://a.example.com/en/", "http://example.com.", "s://x.net/es/#a://b", "http://x.org/a b\n/c", "http://x.org/a b\n/c"]
    rows = spark.createDataFrame([(i, v, "h") for i, v in enumerate(values)], "page_id long, url string, host string")
    scored = urls.fit_url_model(rows.selectExpr("url", "page_id % 2 as blocked"), trees=2).score(rows)
    rule, verdict = urls.decide(queries.URL_RULES, scored["host"], scored["path"])
    got = {row.page_id: row for row in scored.select("*", rule.alias("rule"), verdict.alias("verdict")).collect()}
    assert [(got[i].host, got[i].path) for i in (0, 1, 2, 5, 6)] == [("", ""), ("", ""), ("www.example.com", "/en/1"), ("x.net", "/es/"), ("x.org", "/a b\n/c")]
    assert [got[i].rule for i in (2, 3, 4, 5, 6)] == ["www.example.com/en/", "example.com/en/", None, "net/es/", None]
    assert all(0 <= row.block_score <= 1 for row in got.values())
    assert urls.fit_url_model(rows.selectExpr("url", "cast(null as int) as blocked")).score(rows).first().block_score == 0


def test_suffix_statistics_are_joined_without_a_shuffle(spark, capsys):
    """Most hosts end in the same way; their rows must not meet in one task."""
    rows = spark.range(400).selectExpr("concat('http://h', id, if(id % 9 = 0, '.org/a', '.com/b')) as url", "cast(id % 9 = 0 as int) as blocked")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = urls.fit_url_model(rows, trees=2).score(rows)
        scored.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert scored.where("(block_score >= 0.5) != (blocked = 1)").count() == 0
        assert urls.fit_url_model(rows.limit(0)).score(rows.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_quality_of_documents_whose_labels_were_not_seen(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    unseen = labels["doc_id"] % 3 == 0
    found = cotraining.judge_quality(docs, labels.where(~unseen), ["lang", "source"], "n_chars")
    assert found.count() == docs.count()
    both = found.join(labels.where(unseen), "doc_id").toPandas()
    assert len(both) > 50 and ((both.quality == 1) == (both.quality_score >= 0.5)).mean() > 0.9


def test_all_unlabelled_documents_take_part_in_co_training(spark):
    """Made-up features: the surest rows of a pool of 20,000 are found, however it is partitioned."""
    rng = np.random.default_rng(4)
    width = cotraining._TEXT_FEATURES
    x = np.concatenate([rng.normal(size=(20000, width)), rng.integers(0, 64, (20000, 2)), rng.random((20000, 1))], 1).astype(np.float32).astype(float)
    text = cotraining.Logistic(True).fit(x[:500, :width], (x[:500, 0] > 0).astype(int))
    meta = cotraining.Logistic(False).fit(cotraining._spread(x[:500, width:]), (x[:500, -1] > 0.5).astype(int))
    model = cotraining.QualityModel(text, meta)
    pool = spark.createDataFrame(pa.table({"features": pa.array(x.tolist(), pa.list_(pa.float32()))})).repartition(7)
    for view, (rows, labels) in enumerate(cotraining._surest(pool, model, 30, 0.6)):
        logit = model.views(x)[:, view]
        for value, best in ((1, np.sort(logit)[-30:]), (0, np.sort(logit)[:30])):
            assert np.allclose(np.sort(model.views(rows[labels == value])[:, view]), best)


def test_quality_takes_odd_rows(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(None, 1), (5, None), (5, 0)], "doc_id long, quality int")
    scores = [row.quality_score for row in cotraining.judge_quality(docs, labels, ["lang", "key"], "n_chars").collect()]
    assert len(scores) == 16 and all(0 <= s <= 1 for s in scores) and len(set(scores)) > 1
    assert {row.quality_score for row in cotraining.judge_quality(docs, labels.limit(0), ["lang"]).collect()} == {0.5}
    assert cotraining.judge_quality(docs.limit(0), labels, ["lang"]).count() == 0


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = toxicity.Network(3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y, weight = rng.normal(size=(5, 4, toxicity._INPUTS)), np.array([0, 1, 1, 0.0]), np.full(4, 0.25)
    loss = lambda: (weight * (np.logaddexp(0, net.logits(x)) - y * net.logits(x))).sum()
    for name, gradient in net.gradients(x, y, weight).items():
        at = tuple(rng.integers(0, n) for n in net.p[name].shape)
        before = net.p[name][at]
        net.p[name][at] = before + 1e-2
        up = loss()
        net.p[name][at] = before - 1e-2
        assert gradient[at] == pytest.approx((up - loss()) / 2e-2, abs=2e-4)
        net.p[name][at] = before


def test_held_out_accuracy(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    found = queries.predicted_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    toxic = queries.toxicity_scores(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (toxic.toxic == toxic.predicted).mean() > 0.9
    good = queries.quality_scores(spark, sf01).join(labels, "doc_id").toPandas()
    assert ((good.quality == 1) == good.kept).mean() > 0.95


def test_scorers_take_odd_rows_and_empty_tables(docs):
    model = language.fit_language(docs)
    found = {row.doc_id: row for row in language.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 5)] == ["und", "und", "und", "en"]
    texts = pa.array(["you fool " * 9, "good day " * 9] * 20, pa.large_string())
    toxic = toxicity.train_model(texts, np.array([1, 0] * 20), passes=2)
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, toxic).collect()}
    assert len(scores) == 16 and scores[0] == 0 and all(0 <= s <= 1 for s in scores.values())
    none = docs.limit(0)
    assert language.fit_language(none) is None and language.identify(none, None).count() == 0
    for result in (toxicity.score_toxicity(none, toxic), near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), packing.pack_documents(none, RANKS), ppm.score_documents(none, none["doc_id"] == 1)):
        assert result.count() == 0


def test_special_tokens_in_texts_are_one_id():
    tokenizer, encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), packing.load_encoding(RANKS)
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", None, "plain", "", "x<|endoftext|>", "<|endof text|>"]
    got = [ids.tolist() for ids in packing.encode_with_special(encoding, pa.array(texts), packing.SPECIAL)]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts] and len(got[0]) == 4


def test_digests(spark, sf001):
    row = queries.texts_without_repeats(spark, sf001).where("n_removed = 0").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(words_of(text)).encode()).hexdigest()
    assert next(word_blocks(pa.array(["a-b"], pa.large_string()), NOT_ALPHANUMERIC)).counts()[0] == 2
