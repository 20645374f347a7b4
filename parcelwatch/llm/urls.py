"""Verdicts on URLs: host and path rules, then gradient-boosted trees.

A rule decides its host, all subdomains and all paths below its own; of several
rules the longest decides.  Trees trained on labelled URLs judge the rest by
what the URL looks like.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Host and path suffixes share so many slots, which bounds the tables of their statistics.
_SUFFIX_SLOTS = 1 << 14
FEATURES = (
    *("host_length", "path_length", "query_length", "depth", "host_labels", "host_digits", "path_digits"),
    *("hyphens", "parameters", "has_fragment", "entropy", "longest_label", "domain_blocked", "ending_blocked"),
)


@dataclass(frozen=True)
class UrlRule:
    """`host/path`; the host may be a suffix such as `org`."""

    pattern: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        own, _, below = self.pattern.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith("/" + below)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; empty for null or a text without `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _A_TO_Z, _A_TO_Z.lower()), part(2)


def decide(rules: tuple[UrlRule, ...], host: Column, path: Column) -> tuple[Column, Column]:
    """Pattern and verdict (allow or block) of the longest rule that fits; null if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule.pattern))
    pick = lambda value: F.coalesce(*(F.when(rule.fits(host, path), F.lit(value(rule))) for rule in ordered), F.lit(None).cast("string"))
    return pick(lambda rule: rule.pattern), pick(lambda rule: "allow" if rule.allow else "block")


def _entropy(text: Column) -> Column:
    """Bits for each character, from the characters' own shares."""
    letters = F.array_sort(F.split(text, ""))

    def bits(sorted_letters: Column) -> Column:
        size = F.size(sorted_letters)
        ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | (F.get(sorted_letters, i) != F.get(sorted_letters, i - 1)))
        share = lambda e, i: (F.get(e, i) - F.when(i > 0, F.get(e, i - 1)).otherwise(0)) / size
        return F.get(F.transform(F.array(ends), lambda e: F.aggregate(F.transform(e, lambda _, i: -share(e, i) * F.log2(share(e, i))), F.lit(0.0), lambda a, b: a + b)), F.lit(0))

    return F.when(F.char_length(text) > 0, F.get(F.transform(F.array(letters), bits), F.lit(0))).otherwise(0.0)


def lexical(urls: DataFrame, url: str = "url") -> DataFrame:
    """urls with host, path and the lexical features; null URLs count as empty ones."""
    host, path = host_and_path(F.col(url).cast("string"))
    found = urls.withColumns({"host": host, "path": path})
    text, host, path = F.coalesce(F.col(url).cast("string"), F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    number = lambda value: value.cast("double")
    slot = lambda suffix: F.pmod(F.xxhash64(suffix), F.lit(_SUFFIX_SLOTS))
    share = lambda pattern, whole: F.regexp_count(whole, F.lit(pattern)) / F.greatest(F.char_length(whole), F.lit(1))
    return found.withColumns(
        {
            "host_length": number(F.char_length(host)),
            "path_length": number(F.char_length(path)),
            "query_length": number(F.char_length(query)),
            "depth": number(F.regexp_count(path, F.lit("/[^/]"))),
            "host_labels": number(F.size(F.split(host, r"\."))),
            "host_digits": share("[0-9]", host),
            "path_digits": share("[0-9]", path),
            "hyphens": number(F.regexp_count(host, F.lit("-"))),
            "parameters": number(F.regexp_count(query, F.lit("[^&=]+="))),
            "has_fragment": number(text.contains("#").cast("int")),
            "entropy": _entropy(F.concat(host, path)),
            "longest_label": F.array_max(F.transform(F.split(host, r"[.-]"), lambda label: F.char_length(label))).cast("double"),
            "_domain": slot(F.substring_index(host, ".", -1)),
            "_ending": slot(F.regexp_extract(path, r"(\.[A-Za-z0-9]{1,5}|/)\z", 1)),
        }
    )


@dataclass
class UrlModel:
    """Trees and the share of blocked URLs for each slot of host and path suffixes; without trees, one verdict for all."""

    trees: object | None
    suffixes: dict[str, DataFrame]
    usual: float

    def _described(self, rows: DataFrame) -> DataFrame:
        for name, table in self.suffixes.items():
            rows = rows.join(F.broadcast(table), f"_{name}", "left").withColumn(f"{name}_blocked", F.coalesce(f"{name}_blocked", F.lit(self.usual)))
        return rows

    def score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """urls with host, path and block_score, the probability (0 to 1) that a URL is to be blocked."""
        kept = [c for c in urls.columns if c not in ("host", "path", "block_score")]
        rows = lexical(urls.select(F.struct(*map(F.col, kept)).alias("_row"), F.col(url).alias("_url")), "_url")
        if self.trees is None:
            return rows.select("_row.*", "host", "path", F.lit(self.usual).alias("block_score"))
        rows = self.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(self._described(rows)))
        return rows.select("_row.*", "host", "path", vector_to_array("probability")[1].alias("block_score"))


def fit_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked", sample_rows: int = 20000, trees: int = 15, depth: int = 4) -> UrlModel:
    """A model from URLs with a label of 0 (allow) or 1 (block).

    Suffix statistics come from all labelled URLs, the trees from about
    sample_rows of them.  Other labels are left out; if only one label is left,
    all URLs get it, and without any label all are allowed.
    """
    rows = lexical(labelled.select(F.col(url).alias("_url"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)"), "_url")
    n, blocked = rows.agg(F.count("*"), F.sum("_label")).first()
    usual = (blocked or 0) / max(n, 1)
    if usual in (0.0, 1.0):
        return UrlModel(None, {}, usual)
    smooth = (F.sum("_label") + F.lit(10 * usual)) / (F.count("*") + 10)
    model = UrlModel(None, {name: rows.groupBy(f"_{name}").agg(smooth.alias(f"{name}_blocked")) for name in ("domain", "ending")}, usual)
    share = int((1 << 30) * min(1.0, sample_rows / n))
    sample = model._described(rows.where(F.pmod(F.xxhash64("_url"), F.lit(1 << 30)) < share)).select("_label", *FEATURES).cache()
    learner = GBTClassifier(labelCol="_label", featuresCol="_features", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7)
    model.trees = learner.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(sample))
    sample.unpersist()
    return model
