"""Quality rules on the surface of documents, as one Spark projection.

Each rule is a line of a threshold table: a measure and the range in which good
documents lie.  compile_rules() turns the table into column expressions, so all
documents are judged in one pass by Spark's own functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very frequent words of the four languages; good prose has some of them.
STOP_WORDS = (
    *("the", "of", "and", "to", "in", "a", "is", "that"),
    *("der", "die", "und", "den", "das", "mit", "von", "ist"),
    *("de", "la", "le", "les", "et", "des", "un", "une"),
    *("que", "el", "en", "los", "las", "y", "se", "por"),
)


@dataclass(frozen=True)
class Rule:
    """A document is good if low <= measure <= high; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.01),
    Rule("duplicate_line_ratio", high=0.5),
    Rule("upper_case_ratio", high=0.4),
    Rule("same_as_next_ratio", high=0.25),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is computed once for each row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(codes: Column, window: int) -> Column:
    """Number of words in windows that occur twice or more; codes has a hash of each word, window is a power of two."""

    def covered(starts: Column) -> Column:
        """Words under windows that begin at the sorted starts."""
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(hashes: Column) -> Column:
        """Starts of the windows whose hash occurs again; equal hashes are neighbours once sorted."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))),
            lambda x: x["i"],
        )
        return _let(placed, lambda s: F.sort_array(again(s)))

    def all_differ(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) == F.size(hashes)

    def doubled(hashes: Column, span: int) -> Column:
        """Hashes of windows twice as long as those given, which are span words long."""
        pairs = F.slice(hashes, 1, F.greatest(F.size(hashes) - span, F.lit(0)))
        return F.transform(pairs, lambda h, i: F.xxhash64(h, F.get(hashes, i + span)))

    def count(hashes: Column, span: int) -> Column:
        """If no window of span words occurs twice, no longer one does."""
        more = _let(repeats(hashes), covered) if span == window else _let(doubled(hashes, span), lambda h: count(h, 2 * span))
        return more if span == 1 else F.when(all_differ(hashes), F.lit(0).cast("long")).otherwise(more)

    return count(codes, 1)


def _surface(text: Column, repeat_window: int) -> Column:
    """All counts of a text, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    total = lambda found: F.size(found).cast("long")

    def of_codes(codes: Column) -> Column:
        same = F.filter(codes, lambda code, i: code == F.get(codes, i + 1))
        return F.struct(_repeated_words(codes, repeat_window).alias("n_repeat_words"), total(same).alias("n_same_as_next"))

    def of_words(w: Column) -> Column:
        return F.struct(
            total(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            total(F.filter(w, lambda word: word.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words"),
            _let(F.transform(w, lambda word: F.xxhash64(word)), of_codes).alias("codes"),
        )

    return F.struct(
        _let(words, of_words).alias("words"),
        _let(lines, lambda x: F.struct(total(x).alias("n_lines"), (total(x) - total(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_upper"),
    )


def measure(docs: DataFrame, repeat_window: int = 8) -> DataFrame:
    """doc_id with the counts of each text and the ratios that rules refer to.

    A null text counts as an empty one, and ratios of an empty text are 0.
    Columns other than doc_id and text are not read; repeated rows are measured
    each for itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", _surface(text, repeat_window).alias("s"))
    found = found.select("doc_id", "s.words.*", "s.lines.*", "s.n_symbols", "s.n_upper").select("*", "codes.*").drop("codes")
    ratio = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return found.withColumns(
        {
            "mean_word_chars": ratio("word_chars", "n_words"),
            "symbol_ratio": ratio("n_symbols", "n_words"),
            "stop_word_ratio": ratio("n_stop_words", "n_words"),
            "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
            "upper_case_ratio": ratio("n_upper", "word_chars"),
            "same_as_next_ratio": ratio("n_same_as_next", "n_words"),
        }
    )


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures out of range, as an array of names; empty for a good document."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """measure() with base_failed, broken_rules and kept for each document.

    base_failed: fewer than least_words words, or more than most_repeated of
    them in windows that the text repeats.  kept: neither that nor a broken rule.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words"))
    return measure(docs).withColumns({"base_failed": base, "broken_rules": compile_rules(rules)}).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
