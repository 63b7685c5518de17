"""Line-first quality rules, in Spark's own expressions.

Each line is judged by itself: too much punctuation, navigation, boilerplate or
one word over and over. Failing lines are removed, and a document that loses too
much of its text that way is rejected as a whole. Plain counts over the
document reject what is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
ONE_WORD = r" (\S++) \1 \1 \1 "
# Separators of a menu, and the marks that pair with them in quotations and tags.
SEPARATORS, PAIRED = "|>»›", "<«‹"
# Words that are only symbols, percent and the like after a number aside, and
# words that end or begin with a doubled mark. The last two pair in **emphasis**.
MARKS = "!#$%&*+/;<=>?@\\^_`|~"
MARK = r"[!#$%&*+/;<=>?@\\^_`|~]"
LONE = r"(?<!\S)(?<!\d\s)[#$%&*@\\^|~]++(?!\S)"
ENDING = rf"(?<=[^\s!-/:-@\[-`{{-~])[.,]?+({MARK})\1++(?!\S)"
BEGINNING = rf"(?<!\S)({MARK})\1++(?=[^\s!-/:-@\[-`{{-~])"

# Phrases of page furniture: a short line with one of them is no prose.
BOILERPLATE = ("cookie", "javascript", "lorem ipsum", "all rights reserved", "terms of use", "terms of service",
               "privacy policy", "log in", "sign up", "subscribe", "newsletter", "read more", "click here",
               "licensed under")

WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to
    it inside a function over an array."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of eight words that occur twice or more in
    the array, the first occurrence included. Runs are compared by a hash that
    grows from two words to four and eight."""

    def covered(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            again = F.filter(runs, lambda run, k: F.coalesce(F.get(runs, k - 1)["h"] == run["h"], F.lit(False))
                             | F.coalesce(F.get(runs, k + 1)["h"] == run["h"], F.lit(False)))
            return F.sort_array(F.transform(again, lambda run: run["i"]))

        gaps = let(let(runs, starts), lambda at: F.transform(
            at, lambda start, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - start, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    def count(words: Column) -> Column:
        hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        for step in (2, 4):
            hashes = doubled(hashes, step)
        whole = F.slice(hashes, 1, F.size(words) - (WINDOW - 1))
        return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, let(words, count)).otherwise(0)


def count_of(chars: str, text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def crowded(marks: Column, line: Column, words_per_mark: int) -> Column:
    """Whether a line has three marks or more, and one in so many words."""
    return let(marks, lambda n: (n >= 3) & (n * words_per_mark >= F.size(words_of(line))))


def good_line(line: Column) -> Column:
    """Whether a line reads as prose; blank lines do. Separators and punctuation
    are judged by their share among the words, so a long line may hold many."""
    separators = count_of(SEPARATORS, line) - count_of(PAIRED, line)
    pattern = lambda regex: F.regexp_count(line, F.lit(regex))
    noise = pattern(LONE) + pattern(ENDING) - pattern(BEGINNING)
    short = F.length(line) < 200
    furniture = let(F.lower(line), lambda low: reduce(or_, (low.contains(phrase) for phrase in BOILERPLATE)))
    return ~(line.rlike(ONE_WORD) | crowded(separators, line, 8)
             | (count_of(MARKS, line) >= 3) & crowded(noise, line, 3) | (short & furniture))


def quality_verdicts(docs: DataFrame, *, text_col: str = "text", min_words: int = 20,
                     max_repeated: float = 0.3, max_lost: float = 0.4) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts of the whole text, the
    text left without its failing lines, and the verdicts.

    ``base_failed`` rejects fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated runs of eight. ``kept`` also asks that
    failing lines hold at most ``max_lost`` of the characters. A NULL text counts
    as empty and is rejected. All rows and other columns are kept."""
    text = F.coalesce(text_col, F.lit(""))
    parts = docs.withColumn("quality", F.struct(
        text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines")))
    q = F.col("quality")
    counts = parts.withColumn("quality", F.struct(
        q["text"].alias("text"),
        F.size(q["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(q["words"], "")).cast("long").alias("word_chars"),
        (F.length(q["text"]) - F.length(F.regexp_replace(q["text"], SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(F.filter(q["lines"], lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(q["words"]).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(q["lines"], good_line), "\n").alias("clean_text")))
    failed = (q["n_words"] < min_words) | (q["n_repeat_words"] > max_repeated * q["n_words"])
    lost = F.length(q["text"]) - F.length(q["clean_text"])
    return counts.withColumn("quality", F.struct(
        "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.clean_text", failed.alias("base_failed"),
        (~failed & (lost <= max_lost * F.length(q["text"]))).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs).select("doc_id", "quality.*").drop("clean_text")
