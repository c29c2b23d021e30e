"""Statistics of whole texts from built-in functions, for quality rules and labellers.

Words are runs of anything but the space and the five ASCII control characters
from tab to carriage return. A NULL text has the statistics of an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

WINDOW = 5
SYMBOLS = r"#*$%\&|<>"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def count_characters(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text has; none of them may be special in a character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def count_capitals(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"\P{Lu}+", ""))


def count_next_same(items: str) -> Column:
    """Items of an array column that equal the one before them."""
    return F.size(F.filter(items, lambda item, i: item == F.get(items, i - 1)))


def word_statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and seven counts for every row, repeated and NULL ids included.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words`` (words
    in windows of five words that occur at least twice in the text);
    ``n_upper`` (capital letters); ``n_next_same`` (words equal to the one before).

    Windows are compared by 64-bit hashes. Only where a text repeats one are
    they sorted within the row: equal neighbours are the repeated windows, and
    the words under them are counted once. The counts are written to the
    checkpoint folder, so that a filter on them doesn't count anew.
    """
    checkpoint_dir(documents.sparkSession)
    read = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = read.select(
        "doc_id",
        F.length(F.array_join(words(F.col("text")), "")).alias("word_chars"),
        count_characters(F.col("text"), SYMBOLS).alias("n_symbols"),
        count_capitals(F.col("text")).alias("n_upper"),
        lines.alias("lines"),
        F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))
    windows = split.select(
        "doc_id", "word_chars", "n_symbols", "n_upper",
        F.size("hashes").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count_next_same("hashes").alias("n_next_same"),
        F.when(F.size("hashes") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), window)).alias("windows"),
    )
    in_order = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("start"))))
    ordered = windows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order)).drop("windows")
    near = lambda i: F.get("sorted", i)["window"]
    repeated = F.filter("sorted", lambda w, i: F.coalesce((w["window"] == near(i - 1)) | (w["window"] == near(i + 1)), F.lit(False)))
    starts = ordered.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["start"]))).drop("sorted")
    covered = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    n_repeat_words = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    counts = starts.withColumn("n_repeat_words", n_repeat_words)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_next_same")
    return counts.select("doc_id", *(F.col(name).cast("long").alias(name) for name in names)).checkpoint()
