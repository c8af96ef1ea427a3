"""Line-first quality rules, as DataFrame expressions only.

Each line is judged by itself: too much punctuation, a navigation bar, or boilerplate. Lines that fail
are taken out, and a document that loses too much of its text with them is rejected, as is one that is
very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›·•"
LOUD = "#*$%&<>!=_~^"
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "accept cookies", "enable javascript", "click here", "sign up for our newsletter", "lorem ipsum",
)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_fails(line: Column, max_separators: int = 3, max_loud: float = 0.1) -> Column:
    """Whether a line is navigation, mostly punctuation, or boilerplate."""
    lowered = F.lower(line)
    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate |= lowered.contains(phrase)
    return (_count(line, SEPARATORS) >= max_separators) | (_count(line, LOUD) > max_loud * F.length(line)) | boilerplate


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` or its lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more."""

    def covered(placed: Column) -> Column:
        # In sorted order, equal windows are neighbours.
        same = lambda x, j: F.coalesce(x.h == F.get(placed, j).h, F.lit(False))
        again = F.filter(placed, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(placed, covered))


def _word_counts(words: Column) -> Column:
    window = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    windows = F.slice(F.transform(words, window), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.struct(F.size(words).alias("n_words"), _with(windows, _repeated_words).alias("n_repeat_words"))


def _line_counts(lines: Column) -> Column:
    length = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
    left = F.try_divide(length(F.filter(lines, lambda line: ~line_fails(line))), length(lines))
    return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"), F.coalesce(left, F.lit(0.0)).alias("text_left"))


def verdict(text: Column, min_words: int = 50, max_repeated: float = 0.5, min_left: float = 0.5) -> Column:
    """The counts and the verdict for a text, as one struct.

    Its fields: n_words, word_chars (code points in words), n_symbols, n_dup_lines, n_repeat_words
    (words in three-word windows that occur again in the text), text_left (share of the text in lines
    that pass), base_failed (under ``min_words`` words, or over ``max_repeated`` of them repeated) and
    kept. Windows are compared by 64-bit hashes. A null or empty text has no words and is not kept.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)

    def judge(c: Column) -> Column:
        failed = (c.w.n_words < min_words) | (c.w.n_repeat_words > max_repeated * c.w.n_words)
        counts = {"n_words": c.w.n_words, "word_chars": c.chars, "n_symbols": c.symbols, "n_dup_lines": c.l.n_dup_lines, "n_repeat_words": c.w.n_repeat_words}
        return F.struct(
            *(n.cast("long").alias(name) for name, n in counts.items()),
            c.l.text_left.alias("text_left"), failed.alias("base_failed"), (~failed & (c.l.text_left >= min_left)).alias("kept"),
        )

    chars = F.length(F.translate(text, SPACES, ""))
    parts = F.struct(_with(words, _word_counts).alias("w"), _with(lines, _line_counts).alias("l"), chars.alias("chars"), _count(text, SYMBOLS).alias("symbols"))
    return _with(parts, judge)


def judged(docs: DataFrame) -> DataFrame:
    """Adds the verdict on the column text as the struct column ``rules``, replaced if present.

    Rows are judged one by one, so repeated rows and null ids change nothing.
    """
    return docs.withColumn("rules", verdict(F.col("text")))


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~line_fails(line)), "\n")
