"""Text statistics for quality filtering, computed over each full text with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.binding import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def with_statistics(
    docs: DataFrame, count_cols: tuple[str, ...] = COUNT_COLUMNS
) -> DataFrame:
    """Add count columns for ``text``, replacing columns with the same names. Requires no shuffle.

    Words are delimited by ASCII whitespace. All counts are zero for a null or empty text.

    - ``n_words``, ``word_chars``: words, and their total length in code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: symbols, uppercase letters and digits.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed.words, parsed.lines
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(columns[name].cast("bigint").alias(name) for name in count_cols)
        )

    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return docs.drop(*count_cols).select(
        "*", F.inline(F.transform(F.array(parsed), compute_counts))
    )


def fails_base_rules() -> Column:
    """Return whether a text is too short or too repetitive for further quality checks."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. Sorting makes duplicates adjacent in O(n log n)."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(ngram_text.alias("spelling"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous, following = (
                F.get(ngrams, index + offset).spelling for offset in (-1, 1)
            )
            return (ngram.spelling == previous) | (ngram.spelling == following)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)
