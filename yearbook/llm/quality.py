"""Quality filtering: remove non-prose lines, then assess each document by how much was removed.

Everything is computed per row with built-in Spark functions, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from yearbook.llm.documents import (
    WORD_PATTERN,
    covered_length,
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    with_text,
    word_count,
    words,
)

LINE_FAILURE_REASONS = ("boilerplate", "navigation", "punctuation")

# Phrases from legal footers and consent banners, in English, German, French and Spanish.
BOILERPLATE_PATTERN = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados"
    "|privacy policy|datenschutzerklärung|politique de confidentialité|política de privacidad"
    "|terms of (?:use|service)|cookie (?:policy|settings)|(?:uses?|use of|accept(?: all)?) cookies"
    r"|enable javascript|subscribe to our newsletter|lorem ipsum|^\s*+(?:copyright )?©"
)
# Link and button labels, which match only when they make up the whole line.
NAVIGATION_LABELS = (
    "home|menu|search|share|(?:log|sign) ?(?:in|out|up)|(?:next|previous) (?:page|post)"
    r"|(?:read|learn|show) more|click here|back to top|skip to (?:main )?content|page \d+ of \d+"
)
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR = r"[|›·•]| [>/] "
_PUNCTUATION_RUN = r"[#*$%&|<>!?=~^]{2,}+"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Patterns and thresholds for the quality rules; ratios are given as percentages.

    A non-blank line fails with the first of these reasons that applies:

    - ``boilerplate``: it has a ``boilerplate`` phrase and at most ``max_boilerplate_chars``
      characters;
    - ``navigation``: it is one of the ``navigation_labels``, or its menu separator count exceeds
      ``max_separator_percent`` of its word count;
    - ``punctuation``: no sentence ends in its last ``max_unfinished_chars`` characters, or its
      count of punctuation runs such as ``!!`` and ``###`` exceeds ``max_piled_percent`` of its
      word count.

    A document is rejected if failed lines account for more than ``max_lost_percent`` of its
    characters (excluding newlines), if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by repeated n-grams of ``repeat_window`` words.
    """

    boilerplate: str = BOILERPLATE_PATTERN
    max_boilerplate_chars: int = 200
    navigation_labels: str = NAVIGATION_LABELS
    max_separator_percent: int = 15
    max_unfinished_chars: int = 120
    max_piled_percent: int = 25
    max_lost_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality statistics, the cleaned text and a pass/fail flag to each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    original text, and ``base_failed`` flags text that is too short or repetitive. The line rules
    produce ``clean_text``, one ``n_<rule>_lines`` count per rule, and ``lost_share``. ``kept`` is
    the overall result; a ratio exactly at its threshold passes.

    A null or blank text has zero counts, has nothing removed and fails as too short. Each row is
    assessed only on its full text, regardless of its ID or any duplicate rows. Output columns
    overwrite input columns with the same names, and an empty input gives an empty result.
    """
    return with_struct_fields(docs, _assess_text(null_to_empty(), rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `assess_quality`, with the input columns and failed lines removed."""
    assessment_col = unique_column_name(docs, "verdict")
    assessed = with_struct_fields(
        docs, struct(_assess_text(null_to_empty(), rules).alias(assessment_col))
    )
    passing_docs = assessed.filter(col(assessment_col).kept)
    return with_text(passing_docs, col(assessment_col).clean_text).drop(assessment_col)


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def build_assessment(features: Column) -> Column:
        word_stats, lines = features.base, features.lines
        base_failed = (word_stats.n_words < rules.min_words) | (
            100 * word_stats.n_repeat_words
            > rules.max_repeat_percent * word_stats.n_words
        )
        removed_chars = _count_characters(
            F.filter(lines, lambda line: line.fault.isNotNull())
        )
        total_chars = _count_characters(lines)
        clean_text = array_join(
            F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
        )
        return struct(
            word_stats.n_words.alias("n_words"),
            word_stats.word_chars.alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(lines.text).alias("n_dup_lines"),
            word_stats.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * removed_chars <= rules.max_lost_percent * total_chars)
            ).alias("kept"),
            *[
                _count_occurrences(lines.fault, reason).alias(f"n_{reason}_lines")
                for reason in LINE_FAILURE_REASONS
            ],
            coalesce(try_divide(removed_chars, total_chars), lit(0.0)).alias(
                "lost_share"
            ),
            clean_text.alias("clean_text"),
        )

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("text"), _first_failed_line_rule(line, rules).alias("fault")
        )

    word_stats = let(
        words(text),
        lambda doc_words: _compute_word_statistics(doc_words, rules.repeat_window),
    )
    lines = transform(split(text, "\n"), classify_line)
    return let(struct(word_stats.alias("base"), lines.alias("lines")), build_assessment)


def _first_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line fails, or null if it passes or is blank."""

    def exceeds_match_ratio(pattern: str, max_percent: int) -> Column:
        over_limit = 100.0 * regexp_count(
            line, lit(pattern)
        ) > max_percent * word_count(line)
        return when(line.rlike(pattern), over_limit).otherwise(False)

    is_short = length(line) <= rules.max_boilerplate_chars
    is_nav_label = line.rlike(rf"(?i)^\P{{L}}*+(?:{rules.navigation_labels})\P{{L}}*+$")
    has_sentence_end = right(rtrim(line), lit(rules.max_unfinished_chars)).rlike(
        _SENTENCE_END
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_short & line.rlike(f"(?iu)(?<![a-z])(?:{rules.boilerplate})"),
            "boilerplate",
        )
        .when(
            is_nav_label
            | exceeds_match_ratio(_MENU_SEPARATOR, rules.max_separator_percent),
            "navigation",
        )
        .when(
            ~has_sentence_end
            | exceeds_match_ratio(_PUNCTUATION_RUN, rules.max_piled_percent),
            "punctuation",
        )
    )


def _compute_word_statistics(doc_words: Column, width: int) -> Column:
    ngrams = transform(
        sequence(lit(1), size(doc_words) - width + 1),
        lambda start: array_join(F.slice(doc_words, start, width), " "),
    )
    n_repeat_words = let(
        ngrams, lambda values: covered_length(_find_duplicate_positions(values), width)
    )
    return struct(
        size(doc_words).cast("long").alias("n_words"),
        length(array_join(doc_words, "")).cast("long").alias("word_chars"),
        when(size(doc_words) > width, n_repeat_words)
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _find_duplicate_positions(values: Column) -> Column:
    """Return the positions of values that occur more than once, by sorting to make them adjacent."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_equal_neighbour(entry: Column, i: Column) -> Column:
            return entry.value.isin(
                get(sorted_entries, i - 1).value, get(sorted_entries, i + 1).value
            )

        return F.filter(sorted_entries, has_equal_neighbour).position

    entries = transform(
        values, lambda v, i: struct(v.alias("value"), i.alias("position"))
    )
    has_duplicates = size(array_distinct(values)) < size(values)
    return when(
        has_duplicates, let(sort_array(entries), find_adjacent_duplicates)
    ).otherwise(array())


def _count_duplicate_lines(lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    return let(
        non_blank_lines, lambda values: size(values) - size(array_distinct(values))
    ).cast("long")


def _count_characters(lines: Column) -> Column:
    return length(array_join(lines.text, "")).cast("long")


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")
