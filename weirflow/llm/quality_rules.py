"""Rule-based quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All logic uses per-row column expressions, so it needs no shuffle and no Python worker.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once, bind_once
from weirflow.llm.columns import restore_input_row, pack_input_row, words_of

# Navigation link labels, matched against the whole line.
MENU_LINES = (
    "skip to content",
    "back to top",
    "read more",
    "next page",
    "previous page",
    "log in",
    "sign up",
)
# Phrases that identify boilerplate website notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "punctuation", "boilerplate")

_SYMBOLS = "#*$%&|<>"
_NOISY_MARKS = _SYMBOLS + "!?=~^{}"
_MENU_SEPARATORS = "|>»›•·"
# These characters make up most of a line and never count as marks, so stripping them first speeds up counting.
_PLAIN_TEXT_PATTERN = f"[{string.ascii_letters} .,]+"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""
_REPEAT_WIDTH = 5
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails ``navigation`` if it matches one of ``menu_lines``, or has three or more delimited items averaging
    at most ``max_menu_item_words`` words. It fails ``punctuation`` if it has fewer than ``min_unpunctuated_words``
    words and no terminal punctuation, or if noisy marks exceed both ``tolerated_marks`` and ``max_mark_share``.
    It fails ``boilerplate`` if it has at most ``max_notice_words`` words and contains one of ``notice_phrases``,
    or has at least ``min_repeated_line_words`` words and duplicates an earlier line.
    """

    menu_lines: Sequence[str] = MENU_LINES
    max_menu_item_words: int = 3
    min_unpunctuated_words: int = 4
    tolerated_marks: int = 3
    max_mark_share: float = 0.15
    notice_phrases: Sequence[str] = NOTICE_PHRASES
    max_notice_words: int = 30
    min_repeated_line_words: int = 4
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to every row.

    Metrics computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by repeated five-word windows).
    ``base_failed`` flags too few words or too much repetition. ``n_<rule>_lines`` counts removed lines by the
    first rule they failed, and ``lost_share`` is the fraction of characters removed.

    Blank lines are always retained, so text that passes every rule is unchanged. Null and empty texts have
    zero-valued metrics, are left unchanged and are rejected. Each row, including duplicates, is evaluated
    independently. Other columns pass through unless an output column has the same name.
    """
    text, words, lines, line_results = map(F.col, ("text", "words", "lines", "judged"))
    parsed_df = with_columns_evaluated_once(
        pack_input_row(docs, "text"), lines=F.split(F.coalesce(text, F.lit("")), "\n")
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        line_words=F.transform(lines, words_of),
        line_marks=F.transform(
            lines, lambda line: F.regexp_replace(line, _PLAIN_TEXT_PATTERN, "")
        ),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, words=F.flatten("line_words"), judged=_evaluate_line_rules(rules)
    ).drop("line_words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(F.concat_ws("", "line_marks"), _SYMBOLS),
        "n_dup_lines": bind_once(
            F.filter(lines, lambda line: line.rlike(r"\S")), _count_duplicates
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_df = with_columns_evaluated_once(
        parsed_df, **{name: value.cast("bigint") for name, value in metrics.items()}
    )
    failure_counts = {
        f"n_{rule}_lines": _count_rule_failures(line_results, rule)
        for rule in LINE_RULES
    }
    filtered_text = F.array_join(
        F.filter(line_results, lambda result: result["broken"].isNull())["line"], "\n"
    )
    cleaned_df = with_columns_evaluated_once(
        metrics_df, clean_text=F.when(text.isNotNull(), filtered_text), **failure_counts
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flagged_df = cleaned_df.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "lost_share": F.coalesce(
                1 - F.try_divide(F.length("clean_text"), F.length(text)), F.lit(0.0)
            ),
        }
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    )
    return restore_input_row(
        flagged_df,
        *metrics,
        "base_failed",
        "kept",
        *failure_counts,
        "lost_share",
        "clean_text",
    )


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_rule_failures(line_results: Column, rule: str) -> Column:
    return F.size(F.filter(line_results, lambda result: result["broken"] == rule)).cast(
        "bigint"
    )


def _evaluate_line_rules(rules: QualityRules) -> Column:
    """Return each ``line`` in order with its first failed rule (``broken``). Sorting finds duplicates in O(n log n)."""
    indexed_lines = F.transform(
        "lines",
        lambda line, position: F.struct(line.alias("line"), position.alias("place")),
    )

    def evaluate_lines(sorted_lines: Column) -> Column:
        def evaluate_line(entry: Column, index: Column) -> Column:
            line, position = entry["line"], entry["place"]
            is_duplicate = F.get(sorted_lines, index - 1)["line"].eqNullSafe(line)
            n_words = F.size(F.get("line_words", position))
            marks = F.get("line_marks", position)
            failed_rule = _find_first_failed_rule(
                line, n_words, marks, is_duplicate, rules
            )
            return F.struct(
                position.alias("place"), line.alias("line"), failed_rule.alias("broken")
            )

        return F.sort_array(F.transform(sorted_lines, evaluate_line))

    return bind_once(F.sort_array(indexed_lines), evaluate_lines)


def _find_first_failed_rule(
    line: Column,
    n_words: Column,
    marks: Column,
    is_duplicate: Column,
    rules: QualityRules,
) -> Column:
    is_short = n_words <= rules.max_notice_words
    n_separators = _count_characters(marks, _MENU_SEPARATORS)
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)
    )
    is_link = is_short & F.lower(F.btrim(line, F.lit(" \t\r.…»›>"))).isin(
        list(rules.menu_lines)
    )
    is_fragment = (n_words < rules.min_unpunctuated_words) & ~line.rlike(
        _SENTENCE_END_PATTERN
    )
    n_noisy_marks = _count_characters(marks, _NOISY_MARKS)
    is_noisy = (n_noisy_marks > rules.tolerated_marks) & (
        n_noisy_marks > rules.max_mark_share * F.length(line)
    )
    is_notice = is_short & bind_once(
        F.lower(line),
        lambda lowercase_line: reduce(
            or_, map(lowercase_line.contains, rules.notice_phrases), F.lit(False)
        ),
    )
    return (
        F.when(n_words == 0, F.lit(None))
        .when(is_menu | is_link, "navigation")
        .when(is_fragment | is_noisy, "punctuation")
        .when(
            is_notice | (is_duplicate & (n_words >= rules.min_repeated_line_words)),
            "boilerplate",
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting integer keys (a window's hash with its start offset in the low bits) eliminates most windows. The
    remaining candidates are compared by their words to rule out hash collisions.
    """
    n_windows = F.size(words) - _REPEAT_WIDTH + 1
    start_mask = (1 << _START_BITS) - 1

    def build_window_keys(hashes: Column) -> Column:
        def build_key(start: Column) -> Column:
            shifted = (
                F.shiftright(hashes[start + offset], offset)
                for offset in range(_REPEAT_WIDTH)
            )
            window_hash = reduce(lambda left, right: left.bitwiseXOR(right), shifted)
            return F.shiftleft(window_hash, _START_BITS).bitwiseOR(start)

        return F.transform(F.sequence(F.lit(0), n_windows - 1), build_key)

    def get_window(key: Column) -> Column:
        start = key.bitwiseAND(start_mask).cast("int")
        window_text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_REPEAT_WIDTH))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_REPEAT_WIDTH)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_window_keys
    )
    candidate_keys = _find_duplicate_entries(
        keys, lambda key: F.shiftright(key, _START_BITS)
    )
    repeated_windows = _find_duplicate_entries(
        F.transform(candidate_keys, get_window), lambda entry: entry["words"]
    )
    return F.when(
        n_windows > 1,
        bind_once(F.sort_array(repeated_windows["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries whose key occurs more than once. ``key_fn`` must extract an entry's leading sort key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            previous_key, next_key = (
                key_fn(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (previous_key == key_fn(entry)) | (next_key == key_fn(entry))

        return F.filter(sorted_entries, has_duplicate)

    return bind_once(F.sort_array(entries), select_duplicates)
