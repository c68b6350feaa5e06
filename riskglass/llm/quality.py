"""Line-level quality filtering: drop failing lines and reject documents that lose too much text.

All operations are per-row SQL expressions, so no shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    WORD_PATTERN,
    compute_once,
    let,
    lines,
    null_to_empty,
    pack_rows,
    total,
    unpack_rows,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
SEPARATOR_PATTERN = "[|•·»›]| [>/] "
SENTENCE_END_PATTERN = r"""[.!?…]["'’”»)\]]*(?:\s|$)|[。！？؟।]"""
REPEATED_PUNCTUATION_PATTERN = "[!?]{2,}"
REPEAT_WINDOW = 8

# Phrases found in page boilerplate and legal notices, and common link labels.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINK_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line filtering rules and the maximum fraction of text that a document may lose.

    navigation: the line is a link label, or has two or more separators and at least one per
    ``separator_spacing`` characters.
    boilerplate: the line contains one of ``phrases`` and is no longer than ``notice_chars``.
    punctuation: the line has no sentence terminator, or symbols and repeated punctuation such as
    ``!!`` make up more than ``max_noise`` of its characters.
    """

    max_loss: float = 0.4
    max_noise: float = 0.1
    separator_spacing: int = 30
    notice_chars: int = 200
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    link_labels: tuple[str, ...] = LINK_LABELS

    def failure(self, line: Column) -> Column:
        """Return the first rule that the line violates, or null. Blank lines always pass."""

        def apply_rules(length: Column) -> Column:
            is_short = length <= self.notice_chars
            n_separators = F.regexp_count(line, F.lit(SEPARATOR_PATTERN))
            is_menu = n_separators >= F.greatest(
                F.lit(2), length / self.separator_spacing
            )
            is_link = is_short & line.rlike(
                rf"(?iU)^\W*(?:{_build_alternation_pattern(self.link_labels)})\W*$"
            )
            is_notice = is_short & line.rlike(
                rf"(?iU)\b(?:{_build_alternation_pattern(self.phrases)})\b"
            )
            is_noise = (
                _count_chars(line, f"{SYMBOL_PATTERN}|{REPEATED_PUNCTUATION_PATTERN}")
                > self.max_noise * length
            )
            return (
                F.when(~line.rlike(WORD_PATTERN), None)
                .when(is_menu | is_link, "navigation")
                .when(is_notice, "boilerplate")
                .when(is_noise | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
            )

        return let(F.length(line), apply_rules)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, per-rule counts of removed lines, ``lost_share`` and ``kept``.

    Text is split on line feeds. ``lost_share`` is the fraction of line characters removed. A
    document is kept if that is at most ``max_loss`` and at least one word remains, so null or blank
    text is not kept even though it loses nothing. Each row is evaluated independently and in full,
    regardless of id or length. Duplicate rows are preserved, and empty input gives an empty result.
    """

    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.failure(line).alias("rule"))

    def sum_lengths(line_array: Column) -> Column:
        return total(F.transform(line_array, lambda line: F.length(line)))

    def count_violations(rule: str) -> Column:
        return F.size(
            F.filter("judged.rule", lambda failed_rule: failed_rule == rule)
        ).cast("long")

    classified_df = compute_once(
        pack_rows(docs), judged=F.transform(lines("row.text"), classify_line)
    )
    valid_lines = F.filter("judged", lambda line: line["rule"].isNull())["line"]
    total_chars = sum_lengths(F.col("judged.line"))
    clean_text = F.array_join(valid_lines, "\n")
    lost_share = F.zeroifnull(
        F.try_divide(total_chars - sum_lengths(valid_lines), total_chars)
    )
    return unpack_rows(
        classified_df,
        clean_text=clean_text,
        **{f"n_{rule}_lines": count_violations(rule) for rule in RULES},
        lost_share=lost_share,
        kept=(lost_share <= rules.max_loss) & clean_text.rlike(WORD_PATTERN),
    )


def add_text_metrics(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add document-level metrics and a ``base_failed`` flag for short or repetitive text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 8-gram). All are 0 for null or blank text. No rows are added or dropped.
    """

    def compute_word_metrics(tokens: Column) -> Column:
        n_chars = F.length(F.array_join(tokens, ""))
        return F.array(F.size(tokens), n_chars, _count_repeated_words(tokens)).cast(
            "array<bigint>"
        )

    text = null_to_empty("row.text")
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = compute_once(
        pack_rows(docs), counts=let(words(text), compute_word_metrics)
    )
    n_words, word_chars, n_repeat_words = (F.col("counts")[i] for i in range(3))
    return unpack_rows(
        metrics_df,
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=_count_chars(text, SYMBOL_PATTERN).cast("long"),
        n_dup_lines=let(non_blank_lines, _count_duplicates).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=(n_words < min_words)
        | (100 * n_repeat_words > max_repeat_percent * n_words),
    )


def _count_repeated_words(tokens: Column) -> Column:
    def count_repeats(hashes: Column) -> Column:
        return F.when(
            _count_duplicates(hashes) > 0,
            let(_find_duplicate_window_starts(hashes), _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(_hash_windows(tokens), count_repeats)
    ).otherwise(0)


def _hash_windows(tokens: Column) -> Column:
    """Compute a 64-bit hash of each window by combining hashes of n-grams that double in length."""

    def extend_hashes(ngram_hashes: Column, offset: int) -> Column:
        return let(
            ngram_hashes,
            lambda hashes: _zip_with_offset(
                hashes, offset, lambda a, b: F.xxhash64(a, b)
            ),
        )

    ngram_hashes, length = F.transform(tokens, lambda word: F.xxhash64(word)), 1
    while length < REPEAT_WINDOW:
        offset = min(length, REPEAT_WINDOW - length)
        ngram_hashes, length = extend_hashes(ngram_hashes, offset), length + offset
    return ngram_hashes


def _find_duplicate_window_starts(hashes: Column) -> Column:
    """Return duplicate windows' start indices, ascending. Sorting makes equal hashes adjacent."""

    def get_matching_starts(left: Column, right: Column) -> Column:
        return F.when(
            left["hash"] == right["hash"], F.array(left["start"], right["start"])
        )

    indexed = F.transform(
        hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    pairs = let(
        F.sort_array(indexed),
        lambda ordered: _zip_with_offset(ordered, 1, get_matching_starts),
    )
    return F.sort_array(F.flatten(F.array_compact(pairs)))


def _count_covered_words(starts: Column) -> Column:
    gaps = _zip_with_offset(
        starts,
        1,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return total(gaps) + REPEAT_WINDOW


def _zip_with_offset(items: Column, offset: int, combine) -> Column:
    """Combine each item with the item ``offset`` positions later, if one exists."""
    n_pairs = F.size(items) - offset
    return F.zip_with(
        F.slice(items, 1, n_pairs), F.slice(items, offset + 1, n_pairs), combine
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_chars(text: Column, pattern: str) -> Column:
    """Count the characters matched by ``pattern``, which must only match ASCII characters."""
    return F.octet_length(
        F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), "")
    )


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
