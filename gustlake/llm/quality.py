"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text.

Runs in a single pass over the texts without a shuffle. Words are delimited by ASCII whitespace,
and lines by line feeds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustlake.llm.common.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from gustlake.llm.common.tasks import add_columns
from gustlake.llm.common.words import TokenizedTexts, factorize_rows, split_words

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOL_PATTERN = r"[#*$%&|<>]"
# A word that ends a sentence, possibly inside quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…:;؟।۔]["'”’»)\]]*$|[。！？]"""
# A word with repeated punctuation, as in "free!!!" or "***new***".
REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&|<>~^=]{2}"
# A standalone separator between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"^[|>»›·•/]$"
# Link and button labels, matched against whole lines.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

RESULT_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("punctuation_lines", pa.int64()),
        ("navigation_lines", pa.int64()),
        ("boilerplate_lines", pa.int64()),
        ("removed_chars", pa.int64()),
        ("clean_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Ratios are given as percentages.

    A line fails the *punctuation* rule if more than ``max_unfinished`` percent of its words follow
    its last sentence ending, or more than ``max_piled`` percent have repeated punctuation. It is
    *navigation* if it matches a label, or is a list of three or more entries averaging at most
    ``menu_entry_words`` words. It is *boilerplate* if it contains one of the phrases and has at
    most ``boilerplate_words`` words, so that paragraphs discussing those topics are kept.

    A document fails the base check if it has fewer than ``min_words`` words, or if more than
    ``max_repeated`` percent of them are in duplicate n-grams of ``repeat_window`` words. It is also
    rejected if its failed lines contain more than ``max_removed`` percent of its word characters.
    """

    max_unfinished: int = 50
    max_piled: int = 40
    menu_entry_words: int = 3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 10
    repeat_window: int = 5
    max_repeated: int = 20
    max_removed: int = 40


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Replace ``text`` with ``clean_text`` and add quality metrics and the ``kept`` flag.

    ``word_chars`` counts the code points in words, and ``removed_chars`` counts those in failed
    lines. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. A line that fails
    several rules is counted for each, and blank lines never fail.

    Rows are evaluated independently, so duplicate rows get the same result and other columns may be
    null. A null or empty text has zero counts and fails the base check. A ratio exactly at its
    threshold passes.
    """
    return add_columns(
        docs,
        "text",
        partial(_evaluate_quality, rules=rules),
        RESULT_SCHEMA,
        keep_source=False,
    )


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _has_phrase(
    lines: pa.Array, phrases: tuple[str, ...], pattern_template: str
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(lines), bool)
    return _matches(
        lines, "(?i)" + pattern_template.format("|".join(map(re.escape, phrases)))
    )


def _check_line_rules(
    lines: pa.Array, words: TokenizedTexts, rules: QualityRules
) -> list[np.ndarray]:
    """Return per-line failure masks for the punctuation, navigation and boilerplate rules."""
    word_ids = words.ids
    word_counts = words.ids.lengths

    def match_words(pattern: str) -> np.ndarray:
        return _matches(words.vocabulary.view(pa.string()), pattern)[word_ids.values]

    sentence_ends = np.concatenate(
        ([0], np.flatnonzero(match_words(SENTENCE_END_PATTERN)) + 1)
    )
    last_sentence_end = sentence_ends[
        np.searchsorted(sentence_ends, word_ids.offsets[1:], "right") - 1
    ]
    trailing_word_counts = np.minimum(
        word_ids.offsets[1:] - last_sentence_end, word_counts
    )
    fails_punctuation = (
        100 * trailing_word_counts > rules.max_unfinished * word_counts
    ) | (
        100 * word_ids.sums(match_words(REPEATED_PUNCTUATION_PATTERN))
        > rules.max_piled * word_counts
    )

    separator_counts = word_ids.sums(match_words(MENU_SEPARATOR_PATTERN))
    is_menu = (separator_counts >= 2) & (
        word_counts - separator_counts
        <= rules.menu_entry_words * (separator_counts + 1)
    )
    is_navigation = is_menu | _has_phrase(
        lines, rules.navigation_labels, r"^[^\pL\pN]*({})[^\pL\pN]*$"
    )

    is_boilerplate = word_counts <= rules.boilerplate_words
    short_lines = lines.filter(is_boilerplate)
    is_boilerplate[is_boilerplate] = _has_phrase(
        short_lines, rules.boilerplate_phrases, r"\b({})\b"
    )
    return [fails_punctuation, is_navigation, is_boilerplate]


def _count_duplicate_lines(
    lines: pa.Array, lines_by_doc: RaggedArray, has_words: np.ndarray
) -> np.ndarray:
    line_ids = lines.dictionary_encode().indices.to_numpy()
    non_blank_lines = RaggedArray.of_owned(
        line_ids[has_words], lines_by_doc.owners[has_words], len(lines_by_doc)
    )
    return non_blank_lines.lengths - non_blank_lines.distinct().lengths


def _count_repeated_words(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - ngram_size + 1, 0)
    )
    ngram_words = [words.values[starts + offset] for offset in range(ngram_size)]
    ngram_ids = factorize_rows([words.owners[starts], *ngram_words])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return words.sums(is_repeated)


def _evaluate_quality(
    texts: pa.Array, rules: QualityRules
) -> list[pa.Array | np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    lines_by_doc = RaggedArray(
        np.arange(len(lines)), lengths_to_offsets(line_lists.value_lengths().to_numpy())
    )
    words = split_words(lines)
    vocabulary = words.vocabulary.view(pa.string())
    words_by_doc = RaggedArray(
        words.ids.values, words.ids.offsets[lines_by_doc.offsets]
    )

    failure_masks = _check_line_rules(lines, words, rules)
    line_failed = np.logical_or.reduce(failure_masks)
    line_chars = words.ids.sums(pc.utf8_length(vocabulary).to_numpy()[words.ids.values])
    word_chars = lines_by_doc.sums(line_chars)
    removed_chars = lines_by_doc.sums(line_chars * line_failed)
    valid_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lines_by_doc.sums(~line_failed)), lines.filter(~line_failed)
    )

    n_words = words_by_doc.lengths
    symbol_counts = pc.count_substring_regex(vocabulary, SYMBOL_PATTERN).to_numpy()
    n_repeat_words = _count_repeated_words(words_by_doc, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated * n_words
    )
    return [
        n_words,
        word_chars,
        words_by_doc.sums(symbol_counts[words_by_doc.values]),
        _count_duplicate_lines(lines, lines_by_doc, words.ids.lengths > 0),
        n_repeat_words,
        base_failed,
        ~base_failed & (100 * removed_chars <= rules.max_removed * word_chars),
        *map(lines_by_doc.sums, failure_masks),
        removed_chars,
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    ]
