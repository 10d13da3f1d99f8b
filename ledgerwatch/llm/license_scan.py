"""Detect licence texts and notices using the Dice coefficient over word bigrams.

For bigram sets A and B, Dice = 2 |A and B| / (|A| + |B|). It can reach a threshold t only if each
set is at least t / (2 - t) times the size of the other. This bound prunes templates that are too
large for the document's overlap with all templates, and caps the length of a matching passage.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.license_templates import (
    RESERVED,
    LICENSE_TERMS,
    Template,
    standard_templates,
)
from ledgerwatch.llm.tasks import broadcast_model, map_column, sanitize_text

# A version number and its "v" or "version" prefix are tokenized as one word.
_VERSION_PATTERN = r"(?:v(?:ersion|\.)?\s*+)?\d++(?:\.\d++){0,3}+(?![^\W_])"
_WORD_PATTERN = re.compile(rf"{_VERSION_PATTERN}|[al]?gpl(?=v\d)|[^\W_]+", re.I)
_VERSION_AFFIX_PATTERN = re.compile(
    r"(?<=\0)v(?:ersion|\.)?\s*+(?=[\d.]++\0)|\.0(?=\0)"
)
# Spellings that vary between copies of the same licence.
_SPELLING_VARIANTS = {
    "authoris": "authoriz",
    "https": "http",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
}
_MAX_COPYRIGHT_LINE_DISTANCE = 40
_MATCHES_SCHEMA = "matches array<struct<license string, terms string, dice double, start long, end long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    *,
    min_dice: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages anywhere in each text that fuzzy-match a licence template.

    Matching ignores case, punctuation and line breaks. Returns each row's id, the `license` and
    `dice` of its best match, the most restrictive `terms` of any match, and all `matches`, best
    first, with offsets in code points. When matches overlap, the one with the highest Dice score
    times shared bigram count is kept; ties are broken by licence name. No shuffle is needed.

    A notice without a known version returns just the family, such as `GPL`. "All rights reserved"
    within 40 words of a licence is treated as part of its copyright line, not as a separate match.

    If nothing matches, as with null and empty texts, `matches` is empty and `license`, `dice` and
    `terms` are null. Long texts are not truncated. Rows are processed independently: duplicates are
    preserved, ids may be null, and empty input gives empty output. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, min_dice
    )
    scanner_broadcast = broadcast_model(docs.sparkSession, scanner)

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[scanner_broadcast.value.matches(text) for text in texts.to_pylist()]]

    best_match = F.get("matches", 0)
    return map_column(
        docs, [id_col], sanitize_text(text_col), scan_batch, _MATCHES_SCHEMA
    ).select(
        id_col,
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.get(F.array_intersect(F.lit(list(LICENSE_TERMS)), "matches.terms"), 0).alias(
            "terms"
        ),
        "matches",
    )


def extract_normalised_words(text: str) -> list[str]:
    """Return lowercase alphanumeric words with normalised spelling. `v3.0` becomes `3`."""
    joined = _VERSION_AFFIX_PATTERN.sub(
        "", "\0".join(["", *_WORD_PATTERN.findall(text), ""]).lower()
    )
    for variant, canonical in _SPELLING_VARIANTS.items():
        joined = joined.replace(variant, canonical)
    return joined.split("\0")[1:-1]


class _Passage(NamedTuple):
    """A match spanning bigrams `first` to `last`; `shared` counts its distinct template bigrams."""

    dice: float
    shared: int
    first: int
    last: int
    template: Template


class _LicenseScanner:
    def __init__(self, templates: Iterable[Template], min_dice: float):
        entries = (
            (frozenset(pairwise(extract_normalised_words(template.text))), template)
            for template in templates
        )
        self._templates = sorted(
            (pair for pair in entries if pair[0]), key=lambda pair: len(pair[0])
        )
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - 1e-12
        self._needed = [
            len(bigrams) * self._size_ratio for bigrams, _ in self._templates
        ]
        self._known = frozenset().union(*(bigrams for bigrams, _ in self._templates))

    def matches(self, text: str) -> list[tuple]:
        words = extract_normalised_words(text)
        shared_bigrams = self._known.intersection(pairwise(words))
        eligible_templates = self._templates[
            : bisect_right(self._needed, len(shared_bigrams))
        ]
        candidates = [
            (template_bigrams, template)
            for (template_bigrams, template), min_overlap in zip(
                eligible_templates, self._needed
            )
            if len(template_bigrams & shared_bigrams) >= min_overlap
        ]
        if not candidates:
            return []

        bigrams = list(pairwise(words))
        prev_positions = _find_previous_occurrences(bigrams)
        matches = []
        for template_bigrams, template in candidates:
            passages = self._passages(
                bigrams, prev_positions, template_bigrams, template
            )
            matches += _drop_overlapping_passages(
                sorted(passages, key=lambda p: -p.dice), len(bigrams)
            )
        matches.sort(key=lambda p: (-p.dice * p.shared, p.template.license, p.first))
        matches = _drop_copyright_lines(
            list(_drop_overlapping_passages(matches, len(bigrams)))
        )
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        return [
            (
                template.license,
                template.terms,
                dice,
                spans[first][0],
                spans[last + 1][1],
            )
            for dice, _, first, last, template in matches
        ]

    def _passages(
        self,
        bigrams: Sequence[tuple],
        prev_positions: np.ndarray,
        template_bigrams: frozenset,
        template: Template,
    ) -> Iterator[_Passage]:
        """Yield the best matching passage, if any, starting at each run of template bigrams.

        Starting later in a run never scores higher. To allow for repeated bigrams, a passage may be
        up to twice as long as the size bound on its bigram set.
        """
        in_template = np.fromiter(
            map(template_bigrams.__contains__, bigrams), bool, len(bigrams)
        )
        max_length = 2 * int(len(template_bigrams) / self._size_ratio)
        starts = np.flatnonzero(in_template)
        hits_in_window = np.searchsorted(starts, starts + max_length) - np.arange(
            len(starts)
        )
        is_run_start = np.diff(starts, prepend=-2) > 1
        required_positions = [
            np.array(
                [i for i, bigram in enumerate(bigrams) if word in bigram]
                + [len(bigrams)]
            )
            for word in extract_normalised_words(template.essential)
        ]
        for first in starts[
            is_run_start & (hits_in_window >= len(template_bigrams) * self._size_ratio)
        ].tolist():
            is_first_occurrence = prev_positions[first : first + max_length] < first
            overlap = np.cumsum(
                is_first_occurrence & in_template[first : first + max_length]
            )
            dice = (
                2 * overlap / (np.cumsum(is_first_occurrence) + len(template_bigrams))
            )
            dice[
                : max(
                    (
                        pos[pos.searchsorted(first)] - first
                        for pos in required_positions
                    ),
                    default=0,
                )
            ] = 0
            best_offset = int(dice.argmax())
            if dice[best_offset] >= self._min_dice:
                yield _Passage(
                    float(dice[best_offset]),
                    int(overlap[best_offset]),
                    first,
                    first + best_offset,
                    template,
                )


def _drop_overlapping_passages(
    passages: Iterable[_Passage], num_bigrams: int
) -> Iterator[_Passage]:
    """Greedily select non-overlapping passages in input order."""
    is_covered = np.zeros(num_bigrams, bool)
    for passage in passages:
        if not (span_covered := is_covered[passage.first : passage.last + 1]).any():
            span_covered[:] = True
            yield passage


def _drop_copyright_lines(passages: Sequence[_Passage]) -> list[_Passage]:
    max_distance = _MAX_COPYRIGHT_LINE_DISTANCE
    near_license = set()
    for passage in passages:
        if passage.template.terms != RESERVED:
            near_license.update(
                range(passage.first - max_distance, passage.last + max_distance)
            )
    return [
        p
        for p in passages
        if p.template.terms != RESERVED or p.first not in near_license
    ]


def _find_previous_occurrences(bigrams: Sequence[tuple]) -> np.ndarray:
    last_seen, prev_positions = {}, []
    for position, bigram in enumerate(bigrams):
        prev_positions.append(last_seen.get(bigram, -1))
        last_seen[bigram] = position
    return np.array(prev_positions)
