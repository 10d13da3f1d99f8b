"""Text normalisation and pre-tokenization as configured in a tokenizer file."""

from __future__ import annotations

import re
from itertools import groupby

import regex
from tokenizers import Tokenizer

# The split pattern used by the ByteLevel pre-tokenizer when `use_regex` is enabled.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_COMPOSE = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")
_SPACED_WORD_BOUNDARY_PATTERN = re.compile(r"(?= \S)")


class WordRules:
    """Normalises text and splits it into words.

    Character classes and composition depend on the Unicode version, so the `tokenizers` library is
    the source of truth. Latin text behaves the same in every version, so for common rules it takes
    a regex fast path that is several times faster."""

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        supported_steps = [_COMPOSE, _LOWERCASE]
        if not self._splitter.pre_tokenize_str(" "):
            supported_steps.append(_COLLAPSE_SPACES)
        steps = _get_rule_steps(spec["normalizer"], "normalizers")
        pattern = _word_pattern(_get_rule_steps(spec["pre_tokenizer"], "pretokenizers"))
        use_fast_path = pattern and all(step in supported_steps for step in steps)
        self._pattern = regex.compile(pattern) if use_fast_path else None
        self._lowers = _LOWERCASE in steps

    def words(self, text: str) -> list[str]:
        if not self._pattern:
            return self._by_library(text)
        if _is_latin(text):
            return self._directly(text)
        words = []
        for is_latin, segments in groupby(
            _SPACED_WORD_BOUNDARY_PATTERN.split(text), _is_latin
        ):
            words += (self._directly if is_latin else self._by_library)(
                "".join(segments)
            )
        return words

    def _directly(self, text: str) -> list[str]:
        return self._pattern.findall(
            text.lower() if self._lowers else text, concurrent=False
        )

    def _by_library(self, text: str) -> list[str]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


def _is_latin(text: str) -> bool:
    return text.isascii() or not _NON_LATIN_PATTERN.search(text)


def _get_rule_steps(rule: dict | None, key: str) -> list[dict]:
    return rule.get(key, [rule]) if rule else []


def _word_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return pattern
    return None
