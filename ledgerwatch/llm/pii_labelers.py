"""Candidate generation and weak labeling functions for additional kinds of PII.

A loose pattern generates the candidates of each kind. Six labelers then vote 1, -1, or 0 (abstain):
a strict regex, two gazetteers, the nearest preceding cue word, the following word, and the boundary
characters. Each candidate also has hashed shape and context features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from ledgerwatch.llm.pii_patterns import extract_digits, passes_luhn

LABELERS = (
    "regex",
    "gazetteer",
    "second_gazetteer",
    "cue_words",
    "word_after",
    "surroundings",
)
FEATURE_SLOTS = 1 << 15

_CONTEXT_CHARACTERS = 40
_CUE_WINDOW_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CHARACTER_RUN_PATTERN = re.compile(r"([A-Z]++)|([^\W\dA-Z_]++)|(\d++)")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and family names in several languages.
_GIVEN_NAMES = _words(
    """ahmed alice ana andrea anna antonio barbara carlos carmen charles daniel
    david elena elizabeth emily emma fatima francisco george hans isabel james jane jean jennifer
    jessica john jose joseph juan julia karen klaus laura linda luis manuel maria marie mary michael
    michel mohammed olivia patricia paul peter pierre priya rahul richard robert sarah sophie stefan
    susan thomas wei william"""
)
_FAMILY_NAMES = _words(
    """anderson becker bernard brown chen davis doe dubois durand fernandez
    fischer garcia gonzalez hernandez jackson johnson jones khan kim kumar lee lopez martin martinez
    meyer miller moore moreau müller nguyen patel perez rodriguez sanchez schmidt schneider sharma
    singh smith taylor thompson wagner wang weber williams wilson zhang"""
)
# Words that indicate a place or organisation name, and words that often follow a person's name.
_NON_PERSON_WORDS = _words(
    """airport bank bay city college company corporation county gmbh group hotel
    inc institute island lake las los ltd motors mount museum national new north ocean park river
    saint san santa school sea south states united university valley"""
)
_WORDS_AFTER_NAME = _words("aged born died explained replied said says told wrote")
# Placeholders used in documentation instead of real secrets.
_PLACEHOLDERS = (
    "changeme",
    "example",
    "placeholder",
    "redacted",
    "xxxx",
    "your_",
    "****",
)
_MAIL_PROVIDERS = _words(
    "aol fastmail gmail gmx hotmail icloud mail outlook proton yahoo yandex"
)
_STREET_TYPES = _words(
    "ave avenue blvd boulevard court drive lane place rd road square st street"
)
# Well-known API key prefixes and card network prefixes.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "60",
    "62",
    "65",
)
_NON_PII_CUE_WORDS = _words(
    "doi invoice isbn order serial sku timestamp tracking version"
)


@dataclass(frozen=True)
class PiiKind:
    """Candidate patterns and labeler configuration for one kind of PII.

    A candidate is the pattern's last matched group, or the whole match if there is none. `needs` is
    a faster prefilter pattern: texts that do not match it are skipped.
    """

    name: str
    needs: str
    loose: str
    strict: str
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    counter_cues: frozenset[str]
    second_gazetteer: Callable[[str], int] = lambda value: 0
    cues_after: frozenset[str] = frozenset()
    counter_cues_after: frozenset[str] = _words("bytes eur inr km ms px usd")


def _vote_given_name(value: str) -> int:
    words = value.lower().split()
    return (
        -1
        if len(set(words)) < len(words)
        else int(not _GIVEN_NAMES.isdisjoint(words[:-1]))
    )


def _vote_family_name(value: str) -> int:
    words = value.lower().split()
    if len(set(words)) < len(words) or _NON_PERSON_WORDS.intersection(words):
        return -1
    return int(words[-1] in _FAMILY_NAMES)


def _vote_street_type(value: str) -> int:
    return 1 if _STREET_TYPES.intersection(value.lower().split()[2:]) else -1


def _vote_mail_provider(value: str) -> int:
    return int(not _MAIL_PROVIDERS.isdisjoint(_WORD_PATTERN.findall(value.lower())))


def _vote_card_network(value: str) -> int:
    return int(value.startswith(_CARD_PREFIXES) and passes_luhn(extract_digits(value)))


def _vote_iban_checksum(value: str) -> int:
    iban = value.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 1 if int(digits) % 97 == 1 else -1


_QUOTED_VALUE_PATTERN = r"""[:=] ?["']([^\s"']{8,}+)["']"""
_UNQUOTED_VALUE_PATTERN = r"""[:=] ?(?=[A-Za-z]*+[0-9!#$%*@_])([^\s"'&,;<>]{6,}+)"""
_LONG_TOKEN_PATTERN = r"\b(?=[A-Za-z_-]{0,64}+[0-9])[A-Za-z0-9_-]{20,}+"
_HONORIFIC_PATTERN = (
    r"(?:Dear|Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora)\b"
)
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+\b"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_NATIONAL_PHONE_PATTERN = (
    r"(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
)
_DIGIT_GROUPS_PATTERN = r"\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){2,4}"
_SSN_PATTERN = r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"

PII_KINDS = (
    PiiKind(
        "secret",
        needs=r"[0-9:=]",
        loose=f"{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}",
        strict=r"(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])(?:[a-z]{2,6}[-_]){0,2}[A-Za-z0-9]{20,}",
        gazetteer=lambda value: int(value.startswith(_KEY_PREFIXES)),
        cues=_words(
            "apikey auth bearer credential key passwd password pwd secret token"
        ),
        counter_cues=_words(
            "checksum class commit digest hash href id md sha src uuid"
        ),
        second_gazetteer=lambda value: -any(
            word in value.lower() for word in _PLACEHOLDERS
        ),
    ),
    PiiKind(
        "iban",
        needs=r"[0-9]",
        loose=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3}\b)?",
        strict=r"[A-Z]{2}[0-9]{2} ?(?:[A-Z]{4})?[0-9 ]{10,}",
        gazetteer=_vote_iban_checksum,
        cues=_words("account bank compte cuenta iban konto"),
        counter_cues=_NON_PII_CUE_WORDS,
    ),
    PiiKind(
        "account",
        needs=r"[0-9]",
        loose=r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4,6}+){2,3})(?![0-9])",
        strict=r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        gazetteer=_vote_card_network,
        cues=_words("account acct amex card carte konto mastercard tarjeta visa"),
        counter_cues=_NON_PII_CUE_WORDS,
    ),
    PiiKind(
        "national_id",
        needs=r"[0-9]",
        loose=r"[0-9](?<![0-9-][0-9])[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        strict=_SSN_PATTERN,
        gazetteer=lambda value: 0,
        cues=_words("security social ssn taxpayer"),
        counter_cues=_NON_PII_CUE_WORDS,
    ),
    PiiKind(
        "local_phone",
        needs=r"[0-9]",
        loose=f"(?<![0-9.-])(?:{_NATIONAL_PHONE_PATTERN}|{_DIGIT_GROUPS_PATTERN})(?![0-9])",
        strict=_NATIONAL_PHONE_PATTERN,
        gazetteer=lambda value: 0,
        cues=_words(
            "call cell fax mobile phone tel telefon telephone teléfono téléphone"
        ),
        counter_cues=_NON_PII_CUE_WORDS | _words("date on since until"),
    ),
    PiiKind(
        "spelled_email",
        needs=r"dot[\]) ]",
        loose=rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        strict=r".*(?:[\[(]at[\])].*|\b(?:com|edu|gov|net|org))",
        gazetteer=_vote_mail_provider,
        cues=_words("contact email mail reach write"),
        counter_cues=frozenset(),
    ),
    PiiKind(
        "address",
        needs=r"[0-9]",
        loose=rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        strict=r".* (?:Avenue|Boulevard|Road|Street)",
        gazetteer=_vote_street_type,
        cues=_words("address deliver live lives resides ship"),
        counter_cues=frozenset(),
    ),
    PiiKind(
        "name",
        needs="",
        loose=rf"{_CAPITALISED_WORD_PATTERN}(?<!Contact)(?: [A-Z]\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        strict=rf"{_HONORIFIC_PATTERN} (?!{_HONORIFIC_PATTERN}).*|\w+ [B-HJ-X]\. \w+",
        gazetteer=_vote_given_name,
        cues=_words(
            """author contact dear dr frau herr madame miss monsieur mr mrs ms name prof
            regards señor señora sincerely"""
        ),
        counter_cues=_words("fort hotel mount saint university"),
        second_gazetteer=_vote_family_name,
        cues_after=_WORDS_AFTER_NAME,
        counter_cues_after=_NON_PERSON_WORDS,
    ),
)


class Candidate(NamedTuple):
    """A candidate span with its `PII_KINDS` index, `LABELERS` votes and hashed feature indices."""

    start: int
    end: int
    kind: int
    votes: tuple[int, ...]
    features: tuple[int, ...]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate spans in `PII_KINDS` order, then by position in the text."""
    prefilter_matches = {
        pattern: re.search(pattern, text)
        for pattern in {kind.needs for kind in PII_KINDS}
    }
    for kind_index, kind in enumerate(PII_KINDS):
        for match in (
            re.finditer(kind.loose, text) if prefilter_matches[kind.needs] else ()
        ):
            start, end = match.span(match.lastindex or 0)
            yield Candidate(
                start,
                end,
                kind_index,
                *_compute_votes_and_features(kind, text, start, end),
            )


def _compute_votes_and_features(
    kind: PiiKind, text: str, start: int, end: int
) -> tuple[tuple, tuple]:
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    words_before = _WORD_PATTERN.findall(left_context.lower())[
        start > _CONTEXT_CHARACTERS :
    ]
    cue_votes = (
        (word in kind.cues) - (word in kind.counter_cues) for word in words_before[::-1]
    )
    left_boundary = _classify_boundary(left_context[-1:])
    right_boundary = _classify_boundary(text[end : end + 1])
    words_after = _WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].lower()
    ) + ["", ""]
    is_embedded = 0 in (left_boundary, right_boundary)
    votes = (
        int(not is_embedded and re.fullmatch(kind.strict, value) is not None),
        kind.gazetteer(value),
        kind.second_gazetteer(value),
        next(filter(None, islice(cue_votes, _CUE_WINDOW_WORDS)), 0),
        (words_after[0] in kind.cues_after)
        - (words_after[0] in kind.counter_cues_after),
        -int(is_embedded),
    )
    *_, second_prev_word, prev_word = "", "", *words_before
    shape = _CHARACTER_RUN_PATTERN.sub(lambda match: " Aa0"[match.lastindex], value)
    # Exclude the span's own words so that the classifier does not just memorize the gazetteers.
    span_features = (shape, left_boundary, right_boundary), len(value).bit_length()
    context_features = (
        prev_word,
        (second_prev_word, prev_word),
        words_after[0],
        words_after[:2],
        (prev_word, words_after[0]),
    )
    hashes = (
        zlib.crc32(repr(feature).encode())
        for feature in enumerate((*span_features, *context_features))
    )
    return votes, tuple(feature_hash % FEATURE_SLOTS for feature_hash in hashes)


def _classify_boundary(character: str) -> int:
    """Return 0 for a word or path character, 1 for whitespace or empty, 2 for a quote, else 3."""
    if not character.strip():
        return 1
    if character.isalnum() or character in "/\\_@":
        return 0
    return 2 if character in "\"'" else 3
