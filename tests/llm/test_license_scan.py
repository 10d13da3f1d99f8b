"""Tests for detecting license texts and notices."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.license_scan import extract_normalised_words, scan_licenses
from ledgerwatch.llm.license_templates import Template, standard_templates
from tests.builders import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    texts,
)

TEMPLATES = standard_templates()


def test_identifies_each_template_embedded_in_text(spark):
    rng = random.Random(1)
    docs = texts(
        spark,
        [
            f"{generate_text(rng, 9)} {t.text.upper()} {generate_text(rng, 9)}"
            for t in TEMPLATES
        ],
    )
    assert_same_rows(
        scan_licenses(docs).drop("matches"),
        [
            (doc_id, template.license, 1.0, template.terms)
            for doc_id, template in enumerate(TEMPLATES)
        ],
    )


def test_reports_fuzzy_matches_offsets_and_strictest_terms(spark):
    mit = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    commented_mit = apply_random_edits(random.Random(2), mit, 5).replace("\n", "\n * ")
    notice = "Released under the MIT Licence"
    trailing_notice_text = f"😀 İ {LONG_TEXT} ({notice})"
    reserved_text = (
        f"All rights reserved.\n{generate_text(random.Random(2), 60)}\n{commented_mit}"
    )
    docs = [reserved_text, trailing_notice_text, "Licensed under the Imaginary License"]
    fuzzy_row, notice_row, unknown_row = (
        scan_licenses(texts(spark, docs)).orderBy("doc_id").collect()
    )

    assert (fuzzy_row.license, fuzzy_row.terms, len(fuzzy_row.matches)) == (
        "MIT",
        "reserved",
        2,
    )
    assert 0.9 < fuzzy_row.dice < 1
    assert [
        trailing_notice_text[match.start : match.end] for match in notice_row.matches
    ] == [notice]
    assert unknown_row.license is None


def test_versions_must_match_and_copyright_lines_do_not_override_license(spark):
    def get_template_text(license_id: str, length_rank: int = -1) -> str:
        return sorted(
            (template.text for template in TEMPLATES if template.license == license_id),
            key=len,
        )[length_rank]

    gpl = "Licensed under the GNU General Public License"
    bsd = get_template_text("BSD-3-Clause")
    cc_by = "Licensed under a Creative Commons Attribution"
    cases = {
        f"{gpl} v3.0": ("GPL-3.0", "copyleft"),
        f"{gpl}, version 1": ("GPL-1.0", "copyleft"),
        f"{gpl}, version 7": ("GPL", "copyleft"),
        f"{gpl}. Enjoy!": ("GPL", "copyleft"),
        "released under the LGPLv2.1": ("LGPL-2.1", "copyleft"),
        "Licensed under the Mozilla Public License, version 1.1": (
            "MPL-1.1",
            "copyleft",
        ),
        f"{cc_by}-NonCommercial 3.0 Unported License": (
            "CC-BY-NC-3.0",
            "noncommercial",
        ),
        f"{cc_by}-NoDerivs 2.5 License": ("CC-BY-ND-2.5", "no_derivatives"),
        get_template_text("GPL-2.0", -2).replace("version 2", "version 9"): (
            "GPL",
            "copyleft",
        ),
        f"(c) Nobody. All rights reserved.\n{bsd}": ("BSD-3-Clause", "permissive"),
        apply_random_edits(random.Random(4), get_template_text("LGPL-3.0"), 20): (
            "LGPL-3.0",
            "copyleft",
        ),
        get_template_text("CC0-1.0").partition("Statement of Purpose")[2]: (
            "CC0-1.0",
            "public_domain",
        ),
        get_template_text("Apache-2.0")
        + get_template_text("Apache-2.0", -2): ("Apache-2.0", "permissive"),
    }
    result = scan_licenses(texts(spark, list(cases))).select(
        "doc_id", "license", "terms"
    )
    assert_same_rows(
        result, [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())]
    )


def test_query_matches_brute_force_on_short_passages(spark, sample_dir):
    template_features = [
        (
            template.license,
            set(pairwise(extract_normalised_words(template.text))),
            extract_normalised_words(template.essential),
        )
        for template in TEMPLATES
    ]
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    expected = []
    for row in read_records(data_dir, "documents"):
        words, matches = extract_normalised_words(row["text"]), [(0, None, None)]
        doc_bigrams = set(pairwise(words))
        # The Dice score is at most twice the fraction of template bigrams present in the document.
        candidates = (
            entry
            for entry in template_features
            if len(entry[1] & doc_bigrams) > 0.4 * len(entry[1])
        )
        for license_id, template_bigrams, required_words in candidates:
            starts = (
                i
                for i, bigram in enumerate(pairwise(words))
                if bigram in template_bigrams
            )
            for passage in (
                words[start : start + n]
                for start in starts
                for n in range(2, 3 * len(template_bigrams))
            ):
                passage_bigrams = set(pairwise(passage))
                dice = (
                    2
                    * len(passage_bigrams & template_bigrams)
                    / (len(passage_bigrams) + len(template_bigrams))
                )
                if dice >= 0.85 and set(required_words) <= set(passage):
                    matches.append(
                        (
                            -dice * len(passage_bigrams & template_bigrams),
                            license_id,
                            dice,
                        )
                    )
        expected.append((row["doc_id"], *min(matches)[1:]))
    result = queries.document_licenses(spark, data_dir).select(
        "doc_id", "license", "dice"
    )
    assert any(row[1] for row in expected)
    assert_same_rows(result, expected)


def test_pruning_does_not_drop_matching_passages(spark):
    rng = random.Random(3)
    words = generate_text(rng, 14).split()
    template_bigrams = set(pairwise(words))
    docs, expected = [], []
    for doc_id in range(200):
        edited_words = [
            word if rng.random() < 0.9 else generate_text(rng, 2)
            for word in words[rng.randrange(6) :]
        ]
        doc_words = f"{generate_text(rng, 5)} {' '.join(edited_words)} {generate_text(rng, 5)}".split()
        bigram_sets = (
            set(pairwise(doc_words[start:end]))
            for start, end in combinations(range(len(doc_words) + 1), 2)
        )
        best_dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in bigram_sets
        )
        docs.append(" ".join(doc_words))
        expected.append((doc_id, best_dice if best_dice >= 0.75 else None))
    template = Template("Made-Up", "permissive", " ".join(words))
    result = scan_licenses(texts(spark, docs), [template], min_dice=0.75)
    assert_same_rows(result.select("doc_id", "dice"), expected)
    assert 50 < sum(best_dice is None for _, best_dice in expected) < 150


def test_query_flags_only_documents_with_notices(spark, sample_dir):
    expected = [
        (row["doc_id"],)
        for row in read_records(sample_dir, "documents")
        if "License" in row["text"] or "All rights reserved" in row["text"]
    ]
    result = queries.document_licenses(spark, sample_dir).filter("license IS NOT NULL")
    assert expected and sorted(collect_rows(result.select("doc_id"))) == sorted(
        expected
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_same_rows(
        scan_licenses(odd_docs),
        [(row[0], None, None, None, []) for row in EDGE_CASE_ROWS],
    )
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(no_docs, min_dice=0)
