"""Default licence templates: full texts, file headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import product
from typing import NamedTuple

RESERVED = "reserved"
# Licence categories, ordered from most to least restrictive.
LICENSE_TERMS = (
    RESERVED,
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# SPDX identifier prefix -> (category, versions, *names used in notices).
_LICENSE_FAMILIES = {
    "AGPL": (
        "copyleft",
        "3.0",
        "the GNU Affero General Public License {}",
        "the AGPL {}",
    ),
    "Apache": (
        "permissive",
        "1.0 1.1 2.0",
        "the Apache License {}",
        "the Apache {} License",
    ),
    "BSD": ("permissive", "", "the BSD License"),
    "BSD-2-Clause": ("permissive", "", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "", "the BSD 3-Clause License"),
    "CC0": ("public_domain", "1.0", "CC0 {}"),
    "EPL": ("copyleft", "1.0 2.0", "the Eclipse Public License {}"),
    "GFDL": ("copyleft", "1.1 1.2 1.3", "the GNU Free Documentation License {}"),
    "GPL": (
        "copyleft",
        "1.0 2.0 3.0",
        "the GNU General Public License {}",
        "the GPL {}",
    ),
    "ISC": ("permissive", "", "the ISC License"),
    "LGPL": (
        "copyleft",
        "2.0 2.1 3.0",
        "the GNU Lesser General Public License {}",
        "the LGPL {}",
    ),
    "MIT": ("permissive", "", "the MIT License"),
    "MPL": ("copyleft", "1.0 1.1 2.0", "the Mozilla Public License {}"),
    "Unlicense": ("public_domain", "", "the Unlicense"),
}
# Creative Commons short code -> (category, *full names).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("noncommercial", "Attribution-NonCommercial", "NonCommercial"),
    "BY-NC-SA": ("noncommercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("noncommercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_OPTIONAL_WORDS = {"a", "the", "GNU", "License"}


class Template(NamedTuple):
    """One text variant of a licence. `terms` is one of `LICENSE_TERMS`.

    A passage must contain every word in `essential` to match, regardless of its similarity score.
    """

    license: str
    terms: str
    text: str
    essential: str = ""


def standard_templates() -> list[Template]:
    """Build the default templates for each licence family, both per version and unversioned."""
    families = dict(_LICENSE_FAMILIES)
    for code, (terms, *names) in _CREATIVE_COMMONS.items():
        full_names = map(
            " ".join, product(("a", "the"), ["Creative Commons"], names, ["{}"])
        )
        families[f"CC-{code}"] = (
            terms,
            _CREATIVE_COMMONS_VERSIONS,
            f"CC {code} {{}}",
            *full_names,
        )

    templates = [Template("All-Rights-Reserved", RESERVED, "All rights reserved")]
    for family, (terms, versions, *names) in families.items():
        for version in ("", *versions.split()):
            license_id = f"{family}-{version}".rstrip("-")
            variants = *_generate_notices(
                license_id, version, names
            ), *_load_license_texts(family, license_id, version)
            templates.extend(
                Template(license_id, terms, *variant)
                for variant in dict.fromkeys(variants)
            )
    return templates


def _generate_notices(
    license_id: str, version: str, names: list[str]
) -> Iterator[tuple[str, str]]:
    yield f"SPDX-License-Identifier: {license_id}", license_id
    for words in (name.format(version).split() for name in names):
        required_words = " ".join(word for word in words if word not in _OPTIONAL_WORDS)
        yield from (
            (" ".join([prefix, *words]), required_words) for prefix in _NOTICE_PREFIXES
        )
        # A full licence name with a version also matches without a notice prefix.
        if version and len(words) > 3:
            yield " ".join(words[1:]), required_words


def _load_license_texts(
    family: str, license_id: str, version: str
) -> Iterator[tuple[str, str]]:
    """Load a licence's full text and its short text or header from the `licenses` directory."""
    license_dir = resources.files(__package__) / "licenses"
    header_path = license_dir / f"{license_id}.txt"
    terms_path = license_dir / f"{license_id}.terms.txt"
    if terms_path.is_file():
        yield terms_path.read_text(encoding="utf-8"), ""
    if header_path.is_file():
        yield header_path.read_text(encoding="utf-8"), version
    elif family.endswith("GPL"):
        # GNU headers are nearly identical across versions, so reuse the 3.0 header.
        latest_header = (license_dir / f"{family}-3.0.txt").read_text(encoding="utf-8")
        yield latest_header.replace("3", version), version
