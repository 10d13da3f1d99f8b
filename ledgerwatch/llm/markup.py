"""Column expressions that extract the URL host, declared language and visible text of web pages."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that start a new line when rendered.
_BLOCK_ELEMENTS = """address article aside blockquote body br dd div dl dt figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"""

# As in a browser, an unclosed comment or script runs to the end of input. This keeps matching linear.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))"
)
_BLOCK_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS.split())})\b[^<>]*+>"
_OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+>"
_ENTITY_PATTERN = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z0-9]{2,8});"
_HOST_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(\[[^\]/]*+\]|[^/?#:\s]*+)"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def url_host(url: str | Column) -> Column:
    """Extract the lowercase host of a URL, without port or trailing dot, or null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def declared_language(html: str | Column) -> Column:
    """Extract the primary language subtag of the `html` element ("pt" for "pt-BR"), or null."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def visible_text(html: str | Column) -> Column:
    """Extract the visible text, with one trimmed line per block and HTML entities decoded."""
    text = F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, "")
    text = F.regexp_replace(
        F.regexp_replace(text, _BLOCK_TAG_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, i: F.when(i == 0, segment).otherwise(_decode_entity(segment)),
    )
    lines = F.transform(F.split(F.array_join(segments, ""), "\n"), trim_blanks)
    return F.array_join(F.array_remove(lines, ""), "\n")


def trim_blanks(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r"))


def _decode_entity(segment: Column) -> Column:
    """Decode the entity that starts a segment split on "&". Unknown entities are left unchanged."""
    entities = {**name2codepoint, "apos": ord("'"), "nbsp": ord(" ")}
    entity_map = F.expr(
        f"map({', '.join(f'{name!r}, {codepoint}' for name, codepoint in entities.items())})"
    )
    name = F.regexp_extract(segment, _ENTITY_PATTERN, 1)
    codepoint = (
        F.when(~name.startswith("#"), F.try_element_at(entity_map, name))
        .when(
            F.lower(name).startswith("#x"),
            F.conv(name.substr(3, 6), 16, 10).cast("int"),
        )
        .otherwise(name.substr(2, 7).cast("int"))
    )
    is_valid = codepoint.between(1, 0xD7FF) | codepoint.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(codepoint), 8, "0")), "UTF-32")
    suffix = F.substr(segment, F.length(name) + 2)
    return F.when(is_valid, F.concat(character, suffix)).otherwise(
        F.concat(F.lit("&"), segment)
    )
