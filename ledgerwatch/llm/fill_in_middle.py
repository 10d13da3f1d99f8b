"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) and restore their text.

A text is split at two random unit boundaries, and the middle segment is moved to the end:

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle
    plain  the unchanged text

The `regex` library captures every repetition of a group, so a single full match of `(unit)*` gives
the unit count and end offsets without a Python loop.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.tasks import map_batches, slice_batches, sanitize_text

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Units that define valid split boundaries. Each pattern matches at every position of any text.
TOKEN_PATTERN = r"[A-Za-z]+|[^A-Za-z]"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"
GRAPHEME_PATTERN = r"\X"

_EXAMPLE_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_overlap(self) -> bool:
        """Return whether a sentinel and its adjacent text could produce a false sentinel match."""
        is_nested = any(inner in outer for inner, outer in permutations(self, 2))
        tails = (
            sentinel[start:] for sentinel in self for start in range(1, len(sentinel))
        )
        return is_nested or any(
            sentinel.startswith(tail) for tail, sentinel in product(tails, self)
        )


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transformation.

    Attributes:
        unit: Regex matching one indivisible unit of text.
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use the suffix-first (SPM) format.
        seed: Determines all random choices, together with the document id. Change it each epoch.
    """

    unit: str = TOKEN_PATTERN
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.sentinels.can_overlap():
            raise ValueError(
                f"texts could not be restored, since {self.sentinels} can overlap"
            )

    def example(
        self, key: str, text: str
    ) -> tuple[int, str, int | None, int | None, str]:
        """Return the unit count, format, prefix length, middle length and output for one text."""
        end_offsets = self._unit_ends(text)
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).digest()
        *split_draws, fim_draw, spm_draw = struct.unpack_from(">4I", digest)
        if (
            not text
            or fim_draw % 100 >= self.percent
            or any(s in text for s in self.sentinels)
        ):
            return len(end_offsets), PLAIN, None, None, text

        split_points = sorted(draw % (len(end_offsets) + 1) for draw in split_draws)
        start, end = (end_offsets[point - 1] if point else 0 for point in split_points)
        prefix = self.sentinels.prefix + text[:start]
        middle = self.sentinels.middle + text[start:end]
        suffix = self.sentinels.suffix + text[end:]
        if spm_draw % 100 < self.spm_percent:
            return len(end_offsets), SPM, start, end - start, suffix + prefix + middle
        return len(end_offsets), PSM, start, end - start, prefix + suffix + middle

    def _unit_ends(self, text: str) -> list[int]:
        # Atomic matching prevents backtracking, so time and memory are linear in the text length.
        match = regex.fullmatch(f"((?>{self.unit}))*+", text)
        if match is None:
            raise ValueError(
                f"the unit pattern {self.unit!r} leaves a part of a text unmatched"
            )
        return match.ends(1)


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a training example per row: its id, unit count `n`, `form`, `prefix_chars` and
    `middle_chars` (lengths in code points, null if plain), and the `output` text to train on.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Long
    texts are not chunked, and equal split points give an empty middle. Random choices depend only
    on the seed and id (a null id counts as empty), so duplicate rows and task retries produce the
    same output. Empty input gives empty output, other columns are ignored, and no shuffle occurs.
    """
    key = sanitize_text(F.col(id_col).cast("string"))
    input_df = docs.select(id_col, key, sanitize_text(text_col)).toDF(
        "id", "key", "text"
    )
    example_schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    schema = StructType([input_df.schema["id"], *example_schema.fields])
    col_names = schema.names
    arrow_types = to_arrow_schema(example_schema).types

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            examples = map(
                config.example, batch["key"].to_pylist(), batch["text"].to_pylist()
            )
            yield pa.record_batch(
                [batch["id"], *map(pa.array, zip(*examples), arrow_types)], col_names
            )

    return map_batches(input_df, build_examples, schema).withColumnRenamed("id", id_col)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from a FIM output in the given format."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
