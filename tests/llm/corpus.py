"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.sources.staging import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing er wh ea ly st ou".split(),
    "de": "sch ung keit ü ein ver pf tz".split(),
    "es": "ción ñ ll ado os rr í ga".split(),
}
# Column names that operators use internally.
CLASHING_COLUMN_NAMES = """id count size kept keep_id group_size digest survives word bits possible key page
    lines dropped lines_dropped host copies plan rank stratum row language ids spans matches Label
    _values _salt"""


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return stage(spark.createDataFrame(table))


def texts(spark: SparkSession, values: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of documents, using each text's index as its `doc_id`."""
    return make_df(spark, enumerate(values), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    existing_columns = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CLASHING_COLUMN_NAMES.split()
            if name.lower() not in existing_columns
        }
    )


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def reference_components(
    nodes: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT_WORD_COUNT = 150_000
LONG_TEXT = generate_text(random.Random(0), LONG_TEXT_WORD_COUNT)
PLAIN_TEXT = generate_text(random.Random(1), 30)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", "a", 3),
    (4, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (5, PLAIN_TEXT, "en", None, None),
    (5, PLAIN_TEXT, "en", None, None),
    (6, PLAIN_TEXT.upper(), None, "b", 1),
    (None, PLAIN_TEXT, "en", "b", 1),
]
