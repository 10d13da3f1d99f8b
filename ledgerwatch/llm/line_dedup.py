"""Remove boilerplate based on per-host line frequency, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.markup import trim_blanks
from ledgerwatch.llm.sieve import split_by_possible_match
from ledgerwatch.operators.joins import lookup, make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    id_col: str = "doc_id",
    host_col: str = "host",
    text_col: str = "text",
    count_col: str = "lines_dropped",
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of a host's pages.

    Text is split on line feeds, and lines are trimmed for comparison. A line counts once per page
    and must appear on at least `min_pages` pages, so that small sites do not lose all their
    content. It is then removed from every page of that host; other hosts are unaffected. Returns
    all rows and columns, with the cleaned text and the number of removed lines in `count_col`,
    which is overwritten if it exists.

    Lines are counted by hash, with partial aggregation and salted joins to avoid skew from large
    hosts or common lines. Only the affected pages are shuffled.

    Blank lines are always kept, and pages without boilerplate are unchanged. Null and empty texts
    count as pages and pass through unchanged. Pages with a null host also pass through. Duplicate
    rows count as separate pages, and ids may be null or non-unique. Runtime is linear in page
    length. Empty input gives empty output.
    """
    page_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(host_col, text_col).alias("content")
    )
    lines = F.split(text_col, "\n")
    hashed_pages = stage(
        pages.filter(F.col(host_col).isNotNull()).select(
            page_key.alias("page"),
            F.xxhash64(host_col).alias("host"),
            F.transform(lines, _line_hash).alias("lines"),
        )
    )
    boilerplate = stage(_find_boilerplate_lines(hashed_pages, max_ratio, min_pages))

    key_col, dropped_col, lines_col = (
        make_unique_column_name(pages, name) for name in ("page", "dropped", "lines")
    )
    occurrences = hashed_pages.select(
        "page", "host", F.posexplode("lines").alias("position", "line")
    )
    removals = stage(
        lookup(
            occurrences.dropna(),
            boilerplate,
            ["host", "line"],
            "left_semi",
            spread_by="page",
        )
        .groupBy(F.col("page").alias(key_col))
        .agg(F.collect_set("position").alias(dropped_col))
    )
    release_staged(hashed_pages, boilerplate)

    candidates, unaffected = split_by_possible_match(
        pages, page_key, removals.select(key_col)
    )
    joined = candidates.join(removals, page_key == F.col(key_col), "left").withColumn(
        lines_col, lines
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    cleaned_pages = joined.withColumns(
        {
            text_col: F.coalesce(cleaned_text, text_col),
            count_col: F.coalesce(F.array_size(dropped_col), F.lit(0)),
        }
    )
    return unaffected.withColumn(count_col, F.lit(0)).union(
        cleaned_pages.drop(key_col, dropped_col, lines_col)
    )


def _line_hash(line: Column) -> Column:
    return F.nullif(F.xxhash64(trim_blanks(line)), F.xxhash64(F.lit("")))


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    host_totals = hashed_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    distinct_page_lines = hashed_pages.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    )
    line_counts = (
        distinct_page_lines.filter("line IS NOT NULL").groupBy("host", "line").count()
    )
    frequent_lines = line_counts.filter(F.col("count") >= min_pages)
    frequent_lines = lookup(
        frequent_lines,
        stage(host_totals),
        "host",
        "inner",
        spread_by="line",
        like=hashed_pages,
    )
    return frequent_lines.filter(
        F.col("count") / F.col("host_pages") > max_ratio
    ).select("host", "line")
