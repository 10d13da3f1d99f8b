"""Language identification that combines evidence from a document's text, markup and URL.

    P(language | all) is proportional to
        P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The first factor is a byte-trigram model. The other two are estimated from the corpus itself by
aggregating the text-only predictions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.markup import declared_language, url_host, visible_text
from ledgerwatch.llm.sieve import split_by_possible_match
from ledgerwatch.llm.tasks import (
    broadcast_model,
    map_batches,
    map_column,
    slice_batches,
    sanitize_text,
)
from ledgerwatch.operators.joins import lookup, make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 400
MIN_EXAMPLES = 20
EXAMPLES_PER_LANGUAGE = 20_000

# Country-code TLDs whose primary language code differs from the TLD itself.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_HASH_BITS = 16
_CHUNK_SIZE = 1 << 16
_TRIGRAMS_PER_BYTE = 3
_UNSEEN_SHARE = 0.05
_PARENT_PRIOR_WEIGHT = 10.0
_SURPRISE = 0.01
_DECLARED_RIGHT, _DECLARED_SEEN = 9, 10
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]*+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*+))$"
)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams, with one column per language.

    The last language is `UNKNOWN_LANGUAGE`, a uniform fallback for texts that fit no other.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[list[bool], list[np.ndarray]]:
        """Return whether each text has letters, and its language likelihoods normalized to sum to 1."""
        has_letters = []
        scores = np.zeros((len(texts), len(self.languages)))
        ones = np.ones(_CHUNK_SIZE, np.float32)
        for score, text in zip(scores, texts.to_pylist()):
            trigrams = _hash_trigrams(text)
            has_letters.append(len(trigrams) > 0)
            for start in range(0, len(trigrams), _CHUNK_SIZE):
                chunk = trigrams[start : start + _CHUNK_SIZE]
                score += ones[: len(chunk)] @ self.log_probabilities.take(chunk, axis=0)
        likelihoods = np.exp(
            (scores - scores.max(axis=1, keepdims=True)) / _TRIGRAMS_PER_BYTE
        )
        return has_letters, list(likelihoods / likelihoods.sum(axis=1, keepdims=True))


def train_text_model(
    docs: DataFrame,
    *,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
    min_examples: int = MIN_EXAMPLES,
    lang_col: str = "lang",
    text_col: str = "text",
) -> TextModel:
    """Train a trigram model on a sample of about `examples_per_language` full texts per language.

    Labels are normalized to their leading letters in lowercase, so ` EN-us` becomes `en`. Only the
    `max_languages` most frequent are used, with ties broken by name, so the product of the two
    parameters bounds the training set size. A label with fewer than `min_examples` rows is dropped
    as noise unless it has at least 5% as many as the most frequent label. Rows with dropped or
    missing labels are ignored.
    """
    label = F.regexp_extract(F.lower(lang_col), r"^\s*([a-z]*)", 1)
    normalized_df = docs.select(
        label.alias("lang"), sanitize_text(text_col).alias("text")
    )
    labeled_df = normalized_df.filter(~F.col("lang").isin("", UNKNOWN_LANGUAGE))
    label_counts = dict(
        labeled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    min_count = min(min_examples, max(label_counts.values(), default=0) / 20)
    languages = sorted(
        lang for lang, count in label_counts.items() if count >= min_count
    )
    training_df = labeled_df.filter(F.col("lang").isin(languages))
    counts = np.zeros((1 << _HASH_BITS, len(languages) + 1))
    if languages:
        label_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        sample_rate = F.get(
            F.lit([examples_per_language / label_counts[lang] for lang in languages]),
            label_idx,
        )
        sample_df = training_df.filter(
            F.pmod(F.xxhash64("text"), 2**40) / 2**40 < sample_rate
        )
        partial_counts_df = map_batches(
            sample_df.select(label_idx, "text"), _count_trigrams, "cell long, n long"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        lang_idx, trigram_idx = np.divmod(totals["cell"].to_numpy(), 1 << _HASH_BITS)
        counts[trigram_idx, lang_idx] = totals["n"].to_numpy()
    counts[:, -1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / len(counts)
    return TextModel(
        (*languages, UNKNOWN_LANGUAGE), np.log(smoothed).astype(np.float32)
    )


def extract_page_features(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add or replace the `text`, `host` and `declared` columns, extracted from raw web pages."""
    return pages.withColumns(
        {
            "text": visible_text(html_col),
            "host": url_host(url_col),
            "declared": declared_language(html_col),
        }
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    min_confidence: float = 0.65,
    keep: Sequence[str | Column] = ("doc_id",),
    text_col: str = "text",
    host_col: str | None = None,
    declared_col: str | None = None,
) -> DataFrame:
    """Return each row's `keep` columns, predicted `language`, posterior probability `confidence`,
    text-only prediction `text_language`, and `accepted` flag.

    A row is accepted if it contains letters and a known language reaches `min_confidence`. Its
    prior is the language distribution of its host's other rows, smoothed hierarchically toward the
    domain's other hosts, the suffix's other domains, and the rest of the corpus, with a boost for
    a country suffix's language. Declared languages are weighted by their corpus-wide agreement
    with the text-only predictions.

    Texts that are null or have no letters are classified from the other evidence and never
    accepted. Long texts are not truncated. Null hosts are treated as one host, and null declared
    languages are ignored. Ties are broken by language name, and duplicate rows are each counted.
    Empty input gives empty output, the `keep` columns may be null, and other columns are ignored.
    """
    languages = model.languages
    host = F.coalesce(F.col(host_col) if host_col else F.lit(None), F.lit(""))
    declared = F.col(declared_col) if declared_col else F.lit(None).cast("string")
    # A language missing from the model gets index -1, which pmod wraps to `UNKNOWN_LANGUAGE`.
    declared = F.pmod(
        F.array_position(F.lit(list(languages)), declared) - 1, len(languages)
    ).cast("int")
    passthrough_cols = [
        F.struct(*keep).alias("row"),
        host.alias("host"),
        declared.alias("declared"),
    ]
    model_bc = broadcast_model(docs.sparkSession, model)
    text = sanitize_text(text_col)
    evidence_schema = "readable boolean, by_text array<double>"
    evidence_df, metrics = stage_with_metrics(
        map_column(
            docs,
            passthrough_cols,
            text,
            lambda texts: model_bc.value.evidence(texts),
            evidence_schema,
        ),
        seen=F.expr("count_if(readable AND declared IS NOT NULL)"),
        right=F.expr("coalesce(sum(if(readable, by_text[declared], 0)), 0)"),
    )
    match_prob = (metrics["right"] + _DECLARED_RIGHT) / (
        metrics["seen"] + _DECLARED_SEEN
    )
    match_prob = min(max(match_prob, 1 / len(languages)), 1 - _SURPRISE)
    mismatch_prob = (1 - match_prob) / max(len(languages) - 1, 1)

    own_counts = F.transform(
        "by_text", lambda prob: prob * F.col("readable").cast("int")
    )
    prior = _smooth_leave_one_out(F.col("in_host"), own_counts, F.col("domain_prior"))
    priors_df = stage(_compute_host_priors(evidence_df, languages))
    joined_df = lookup(
        evidence_df, priors_df, "host", "inner", spread_by="row"
    ).withColumn("prior", prior)
    joint_expr = f"""transform(by_text, (likelihood, n) -> likelihood
        * ({1 - _SURPRISE}D * prior[n] + {_SURPRISE / len(languages)}D)
        * CASE WHEN declared = n THEN {match_prob}D WHEN declared != n THEN {mismatch_prob}D ELSE 1 END)"""

    def predict_language(scores_col: str) -> Column:
        return F.lit(list(languages))[
            F.array_position(scores_col, F.array_max(scores_col)) - 1
        ]

    confidence = F.array_max("joint") / _array_sum(F.col("joint"))
    is_identified = F.col("readable") & (predict_language("joint") != UNKNOWN_LANGUAGE)
    return joined_df.withColumn("joint", F.expr(joint_expr)).select(
        "row.*",
        predict_language("joint").alias("language"),
        confidence.alias("confidence"),
        F.when(F.col("readable"), predict_language("by_text"))
        .otherwise(UNKNOWN_LANGUAGE)
        .alias("text_language"),
        (is_identified & (confidence >= min_confidence)).alias("accepted"),
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    *,
    languages: Sequence[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows `identify_languages` accepts, unchanged and optionally limited to `languages`."""
    key_col = make_unique_column_name(docs, "key")
    join_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content")
    )
    predictions_df = identify_languages(
        docs, model, keep=[join_key.alias(key_col)], text_col=text_col, **options
    )
    should_keep = F.col("accepted") & F.col("language").isin(
        *(languages or model.languages)
    )
    rejected_df = stage(predictions_df.filter(~should_keep).select(key_col))
    candidates_df, unmatched_df = split_by_possible_match(docs, join_key, rejected_df)
    return unmatched_df.union(
        candidates_df.join(rejected_df, join_key == F.col(key_col), "left_anti")
    )


def _compute_host_priors(evidence_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each host's soft language counts (`in_host`) and a prior based on all other hosts."""

    def sum_by_language(counts: Column) -> Column:
        return F.array(
            *(F.coalesce(F.sum(counts[n]), F.lit(0.0)) for n in range(len(languages)))
        )

    soft_counts = F.when(F.col("readable"), F.col("by_text"))
    hosts_df, metrics = stage_with_metrics(
        evidence_df.groupBy("host")
        .agg(sum_by_language(soft_counts).alias("in_host"))
        .withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 1))
        .withColumn("suffix", F.substring_index("domain", ".", -1)),
        **{f"n{n}": F.sum(F.col("in_host")[n]) for n in range(len(languages))},
    )
    corpus_counts = F.lit([metrics[f"n{n}"] or 0.0 for n in range(len(languages))])
    group_counts = sum_by_language(F.col("in_host"))

    uniform_prior = F.lit([1 / len(languages)] * len(languages))
    suffix_map = F.create_map(
        *(F.lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    suffix_language = F.coalesce(
        F.try_element_at(suffix_map, F.col("suffix")), F.col("suffix")
    )
    boosts = F.transform(
        F.lit(list(languages)), lambda lang: (lang == suffix_language).cast("double")
    )
    base_prior = _smooth_leave_one_out(corpus_counts, F.col("in_suffix"), uniform_prior)
    corpus_prior = F.zip_with(
        base_prior,
        boosts,
        lambda prob, boost: (prob + boost) / (1 + _array_sum(boosts)),
    )
    suffixes_df = hosts_df.groupBy("suffix").agg(group_counts.alias("in_suffix"))
    suffixes_df = stage(suffixes_df.withColumn("corpus_prior", corpus_prior))

    domains_df = hosts_df.groupBy("suffix", "domain").agg(
        group_counts.alias("in_domain")
    )
    suffix_prior = _smooth_leave_one_out(
        F.col("in_suffix"), F.col("in_domain"), F.col("corpus_prior")
    )
    domains_df = lookup(
        domains_df, suffixes_df, "suffix", spread_by="domain", like=hosts_df
    )
    domains_df = stage(
        domains_df.select("domain", "in_domain", suffix_prior.alias("suffix_prior"))
    )
    release_staged(suffixes_df)

    domain_prior = _smooth_leave_one_out(
        F.col("in_domain"), F.col("in_host"), F.col("suffix_prior")
    )
    joined_df = lookup(hosts_df, domains_df, "domain", spread_by="host")
    return joined_df.select("host", "in_host", domain_prior.alias("domain_prior"))


def _smooth_leave_one_out(
    counts: Column, own_counts: Column, parent_prior: Column
) -> Column:
    """Return a group's distribution without `own_counts`, Dirichlet-smoothed toward `parent_prior`."""
    other_counts = F.zip_with(
        counts, own_counts, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    weights = F.zip_with(
        other_counts,
        parent_prior,
        lambda count, prob: count + _PARENT_PRIOR_WEIGHT * prob,
    )
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _hash_trigrams(text: str) -> np.ndarray:
    """Hash the byte trigrams centered on a letter, treating ASCII non-letters as spaces."""
    letters = f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE)
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != 32]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in slice_batches(batches):
        for lang_idx, text in zip(*(column.to_pylist() for column in batch.columns)):
            np.add.at(counts[lang_idx], _hash_trigrams(text), 1)
    for lang_idx, trigram_counts in counts.items():
        trigrams = np.flatnonzero(trigram_counts)
        yield pa.record_batch(
            {"cell": lang_idx << _HASH_BITS | trigrams, "n": trigram_counts[trigrams]}
        )
