"""A multi-index Hamming join on signatures (after Norouzi, Punjani and Fleet, CVPR 2012).

A signature is a sequence of 16-bit symbols, split into m chunks. The Hamming distance between two
signatures is the number of positions at which they differ. By the pigeonhole principle, two at a
distance below 2m have a chunk with at most one mismatch. A *probe* is a chunk with one position
masked, so enumerating the mismatch positions guarantees that every such pair shares a probe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerwatch.sources.staging import release_staged, stage

SYMBOL_DTYPE = np.dtype("<u2")
MAX_PROBES = 256
# Low byte reserved for buckets with no probe, in which every pair within the radius is counted.
NO_PROBE = MAX_PROBES - 1


@dataclass(frozen=True)
class SignatureLayout:
    """A signature layout of `chunks` chunks, each with an even `chunk_length` in symbols."""

    chunks: int
    chunk_length: int

    def __post_init__(self) -> None:
        if self.chunk_length % 2 or not 0 < self.length < MAX_PROBES:
            raise ValueError(
                f"need chunks of even length and fewer than {MAX_PROBES} symbols"
            )

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> SignatureLayout:
        """Return the most selective, then shortest, layout meeting `max_miss_rate` at `similarity`."""
        for chunk_length in (6, 4, 2):
            for chunks in range(1, NO_PROBE // chunk_length + 1):
                if (layout := cls(chunks, chunk_length)).miss_chance(
                    similarity
                ) <= max_miss_rate:
                    return layout
        raise ValueError(f"no layout finds a similarity of {similarity} that reliably")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return 2 * self.chunks - 1

    def miss_chance(self, similarity: float) -> float:
        """Return P(distance > radius) when each position matches with probability `similarity`."""
        n = self.length
        return sum(
            math.comb(n, distance)
            * (1 - similarity) ** distance
            * similarity ** (n - distance)
            for distance in range(self.radius + 1, n + 1)
        )

    def close(
        self, signature: np.ndarray, candidates: np.ndarray, bucket: int | None
    ) -> np.ndarray:
        """Return the indices of the candidates within the Hamming radius of `signature`.

        A pair can share many buckets. If `bucket` is given, pairs sharing an earlier one are skipped.
        """
        mismatches = candidates != signature
        neighbors = np.flatnonzero(
            mismatches.sum(axis=1, dtype=np.int16) <= self.radius
        )
        if bucket is None or bucket % MAX_PROBES == NO_PROBE or not len(neighbors):
            return neighbors
        mismatches = mismatches[neighbors].reshape(-1, self.chunks, self.chunk_length)
        first_chunk = (np.einsum("pcs->pc", mismatches.view(np.uint8)) <= 1).argmax(
            axis=1
        )
        position = mismatches[np.arange(len(neighbors)), first_chunk].argmax(axis=1)
        return neighbors[
            first_chunk * self.chunk_length + position == bucket % MAX_PROBES
        ]


def find_shared_buckets(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return `(bucket, id, size)` for probes shared by multiple rows of `signatures(id, signature)`.

    In a chunk with one mismatch, one half matches exactly. Halves are therefore matched first, and
    mismatch positions in the other half are enumerated only on a match, so most probes are never
    shuffled.
    """
    half_length = layout.chunk_length // 2

    def build_half_expr(index_expr: str) -> str:
        num_bytes = half_length * SYMBOL_DTYPE.itemsize
        return f"substring(signature, ({index_expr}) * {num_bytes} + 1, {num_bytes})"

    halves_df = signatures.selectExpr(
        "id", "signature", f"explode(sequence(0, {2 * layout.chunks - 1})) AS n"
    ).selectExpr(
        _bucket_hash_expr(build_half_expr("n ^ 1"), "n"),
        "id",
        f"{build_half_expr('n')} AS rest",
    )
    matched_df = _filter_shared_buckets(halves_df)

    masked_expr = f"overlay(rest, X'0000', position * {SYMBOL_DTYPE.itemsize} + 1)"
    probe_expr = f"pmod(bucket, {MAX_PROBES}) * {half_length} + position"
    probes_df = matched_df.selectExpr(
        "*", f"explode(sequence(0, {half_length - 1})) AS position"
    )
    members_df = _filter_shared_buckets(
        probes_df.selectExpr(
            _bucket_hash_expr(f"bucket, {masked_expr}", probe_expr), "id"
        )
    )
    release_staged(matched_df)
    return members_df


def _bucket_hash_expr(content_expr: str, index_expr: str) -> str:
    """Build SQL that hashes the content and stores the half or probe index in the low byte."""
    return f"shiftleft(xxhash64({content_expr}), 8) | ({index_expr}) AS bucket"


def _filter_shared_buckets(df: DataFrame) -> DataFrame:
    """Keep buckets with multiple rows. Counts are staged so AQE can split skewed join partitions."""
    sizes_df = stage(
        df.groupBy("bucket").count().toDF("bucket", "size").filter("size > 1")
    )
    shared_df = stage(df.join(sizes_df, "bucket"))
    release_staged(sizes_df)
    return shared_df
