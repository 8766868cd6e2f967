"""Cosine similarity self-join on full tf-idf document vectors, using prefix filtering to avoid comparing all pairs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import sparse
from reelwise.functions.core import to_columns, hash128, fast_round
from reelwise.operators.joins import join_skewed, join_sliced
from reelwise.operators.pairs import Tiling
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, materialize_measured

# When more documents than this share a vector, only the first is compared and its pairs are copied to the duplicates.
DUPLICATE_GROUP_THRESHOLD = 50

# A signature excludes the document's most frequent terms while their norm is below this fraction of the threshold.
# Any value below 1 gives full recall. A smaller one computes more term products and leaves fewer candidates to verify.
_PREFIX_SHARE = 0.85
_ROUNDING_MARGIN = 1e-6
_SIDES = ("first", "second")
# Approximate maximum number of vector entries per block. Each task holds two blocks in memory.
_ENTRIES_PER_BLOCK = 3_000_000
_PAIR_BATCH_SIZE = 100_000


def find_related_pairs(
    vectors: DataFrame,
    threshold: float = 0.3,
    many_copies: int = DUPLICATE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return (first_movie, second_movie, similarity) for all pairs with a cosine of at least ``threshold``.

    ``vectors`` is the output of ``build_unit_vectors``. A document's signature excludes its most frequent terms, which
    together cannot reach the threshold. Partial dot products are computed on signatures only, and the exact cosine is
    then computed for the candidates that could still reach the threshold with the excluded terms.
    """
    n_entries = F.expr("nvl(sum(size(entries)), 0)")
    documents, doc_metrics = materialize_measured(
        build_document_signatures(vectors, threshold), entries=n_entries
    )
    group_aggs = to_columns(
        "min(movie_id) AS original",
        "count(*) AS list_size",
        "min_by(mass, movie_id) AS inner_similarity",
    )
    groups = documents.groupBy("look").agg(*group_aggs)
    groups, group_metrics = materialize_measured(
        groups.filter(f"list_size > {many_copies}"), groups=F.count("*")
    )
    deduplicated = join_skewed(documents, groups, "look", "left").filter(
        "original IS NULL OR original = movie_id"
    )
    pairs = _find_similar_pairs(
        _assign_tiles(deduplicated, doc_metrics["entries"]),
        threshold - _ROUNDING_MARGIN,
    )
    pairs = pairs.union(groups.select("original", "original", "inner_similarity"))
    pairs = pairs.filter(f"{fast_round('similarity', 6)} >= {threshold}D")
    if group_metrics["groups"]:
        pairs = _expand_pairs_to_duplicates(
            materialize(pairs), groups, join_skewed(documents, groups, "look")
        )
    ordered_id_exprs = [
        "least(first, second) AS first_movie",
        "greatest(first, second) AS second_movie",
    ]
    return pairs.selectExpr(*ordered_id_exprs, "similarity")


def build_document_signatures(vectors: DataFrame, threshold: float) -> DataFrame:
    """Build one row per document with its (term, weight, in_signature) ``entries`` and a vector hash, ``look``.

    Duplicates have the same hash. ``mass`` is the squared norm of all entries, and ``rest`` is the norm of the entries
    outside the signature.
    """
    doc_freq_window = "OVER (PARTITION BY movie_id ORDER BY doc_freq DESC, term)"
    in_signature = f"sqrt(sum(weight * weight) {doc_freq_window}) >= {_PREFIX_SHARE * threshold}D AS in_signature"
    vector_hash = hash128(
        "concat(entries.term, transform(entries.weight, weight -> bigint(weight * 1e12)))"
    )
    # A term unique to one document adds nothing to any dot product, and the vector's norm already includes its weight.
    entries = vectors.filter("doc_freq > 1").selectExpr("*", in_signature)
    documents = entries.groupBy("movie_id").agg(
        *to_columns(
            "sort_array(collect_list(struct(xxhash64(term) AS term, weight, in_signature))) AS entries",
            "sum(weight * weight) AS mass",
            "sqrt(sum(if(in_signature, 0, weight * weight))) AS rest",
        )
    )
    return documents.selectExpr("*", f"{vector_hash} AS look")


def _assign_tiles(documents: DataFrame, n_entries: int) -> DataFrame:
    """Hash the output of ``build_document_signatures`` into blocks and replicate it to one ``tile`` per block pair.

    Within a tile, ``asks`` marks the probe side and ``answers`` marks the indexed side.
    """
    n_blocks = max(
        math.isqrt(2 * task_count(documents.sparkSession)),
        1 + n_entries // _ENTRIES_PER_BLOCK,
    )
    tiling = Tiling(n_blocks, n_blocks, [])
    block_exprs = (
        f"pmod(xxhash64(movie_id), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks - 1})) AS other",
    )
    tiled = documents.selectExpr("*", *block_exprs).selectExpr(
        f"{tiling.tile('least(block, other)', 'greatest(block, other)')} AS tile",
        "block <= other AS asks",
        "block >= other AS answers",
        "movie_id",
        "rest",
        *(f"entries.{name} AS {name}" for name in ("term", "weight", "in_signature")),
    )
    return tiled.repartitionById(tiling.tiles, "tile")


def _find_similar_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """(first, second, similarity) for the pairs of each tile whose cosine reaches the bar. No other leaves its task.

    Both rests are prefixes of one order, so all common terms outside the two signatures lie in the longer rest. They
    add at most its length.
    """

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids, prefix_norms, is_probe, is_indexed = (
            tile[name].to_numpy() for name in ("movie_id", "rest", "asks", "answers")
        )
        sizes = pc.list_value_length(tile["term"]).to_numpy()
        terms = (
            sparse.flatten_lists(tile["term"]).dictionary_encode().indices.to_numpy()
        )
        weights = sparse.flatten_lists(tile["weight"]).to_numpy()
        in_signature = sparse.flatten_lists(tile["in_signature"]).to_numpy(
            zero_copy_only=False
        )
        del tile

        offsets = np.cumsum(sizes) - sizes
        min_dot = threshold - prefix_norms.max()
        postings = np.flatnonzero(in_signature & is_indexed.repeat(sizes))
        postings = postings[np.argsort(terms[postings], kind="stable")]
        posting_rows = np.arange(len(ids)).repeat(sizes)[postings]
        posting_weights = weights[postings]
        counts = np.bincount(terms[postings], minlength=terms.max() + 1)
        starts = np.cumsum(counts) - counts
        dots = np.zeros(len(ids))
        dense_vector = np.zeros(len(counts))

        def find_matches(row: int) -> tuple[np.ndarray, np.ndarray]:
            row_slice = slice(offsets[row], offsets[row] + sizes[row])
            probe_terms = terms[row_slice][in_signature[row_slice]]
            if is_indexed[row]:
                # Rows are probed in order, so this one is first in its posting lists. Skip it to compare each pair once.
                starts[probe_terms] += 1
                counts[probe_terms] -= 1
            indices = sparse.spans(starts[probe_terms], counts[probe_terms])
            hit_rows = posting_rows[indices]
            np.add.at(
                dots,
                hit_rows,
                posting_weights[indices]
                * weights[row_slice][in_signature[row_slice]].repeat(
                    counts[probe_terms]
                ),
            )
            candidates = hit_rows[dots[hit_rows] >= min_dot]
            candidates = np.unique(
                candidates[
                    dots[candidates]
                    + np.maximum(prefix_norms[candidates], prefix_norms[row])
                    >= threshold
                ]
            )
            lengths, dense_vector[terms[row_slice]] = (
                sizes[candidates],
                weights[row_slice],
            )
            indices = sparse.spans(offsets[candidates], lengths)
            cosines = np.add.reduceat(
                dense_vector[terms[indices]] * weights[indices],
                lengths.cumsum() - lengths,
            )
            dots[hit_rows] = dense_vector[terms[row_slice]] = 0
            return candidates[cosines >= threshold], cosines[cosines >= threshold]

        probe_rows = np.flatnonzero(is_probe).tolist()
        buffer = []
        n_buffered = 0
        for row in probe_rows:
            matches, cosines = find_matches(row)
            if len(matches):
                buffer.append((ids[[row] * len(matches)], ids[matches], cosines))
                n_buffered += len(matches)
            if buffer and (n_buffered >= _PAIR_BATCH_SIZE or row == probe_rows[-1]):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*buffer))), [*_SIDES, "similarity"]
                )
                buffer, n_buffered = [], 0

    id_type = dict(tiles.dtypes)["movie_id"]
    return tiles.groupBy("tile").applyInArrow(
        match_tile, f"first {id_type}, second {id_type}, similarity double"
    )


def _expand_pairs_to_duplicates(
    pairs: DataFrame, groups: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Expand each pair to all duplicates of its two documents. A self-pair expands to the pairs within its group."""
    pairs = pairs.selectExpr("*", "first = second AS is_inner")
    for side in _SIDES:
        with_sizes = join_skewed(
            pairs, groups.selectExpr(f"original AS {side}", "list_size"), side, "left"
        )
        members = duplicates.selectExpr(f"original AS {side}", "list_size", "movie_id")
        expanded = join_sliced(
            with_sizes.filter("list_size IS NOT NULL"),
            members,
            [side],
            "movie_id",
            DUPLICATE_GROUP_THRESHOLD,
        )
        expanded = expanded.withColumn(side, F.col("movie_id")).select(*pairs.columns)
        pairs = materialize(
            with_sizes.filter("list_size IS NULL")
            .select(*pairs.columns)
            .union(expanded)
        )
    return pairs.filter("NOT is_inner OR first < second")
