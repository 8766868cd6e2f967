"""A self-join of a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Identical texts are deduplicated first. Texts that match on a band of their MinHash signatures share an LSH bucket, and
large buckets are split into tiles of bounded size. Within a tile, signatures are compared incrementally, and a pair is
pruned as soon as the posterior probability that it reaches the threshold falls below a tolerance (Satuluri and
Parthasarathy, 2012). Only texts with a surviving pair are fetched, and those pairs are verified on full shingle sets.

Candidate pairs are never materialized as rows, and bucket size is not capped. In a large group of near-duplicates, the
texts close to the group's consensus provably form a clique, so their links are counted without enumerating pairs. Only
the remaining members are compared with the whole group, spread evenly over its tiles. Deduplication does not need link
counts, so it skips that step too.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    encode_binary_array,
    mix64,
    decode_binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    chunk_by_size,
    hash_spans,
    to_struct_array,
    text_udf,
)
from reelwise.llm.corpus import (
    TEXT,
    build_distinct_texts,
    deduplicate_by_text,
    select_with_text_key,
    row_struct,
)
from reelwise.operators.graph import find_component_roots
from reelwise.operators.joins import join_skewed
from reelwise.session import eager_shuffle_cleanup, task_count
from reelwise.sources.scratch import materialize, materialize_measured, release_tables


class JoinSettings(NamedTuple):
    """Texts are linked if their sets of ``shingle_words``-word shingles have a similarity of ``threshold`` or more.

    A pair of similarity s shares no bucket with probability ``(1 - s ** band_values) ** bands``, and is wrongly pruned
    with a probability on the order of ``tolerance``. The combined false negative rate is about 1 in 100,000 at exactly
    0.8, and far lower above it. A tile compares two blocks, each limited to roughly ``block_texts`` texts and
    ``block_words`` words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6
    block_texts: int = 512
    block_words: int = 250_000


_HASHES_PER_PRUNING_STEP = 32
_MINHASH_VALUE_BYTES = 2
_PAIRS_PER_BATCH = 50_000
_MEMBERS_PER_BATCH = 20_000
_BITSET_WORDS_PER_BATCH = 2_000_000
_ASSIGNMENTS_PER_SALT = 1024
# Requested text keys are hashed into this many slots, which bounds the size of the broadcast filter.
_BITMAP_SIZE = 1 << 22
_TILE_KEY = ("bucket", "band", "low", "high")


def _hash_shingles(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. A text with fewer than ``size`` words, or none, is one shingle."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], counts))
    return hash_spans(words.hashes(), starts, ends), sizes_to_offsets(counts)


def _minhash_signatures(texts: pa.Array, settings: JoinSettings) -> pa.Array:
    """Return each text's word count and MinHash signature, keeping 16 bits of the minimum hash per permutation."""
    words = TokenizedTexts(texts)
    shingles, offsets = _hash_shingles(words, settings.shingle_words)
    num_hashes = settings.bands * settings.band_values
    odd_hashes, multipliers = (
        hashes.astype(np.uint32) | 1
        for hashes in (shingles, mix64(np.arange(num_hashes, dtype=np.uint64)))
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = encode_binary_array(
        (min_hashes >> 1).astype("<u2").ravel(), np.arange(len(texts) + 1) * num_hashes
    )
    return to_struct_array(n_words=np.diff(words.bounds), signature=signatures)


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matching hashes for which P(similarity >= threshold) is at least ``tolerance``.

    Under a uniform prior, m matches give the similarity a Beta(m + 1, num_compared - m + 1) posterior, whose mass above
    the threshold is the probability of at most m successes in num_compared + 1 trials.
    """
    trials, probability = num_compared + 1, 0.0
    for matches in range(num_compared):
        probability += (
            math.comb(trials, matches)
            * threshold**matches
            * (1 - threshold) ** (trials - matches)
        )
        if probability >= tolerance:
            return matches
    return num_compared


class _TileBatch:
    """A batch of tiles with flattened members; tile i has the members ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, batch: pa.RecordBatch, settings: JoinSettings):
        self.batch, self.settings = batch, settings
        self.members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        self.bounds = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        self.tile = offsets_to_group_ids(self.bounds)

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate index pairs: all pairs in a one-block tile, or all cross-block pairs in a two-block tile."""
        low, high = (self.batch[name].to_numpy()[self.tile] for name in ("low", "high"))
        in_low = self.members["block"].to_numpy() == low
        ends = self.bounds[1:][self.tile]
        high_starts = (
            self.bounds[:-1] + np.bincount(self.tile[in_low], minlength=len(self.batch))
        )[self.tile]
        starts = np.where(
            low == high, np.arange(len(ends)) + 1, np.where(in_low, high_starts, ends)
        )
        counts = ends - starts
        for chunk in chunk_by_size(counts, _PAIRS_PER_BATCH):
            yield np.repeat(
                np.arange(chunk.start, chunk.stop), counts[chunk]
            ), concat_ranges(starts[chunk], counts[chunk])

    def survivors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cross-clique pairs that survive pruning. Each pair is emitted only for its first matching band."""
        settings = self.settings
        cliques = self.members["clique"].to_numpy()
        signatures = decode_binary_array(self.members["signature"], "<u2")[0].reshape(
            len(self.tile), -1
        )
        step_ends = [
            *range(
                _HASHES_PER_PRUNING_STEP, signatures.shape[1], _HASHES_PER_PRUNING_STEP
            ),
            signatures.shape[1],
        ]
        required_matches = [
            min_required_matches(end, settings.threshold, settings.tolerance)
            for end in step_ends
        ]
        bands = self.batch["band"].to_numpy()[self.tile]
        band_keys = np.zeros((len(signatures), settings.bands), np.uint64)
        for offset in range(settings.band_values):
            band_keys = mix64(band_keys ^ signatures[:, offset :: settings.band_values])
        for first, second in self._candidates():
            cross_clique = cliques[first] != cliques[second]
            first = first[cross_clique]
            second = second[cross_clique]
            matches = np.zeros(np.count_nonzero(cross_clique), np.int64)
            for start, end, min_matches in zip(
                [0, *step_ends], step_ends, required_matches
            ):
                matches += np.count_nonzero(
                    signatures[first, start:end] == signatures[second, start:end],
                    axis=1,
                )
                is_candidate = matches >= min_matches
                first = first[is_candidate]
                second = second[is_candidate]
                matches = matches[is_candidate]
            is_first_band = (band_keys[first] == band_keys[second]).argmax(
                axis=1
            ) == bands[first]
            yield first[is_first_band], second[is_first_band]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the surviving pairs whose exact similarity reaches the threshold, along with that similarity."""
        first, second = (np.concatenate(side) for side in zip(*self.survivors()))
        shingles, offsets = _hash_shingles(
            TokenizedTexts(self.members["text"]), self.settings.shingle_words
        )
        similarity = np.zeros(len(first))
        pair_offsets = np.searchsorted(first, self.bounds)
        for start, stop, pairs in zip(
            self.bounds, self.bounds[1:], map(slice, pair_offsets, pair_offsets[1:])
        ):
            tile_shingles = shingles[offsets[start] : offsets[stop]]
            owners = offsets_to_group_ids(offsets[start : stop + 1])
            similarity[pairs] = _exact_jaccard(
                tile_shingles, owners, first[pairs] - start, second[pairs] - start
            )
        is_linked = similarity >= self.settings.threshold
        return first[is_linked], second[is_linked], similarity[is_linked]


def _exact_jaccard(
    shingles: np.ndarray, owners: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of pairs in one tile, using a bitset per text over the repeated shingles."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_repeated = counts[codes] > 1
    columns = (np.cumsum(counts > 1) - 1)[codes[is_repeated]]
    bitsets = np.zeros(
        (owners[-1] + 1, np.count_nonzero(counts > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (owners[is_repeated], columns // 64),
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    sizes = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64) + np.bincount(
        owners[~is_repeated], minlength=len(bitsets)
    )
    intersection = np.zeros(len(first), np.int64)
    for chunk in chunk_by_size(
        np.full(len(first), bitsets.shape[1]), _BITSET_WORDS_PER_BATCH
    ):
        intersection[chunk] = np.bitwise_count(
            bitsets[first[chunk]] & bitsets[second[chunk]]
        ).sum(axis=1)
    return intersection / (sizes[first] + sizes[second] - intersection)


def find_consensus_clique(
    texts: pa.Array, settings: JoinSettings
) -> tuple[bytes, np.ndarray]:
    """Return a digest of the majority (consensus) shingles and a mask of the texts close enough to form a clique.

    If two texts lack m and m' of c consensus shingles and have e and e' others, their similarity is at least
    (c - m - m') / (c + e + e'). That lies between (c - 2m) / (c + 2e) and the same for the other text, so each text
    can be tested independently, and the bound also holds between texts from different calls with the same digest.
    """
    shingles, offsets = _hash_shingles(TokenizedTexts(texts), settings.shingle_words)
    values, codes = np.unique(shingles, return_inverse=True)
    owners, codes = np.divmod(
        np.unique(offsets_to_group_ids(offsets) * len(values) + codes), len(values)
    )
    in_consensus = 2 * np.bincount(codes) > len(texts)
    size = np.count_nonzero(in_consensus)
    overlap = np.bincount(owners, in_consensus[codes])
    lower_bound = (size - 2 * (size - overlap)) / (
        size + 2 * (np.bincount(owners) - overlap)
    )
    return (
        xxhash.xxh3_128_digest(values[in_consensus].tobytes()),
        lower_bound >= settings.threshold,
    )


def _group_by_tile(assignments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per tile with its sorted ``members``.

    Tiles are expensive to process relative to their size, so an explicit partition count prevents coalescing.
    """
    member = F.struct("block", "text_no", "clique", "signature", *columns)
    members = F.sort_array(F.collect_list(member)).alias("members")
    return (
        assignments.repartition(task_count(assignments.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(members)
    )


def _with_block_counts(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Drop single-text buckets and replace ``n_words`` with the number of ``blocks`` each bucket is split into."""
    load = f"greatest(count(*) / {settings.block_texts}, sum(n_words) / {settings.block_words})"
    sizes = members.groupBy("bucket").agg(
        *to_columns(
            "count(*) AS texts", f"int(least(ceil({load}), count(*))) AS blocks"
        )
    )
    return join_skewed(
        members.drop("n_words"), sizes.filter("texts > 1").drop("texts"), "bucket"
    )


def _assign_lsh_buckets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (text_no, band, bucket, blocks) for each LSH bucket that a text shares with another text."""
    band_bytes = settings.band_values * _MINHASH_VALUE_BYTES
    bucket_exprs = (
        f"xxhash64({band}, substr(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(settings.bands)
    )
    banded = texts.selectExpr(
        "text_no",
        "n_words",
        f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)",
    )
    return _with_block_counts(banded, settings)


def _materialize_buckets(
    texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, bool]:
    """Materialize the shared buckets, and report whether any is split into multiple blocks."""
    with eager_shuffle_cleanup(texts.sparkSession):
        bucketed, metrics = materialize_measured(
            _assign_lsh_buckets(texts, settings), any_cut=F.expr("any(blocks > 1)")
        )
    return bucketed, bool(metrics["any_cut"])


def _assign_tiles(bucketed: DataFrame, block: str, other_blocks: str) -> DataFrame:
    """Assign each text to the tiles that pair its ``block`` with each of ``other_blocks``. Both are SQL expressions."""
    paired = bucketed.selectExpr("*", f"int({block}) AS block").selectExpr(
        "*", f"explode({other_blocks}) AS other"
    )
    tile_exprs = [
        "bucket",
        "band",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    ]
    return paired.selectExpr(*tile_exprs, "block", "text_no")


def _block_id_expr(num_blocks_expr: str) -> str:
    return f"pmod(xxhash64(text_no, bucket), {num_blocks_expr})"


def _outsider_seats(bucketed: DataFrame, roots: DataFrame) -> DataFrame:
    """Return tile assignments covering all pairs in each bucket, except pairs within its largest component."""
    with_roots = bucketed.join(
        roots.withColumnRenamed("node", "text_no"), "text_no", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "text_no"))
    components = (
        with_roots.groupBy("bucket", "blocks", "root").count().groupBy("bucket")
    )
    inner_blocks = "int(ceil(max(blocks) * max(count) / sum(count))) AS inner_blocks"
    outer_blocks = "int(ceil(max(blocks) * (sum(count) - max(count)) / sum(count))) AS outer_blocks"
    block_counts = components.agg(
        *to_columns("max(struct(count, root)).root AS main", inner_blocks, outer_blocks)
    )
    block = f"if(root = main, outer_blocks + {_block_id_expr('inner_blocks')}, {_block_id_expr('outer_blocks')})"
    other_blocks = "sequence(0, outer_blocks + if(root = main, 0, inner_blocks) - 1)"
    return _assign_tiles(
        join_skewed(with_roots, block_counts.filter("outer_blocks > 0"), "bucket"),
        block,
        other_blocks,
    )


def _enrich_assignments(
    assignments: DataFrame, across: bool, lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the columns that ``lookup`` joins on ``text_no`` to each assignment, without making any text a hot key.

    With one-block tiles, a text has at most one assignment per band. When tiles span blocks (``across``), it may be
    paired with every block of a huge bucket. Those assignments are salted, and the text is looked up once per salt.
    """
    if not across:
        return lookup(assignments)
    salt = f"if(low = high, 0, xxhash64(bucket, (low + high) DIV {_ASSIGNMENTS_PER_SALT})) AS salt"
    salted = assignments.selectExpr("*", salt)
    join_keys = ["text_no", "salt"]
    return salted.join(lookup(salted.select(*join_keys).distinct()), join_keys)


def _prune_assignments(assignments: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep the assignments with a pair in their tile that survives pruning. The input must include signatures."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
            ):
                tiles = _TileBatch(batch[chunk], settings)
                is_candidate = np.zeros(len(tiles.members), bool)
                for first, second in tiles.survivors():
                    is_candidate[first] = is_candidate[second] = True
                tile_columns = {
                    name: tiles.batch[name].take(tiles.tile[is_candidate])
                    for name in _TILE_KEY
                }
                member_columns = {
                    name: tiles.members[name].filter(is_candidate)
                    for name in ("block", "text_no")
                }
                yield pa.record_batch(tile_columns | member_columns)

    return _group_by_tile(assignments).mapInArrow(
        prune, "bucket long, band int, low int, high int, block int, text_no long"
    )


def _build_signature_table(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build the table of distinct texts with their ``n_words`` and ``signature``, each in a singleton ``clique``."""
    sketch = text_udf(
        lambda: partial(_minhash_signatures, settings=settings),
        "n_words long, signature binary",
    )(F.expr(TEXT))
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = build_distinct_texts(
            select_with_text_key(docs, sketch.alias("sketch")).select(
                "doc_id", "text_key", "sketch.*"
            )
        )
    return texts.selectExpr("*", "text_no AS clique")


def _join_text(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` on ``text_key``. A broadcast semi-join filters out most unneeded texts before the shuffle."""
    key_hash = F.expr(f"pmod(xxhash64(text_key), {_BITMAP_SIZE}) AS mark")
    keyed_texts = select_with_text_key(docs, F.expr(f"{TEXT} AS text")).select(
        "*", key_hash
    )
    prefiltered = keyed_texts.join(
        F.broadcast(wanted.select(key_hash).distinct()), "mark", "left_semi"
    )
    return (
        deduplicate_by_text(prefiltered).drop("doc_id", "mark").join(wanted, "text_key")
    )


def _assign_home_buckets(large_buckets: DataFrame) -> DataFrame:
    """Assign each text a single home ``bucket`` that its near-duplicates are likely to share.

    Each text votes for its largest bucket, and is assigned the bucket with the most votes among that bucket's members.
    """
    preferred = large_buckets.groupBy("text_no").agg(
        F.expr("max(struct(blocks, bucket)).bucket AS favourite")
    )
    votes = (
        large_buckets.join(preferred, "text_no").groupBy("bucket", "favourite").count()
    )
    winners = votes.groupBy("bucket").agg(
        F.expr("max(struct(count, favourite)).favourite AS winner")
    )
    home_buckets = join_skewed(
        preferred.withColumnRenamed("favourite", "bucket"), winners, "bucket"
    )
    return home_buckets.selectExpr("text_no", "winner AS bucket")


def _find_cliques(
    docs: DataFrame, texts: DataFrame, large_buckets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Materialize (text_no, links, hub) for cliques of mutually linked texts in the multi-block buckets.

    Each text is read once, in one block of its home bucket. Blocks from the same group of near-duplicates reach the
    same consensus, so grouping by its digest merges their qualifying texts into one clique.
    """

    def select_clique_members(block: pa.Table) -> pa.Table:
        digest, in_clique = find_consensus_clique(
            block["text"].combine_chunks(), settings
        )
        return (
            block.select(["text_no", "copies"])
            .append_column("digest", pa.repeat(digest, len(block)))
            .filter(in_clique)
        )

    home_buckets = _assign_home_buckets(large_buckets).join(
        texts.select("text_no", "text_key", "copies", "n_words"), "text_no"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        with_blocks = materialize(
            _with_block_counts(home_buckets, settings).selectExpr(
                "*", f"{_block_id_expr('blocks')} AS block"
            )
        )
        blocks = _join_text(with_blocks, docs).groupBy("bucket", "block")
        clique_texts = materialize(
            blocks.applyInArrow(
                select_clique_members, "text_no long, copies long, digest binary"
            )
        )
    totals = clique_texts.groupBy("digest").agg(
        *to_columns("sum(copies) AS documents", "min(text_no) AS hub")
    )
    members = join_skewed(clique_texts, totals, "digest")
    cliques = materialize(
        members.selectExpr("text_no", "documents - copies AS links", "hub")
    )
    release_tables(with_blocks, clique_texts)
    return cliques


class _LinkOutput(NamedTuple):
    """The rows to make of the (members, first, second, similarity) of some tiles' links."""

    rows: Callable[..., pa.RecordBatch]
    schema: str


def _join_signatures(
    wanted: DataFrame, texts: DataFrame, cliques: DataFrame | None
) -> DataFrame:
    """Join the columns of ``texts`` on ``text_no``. Cliques are looked up only for those rows, not for all texts."""
    with_signatures = wanted.join(texts, "text_no")
    if cliques is None:
        return with_signatures
    with_hubs = with_signatures.join(
        cliques.select("text_no", "hub"), "text_no", "left"
    )
    return with_hubs.withColumn("clique", F.coalesce("hub", "clique")).drop("hub")


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    assignments: DataFrame,
    settings: JoinSettings,
    output: _LinkOutput,
    across: bool,
    cliques: DataFrame | None = None,
) -> DataFrame:
    """Prune and verify each tile's pairs, and materialize the links. Set ``across`` if a tile may have two blocks."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            lengths = pc.binary_length(
                batch["members"].flatten().field("text")
            ).to_numpy()
            for chunk in chunk_by_size(
                np.diff(sizes_to_offsets(lengths)[sizes_to_offsets(sizes)]) + sizes**2,
                SLICE_BYTES,
            ):
                tiles = _TileBatch(batch[chunk], settings)
                yield output.rows(tiles.members, *tiles.links())

    add_signatures = partial(_join_signatures, texts=texts, cliques=cliques)
    with eager_shuffle_cleanup(docs.sparkSession):
        candidates = materialize(
            _prune_assignments(
                _enrich_assignments(assignments, across, add_signatures), settings
            )
        )
        with_text = _enrich_assignments(
            candidates, across, lambda wanted: _join_text(add_signatures(wanted), docs)
        )
        verified = materialize(
            _group_by_tile(with_text, "doc_id", "copies", "text").mapInArrow(
                verify, output.schema
            )
        )
    release_tables(candidates)
    return verified


def _build_pair_rows(
    members: pa.RecordBatch, first: np.ndarray, second: np.ndarray, jaccard: np.ndarray
) -> pa.RecordBatch:
    text_nos = members["text_no"].to_numpy()
    earlier = np.where(text_nos[first] < text_nos[second], first, second)
    ids = [members["doc_id"].take(side) for side in (earlier, first + second - earlier)]
    return pa.record_batch([*ids, jaccard], ["doc_id", "other_id", "jaccard"])


def _summarize_links(
    members: pa.RecordBatch, first: np.ndarray, second: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return each linked member's count of linked documents and its connected component's representative (``hub``)."""
    copies = members["copies"].to_numpy()
    links = np.zeros(len(members), np.int64)
    hubs = np.arange(len(members))
    np.add.at(links, first, copies[second])
    np.add.at(links, second, copies[first])
    while (unmerged := hubs[first] != hubs[second]).any():
        first = hubs[first[unmerged]]
        second = hubs[second[unmerged]]
        np.minimum.at(hubs, np.maximum(first, second), np.minimum(first, second))
        while (hubs != hubs[hubs]).any():
            hubs = hubs[hubs]
    text_nos = members["text_no"]
    return pa.record_batch(
        [text_nos, links, text_nos.take(hubs)], ["text_no", "links", "hub"]
    ).filter(links > 0)


_PAIR_OUTPUT = _LinkOutput(
    _build_pair_rows, "doc_id long, other_id long, jaccard double"
)
_SUMMARY_OUTPUT = _LinkOutput(_summarize_links, "text_no long, links long, hub long")


def _assign_all_tiles(bucketed: DataFrame) -> DataFrame:
    return _assign_tiles(bucketed, _block_id_expr("blocks"), "sequence(0, blocks - 1)")


def _summarize_all_links(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return summaries that count each link once: from the clique size within a clique, and otherwise from its tile."""
    bucketed, has_large_buckets = _materialize_buckets(texts, settings)
    assignments = _assign_all_tiles(bucketed.filter("blocks = 1"))
    large_buckets = bucketed.filter("blocks > 1")
    if not has_large_buckets:
        return _verify_candidates(
            docs, texts, assignments, settings, _SUMMARY_OUTPUT, across=False
        )
    cliques = _find_cliques(docs, texts, large_buckets, settings)
    assignments = assignments.union(
        _outsider_seats(
            large_buckets, cliques.selectExpr("text_no AS node", "hub AS root")
        )
    )
    return _verify_candidates(
        docs,
        texts,
        assignments,
        settings,
        _SUMMARY_OUTPUT,
        across=True,
        cliques=cliques,
    ).union(cliques)


def _resolve_hub_roots(hubs: DataFrame) -> DataFrame:
    return find_component_roots(
        hubs.filter("hub != text_no").select("text_no", "hub").distinct(),
        "text_no",
        "hub",
    )


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (text_key, class_id, n_links) for each distinct text."""
    texts = _build_signature_table(docs, settings)
    summaries = _summarize_all_links(docs, texts, settings)
    roots = _resolve_hub_roots(summaries)
    # Look up each class's id once, so members of a large class join a table of classes rather than of all texts.
    root_ids = (
        roots.select("root")
        .distinct()
        .join(texts.selectExpr("text_no AS root", "doc_id AS root_id"), "root")
    )
    with_root_ids = join_skewed(roots, materialize(root_ids), "root")
    link_counts = summaries.groupBy("text_no").agg(F.expr("sum(links) AS links"))
    joined = texts.join(link_counts, "text_no", "left").join(
        with_root_ids.withColumnRenamed("node", "text_no"), "text_no", "left"
    )
    return joined.selectExpr(
        "text_key",
        "if(root IS NULL, doc_id, root_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def assign_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's doc_id, ``n_links`` to other rows, and ``class_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is one shingle, so null,
    empty and blank texts form one class. Identical texts and duplicate rows are linked to each other, and the
    threshold is inclusive. A class has a null id only if all its rows do. Long texts are not truncated. Other columns
    are ignored, and empty input gives empty output.
    """
    return join_skewed(
        select_with_text_key(docs), _cluster_texts(docs, settings), "text_key"
    ).select("doc_id", "class_id", "n_links")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return (doc_id, other_id, jaccard) for each linked pair of distinct texts, using their lowest ids, lower first.

    Unlike ``assign_similarity_classes``, this enumerates all pairs in a group of near-duplicates, so it is intended
    for inspection.
    """
    texts = _build_signature_table(docs, settings)
    return _verify_candidates(
        docs,
        texts,
        _assign_all_tiles(_assign_lsh_buckets(texts, settings)),
        settings,
        _PAIR_OUTPUT,
        across=True,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per similarity class, the one with the lowest id, with all its columns unchanged.

    Texts are first compared only within their blocks, which takes linear time. Each band assigns blocks differently,
    so this pass already connects a large group of near-duplicates. Only the texts outside that group are then compared
    with the whole bucket.
    """
    texts = _build_signature_table(docs, settings)
    bucketed, has_large_buckets = _materialize_buckets(texts, settings)
    assignments = _assign_tiles(bucketed, _block_id_expr("blocks"), "array(block)")
    roots = _resolve_hub_roots(
        _verify_candidates(
            docs, texts, assignments, settings, _SUMMARY_OUTPUT, across=False
        )
    )
    if has_large_buckets:
        assignments = _outsider_seats(bucketed.filter("blocks > 1"), roots)
        extra_links = _verify_candidates(
            docs, texts, assignments, settings, _SUMMARY_OUTPUT, across=True
        )
        roots = _resolve_hub_roots(extra_links.select("text_no", "hub").union(roots))
    duplicate_keys = texts.join(
        roots.withColumnRenamed("node", "text_no"), "text_no"
    ).select("text_key")
    return (
        deduplicate_by_text(select_with_text_key(docs, row_struct()))
        .join(duplicate_keys, "text_key", "left_anti")
        .select("row.*")
    )
