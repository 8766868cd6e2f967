"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov and others, 2011).

Every common word has its own output slot, and rare words are hashed into additional slots. The slots are the leaves
of a class tree whose depth depends on the vocabulary:

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | slot)

All factors but the last are softmaxes over the summed weights of n-gram and skip-gram features, which are hashed into
one table. The last is the word's smoothed share of its slot, from exact counts of the whole vocabulary. With all
weights at zero, the model reduces to the smoothed unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.functions.sparse import packed, unpack_array
from reelwise.llm.batches import (
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    to_struct_array,
    text_udf,
)
from reelwise.llm.corpus import TEXT
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize, materialize_measured, release_tables

# Each template is (kind, token lags): the bigram, the trigram, and two skip bigrams. Word endings provide a fallback
# for words that are too rare to have well-trained weights.
FEATURE_TEMPLATES = (
    ("word", (1,)),
    ("word", (1, 2)),
    ("word", (2,)),
    ("word", (3,)),
    ("ending", (1,)),
    ("ending", (2,)),
)
SMOOTHING = 0.5

# Maximum number of children per class.
_BRANCHING_FACTOR = 16
_ROW_DTYPE = np.dtype((np.void, _BRANCHING_FACTOR * np.float32().itemsize))
_NUM_ENDINGS = 256
_BOS_KEY = 1
_EOS_KEY = 0
_SLICE_BYTES = 4 << 20
_BATCH_TOKENS = 4096
_MIN_TASK_TOKENS = 4_000_000
_MAX_TASK_TOKENS = 50_000_000
_NUM_BLOCKS = 16
_MIN_HASH_BITS = 16
_MAX_LOGIT = 30
_MAX_EXACT_USE_COUNT = 1 << 23
# A row's learning rate is _STEP / (its use count so far + _PRIOR_USES + _DAMPING * its use count in the batch).
_STEP, _PRIOR_USES, _DAMPING = 16.0, 150.0, 8.0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per word and EOS token, and the text offsets. A key's low byte is a hash of the word ending."""
    words = TokenizedTexts(texts)
    last_two_bytes = (
        words.data[words.ends - 2].astype(np.uint64) << 8 | words.data[words.ends - 1]
    )
    keys = (words.hashes() << 8 | mix64(last_two_bytes) % _NUM_ENDINGS).view(np.int64)
    return np.insert(keys, words.bounds[1:], _EOS_KEY), words.bounds + np.arange(
        len(words.bounds)
    )


class OutputVocabulary:
    """Maps words to output slots, and stores the common words with their counts, most frequent first.

    ``rare_slots`` is the number of rare-word slots per ending. ``masses`` initially excludes the rare words.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, rare_slots: np.ndarray):
        self.keys, self.counts = pd.Index(keys), counts
        self._rare_slots = rare_slots
        self._first_slots = len(keys) + sizes_to_offsets(rare_slots)
        # Each ending has one unknown word, whose smoothing mass is split evenly across the ending's slots.
        self.masses = np.concatenate(
            [counts + SMOOTHING, np.repeat(SMOOTHING / rare_slots, rare_slots)]
        )

    def endings(self) -> np.ndarray:
        return np.concatenate(
            [
                self.keys.to_numpy() % _NUM_ENDINGS,
                np.repeat(np.arange(_NUM_ENDINGS), self._rare_slots),
            ]
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank among the common words (-1 if absent) and its output slot."""
        ranks = self.keys.get_indexer(keys)
        endings = keys % _NUM_ENDINGS
        return ranks, np.where(
            ranks >= 0,
            ranks,
            self._first_slots[endings] + (keys >> 8) % self._rare_slots[endings],
        )


def _build_class_tree(
    masses: np.ndarray, endings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree position of each slot, the tree position of each class, and each class's priors over its children.

    A position is ``parent class id * _BRANCHING_FACTOR + child index``. The root is the last class and has position -1.
    Frequent slots are placed near the root, and slots at the same depth are grouped into classes by ending.
    """
    depths = np.ceil(np.log(masses.sum() / masses) / np.log(_BRANCHING_FACTOR))
    # Cap the depth of slots with no observed word at the depth of the rarest words.
    depths = np.minimum(depths, depths[masses >= SMOOTHING].max()).astype(np.int8)
    positions = np.zeros(len(masses), np.int32)
    priors = []
    depth = depths.max()
    nodes = np.zeros(0, int)
    node_masses = np.zeros(0)
    node_endings = np.zeros(0, int)
    while depth > 0 or len(nodes) > 1:
        leaves = np.flatnonzero(depths == depth)
        node_masses = np.append(node_masses, masses[leaves])
        node_endings = np.append(node_endings, endings[leaves])
        order = np.argsort(node_endings, kind="stable")
        positions[np.append(nodes, leaves)[order]] = (
            len(positions) - len(masses)
        ) * _BRANCHING_FACTOR + np.arange(len(order))
        child_masses = np.pad(
            node_masses[order], (0, -len(order) % _BRANCHING_FACTOR)
        ).reshape(-1, _BRANCHING_FACTOR)
        node_masses = child_masses.sum(axis=1)
        node_endings = node_endings[order[::_BRANCHING_FACTOR]]
        priors.append((child_masses / node_masses[:, None]).astype(np.float32))
        nodes = len(positions) + np.arange(len(child_masses))
        depth = depth - 1
        positions = np.pad(positions, (0, len(child_masses)), constant_values=-1)
    return positions[: len(masses)], positions[len(masses) :], np.vstack(priors)


class Softmaxes:
    """Hierarchical softmax parameters: a row of ``_BRANCHING_FACTOR`` weights and an update count per hash bucket."""

    def __init__(self, vocab: OutputVocabulary, hash_bits: int):
        self.weights = np.zeros((1 << hash_bits, _BRANCHING_FACTOR), np.float32)
        self.uses = np.zeros(1 << hash_bits, np.float32)
        self._shift = np.uint64(64 - hash_bits)
        self._slot_seats, self._class_seats, self._priors = _build_class_tree(
            vocab.masses, vocab.endings()
        )

    def __getstate__(self) -> dict:
        """Compress the tables block by block for pickling, since every node stores a broadcast variable on disk."""
        tables = {
            name: list(map(packed, np.split(vars(self)[name], _NUM_BLOCKS)))
            for name in ("weights", "uses")
        }
        return vars(self) | tables

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.uses = np.concatenate(
            [unpack_array(block, np.float32) for block in state["uses"]]
        )
        self.weights = np.empty((len(self.uses), _BRANCHING_FACTOR), np.float32)
        for rows, block in zip(np.split(self.weights, _NUM_BLOCKS), state["weights"]):
            rows[:] = unpack_array(block, np.float32).reshape(rows.shape)

    def copy(self) -> "Softmaxes":
        """Return a copy with its own weights and use counts. The class tree is shared."""
        clone = object.__new__(Softmaxes)
        vars(clone).update(
            vars(self), weights=self.weights.copy(), uses=self.uses.copy()
        )
        return clone

    def _choices(
        self, features: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token indices, weight rows, probabilities, flat target indices) per tree level, from leaves to root."""
        token_indices = np.arange(len(slots))
        positions = self._slot_seats[slots]
        while len(token_indices):
            classes, targets = np.divmod(positions, _BRANCHING_FACTOR)
            multipliers = mix64(classes.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
            rows = (
                features.take(token_indices, axis=1) * multipliers >> self._shift
            ).view(np.int64)
            scores = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            scores *= self._priors.take(classes, axis=0)
            scores *= (1 / np.einsum("ij->i", scores))[:, None]
            yield token_indices, rows, scores, np.arange(
                len(token_indices)
            ) * _BRANCHING_FACTOR + targets
            positions = self._class_seats[classes]
            token_indices = token_indices[positions >= 0]
            positions = positions[positions >= 0]

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        log_probs = np.zeros(len(slots))
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            for token_indices, _, probabilities, targets in self._choices(
                features[:, batch_slice], slots[batch_slice]
            ):
                log_probs[start + token_indices] += np.log10(
                    probabilities.take(targets)
                )
        return log_probs

    def _add(
        self, rows: np.ndarray, deltas: np.ndarray, duplicate_indices: np.ndarray
    ) -> None:
        """Scatter-add ``deltas`` to the given weight rows. ``rows`` may only repeat at ``duplicate_indices``."""
        if 2 * len(duplicate_indices) < len(rows):
            duplicate_deltas = deltas.take(duplicate_indices, axis=0)
            deltas.view(_ROW_DTYPE).put(duplicate_indices, np.zeros(1, _ROW_DTYPE))
            deltas += self.weights.take(rows, axis=0)
            self.weights.view(_ROW_DTYPE).put(rows, deltas.view(_ROW_DTYPE))
            rows = rows[duplicate_indices]
            deltas = duplicate_deltas
        # View the weights as complex numbers to scatter two at a time.
        flat_indices = (
            rows[:, None] * (_BRANCHING_FACTOR // 2) + np.arange(_BRANCHING_FACTOR // 2)
        ).ravel()
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            flat_indices,
            deltas.view(np.complex64).ravel(),
        )

    def descend(self, features: np.ndarray, slots: np.ndarray) -> None:
        """Take one gradient step on a mini-batch. Each row has its own learning rate, which decays with its use count."""
        for _, rows, gradient, targets in self._choices(features, slots):
            gradient.ravel()[targets] -= 1
            uses_before = self.uses.take(rows)
            np.add.at(self.uses, rows.ravel(), np.float32(1))
            uses_after = self.uses.take(rows)
            steps = -_STEP / (
                uses_before + _PRIOR_USES + _DAMPING * (uses_after - uses_before)
            )
            # A float32 count too large to increment exactly cannot reveal duplicates, so assume its row is duplicated.
            for row, step, is_duplicate in zip(
                rows,
                steps,
                (uses_after > uses_before + 1) | (uses_after >= _MAX_EXACT_USE_COUNT),
            ):
                self._add(
                    row,
                    np.einsum("ij,i->ij", gradient, step),
                    np.flatnonzero(is_duplicate),
                )


class MaxEntModel(NamedTuple):
    """A fitted model: bounded-size parameters to broadcast, and a ``rare`` (key, count) DataFrame to join."""

    outputs: OutputVocabulary
    softmaxes: Softmaxes
    rare: DataFrame
    tokens: int
    distinct_words: int


def _hash_features(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the feature hashes, with one row per feature template and one column per token."""
    positions = concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
    keys_by_kind = {"word": keys.view(np.uint64), "ending": keys.view(np.uint64) << 56}
    features = np.empty((len(FEATURE_TEMPLATES), len(keys)), np.uint64)
    for i, (kind, lags) in enumerate(FEATURE_TEMPLATES):
        features[i] = (i + 1) << 32
        for lag in lags:
            features[i] = mix64(
                features[i]
                + np.where(positions < lag, _BOS_KEY, np.roll(keys_by_kind[kind], lag))
            )
    return features


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2 * _SLICE_BYTES):
        yield pa.record_batch(
            list(np.unique(_hash_tokens(batch["text"])[0], return_counts=True)),
            ["key", "count"],
        )


def _encode_update(block: int, change: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """Compress one block's use counts and the weight deltas of its used rows into a single-row batch."""
    tables = {
        "change": packed(change[uses > 0].astype(np.float16)),
        "uses": packed(uses.astype(np.float32)),
    }
    return pa.RecordBatch.from_pylist([{"block": block} | tables])


def _decode_delta(data: bytes, uses: np.ndarray) -> np.ndarray:
    delta = np.zeros((len(uses), _BRANCHING_FACTOR), np.float16)
    delta[uses > 0] = unpack_array(data, np.float16).reshape(-1, _BRANCHING_FACTOR)
    return delta


def _average_updates(updates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one block's weight deltas across tasks, weighted by how often each task used each row."""
    weighted_sum = 0.0
    total_uses = 0.0
    task_counts = 0
    for update in (row for batch in updates for row in batch.to_pylist()):
        task_uses = unpack_array(update["uses"], np.float32)
        weighted_sum += _decode_delta(update["change"], task_uses) * task_uses[:, None]
        total_uses = total_uses + task_uses
        task_counts = task_counts + (task_uses > 0)
    yield _encode_update(
        update["block"],
        weighted_sum / np.maximum(total_uses, 1)[:, None],
        total_uses / np.maximum(task_counts, 1),
    )


def _train_on(
    shard_df: DataFrame, vocab: OutputVocabulary, softmaxes: Softmaxes
) -> None:
    """Run SGD on each partition from the current weights, then apply the averaged updates to ``softmaxes`` in place."""
    model_broadcast = shard_df.sparkSession.sparkContext.broadcast((vocab, softmaxes))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocab, global_model), rng = model_broadcast.value, np.random.default_rng(0)
        local_model = global_model.copy()
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            keys, offsets = _hash_tokens(batch["text"])
            slots = vocab.look_up(keys)[1]
            features = _hash_features(keys, offsets)
            # Each mini-batch takes every n-th token, so that no single text dominates a step.
            stride = -(-len(slots) // _BATCH_TOKENS)
            for start in rng.permutation(stride):
                local_model.descend(
                    features[:, start::stride].copy(), slots[start::stride].copy()
                )
        local_model.weights -= global_model.weights
        block_updates = np.split(local_model.weights, _NUM_BLOCKS), np.split(
            local_model.uses - global_model.uses, _NUM_BLOCKS
        )
        for block, (delta, block_uses) in enumerate(zip(*block_updates)):
            if block_uses.any():
                yield _encode_update(block, delta, block_uses)

    schema = "block long, change binary, uses binary"
    updates_df = materialize(
        shard_df.mapInArrow(train_partition, schema)
        .groupBy("block")
        .applyInArrow(_average_updates, schema)
    )
    weight_blocks = np.split(softmaxes.weights, _NUM_BLOCKS)
    use_blocks = np.split(softmaxes.uses, _NUM_BLOCKS)
    for update in updates_df.collect():
        block_uses = unpack_array(update.uses, np.float32)
        weight_blocks[update.block] += _decode_delta(update.change, block_uses)
        use_blocks[update.block] += block_uses
    release_tables(updates_df)
    model_broadcast.destroy()


def _build_output_vocabulary(
    common: DataFrame, rare: DataFrame, max_slots: int
) -> OutputVocabulary:
    """Assign each common word a slot, and hash the rare words into as many more, capped at about ``max_slots``."""
    common_table = common.toArrow().sort_by(
        [("count", "descending"), ("key", "ascending")]
    )
    sizes = np.ones(_NUM_ENDINGS, np.int64)
    for ending, size in rare.groupBy(F.pmod("key", _NUM_ENDINGS)).count().collect():
        sizes[ending] = size
    sizes = np.ceil(sizes * min(1, max_slots / sizes.sum())).astype(np.int64)
    vocab = OutputVocabulary(
        common_table["key"].to_numpy(), common_table["count"].to_numpy(), sizes
    )
    offset, size = (
        f"array({', '.join(map(str, values))})[int(pmod(key, {_NUM_ENDINGS}))]"
        for values in (sizes_to_offsets(sizes), sizes)
    )
    by_slot = rare.groupBy(
        F.expr(
            f"{len(common_table)} + {offset} + pmod(shiftright(key, 8), {size})"
        ).alias("slot")
    )
    slot_masses = by_slot.agg(F.expr(f"sum(count + {SMOOTHING}D) AS mass")).toArrow()
    vocab.masses[slot_masses["slot"].to_numpy()] += slot_masses["mass"].to_numpy()
    return vocab


def _num_training_tasks(tokens: int, num_cores: int) -> int:
    """Return the number of tasks to use for a training round of ``tokens`` tokens.

    Each task can emit a full weight table however small its input, and a few long SGD runs learn more than many short
    ones, so another core is used only when there are enough tokens for it. Task size is capped to keep retries cheap.
    """
    return max(
        min(num_cores, 1 + tokens // _MIN_TASK_TOKENS), tokens // _MAX_TASK_TOKENS
    )


def fit_maxent(
    training_df: DataFrame,
    rounds: int = 3,
    max_hash_bits: int = 20,
    max_common: int = 1 << 21,
) -> MaxEntModel:
    """Count the words in the ``text`` column and train the model with one SGD pass over all tokens.

    Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended. They are hashed into ``rounds``
    shards, and the tasks' weights are averaged after each shard (McDonald and others, 2010), so the weights, unlike the
    counts, depend slightly on partitioning. Counts are broadcast for words with a relative frequency of at least
    1 / ``max_common``, which bounds their number; all other counts are joined. Duplicate rows are counted each time.

    The weight table grows with the token count up to ``max_hash_bits``, and the number of rare-word slots grows with
    the vocabulary up to ``max_common``. Both limits bound task memory: beyond them hash collisions increase, but no
    word or feature is dropped.
    """
    texts_df = training_df.selectExpr(f"{TEXT} AS text")
    counts_df = (
        texts_df.mapInArrow(_count_words, "key long, count long")
        .groupBy("key")
        .agg(F.expr("sum(count) AS count"))
    )
    words_df, stats = materialize_measured(
        counts_df, tokens=F.expr("coalesce(sum(count), 0)"), distinct=F.count("*")
    )
    is_common = f"count >= {-(-stats['tokens'] // max_common)}"
    rare_df = words_df.where(f"NOT {is_common}")
    vocab = _build_output_vocabulary(words_df.where(is_common), rare_df, max_common)
    hash_bits = max(
        (stats["tokens"] * len(FEATURE_TEMPLATES)).bit_length(), _MIN_HASH_BITS
    )
    softmaxes = Softmaxes(vocab, min(hash_bits, max_hash_bits))
    num_tasks = _num_training_tasks(
        stats["tokens"] // rounds, texts_df.sparkSession.sparkContext.defaultParallelism
    )
    for shard in range(rounds):
        _train_on(
            texts_df.where(f"pmod(xxhash64(text), {rounds}) = {shard}").coalesce(
                num_tasks
            ),
            vocab,
            softmaxes,
        )
    return MaxEntModel(vocab, softmaxes, rare_df, stats["tokens"], stats["distinct"])


def _compute_partial_scores(
    texts: pa.Array, vocab: OutputVocabulary, softmaxes: Softmaxes
) -> pa.Array:
    """Compute each text's score components except for rare-word counts, and return the rare keys for a later join."""
    keys, offsets = _hash_tokens(texts)
    ranks, slots = vocab.look_up(keys)
    context_scores = softmaxes.log10_probabilities(
        _hash_features(keys, offsets), slots
    ) - np.log10(vocab.masses[slots])
    log_counts = np.append(np.log10(vocab.counts + SMOOTHING), 0)[ranks]
    return to_struct_array(
        n_tokens=np.diff(offsets),
        in_context=np.add.reduceat(context_scores, offsets[:-1]),
        log_counts=np.add.reduceat(log_counts, offsets[:-1]),
        rare=pa.ListArray.from_arrays(
            sizes_to_offsets(ranks < 0)[offsets], keys[ranks < 0]
        ),
    )


def score_texts(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (seen in training) and two log10 text probabilities for each input row.

    ``score`` comes from the maxent model, and ``base_score`` from the unigram model (count + 0.5) / (tokens + 0.5 *
    (distinct words + 1)). Both give an unseen word the weight of a single unknown word: one overall in the unigram
    model, and one per ending in the maxent model. A null or empty text is a single EOS token. Duplicate rows and null
    ids are preserved, and other columns are ignored. A model fitted on no texts treats every token as unknown, and an
    empty input gives an empty result.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.outputs, model.softmaxes)
    )
    schema = "n_tokens long, in_context double, log_counts double, rare array<long>"
    score_udf = text_udf(
        lambda: lambda texts: _compute_partial_scores(texts, *model_broadcast.value),
        schema,
        _SLICE_BYTES,
    )
    scored_df = docs.select("doc_id", score_udf(F.expr(TEXT)).alias("parts")).select(
        "doc_id", "parts.*"
    )
    partial_df = materialize(
        scored_df.selectExpr(
            "*", "size(rare) AS n_rare", "monotonically_increasing_id() AS row_no"
        )
    )
    model_broadcast.destroy()
    rare_matches = join_skewed(
        partial_df.selectExpr("row_no", "explode(rare) AS key"), model.rare, "key"
    ).groupBy("row_no")
    rare_matches = rare_matches.agg(
        *to_columns(
            "count(*) AS n_seen", f"sum(log10(count + {SMOOTHING}D)) AS seen_log_counts"
        )
    )
    joined_df = (
        partial_df.drop("rare")
        .join(rare_matches, "row_no", "left")
        .fillna(0, ["n_seen", "seen_log_counts"])
    )
    log_counts_expr = (
        f"log_counts + seen_log_counts + (n_rare - n_seen) * log10({SMOOTHING}D)"
    )
    total_mass = model.tokens + SMOOTHING * (model.distinct_words + 1)
    return joined_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_rare + n_seen AS n_known",
        f"{log_counts_expr} - n_tokens * log10({total_mass!r}D) AS base_score",
        f"{log_counts_expr} + in_context AS score",
    )
