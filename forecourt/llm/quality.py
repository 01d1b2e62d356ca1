"""Scores text quality by logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013), whose L1 penalty leaves most
weights at exactly zero. Training runs on shards of the examples in parallel, and their states are
averaged after each epoch (iterative parameter mixing: McDonald, Hall and Mann, NAACL 2010).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_binary_array,
    iter_slices_by_bytes,
    get_run_positions,
    get_text_buffers,
)
from forecourt.llm.hashing import STEP, WHITE_SPACE, hash_ngrams, hash_tokens
from forecourt.llm.workers import prepare_workers
from forecourt.sources.scratch import materialize, scratch_scope

# ASCII punctuation runs are separate tokens and case is preserved, as both help detect low quality.
_TOKEN_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)
_SHAPES = bytes.maketrans(
    f"{string.ascii_uppercase}{string.digits}{string.ascii_lowercase}".encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"0" * 10 + b"x" * 154,
)


@dataclass(frozen=True)
class QualityConfig:
    """Feature hashing and training settings.

    `bits` fixes the model size regardless of the data. `alpha`, `beta`, `l1` and `l2` are the
    standard FTRL hyperparameters.
    """

    bits: int = 20
    longest_gram: int = 2
    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    passes: int = 3
    shards: int = 8


def _tokenize_words_and_shapes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed words, then hashed word shapes such as `Xxxx`, which generalize to unseen words.

    For the same reason, any word that repeats the previous one is replaced by a sentinel token.
    """
    words, sizes = hash_tokens(texts, _TOKEN_CLASSES)
    yield np.where(
        (words == np.roll(words, 1)) & (get_run_positions(sizes)[1] > 0), STEP, words
    ), sizes
    data, offsets = get_text_buffers(texts)
    shapes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    yield hash_tokens(to_binary_array(shapes, offsets), _TOKEN_CLASSES)


def _extract_features(
    texts: pa.Array, settings: QualityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of n-gram counts as (row, feature, value) arrays, sorted by row.

    Each row is L2-normalized so that a text's score does not depend on its length.
    """
    row_keys = np.arange(len(texts)) << settings.bits
    keys = []
    for tokens, sizes in _tokenize_words_and_shapes(texts):
        for width in range(1, settings.longest_gram + 1):
            ngrams, counts = hash_ngrams(tokens, sizes, width)
            keys.append(
                np.repeat(row_keys, counts)
                | (ngrams >> (64 - settings.bits)).view(np.int64)
            )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row = unique_keys >> settings.bits
    feature = unique_keys & ((1 << settings.bits) - 1)
    norms = np.sqrt(np.bincount(row, np.square(counts, dtype=np.float64)))
    return row, feature, counts / norms[row]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_weights(
    z: np.ndarray, n: np.ndarray, settings: QualityConfig
) -> np.ndarray:
    """Compute the weights that minimize the regularized loss from the FTRL accumulators."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _update_ftrl_state(
    state: np.ndarray, texts: pa.Array, labels: np.ndarray, settings: QualityConfig
) -> None:
    """Update `state` (rows z and n, with the bias last) in place, one example at a time."""
    z, n = state
    row, features, values = _extract_features(texts, settings)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    for label, start, stop in zip(labels, offsets, offsets[1:]):
        idx = np.append(features[start:stop], -1)
        x = np.append(values[start:stop], 1)
        n_old = n[idx]
        weights = _compute_weights(z[idx], n_old, settings)
        gradient = (_sigmoid(weights @ x) - label) * x
        n[idx] = n_new = n_old + gradient**2
        z[idx] += (
            gradient - weights * (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed n-gram, followed by the bias."""

    settings: QualityConfig
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1, from a sparse dot product with the weights."""
        margins = np.full(len(texts), self.weights[-1])
        for chunk in iter_slices_by_bytes(texts):
            row, feature, value = _extract_features(texts[chunk], self.settings)
            margins[chunk] += np.bincount(
                row, self.weights[feature] * value, chunk.stop - chunk.start
            )
        return _sigmoid(margins)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column of scores from 0 to 1 that depend only on the text.

        Null and empty texts are scored on the bias alone.
        """
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return quality(text)


def _train_epoch(
    examples: DataFrame, state: np.ndarray, num_shards: int, settings: QualityConfig
) -> None:
    """Train on each shard starting from `state`, then add the mean delta to `state` in place."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        local_state = broadcast_state.value.copy()
        for batch in shard.to_batches():
            for chunk in iter_slices_by_bytes(batch["text"]):
                _update_ftrl_state(
                    local_state,
                    batch["text"][chunk],
                    batch["label"][chunk].to_numpy(),
                    settings,
                )
        local_state -= broadcast_state.value
        changed = np.flatnonzero(local_state[0])
        return pa.table(
            {
                "feature": changed,
                "z": local_state[0, changed],
                "n": local_state[1, changed],
            }
        )

    by_shard = examples.groupBy("shard")
    deltas = by_shard.applyInArrow(train_shard, "feature long, z double, n double")
    totals = (
        deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    state[:, totals["feature"].to_numpy()] += (
        np.array([totals["z"], totals["n"]]) / num_shards
    )


def train(
    examples: DataFrame, settings: QualityConfig = QualityConfig()
) -> QualityModel:
    """Fit a model to (text, label) rows. Each shard must fit in a single task's memory.

    Rows whose label is not 0 or 1 are dropped, null texts are treated as empty, and rows are
    deduplicated. With no examples, every text scores 0.5. The model does not depend on the order
    or partitioning of the rows.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    valid_examples = (
        examples.filter("label IN (0, 1)")
        .selectExpr("text", "int(label) AS label")
        .distinct()
    )
    row_hash = F.xxhash64("text", "label")
    state = np.zeros((2, (1 << settings.bits) + 1))
    with scratch_scope(spark):
        sharded = materialize(
            valid_examples.withColumns(
                {"order": row_hash, "shard": F.pmod(row_hash, F.lit(settings.shards))}
            )
        )
        num_shards = sharded.select("shard").distinct().count()
        for _ in range(settings.passes if num_shards else 0):
            _train_epoch(sharded, state, num_shards, settings)
    return QualityModel(settings, _compute_weights(*state, settings))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return (text, label) for at most `max_examples` rows of `labels`, sampled by doc_id hash.

    The limit keeps the sampled ids small enough to broadcast, which avoids shuffling `docs`.
    """
    valid_labels = labels.select("doc_id", "label").filter("label IN (0, 1)")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
