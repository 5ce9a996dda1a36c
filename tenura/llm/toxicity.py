"""Toxicity scoring with a convolutional network over hashed words and per-language decision thresholds.

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms of a
known insult are recognised. Regional max pooling captures both the strength and the frequency of such words.
The network is trained on a bounded sample; threshold calibration uses every labelled row.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm.batches import (
    Kernel,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from tenura.llm.convnet import PADDING, Adam, ConvNet, RegionalMaxPooling, SequenceBatch
from tenura.llm.sampling import MAX_LABELS, balanced_sample

BUCKET_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
REGION_WORDS = 64
BATCH_TEXTS = 24
LEARNING_RATE = 0.02
EMBEDDING_PACE = 0.1
WORD_DROPOUT = 0.1
DILUTED_SHARE = 0.05
MIN_TEXTS_PER_BUCKET, PRIOR_TEXTS = 2, 10
SCORE_STEPS = 100


class TokenizedTexts(NamedTuple):
    """A flat `tokens` array, split into texts by `offsets`. `buckets[token]` holds that word's hash buckets."""

    tokens: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray


def tokenize_and_hash(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words and hash them, processing each distinct raw token only once."""
    split_texts = pc.ascii_split_whitespace(texts)
    raw_tokens = split_texts.flatten().dictionary_encode()
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.dictionary), r"[^\pL\pM\pN]+", " "
    )
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    starts = words.offsets.to_numpy()
    indices = raw_tokens.indices.to_numpy()
    counts = np.diff(starts)[indices]
    buckets = np.vstack(
        [np.zeros((1, 1 + len(PREFIX_BYTES)), np.intp), _hash_buckets(words.flatten())]
    )
    return TokenizedTexts(
        concat_ranges(starts[indices], counts) + 1,
        lengths_to_offsets(counts)[split_texts.offsets.to_numpy()],
        buckets,
    )


def _hash_buckets(words: pa.StringArray) -> np.ndarray:
    """Return the hash buckets of each word and its prefixes, using 0 for prefixes longer than the word."""
    data, offsets = utf8_bytes(words)
    sizes = np.diff(offsets)
    mixed = (concat_ranges(np.ones_like(sizes), sizes) * 256 + data).astype(np.uint64)
    # Hash each (position, byte) pair with the SplitMix64 multipliers; a prefix's hash is the sum over its pairs.
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(multiplier)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
    lengths = np.column_stack(
        [sizes, *(np.where(sizes >= size, size, 0) for size in PREFIX_BYTES)]
    )
    hashes = prefix_sums[offsets[:-1, None] + lengths] - prefix_sums[offsets[:-1, None]]
    # Rehash whole words to distinguish them from identical prefixes of longer words.
    hashes[:, 0] *= np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `embeddings` has a zero row for unknown buckets, then one row per `known_buckets` entry."""

    known_buckets: np.ndarray
    embeddings: np.ndarray
    network: ConvNet

    def row_of_bucket(self) -> np.ndarray:
        bucket_to_row = np.zeros(1 << BUCKET_BITS, np.int32)
        bucket_to_row[self.known_buckets] = np.arange(1, len(self.embeddings))
        return bucket_to_row

    def scorer(self) -> Kernel:
        bucket_to_row = self.row_of_bucket()

        def score(texts: pa.StringArray) -> pa.DoubleArray:
            tokenized = tokenize_and_hash(texts)
            vectors = self.embeddings.take(
                bucket_to_row[tokenized.buckets.T], axis=0
            ).sum(axis=0)
            batch = self.network.sequences(
                tokenized.tokens, tokenized.offsets[:-1], np.diff(tokenized.offsets)
            )
            return pa.array(
                self.network.predict(vectors, batch)[:, 1].astype(np.float64)
            )

        return score


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return distinct (doc_id, toxic) pairs labelled 0 or 1, so each document has at most two rows."""
    return (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16_000_000,
    steps: int = 400,
) -> ToxicityModel:
    """Train on full texts labelled 0 or 1 in `labels` (doc_id, toxic), capped at `max_rows` and `max_bytes` in total.

    Training is skipped unless both classes are present: every text then scores near 1 if all were toxic, else near 0.
    """
    sample = balanced_sample(
        documents, get_valid_labels(labels).toDF("doc_id", "label"), max_rows, max_bytes
    )
    return fit_toxicity(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps
    )


def fit_toxicity(
    texts: pa.StringArray, labels: np.ndarray, steps: int, seed: int = 0
) -> ToxicityModel:
    """Fit a toxicity model on an in-memory sample."""
    tokenized = tokenize_and_hash(texts)
    rng = np.random.default_rng(seed)
    model = _initial_model(tokenized, labels, rng)
    if len(set(labels)) == 2:
        _fit(model, tokenized, labels, steps, rng)
    else:
        model.network.head[:], model.network.head_bias[int(labels.any())] = 0, 5
    return model


def _initial_model(
    tokenized: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Create a model, initializing the first embedding dimension from each bucket's toxicity log odds.

    Max pooling propagates gradients to only a few words per text. With random initialization these are rarely the
    informative ones, and the network overfits the sample.
    """
    doc_freq = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for label, tokens in zip(
        labels, np.split(tokenized.tokens, tokenized.offsets[1:-1])
    ):
        doc_freq[label, tokenized.buckets[tokens].ravel()] += 1
    doc_freq[:, PADDING] = 0
    known_buckets = np.flatnonzero(doc_freq.sum(axis=0) >= MIN_TEXTS_PER_BUCKET)
    counts = doc_freq[:, known_buckets]
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + PRIOR_TEXTS)

    embeddings = rng.normal(
        scale=0.01, size=(len(known_buckets) + 1, DIMENSIONS)
    ).astype(np.float32)
    embeddings[1:, 0], embeddings[PADDING] = (
        np.maximum(log_toxic - log_clean, 0) ** 2 / 4,
        0,
    )
    network = ConvNet(
        DIMENSIONS, WIDTHS, FILTERS_PER_WIDTH, 2, rng, RegionalMaxPooling(REGION_WORDS)
    )
    network.filters[:, ::DIMENSIONS] = np.abs(network.filters[:, ::DIMENSIONS])
    network.head[:] = 0, 0.05
    return ToxicityModel(known_buckets, embeddings, network)


def _fit(
    model: ToxicityModel,
    tokenized: TokenizedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    network = model.network
    word_rows = model.row_of_bucket()[tokenized.buckets]
    optimizers = [Adam(weights) for weights in network.weights()]
    embedding_optimizer = Adam(model.embeddings)
    sample_probs = 0.5 / np.bincount(labels)[labels]
    lengths = np.diff(tokenized.offsets)
    for step in range(steps):
        batch_idx = rng.choice(len(labels), BATCH_TEXTS, p=sample_probs)
        tokens, starts = network.sequences(
            tokenized.tokens, tokenized.offsets[batch_idx], lengths[batch_idx]
        )
        tokens[rng.random(len(tokens)) < WORD_DROPOUT] = PADDING
        vocabulary, tokens = np.unique(tokens, return_inverse=True)
        embedding_rows = word_rows[vocabulary]
        vectors = model.embeddings.take(embedding_rows.T, axis=0).sum(axis=0)
        # Mask the mean of the regional maxima for some toxic examples, simulating toxicity diluted in long benign text.
        feature_mask = np.ones((BATCH_TEXTS, len(network.head)), bool)
        feature_mask[
            rng.random(BATCH_TEXTS) < DILUTED_SHARE * labels[batch_idx],
            len(network.filters) :,
        ] = False
        *gradients, vector_grads = network.gradients(
            vectors, SequenceBatch(tokens, starts), labels[batch_idx], feature_mask
        )

        learning_rate = LEARNING_RATE * (1 - step / steps)
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient, learning_rate)
        # Constrain the head so filters can only raise the score and benign text cannot cancel out an insult.
        network.head[:, 0], network.head[:, 1] = 0, np.maximum(network.head[:, 1], 0)
        word_idx, feature_idx = np.nonzero(
            vector_grads.any(axis=1)[:, None] & (embedding_rows != PADDING)
        )
        active_rows, inverse_idx = np.unique(
            embedding_rows[word_idx, feature_idx], return_inverse=True
        )
        embedding_grads = np.zeros((len(active_rows), DIMENSIONS))
        np.add.at(embedding_grads, inverse_idx, vector_grads[word_idx])
        embedding_optimizer.step(
            embedding_grads, learning_rate * EMBEDDING_PACE, active_rows
        )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 to every row, including duplicates. Reads only `text`, treating null as empty."""
    return documents.withColumn(
        "score", map_texts("text", model.scorer, "double", chunk_bytes=4 << 20)
    )


def calibrate_thresholds(
    scored_df: DataFrame, default: float = 0.7, min_examples: int = 5
) -> dict[str, float]:
    """Return the `score` threshold per `lang`, in steps of 0.01, that maximizes F1 against the `toxic` label.

    Ties go to the threshold closest to `default`. Rows with a null language, score or label are ignored, and
    languages with fewer than `min_examples` of either class are omitted.
    """
    bin_counts = (
        scored_df.dropna(subset=["lang", "score", "toxic"])
        .groupBy(
            "lang",
            F.least(
                F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)
            ).alias("step"),
        )
        .agg(
            F.sum(F.col("toxic").cast("int")).alias("toxic"),
            F.count("*").alias("texts"),
        )
        .take(MAX_LABELS * SCORE_STEPS + 1)
    )
    if len(bin_counts) > MAX_LABELS * SCORE_STEPS:
        raise ValueError(
            f"Thresholds can be calibrated for {MAX_LABELS} languages at most."
        )
    histograms = {
        lang: np.zeros((2, SCORE_STEPS)) for lang in {row.lang for row in bin_counts}
    }
    for lang, bin_idx, toxic_count, total_count in bin_counts:
        histograms[lang][:, bin_idx] = toxic_count, total_count

    candidates = np.arange(SCORE_STEPS) / SCORE_STEPS
    thresholds = {}
    for lang, histogram in histograms.items():
        true_positives, predicted_positives = np.cumsum(histogram[:, ::-1], axis=1)[
            :, ::-1
        ]
        if (
            min(true_positives[0], predicted_positives[0] - true_positives[0])
            >= min_examples
        ):
            f1 = 2 * true_positives / (predicted_positives + true_positives[0])
            thresholds[lang] = float(
                candidates[np.lexsort((abs(candidates - default), -f1))[0]]
            )
    return thresholds


def with_toxic_flag(
    scored_df: DataFrame, thresholds: Mapping[str, float], default: float = 0.7
) -> DataFrame:
    """Add the per-language `threshold` and a boolean `flagged` column. A null or unknown `lang` uses `default`."""
    lang_thresholds = (
        F.when(F.col("lang") == lang, value)
        for lang, value in sorted(thresholds.items())
    )
    threshold = F.coalesce(*lang_thresholds, F.lit(default))
    return scored_df.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )
