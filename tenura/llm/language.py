"""Language identification using a convolutional network over UTF-8 bytes.

The network is trained on a bounded sample. Inference covers each full text in fixed-length windows and runs in the
tasks that scan the corpus, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.batches import map_texts, lengths_to_offsets, concat_ranges, utf8_bytes
from tenura.llm.convnet import PADDING, Adam, ConvNet
from tenura.llm.sampling import balanced_sample
from tenura.operators.relations import unique_column_name

UNDETERMINED = "und"
WINDOW_BYTES = 128
EXCERPT_CHARS = 512
DIMENSIONS = 8
WIDTHS = (2, 3, 5)
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    byte_vectors: np.ndarray
    network: ConvNet

    def identify(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's most likely language and its byte-weighted mean probability across windows."""
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if scorable.any():
            probs = self._shares(*_lowercase_utf8_bytes(texts.filter(scorable)))
            labels[scorable], scores[scorable] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([names, scores], ["language", "score"])

    def _shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        window_counts = -(-sizes // WINDOW_BYTES)
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
        )
        text_sizes = np.repeat(sizes, window_counts)
        lengths = np.minimum(text_sizes, WINDOW_BYTES)
        new_bytes = np.minimum(text_sizes - window_offsets, WINDOW_BYTES)
        # Shift each text's last window back to make it full length, and weight it only by its non-overlapping bytes.
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + window_offsets
            + new_bytes
            - lengths
        )
        probs = self.network.predict(
            self.byte_vectors, self.network.sequences(data, starts, lengths)
        )
        return (
            np.add.reduceat(
                probs * new_bytes[:, None], lengths_to_offsets(window_counts)[:-1]
            )
            / sizes[:, None]
        )


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    steps: int = 1500,
    filters_per_width: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train on 512-character excerpts from at most `max_rows` distinct texts that have a `lang` and contain a letter.

    Increase `steps` and `filters_per_width` for more than a dozen languages. If no text qualifies, the returned model
    has no languages.
    """
    valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(
        valid_df, F.col("lang"), max_rows, max_rows * EXCERPT_CHARS, EXCERPT_CHARS
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    data, offsets = _lowercase_utf8_bytes(sample["text"].combine_chunks())

    rng = np.random.default_rng(seed)
    network = ConvNet(DIMENSIONS, WIDTHS, filters_per_width, len(languages), rng)
    embeddings = rng.normal(scale=0.3, size=(256, DIMENSIONS)).astype(np.float32)
    # Zero the embeddings of bytes missing from the sample so that they contribute no signal.
    embeddings[np.bincount(data, minlength=256) == 0] = embeddings[PADDING] = 0
    optimizers = [Adam(weights) for weights in (*network.weights(), embeddings)]
    for step in range(steps if len(languages) > 1 else 0):
        rows = rng.integers(len(labels), size=BATCH_WINDOWS)
        sizes = offsets[rows + 1] - offsets[rows]
        # Short windows are harder to classify, so about half are sampled at under a quarter of the full length.
        lengths = np.minimum(
            sizes, (WINDOW_BYTES * 16 ** -rng.random(BATCH_WINDOWS)).astype(np.int64)
        )
        batch = network.sequences(
            data, offsets[rows] + rng.integers(sizes - lengths + 1), lengths
        )
        for optimizer, gradient in zip(
            optimizers, network.gradients(embeddings, batch, labels[rows]), strict=True
        ):
            optimizer.step(gradient, LEARNING_RATE * (1 - step / steps))
    return LanguageModel(tuple(languages), embeddings, network)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to every row, including duplicates. Only `text` is read.

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first.
    """
    pred_col = unique_column_name("_language", documents)
    columns = {
        "lang_pred": F.col(pred_col)["language"],
        "score": F.col(pred_col)["score"],
    }
    return (
        documents.withColumn(pred_col, _predict_language(model))
        .withColumns(columns)
        .drop(pred_col)
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language scores at least `min_score` and is in `wanted`, if given.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name("_language", documents)
    is_wanted = F.col(pred_col)["language"].isin(
        *(model.languages if wanted is None else wanted)
    )
    is_confident = (F.col(pred_col)["score"] >= min_score) & (
        F.col(pred_col)["score"] > 0
    )
    return (
        documents.withColumn(pred_col, _predict_language(model))
        .filter(is_wanted & is_confident)
        .drop(pred_col)
    )


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(
        "text", lambda: model.identify, "struct<language: string, score: double>"
    )


def _lowercase_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(pc.utf8_lower(texts))
