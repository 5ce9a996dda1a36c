"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.storage.scratch import materialize

MAX_LABELS = 1000


def balanced_sample(
    documents: DataFrame,
    labels: Column | DataFrame,
    max_rows: int,
    max_size: int,
    excerpt_chars: int | None = None,
) -> pa.Table:
    """Sample up to `max_rows` distinct (text, label) pairs, splitting the budget evenly across labels.

    `labels` is a column of `documents` or a DataFrame of (doc_id, label). Total text size is capped at `max_size`.
    Size is measured in bytes, unless a text is reduced to an excerpt of `excerpt_chars` characters at any offset.

    Sampling uses only hashes and sizes, so duplicates count once, the result is independent of ids and partitioning,
    and only the sampled texts are shuffled. Null texts and labels are excluded.
    """
    texts = documents.filter(F.col("text").isNotNull())
    text_hash = F.xxhash64("text").alias("content")
    size = F.least(F.octet_length("text"), F.lit(excerpt_chars)).alias("size")
    if isinstance(labels, DataFrame):
        candidates = (
            texts.select("doc_id", text_hash, size)
            .join(labels, "doc_id")
            .drop("doc_id")
        )
    else:
        candidates = texts.select(text_hash, size, labels.alias("label"))
    sampled = _sample_candidates(
        materialize(
            candidates.dropna().filter(F.col("size") <= max_size), "candidates"
        ),
        max_rows,
        max_size,
    )

    text = F.make_valid_utf8(
        _extract_excerpt(excerpt_chars) if excerpt_chars else "text"
    ).alias("text")
    # The sample is safe to broadcast because it has at most `max_rows` rows.
    joined = (
        texts.select("text", text_hash)
        .join(F.broadcast(sampled), "content")
        .select("content", "label", text)
    )
    return (
        joined.distinct()
        .toArrow()
        .sort_by([("content", "ascending"), ("label", "ascending")])
    )


def _sample_candidates(
    candidates: DataFrame, max_rows: int, max_size: int
) -> DataFrame:
    totals = (
        candidates.distinct()
        .groupBy("label")
        .agg(F.count("*"), F.sum("size"))
        .take(MAX_LABELS + 1)
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    if not totals:
        return candidates.limit(0)
    fractions = [
        min(max_rows / num_rows, max_size / max(size, 1)) / len(totals)
        for _, num_rows, size in totals
    ]
    fraction = F.map_from_arrays(
        F.lit([label for label, _, _ in totals]), F.lit(fractions)
    )[F.col("label")]
    sampled = (
        candidates.withColumn("rank", (F.col("content") / 2.0**64 + 0.5) / fraction)
        .filter("rank < 1")
        .distinct()
    )
    order = ("rank", "label", "content")
    limited = (
        sampled.orderBy(*order)
        .limit(max_rows)
        .withColumn("so_far", F.sum("size").over(Window.orderBy(*order)))
    )
    return limited.filter(F.col("so_far") <= max_size).select("content", "label")


def _extract_excerpt(num_chars: int) -> Column:
    max_offset = F.greatest(F.length("text") - num_chars, F.lit(0))
    return F.col("text").substr(
        (F.pmod("content", max_offset + 1) + 1).cast("int"), F.lit(num_chars)
    )
