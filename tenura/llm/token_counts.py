"""Compute exact token totals, length quantiles and truncation loss for any context limit from one length histogram.

Only counts per length are shuffled. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.llm.tokenizer import Tokenizer
from tenura.storage.scratch import materialize

LENGTHS_PER_BAND = 1024


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the `documents` for each distinct token `length`.

    All rows are counted, including duplicates. Null and blank texts have length 0. Histograms of corpus subsets can
    be unioned and passed to `length_profile`.
    """
    lengths = documents.select(tokenizer.count("text").alias("length"))
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add reverse cumulative sums to a length histogram.

    Each row has `documents_at_least` and `tokens_at_least` for this length or longer, the corpus `total_documents` and
    `total_tokens`, the `quantile` of this length, and the `truncated_tokens` retained with it as the context limit.
    The row also covers smaller limits above `previous_length`, which is the next shorter length, or -1 if none.
    """
    counts = materialize(
        histogram.groupBy("length").agg(F.sum("documents").alias("documents")),
        "lengths",
    )
    length = F.col("length")
    banded = counts.withColumns(
        {
            "tokens": length * F.col("documents"),
            "band": F.floor(length / LENGTHS_PER_BAND),
        }
    )
    measures = ("documents", "tokens")

    # Length bands are summed in parallel; only the band subtotals go through a single-partition window.
    subtotals = banded.groupBy("band").agg(
        F.max(length).alias("longest"), *(F.sum(m).alias(m) for m in measures)
    )
    global_window = Window.orderBy(F.desc("band"))
    band_window = Window.partitionBy("band").orderBy(length.desc())
    band_offsets = subtotals.select(
        "band",
        F.lead("longest", 1, -1).over(global_window).alias("longest_below"),
        *(
            (F.sum(m).over(global_window) - F.col(m)).alias(f"{m}_above")
            for m in measures
        ),
        *(F.sum(m).over(Window.partitionBy()).alias(f"total_{m}") for m in measures),
    )
    profile = banded.join(band_offsets, "band").select(
        length,
        F.coalesce(F.lead(length).over(band_window), "longest_below").alias(
            "previous_length"
        ),
        *measures,
        *(
            (F.sum(m).over(band_window) + F.col(f"{m}_above")).alias(f"{m}_at_least")
            for m in measures
        ),
        *(f"total_{m}" for m in measures),
    )
    quantile = (_shorter_document_count() + F.col("documents")) / F.col(
        "total_documents"
    )
    return profile.withColumns(
        {"quantile": quantile, "truncated_tokens": _truncated_tokens(length)}
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_tokens` (tokens retained), `lost_tokens` and `cut_documents` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative.")
    length = F.col("length")
    limit = F.col("context_limit")
    is_longest = F.col("documents") == F.col("documents_at_least")
    requested = F.lit(sorted(set(limits))).cast("array<bigint>")
    matched = F.filter(
        requested,
        lambda value: (value > F.col("previous_length"))
        & ((value <= length) | is_longest),
    )
    retained_tokens = _truncated_tokens(F.least(limit, length))
    return profile.withColumn("context_limit", F.explode(matched)).select(
        limit,
        retained_tokens.alias("truncated_tokens"),
        (F.col("total_tokens") - retained_tokens).alias("lost_tokens"),
        (
            F.col("documents_at_least")
            - F.when(limit >= length, F.col("documents")).otherwise(0)
        ).alias("cut_documents"),
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `length` covering at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("A share lies between 0 and 1.")

    def contains_quantile(probability: Column) -> Column:
        rank = F.greatest(F.ceil(probability * F.col("total_documents")), F.lit(1))
        return (rank - _shorter_document_count()).between(1, F.col("documents"))

    requested = F.lit([Decimal(str(p)) for p in sorted(set(probabilities))]).cast(
        "array<decimal(13,12)>"
    )
    quantiles = profile.select(
        F.explode(F.filter(requested, contains_quantile)).alias("share"), "length"
    )
    return quantiles.withColumn("share", F.col("share").cast("double"))


def _shorter_document_count() -> Column:
    return F.col("total_documents") - F.col("documents_at_least")


def _truncated_tokens(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )
