"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are deduplicated first, so exact duplicates add no search cost, and then split into segments. Two close
fingerprints nearly match in at least one segment, so each fingerprint probes a small Hamming ball around each of its
segments and checks the full Hamming distance of the candidates. The search is exact.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.batches import map_texts
from tenura.llm.components import find_component_roots
from tenura.operators.joins import salted_join
from tenura.operators.relations import unique_column_name
from tenura.storage.scratch import materialize

BITS, SEED = 64, 42
SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts are near duplicates if their fingerprints differ in at most `max_distance` bits.

    `crowded` is the skew threshold: a segment bucket with more fingerprints than this is searched by the remaining
    bits instead of being fully scanned. It affects the query plan, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowded: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "A shingle needs a word at least, and the distance is 0 to 4 bits."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a long with the bits set in more than half of the XXH64 shingle hashes, counting duplicates.

        Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text shorter than `shingle_words`
        words forms a single shingle. Null or blank text has no shingles and gets fingerprint 0.
        """

        def fingerprint_batch(texts: pa.StringArray) -> pa.Int64Array:
            packed = b"".join(
                map(self._fingerprint, texts.cast(pa.large_binary()).to_pylist())
            )
            return pa.array(np.frombuffer(packed, np.int64))

        return map_texts(text, lambda: fingerprint_batch, "bigint")

    def _fingerprint(self, text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, n, None)
                    for n in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def segments(self) -> list[tuple[range, int]]:
        """Return each segment's bit range and search radius. Any pair within `max_distance` is within some radius."""
        count = self.max_distance // 2 + 1
        radius, remainder = divmod(self.max_distance, count)
        return [
            (
                range(n * BITS // count, (n + 1) * BITS // count),
                radius - (n > remainder),
            )
            for n in range(count)
        ]


def near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` and `component_id`, the smallest id in its connected component.

    All rows are returned, including duplicates. Rows are connected only by text, including null and blank text: a row
    with a null id can connect others, and a shared id creates no edge. `component_id` is null if all its ids are null.
    """
    hashed = materialize(
        documents.select("doc_id", simhash.fingerprint("text").alias("fingerprint")),
        "simhashes",
    )
    labels = _component_minimums(hashed, "doc_id", simhash).selectExpr(
        "fingerprint", "smallest AS component_id"
    )
    return salted_join(hashed, labels, ["fingerprint"], ["doc_id"]).select(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the `near_duplicate_groups`. Text is shuffled once.

    Null ids sort last, and ties on id are broken by the smallest text hash.
    """
    rank_col = unique_column_name("_rank", documents)
    # Use nullable fields to match what Parquet returns: a cast in the join would shuffle the text a second time.
    rank_type = f"struct<is_nameless: boolean, doc_id: {dict(documents.dtypes)['doc_id']}, content: bigint>"
    ranked = documents.withColumn(
        rank_col,
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(rank_type),
    )
    ranks = _component_minimums(
        ranked.select(rank_col, simhash.fingerprint("text").alias("fingerprint")),
        rank_col,
        simhash,
    )
    representatives = ranks.filter("own = smallest").select(
        F.col("own").alias(rank_col)
    )
    return (
        ranked.dropDuplicates([rank_col]).join(representatives, rank_col).drop(rank_col)
    )


def _component_minimums(df: DataFrame, column: str, simhash: SimHash) -> DataFrame:
    """Return the minimum of `column` for each `fingerprint` (`own`) and for its connected component (`smallest`)."""
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min(column).alias("own")), "distinct"
    )
    roots = find_component_roots(find_hamming_pairs(fingerprints, simhash))
    members = roots.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    root_minimums = (
        members.join(fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("smallest"))
    )
    member_minimums = salted_join(
        members, root_minimums, ["root"], ["fingerprint"], "inner"
    ).drop("root")
    labelled = fingerprints.join(
        materialize(member_minimums, "reached"), "fingerprint", "left"
    )
    return labelled.withColumn("smallest", F.coalesce("smallest", "own"))


def find_hamming_pairs(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each near-duplicate (fingerprint, other) pair at least once. Input fingerprints must be distinct."""
    segments = simhash.segments()
    fingerprint = F.col("fingerprint")
    segment = F.col("segment")
    flip = F.col("flip")
    keys = F.array(*(fingerprint.bitwiseAND(_mask(bits)) for bits, _ in segments))
    segmented = fingerprints.select(
        fingerprint, F.posexplode(keys).alias("segment", "key")
    )
    index = segmented.withColumnRenamed("fingerprint", "other")
    # Probe only from the side that has the flipped bit set, which halves the lookups and finds the same pairs.
    flip_masks = _masks_literal(
        [_hamming_ball_masks(bits, radius) for bits, radius in segments]
    )
    probes = segmented.withColumn("flip", F.explode(flip_masks[segment])).filter(
        fingerprint.bitwiseAND(flip) == flip
    )
    probes = probes.withColumn("key", F.col("key").bitwiseXOR(flip))

    join_keys = ["segment", "key"]
    bucket_sizes = index.groupBy(join_keys).count()
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("count") > simhash.crowded), "crowded"
    )
    if not skewed_buckets.isEmpty():
        index = salted_join(index, skewed_buckets, join_keys, ["other"])
        probes = salted_join(probes, skewed_buckets, join_keys, ["fingerprint"])
        index, probes = _rekey_skewed_buckets(index, probes, simhash)

    is_near_duplicate = (
        F.bit_count(fingerprint.bitwiseXOR(F.col("other"))) <= simhash.max_distance
    )
    is_canonical_order = (flip != 0) | (fingerprint > F.col("other"))
    return (
        probes.join(index, join_keys)
        .filter(is_near_duplicate & is_canonical_order)
        .select("fingerprint", "other")
    )


def _rekey_skewed_buckets(
    index: DataFrame, probes: DataFrame, simhash: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Rekey rows in skewed buckets (those with a non-null `count`) on the full fingerprint.

    Each side of the join enumerates half of the allowed distance over the bits outside the segment. The rows per key
    are then bounded by the size of that small Hamming ball, regardless of the bucket size.
    """
    other_bits = [
        [bit for bit in range(BITS) if bit not in bits]
        for bits, _ in simhash.segments()
    ]
    index_radius = simhash.max_distance // 2

    def build_masks(radius: int) -> Column:
        return _masks_literal(
            [_hamming_ball_masks(bits, radius) for bits in other_bits]
        )[F.col("segment")]

    def rekey(df: DataFrame, base_key: Column, masks: Column) -> DataFrame:
        is_skewed = F.col("count").isNotNull()
        key = F.when(is_skewed, base_key.bitwiseXOR(F.col("move"))).otherwise(
            F.col("key")
        )
        segment = F.when(is_skewed, F.col("segment") + len(other_bits)).otherwise(
            F.col("segment")
        )
        exploded = df.withColumn("move", F.explode_outer(F.when(is_skewed, masks)))
        return exploded.withColumns({"key": key, "segment": segment}).drop(
            "count", "move"
        )

    probe_radius = simhash.max_distance - index_radius
    probe_masks = F.when(F.col("flip") == 0, build_masks(probe_radius)).otherwise(
        build_masks(max(probe_radius - 1, 0))
    )
    probe_key = F.col("fingerprint").bitwiseXOR(F.col("flip"))
    return rekey(index, F.col("other"), build_masks(index_radius)), rekey(
        probes, probe_key, probe_masks
    )


def _mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [
        _mask(flipped)
        for distance in range(radius + 1)
        for flipped in combinations(bits, distance)
    ]


def _masks_literal(masks_by_segment: list[list[int]]) -> Column:
    """Encode the masks as a single constant to avoid creating one expression per element."""
    return F.from_json(F.lit(str(masks_by_segment)), "array<array<bigint>>")
