"""Document fingerprinting with one-permutation MinHash, in native Spark SQL and without a shuffle.

Each word shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang, 2012).
Empty bins are filled by optimal densification (Shrivastava, 2017). Only the lowest bits of each bin are stored
(b-bit MinHash), and `likeness` corrects for the resulting chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.expressions import hex_digits, let, null_to_empty

DIRECT_PROBES = 24


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. The defaults give 128-byte fingerprints and a similarity standard error of up to 0.035."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "A shingle needs a word at least, and a bin 1, 2, 4, 8 or 16 bits."
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "The number of bins must be a power of two that fills 64 bits at least."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the text's MinHash signature, packed into an array of longs.

        Case and whitespace differences are ignored. A text shorter than one shingle is treated as a single shingle,
        so null and blank texts all have the same fingerprint.
        """
        hashes = let(
            F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\S+"), 0),
            self._shingle_hashes,
        )
        return reduce(
            let,
            (self._minima, self._in_bins, self._densified, self._packed),
            F.sort_array(hashes),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lsb_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("long")

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lsb_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
        )
        estimate = 1 - mismatches / F.lit(self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                *(F.get(words, i + n) for n in range(self.shingle_words))
            ),
        )

    def _bin(self, hashed: Column) -> Column:
        """Return the bin index from the top bits of the hash, so that sorting hashes groups them by bin."""
        return (
            F.shiftright(hashed, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: (i == 0) | (self._bin(h) != self._bin(sorted_hashes[i - 1])),
        )

    def _in_bins(self, minima: Column) -> Column:
        """Return a struct of `values` (one per bin, null if empty) and `filled` (the indices of non-empty bins)."""
        empty_bin = F.lit(None).cast("long")

        def prepend_empty_bins(hashed: Column, i: Column) -> Column:
            previous_bin = F.coalesce(self._bin(F.get(minima, i - 1)), F.lit(-1))
            return F.concat(
                F.array_repeat(empty_bin, self._bin(hashed) - previous_bin - 1),
                F.array(hashed),
            )

        trailing_bins = F.array_repeat(
            empty_bin, self.bins - 1 - self._bin(F.element_at(minima, -1))
        )
        values = F.concat(
            F.flatten(F.transform(minima, prepend_empty_bins)), trailing_bins
        )
        return F.struct(
            values.alias("values"),
            F.transform(minima, lambda hashed: self._bin(hashed)).alias("filled"),
        )

    def _densified(self, sketch: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

        The sequence is the same for all texts: a few direct probes, then all bins ranked by hash. Copied values are
        rehashed with the destination bin index, so bins filled from the same source collide independently in their
        low bits.
        """
        values = sketch["values"]

        def fill_empty_bin(bin_idx: Column) -> Column:
            probes = (
                F.hash(bin_idx, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(DIRECT_PROBES)
            )
            ranked = F.transform(
                sketch["filled"],
                lambda src: F.xxhash64(bin_idx, src).bitwiseAND(-self.bins) + src,
            )
            fallback_bin = F.array_min(ranked).bitwiseAND(self.bins - 1).cast("int")
            return F.xxhash64(
                F.coalesce(*(values[probe] for probe in (*probes, fallback_bin))),
                bin_idx,
            )

        return F.transform(
            values, lambda value, bin_idx: F.coalesce(value, fill_empty_bin(bin_idx))
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits
        mask = (1 << self.bits) - 1

        def pack(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(value.bitwiseAND(mask))

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_long))
        return F.transform(
            starts,
            lambda i: F.aggregate(
                F.slice(values, i, per_long), F.lit(0).cast("long"), pack
            ),
        )


def with_fingerprints(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add `fingerprint` to every row, including duplicates. It depends only on `text`; null is treated as empty."""
    return documents.withColumn("fingerprint", config.fingerprint("text"))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")
