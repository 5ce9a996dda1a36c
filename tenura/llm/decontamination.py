"""Detect benchmark contamination by approximate string matching, using a q-gram filter and banded alignment.

A passage of m characters that matches with k edits shares at least m - q + 1 - kq q-grams with the matched span,
all on k + 1 adjacent diagonals (the q-gram lemma; Rasmussen, Stoye and Myers, 2006). Shared q-grams are counted in
overlapping bands of diagonals, and only bands that meet this threshold are aligned. The filter has no false negatives.

The benchmark is indexed in blocks of bounded size. The corpus is scanned once per block and its text is not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_weight,
)
from tenura.llm.expressions import null_to_empty
from tenura.operators.joins import salted_join
from tenura.operators.relations import union_relations
from tenura.storage.scratch import materialize

MATCH_FIELDS = ("passage_id", "start", "end", "edits")
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 2048
SPACE = ord(" ")
# Valid text never contains a lone surrogate, so a run of them prevents matches from spanning two texts.
BOUNDARY_SENTINEL = "\ud800"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching benchmark text. Matching is case-insensitive and whitespace is normalized.

    Each item is split into passages of `passage_chars`, with the remainder appended to the last; a shorter item is a
    single passage. A passage matches with up to `edit_rate` edits per character, so an item or long excerpt that
    occurs within that rate has a matching passage. Edits are capped for very short passages so that at least one
    q-gram stays intact. Items shorter than `min_item_chars`, including nulls, are skipped to avoid chance matches.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    min_item_chars: int = 30

    def __post_init__(self):
        if not (
            0 <= self.edit_rate * self.q < 1
            and 0 < self.q <= min(self.min_item_chars, self.passage_chars)
        ):
            raise ValueError(
                "q must be under 1 / edit_rate, and no longer than a passage."
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.edit_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document row and matching passage of the benchmark (item_id, text).

    Columns: doc_id, item_id, `passage` (zero-based index), `passages` (the item's passage count), and the `start`,
    `end` (code points, end exclusive) and `edits` of the best match, with ties going to the earliest. Clean, null and
    empty texts produce no rows. Duplicate document rows produce duplicate matches, benchmark items are deduplicated,
    and null ids are preserved.
    """
    passages = _split_into_passages(benchmark, rule)
    match_cols = _iter_block_matches(passages, rule, block_chars)
    matches = materialize(
        union_relations(
            documents.select("doc_id", F.inline(col)) for col in match_cols
        ),
        "matches",
    )
    joined = salted_join(
        matches, passages.drop("text"), ["passage_id"], ["doc_id"], "inner"
    )
    return joined.select(
        "doc_id", "item_id", "passage", "passages", "start", "end", "edits"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, leaving the rest unchanged."""
    for block, matches in enumerate(
        _iter_block_matches(_split_into_passages(benchmark, rule), rule, block_chars)
    ):
        # Materialize between blocks so that a task never holds more than one block's index in memory.
        documents = (materialize(documents, "clean") if block else documents).filter(
            F.size(matches) == 0
        )
    return documents


def _split_into_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    text = F.trim(
        F.regexp_replace(
            F.make_valid_utf8(null_to_empty("text")), r"(?U)[\s\x1c-\x1f]+", " "
        )
    )
    items = (
        benchmark.select("item_id", text.alias("item"))
        .filter(F.length("item") >= rule.min_item_chars)
        .distinct()
    )
    passage_pattern = (
        rf"(?s).{{1,{rule.passage_chars}}}(?:.{{0,{rule.passage_chars - 1}}}\z)?"
    )
    df = items.select(
        "item_id",
        F.regexp_extract_all("item", F.lit(passage_pattern), 0).alias("texts"),
    )
    passages = df.select(
        "item_id",
        F.size("texts").alias("passages"),
        F.posexplode("texts").alias("passage", "text"),
    )
    return materialize(
        passages.withColumn("passage_id", F.xxhash64("text")), "passages"
    )


def _iter_block_matches(
    passages: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[Column]:
    """Yield a column of the matches in `text` for each block of distinct passages (about `block_chars` in size)."""
    num_blocks = (
        passages.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    return_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in MATCH_FIELDS)}>>"
    )
    for block in range(num_blocks):
        df = (
            passages.filter(F.pmod("passage_id", F.lit(num_blocks)) == block)
            .select("passage_id", "text")
            .distinct()
        )
        broadcast = passages.sparkSession.sparkContext.broadcast(dict(df.collect()))
        yield map_texts(
            "text",
            lambda broadcast=broadcast: PassageIndex(broadcast.value, rule).search,
            return_type,
        )


class PassageIndex:
    """Hash index of the q-grams in a block of passages. Hash collisions only add extra candidates."""

    def __init__(self, passages: dict[int, str], rule: MatchRule):
        self.q = rule.q
        self.folded = np.arange(0x110000, dtype=np.uint32)
        self.folded[:0x10000] = [
            SPACE if c.isspace() else ord(c.lower()[0])
            for c in map(chr, range(0x10000))
        ]
        self.ids = np.fromiter(passages, np.int64)
        self.chars = np.fromiter(map(len, passages.values()), np.int64)
        self.firsts = lengths_to_offsets(self.chars)[:-1]
        self.codes = self._fold("".join(passages.values()))
        self.budgets = rule.budget(self.chars)
        self.needed = self.chars - self.q + 1 - self.budgets * self.q
        self.longest, self.slack = int(self.chars.max(initial=0)), int(
            self.budgets.max(initial=0)
        )
        # A cell spans more than `slack` diagonals, so any alignment fits within a band of two adjacent cells.
        self.cell_bits = self.slack.bit_length()
        self.slot_bits = min(len(self.codes).bit_length() + 4, 24)

        positions = concat_ranges(self.firsts, self.chars - self.q + 1)
        passage_idx = np.repeat(np.arange(len(passages)), self.chars - self.q + 1)
        slots = self._slots(self.codes)[positions]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = lengths_to_offsets(self.slot_sizes).astype(np.int32)
        self.occupied = self.slot_sizes > 0
        # Adding a text position to an entry gives the passage index in the high bits and the diagonal in the low bits.
        self.entries = (
            (passage_idx << 32) + self.longest - (positions - self.firsts[passage_idx])
        )[np.argsort(slots)]

    def search(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the best match for each passage in each text."""
        separator = BOUNDARY_SENTINEL * (self.slack + self.q)
        codes = self._fold(separator.join(["", *texts.to_pylist(), ""]))
        is_space = codes == SPACE
        source_pos = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        codes = codes[source_pos]
        bands = self._promising_bands(codes)
        aligned = [
            self._align(codes, bands[i : i + BANDS_PER_BATCH])
            for i in range(0, len(bands), BANDS_PER_BATCH)
        ]
        passage_idx, start, end, edits = np.concatenate(
            [np.empty((4, 0), np.int64), *aligned], axis=1
        )

        lengths = pc.utf8_length(texts).to_numpy()
        text_starts = lengths_to_offsets(lengths + len(separator)) + len(separator)
        row = np.searchsorted(text_starts, source_pos[(start + end) // 2], "right") - 1
        start, end = (
            np.clip(source_pos.take(i, mode="clip") - text_starts[row], 0, lengths[row])
            for i in (start, end)
        )
        order = np.lexsort((end, start, edits))
        best = order[
            np.unique(((row << 32) + passage_idx)[order], return_index=True)[1]
        ]
        fields = [values[best] for values in (self.ids[passage_idx], start, end, edits)]
        offsets = lengths_to_offsets(
            np.bincount(row[best], minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, MATCH_FIELDS)
        )

    def _fold(self, text: str) -> np.ndarray:
        return self.folded.take(
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> (32 - self.slot_bits)).astype(np.intp)

    def _promising_bands(self, codes: np.ndarray) -> np.ndarray:
        """Return the first cell of each candidate band, where a passage shares enough q-grams with the text."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.occupied[slots])
        starts = self.slot_starts[slots[positions]]
        sizes = self.slot_sizes[slots[positions]]
        bands = [np.empty(0, np.int64)]
        for low, high in chunk_by_weight(sizes, HITS_AT_ONCE):
            # Chunks overlap by the maximum match length, so all hits of a match fall within at least one chunk.
            chunk = slice(
                low,
                np.searchsorted(
                    positions, positions[high - 1] + self.longest + self.slack
                ),
            )
            hits = self.entries[concat_ranges(starts[chunk], sizes[chunk])] + np.repeat(
                positions[chunk], sizes[chunk]
            )
            cells, hit_counts = np.unique(hits >> self.cell_bits, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(cells) == 1)
            bands.append(
                cells[hit_counts >= self.needed[cells >> (32 - self.cell_bits)]]
            )
        return np.unique(np.concatenate(bands))

    def _align(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the passage index, start, end and edits for bands whose best alignment is within the edit budget.

        Alignment is vectorized across bands and covers the diagonals reachable from each band's first cell.
        Each cost is encoded as the edit count times the number of diagonals, plus the alignment's starting diagonal.
        """
        passage_idx, diagonal = np.divmod(bands << self.cell_bits, 1 << 32)
        min_diag = diagonal - self.longest - self.slack
        width = np.int32((1 << self.cell_bits) + 2 * self.slack)
        lengths = self.chars[passage_idx]
        text_codes = codes.take(
            min_diag + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        passage_codes = self.codes.take(
            self.firsts[passage_idx] + np.arange(lengths.max())[:, None], mode="clip"
        )
        diag_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(diag_offsets, len(bands), axis=1)
        final_costs = np.empty_like(costs)
        for i, character in enumerate(passage_codes):
            next_costs = costs + width * (text_codes[i : i + width] != character)
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = (
                np.minimum.accumulate(next_costs - diag_offsets * width)
                + diag_offsets * width
            )
            final_costs[:, lengths == i + 1] = costs[:, lengths == i + 1]
        edits, start_diag = np.divmod(final_costs.min(axis=0), width)
        matches = np.stack(
            [
                passage_idx,
                min_diag + start_diag,
                min_diag + lengths + final_costs.argmin(axis=0),
                edits,
            ]
        )
        return matches[:, edits <= self.budgets[passage_idx]]
