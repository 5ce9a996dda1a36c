"""Packing tokenized documents into training sequences by hierarchical best fit.

Only documents longer than a sequence are cut (Ding et al., 2024). Bounded groups of pieces are packed side by side,
each by best-fit decreasing. Nearly full sequences are final. Underfull ones go up a tree of groups, where they are
packed again as whole items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm.tokenizer import ID_BYTES, Tokenizer
from tenura.storage.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """`capacity` is the tokens of a sequence, which is final once it is `nearly_full`.

    A group holds about `group_items` items, and `fan_in` groups pass their underfull sequences on to one. Each
    passes on its share of that group at most, the emptiest first, and keeps the rest as they are. That costs little:
    best fit leaves no two sequences of a group that would fit together.
    """

    capacity: int = 4096
    nearly_full: float = 0.99
    group_items: int = 16_384
    fan_in: int = 32

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "The capacity must be positive, and fan_in between 2 and group_items."
            )


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Each row's ids and then `end_id`, in pieces of `capacity` tokens, of which the last may be shorter.

    Columns: doc_id, `piece` (from 0), `start` (the document's ids before it), `length` and `ids` (as from
    `Tokenizer.ids`). A null or blank text is the end id alone. Repeated rows and rows without an id are cut too.
    """
    ids = F.concat(tokenizer.ids("text"), F.lit(end_id.to_bytes(ID_BYTES, "little")))
    tokens = (F.length("ids") / ID_BYTES).cast("long")
    start = F.col("start")
    starts = F.posexplode(F.sequence(F.lit(0), tokens - 1, F.lit(capacity))).alias(
        "piece", "start"
    )
    length = F.least(tokens - start, F.lit(capacity))
    piece_ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    cuts = documents.select("doc_id", ids.alias("ids")).select("*", starts)
    return cuts.select(
        "doc_id", "piece", start, length.alias("length"), piece_ids.alias("ids")
    )


def with_placement(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset`, gapless from 0, to rows of doc_id, piece and `length` (1 to the capacity).

    Every row gets a place of its own, repeated ones too. Pieces are grouped, and equal lengths ordered, by doc_id and
    piece, so the result does not depend on how the input is partitioned. Only if one id is repeated often enough to
    swell a group are they grouped by their position instead. Only lengths go through the tree; the other columns,
    such as the ids, are joined to their places at the end.
    """
    carried = pieces.drop("sequence_id", "offset")
    numbered = carried.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("position")
    )
    rows = materialize(numbered, "pieces")
    item = F.struct("row.doc_id", "row.piece")
    total, most_copies = (
        rows.groupBy(item).count().agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    groups = total // packing.group_items + 1
    group = F.pmod(
        F.xxhash64(item if most_copies <= packing.group_items else "position"),
        F.lit(groups),
    )
    size = F.col("row.length").cast("long").alias("size")
    places = _pack_tree(
        rows.select(group.alias("group"), item.alias("item"), size, "position"),
        groups,
        0,
        packing,
    )
    places = materialize(places.select("position", "sequence_id", "offset"), "places")
    # In an outer join only the places can be broadcast, never the rows, which may be far larger than their files.
    return rows.join(places, "position", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """From placed pieces, a row per sequence: its `ids` end to end, its `length`, and the `pieces` that it holds."""
    place = F.struct("offset", "length", "doc_id", "piece")
    parts = F.sort_array(F.collect_list(F.struct(place.alias("place"), "ids")))
    ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda before, more: F.concat(before, more)
    )
    columns = (
        ids.alias("ids"),
        F.sum("length").alias("length"),
        parts["place"].alias("pieces"),
    )
    return placed.groupBy("sequence_id").agg(*columns)


def _pack_tree(
    items: DataFrame, groups: int, groups_below: int, packing: PackingConfig
) -> DataFrame:
    """Pack one level of (group, item, size), pack its leftovers on the levels above, and move the items with them."""

    def pack(table: pa.Table) -> pa.Table:
        return _pack_group(table, groups_below, packing)

    added = [
        F.lit(None).cast("long").alias(name)
        for name in ("sequence_id", "offset", "leftover")
    ]
    placed = items.groupBy("group").applyInArrow(pack, items.select("*", *added).schema)
    if groups == 1:
        return placed.drop("leftover")

    placed = materialize(placed, "placed")
    open_items = placed.filter("leftover IS NOT NULL")
    final = placed.filter("leftover IS NULL")
    leftovers = open_items.filter("offset = 0").select(
        F.floor(F.col("group") / packing.fan_in).alias("group"),
        F.struct("sequence_id").alias("item"),
        F.col("leftover").alias("size"),
    )
    merged = _pack_tree(
        leftovers, -(-groups // packing.fan_in), groups_below + groups, packing
    )
    moves = merged.select(
        "item.sequence_id",
        F.col("sequence_id").alias("target"),
        F.col("offset").alias("shift"),
    )
    moved = open_items.join(moves, "sequence_id")
    moved = moved.withColumns(
        {"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("shift")}
    )
    return final.unionByName(moved.drop("target", "shift")).drop("leftover")


def _pack_group(items: pa.Table, groups_below: int, packing: PackingConfig) -> pa.Table:
    """Add sequence_id, offset and `leftover`, which is the tokens of a sequence that is passed on, else null."""
    keys = items.select(["size", "item"]).flatten()
    order = [
        (name, "descending" if name == "size" else "ascending")
        for name in keys.column_names
    ]
    items = items.take(pc.sort_indices(keys, order))
    sequences, offsets, fills = pack_best_fit(
        items["size"].to_pylist(), packing.capacity
    )

    passed_on = np.zeros(len(fills), bool)
    passed_on[
        np.argsort(fills, kind="stable")[: packing.group_items // packing.fan_in]
    ] = True
    passed_on &= fills < packing.nearly_full * packing.capacity
    # The groups of all levels are numbered through, and each numbers its own sequences.
    first_id = (groups_below + items["group"][0].as_py()) << 32
    return (
        items.append_column("sequence_id", pa.array(first_id + sequences))
        .append_column("offset", pa.array(offsets))
        .append_column(
            "leftover", pa.array(fills[sequences], mask=~passed_on[sequences])
        )
    )


def pack_best_fit(
    sizes: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each size in turn into the fullest bin that has room. Returns the items' bins and offsets, and the fills."""
    if not all(size is not None and 0 < size <= capacity for size in sizes):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    bins, offsets, fills, by_room = [], [], [], []
    for size in sizes:
        tightest = bisect_left(by_room, (size, 0))
        if tightest == len(by_room):
            fills.append(0)
        room, chosen = (
            by_room.pop(tightest)
            if tightest < len(by_room)
            else (capacity, len(fills) - 1)
        )
        bins.append(chosen)
        offsets.append(fills[chosen])
        fills[chosen] += size
        if room > size:
            insort(by_room, (room - size, chosen))
    return np.array(bins), np.array(offsets), np.array(fills)
