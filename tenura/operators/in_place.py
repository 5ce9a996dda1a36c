"""Bitmap-based deduplication of wide rows that shuffles little more than their keys.

Each row's sequence number maps to a slot in a broadcast bitmap of bounded size. Rows with a unique slot are resolved
by the bitmap alone. Rows that collide, as duplicates or by chance, are shuffled and compared exactly, so collisions
affect only performance, never the result. The input is scanned several times and must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.operators.joins import null_safe_join
from tenura.operators.ranking import latest_per_key
from tenura.operators.relations import union_relations

# Prime, so sequence numbers with a regular stride are evenly distributed. Fits 2.1 million rows at 64 slots per row.
BITMAP_SLOTS = 134_217_689

# A bit set an even number of times is a collision. If those don't explain a word's row count, flag all its set bits.
_EVEN_COUNT_BITS = "(bit_or(_bit) ^ bit_xor(_bit))"
_COLLISION_BITS = f"if(count(_bit) = bit_count(bit_or(_bit)) + bit_count({_EVEN_COUNT_BITS}), {_EVEN_COUNT_BITS}, bit_or(_bit)) AS _shared"
_HAS_COLLISION = "(coalesce(_shared, 0) & _bit) <> 0"


def latest_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the same rows as `latest_per_key`. The last `order` column must be an integer sequence number."""
    sequence_col = order[-1]
    latest_df = _with_bitmap_slot(
        latest_per_key(rows.select(*keys, *order), keys, order), sequence_col
    )
    slotted_df = _with_bitmap_slot(rows, sequence_col)
    bits_df = union_relations(
        [
            slotted_df.select("_word", "_bit"),
            latest_df.selectExpr("_word", "_bit AS _won"),
        ],
        fill_missing=True,
    )
    bitmap_df = (
        bits_df.groupBy("_word")
        .agg(F.bit_or("_won").alias("_won"), F.expr(_COLLISION_BITS))
        .filter("_won <> 0")
    )

    def filter_to_latest_slots(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(bitmap_df), "_word").filter("(_won & _bit) <> 0")

    candidates_df = filter_to_latest_slots(slotted_df)
    collision_keys_df = (
        filter_to_latest_slots(latest_df).filter(_HAS_COLLISION).select(*keys)
    )
    resolved_df = latest_per_key(
        candidates_df.filter(_HAS_COLLISION).select(rows.columns), keys, order
    )
    collision_free_df = candidates_df.filter(f"NOT {_HAS_COLLISION}").select(
        rows.columns
    )
    return collision_free_df.unionByName(
        null_safe_join(resolved_df, collision_keys_df, keys, "left_semi")
    )


def deduplicate_with_bitmap(rows: DataFrame, sequence_col: str) -> DataFrame:
    """Return the distinct rows. Efficient when few rows share an integer sequence number."""
    slotted_df = _with_bitmap_slot(rows, sequence_col)
    bitmap_df = (
        slotted_df.groupBy("_word").agg(F.expr(_COLLISION_BITS)).filter("_shared <> 0")
    )
    flagged_df = slotted_df.join(F.broadcast(bitmap_df), "_word", "left")
    collision_free_df = flagged_df.filter(f"NOT {_HAS_COLLISION}").select(rows.columns)
    return collision_free_df.unionByName(
        flagged_df.filter(_HAS_COLLISION).select(rows.columns).distinct()
    )


def _with_bitmap_slot(rows: DataFrame, sequence_col: str) -> DataFrame:
    slot = f"int(pmod(coalesce({sequence_col}, 0), {BITMAP_SLOTS}))"
    return rows.selectExpr(
        "*", f"shiftright({slot}, 6) AS _word", f"shiftleft(1L, {slot} & 63) AS _bit"
    )
