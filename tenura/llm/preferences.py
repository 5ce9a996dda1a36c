"""Format preference pairs as a shared prompt and two completions with loss masks, using only Spark SQL.

The two sides are compared by hash, so the text is shuffled only once. Messages are aggregated in bounded chunks of
turns, so no task has to hold an arbitrarily long conversation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.expressions import let, null_to_empty, prefix_scan
from tenura.operators.joins import salted_join

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as `opening`, role, `after_role`, text, `closing` and `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, messages: Column) -> Column:
        """Render an array of (role, text) structs as a single string."""
        return F.array_join(
            F.transform(messages, lambda message: self._message(message)), ""
        )

    def mask(self, messages: Column) -> Column:
        """Return the loss mask as spans of the rendered string: the text and `closing` of `trained_roles` messages."""

        def build_span(message: Column, message_end: Column) -> Column:
            end = message_end - len(self.separator)
            start = end - len(self.closing) - F.length(message["text"])
            return F.when(
                message["role"].isin(*self.trained_roles),
                F.struct(start.alias("start"), end.alias("end")),
            )

        end_offsets = prefix_scan(
            F.transform(messages, lambda message: F.length(self._message(message)))
        )
        return F.array_compact(F.zip_with(messages, end_offsets, build_span))

    def _message(self, message: Column) -> Column:
        suffix = F.lit(self.closing + self.separator)
        return F.concat(
            F.lit(self.opening),
            message["role"],
            F.lit(self.after_role),
            message["text"],
            suffix,
        )


def format_preferences(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chunk_turns: int = 1024,
) -> DataFrame:
    """Render messages (pair_id, side, turn, role, text), where `side` is 'chosen' or 'rejected'.

    `fork_turn` is the first turn at which the sides diverge. Earlier turns form the `prompt`, and the rest form the
    `chosen` and `rejected` completions. `chosen_mask` and `rejected_mask` hold the completion spans to train on
    (code points, end exclusive). Pairs with identical sides have a null `fork_turn` and empty completions.

    Returns one row per pair and `chunk` of `chunk_turns` turn numbers, so a typical pair has only chunk 0.
    A null role or text is treated as empty. Messages with a null pair_id, null turn or invalid side are dropped.
    Messages are deduplicated, and distinct messages with the same turn number are ordered by role and text.
    """
    is_valid = (
        F.col("pair_id").isNotNull()
        & F.col("turn").isNotNull()
        & F.col("side").isin(*SIDES)
    )
    chunk = F.floor(F.col("turn") / chunk_turns).alias("chunk")
    content_cols = null_to_empty("role").alias("role"), null_to_empty("text").alias(
        "text"
    )
    valid_df = messages.filter(is_valid).select(
        "pair_id", chunk, "turn", "side", *content_cols
    )

    # Union the pair's fork turn into each of its chunks as an extra row to avoid joining the text.
    forks = salted_join(
        valid_df.select("pair_id", "chunk").distinct(),
        _find_fork_turns(valid_df),
        ["pair_id"],
        ["chunk"],
        "inner",
    )
    message_rows = valid_df.select(
        "pair_id", "chunk", F.struct("turn", "role", "text", "side").alias("message")
    )
    chunks = (
        message_rows.unionByName(forks, allowMissingColumns=True)
        .groupBy("pair_id", "chunk")
        .agg(
            F.sort_array(F.collect_set("message")).alias("messages"),
            F.min("fork_turn").alias("fork_turn"),
        )
    )

    def filter_messages(side: str, shared: bool) -> Column:
        def is_selected(message: Column) -> Column:
            return (message["side"] == side) & (
                F.coalesce(message["turn"] < F.col("fork_turn"), F.lit(True)) == shared
            )

        return F.filter("messages", is_selected)

    return chunks.select(
        "pair_id",
        "chunk",
        "fork_turn",
        template.render(filter_messages("chosen", shared=True)).alias("prompt"),
        *(
            template.render(filter_messages(side, shared=False)).alias(side)
            for side in SIDES
        ),
        *(
            let(filter_messages(side, shared=False), template.mask).alias(
                f"{side}_mask"
            )
            for side in SIDES
        ),
    )


def _find_fork_turns(messages: DataFrame) -> DataFrame:
    """For each pair whose sides diverge, find the first turn with a message that appears on only one side."""
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    side_flags = (F.bool_or(F.col("side") == side).alias(side) for side in SIDES)
    unmatched = (
        messages.groupBy("pair_id", "turn", digest)
        .agg(*side_flags)
        .filter("chosen <> rejected")
    )
    return unmatched.groupBy("pair_id").agg(F.min("turn").alias("fork_turn"))
