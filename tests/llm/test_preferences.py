"""Compare preference formatting with a pure Python reference. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tenura.llm.preferences import ChatTemplate, format_preferences
from tenura.operators.relations import local_table
from tests.compare import physical_plan
from tests.llm.corpus import collect_sorted, with_conflicting_columns

SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"


def render_chatml(messages):
    return "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in messages
    )


def random_pairs():
    rng = random.Random(3)

    def random_turns(count):
        texts = ["yes", "né 😀\n", "<|im_end|>", None, "long " * 2000]
        return [
            (rng.choice(["user", "assistant", "assistant", None]), rng.choice(texts))
            for _ in range(count)
        ]

    prefixes = [random_turns(rng.randrange(1, 6)) for _ in range(60)] + [
        [],
        random_turns(300),
    ]
    return [
        (
            prefix + random_turns(rng.randrange(4)),
            prefix + random_turns(rng.randrange(not prefix, 4)),
        )
        for prefix in prefixes
    ]


@pytest.mark.parametrize("chunk_turns", [1024, 2])
def test_prompt_is_common_prefix_and_masks_cover_assistant_replies(spark, chunk_turns):
    pairs = random_pairs()
    rows = [
        (pair_id, side, turn, *message)
        for pair_id, pair in enumerate(pairs)
        for side, messages in zip(("chosen", "rejected"), pair, strict=True)
        for turn, message in enumerate(messages)
    ]
    null_key_rows = [
        (None, "chosen", 0, "user", "x"),
        (0, None, 0, "user", "x"),
        (0, "chosen", None, "user", "x"),
    ]
    messages = with_conflicting_columns(
        local_table(spark, rows + rows[::7] + null_key_rows, SCHEMA)
    )
    result = format_preferences(messages, chunk_turns=chunk_turns)
    chunks = defaultdict(list)
    for row in result.orderBy("chunk").collect():
        chunks[row.pair_id].append(row)

    assert len(chunks) == len(pairs) and not re.search(
        "Python|Arrow", physical_plan(result)
    )
    for pair_id, (chosen, rejected) in enumerate(pairs):
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert {row.fork_turn for row in chunks[pair_id]} == {
            None if chosen == rejected else prefix_len
        }
        assert "".join(row.prompt for row in chunks[pair_id]) == render_chatml(
            chosen[:prefix_len]
        )
        for side, completion in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert "".join(row[side] for row in chunks[pair_id]) == render_chatml(
                completion
            )
            target_texts = [
                row[side][start:end]
                for row in chunks[pair_id]
                for start, end in row[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{text or ''}<|im_end|>"
                for role, text in completion
                if role == "assistant"
            ]


def test_concatenates_same_turn_messages_with_custom_template(spark):
    rows = [
        (1, "chosen", 5, "bot", "b"),
        (1, "chosen", 5, "bot", "a"),
        (1, "rejected", 5, "bot", "a"),
    ]
    result = format_preferences(
        local_table(spark, rows, SCHEMA), ChatTemplate("[", "]", ".", " ", ["bot"])
    )
    assert collect_sorted(result) == [
        (1, 0, 5, "", "[bot]a. [bot]b. ", "[bot]a. ", [(5, 7), (13, 15)], [(5, 7)])
    ]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(local_table(spark, [], SCHEMA)).collect() == []
