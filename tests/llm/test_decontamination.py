"""Test the q-gram filter and banded alignment against full dynamic programming. The edits are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tenura.llm import decontamination
from tenura.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from tenura.llm.tables import BENCHMARK
from tenura.operators.relations import local_table
from tests.compare import physical_plan
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


def min_edit_distance(passage, text):
    codepoints = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        next_row = np.concatenate(
            [
                costs[:1] + 1,
                np.minimum(costs[:-1] + (codepoints != ord(character)), costs[1:] + 1),
            ]
        )
        costs = np.minimum.accumulate(next_row - positions) + positions
    return costs.min()


def apply_random_edits(text, num_edits, rng, alphabet):
    edit_types = rng.choice([[(1, 0)], [(0, 1)], [(1, 0), (0, 1), (1, 1)]])
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            edit_types
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


@pytest.mark.parametrize(
    ("alphabet", "hits_at_once"), [("ab", 5000), ("abcd", 1 << 20), ("abcdéß😀", 50)]
)
def test_search_returns_exactly_the_matches_within_edit_budget(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng, rule = random.Random(alphabet), MatchRule()

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = dict(enumerate(map(random_string, (30, 41, 100, 160, 199))))
    variants = [
        apply_random_edits(p, rng.randrange(len(p) // 6), rng, alphabet)
        for p in passages.values()
        for _ in range(30)
    ]
    texts = [
        random_string(rng.choice([0, 70]))
        + variant
        + random_string(rng.choice([0, 45]))
        for variant in variants
    ]
    max_edits = {
        passage_id: rule.budget(np.array(len(passage)))
        for passage_id, passage in passages.items()
    }
    expected = [
        {
            passage_id: edits
            for passage_id, p in passages.items()
            if (edits := min_edit_distance(p, text)) <= max_edits[passage_id]
        }
        for text in texts
    ]
    actual = PassageIndex(passages, rule).search(pa.array(texts)).to_pylist()
    assert [
        {match["passage_id"]: match["edits"] for match in matches} for matches in actual
    ] == expected
    assert 50 < sum(map(bool, expected)) < len(texts)
    for text, matches in zip(texts, actual, strict=True):
        assert all(
            min_edit_distance(passages[m["passage_id"]], text[m["start"] : m["end"]])
            == m["edits"]
            for m in matches
        )


def test_matches_do_not_cross_document_boundaries():
    passage = random_text(20)
    halves = pa.array([passage[: len(passage) // 2], passage[len(passage) // 2 :]])
    assert PassageIndex({0: passage}, MatchRule()).search(halves).to_pylist() == [
        [],
        [],
    ]


@pytest.mark.parametrize("block_chars", [4_000_000, 400])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_chars):
    item = random_text(22, 1)
    long_item = random_text(100, 2)
    filler = random_text(250_000, 3)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, filler[:20]),
    ]
    benchmark_df = local_table(spark, items, BENCHMARK.ddl)
    clean = [
        (0, None),
        (1, ""),
        (2, filler),
        (2, filler),
        (3, item[:60] + " " + random_text(30, 4)),
    ]
    uppercased = "É😀 " + item.upper().replace(" ", "\n\N{NO-BREAK SPACE}")
    contaminated = [
        (4, f"{filler} {item}"),
        (5, uppercased),
        (5, uppercased),
        (None, item[:9] + "#" + item[10:]),
    ]
    contaminated.append((6, long_item[50:400]))
    df = with_conflicting_columns(make_documents(spark, clean + contaminated))

    matches_df = find_contamination(df, benchmark_df, block_chars=block_chars)
    spans = [
        (4, len(filler) + 1, len(filler) + 1 + len(item), 0),
        (None, 0, len(item), 1),
    ]
    spans += [(5, 3, len(uppercased), 0)] * 2
    matches = collect_sorted(matches_df, "item_id", "doc_id", "start", "end", "edits")
    assert [match for match in matches if match[0] != 2] == sort_rows(
        (i, *span) for i in (1, None) for span in spans
    )
    assert {match[1] for match in matches if match[0] == 2} == {6}
    filtered_df = drop_contaminated(df, benchmark_df, block_chars=block_chars)
    assert filtered_df.columns == df.columns and collect_sorted(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean)


def test_empty_tables_have_no_matches_and_documents_are_not_shuffled(spark):
    benchmark_df = local_table(spark, [(1, random_text(30))], BENCHMARK.ddl)
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []
    filtered_df = drop_contaminated(
        spark.range(3).selectExpr("string(id) AS text"), benchmark_df.limit(0)
    )
    assert filtered_df.count() == 3 and "Exchange" not in physical_plan(filtered_df)
