"""Check token ids, counts and packing against direct calls to the tokenizers library."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import tokenizers

from tenura.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    with_placement,
)
from tenura.llm.queries import packing_manifest
from tenura.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from tenura.llm.tokenizer import Tokenizer
from tenura.operators.relations import local_table
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    *(None, "", " \n\t", "same", "same", "z" * 5000, random_text(30_000)),
    "It's  O'Neil's 's 1234 e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    *(
        "ΟΔΟΣ Σ İ ẞ 😀😀 漢字",
        "a\N{NO-BREAK SPACE}b\x1cc\x85d\x00e\x0bf",
        "x<|endoftext|>y <|startoftext|>",
    ),
]
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_token_ids(tokenizer, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = tokenizer.special_as_text
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("word_bpe_49k.json", False),
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
    ],
)
def test_token_ids_match_full_text_encoding(spark, name, special_as_text):
    tokenizer = Tokenizer.from_file(name, special_as_text=special_as_text)
    rng = random.Random(0)
    alphabet = "aAsStTéÉßÿ×'.,1<|> \n\N{COMBINING DIAERESIS}"
    latin_text = " ".join(
        f"x{chr(code)} {chr(code)}y{chr(code)}." for code in range(0x180)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        latin_text,
        *("".join(rng.choices(alphabet, k=30)) for _ in range(300)),
    ]
    actual = collect_sorted(
        make_documents(spark, enumerate(texts)), "doc_id", tokenizer.ids("text")
    )
    assert actual == sort_rows(
        enumerate(map(as_bytes, reference_token_ids(tokenizer, texts)))
    )


def test_length_profile_computes_totals_quantiles_and_truncation_counts(
    spark, tokenizer
):
    texts = EDGE_CASE_TEXTS + [random_text(n * n, n) for n in range(39)]
    lengths = sorted(map(len, reference_token_ids(tokenizer, texts)))
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    profile = length_profile(length_histogram(docs, tokenizer))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted(
        profile, "length", "documents", "total_tokens", "quantile", "truncated_tokens"
    ) == sort_rows(
        (
            n,
            lengths.count(n),
            sum(lengths),
            sum(other <= n for other in lengths) / len(lengths),
            count_retained_tokens(n),
        )
        for n in set(lengths)
    )
    limits = [*range(0, 3000, 37), *lengths[-2:], 10**9]
    assert collect_sorted(truncated_totals(profile, limits)) == sort_rows(
        (
            n,
            count_retained_tokens(n),
            sum(lengths) - count_retained_tokens(n),
            sum(length > n for length in lengths),
        )
        for n in set(limits)
    )
    quantiles = [0.0, 0.14, 0.5, 0.99, 1.0]
    ranks = {q: max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles}
    assert collect_sorted(length_quantiles(profile, quantiles)) == [
        (q, lengths[n - 1]) for q, n in ranks.items()
    ]


def test_empty_input_returns_empty_profile_and_manifest(spark, tokenizer):
    empty_df = make_documents(spark, [])
    assert (
        length_profile(length_histogram(empty_df, tokenizer)).collect()
        == packing_manifest(empty_df).collect()
        == []
    )


def checked_sequence_lengths(placements, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets, loads = pack_best_fit([5, 8, 2, 4, 1, 1], 10)
    assert (list(bins), list(offsets), list(loads)) == (
        [0, 1, 1, 0, 0, 2],
        [0, 0, 8, 5, 9, 0],
        [10, 10, 1],
    )


def test_splits_only_long_documents_and_packs_every_row(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096]),
        (3, "same"),
        (None, "nameless"),
    ]
    placements = packing_manifest(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer, [text for _, text in rows]), strict=True
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = [*ids, 1][start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(as_bytes(piece_tokens)),
                )
            )
    assert sort_rows(row[:5] for row in placements) == sort_rows(expected)
    assert (
        len(checked_sequence_lengths(placements, 4096))
        <= math.ceil(sum(row.length for row in placements) / 4096) + 1
    )


def test_documents_round_trip_through_multilevel_packing(spark, tokenizer):
    texts = [random_text(n % 40, n) for n in range(300)]
    pieces = tokenize_and_split(
        make_documents(spark, enumerate(texts)), tokenizer, end_id=1, capacity=64
    )
    sequences = assemble_sequences(
        with_placement(pieces, PackingConfig(64, group_items=60, fan_in=3))
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = sequence.ids[
                4 * offset : 4 * (offset + length)
            ]
    restored = [
        b"".join(
            piece_bytes for _, piece_bytes in sorted(pieces_by_doc[doc_id].items())
        )
        for doc_id in range(300)
    ]
    assert restored == [
        as_bytes([*ids, 1]) for ids in reference_token_ids(tokenizer, texts)
    ]


def test_merges_underfilled_sequences_across_groups(spark):
    pieces = local_table(
        spark, [(n, 0, 1) for n in range(90)], PIECES_SCHEMA
    ).selectExpr("*", "0 AS group", "0 AS offset")
    assert checked_sequence_lengths(
        with_placement(pieces, PackingConfig(100, group_items=10, fan_in=5)).collect(),
        100,
    ) == [90]


def test_large_duplicate_pieces_are_distributed_across_groups_in_separate_sequences(
    spark,
):
    pieces = local_table(
        spark,
        [(n % 150, 0, 60) for n in range(200)] + [(7, 0, 60)] * 100,
        PIECES_SCHEMA,
    )
    placements = with_placement(
        pieces, PackingConfig(100, group_items=40, fan_in=10)
    ).collect()
    assert checked_sequence_lengths(placements, 100) == [60] * 300
    assert max(Counter(row.sequence_id >> 32 for row in placements).values()) < 80
