"""Each pipeline stage removes only the test data it targets. The credential is fake."""

import struct

import pytest
import tokenizers

import corpus_pipeline
from tenura.llm.packing import assemble_sequences
from tenura.llm.tables import BENCHMARK
from tenura.operators.relations import local_table
from tenura.storage.scratch import materialize
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = random_text(40, -1)


@pytest.fixture
def data_dir(spark, tmp_path):
    local_table(
        spark, [(1, BENCHMARK_TEXT), (None, None)], BENCHMARK.ddl
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = [
        (n, random_text(80, n, lang), lang) for n, lang in enumerate(["en", "de"] * 15)
    ]
    clean += [
        (30, random_text(80, 30), None),
        (None, random_text(80, 31), "en"),
        (32, random_text(100_000, 32), "en"),
    ]
    low_quality = [(40, None, "en"), (41, "", None), (42, "1234 ???", "de")]
    duplicates = [
        clean[0],
        (50, clean[1][1], "de"),
        (51, clean[-1][1] + " again", "en"),
    ]
    contaminated = [
        (
            60,
            f"{random_text(50, 60)} {BENCHMARK_TEXT.upper()} {random_text(50, 61)}",
            "en",
        )
    ]
    secret, redacted = (
        [(70, f"{random_text(50, 70)} password: {value}", "en")]
        for value in ("made-up-value", "[REDACTED]")
    )

    docs = with_conflicting_columns(
        make_documents(spark, clean + low_quality + duplicates + contaminated + secret)
    )
    input_dtypes = docs.dtypes
    expected_by_stage = [
        clean + duplicates + contaminated + secret,
        clean + contaminated + secret,
        clean + secret,
        clean + redacted,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes, name
        actual = collect_sorted(docs, "doc_id", "text", "lang", "n_chars", "secrets")
        assert actual == sort_rows(
            (*row, len(row[1]), "mine") for row in expected
        ), name
    first_pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter(
        "piece = 0"
    )
    assert collect_sorted(first_pieces, "doc_id") == sort_rows(
        row[:1] for row in clean + redacted
    )


def test_sequences_contain_tokens_of_cleaned_texts(spark, tokenizer, tmp_path):
    texts = [random_text(300, n) for n in range(20)]
    raw_texts = [
        *texts,
        texts[0],
        BENCHMARK_TEXT,
        None,
        f"{random_text(50, 70)} password: made-up-value",
    ]
    local_table(spark, [(1, BENCHMARK_TEXT)], BENCHMARK.ddl).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_documents(
        spark, [(n, text, "en") for n, text in enumerate(raw_texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    actual = {
        piece.doc_id: list(
            struct.unpack_from(f"<{piece.length}I", sequence.ids, 4 * piece.offset)
        )
        for sequence in assemble_sequences(
            corpus_pipeline.run(spark, str(tmp_path))
        ).collect()
        for piece in sequence.pieces
    }
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    cleaned_texts = {
        **dict(enumerate(texts)),
        len(raw_texts) - 1: f"{random_text(50, 70)} password: [REDACTED]",
    }
    assert actual == {
        n: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in cleaned_texts.items()
    }


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.collect() == []
