"""Compare the secret scan with a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from tenura.llm.queries import document_secrets
from tenura.llm.secret_scan import (
    BLOCK_CHARS,
    DEFAULT_RULES,
    SecretRule,
    SecretScanStore,
    redact,
)
from tenura.operators.relations import local_table
from tests.compare import physical_plan
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    sort_rows,
    with_conflicting_columns,
)

GENERIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
HEX = "0123456789abcdef"


def generic_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in GENERIC_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def test_document_secrets_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "Secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Z" * 7,
        HEX[:8],
        HEX,
        "😀é",
        "\n",
    ]
    texts = [None, "", f"é {HEX}" * 20_000, "token=secret: abcdefghijklmnop"]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = document_secrets(spark, str(tmp_path))

    def build_expected_row(doc_id, text):
        spans = generic_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in GENERIC_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert collect_sorted(result) == sort_rows(
        build_expected_row(*row) for row in enumerate(texts)
    )
    assert not re.search("Python|Arrow", physical_plan(result))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 token = "{HEX}"',
        f"AKIA{'Z' * 14}TOKEN={HEX}",
        "password = too-short",
        "a://u:token=abcdefghijkl@",
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        document_secrets(spark, str(tmp_path)), "doc_id", "spans"
    ) == [
        (0, "assign:2:27,hex:11:27"),
        (1, "access:0:23,assign:18:40,hex:24:40"),
        (2, ""),
        (3, "assign:6:24,url_password:6:24"),
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    digits = SecretRule("digits", "[0-9]+")
    letters = SecretRule("letters", "[A-Z]+")
    history = [
        ("a.txt", 1, "x 12 AB"),
        ("a.txt", 2, "clean"),
        ("copy.txt", 1, "x 12 AB"),
    ]

    def scan(rules, revisions):
        store = SecretScanStore(spark, f"{tmp_path}/ledger", rules)
        df = local_table(spark, revisions, "path string, revision int, text string")
        flagged_df = store.with_secrets(df, ["path", "revision"]).filter(
            "size(secrets) > 0"
        )
        return (
            collect_sorted(flagged_df, "path", "revision", "secrets.kind"),
            store.entries().select(F.explode("rules")).count(),
        )

    initial_findings = [
        ("a.txt", 1, ["digits", "letters"]),
        ("copy.txt", 1, ["digits", "letters"]),
    ]
    assert scan([digits, letters], history) == (initial_findings, 4)
    assert scan([digits, letters], [*history, ("d.txt", 1, "7")]) == (
        [*initial_findings, ("d.txt", 1, ["digits"])],
        6,
    )
    stricter_digits = replace(digits, min_chars=3, version=2)
    assert scan([stricter_digits, letters], history) == (
        [("a.txt", 1, ["letters"]), ("copy.txt", 1, ["letters"])],
        8,
    )


def test_preserves_edge_case_rows_and_redacts_secrets(spark, tmp_path):
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        (f'😀 token = "{HEX}-{HEX}-x" é', '😀 token = "[REDACTED]" é'),
        (f"{HEX} AKIA{'Z' * 14}", "[REDACTED] [REDACTED]"),
        (
            "https://user:pw@example.com ghp_" + "Z" * 36,
            "https://user:[REDACTED]@example.com [REDACTED]",
        ),
        (
            "a\n-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----\nb",
            "a\n[REDACTED]\nb",
        ),
        (f"é {HEX}" * 20_000, "é [REDACTED]" * 20_000),
    ] * 2
    docs = with_conflicting_columns(
        make_documents(
            spark, [(None if n % 2 else 1, text) for n, (text, _) in enumerate(cases)]
        )
    )
    result = SecretScanStore(spark, f"{tmp_path}/ledger").with_secrets(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    assert collect_sorted(
        result, "text", redact(F.col("text"), F.col("secrets"))
    ) == sort_rows(cases)


def test_redacts_spans_at_block_boundaries(spark):
    text = "".join(random.Random(2).choices("ab é😀\r\n", k=3 * BLOCK_CHARS))
    offsets = [n * BLOCK_CHARS + shift for n in range(4) for shift in (-1, 0, 1)][1:-1]
    spans = [(start, end) for start in offsets for end in offsets if start < end]
    spans_df = local_table(spark, spans, "start int, end int")
    actual = collect_sorted(
        spans_df,
        "start",
        "end",
        redact(F.lit(text), F.array(F.struct("start", "end")), "#"),
    )
    assert actual == sort_rows(
        (start, end, f"{text[:start]}#{text[end:]}") for start, end in spans
    )


def test_empty_input_returns_no_secrets(spark, tmp_path):
    assert (
        SecretScanStore(spark, f"{tmp_path}/ledger", DEFAULT_RULES)
        .with_secrets(make_documents(spark, []))
        .collect()
        == []
    )
