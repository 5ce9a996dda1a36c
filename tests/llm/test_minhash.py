"""Test one-permutation MinHash against exact Jaccard similarity."""

import re

import numpy as np
import pytest

from tenura.llm.minhash import MinHashConfig, to_hex, with_fingerprints
from tenura.operators.relations import local_table
from tests.compare import physical_plan
from tests.llm.corpus import (
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


def jaccard(left, right):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, minhash):
    pairs_df = local_table(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    similarities_df = pairs_df.select(
        minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    )
    return np.array([similarity for (similarity,) in similarities_df.collect()])


@pytest.mark.parametrize(
    ("length", "bits"), [(8, 4), (40, 4), (400, 4), (3000, 4), (400, 1), (400, 16)]
)
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, length, bits):
    texts = [random_words(length, seed) for seed in range(60)]
    pairs = [
        (text, text[: length * 3 // 4] + random_words(length // 4, -1 - seed))
        for seed, text in enumerate(texts)
    ]
    errors = estimate_similarities(spark, pairs, MinHashConfig(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < (0.07 if bits == 1 else 0.045)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [([f"a{n}"], [f"b{n}"]) for n in range(100)], MinHashConfig()
        ).max()
        < 0.1
    )


def test_fingerprints_handle_edge_case_documents(spark):
    long_text = random_text(200_000)
    texts = [
        None,
        "",
        " \n",
        "One  two\tthree",
        "one two three",
        "one two",
        long_text,
        long_text[:500_000],
    ]
    df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (3, texts[3]), (None, "one two")])
    )
    rows = with_fingerprints(df).select("doc_id", to_hex("fingerprint")).collect()
    hashes = dict(rows)
    assert len(rows) == 10 and all(
        re.fullmatch("[0-9a-f]{256}", value) for value in hashes.values()
    )
    assert (
        hashes[0] == hashes[1] == hashes[2]
        and hashes[3] == hashes[4]
        and hashes[5] == hashes[None]
    )
    assert len(set(hashes.values())) == 5
    assert with_fingerprints(make_documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_rejects_configs_that_cannot_be_bit_packed():
    for settings in ({"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}):
        with pytest.raises(ValueError):
            MinHashConfig(**settings)
