"""Compare SimHash, multi-index search and connected components with brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tenura.llm.components import find_component_roots
from tenura.llm.expressions import hex_digits
from tenura.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tenura.operators.relations import local_table
from tenura.storage.scratch import materialize
from tests.compare import physical_plan
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def texts():
    near_duplicates = [
        " ".join(random_words(400)[: 400 - 2 * n] + random_words(2 * n, 1))
        for n in range(25)
    ]
    edge_cases = [
        None,
        "",
        "\t\n",
        "ONE two",
        "one\x0btwo",
        "É",
        "é",
        "one\N{NO-BREAK SPACE}two",
        "a b c d",
        random_text(60_000),
    ]
    return dict(
        enumerate(
            [
                *near_duplicates,
                *edge_cases,
                *(random_text(50, seed) for seed in range(2, 12)),
            ],
            start=-5,
        )
    )


@pytest.fixture(scope="module")
def expected(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_component_ids(fingerprints, near_pairs(fingerprints, 2))
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    return {doc_id: (f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts}


def test_groups_match_brute_force(spark, texts, expected):
    docs = make_documents(
        spark, [*texts.items(), (0, texts[0]), (None, texts[0]), (None, "nameless")]
    )
    result = near_duplicate_groups(with_conflicting_columns(docs))
    edge_case_rows = [
        (0, *expected[0]),
        (None, *expected[0]),
        (None, f"{reference_simhash('nameless'):016x}", None),
    ]
    expected_rows = [
        *((doc_id, *fields) for doc_id, fields in expected.items()),
        *edge_case_rows,
    ]
    assert collect_sorted(
        result, "doc_id", hex_digits(F.col("fingerprint")), "component_id"
    ) == sort_rows(expected_rows)


def test_deduplication_keeps_one_row_per_group(spark, texts, expected):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*texts.items()] * 2 + [(None, texts[0]), (None, "nameless")]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    expected_rows = {(root, texts[root]) for _, root in expected.values()} | {
        (None, "nameless")
    }
    assert deduplicated.columns == docs.columns and collect_sorted(
        deduplicated, "doc_id", "text"
    ) == sort_rows(expected_rows)


def test_groups_by_text_similarity_regardless_of_doc_id(spark):
    variants = {
        reference_simhash(text): text
        for text in (" ".join(random_words(400)[n:]) for n in range(60))
    }
    neighbors = {
        fingerprint: {
            other for other in variants if (fingerprint ^ other).bit_count() <= 2
        }
        for fingerprint in variants
    }
    chain = next(
        (a, b, c)
        for a in variants
        for b in neighbors[a]
        for c in neighbors[b] - neighbors[a]
    )
    first, middle, last = (variants[fingerprint] for fingerprint in chain)
    groups = {
        1: [(1, first), (None, middle), (5, last)],
        5: [(5, "unrelated")],
        7: [(7, "a tie"), (7, "A tie")],
    }
    groups[None] = [(None, "no id"), (None, "No id")]
    docs = make_documents(
        spark, [row for members in groups.values() for row in members]
    )

    expected_rows = [
        (doc_id, component)
        for component, members in groups.items()
        for doc_id, _ in members
    ]
    assert collect_sorted(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == sort_rows(expected_rows)
    deduplicated = collect_sorted(drop_near_duplicates(docs), "doc_id", F.lower("text"))
    assert deduplicated == sort_rows(members[0] for members in groups.values())


def test_deduplication_shuffles_text_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = materialize(make_documents(spark, enumerate(["a", "a", "b"])), "test")
    text_subplan = physical_plan(drop_near_duplicates(docs)).partition("FileScan")[0]
    assert (
        "first(text" in text_subplan and text_subplan.count("Exchange") == 1
    ), text_subplan


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "crowded"), [(1, 64), (2, 10_000), (2, 2), (3, 2), (4, 40)]
)
def test_hamming_pairs_match_brute_force_across_bucket_size_thresholds(
    spark, distance, crowded
):
    rng = random.Random(distance)
    bit_masks = [
        0,
        *(1 << bit for bit in (0, 1, 9, 20, 21, 31, 32, 33, 41, 42, 50, 62)),
        -(1 << 63),
    ]
    fingerprints = [0, -1, rng.getrandbits(63)]
    while len(fingerprints) < 250:
        fingerprints = list(
            {
                *fingerprints,
                rng.choice(fingerprints)
                ^ rng.choice(bit_masks)
                ^ rng.choice(bit_masks),
            }
        )
    df = local_table(spark, zip(fingerprints), "fingerprint bigint")
    pairs = find_hamming_pairs(df, SimHash(max_distance=distance, crowded=crowded))
    actual = {tuple(sorted(map(fingerprints.index, pair))) for pair in pairs.collect()}
    assert actual == near_pairs(dict(enumerate(fingerprints)), distance)


def test_finds_components_spanning_multiple_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    nodes = random.Random(0).sample(range(-500, 500), 140)
    edges = [
        *zip(nodes[:39], nodes[1:40], strict=True),
        *((nodes[40], other) for other in nodes[41:]),
        (7000, 7000),
    ]
    roots = find_component_roots(
        local_table(spark, edges * 2, "a bigint, b bigint"), links_per_task=40
    )
    assert dict(roots.collect()) == {
        n: r
        for n, r in reference_component_ids([*nodes, 7000], edges).items()
        if n != r
    }
