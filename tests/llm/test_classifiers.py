"""Test the convolutional language and toxicity classifiers on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenura.llm import convnet
from tenura.llm.convnet import ConvNet, MaxPooling, RegionalMaxPooling
from tenura.llm.language import drop_unidentified, train_language_model, with_language
from tenura.llm.queries import document_languages, document_toxicity
from tenura.llm.sampling import balanced_sample
from tenura.llm.tables import DOCUMENTS, LABELS
from tenura.llm.toxicity import (
    calibrate_thresholds,
    train_toxicity_model,
    get_valid_labels,
    with_toxic_flag,
    with_toxicity,
)
from tenura.operators.relations import local_table
from tenura.sources.parquet import read_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


@pytest.fixture(params=[MaxPooling(), RegionalMaxPooling(5)], ids=["whole", "regional"])
def small_network(request):
    rng = np.random.default_rng(0)
    network = ConvNet(3, (1, 3), 2, 2, rng, request.param)
    network.head[:], network.filter_bias[:] = rng.normal(size=network.head.shape), 0.1
    embeddings = np.vstack([np.zeros(3), rng.normal(size=(8, 3))]).astype(np.float32)
    return (
        network,
        embeddings,
        network.sequences(
            rng.integers(1, 9, 40), np.array([0, 9, 9]), np.array([9, 0, 31])
        ),
    )


def test_gradients_match_finite_differences(small_network):
    network, embeddings, batch = small_network
    labels = np.array([0, 1, 1])

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        loss = -np.log(network.predict(embeddings, batch)[np.arange(3), labels]).mean()
        weights[index] -= delta
        return loss

    for weights, grad in zip(
        [*network.weights(), embeddings],
        network.gradients(embeddings, batch, labels),
        strict=True,
    ):
        for index in zip(*np.nonzero(grad), strict=True):
            slope = (
                compute_perturbed_loss(weights, index, 1e-3)
                - compute_perturbed_loss(weights, index, -1e-3)
            ) / 2e-3
            assert slope == pytest.approx(grad[index], abs=5e-3)


def test_predictions_are_independent_of_block_size(small_network, monkeypatch):
    network, embeddings, batch = small_network
    expected = network.predict(embeddings, batch)
    for block_size in (1, 4, 12):
        monkeypatch.setattr(convnet, "TOKENS_AT_ONCE", block_size)
        assert network.predict(embeddings, batch) == pytest.approx(expected, abs=1e-6)


def test_regional_pooling_returns_max_and_mean_of_region_maxima():
    pooling = RegionalMaxPooling(10)
    starts, counts = pooling.regions(np.array([0, 4]), np.array([4, 39]))
    assert (list(starts), list(counts)) == ([0, 4, 14, 24], [1, 3])
    assert pooling.features(np.array([[2.0], [0], [6], [0]]), counts).tolist() == [
        [2, 2],
        [6, 2],
    ]


def test_batched_predictions_match_individual_predictions(small_network):
    network, embeddings, _ = small_network
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 9, 100)
    starts = rng.integers(0, 80, 50)
    lengths = rng.integers(0, 20, 50)
    batched = network.predict(embeddings, network.sequences(tokens, starts, lengths))
    expected = [
        network.predict(
            embeddings, network.sequences(tokens, starts[[n]], lengths[[n]])
        )[0]
        for n in range(50)
    ]
    assert batched == pytest.approx(np.array(expected), abs=1e-6)


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = (
        [(n, f"text {n:04}", "common") for n in range(2000)]
        + [(0, "copy", "rare")] * 1000
        + [(1, None, "rare")]
    )
    sample = balanced_sample(
        make_documents(spark, rows), F.col("lang"), max_rows=1000, max_size=900
    ).to_pylist()
    assert [row["text"] for row in sample if row["label"] == "rare"] == ["copy"]
    assert 250 < sum(len(row["text"]) for row in sample) <= 900


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, random_text(60, n, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    edge_cases = [
        (None, None, "en"),
        (1, "", "de"),
        (2, "123", "digits"),
        (3, random_text(9), None),
        *rows[:1] * 50,
    ]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, rows + edge_cases)), steps=300
    )


def test_language_detection_handles_unseen_texts_and_edge_cases(spark, language_model):
    rows = [
        (n, random_text(12, -n, lang), lang) for lang in SYLLABLES for n in range(1, 20)
    ]
    rows += [(None, text, "und") for text in (None, "", " ", "12 + 3 😀", "")]
    rows += [
        (0, f"{random_text(2000, 0, 'en')} {random_text(200_000, 0, 'de')}", "de"),
        (0, random_text(30, -1, "fr").upper(), "fr"),
    ]
    predictions_df = with_language(
        with_conflicting_columns(make_documents(spark, rows)), language_model
    )
    actual = collect_sorted(predictions_df, "lang", "lang_pred", "score")
    assert len(actual) == len(rows)
    assert all(
        lang == pred and (score == 0 if lang == "und" else 0.5 < score <= 1)
        for lang, pred, score in actual
    )


def test_drops_non_alphabetic_texts_and_mixed_or_unwanted_languages(
    spark, language_model
):
    mixed_text = " ".join(random_text(200, 1, lang) for lang in SYLLABLES)
    df = with_conflicting_columns(
        make_documents(
            spark,
            enumerate(
                [random_text(50, -1), random_text(50, -1, "ru"), mixed_text, "42", None]
            ),
        )
    )
    filtered_df = drop_unidentified(df, language_model)
    assert filtered_df.columns == df.columns and collect_sorted(
        filtered_df, "doc_id", "score"
    ) == [(0, "mine"), (1, "mine")]
    assert collect_sorted(
        drop_unidentified(df, language_model, wanted=("ru",)), "doc_id"
    ) == [(1,)]


def test_models_handle_empty_training_data(spark):
    empty_df = make_documents(spark, [])
    df = make_documents(spark, [(1, "some text"), (2, None)])
    lang_model = train_language_model(empty_df)
    toxicity_model = train_toxicity_model(empty_df, local_table(spark, [], LABELS.ddl))
    assert (
        collect_sorted(with_language(df, lang_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted(drop_unidentified(df, lang_model), "doc_id") == [(1,)]
    assert [
        score < 0.01
        for (score,) in collect_sorted(with_toxicity(df, toxicity_model), "score")
    ] == [True] * 2
    assert (
        with_language(empty_df, lang_model).collect()
        == with_toxicity(empty_df, toxicity_model).collect()
        == []
    )


def make_toxic_text(words, seed, suffixes):
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["blargh", "grumbo"]) + rng.choice(suffixes),
        )
    return " ".join(words)


def test_detects_insults_in_unseen_forms_and_at_end_of_long_text(spark):
    texts = [
        (
            make_toxic_text(random_words(80, n), n, ["", "s", "ing"])
            if n % 4 == 0
            else random_text(80, n)
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (240, 0),
    ]
    train_df = with_conflicting_columns(
        make_documents(spark, enumerate([*texts, None]))
    )
    model = train_toxicity_model(train_df, local_table(spark, labels, LABELS.ddl))

    toxic = [
        make_toxic_text(random_words(80, -n), n, ["ish!", "ER,"]) for n in range(1, 20)
    ] + [f"{random_text(200_000, -1)} Blarghs."]
    clean = [random_text(80, -n) for n in range(1, 20)] + [
        None,
        "",
        "",
        "?!",
        random_text(200_000, -1),
    ]
    test_df = make_documents(
        spark, [(1, text) for text in toxic] + [(None, text) for text in clean]
    )
    scores = collect_sorted(
        with_toxicity(with_conflicting_columns(test_df), model), "doc_id", "score"
    )
    assert len(scores) == len(toxic + clean)
    assert all(
        0.7 <= score <= 1 if is_toxic else 0 <= score < 0.7
        for is_toxic, score in scores
    )


def test_calibrates_thresholds_per_language(spark):
    examples = [
        ("low", 0.305, 1),
        ("low", 0.1, 0),
        ("high", 1.0, 1),
        ("high", 0.845, 0),
        (None, 0.5, 1),
    ] * 5
    examples += [("rare", 0.2, 1), ("rare", 0.1, 0), ("low", 0.0, None)]
    scored_df = local_table(spark, examples, "lang string, score double, toxic int")
    thresholds = calibrate_thresholds(scored_df)
    assert thresholds == {"low": 0.3, "high": 0.85}
    flagged_df = with_toxic_flag(scored_df, thresholds).filter("flagged")
    assert set(collect_sorted(flagged_df, "lang", "score")) == {
        ("low", 0.305),
        ("high", 1.0),
    }


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, sample_dir, DOCUMENTS), "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    held_out_df = document_toxicity(spark, large_sample_dir).filter("held_out")
    rates_df = (
        held_out_df.join(read_table(spark, large_sample_dir, LABELS), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_drops_duplicate_and_invalid_labels(spark):
    labels_df = local_table(
        spark,
        [(1, 1)] * 50 + [(1, 0), (2, None), (3, 7), (4, 0)],
        "doc_id bigint, toxic bigint",
    )
    assert sorted(get_valid_labels(labels_df).collect()) == [(1, 0), (1, 1), (4, 0)]
