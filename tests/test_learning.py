"""Tests that validate fitted models against row-level reference implementations and held-out outcomes."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenura.functions.risk import risk_signals
from tenura.history.monthly import build_monthly_customers
from tenura.learning import queries
from tenura.learning.attributes import CUSTOMER_PROFILE, MONTHLY_PROFILE
from tenura.learning.churn_model import ChurnModel, sigmoid
from tenura.learning.classifier import IS_HELD_OUT, train_and_evaluate
from tenura.learning.clusters import FEATURE_COLUMNS, Clustering, fit_clusters
from tenura.learning.forecast import backtest_forecast
from tenura.learning.hazards import HAZARD_TERMS
from tenura.learning.newton import minimize_with_ridge
from tenura.learning.prices import PRICED_ITEMS
from tenura.learning.projection import STATES
from tenura.learning.rule_tree import SPLIT_COLUMNS
from tenura.plans.customers import derive_customers
from tenura.plans.inputs import read_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import MONTHLY_EXTRACTS, SUBSCRIBERS
from tenura.specs import load_spec
from tests.builders import account, extract_row, make_dataframe, write_tables
from tests.compare import assert_same_rows, records, run_sql, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def feature_matrix(data_dir, expressions, where="TRUE"):
    """Return a matrix with one row per customer and one column per expression, filling nulls with 0."""
    columns = ", ".join(
        f"coalesce(({expression})::DOUBLE, 0)" for expression in expressions
    )
    rows = run_sql(
        data_dir,
        f"SELECT [{columns}] AS cells FROM ({load_spec('dim_customers')}) WHERE {where}",
    )
    return np.array(rows["cells"].to_pylist())


def values_by_term(result_df, column, terms):
    term_values = dict(values(result_df, "term", column))
    return np.array([term_values[term] for term in terms], dtype=float)


def auc(rows, score_col, label_col):
    positives, negatives = (
        np.sort([row[score_col] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    doubled_wins = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_wins.sum() / 2 / len(positives) / len(negatives)


def test_risk_weights_minimize_penalised_loss(spark, data_dir):
    signals = {name: signal.condition for name, signal in risk_signals().items()} | {
        "intercept": "1"
    }
    matrix = feature_matrix(data_dir, ["has_churned", *signals.values()])
    labels, design = matrix[:, 0], matrix[:, 1:]
    result_df = queries.risk_weights_refit(spark, data_dir)
    weights = np.log(values_by_term(result_df, "odds_ratio", signals))
    gradient = (1 / (1 + np.exp(-design @ weights)) - labels) @ design + np.append(
        weights[:-1], 0
    )
    assert gradient == pytest.approx(0, abs=1e-7)
    assert values_by_term(result_df, "customers", signals) == pytest.approx(
        design.sum(axis=0)
    )


def test_hazard_ratios_maximize_penalised_partial_likelihood(spark, data_dir):
    matrix = feature_matrix(
        data_dir,
        ["tenure_months", "has_churned", *HAZARD_TERMS.values()],
        "tenure_months >= 0",
    )
    tenure, design = matrix[:, 0], matrix[:, 2:]
    result_df = queries.churn_hazard_ratios(spark, data_dir)
    coefficients = np.log(values_by_term(result_df, "hazard_ratio", HAZARD_TERMS))
    gradient = -coefficients
    for event in np.flatnonzero(matrix[:, 1]):
        at_risk = design[tenure >= tenure[event]]
        gradient = (
            gradient
            + design[event]
            - np.average(at_risk, axis=0, weights=np.exp(at_risk @ coefficients))
        )
    assert gradient == pytest.approx(0, abs=1e-7)
    assert values_by_term(result_df, "customers", HAZARD_TERMS) == pytest.approx(
        design.sum(axis=0)
    )


def test_newton_converges_on_a_trillion_rows_with_collinear_features():
    design = np.array([[0, 0, 1], [1, 1, 1.0]])
    total = np.array([7e11, 3e11])
    churned = np.array([7e10, 15e10])

    def loss(coefficients):
        log_odds = design @ coefficients
        prob = 1 / (1 + np.exp(-log_odds))
        hessian = (design.T * (total * prob * (1 - prob))) @ design
        return (
            total @ np.logaddexp(0, log_odds) - churned @ log_odds,
            (total * prob - churned) @ design,
            hessian,
        )

    odds = np.exp(minimize_with_ridge(loss, penalty=np.array([1, 1, 0.0])))
    assert odds == pytest.approx([3, 3, 1 / 9], rel=1e-4)


def test_prices_match_ridge_regression_on_all_rows(spark, data_dir):
    items = PRICED_ITEMS | {"base": "1"}
    matrix = feature_matrix(
        data_dir,
        ["monthly_charges", *items.values()],
        "monthly_charges BETWEEN 0 AND 200",
    )
    charges, design = matrix[:, 0], matrix[:, 1:]
    prices = np.linalg.lstsq(
        np.vstack([design, np.eye(10, 11)]), np.append(charges, np.zeros(10))
    )[0]
    result_df = queries.service_price_model(spark, data_dir)
    assert values_by_term(result_df, "implied_price", items) == pytest.approx(prices)
    assert values_by_term(result_df, "rmse", items) == pytest.approx(
        np.sqrt(np.mean((charges - design @ prices) ** 2))
    )


def test_projection_applies_observed_transition_probabilities(spark, data_dir):
    transitions_sql = f"""
        SELECT from_state, to_state, sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_state)
        FROM ({load_spec("risk_label_migration")}) WHERE to_state <> 'absent' GROUP BY from_state, to_state"""
    initial_states_sql = f"""
        SELECT churn_risk_label FROM ({load_spec("monthly_dim_customers")})
        QUALIFY snapshot_month = max(snapshot_month) OVER () AND NOT has_churned"""
    transitions = values(run_sql(data_dir, transitions_sql))
    transitions += [
        (state, state, 1) for state in set(STATES) - {src for src, _, _ in transitions}
    ]
    expected = Counter(
        label for (label,) in values(run_sql(data_dir, initial_states_sql))
    )
    actual = {
        (horizon, state): count
        for horizon, state, count in values(
            queries.risk_state_projection(spark, data_dir)
        )
    }
    assert len(actual) == 125
    for horizon in range(25):
        assert [actual[horizon, state] for state in STATES] == pytest.approx(
            [expected[state] for state in STATES]
        )
        expected = {
            state: sum(
                expected[src] * prob for src, dst, prob in transitions if dst == state
            )
            for state in STATES
        }


def build_reference_tree(rows, node_id=1, depth=0):
    def count_churned(subset):
        return sum(row["has_churned"] for row in subset)

    def impurity(subset):
        return Fraction(
            count_churned(subset) * (len(subset) - count_churned(subset)), len(subset)
        )

    candidate_splits = []
    for column in SPLIT_COLUMNS if depth < 4 else ():
        for value in {row[column] for row in rows} - {None}:
            children = [
                [row for row in rows if (row[column] == value) is matches]
                for matches in (True, False)
            ]
            if min(map(len, children)) >= 20 and sum(
                map(impurity, children)
            ) < impurity(rows):
                candidate_splits.append(
                    (sum(map(impurity, children)), column, value, children)
                )
    _, column, value, children = min(candidate_splits, default=(None, None, None, []))
    yield node_id, depth, column, value, len(rows), count_churned(rows)
    for offset, child_rows in enumerate(children):
        yield from build_reference_tree(child_rows, 2 * node_id + offset, depth + 1)


def test_rule_tree_matches_brute_force_tree(spark, data_dir):
    expected = sorted(
        build_reference_tree(records(run_sql(data_dir, load_spec("dim_customers"))))
    )
    assert values(queries.churn_rule_tree(spark, data_dir)) == expected


def test_tied_splits_resolve_to_first_column_and_value(spark, tmp_path):
    churned_accounts = [account(contract="Two year", tenure=70, churn="Yes")] * 21
    tree_df = queries.churn_rule_tree(
        spark, write_tables(tmp_path, subscribers=churned_accounts + [account()] * 22)
    )
    assert values(tree_df, "node_id", "split_value", "customers") == [
        (1, "one year", 43),
        (2, None, 22),
        (3, None, 21),
    ]


def test_clusters_converge_with_lower_inertia_than_octant_baseline(spark, data_dir):
    matrix = np.array(
        values(
            queries.customer_clusters(spark, data_dir), "cluster_no", *FEATURE_COLUMNS
        ),
        dtype=float,
    )
    points = (matrix[:, 1:] - matrix[:, 1:].mean(axis=0)) / matrix[:, 1:].std(axis=0)

    def compute_centroid_distances(labels):
        cluster_ids, assignments = np.unique(labels, return_inverse=True)
        distances = np.array(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in cluster_ids
            ]
        )
        return distances[assignments, np.arange(len(points))], distances.min(axis=0)

    assigned_distances, nearest_distances = compute_centroid_distances(matrix[:, 0])
    assert set(matrix[:, 0]) == set(range(8))
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.99
    assert (
        assigned_distances.sum()
        < compute_centroid_distances((points > 0) @ [1, 2, 4])[0].sum()
    )


def test_saved_clustering_assigns_new_customers_with_zero_variance_feature(
    spark, tmp_path
):
    def make_customers(*tenures):
        return derive_customers(
            make_dataframe(
                spark, SUBSCRIBERS, [account(tenure=tenure) for tenure in tenures]
            )
        )

    fit_clusters(make_customers(1, 1, 100)).save(spark, str(tmp_path))
    assigned_df = Clustering.load(spark, str(tmp_path)).assign(
        make_customers(1, 5, 90, 999)
    )
    assert values(assigned_df, "tenure_months", "cluster_no") == [
        (1, 0),
        (5, 0),
        (90, 1),
    ]


def test_classifier_outperforms_rules_and_reproduces_scores_after_reload(
    spark, large_sample_dir, tmp_path
):
    customers_df = read_customers(spark, large_sample_dir)
    evaluation = train_and_evaluate(customers_df, str(tmp_path))
    rows = records(evaluation.held_out)
    reference_auc = {
        score: auc(rows, score, "has_churned")
        for score in ("churn_probability", "churn_risk_score")
    }
    assert evaluation.auc == pytest.approx(reference_auc, abs=1e-4)
    assert reference_auc["churn_probability"] > reference_auc["churn_risk_score"]
    assert np.mean(
        [row["churn_probability"] - row["has_churned"] for row in rows]
    ) == pytest.approx(0, abs=0.02)

    rescored_df = ChurnModel.load(spark, f"{tmp_path}/model", CUSTOMER_PROFILE).score(
        customers_df
    )
    held_out_df = rescored_df.join(
        evaluation.held_out, "customer_id", "left_semi"
    ).select(evaluation.held_out.columns)
    assert_same_rows(held_out_df, evaluation.held_out)
    with pytest.raises(ValueError, match="other attributes"):
        ChurnModel.load(spark, f"{tmp_path}/model", MONTHLY_PROFILE)


def test_model_stays_calibrated_with_skewed_profiles(spark, sample_dir):
    training_df = read_customers(spark, sample_dir).selectExpr(
        f"{CUSTOMER_PROFILE.encode()} AS profile", "has_churned"
    )
    training_df = training_df.union(spark.range(1_000_000).selectExpr("0L", "FALSE"))
    model = ChurnModel.fit(training_df, CUSTOMER_PROFILE, "has_churned")
    expected, actual = training_df.agg(
        F.sum(sigmoid(model.log_odds())), F.count_if("has_churned")
    ).first()
    assert expected == pytest.approx(actual, rel=0.02)


def test_held_out_labels_do_not_leak_into_classifier(spark, awkward_dir, tmp_path):
    customers_df = read_customers(spark, awkward_dir)
    flipped_df = customers_df.withColumn(
        "has_churned", F.expr(f"has_churned <> ({IS_HELD_OUT})")
    )
    original_df, altered_df = (
        train_and_evaluate(df, str(tmp_path)).held_out
        for df in (customers_df, flipped_df)
    )
    assert_same_rows(original_df.drop("has_churned"), altered_df.drop("has_churned"))
    assert all(
        0 < probability < 1
        for (probability,) in values(original_df, "churn_probability")
    )


def test_forecast_outperforms_rules_on_latest_month(spark, large_sample_dir):
    rows = records(queries.next_month_churn_forecast(spark, large_sample_dir))
    active_sql = f"FROM ({load_spec('monthly_dim_customers')}) WHERE snapshot_month = '2025-05-01' AND NOT has_churned"
    assert sorted((row["customer_id"],) for row in rows) == values(
        run_sql(large_sample_dir, active_sql), "customer_id"
    )
    assert auc(rows, "churn_probability", "churned_next") > auc(
        rows, "churn_risk_score", "churned_next"
    )
    labelled = [row for row in rows if row["churned_next"] is not None]
    assert (
        0.8
        < sum(row["churn_probability"] for row in labelled)
        / sum(row["churned_next"] for row in labelled)
        < 1.25
    )


def test_latest_month_does_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    extracts_df = read_table(spark, awkward_dir, MONTHLY_EXTRACTS)
    all_churned_df = extracts_df.withColumn(
        "churn", F.expr("if(month(snapshot_month) = 6, 'Yes', churn)")
    )
    original_df, altered_df = (
        backtest_forecast(build_monthly_customers(df), str(tmp_path))
        for df in (extracts_df, all_churned_df)
    )
    assert_same_rows(original_df.drop("churned_next"), altered_df.drop("churned_next"))


def test_explanations_identify_simulated_churn_driver(spark, tmp_path):
    rng, accounts = random.Random(1), []
    for i in range(2000):
        lacks_support = i % 4 == 0
        churn = "Yes" if rng.random() < (0.7 if lacks_support else 0.1) else "No"
        support = "No" if lacks_support else "Yes"
        partner = rng.choice(["Yes", "No"])
        accounts.append(
            account(f"{support}-{i}", techsupport=support, partner=partner, churn=churn)
        )
    rows = records(
        queries.churn_explanations(spark, write_tables(tmp_path, subscribers=accounts))
    )
    assert len(rows) == len(accounts)
    for row in rows:
        if row["customer_id"].startswith("No"):
            assert (
                row["reason_1"] == "has_tech_support: no" and row["reason_1_lift"] > 0.4
            )
        else:
            assert (row["reason_1_lift"] or 0) < 0.03 and row["reason_2"] is None


def test_uplift_recovers_simulated_effect_and_controls_for_confounder(spark, tmp_path):
    # Longer contracts reduce the monthly churn probability from 0.30 to 0.15 and 0.05. Auto-pay only correlates with them.
    rng, rows = random.Random(2), []
    churn_probs = {"Month-to-month": 0.30, "One year": 0.15, "Two year": 0.05}
    for i in range(9000):
        contract = rng.choice(list(churn_probs))
        is_auto_pay = rng.random() < (0.2 if contract == "Month-to-month" else 0.8)
        plan = {
            "contract": contract,
            "paymentmethod": (
                "Credit card (automatic)" if is_auto_pay else "Mailed check"
            ),
        }
        churn = "Yes" if rng.random() < churn_probs[contract] else "No"
        rows += [extract_row(2 * i, 1, str(i), **plan)]
        rows += [extract_row(2 * i + 1, 2, str(i), churn=churn, **plan)]
    result = queries.contract_upgrade_uplift(
        spark, write_tables(tmp_path, subscriber_months=rows)
    ).toArrow()
    assert result.num_rows == sum(
        row["contract"] == "Month-to-month" and row["churn"] == "No"
        for row in rows[1::2]
    )
    uplifts = np.mean(
        values(result, "one_year_uplift", "two_year_uplift", "auto_pay_uplift"), axis=0
    )
    assert uplifts == pytest.approx([0.15, 0.25, 0], abs=0.04)
    assert set(values(result, "best_offer")) == {("two_year",)}


@pytest.mark.parametrize(
    "query",
    [
        queries.risk_weights_refit,
        queries.churn_rule_tree,
        queries.service_price_model,
        queries.churn_classifier,
        queries.next_month_churn_forecast,
        queries.customer_clusters,
        queries.churn_explanations,
        queries.contract_upgrade_uplift,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_input_returns_unit_hazard_ratios_and_zero_projection(spark, empty_dir):
    assert (
        values(
            queries.churn_hazard_ratios(spark, empty_dir), "customers", "hazard_ratio"
        )
        == [(0, 1)] * 8
    )
    assert (
        values(queries.risk_state_projection(spark, empty_dir), "expected_customers")
        == [(0,)] * 125
    )
