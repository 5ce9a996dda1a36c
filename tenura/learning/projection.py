"""Project current customers forward using a Markov chain over the risk labels and churn."""

import numpy as np
from pyspark.sql import DataFrame

from tenura.analytics.risk import label_transitions
from tenura.functions.risk import RISK_LABELS
from tenura.history.monthly import SNAPSHOT_MONTH
from tenura.operators.relations import local_table

STATES = (*RISK_LABELS, "churned")


def project_risk_states(monthly_df: DataFrame, horizon_months: int = 24) -> DataFrame:
    """Project the expected customer count per state and month, starting from the latest month's active customers.

    Probabilities are estimated from all observed transitions (at most 30 state pairs per month), excluding customers
    missing from the next month. Assumes no new or returning customers; states with no transitions are absorbing.
    """
    transitions = label_transitions(monthly_df).drop("mrr").collect()
    latest_month = max(
        (transition[SNAPSHOT_MONTH] for transition in transitions), default=None
    )
    transition_counts, state_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for transition in transitions:
        if transition.from_state in RISK_LABELS:
            from_index = STATES.index(transition.from_state)
            if transition[SNAPSHOT_MONTH] == latest_month:
                state_counts[from_index] += transition.customers
            if transition.to_state in STATES:
                transition_counts[
                    from_index, STATES.index(transition.to_state)
                ] += transition.customers
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for months_ahead in range(horizon_months + 1):
        rows += [
            (months_ahead, state, expected)
            for state, expected in zip(STATES, state_counts, strict=True)
        ]
        state_counts = state_counts @ transition_matrix
    return local_table(
        monthly_df.sparkSession,
        rows,
        "months_ahead int, risk_state string, expected_customers double",
    )
