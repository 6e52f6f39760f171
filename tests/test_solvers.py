"""Tests comparing purchase probabilities, channel attribution and budget reallocation to Python reference solutions."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from adtally.models.channels import attribute_channels
from adtally.operators.markov import compute_success_probabilities
from adtally.plans.attribution import channel_removal_attribution
from adtally.plans.shared import CLEANED_CTE, rounded_sum_sql
from adtally.plans.spend import budget_reallocation
from adtally.plans.traffic import page_purchase_probability
from adtally.schemas import BUDGET, EVENT
from tests.support import (
    assert_rows,
    make_campaign,
    dataset_rows,
    fetch_duckdb_rows,
    make_event,
    make_dataframe,
    write_datasets,
)

START, WIN, LOSS = "<start>", "<win>", "<loss>"


def compute_expected_win_probabilities(transitions):
    """Solve for each state's probability of reaching WIN, given (state, next state) transition counts."""
    state_index = {
        state: n for n, state in enumerate({state for state, _ in transitions})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    win_counts = np.zeros(len(state_index))
    for (state, next_state), count in transitions.items():
        coefficients[state_index[state], state_index[state]] += count
        if next_state in state_index:
            coefficients[state_index[state], state_index[next_state]] -= count
        win_counts[state_index[state]] += count * (next_state == WIN)
    return dict(
        zip(
            state_index, np.linalg.solve(coefficients, win_counts).tolist(), strict=True
        )
    )


def compute_state_visits(transitions):
    visits = Counter()
    for (state, _), count in transitions.items():
        visits[state] += count
    return visits


def load_user_histories(data_dir):
    events_by_user = defaultdict(list)
    for row in dataset_rows(data_dir, "stored_events"):
        if row["user_id"] is not None and row["timestamp"] is not None:
            events_by_user[row["user_id"]].append(row)
    return [
        sorted(rows, key=lambda row: (row["timestamp"], row["event_id"]))
        for rows in events_by_user.values()
    ]


def make_budget(campaign_id, customer_id, amount, channel="SEARCH"):
    settings = {
        "channel_type": channel,
        "status": "ENABLED",
        "amount_micros": amount * 1_000_000,
    }
    return {"campaign_id": campaign_id, "customer_id": customer_id, **settings}


def test_page_purchase_probabilities_match_markov_chain_solution(spark, data_dir):
    transitions = Counter()
    for history in load_user_histories(data_dir):
        steps = [
            (
                (
                    WIN
                    if row["event_type"] == "purchase"
                    else re.split("[?#]", row["url"] or "")[0]
                ),
                row["timestamp"],
            )
            for row in history
            if row["event_type"] in ("purchase", "page_view")
        ]
        for (page, ts), (next_state, next_ts) in pairwise(
            [*(step for step in steps if step[0]), (LOSS, None)]
        ):
            if page != WIN:
                transitions[
                    page,
                    (
                        next_state
                        if next_ts and next_ts - ts <= timedelta(minutes=30)
                        else LOSS
                    ),
                ] += 1
    visits = compute_state_visits(transitions)
    expected = [
        (page, visits[page], prob)
        for page, prob in compute_expected_win_probabilities(transitions).items()
    ]
    assert_rows(page_purchase_probability(spark, data_dir), expected)


def solve_success_probabilities(spark, transitions, **settings):
    rows = [
        (src, None if dst in (WIN, LOSS) else dst, dst == WIN, count)
        for (src, dst), count in transitions.items()
    ]
    transitions_df = spark.createDataFrame(
        rows, "state string, next_state string, succeeds boolean, weight long"
    )
    return {
        row.state: row.probability
        for row in compute_success_probabilities(transitions_df, **settings).collect()
    }


@pytest.mark.parametrize(
    "settings", [{}, {"hub_states": 2}, {"hub_states": 2, "moves_per_block": 30}]
)
def test_solves_chain_with_high_weight_cycle_and_dead_end_for_any_block_count(
    spark, settings
):
    rng = random.Random(3)
    transitions = Counter(
        {
            ("a", "b"): 10**6,
            ("b", "a"): 10**6,
            ("b", "0"): 1,
            ("x", "y"): 1,
            ("y", "x"): 1,
            ("y", LOSS): 1,
        }
    )
    for state in map(str, range(15)):
        transitions.update({(state, LOSS): 40, (state, WIN): rng.randrange(1, 9)})
        transitions.update(
            (state, rng.choice(["a", "x", state, str(rng.randrange(15))]))
            for _ in range(4)
        )
    probabilities = solve_success_probabilities(spark, transitions, **settings)
    assert probabilities == pytest.approx(
        compute_expected_win_probabilities(transitions), abs=1e-9
    )
    assert probabilities["x"] == probabilities["y"] == 0


def test_solver_raises_if_not_converged_within_max_sweeps(spark):
    transitions = Counter({("a", "b"): 99, ("b", "a"): 99, ("b", WIN): 1})
    with pytest.raises(ArithmeticError, match="after 2 sweeps"):
        solve_success_probabilities(spark, transitions, hub_states=1, max_sweeps=2)


def test_channel_attribution_matches_removal_effects(spark, data_dir):
    channel_by_campaign = {
        row["campaign_id"]: row["channel_type"]
        for row in dataset_rows(data_dir, "campaign_budgets")
    }
    transitions = Counter()
    for history in load_user_histories(data_dir):
        path = []
        for row in history:
            ad_match = row["event_type"] == "click" and re.search(
                "[?&]campaign_id=([0-9]{1,18})(&|#|$)", row["url"] or ""
            )
            if ad_match and int(ad_match[1]) in channel_by_campaign:
                path.append(channel_by_campaign[int(ad_match[1])])
            elif row["event_type"] == "purchase" and path:
                transitions.update(pairwise([START, *path, WIN]))
                path = []
        transitions.update(pairwise([START, *path, LOSS]) if path else [])

    touches = compute_state_visits(transitions)
    del touches[START]
    transitions_without = {
        name: {edge: count for edge, count in transitions.items() if edge[0] != name}
        for name in touches
    }
    baseline_prob = compute_expected_win_probabilities(transitions)[START]
    effects = {
        name: 1
        - compute_expected_win_probabilities(transitions_without[name])[START]
        / baseline_prob
        for name in touches
    }
    expected = [
        (name, touches[name], effect, effect / sum(effects.values()))
        for name, effect in effects.items()
    ]
    assert_rows(channel_removal_attribution(spark, data_dir), expected)


def test_no_channel_gets_credit_without_post_click_purchase(spark):
    events = [
        make_event("buy", -1, event_type="purchase"),
        make_event("ad", event_type="click", url="/?campaign_id=1"),
    ]
    attribution_df = attribute_channels(
        make_dataframe(spark, events, EVENT),
        make_dataframe(spark, [make_budget(1, 1, 1)], BUDGET),
    )
    assert_rows(attribution_df, [("SEARCH", 1, None, None)])


def reallocate_by_bisection(data_dir):
    campaigns_by_account = defaultdict(list)
    for row in fetch_duckdb_rows(
        data_dir,
        f"""WITH {CLEANED_CTE}
        SELECT campaign_id, customer_id, amount_micros / 1e6, greatest({rounded_sum_sql("conversions")}, 0)::DOUBLE
        FROM campaign_budgets LEFT JOIN recent ON id = campaign_id
        WHERE status = 'ENABLED' AND amount_micros > 0 GROUP BY ALL""",
    ):
        campaigns_by_account[row[1]].append(row)
    for rows in campaigns_by_account.values():
        low, high = 0.0, 1e12
        for _ in range(150):
            price = (low + high) / 2
            allocations = [
                min(max(price * conversions, budget / 2), budget * 2)
                for _, _, budget, conversions in rows
            ]
            low, high = (
                (price, high)
                if math.fsum(allocations) < math.fsum(row[2] for row in rows)
                else (low, price)
            )
        yield from (
            (*row, amount) for row, amount in zip(rows, allocations, strict=True)
        )


def test_reallocation_matches_bisection_solution(spark, data_dir):
    assert_rows(budget_reallocation(spark, data_dir), reallocate_by_bisection(data_dir))


def test_reallocation_with_many_ties_and_one_large_account(
    spark, tmp_path, either_join
):
    rng = random.Random(5)
    budgets = [
        make_budget(n, rng.choice([0, rng.randrange(300)]), rng.choice([10, 20, 40]))
        for n in range(1500)
    ]
    records = [
        make_campaign(n, conversions=rng.choice([-1.0, 0.0, 0.3, 0.6, 1.2, 4.8, 90.0]))
        for n in range(1400)
    ]
    data_dir = write_datasets(
        tmp_path, {"campaigns": records, "campaign_budgets": budgets}
    )
    assert_rows(budget_reallocation(spark, data_dir), reallocate_by_bisection(data_dir))
