"""Validate fitted models against brute-force results, holdout data and injected faults."""

import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby, pairwise, product
from statistics import fmean
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reprobe import DEFAULTS
from reprobe.learning import chances, jig_effects, root_causes
from reprobe.learning.chances import predict_probability
from reprobe.learning.durations import predict_durations
from reprobe.learning.jig_clusters import cluster_jigs_by_behaviour
from reprobe.learning.jig_effects import fit_jig_factors
from reprobe.learning.retry_policy import learn_retry_policy
from reprobe.operators.alarms import classify_retries
from reprobe.operators.attempts import number_attempts
from reprobe.plans import models
from tests.logs import at, create_cleaned_df, run, create_sequenced_df, table
from tests.support import (
    expected,
    sort_by_event_order,
    collect_records,
    collect_sorted_rows,
    group_by_columns,
)

TRAINING_CUTOFF = DEFAULTS.training_end
SECONDS_PER_DAY = 86400


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """Run the model queries concurrently on the supplied data and return a future per query."""
    queries = (
        models.reproduction_classifier,
        models.retest_risk_scores,
        models.smoothed_reproduction_rates,
        models.test_time_predictions,
        models.jig_behaviour_clusters,
    )

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(len(queries)) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def work_day(row):
    return (row.insp_dt - timedelta(hours=7)).date()


def test_remaining_runs_match_iterated_markov_chain(spark, messy_dir):
    verdicts = collect_records(expected(messy_dir, "station_verdicts"))
    transitions = defaultdict(Counter)
    for history in group_by_columns(verdicts, "model", "p_n").values():
        states = [
            (row.model, row.testcode, row.result)
            for row in sort_by_event_order(history)
        ]
        for state, next_state in pairwise([*states, None]):
            transitions[state][next_state] += 1
    state_values = dict.fromkeys(transitions, np.zeros(2))
    for _ in range(3000):
        for state, counts in transitions.items():
            next_values = [
                state_values[target] + [1, 0] if target else [0, state[2] == "PASS"]
                for target in counts
            ]
            state_values[state] = (
                np.dot(list(counts.values()), next_values) / counts.total()
            )

    actual_rows = collect_records(models.expected_remaining_runs(spark, messy_dir))
    assert len(actual_rows) == len(transitions)
    for row in actual_rows:
        assert row.verdict_count == transitions[row[:3]].total()
        assert [row.remaining_runs, row.pass_chance] == pytest.approx(
            state_values[row[:3]], abs=1e-6
        )


def test_jig_factors_satisfy_fixed_point_equations(spark, messy_dir):
    verdicts = collect_records(expected(messy_dir, "station_verdicts"))
    rows_by_jig = group_by_columns(verdicts, "testcode", "bcr_ip", "jig")
    estimates = {
        row[:3]: row
        for row in collect_records(models.jig_and_lot_effects(spark, messy_dir))
    }
    assert estimates.keys() == rows_by_jig.keys()
    assert all(
        estimates[jig].run_count == len(rows) for jig, rows in rows_by_jig.items()
    )

    fail_flags_by_station = defaultdict(list)
    rows_by_lot = defaultdict(list)
    for row in (row for rows in rows_by_jig.values() for row in rows):
        fail_flags_by_station[row.testcode].append(row.result == "FAIL")
        rows_by_lot[row.testcode, row.model, work_day(row)].append(row)

    def estimate_factor(rows, get_other_factor):
        expected_failures = fmean(fail_flags_by_station[rows[0].testcode]) * sum(
            map(get_other_factor, rows)
        )
        return (sum(row.result == "FAIL" for row in rows) + 10) / (
            expected_failures + 10
        )

    lot_factors = {
        lot: estimate_factor(
            rows, lambda row: estimates[row.testcode, row.bcr_ip, row.jig].jig_factor
        )
        for lot, rows in rows_by_lot.items()
    }
    for jig, rows in rows_by_jig.items():
        refitted_factor = estimate_factor(
            rows, lambda row: lot_factors[row.testcode, row.model, work_day(row)]
        )
        assert estimates[jig].jig_factor == pytest.approx(refitted_factor, rel=1e-9)


def test_confounded_jigs_and_lots_with_large_counts_converge_quickly(spark):
    # Each jig shares lots only with its neighbours, so alternating updates would need thousands of iterations.
    run_counts = 10**6 * (np.eye(12, 13, dtype=int) + np.eye(12, 13, 1, dtype=int))
    fail_counts = (
        run_counts * np.random.default_rng(0).uniform(0.01, 0.2, run_counts.shape)
    ).astype(int)
    rows = [
        ("T", "ip", j, "M", k, run_counts[j, k], fail_counts[j, k])
        for j, k in zip(*run_counts.nonzero())
    ]
    counts_df = table(
        spark, "testcode bcr_ip jig model work_day run_count fail_count", rows
    )
    with mock.patch.object(
        jig_effects, "_exposures", wraps=jig_effects._exposures
    ) as exposures_spy:
        jig_factors = np.array(
            collect_sorted_rows(fit_jig_factors(counts_df), "jig", "jig_factor")
        )[:, 1]
    exposure = run_counts * fail_counts.sum() / run_counts.sum()
    lot_factors = (fail_counts.sum(axis=0) + 10) / (jig_factors @ exposure + 10)
    assert jig_factors == pytest.approx(
        (fail_counts.sum(axis=1) + 10) / (exposure @ lot_factors + 10), rel=1e-10
    )
    assert exposures_spy.call_count < 100


def mean_squared_error(pairs):
    return fmean((probability - label) ** 2 for probability, label in pairs)


def test_reproduction_classifier_outperforms_base_rate(fitted, data_dir):
    alarms = [
        row
        for row in collect_records(expected(data_dir, "classify_retry"))
        if not row.is_no_alram
    ]
    base_rate = fmean(
        row.is_true_alram for row in alarms if row.insp_dt < TRAINING_CUTOFF
    )
    predictions = collect_records(fitted[models.reproduction_classifier].result())
    assert {row[:4] for row in predictions} == {
        row[:4] for row in alarms if row.insp_dt >= TRAINING_CUTOFF
    }
    error = mean_squared_error(
        (row.true_chance, row.is_true_alram) for row in predictions
    )
    assert error <= 0.9 * mean_squared_error(
        (base_rate, row.is_true_alram) for row in predictions
    )


def test_retest_risk_outperforms_base_rate(fitted, data_dir):
    runs = collect_records(expected(data_dir, "retest_sessions"))
    training_labels = {}
    holdout_labels = {}
    for unit, rows in group_by_columns(runs, "model", "p_n").items():
        session_ids = sorted(row.retest_gid for row in rows)
        if len(rows) >= 5:
            is_training = min(row.insp_dt for row in rows) < TRAINING_CUTOFF
            (training_labels if is_training else holdout_labels)[unit] = (
                session_ids[-1] > session_ids[4]
            )
    predictions = collect_records(fitted[models.retest_risk_scores].result())
    assert {row[:2]: row.needs_retest for row in predictions} == holdout_labels
    base_rate = fmean(training_labels.values())
    error = mean_squared_error((row.risk, row.needs_retest) for row in predictions)
    assert error <= 0.96 * mean_squared_error(
        (base_rate, label) for label in holdout_labels.values()
    )


def test_predict_probability_handles_unseen_values_without_label_leakage(spark):
    training_rows = [
        (True, item, item == "always") for item in ("always", "never") * 20
    ]
    holdout_rows = product([False], ("always", "never", "new", None), (True, False))
    examples_df = table(spark, "is_early item label", [*training_rows, *holdout_rows])
    predictions_df = predict_probability(
        examples_df, col("is_early"), [["item"]], "label"
    )
    item_probabilities = set(collect_sorted_rows(predictions_df, "item", "chance"))
    assert len(item_probabilities) == 4
    expected_probabilities = {"always": 0.9, "never": 0.1, "new": 0.5, None: 0.5}
    assert dict(item_probabilities) == pytest.approx(expected_probabilities, abs=0.05)

    untrained_df = predict_probability(examples_df, lit(False), [["item"]], "label")
    assert set(collect_sorted_rows(untrained_df, "chance")) == {(0.5,)}


def test_fit_raises_when_not_converged(spark, monkeypatch):
    examples_df = table(
        spark, "item label", [(n % 7, n % 7 < n % 5) for n in range(100)]
    )
    monkeypatch.setattr(chances, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="has not settled"):
        predict_probability(examples_df, lit(True), [["item"]], "label")


def test_prior_weight_approximately_maximizes_likelihood(fitted, data_dir):
    items = collect_records(fitted[models.smoothed_reproduction_rates].result())

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(weight):
        priors = (
            (row, weight * row.station_rate)
            for row in items
            if 0 < row.station_rate < 1
        )
        return sum(
            log_beta(
                alpha + row.true_alarms, weight - alpha + row.alarms - row.true_alarms
            )
            - log_beta(alpha, weight - alpha)
            for row, alpha in priors
        )

    (weight,) = {row.prior_weight for row in items}
    assert (
        log_likelihood(weight)
        >= max(map(log_likelihood, np.geomspace(0.1, 1000, 400))) - 0.5
    )
    assert (
        sum(row.alarms for row in items) == expected(data_dir, "named_alarms").num_rows
    )
    for row in items:
        expected_rate = (row.true_alarms + weight * row.station_rate) / (
            row.alarms + weight
        )
        assert row.smoothed_rate == pytest.approx(expected_rate)


def test_predicted_durations_outperform_station_geometric_mean(fitted, data_dir):
    verdicts = collect_records(expected(data_dir, "station_verdicts"))
    passing_rows = [row for row in verdicts if row.result == "PASS"]
    training_rows = [
        row
        for row in passing_rows
        if row.insp_dt < TRAINING_CUTOFF and (row.test_time or 0) > 0
    ]
    mean_log_times = {
        testcode: fmean(math.log(row.test_time) for row in rows)
        for (testcode,), rows in group_by_columns(training_rows, "testcode").items()
    }
    predictions = collect_records(fitted[models.test_time_predictions].result())
    assert len(predictions) == len(passing_rows) - len(training_rows)
    eval_rows = [
        row
        for row in predictions
        if (row.test_time or 0) > 0 and row.testcode in mean_log_times
    ]
    error = fmean(
        abs(math.log(row.predicted_time / row.test_time)) for row in eval_rows
    )
    baseline_error = fmean(
        abs(mean_log_times[row.testcode] - math.log(row.test_time)) for row in eval_rows
    )
    assert error <= 0.7 * baseline_error


def test_predicts_durations_for_unseen_equipment_unless_training_set_is_empty(spark):
    holdout_rows = [
        run("U2", "TOP10", SECONDS_PER_DAY, jig=None),
        run("U3", "TOP99", SECONDS_PER_DAY, model="M9", test_time=None),
    ]
    runs_df = create_cleaned_df(
        spark, [run("U1", "TOP10", 0, test_time="8"), *holdout_rows]
    )
    durations = [
        duration
        for (duration,) in collect_sorted_rows(
            predict_durations(runs_df, at(SECONDS_PER_DAY)), "predicted_time"
        )
    ]
    assert durations == pytest.approx([8, 8])
    assert (
        collect_sorted_rows(predict_durations(runs_df, at(0)), "predicted_time")
        == [(None,)] * 3
    )


def test_each_jig_is_assigned_to_nearest_centroid(fitted):
    jigs = collect_records(fitted[models.jig_behaviour_clusters].result())
    points = np.array(
        [[row.true_share, row.false_share, row.changed_share] for row in jigs]
    )
    cluster_ids = np.array([row.cluster_id for row in jigs])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(jigs)), cluster_ids]
    assert [row.distance for row in jigs] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    columns = "testcode ipjig is_true_alram is_false_alram is_changed_ipjig"
    jigs = "ABC" * 10 + "D"
    groups_df = table(
        spark, columns, [("TOP10", jig, jig == "C", False, False) for jig in jigs]
    )
    assignments = collect_sorted_rows(
        cluster_jigs_by_behaviour(groups_df), "ipjig", "cluster_id", "distance"
    )
    assert assignments == [("A", 0, 0.0), ("B", 0, 0.0), ("C", 1, 0.0)]


def test_retry_forecast_outperforms_per_line_mean(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast_start = date(2025, 8, 2)
    retries = collect_records(
        expected(data_dir, "clean_inspections", where="error_code = 'E034'")
    )
    daily_counts_by_line, mean_by_line = {}, {}
    for (line,), rows in group_by_columns(retries, "line_code").items():
        daily_counts_by_line[line] = Counter(map(work_day, rows))
        mean_by_line[line] = sum(work_day(row) < forecast_start for row in rows) / 26
    forecast = collect_records(models.retry_load_forecast(spark, data_dir))
    assert len(forecast) == 7 * sum(map(bool, mean_by_line.values()))
    assert all(
        row.actual_retries == daily_counts_by_line[row.line_code][row.work_day]
        for row in forecast
    )
    error = fmean(abs(row.forecast_retries - row.actual_retries) for row in forecast)
    assert error <= 0.9 * fmean(
        abs(mean_by_line[row.line_code] - row.actual_retries) for row in forecast
    )


def find_simulated_causes(spark, false_alarm_probability, jigs="ABCD", units=8000):
    """Simulate ten days of runs with the given false alarm probability and return root causes for the last four."""
    rng, rows = random.Random(4), []
    for n in range(units):
        day = rng.randrange(10)
        testcode = rng.choice(["TOP10", "TOP20"])
        run_fields = {"model": rng.choice(["M1", "M2"]), "jig": rng.choice(jigs)}
        item = rng.choice(["GAIN", "LENS"])
        if rng.random() < false_alarm_probability(day, testcode, item, **run_fields):
            rows.append(
                run(
                    f"U{n}",
                    testcode,
                    day * SECONDS_PER_DAY,
                    "FAIL",
                    failitem=item,
                    **run_fields,
                )
            )
        rows.append(run(f"U{n}", testcode, day * SECONDS_PER_DAY + 30, **run_fields))
    groups_df = classify_retries(create_sequenced_df(spark, rows), keep=("line_code",))
    lines_df = table(spark, "line_code maker", [("L1", "maker")])
    causes_df = root_causes.find_false_alarm_root_causes(
        groups_df, lines_df, at(6 * SECONDS_PER_DAY)
    )
    return collect_sorted_rows(
        causes_df, "model", "testcode", "ipjig", "work_day", "item"
    )


def test_injected_faults_are_reported_once_at_correct_granularity(spark):
    def false_alarm_probability(day, testcode, item, model, jig):
        is_worn_jig = day >= 6 and (testcode, jig) == ("TOP10", "C")
        is_bad_lot = (day, testcode, model, item) == (8, "TOP20", "M2", "LENS")
        return 0.6 if is_worn_jig or is_bad_lot else 0.05

    assert find_simulated_causes(spark, false_alarm_probability) == [
        (None, "TOP10", "ip-TOP10_C", None, None),
        ("M2", "TOP20", None, at(8 * SECONDS_PER_DAY).date(), "LENS"),
    ]


def test_twenty_faulty_jigs_are_reported_once_within_three_iterations(spark):
    jigs = [f"{n:02}" for n in range(30)]

    def false_alarm_probability(day, testcode, item, model, jig):
        return 0.6 if day >= 6 and testcode == "TOP10" and jig in jigs[:20] else 0.05

    with mock.patch.object(
        root_causes, "_winners", wraps=root_causes._winners
    ) as winners_spy:
        causes = find_simulated_causes(
            spark, false_alarm_probability, jigs, units=24_000
        )
    assert causes == [
        (None, "TOP10", f"ip-TOP10_{jig}", None, None) for jig in jigs[:20]
    ]
    assert winners_spy.call_count <= 3


def test_exhaustive_candidate_search_runs_once(spark):
    def false_alarm_probability(day, testcode, item, model, jig):
        return 0.6 if day >= 6 and (testcode, jig) == ("TOP10", "C") else 0.05

    with mock.patch.object(
        root_causes, "_candidates", wraps=root_causes._candidates
    ) as candidates_spy:
        assert find_simulated_causes(spark, false_alarm_probability) == [
            (None, "TOP10", "ip-TOP10_C", None, None)
        ]
    assert candidates_spy.call_count == 1


def test_constant_false_alarm_rate_yields_no_root_causes(spark):
    assert find_simulated_causes(spark, lambda *args, **kwargs: 0.05) == []


def test_retry_policy_selects_action_by_fault_type(spark):
    passing_move_flags = {"GLITCH": (False, True), "CONTACT": (True,), "DEAD": ()}
    rng, rows = random.Random(5), []
    for n, item in enumerate(list(passing_move_flags) * 300):
        jig, result = 0, "FAIL"
        for attempt in range(4):
            rows.append(
                run(f"U{n}", "TOP10", attempt, result, failitem=item, jig=str(jig))
            )
            if result == "PASS":
                break
            moved = rng.random() < 0.5
            jig = jig + moved
            result = "PASS" if moved in passing_move_flags[item] else "FAIL"
    policy_df = learn_retry_policy(number_attempts(create_sequenced_df(spark, rows)))
    first_failure_rows = [
        row for row in collect_records(policy_df) if row.failures == 1
    ]
    actions = {row.item: row.action for row in first_failure_rows}
    assert actions == {"GLITCH": "retry", "CONTACT": "move", "DEAD": "repair"}
    assert all(row.saved_seconds >= 0 for row in first_failure_rows)


def test_retry_policy_minimizes_expected_cost(spark, messy_dir):
    settings = replace(DEFAULTS, move_seconds=5, repair_seconds=60, max_retries=5)

    def compute_cost(states, actions):
        if not states or actions[0] == "repair":
            return settings.repair_seconds
        state, is_move = states[0], actions[0] == "move"
        fail_probability = 1 - (state.move_chance if is_move else state.stay_chance)
        immediate_cost = state.run_seconds + is_move * settings.move_seconds
        return immediate_cost + fail_probability * compute_cost(states[1:], actions[1:])

    policy = sorted(
        collect_records(models.retry_policy_learning(spark, messy_dir, settings))
    )
    assert {"", "GAIN", "RF_GAIN"} <= {row.item for row in policy}
    for _, rows in groupby(policy, key=lambda row: (row.testcode, row.item)):
        states = list(rows)
        action_sequences = product(
            ["retry", "move", "repair"], repeat=settings.max_retries
        )
        min_cost = min(compute_cost(states, actions) for actions in action_sequences)
        assert compute_cost(
            states, [state.action for state in states]
        ) == pytest.approx(min_cost)
        assert states[0].expected_seconds == pytest.approx(min_cost)
