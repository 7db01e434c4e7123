"""Small numerical solvers for counts aggregated in Spark."""

import sys
from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HISTORY_SIZE = 100
_MAX_ITERATIONS = 2000


def absorb_chain(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve one model's absorbing Markov chain from its state transition counts."""
    states = moves.groupby(["model", "testcode", "result"], as_index=False)[
        "count"
    ].sum()
    index = pd.MultiIndex.from_frame(states[["testcode", "result"]])
    moves = moves.dropna(subset="pre_testcode")
    sources = index.get_indexer(
        pd.MultiIndex.from_frame(moves[["pre_testcode", "pre_result"]])
    )
    targets = index.get_indexer(pd.MultiIndex.from_frame(moves[["testcode", "result"]]))

    transitions = np.zeros((len(states), len(states)))
    transitions[sources, targets] = moves["count"]
    visits = states["count"].to_numpy(float)
    outgoing = transitions.sum(axis=1)
    final_passes = (visits - outgoing) * (states["result"] == "PASS").to_numpy()
    solution = np.linalg.solve(
        np.diag(visits) - transitions, np.column_stack([outgoing, final_passes])
    )
    solution[solution < 1e-9] = 0.0
    return states.rename(columns={"count": "verdict_count"}).assign(
        remaining_runs=solution[:, 0], pass_chance=solution[:, 1].clip(max=1.0)
    )


def solve_factors(
    predict: Callable[[np.ndarray], np.ndarray],
    observed: np.ndarray,
    problem_ids: np.ndarray,
    tolerance: float = 1e-11,
) -> np.ndarray:
    """Solve for the positive factors at which ``predict`` returns the ``observed`` counts.

    The residual must be the gradient of a convex function of the log factors. L-BFGS minimises that
    function in a few dozen calls, even where iterative scaling takes thousands. Factors with
    different ``problem_ids`` are independent and are solved in one batch.

    Raises:
        RuntimeError: if the counts do not converge to within the relative ``tolerance``.
    """

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bincount(problem_ids, left * right)[problem_ids]

    def max_norm(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(values))
        np.maximum.at(maxima, problem_ids, np.abs(values))
        return maxima[problem_ids]

    log_factors = np.zeros(len(observed))
    history = deque(maxlen=_HISTORY_SIZE)
    expected = predict(np.exp(log_factors))
    for _ in range(_MAX_ITERATIONS):
        gradient = expected - observed
        unconverged = max_norm(gradient / observed) > tolerance
        if not unconverged.any():
            return np.exp(log_factors)
        step, alphas = -gradient, []
        for past_step, gradient_delta, rho in reversed(history):
            alphas.append(rho * dot(past_step, step))
            step -= alphas[-1] * gradient_delta
        step /= expected
        for past_step, gradient_delta, rho in history:
            step += (alphas.pop() - rho * dot(gradient_delta, step)) * past_step
        step *= unconverged / np.maximum(max_norm(step), 1)

        proposed = predict(np.exp(log_factors + step))
        curvature = dot(step, proposed - expected)
        history.append(
            (step, proposed - expected, 1 / np.where(curvature > 0, curvature, np.inf))
        )
        # A step that overshoots is rejected, but still contributes to the curvature history.
        accepted = curvature < -2 * dot(step, gradient)
        log_factors = log_factors + accepted * step
        expected = np.where(accepted, proposed, expected)
    raise RuntimeError(f"the factors have not settled after {_MAX_ITERATIONS} steps")
