"""Newton's method and bitmask helpers for small convex problems (around a dozen coefficients)."""

from collections.abc import Callable

import numpy as np

# Maps coefficients to the loss, its gradient and its Hessian.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

MAX_STEPS = 200
# The solver takes one final step once the predicted relative decrease in loss falls below this threshold.
TOLERANCE = 1e-14


def unpack_masks(masks: np.ndarray, num_bits: int) -> np.ndarray:
    """Unpack integers produced by `bit_mask` into a binary matrix with one row per mask."""
    return ((masks[:, None] >> np.arange(num_bits)) & 1).astype(float)


def minimize_with_ridge(objective: Objective, penalty: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimise a convex objective plus the L2 term `penalty @ coefficients**2 / 2`."""

    def evaluate_penalised(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = objective(point)
        return (
            loss + penalty @ point**2 / 2,
            gradient + penalty * point,
            hessian + np.diag(penalty),
        )

    coefficients = np.zeros(len(penalty))
    loss, gradient, hessian = evaluate_penalised(coefficients)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE * (1 + abs(loss)):
            return coefficients - step
        # Backtracking line search: halve the step while the loss increases, allowing for rounding in very large losses.
        while not (trial := evaluate_penalised(coefficients - step))[
            0
        ] <= loss + 1e-12 * abs(loss):
            step /= 2
        coefficients, (loss, gradient, hessian) = coefficients - step, trial
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps.")
