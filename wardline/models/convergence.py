"""Convergence warnings for iterative model fits."""

import warnings


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit. Use ``warnings.simplefilter("error", ConvergenceWarning)`` to raise it."""


def warn_unconverged(model_name: str, iterations: int) -> None:
    """Warn that a model did not converge, so its estimates come from the last iteration rather than the optimum."""
    warnings.warn(
        f"{model_name} did not converge in {iterations} iterations.",
        ConvergenceWarning,
        stacklevel=3,
    )
