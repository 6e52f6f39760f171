"""Convergence criteria for iterative model fitting."""

from typing import NamedTuple


class ConvergenceCriteria(NamedTuple):
    """A fit converges once it changes by less than ``tolerance``. Reaching ``max_iterations`` is an error."""

    tolerance: float = 1e-4
    max_iterations: int = 500

    def settings(self) -> dict[str, float]:
        """Return the criteria as Spark ML estimator parameters."""
        return {"tol": self.tolerance, "maxIter": self.max_iterations}

    def verify(self, iterations: int) -> None:
        """Raise ``ArithmeticError`` if ``iterations`` reached the iteration limit."""
        if iterations >= self.max_iterations:
            raise ArithmeticError(
                f"the fit has not settled within {self.tolerance} after {iterations} iterations"
            )
