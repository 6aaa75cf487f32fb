"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDLᵀ factorisation of ``matrix - shift`` count
the eigenvalues above the shift.  Bisection on these counts isolates each
eigenvalue, Rayleigh quotient iteration then converges to it cubically, and
two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

#: Bound on the growth of the entries that decides between pivots of one and two rows.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8
ROUNDS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        one, pair = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if not max(diagonal[one], size[pair]):
            break
        if diagonal[one] >= PIVOT_RATIO * size[pair]:
            pivot = [one]
            above += rest[one, one] > 0
        else:  # a pair with a large entry off its diagonal has one eigenvalue of each sign
            pivot = list(pair)
            above += 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return int(above)


def _away_from(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to the rows of ``others``, of length 1."""
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    return vector / np.linalg.norm(vector)


def _refine(matrix: np.ndarray, low: float, high: float, close: np.ndarray, tolerance: float, number: int) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval; None if it leaves the interval.

    ``close`` holds the vectors found so far, which the new one must be orthogonal to.
    """
    value = (low + high) / 2
    vector = _away_from(np.random.default_rng(number).standard_normal(len(matrix)), close)
    best = np.inf
    for _ in range(ROUNDS):
        try:
            vector = _away_from(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector), close)
        except np.linalg.LinAlgError:  # the value is an eigenvalue to the last digit
            value += tolerance / 8
            continue
        value = float(vector @ matrix @ vector)
        if not low - tolerance <= value <= high + tolerance:
            return None
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error >= best / 2 and best <= tolerance:
            return value, vector
        best = min(best, error)
    return (value, vector) if best <= tolerance else None


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that are 0 to double precision are left out.  Of equal
    eigenvalues each gets a vector of its own, orthogonal to the others.  The
    largest entry of every vector is positive.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is greater
    tolerance = 4 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    positive = count_above(matrix, 4 * tolerance) if bound else 0
    for number in range(1, min(most, positive) + 1):
        low, high, above_low, above_high = 0.0, bound + tolerance, positive, 0
        found = None
        while found is None:
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= tolerance:
                found = _refine(matrix, low, high, vectors, tolerance, number)
                if found is None and high - low <= tolerance:
                    raise ArithmeticError(f"no eigenvector for eigenvalue {number}")
            if found is None:
                middle = (low + high) / 2
                above = count_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
        value, vector = found
        if not count_above(matrix, value + 4 * tolerance) < number <= count_above(matrix, value - 4 * tolerance):
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
