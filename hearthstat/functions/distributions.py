"""Critical values for confidence intervals."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hearthstat.functions.expressions import literal

# Above this many degrees of freedom, the series in `t_critical` is accurate to about ten digits.
_MAX_TABULATED_DOF = 120


def normal_critical(level: float = 0.95) -> float:
    """Return the two-sided standard normal critical value for the confidence `level`."""
    return NormalDist().inv_cdf((1 + level) / 2)


def t_critical(degrees: str, level: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value for integer degrees of freedom.

    Small `degrees` use a precomputed lookup table; larger ones use the series in Abramowitz and
    Stegun, 26.7.5. The result is null if `degrees` is below 1.
    """
    z = normal_critical(level)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = " + ".join(
        f"{literal(c)} / pow({degrees}, {i})" for i, c in enumerate(coefficients)
    )
    table = ", ".join(
        literal(_exact_t_critical(dof, level))
        for dof in range(1, _MAX_TABULATED_DOF + 1)
    )
    return expr(
        f"CASE WHEN {degrees} > {_MAX_TABULATED_DOF} THEN {series} "
        f"WHEN {degrees} >= 1 THEN element_at(array({table}), int({degrees})) END"
    )


@cache
def _exact_t_critical(degrees: int, level: float) -> float:
    """Find t by bisection on the angle atan(t / sqrt(degrees)), whose density is a cosine power."""
    target_integral = level * _cosine_power_integral(degrees - 1, math.pi / 2)
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        if _cosine_power_integral(degrees - 1, angle) < target_integral:
            low = angle
        else:
            high = angle
    return math.sqrt(degrees) * math.tan(high)


def _cosine_power_integral(power: int, angle: float) -> float:
    sine, cosine = math.sin(angle), math.cos(angle)
    integral = sine if power % 2 else angle
    for k in range(2 + power % 2, power + 1, 2):
        integral = (cosine ** (k - 1) * sine + (k - 1) * integral) / k
    return integral
