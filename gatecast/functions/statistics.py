"""SQL expressions for statistics. Undefined results are null, even in ANSI mode."""

import math

import numpy as np

from gatecast.functions.sql import numeric_array_literal

QUADRATURE_POINTS = 32


def is_non_constant(expr: str, condition: str = "true") -> str:
    """Build an aggregate that checks whether values differ, without the rounding error of a variance check."""
    return f"min({expr}) FILTER (WHERE {condition}) < max({expr}) FILTER (WHERE {condition})"


def pearson(a: str, b: str) -> str:
    """Build an aggregate for the Pearson correlation of non-null pairs. It is null if either side is constant."""
    a_varies = is_non_constant(a, f"{b} IS NOT NULL")
    b_varies = is_non_constant(b, f"{a} IS NOT NULL")
    r = f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))"
    return f"CASE WHEN {a_varies} AND {b_varies} THEN greatest(-1D, least(1D, {r})) END"


def f_test_p_value(f_value: str, dof: int) -> str:
    """Build SQL for the upper-tail probability of the F distribution with 1 and ``dof`` degrees of freedom.

    After substituting ``angle = atan(sqrt(F / dof))``, the density is proportional to
    ``cos(angle) ^ (dof - 1)``. This integrand is smooth and decays within a few multiples of
    ``1 / sqrt(dof)``, so Gauss-Legendre quadrature gives about ten significant digits from
    one degree of freedom to trillions, even far into the tail.
    """
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    points = (nodes + 1) / 2
    max_width = min(math.pi / 2, 9 / math.sqrt(dof))
    # The cosine rounds to 1 near 0, so compute its logarithm with the half-angle sine identity.
    densities = np.exp((dof - 1) * np.log1p(-2 * np.sin(max_width * points / 2) ** 2))
    normalized_weights = weights / (max_width * weights @ densities)

    width = f"least(pi() / 2 - angle, {max_width}D)"
    density = (
        f"exp({dof - 1}D * log1p(-2 * pow(sin((angle + {width} * point) / 2), 2)))"
    )
    terms = (
        f"zip_with({numeric_array_literal(points)}, {numeric_array_literal(normalized_weights)},"
        f" (point, share) -> share * coalesce({density}, 0D))"
    )
    p_value = (
        f"least(1D, {width} * aggregate({terms}, 0D, (area, slice) -> area + slice))"
    )
    angles = f"array(atan(sqrt({f_value} / {dof}D)))"
    return f"IF({f_value} IS NULL, NULL, transform({angles}, angle -> {p_value})[0])"
