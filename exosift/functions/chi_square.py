"""Chi-square survival function (upper tail) for any number of degrees of freedom.

It is the regularised incomplete gamma function Q(dof / 2, statistic / 2), evaluated by the
series and the continued fraction of Abramowitz and Stegun, formulas 6.5.29 and 6.5.31.
"""

import itertools
import math

_PRECISION = 1e-15
_STIRLING_MIN_SHAPE = 1_000


def survival_function(statistic: float, dof: int) -> float:
    """Return the probability that a chi-square variable exceeds `statistic`."""
    if dof == 0 or statistic <= 0:
        return 1.0
    shape, x = dof / 2, statistic / 2
    scale = math.exp(_log_scale(shape, x))
    if x < shape + 1:
        return 1.0 - scale * _lower_gamma_series(shape, x)
    return scale * _upper_gamma_continued_fraction(shape, x)


def _log_scale(shape: float, x: float) -> float:
    """Return log(x**shape * exp(-x) / gamma(shape)).

    With millions of categories the three terms nearly cancel and lose precision, so large shapes
    use Stirling's approximation, where the terms are cancelled analytically.
    """
    if shape < _STIRLING_MIN_SHAPE or x < shape / 2:
        return shape * math.log(x) - x - math.lgamma(shape)
    rel_diff = (x - shape) / shape
    correction = 1 / (12 * shape) - 1 / (360 * shape**3)
    return (
        shape * (math.log1p(rel_diff) - rel_diff)
        + math.log(shape / math.tau) / 2
        - correction
    )


def _lower_gamma_series(shape: float, x: float) -> float:
    total = term = 1 / shape
    while term > total * _PRECISION:
        shape += 1
        term *= x / shape
        total += term
    return total


def _upper_gamma_continued_fraction(shape: float, x: float) -> float:
    """Sum the differences between successive convergents until they fall within tolerance."""
    total = delta = ratio = 1 / (x + 1 - shape)
    for step in itertools.count(1):
        denominator = x + 2 * step + 1 - shape
        ratio = 1 / (denominator + step * (shape - step) * ratio)
        delta *= denominator * ratio - 1
        total += delta
        if abs(delta) <= total * _PRECISION:
            break
    return total
