"""A normal quantile column expression, and tail probabilities for the test statistics of fitted models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import expr

from statloom.functions.literals import number, quote_identifier

# Rational approximations of the normal quantile (Wichura 1988, algorithm AS 241): numerator and
# denominator coefficients, highest power first, for the central, tail and far-tail regions.
_CENTRAL_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.3871328727963666080,
    ),
    (
        5226.4952788528545610,
        28729.085735721942674,
        39307.895800092710610,
        21213.794301586595867,
        5394.1960214247511077,
        687.18700749205790830,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        2.27238449892691845833e-2,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        1.51986665636164571966e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        1.48753612908506148525e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

SMALLEST_P_VALUE = 1e-300


def normal_quantile(probability_col: str) -> Column:
    """Return the standard normal quantile of ``probability_col``, which must be strictly between 0 and 1."""
    p = quote_identifier(probability_col)
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return expr(
        f"CASE WHEN abs({q}) <= 0.425D THEN {q} * {_rational_function_sql(_CENTRAL_COEFFS, f'(0.180625D - {q} * {q})')}"
        f" WHEN {r} <= 5 THEN signum({q}) * {_rational_function_sql(_TAIL_COEFFS, f'({r} - 1.6D)')}"
        f" ELSE signum({q}) * {_rational_function_sql(_FAR_TAIL_COEFFS, f'({r} - 5)')} END"
    )


def _rational_function_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    return " / ".join(
        reduce(lambda acc, coeff: f"({acc} * {x} + {coeff})", map(number, p))
        for p in polynomials
    )


def log_chi_square_tail(statistic: float, df: float) -> float:
    """Return the log of the chi-square upper-tail probability, which can rank tests whose p-values underflow."""
    a, x = df / 2, statistic / 2
    if x <= 0:
        return 0.0
    log_prefactor = a * math.log(x) - x - math.lgamma(a)
    if x > a + 1:
        terms = ((k * (a - k), x + 2 * k + 1 - a) for k in count(1))
        return log_prefactor - math.log(_continued_fraction(x + 1 - a, terms))
    term = series = 1 / a
    for k in count(1):
        term *= x / (a + k)
        series += term
        if term < series * 1e-17:
            break
    return math.log1p(-series * math.exp(log_prefactor))


def chi_square_tail(statistic: float, df: float) -> float:
    """Return the upper-tail probability of the chi-square distribution at ``statistic``."""
    return _flush_tiny_p_value(math.exp(log_chi_square_tail(statistic, df)))


def f_tail(statistic: float, df_model: float, df_residual: float) -> float:
    """Return the upper-tail probability of the F distribution at ``statistic``."""
    if not math.isfinite(statistic):
        return 0.0 if statistic > 0 else math.nan
    odds = statistic * df_model / df_residual
    if odds <= 0:
        return 1.0
    a, b = df_residual / 2, df_model / 2
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if odds > (b + 1) / (a + 1):
        return _flush_tiny_p_value(
            prefactor / _beta_continued_fraction(1 / (1 + odds), a, b)
        )
    return 1 - prefactor / _beta_continued_fraction(odds / (1 + odds), b, a)


def two_sided_t_tail(t_value: float, df: float) -> float:
    """Return the two-sided p-value of ``t_value`` under Student's t distribution."""
    return f_tail(t_value * t_value, 1, df)


def binomial_tail(successes: int, n: int, probability: float) -> float:
    """Return the probability of at least ``successes`` successes in ``n`` trials."""
    if not successes or not probability:
        return float(not successes)
    failures = n - successes + 1
    return f_tail(
        successes * (1 - probability) / (failures * probability),
        2 * failures,
        2 * successes,
    )


def binomial_interval(
    successes: int, n: int, level: float = 0.95
) -> tuple[float, float]:
    """Compute the exact Clopper-Pearson confidence interval for a binomial proportion by bisection."""

    def find_lower_bound(k: int) -> float:
        low, high = 0.0, k / n
        while high - low > 1e-13:
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if binomial_tail(k, n, mid) < (1 - level) / 2
                else (low, mid)
            )
        return low

    return find_lower_bound(successes), 1 - find_lower_bound(n - successes)


def _flush_tiny_p_value(p_value: float) -> float:
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0


def _log_beta(a: float, b: float) -> float:
    if a < 1e5:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Avoid catastrophic cancellation at large row counts: Stirling's series gives the lgamma difference directly.
    return (
        math.lgamma(b)
        - b * math.log(a)
        - (a + b - 0.5) * math.log1p(b / a)
        + b
        + b / (12 * a * (a + b))
    )


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    def generate_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    return a * _continued_fraction(1.0, generate_terms())


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) for the (a, b) pairs in ``terms`` using Lentz's method."""
    value, c, d = b0, b0, 0.0
    converged_steps = 0
    for a, b in terms:
        d = 1 / (b + a * d or 1e-300)
        c = b + a / c or 1e-300
        value *= c * d
        converged_steps = converged_steps + 1 if abs(c * d - 1) < 1e-14 else 0
        if converged_steps == 2:
            break
    return value
