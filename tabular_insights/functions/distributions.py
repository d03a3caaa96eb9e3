"""Probability functions for the statistical tests.

Tail probabilities and critical values are needed only for aggregated rows
(one per group, term or test), so they are plain Python/NumPy functions
evaluated where those few rows are read back; nothing here runs on
executors.  The normal quantile is also offered as a Spark column
expression, because Q-Q points need it for every row.

* Student's t and F tails come from the regularised incomplete beta function,
  evaluated by its continued fraction (modified Lentz method).
* Quantiles of t are found by bisection on the distribution function.
* The studentised range distribution is integrated numerically with
  Gauss-Legendre quadrature over the chi scale and the normal range.
* The normal quantile uses Wichura's algorithm AS 241 (PPND16).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_DEEPEST = 1 << 22


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    It is evaluated from the inside out, twice as deep each time, until two depths agree.
    """
    depth, before = 32, math.nan
    while depth <= _DEEPEST:
        k = np.arange(1, depth + 1)
        half = k // 2
        odd = -(a + half) * (a + b + half) * x / ((a + 2 * half) * (a + 2 * half + 1))
        even = half * (b - half) * x / ((a + 2 * half - 1) * (a + 2 * half))
        value = 1.0
        for d in np.where(k % 2 == 1, odd, even)[::-1].tolist():
            value = 1.0 + d / value
        if abs(value - before) <= 1e-14 * abs(value):
            return 1.0 / value
        depth, before = 2 * depth, value
    raise ArithmeticError(f"incomplete beta function of ({a}, {b}, {x}) did not converge")


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the distribution function."""
    if df is None or df <= 0 or not 0.0 < p < 1.0:
        return math.nan
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# --- studentised range ---------------------------------------------------

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)
_erf = np.frompyfunc(math.erf, 1, 1)


def _phi_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(z / math.sqrt(2.0)).astype(float))


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for each w."""
    lo, hi = -9.0, 9.0
    z = 0.5 * (hi - lo) * _NODES + 0.5 * (hi + lo)
    wz = 0.5 * (hi - lo) * _WEIGHTS
    dens = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cz = _phi_cdf(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    inner = np.clip(cz[None, :] - _phi_cdf(z[None, :] - w[:, None]), 0.0, 1.0)
    return np.clip(k * (inner ** (k - 1) * dens[None, :] * wz[None, :]).sum(axis=1), 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the studentised range of k means with ``df`` error degrees of freedom."""
    if q <= 0:
        return 0.0
    if df is None or math.isinf(df):
        return float(_range_cdf(np.array([q]), k)[0])
    # s = sqrt(chi2_df / df): integrate P(range <= q s) against its density,
    # split into panels around its peak near s = 1.  In u = s - 1 the logarithm
    # of the density keeps its digits for any df; the weights then sum to 1.
    spread = 1.0 / math.sqrt(2.0 * df)
    lo = max(-1.0, -12.0 * spread)
    hi = 12.0 * spread + (6.0 if df < 10 else 0.0)
    edges = np.linspace(lo, hi, 9)
    total = weight = 0.0
    for a, b in zip(edges[:-1], edges[1:]):
        u = np.maximum(0.5 * (b - a) * _NODES + 0.5 * (b + a), -1.0 + 1e-16)
        share = 0.5 * (b - a) * _WEIGHTS * np.exp((df - 1.0) * np.log1p(u) - df * (u + 0.5 * u * u))
        total += float((share * _range_cdf(q * (1.0 + u), k)).sum())
        weight += float(share.sum())
    return min(max(total / weight, 0.0), 1.0)


def studentized_range_quantile(p: float, k: int, df: float) -> float:
    """q with P(Q <= q) = p, by bisection."""
    lo, hi = 0.0, 10.0
    while studentized_range_cdf(hi, k, df) < p:
        hi *= 2.0
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-10:
            break
    return 0.5 * (lo + hi)


# --- normal quantile (Wichura, AS 241, PPND16) -----------------------------

# Coefficients of the three rational approximations of AS 241, as published.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coefs, x):
    out = 0.0
    for c in reversed(coefs):
        out = out * x + c
    return out


def normal_quantile(p: float) -> float:
    """Standard normal quantile (AS 241)."""
    if not 0.0 < p < 1.0:
        return math.nan if not p in (0.0, 1.0) else (-math.inf if p == 0.0 else math.inf)
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly(_AS241_A, r) / _poly(_AS241_B, r)
    r = math.sqrt(-math.log(p if q < 0 else 1.0 - p))
    if r <= 5.0:
        r -= 1.6
        val = _poly(_AS241_C, r) / _poly(_AS241_D, r)
    else:
        r -= 5.0
        val = _poly(_AS241_E, r) / _poly(_AS241_F, r)
    return -val if q < 0 else val


def _poly_col(coefs, x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile_col(p: Column) -> Column:
    """Standard normal quantile of a probability column (AS 241), JVM-side."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly_col(_AS241_A, r_central) / _poly_col(_AS241_B, r_central)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    middle = _poly_col(_AS241_C, r - F.lit(1.6)) / _poly_col(_AS241_D, r - F.lit(1.6))
    far = _poly_col(_AS241_E, r - F.lit(5.0)) / _poly_col(_AS241_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, middle).otherwise(far)
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(F.abs(q) <= 0.425, central)
        .otherwise(F.when(q < 0, -tail).otherwise(tail))
    )
