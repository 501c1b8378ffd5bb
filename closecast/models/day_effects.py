"""The fit of one daily series, run inside a task. A series is a few hundred numbers."""

import numpy as np

TOLERANCE = 1e-10
MAX_SWEEPS = 10_000

# A weekday whose volume all falls on special days would drive a factor to 0 or infinity.
FACTOR_RANGE = 1e-3, 1e3

# How many days it takes for a day's weight in the current level to halve.
HALF_LIVES = np.array([4.0, 8.0, 16.0, 32.0, 64.0, 128.0, 512.0])

# A series counts as ended only after at least this many silent days.
MIN_SILENCE = 7


def fit_day_effects(
    weekday: np.ndarray, flags: np.ndarray, volume: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Poisson maximum likelihood for a level per weekday and a factor per column of ``flags``.

    Each parameter in turn is set so that expected and observed volume agree on its days, which
    never lowers the likelihood. A kind without days keeps the factor 1.
    """
    factors = np.ones(flags.shape[1])
    for _ in range(MAX_SWEEPS):
        exposure = np.bincount(weekday, day_scale(flags, factors), minlength=7)
        levels = _safe_divide(np.bincount(weekday, volume, minlength=7), exposure)
        previous = factors.copy()
        for kind in np.flatnonzero(flags.any(axis=0)):
            days = flags[:, kind]
            factors[kind] = 1.0
            without_kind = levels[weekday[days]] * day_scale(flags[days], factors)
            factor = _safe_divide(volume[days].sum(), without_kind.sum())
            factors[kind] = np.clip(factor, *FACTOR_RANGE) if factor > 0 else factor
        if np.allclose(factors, previous, rtol=TOLERANCE, atol=0):
            return levels, factors
    raise RuntimeError(f"The day effects have not converged after {MAX_SWEEPS} sweeps.")


def day_scale(flags: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Each day's product of the factors of its kinds."""
    return np.where(flags, factors, 1.0).prod(axis=1)


def current_level(volume: np.ndarray, usual: np.ndarray, horizon: int) -> float:
    """The recent ratio of volume to its usual pattern, or 0 if the series has ended.

    Recent days weigh more. The half-life of the weights is the one that would have predicted
    the next ``horizon`` days best, summed over all past days.
    """
    if has_ended(volume):
        return 0.0
    days = len(volume)
    levels = np.array(
        [
            _safe_divide(
                np.convolve(volume, weights)[:days], np.convolve(usual, weights)[:days]
            )
            for weights in 0.5 ** (np.arange(days) / HALF_LIVES[:, None])
        ]
    )
    errors = sum(
        np.square(levels[:, :-ahead] * usual[ahead:] - volume[ahead:]).sum(axis=1)
        for ahead in range(1, horizon + 1)
    )
    return float(levels[np.argmin(errors), -1])


def has_ended(volume: np.ndarray) -> bool:
    """Whether the series has been silent for more than twice as long as ever before."""
    active = np.flatnonzero(volume)
    if not len(active):
        return True
    longest_pause = np.diff(active, prepend=-1).max() - 1
    silence = len(volume) - 1 - active[-1]
    return silence >= MIN_SILENCE and silence > 2 * longest_pause


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(
        dividend, divisor, out=np.zeros(np.shape(divisor)), where=divisor > 0
    )
