"""Exponential smoothing implemented as a fold."""

from keytide.operators.folds import Fold


def exponential_smoothing(alpha: float) -> Fold:
    """Build a fold for an exponential moving average with smoothing factor ``alpha``, seeded by the first reading.

    A run of n readings that is folded independently uses its own first reading as the initial level. The
    resulting error decays by ``(1 - alpha) ** n``, and is the only term that ``merge`` has to correct.
    """

    def step(state: tuple, reading: float) -> tuple:
        count, level, first_reading = state
        if count == 0:
            return 1, reading, reading
        return count + 1, level + alpha * (reading - level), first_reading

    def merge(left: tuple, right: tuple) -> tuple:
        left_count, left_level, first_reading = left
        right_count, right_level, right_initial_level = right
        correction = (1 - alpha) ** right_count * (left_level - right_initial_level)
        return left_count + right_count, right_level + correction, first_reading

    return Fold(
        "reading_count bigint, smoothed double, first_reading double",
        (0, None, None),
        step,
        merge,
    )
