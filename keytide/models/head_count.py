"""An order-sensitive aggregate of a group's head count, peak head count and mean amount."""

from decimal import ROUND_HALF_UP, Context, Decimal

from keytide.formats.json_object import Field, JsonFormat
from keytide.operators.folds import Fold
from keytide.operators.regroup import build_retracting_fold

HEAD_COUNT = JsonFormat(
    (
        Field("person_count", "bigint"),
        Field("peak_count", "bigint"),
        Field("mean_amount", "double"),
    )
)

# Enough precision to sum the largest and smallest doubles, so a retraction exactly reverses an addition.
_DECIMAL_CONTEXT = Context(prec=700, rounding=ROUND_HALF_UP)
_CENT = Decimal("0.01")


def head_count_and_mean() -> Fold:
    """Build a fold over a retraction log of amounts. Its state is the ``HEAD_COUNT`` fields and the sum as a string."""

    def build_state(count: int, peak: int, total: Decimal) -> tuple:
        return (
            count,
            peak,
            (
                float(_DECIMAL_CONTEXT.quantize(total, _CENT) / count)
                if count > 0
                else None
            ),
            str(total),
        )

    def add(state: tuple, amount: float) -> tuple:
        count, peak, _, total = state
        return build_state(
            count + 1,
            max(peak, count + 1),
            _DECIMAL_CONTEXT.add(Decimal(total), Decimal(repr(amount))),
        )

    def subtract(state: tuple, amount: float) -> tuple:
        count, peak, _, total = state
        return build_state(
            count - 1,
            peak,
            _DECIMAL_CONTEXT.subtract(Decimal(total), Decimal(repr(amount))),
        )

    def merge(left: tuple, right: tuple) -> tuple:
        total = _DECIMAL_CONTEXT.add(Decimal(left[3]), Decimal(right[3]))
        return build_state(left[0] + right[0], max(left[1], left[0] + right[1]), total)

    state_schema = (
        "person_count bigint, peak_count bigint, mean_amount double, exact_sum string"
    )
    return build_retracting_fold(
        state_schema, build_state(0, 0, Decimal(0)), add, subtract, merge
    )
