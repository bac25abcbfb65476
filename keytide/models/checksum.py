"""A rolling checksum implemented as a fold."""

from keytide.operators.folds import Fold, fold_from_reducer


def rolling_checksum(base: int = 31, modulus: int = 1_000_003) -> Fold:
    """Build a fold that computes an order-sensitive ``checksum`` of integers. A single value is its own checksum.

    Each subsequent value multiplies the running checksum by ``base``, so ``merge`` only has to scale the
    left checksum by ``base ** right_length`` before adding the right one.
    """

    def update(checksum: int, value: int) -> int:
        return (base * checksum + value) % modulus

    def merge(left: int, right: int, right_length: int) -> int:
        return (left * pow(base, right_length, modulus) + right) % modulus

    return fold_from_reducer("checksum bigint", update, merge)
