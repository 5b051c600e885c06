"""Ratio expressions with safe division by zero and exact rounding."""


def percent(numerator: str, denominator: str) -> str:
    """Return an unrounded percentage, or null if `denominator` is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    """Divide an integer by a count and round to `scale` decimal places; null if the count is 0.

    Ties round away from zero, or to even if `half_even` is set. Uses integer arithmetic because a double
    cannot represent a tie such as 1.005 exactly.
    """
    scaled_numerator = f"abs(bigint({numerator})) * {2 * 10**scale}"
    divisor = f"nullif(bigint({denominator}), 0)"
    quotient = f"({scaled_numerator} + {divisor}) DIV (2 * {divisor})"
    if half_even:
        quotient += f" - IF({scaled_numerator} % (4 * {divisor}) = {divisor}, 1, 0)"
    return f"(IF(({numerator}) < 0, -1, 1) * ({quotient}) / {10**scale}D)"


def rounded_percent(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    return rounded_ratio(f"100 * bigint({numerator})", denominator, scale, half_even)
