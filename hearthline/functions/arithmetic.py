"""SQL expressions for rounding, ratios, and sums and means that are independent of row order."""

# Decimal places kept per value in sums and means. A double is accurate to this scale up to four billion.
_FRACTION_DIGITS = 6


def round_half_even(value: str, places: int | None) -> str:
    """Scale the double, round half to even and scale back; ``places=None`` skips rounding.

    Spark's ``round`` and ``bround`` use the decimal string representation instead, so they round 1.015,
    which is stored as 1.01499..., to 1.02. Adding zero normalizes negative zero.
    """
    if places is None:
        return value
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0e0)"


def safe_divide(numerator: str, denominator: str, places: int | None = None) -> str:
    """Return the quotient, or null if the denominator is zero."""
    return round_half_even(f"try_divide({numerator}, {denominator})", places)


def percent(part: str, total: str, places: int | None = None) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return round_half_even(f"({safe_divide(part, total)} * 100)", places)


def coalesce_false(condition: str) -> str:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def _split_sums(value: str) -> tuple[str, str]:
    """Return separate sums of the integer parts and the scaled fractional parts.

    Both sum integer-valued doubles, which is exact up to 2^53, does not overflow beyond that, and is
    much cheaper than decimal arithmetic.
    """
    return (
        f"sum(rint({value}))",
        f"sum(rint(({value} - rint({value})) * 1e{_FRACTION_DIGITS}))",
    )


def exact_sum(value: str, places: int) -> str:
    """Return a rounded sum aggregate with no accumulated floating-point error, so equal totals tie in rankings."""
    integer_sum, fraction_sum = _split_sums(value)
    return round_half_even(
        f"({integer_sum} + {fraction_sum} / 1e{_FRACTION_DIGITS})", places
    )


def exact_mean(value: str, places: int) -> str:
    """Return an exact mean aggregate, rounded half to even. ``places`` must be at least 1."""
    integer_sum, fraction_sum = _split_sums(value)
    count = f"count({value})"
    integer_part = f"rint({integer_sum} / {count})"
    remainder = f"(({integer_sum} - {integer_part} * {count}) * 1e{_FRACTION_DIGITS} + {fraction_sum})"
    scaled_fraction = f"rint({remainder} / ({count} * 1e{_FRACTION_DIGITS - places}))"
    return f"(({integer_part} * 1e{places} + {scaled_fraction}) / 1e{places} + 0e0)"
