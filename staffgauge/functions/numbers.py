"""Numeric parsing and arithmetic helpers that use null as the only missing value."""

from collections.abc import Sequence

from staffgauge.functions.expressions import let, record

NULL_DOUBLE = "double(NULL)"

_DECIMAL_PATTERN = (
    r"r'^ *+[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)? *+\z'"
)


def is_finite(value: str) -> str:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison rejects both."""
    return f"abs({value}) < double('Infinity')"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null.

    Relies on zero times infinity being NaN. Unlike a conditional, this lets Spark evaluate the
    value once.
    """
    return f"nanvl(({value}) + 0 * ({value}), NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning null on a null operand, division by zero or overflow."""
    return finite(f"try_divide({numerator}, {denominator})")


def total(value: str) -> str:
    """Build a sum aggregate that returns 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def row_mean(values: Sequence[str]) -> str:
    """Compute the row-wise mean of several columns."""
    return f"({' + '.join(values)}) / {len(values)}"


def relative_change(base: str, latest: str) -> str:
    """Compute the relative change from ``base`` to ``latest``, or 0 if ``base`` is 0."""
    return f"coalesce(try_divide({latest} - {base}, {base}), 0D)"


def parse_decimal(text: str) -> str:
    """Parse a finite ASCII number with optional sign, decimal point and exponent, or return null.

    The regex rejects strings that a plain cast would accept, such as ``1d`` and ``nan``.
    """
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_decimal_comma(text: str) -> str:
    """Parse like :func:`parse_decimal`, treating every comma as a decimal point."""
    return parse_decimal(f"replace({text}, ',', '.')")


def parse_whole(text: str) -> str:
    """Parse a 64-bit integer such as ``45``, ``045`` or ``45.0``, or return null.

    The input is integral if and only if rounding preserves its significant digits. Comparing
    digits rather than doubles avoids precision loss for codes above 2**53.
    """
    parts = record(
        digits=f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))",
        size=f"abs({parse_decimal(text)})",
    )
    rounded = f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)"
    checked_cast = f"""CASE
        WHEN number.size = 0 AND number.digits = '' THEN 0L
        WHEN number.size BETWEEN 1 AND 1e19
            AND number.digits = trim(BOTH '-0' FROM string({rounded})) THEN {rounded}
    END"""
    only_digits = f"{text} RLIKE r'^[0-9]++\\z'"
    return f"if({only_digits}, try_cast({text} AS BIGINT), {let('number', parts, checked_cast)})"
