"""General-purpose SQL expression helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(
        literal(choice) if isinstance(choice, str) else str(choice)
        for choice in choices
    )
    return f"({value} IN ({in_list}))" if in_list else "false"


def let_binding(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap a top-level column expression in a generator so that it is evaluated once per row.

    Catalyst inlines an expression into every filter that references it, but does not inline through a generator.
    """
    return f"explode(array({value}))"


def fast_round(value: str, decimals: int) -> str:
    """Round a double without the per-row BigDecimal allocation of Spark's ``round``. Never returns -0.0."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def order_by_score_desc(score: str, tie_breaker: str, decimals: int = 6) -> str:
    """Order by descending score, rounded so that floating-point summation order cannot affect ties."""
    return f"{fast_round(score, decimals)} DESC, {tie_breaker}"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a number between -1 and 1 with exactly ``decimals`` decimal places, never in scientific notation."""
    fraction = (
        f"lpad(string(bigint(rint(abs({value}) * 1e{decimals}))), {decimals}, '0')"
    )
    integer_cases = " ".join(
        f"WHEN {number} THEN '{number:.{decimals}f}'" for number in (1, -1, 0)
    )
    return f"CASE {fast_round(value, decimals)} {integer_cases} ELSE concat(if({value} < 0, '-0.', '0.'), {fraction}) END"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Scale the value so that ``low`` maps to 0 and ``high`` to 1. Return 0 if the bounds are equal."""
    return f"coalesce(try_divide({value} - {low}, {high} - {low}), 0D)"


def hash128(value: str) -> str:
    """Compute a 128-bit hash of a value of any type. Collisions are negligible even across trillions of values."""
    return f"concat(string(xxhash64(0, {value})), '/', string(xxhash64(1, {value})))"
