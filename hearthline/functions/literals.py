"""Render Python values as Spark SQL literals."""

from collections.abc import Iterable

Value = str | float | int | None

# Spark substitutes ${name} even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Return the SQL literal for ``value``. Floats are rendered as doubles with full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    """Return a SQL predicate that tests whether ``column`` is in ``values``, where None matches null."""
    values = list(values)
    non_null_literals = ", ".join(
        literal(value) for value in values if value is not None
    )
    predicate = f"{column} IN ({non_null_literals})" if non_null_literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else f"({predicate})"
