"""Build SQL literals and inline lookups for expressions that are generated per feature."""

from collections.abc import Mapping

# A category code. Null is treated as its own category.
Code = int | None

MAX_INDEXED_CODE = 255


def double_literal(value: float) -> str:
    """Format a double as a SQL constant without losing precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def build_lookup_sql(column: str, mapping: Mapping[Code, str], default: str) -> str:
    """Build SQL that looks up a column's code in `mapping`, falling back to `default`. All values are SQL constants.

    Small codes use an array index. This is faster than Spark's map lookup, and keeps the generated
    code small enough for the JVM to compile with all features in one projection.
    """
    codes = [code for code in mapping if code is not None]
    fallback = (
        f"IF({column} IS NULL, {mapping[None]}, {default})"
        if None in mapping
        else default
    )
    if not codes:
        return fallback
    if 0 <= min(codes) and max(codes) <= MAX_INDEXED_CODE:
        entries = ", ".join(mapping.get(code, "NULL") for code in range(max(codes) + 1))
        return f"coalesce(get(array({entries}), {column}), {fallback})"
    entries = ", ".join(f"{code:d}, {mapping[code]}" for code in codes)
    return f"coalesce(try_element_at(map({entries}), {column}), {fallback})"
