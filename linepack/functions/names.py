"""Helpers for quoting and escaping column names in SQL expressions."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, safe for headers like ``target_t+7`` or ``temp.max``."""
    return "`" + name.replace("`", "``") + "`"


def literal(name: str) -> str:
    """Format ``name`` as an escaped SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(names: Iterable[str]) -> str:
    """Format ``names`` as a SQL array of string literals."""
    return f"array({', '.join(map(literal, names))})"
