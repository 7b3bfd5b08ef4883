"""Strict JSON parsing for string columns. Malformed documents never fail the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, from_json, lit, transform

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object. Never returns null.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content,
    the text is parsed as the first element of an array whose next element must be a sentinel.
    """
    wrapped = concat(lit("["), text, lit(',{"__closed__":"yes"}]'))
    elements = from_json(wrapped, "array<struct<__closed__:string>>", STRICT_JSON)
    expected = "array(struct(string(NULL) AS __closed__), struct('yes' AS __closed__))"
    return elements.eqNullSafe(expr(expected))


def json_records(text: Column, path: Sequence[str], record_schema: str) -> Column:
    """Parse the array at ``path`` using ``record_schema``, or return null if there is no array.

    A non-object element becomes an empty record without affecting the other elements. Only
    documents with such an element incur the second, per-element parse.
    """
    parsed_array = _json_at(text, path, f"array<{record_schema}>")
    parsed_elements = transform(
        _json_at(text, path, "array<string>"),
        lambda element: from_json(element, record_schema, STRICT_JSON),
    )
    return coalesce(parsed_array, parsed_elements)


def _json_at(text: Column, path: Sequence[str], schema: str) -> Column:
    for name in reversed(path):
        schema = f"struct<{name}:{schema}>"
    value = from_json(text, schema, STRICT_JSON)
    for name in path:
        value = value[name]
    return value
