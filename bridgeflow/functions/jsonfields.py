"""Typed fields from JSON text columns; bad or missing JSON yields nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_fields(text_col, fields: dict[str, T.DataType]) -> Column:
    """Parse top-level keys of a JSON object column into a struct.

    ``from_json`` in PERMISSIVE mode turns text that is not valid JSON (cut-off
    text, single quotes or text after the object included) into nulls; a key whose value does not convert to its type
    gives null for that key only.  The result is a struct column named after
    the keys.
    """
    schema = T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])
    col = F.col(text_col) if isinstance(text_col, str) else text_col
    strict = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    # as the only element of an array, so text after the object makes it invalid
    alone = F.size(F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", strict)) == 1
    return F.from_json(F.when(alone, col), schema, strict)
