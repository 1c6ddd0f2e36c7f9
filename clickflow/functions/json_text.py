"""Read fields of a JSON object as text.

Each nested level of a message may be an object or the same object encoded as
a JSON string.  Declaring every field as STRING makes ``from_json`` return a
nested object as its JSON text, a string as its content and a number as its
decimal text, so one level can be fed to the next call whatever its encoding.

A row is "an object" only if its text between square brackets parses as an
array of exactly one object.  That refuses truncated text, scalars, arrays,
``null``, several objects in a row and anything after the object; single quotes
and ``NaN`` aren't JSON either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``text`` as a JSON object with the given keys, all as STRING.

    The result is for :func:`is_object` and :func:`field`.  Keys match exactly;
    other keys are ignored.
    """
    one = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(one), _STRICT)


def is_object(parsed: Column) -> Column:
    """True when the parsed text was a JSON object, never null."""
    return F.coalesce((F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """A field's text, or null when absent, JSON null or the text is not an object."""
    return F.when(is_object(parsed), F.get(parsed, F.lit(0))[name])


def parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    The optimizer inlines projected expressions into the filters and
    projections that use them, which would parse the same text once per
    reference.  A one-element generator is a barrier it does not inline
    through, so every later reference reads the stored struct.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def any_object(text: Column) -> Column:
    """All fields of the JSON object in ``text`` as a map of variants; null if it isn't one."""
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", _STRICT)
    return F.when(F.size(one) == 1, F.try_variant_get(F.get(one, F.lit(0)), "$", "map<string,variant>"))


def json_kind(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, object, array or null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    named = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(named, name), F.lit("number")))
