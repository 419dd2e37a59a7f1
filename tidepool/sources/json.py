"""Typed fields from JSON text, keeping bad records aside.

Messages are parsed once into Spark's ``variant`` type; a field is read only
when its JSON type is the one asked for, so a number where text is expected,
or text where a number is expected, becomes null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import col_of

_INTEGER = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parsed(text) -> Column:
    """The message as a variant; null when the text is null or not valid JSON."""
    return F.try_parse_json(col_of(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str, kind: str) -> Column:
    """A JSON field by path (``$.a.b``) if its JSON type matches ``kind``.

    ``kind`` is string, number (read as double), integer (read as int or long:
    use ``integer`` or ``long``), boolean, or decimal(p,s) read from a JSON
    string or number.
    """
    typ = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    if kind == "string":
        return F.when(typ == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "number":
        ok = typ.isin(*_INTEGER, "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, path, "double"))
    if kind in ("integer", "long"):
        return F.when(typ.isin(*_INTEGER), F.try_variant_get(v, path, "int" if kind == "integer" else "bigint"))
    if kind == "boolean":
        return F.when(typ == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if kind.startswith("decimal"):
        return F.try_variant_get(v, path, kind)
    raise ValueError(kind)


def parse_json_records(df: DataFrame, text: str, fields: dict, corrupt: str = "corrupt_record") -> DataFrame:
    """Add one typed column per ``fields`` entry (name -> kind) and a corrupt-record column.

    A value that is not a JSON object yields null fields and keeps its raw text
    in ``corrupt``; a null value yields nulls everywhere.  The fields come out of
    ``inline``, below which Spark pushes no filter on them, so that each value
    is parsed once.
    """
    v = F.col("_v")
    out = df.withColumn("_v", parsed(text))
    cols = [F.when(is_object(v), field(v, f"$.{name}", kind)).alias(name) for name, kind in fields.items()]
    bad = F.when(F.col(text).isNotNull() & ~is_object(v), F.col(text)).alias(corrupt)
    return out.select(*df.columns, F.inline(F.array(F.struct(*cols, bad))))
