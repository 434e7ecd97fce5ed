"""JSON expressions over raw record text.

Landed API records are kept as text. They are parsed once into Spark's
``variant`` type (``try_parse_json``: malformed text gives NULL, never an
error), and fields are read with typed accessors. Variant keeps the JSON type
of every value, which is what distinguishes an integer id from a text id, an
absent key from an explicit ``null``, and a number from numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# schema_of_variant names of JSON integers.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accept_repeated_keys() -> None:
    """Repeated keys are valid JSON; by default Spark's variant readers reject the whole text."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(c) -> Column:
    """Text -> variant; malformed or NULL text -> NULL. Of repeated keys the last one counts."""
    _accept_repeated_keys()
    return F.try_parse_json(_col(c))


def field(v, path: str) -> Column:
    """Variant value at a JSON path; SQL NULL when the path is absent."""
    return F.variant_get(_col(v), path, "variant")


def is_absent(v, path: str) -> Column:
    """True when the key at ``path`` does not exist (a JSON null is present)."""
    return field(v, path).isNull()


def json_type(value) -> Column:
    """JSON kind of a variant: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(_col(value))
    return (
        F.when(_col(value).isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_integer(value) -> Column:
    t = F.schema_of_variant(_col(value))
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def integer_at(v, path: str, text) -> Column:
    """bigint at ``path`` when the value is a JSON integer, else NULL.

    ``text`` is the text that ``v`` was parsed from: a variant drops trailing
    zeros, so only the text tells 5.0 from 5.
    """
    value = field(v, path)
    written = F.get_json_object(_col(text), path).rlike(r"\A-?\d+\z")
    return F.when(is_json_integer(value) & written, F.try_variant_get(value, "$", "bigint"))


def string_at(v, path: str) -> Column:
    """Text at ``path`` when the value is a JSON string, else NULL."""
    value = field(v, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def boolean_at(v, path: str) -> Column:
    """Boolean at ``path`` when the value is a JSON boolean, else NULL."""
    value = field(v, path)
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.variant_get(value, "$", "boolean"))


def scalar_text_at(v, path: str) -> Column:
    """Text of a JSON string or number at ``path`` (966 -> '966'); NULL otherwise."""
    value = field(v, path)
    kind = json_type(value)
    return F.when(kind.isin("string", "number"), F.try_variant_get(value, "$", "string"))


def money_at(v, path: str) -> Column:
    """JSON number or numeric text rounded half up to cents, else NULL."""
    value = field(v, path)
    text = F.when(json_type(value).isin("string", "number"), F.try_variant_get(value, "$", "string"))
    exact = F.trim(text).try_cast("decimal(38,10)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def array_length_at(v, path: str) -> Column:
    """Length of the JSON array at ``path``; 0 when absent, null or not an array."""
    value = field(v, path)
    n = F.size(F.try_variant_get(value, "$", "array<variant>"))
    return F.when(json_type(value) == "array", n).otherwise(F.lit(0)).cast("int")


def top_level(c) -> Column:
    """map<key, variant> of a JSON object's top-level members; NULL when not an object."""
    _accept_repeated_keys()
    return F.from_json(_col(c), "map<string,variant>")


def json_field_text(c, name: str) -> Column:
    """Top-level field of JSON object text as text; NULL on anything malformed."""
    return F.get_json_object(_col(c), f"$.{name}")


def json_array_length_or_zero(c) -> Column:
    """Number of elements of a JSON array text; 0 for NULL, empty, 'null' or non-arrays."""
    return F.coalesce(F.json_array_length(_col(c)), F.lit(0))


def to_json_text(c) -> Column:
    """Struct, array or map -> JSON text keeping NULL members; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.to_json(c, {"ignoreNullFields": "false"}))


def _sql_time_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' wall-clock text, the fraction only when not zero (no time zone)."""
    return c.cast("timestamp_ntz").cast("string")


def row_json(df, cols=None) -> Column:
    """JSON object text of whole rows of ``df``: NULL members written as null,
    times as 'YYYY-MM-DD HH:MM:SS' text (fraction kept when present)."""
    names = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    members = []
    for name in names:
        if isinstance(types[name], (T.TimestampType, T.TimestampNTZType)):
            members.append(_sql_time_text(F.col(name)).alias(name))
        else:
            members.append(F.col(name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
