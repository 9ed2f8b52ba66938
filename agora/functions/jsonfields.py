"""Typed access to JSON message bodies through Spark's VARIANT type.

Messages arrive as JSON bytes.  ``from_json`` cannot tell an absent key from a
JSON null, nor a number from a numeric string, so bodies are parsed once into a
variant and every field is read with an explicit type test:

* the variant type name of a node is ``STRING``, ``BIGINT``, ``DECIMAL(4,0)``,
  ``DOUBLE``, ``VOID`` (JSON null), ``OBJECT<...>`` or ``ARRAY<...>``, and SQL
  null when the key is absent;
* numbers with a zero fraction (``5.0``) count as integers.

Helpers take the name of the variant column and a JSON path, and return SQL
expression text (``sql_*``) or a Column.  Expressions are written as SQL text
so that building a large projection costs one call into the JVM per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parse(value: Column) -> Column:
    """JSON text or bytes to a variant; SQL null for invalid JSON or a null value.

    The parser stops behind the first value. As the only element of an array, a value with
    anything behind it is invalid or has a second element.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")))
    # Inside the lambda the parsed array is a value, not an expression to evaluate again.
    single = F.transform(F.array(whole), lambda w: F.when(
        F.try_variant_get(w, "$[1]", "variant").isNull(), F.try_variant_get(w, "$[0]", "variant")))
    return single[0]


def attach(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns behind a one-row ``inline`` generator.

    Catalyst substitutes a projected expression into every filter pushed below
    it, so a filter on fields of a parsed body would parse the JSON once per
    reference.  Columns produced by a generator are attributes that filters
    cannot be pushed beneath, so each expression is evaluated exactly once per
    row (and a scalar subquery once per query).
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))


def with_parsed(df: DataFrame, value: str = "value", name: str = "_body") -> DataFrame:
    """Attach the parsed JSON body of ``value`` as variant column ``name``, parsed once."""
    return attach(df, **{name: parse(F.col(value))})


#: A number outside strings, behind everything since the number before it.
NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: Numbers that a variant may write otherwise than they were sent: 12.50, 1e3, -0 or very long ones.
RESPELLED = r':\s*(?:-0|-?[0-9]+[.eE]|-?[0-9]{19})'


def parse_spelled(value: Column, fields: tuple[str, ...]) -> Column:
    """The parsed body with each number as a string of its own spelling.

    Null where no key named in ``fields`` has a number whose spelling the plain parse would lose,
    so most messages are not parsed again. Names may be written with escapes in the message.
    """
    text = value.cast("string")
    named = r'"(?:' + "|".join(fields) + r'|[^"]*\\u[^"]*)"\s*' + RESPELLED
    return F.when(text.rlike(named), parse(F.regexp_replace(text, NUMBER, '$1"$2"')))


def _q(path: str) -> str:
    return "'" + path.replace("'", "''") + "'"


def sql_node(v: str, path: str) -> str:
    return f"try_variant_get({v}, {_q(path)}, 'variant')"


def sql_type(v: str, path: str = "$") -> str:
    return f"schema_of_variant({sql_node(v, path)})"


def sql_is_number(t: str) -> str:
    return (f"({t} IN ('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT')"
            f" OR startswith({t}, 'DECIMAL('))")


def sql_integral(t: str, d: str) -> str:
    """SQL: a node of variant type ``t`` and double value ``d`` is an integer (zero fraction allowed)."""
    return (f"({t} IN ('BIGINT','INT','SMALLINT','TINYINT') OR {t} RLIKE '^DECIMAL\\\\(\\\\d+,0\\\\)$'"
            f" OR ({t} IN ('DOUBLE','FLOAT') AND {d} = floor({d})))")


def sql_is_integral(v: str, path: str) -> str:
    return sql_integral(sql_type(v, path), f"try_variant_get({v}, {_q(path)}, 'double')")


def sql_string(v: str, path: str) -> str:
    return f"CASE WHEN {sql_type(v, path)} = 'STRING' THEN try_variant_get({v}, {_q(path)}, 'string') END"


def sql_text(v: str, path: str) -> str:
    t = sql_type(v, path)
    return (f"CASE WHEN {t} = 'STRING' THEN try_variant_get({v}, {_q(path)}, 'string')"
            f" WHEN {t} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS STRING)"
            f" ELSE to_json({sql_node(v, path)}) END")


def sql_spelled_text(v: str, spelled: str, path: str) -> str:
    """As ``sql_text``, but numbers as the message spells them; ``spelled`` comes from ``parse_spelled``."""
    return (f"CASE WHEN {sql_is_number(sql_type(v, path))} AND {spelled} IS NOT NULL"
            f" THEN try_variant_get({spelled}, {_q(path)}, 'string') ELSE {sql_text(v, path)} END")


def sql_number(v: str, path: str) -> str:
    return (f"CASE WHEN {sql_is_number(sql_type(v, path))}"
            f" THEN try_variant_get({v}, {_q(path)}, 'double') END")


def sql_integer(v: str, path: str) -> str:
    return (f"CASE WHEN {sql_is_integral(v, path)}"
            f" THEN try_variant_get({v}, {_q(path)}, 'bigint') END")


def sql_string_array(v: str, path: str) -> str:
    return (f"CASE WHEN {sql_type(v, path)} IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
            f" THEN try_variant_get({v}, {_q(path)}, 'array<string>') END")


def sql_string_elements(v: str, path: str) -> str:
    """The string elements of an array, skipping other element types; null when not an array."""
    t = sql_type(v, path)
    mixed = (f"filter(transform(try_variant_get({v}, {_q(path)}, 'array<variant>'),"
             f" e -> CASE WHEN schema_of_variant(e) = 'STRING'"
             f" THEN try_variant_get(e, '$', 'string') END), e -> e IS NOT NULL)")
    return (f"CASE WHEN {t} IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
            f" THEN try_variant_get({v}, {_q(path)}, 'array<string>')"
            f" WHEN startswith({t}, 'ARRAY<') THEN {mixed} END")


def sql_is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT<'), false)"


def sql_present(v: str, path: str) -> str:
    return f"({sql_node(v, path)} IS NOT NULL)"


def sql_keys_missing(v: str, keys: tuple[str, ...], prefix: str = "$") -> str:
    parts = ", ".join(f"CASE WHEN {sql_node(v, prefix + '.' + k)} IS NULL THEN '{k}' END"
                      for k in keys)
    return f"array_sort(array_compact(array({parts})))"


def string_field(v: str, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.expr(sql_string(v, path))


def text_field(v: str, path: str) -> Column:
    """Strings as they are; other non-null JSON values as their JSON text."""
    return F.expr(sql_text(v, path))


def number_field(v: str, path: str) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.expr(sql_number(v, path))


def integer_field(v: str, path: str) -> Column:
    """The value as a bigint when it is an integral JSON number, else null."""
    return F.expr(sql_integer(v, path))


def string_array_field(v: str, path: str) -> Column:
    """An array whose elements are all strings (nulls allowed), else null."""
    return F.expr(sql_string_array(v, path))


def string_elements(v: str, path: str) -> Column:
    return F.expr(sql_string_elements(v, path))


def is_object(v: str) -> Column:
    return F.expr(sql_is_object(v))


# RFC 3339 date-time: date "T" time with seconds, optional fraction, and a zone.
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
# An absolute URI: a scheme, a colon, and no whitespace or characters URIs forbid.
ABSOLUTE_URI = r'^[A-Za-z][A-Za-z0-9+.\-]*:[^\s<>"{}|\\^`]+$'


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date-time; a value without a zone is read as UTC.

    Seconds and the minutes of a zone may be left out; the date may not.
    """
    full = F.regexp_replace(F.upper(text), r"^([\d-]+T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    full = F.regexp_replace(full, r"(T.*[+-]\d{2})$", "$1:00")
    zoned = full.rlike(r"T.*(Z|[+-]\d{2}:?\d{2})$")
    return F.when(full.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}"), F.try_to_timestamp(
        F.when(zoned, full).otherwise(F.concat(full, F.lit("Z")))))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
