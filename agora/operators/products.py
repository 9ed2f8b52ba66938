"""Product messages: lenient parse, strict decode and typed fields.

Three levels of parsing:

* lenient: every position becomes a row; bad JSON gives a row of nulls.
* strict decode: the value must be one JSON object holding all 15 product
  keys (values may be null or of any type).
* typed fields: each field read with its own type test (see ``jsonfields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions import jsonfields as J

# The 15 top-level keys of a product message.
PRODUCT_KEYS = ("product_id", "name", "description", "price", "category", "brand", "stock",
                "sku", "tags", "images", "specifications", "created_at", "updated_at", "index",
                "store_id")
BODY = "_body"


def with_body(envelopes: DataFrame) -> DataFrame:
    """Add the parsed JSON body as a variant column, unless the messages were stored with it."""
    return envelopes if BODY in envelopes.columns else J.with_parsed(envelopes, "value", BODY)


def body() -> Column:
    return F.col(BODY)


def field_node(path: str) -> Column:
    """The raw variant at ``path`` of the parsed body."""
    return F.expr(J.sql_node(BODY, path))


def is_json_object() -> Column:
    return J.is_object(BODY)


def has_all_keys() -> Column:
    """Whether the body is an object with every product key; no other JSON value has keys."""
    return F.expr(" AND ".join(J.sql_present(BODY, f"$.{k}") for k in PRODUCT_KEYS))


def reject_reason() -> Column:
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(~is_json_object(), F.lit("bad_json"))
            .when(~has_all_keys(), F.lit("missing_keys")))


def decode_products(envelopes: DataFrame) -> DataFrame:
    """Strict decode of every position: reject reason and the sorted absent keys."""
    df = with_body(envelopes)
    missing = F.when(is_json_object(), F.expr(J.sql_keys_missing(BODY, PRODUCT_KEYS)))
    return df.select("topic", "partition", "offset",
                     reject_reason().alias("reject_reason"),
                     F.when(F.col("value").isNull(), F.lit(None)).otherwise(missing)
                     .alias("missing_keys"))


# Typed product fields: name -> (reader, JSON path).  "text" readers take
# non-string JSON values as their JSON text; "string" readers keep JSON strings only.
FIELDS = {
    "product_id": (J.sql_text, "$.product_id"),
    "name": (J.sql_text, "$.name"),
    "description": (J.sql_text, "$.description"),
    "category": (J.sql_text, "$.category"),
    "brand": (J.sql_text, "$.brand"),
    "sku": (J.sql_text, "$.sku"),
    "store_id": (J.sql_text, "$.store_id"),
    "created_at": (J.sql_text, "$.created_at"),
    "updated_at": (J.sql_text, "$.updated_at"),
    "index": (J.sql_text, "$.index"),
    "product_id_str": (J.sql_string, "$.product_id"),
    "name_str": (J.sql_string, "$.name"),
    "description_str": (J.sql_string, "$.description"),
    "category_str": (J.sql_string, "$.category"),
    "brand_str": (J.sql_string, "$.brand"),
    "sku_str": (J.sql_string, "$.sku"),
    "store_id_str": (J.sql_string, "$.store_id"),
    "amount": (J.sql_number, "$.price.amount"),
    "currency": (J.sql_text, "$.price.currency"),
    "currency_str": (J.sql_string, "$.price.currency"),
    "available": (J.sql_integer, "$.stock.available"),
    "reserved": (J.sql_integer, "$.stock.reserved"),
    "tags": (J.sql_string_array, "$.tags"),
    "tag_strings": (J.sql_string_elements, "$.tags"),
}


def field(name: str) -> Column:
    reader, path = FIELDS[name]
    return F.expr(reader(BODY, path))


def product_fields(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project typed fields (aliased by name) next to the ``keep`` columns.

    Fields that the messages were stored with are not read from the body again.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    return df.select(*keep, *[n if n in df.columns else field(n).alias(n) for n in names])


LENIENT_FIELDS = ("product_id", "name", "description", "amount", "currency", "category", "brand", "available", "sku",
                  "tags", "created_at", "updated_at", "store_id")


def parse_products_lenient(envelopes: DataFrame) -> DataFrame:
    """Every position, 12 top-level fields plus broker time; bad JSON gives nulls.

    A number in a text field keeps the spelling it has in the message.
    """
    texts = tuple(path.rpartition(".")[2] for reader, path in map(FIELDS.get, LENIENT_FIELDS) if reader is J.sql_text)
    df = J.attach(envelopes, **{BODY: J.parse(F.col("value")), "_spelled": J.parse_spelled(F.col("value"), texts)})

    def f(name: str) -> Column:
        reader, path = FIELDS[name]
        read = J.sql_spelled_text(BODY, "_spelled", path) if reader is J.sql_text else reader(BODY, path)
        return F.expr(f"CASE WHEN {J.sql_is_object(BODY)} THEN {read} END").alias(name)

    return df.select("topic", "partition", "offset", *map(f, LENIENT_FIELDS), "timestamp")


def decoded(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose value decodes strictly, with the parsed body attached."""
    return with_body(envelopes).where(has_all_keys())
