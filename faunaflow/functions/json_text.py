"""JSON parsing and serialization. Parsed JSON is represented as VARIANT throughout the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "faunaflow: end of text"


def parse_json_strict(text: Column | str) -> Column:
    """Parse `text` as a VARIANT, returning null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be a sentinel.

    The result is a single-row generator and must be used as a top-level column in `select` or
    `withColumn`. A plain expression would be inlined into each downstream filter and re-parsed.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    return F.explode_outer(F.transform(F.array(marked), _extract_value_before_sentinel))


def _extract_value_before_sentinel(marked: Column) -> Column:
    has_sentinel = F.try_variant_get(marked, "$[1]", "string") == _END_SENTINEL
    return F.when(has_sentinel, F.variant_get(marked, "$[0]", "variant"))


def get_integer_field(column: str, key: str) -> Column:
    """Extract an integer field from a VARIANT; null for a missing key or a non-object value."""
    return F.try_variant_get(column, f"$.{key}", "bigint")


def get_string_field(column: str, key: str) -> Column:
    """Extract a string field from a VARIANT; null for a missing key or a non-object value."""
    return F.try_variant_get(column, f"$.{key}", "string")


def select_keys_as_json(column: str, *keys: str) -> Column:
    """Serialize the given keys of a VARIANT as a JSON object, omitting any that are missing."""
    fields = (
        F.try_variant_get(column, f"$.{key}", "variant").alias(key) for key in keys
    )
    return F.to_json(F.struct(*fields))


def is_object(column: str) -> Column:
    """Check whether a VARIANT holds a JSON object."""
    return F.expr(f"try_cast({column} as struct<>) is not null")


def as_variant_array(column: str) -> Column:
    """Cast a VARIANT to an array, wrapping a non-array value. SQL null stays null."""
    singleton_sql = f"if({column} is null, null, array({column}))"
    return F.expr(f"coalesce(try_cast({column} as array<variant>), {singleton_sql})")


def encode(value: Column) -> Column:
    """Serialize a struct as compact JSON, preserving field order and null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
