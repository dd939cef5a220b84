"""Helpers for declaring JSON schemas and validating VARIANT columns against them.

A typed read turns both a missing key and an explicit null into SQL null. Validation needs to
distinguish the two, so values stay as VARIANT, where only a missing key is SQL null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INTEGER = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()


def object_schema(**fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_schema(element_type: DataType) -> ArrayType:
    """Build the schema of a JSON array."""
    return ArrayType(element_type)


def matches_schema(column: str, schema: StructType) -> Column:
    """Check that a VARIANT has all keys of `schema`, recursively, and no null array or object."""
    cast_sql = f"try_cast({column} as {_variant_schema_ddl(schema)})"
    # Passing the cast through a lambda evaluates it once instead of once per key.
    return F.expr(f"forall(array({cast_sql}), it -> {_completeness_sql('it', schema)})")


def find_schema_violations(column: str, schema: StructType) -> Column:
    """Return an array of (key_path, problem), one per schema violation in a VARIANT object.

    `problem` is 'absent' for a missing key and 'null' for a null array or object. Fields nested
    under a violation are not reported. Paths have the form `past_types[].generation.name`.
    """
    return F.expr(_violations_sql(column, schema, path=""))


def make_violation(path: str, problem: str) -> Column:
    """Build an array containing a single (key_path, problem) struct."""
    return F.expr(_single_violation_sql(path, problem))


def _variant_schema_ddl(schema: DataType) -> str:
    if isinstance(schema, StructType):
        field_ddls = (
            f"`{field.name}`: {_variant_schema_ddl(field.dataType)}" for field in schema
        )
        return f"struct<{', '.join(field_ddls)}>"
    if isinstance(schema, ArrayType):
        return f"array<{_variant_schema_ddl(schema.elementType)}>"
    return "variant"


def _completeness_sql(expr: str, schema: DataType) -> str:
    conditions = [f"{expr} is not null"]
    if isinstance(schema, StructType):
        conditions += (
            _completeness_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in schema
        )
    elif isinstance(schema, ArrayType):
        conditions.append(
            f"forall({expr}, it -> {_completeness_sql('it', schema.elementType)})"
        )
    return " and ".join(conditions)


def _violations_sql(expr: str, schema: DataType, path: str) -> str:
    absent_clause = f"when {expr} is null then {_single_violation_sql(path, 'absent')}"
    if isinstance(schema, StructType):
        field_checks = (
            _violations_sql(
                f"variant_get({expr}, '$.{field.name}', 'variant')",
                field.dataType,
                f"{path}.{field.name}" if path else field.name,
            )
            for field in schema
        )
        nested_sql = f"concat({', '.join(field_checks)})"
    elif isinstance(schema, ArrayType):
        element_check = _violations_sql("it", schema.elementType, f"{path}[]")
        nested_sql = f"flatten(transform(try_cast({expr} as array<variant>), it -> {element_check}))"
    else:
        return f"case {absent_clause} else array() end"
    null_clause = (
        f"when is_variant_null({expr}) then {_single_violation_sql(path, 'null')}"
    )
    return f"case {absent_clause} {null_clause} else {nested_sql} end"


def _single_violation_sql(path: str, problem: str) -> str:
    return f"array(struct('{path}' as key_path, '{problem}' as problem))"
