"""Strict parsing of JSON from external systems.

Spark's built-in JSON functions are permissive: they accept single quotes, ignore trailing content after the
first value and coerce numbers to strings. These expressions enforce strict parsing inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    substr,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

# Duplicate keys are valid JSON, but Spark rejects them by default.
TYPED_OBJECT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DIGITS = r"^[0-9]+\z"

# Matches a JSON string (group 1 is its content) or an unquoted number, boolean or null (group 2).
_SCALAR_TOKEN = r'"((?:[^"\\]++|\\.)*+)"|([^\s"{}\[\]:,]++)'


def is_json_object(json_col: Column) -> Column:
    """Check whether the input is exactly one well-formed JSON object. The result is never null.

    The input is wrapped in an array that ends with a sentinel. The sentinel is parsed as the second
    element only if the input contains one complete value and nothing else.
    """
    sentinel = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), json_col, lit(',{"end_marker":"'), sentinel, lit('"}]'))
    end_markers = from_json(
        wrapped, "array<struct<end_marker:string>>", _STRICT_JSON_OPTIONS
    )["end_marker"]
    return coalesce(
        json_col.rlike(r"^\s*\{") & (array_position(end_markers, sentinel) == 2),
        lit(False),
    )


def parse_json_members(json_col: Column) -> Column:
    """Parse the top-level members of a well-formed JSON object for ``member_text`` and ``member_integer``.

    Before parsing, a string ``"x"`` is rewritten to ``"==x"`` and an unquoted ``1.50`` to ``"=1.50="``.
    This preserves each value's type and original formatting.
    """
    tagged = regexp_replace(json_col, _SCALAR_TOKEN, '"=$2=$1"')
    return map_entries(from_json(tagged, "map<string,string>"))


def _first_member(members: Column, key: str) -> Column:
    return get(
        members["value"], array_position(members["key"], f"=={key}").cast("int") - 1
    )


def member_text(members: Column, key: str) -> Column:
    """Return a member's string value, or the original text of a number or boolean; otherwise null."""
    value = _first_member(members, key)
    is_literal = value.startswith("=") & (value != "=null=")
    return when(value.startswith("=="), substr(value, lit(3))).when(
        is_literal, btrim(value, lit("="))
    )


def member_integer(members: Column, key: str) -> Column:
    """Return a member as a long if it is an integer or digit string that fits in 64 bits; otherwise null."""
    value = _first_member(members, key)
    return when(
        value.rlike(r"^(==[0-9]+|=-?[0-9]+=)\z"),
        btrim(value, lit("=")).try_cast("long"),
    )


def with_typed_object(
    df: DataFrame, json_col: str, name: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``name``, which is null unless the input is one well-formed object.

    A field whose type doesn't match ``schema`` becomes null without affecting other fields. Integers may be JSON
    numbers or digit strings. For duplicate keys the last value is used, provided the query is built and run with
    ``TYPED_OBJECT_SETTINGS``.
    """
    sentinel = xxhash64(json_col)
    variant = try_parse_json(
        concat(lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(name, "$[1]", "long") == sentinel
    extracted = when(
        is_single_value, try_variant_get(name, "$[0]", _variant_extract_type(schema))
    )
    return (
        df.withColumn(name, variant)
        .withColumn(name, extracted)
        .withColumn(name, F.expr(_cast_sql(name, schema)))
    )


def _variant_extract_type(dtype: DataType) -> str:
    """Return the type to extract from a variant. Any value casts to string, but only strings cast to binary."""
    if isinstance(dtype, StructType):
        return (
            "struct<"
            + ",".join(
                f"{field.name}:{_variant_extract_type(field.dataType)}"
                for field in dtype
            )
            + ">"
        )
    if isinstance(dtype, ArrayType):
        return f"array<{_variant_extract_type(dtype.elementType)}>"
    return "binary" if isinstance(dtype, StringType) else "variant"


def _cast_sql(expr: str, dtype: DataType) -> str:
    """Return SQL that casts ``expr`` from ``_variant_extract_type(dtype)`` to ``dtype``."""
    if "variant" not in _variant_extract_type(dtype):
        return f"cast({expr} as {dtype.simpleString()})"
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"'{field.name}', {_cast_sql(f'{expr}.{field.name}', field.dataType)}"
            for field in dtype
        )
        return f"if({expr} is null, null, named_struct({fields}))"
    if isinstance(dtype, ArrayType):
        return f"transform({expr}, item -> {_cast_sql('item', dtype.elementType)})"
    actual_type = f"schema_of_variant({expr})"
    type_check = {
        LongType(): f"{actual_type} = 'BIGINT' or string(try_cast({expr} as binary)) rlike r'{_DIGITS}'",
        DoubleType(): f"{actual_type} not in ('STRING', 'BOOLEAN')",
    }[dtype]
    return f"if(not is_variant_null({expr}) and ({type_check}), try_cast({expr} as {dtype.simpleString()}), null)"
