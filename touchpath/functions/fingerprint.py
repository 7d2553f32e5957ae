"""Hash fingerprints for comparing wide, nested rows without shuffling the full rows."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType


def fingerprint(schema: StructType) -> list[str]:
    """Return SQL for two 64-bit hashes that together fingerprint all columns in the schema.

    Spark's hash skips nulls, so a null array would collide with an empty one, as would rows where a value
    and a null swap fields. The second hash therefore also includes null flags.
    """
    columns = ", ".join(schema.names)
    flags = ", ".join(_null_flags_sql(field.name, field.dataType) for field in schema)
    return [f"xxhash64({columns})", f"xxhash64({flags}, {columns})"]


def _null_flags_sql(expr: str, dtype: DataType) -> str:
    nested_flags = []
    if isinstance(dtype, StructType):
        nested_flags = [
            _null_flags_sql(f"{expr}.{field.name}", field.dataType) for field in dtype
        ]
    elif isinstance(dtype, ArrayType):
        nested_flags = [
            f"transform({expr}, item -> xxhash64({_null_flags_sql('item', dtype.elementType)}))"
        ]
    return ", ".join([f"{expr} is null", *nested_flags])
