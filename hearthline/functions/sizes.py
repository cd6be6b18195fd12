"""Estimate the in-memory size of rows, as opposed to their compressed size on disk."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Hash table overhead per row, in addition to the row's fields.
ROW_OVERHEAD_BYTES = 32


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def estimate_table_bytes(schema: StructType) -> str:
    """Return a SQL aggregate that estimates the bytes needed to hold all rows with this schema in a hash table."""
    field_sizes = [
        _estimate_value_bytes(quote_identifier(field.name), field.dataType)
        for field in schema
    ]
    return f"coalesce(sum({' + '.join([f'{ROW_OVERHEAD_BYTES}L', *field_sizes])}), 0)"


def _estimate_value_bytes(value: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}) + 16, 8)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _estimate_value_bytes(
                f"{value}.{quote_identifier(field.name)}", field.dataType, depth
            )
            for field in data_type
        ]
        return f"({' + '.join(['16L', *field_sizes])})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(
            f"map_entries({value})", ArrayType(entry_type), depth
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimate_value_bytes(
            f"item{depth}", data_type.elementType, depth + 1
        )
        if element_size.isdigit():
            return f"(24 + {element_size}L * coalesce(array_size({value}), 0))"
        return f"coalesce(aggregate({value}, 24L, (total{depth}, item{depth}) -> total{depth} + {element_size}), 8)"
    return "8"
