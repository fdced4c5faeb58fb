"""Tables whose columns come from a Python record type."""

from __future__ import annotations

from types import NoneType, UnionType
from typing import Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, StringType, StructField, StructType

_COLUMN_TYPES: dict[type, DataType] = {bool: BooleanType(), int: IntegerType(), float: DoubleType(), str: StringType()}
_ANY_VALUE = {BooleanType(): False, IntegerType(): 0, DoubleType(): 0.0, StringType(): ""}


def record_schema(record: type) -> StructType:
    """The columns of a record type, in alphabetical order.

    A field of type ``bool``, ``int`` (32 bits), ``float`` or ``str`` becomes a
    column that is never null, one of such a type or ``None`` a nullable column.
    """
    columns = []
    for name, hint in sorted(get_type_hints(record).items()):
        options = get_args(hint) if get_origin(hint) in (Union, UnionType) else (hint,)
        plain = [o for o in options if o is not NoneType]
        if len(plain) != 1 or plain[0] not in _COLUMN_TYPES:
            raise TypeError(f"no column type for {record.__name__}.{name}: {hint}")
        columns.append(StructField(name, _COLUMN_TYPES[plain[0]], nullable=len(plain) < len(options)))
    return StructType(columns)


def as_records(df: DataFrame, record: type) -> DataFrame:
    """The columns of ``record``, typed by it; a missing value in a field that has none fails the job."""
    columns = []
    for f in record_schema(record):
        value = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            # The literal is never reached; it tells Spark that the column cannot be null.
            missing = F.raise_error(F.lit(f"{record.__name__}.{f.name} is null")).cast(f.dataType)
            value = F.coalesce(value, missing, F.lit(_ANY_VALUE[f.dataType]))
        columns.append(value.alias(f.name))
    return df.select(*columns)
