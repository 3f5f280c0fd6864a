"""Nested schema projection: select paths by pattern and nest dotted column names into structs."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from siftyard.functions.columns import ColumnOrName, as_column


def select_paths(
    df: DataFrame, includes: Sequence[str] = ("*",), excludes: Sequence[str] = ()
) -> DataFrame:
    """Select the dotted paths that match an include pattern and no exclude pattern.

    Patterns support ``*`` and ``?``, traverse arrays of structs and apply to all fields nested
    under a match. Null arrays, elements and structs are preserved.
    """

    def prune_type(data_type: DataType, path: str, included: bool) -> DataType | None:
        if any(fnmatchcase(path, pattern) for pattern in excludes):
            return None
        included = included or any(fnmatchcase(path, pattern) for pattern in includes)
        if isinstance(data_type, ArrayType):
            element_type = prune_type(data_type.elementType, path, included)
            return element_type and ArrayType(element_type, data_type.containsNull)
        if isinstance(data_type, StructType):
            return prune_fields(data_type, f"{path}.", included) or None
        return data_type if included else None

    def prune_fields(struct: StructType, prefix: str, included: bool) -> StructType:
        pruned = (
            (f, prune_type(f.dataType, prefix + f.name, included)) for f in struct
        )
        return StructType(
            [StructField(f.name, dtype, f.nullable) for f, dtype in pruned if dtype]
        )

    columns = [
        _prune_nested_fields(
            col(f"`{f.name}`"), df.schema[f.name].dataType, f.dataType
        ).alias(f.name)
        for f in prune_fields(df.schema, "", False)
    ]
    return df.select(*columns)


def nest_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Return top-level columns, with dotted names expanded into nested structs."""
    children: dict[str, dict[str, ColumnOrName]] = {}
    for path, value in columns.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = value
    if conflicts := [
        name for name, fields in children.items() if "" in fields and len(fields) > 1
    ]:
        raise ValueError(f"{conflicts[0]} cannot be both a value and an object")
    return [
        (
            as_column(fields[""]) if "" in fields else F.struct(*nest_columns(fields))
        ).alias(name)
        for name, fields in children.items()
    ]


def _prune_nested_fields(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    if isinstance(target_type, ArrayType):
        return transform(
            column,
            lambda item: _prune_nested_fields(
                item, source_type.elementType, target_type.elementType
            ),
        )
    fields = (
        _prune_nested_fields(
            column[f.name], source_type[f.name].dataType, f.dataType
        ).alias(f.name)
        for f in target_type
    )
    return when(column.isNotNull(), F.struct(*fields))
