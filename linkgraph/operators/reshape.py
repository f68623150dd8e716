"""Reshaping match tables: flattening nested records and stacking their elements.

A match table has one struct column per pattern element. Vertex elements are structs
with an ``id`` field; edge elements are structs with ``src`` and ``dst`` fields.
Elements are recognised by their fields, never by their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def flatten_columns(schema: StructType, prefix: str | None = None, prefixed: bool = True) -> list[Column]:
    """Leaf columns of nested structs: ``a.b`` named ``a_b`` (``prefixed``) or ``b``."""
    cols: list[Column] = []
    for field in schema.fields:
        path = f"{prefix}.`{field.name}`" if prefix else f"`{field.name}`"
        name = path.replace("`", "").replace(".", "_") if prefixed else field.name
        if isinstance(field.dataType, StructType):
            cols += flatten_columns(field.dataType, path, prefixed)
        else:
            cols.append(F.col(path).alias(name))
    return cols


def flatten(df: DataFrame, prefixed: bool = True) -> DataFrame:
    """One ``select`` of every leaf column; see :func:`flatten_columns`."""
    return df.select(*flatten_columns(df.schema, prefixed=prefixed))


def _struct_fields(df: DataFrame) -> dict[str, list[str]]:
    return {f.name: f.dataType.fieldNames() for f in df.schema.fields if isinstance(f.dataType, StructType)}


def vertex_elements(df: DataFrame) -> list[str]:
    return [n for n, fs in _struct_fields(df).items() if "id" in fs and not {"src", "dst"} <= set(fs)]


def edge_elements(df: DataFrame) -> list[str]:
    return [n for n, fs in _struct_fields(df).items() if {"src", "dst"} <= set(fs)]


def _stack(df: DataFrame, elements: list[str], fields: list[str]) -> DataFrame:
    """Every element struct of every row as one row of ``fields`` (missing fields null)."""
    types = {}
    for e in elements:
        for f in df.schema[e].dataType.fields:
            types.setdefault(f.name, f.dataType)

    def pick(e: str) -> Column:
        have = set(df.schema[e].dataType.fieldNames())
        return F.struct(*[(F.col(f"{e}.{f}") if f in have else F.lit(None).cast(types.get(f, "string"))).alias(f) for f in fields])

    return df.select(F.inline(F.array(*[pick(e) for e in elements])))


def match_vertices(matches: DataFrame, vertices: DataFrame | None = None, attributes=("redirect_title", "category")) -> DataFrame:
    """Distinct vertices of a match table (or of a path table with an ``array<string>`` column ``vertices``).

    Ids are stacked and deduplicated first; ``attributes`` missing from the
    elements are then looked up in ``vertices`` by id (one row per vertex).
    """
    if "vertices" in matches.columns and isinstance(matches.schema["vertices"].dataType, ArrayType):
        ids = matches.select(F.explode("vertices").alias("id")).distinct()
        carried: list[str] = []
    else:
        elements = vertex_elements(matches)
        present = set().union(*[set(matches.schema[e].dataType.fieldNames()) for e in elements]) if elements else set()
        carried = [a for a in attributes if a in present]
        ids = _stack(matches, elements, ["id", *carried]).distinct()
    missing = [a for a in attributes if a not in carried]
    if missing and vertices is not None:
        ids = ids.join(vertices.select("id", *missing), "id", "left")
    return ids.select("id", *[a for a in attributes if a in ids.columns])


def match_edges(matches: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of every edge element (or consecutive pairs of a path's ``vertices``)."""
    if "vertices" in matches.columns and isinstance(matches.schema["vertices"].dataType, ArrayType):
        pairs = F.expr(
            "transform(sequence(1, greatest(size(vertices) - 1, 0)), "
            "i -> named_struct('src', element_at(vertices, i), 'dst', element_at(vertices, i + 1)))"
        )
        return matches.filter(F.size("vertices") > 1).select(F.inline(pairs)).distinct()
    return _stack(matches, edge_elements(matches), ["src", "dst"]).distinct()
