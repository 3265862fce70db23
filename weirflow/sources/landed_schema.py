"""Typed, nested schema for landed JSON, persisted between runs with additive-only schema evolution.

A *field* is a top-level key, a key of a struct field, or the element of an array field. Its type is the narrowest one
that fits the values it first appears with, and never changes. A value that has no field, or does not match its field's
type, is stored as JSON in the ``_rescued`` map, keyed by its JSON Pointer. Parquet cannot store a struct or array with
no known leaf field, so until one appears such a value is also recorded there, as ``{}`` or ``[]``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from weirflow.functions.evaluation import bind_once
from weirflow.functions.json_values import json_type, with_json_object
from weirflow.sources.json_lines import (
    VARIANT_MAP_TYPE,
    infer_narrowest_type,
    cast_json_value,
)
from weirflow.sources.tables import Table, quoted

RESCUED_COLUMN = "_rescued"

_FIELD_METADATA_SCHEMA = (
    "path array<string>, column_name string, stored_type string, added_on date"
)
_CONTAINER_TYPES = {"struct": VARIANT_MAP_TYPE, "array": "array<variant>"}
_EMPTY_CONTAINER_JSON = {"struct": "{}", "array": "[]"}
_LEAF_TYPES = ("bigint", "double", "boolean", "string")
_RESCUED_VALUES_TYPE = "array<struct<pointer string, json string>>"

# JSON keys from the root to a field, with None marking an array element.
Path = tuple[str | None, ...]


class Field(NamedTuple):
    """A schema field. ``column_name`` is its JSON key, with a numeric suffix on a case-insensitive name collision."""

    path: Path
    column_name: str
    stored_type: str
    added_on: date | None = None


class FieldTree:
    """A tree of fields that builds the expressions to parse JSON into typed columns and to flatten those columns."""

    def __init__(self, fields: Iterable[Field]) -> None:
        self.all = list(fields)
        self._children: dict[Path, list[Field]] = defaultdict(list)
        for node in self.all:
            self._children[node.path[:-1]].append(node)

    def children(self, path: Path) -> list[Field]:
        """Return the direct child fields of ``path``."""
        return self._children.get(path, [])

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``body`` into one column per top-level field plus ``_rescued``, dropping lines that aren't JSON objects."""
        members = F.col("_members")
        objects_df = with_json_object(
            lines_df, "_members", F.col("body"), VARIANT_MAP_TYPE
        ).where(members.isNotNull())
        rescued = F.map_from_entries(
            self._member_rescues((), members, F.lit(""))
        ).alias(RESCUED_COLUMN)
        return objects_df.select(
            *lines_df.drop("body").columns, *self._columns((), members), rescued
        )

    def unfold(self, records_df: DataFrame, *keys: str) -> DataFrame:
        """Flatten ``records_df`` to one row per field value, with its ``value_path``, type and ``is_rescued`` flag."""
        stored = [
            self._cells(
                node,
                F.col(quoted(node.column_name)),
                F.lit(_pointer_segment(node.path[-1])),
            )
            for node in self._storable(())
        ]
        rescued = F.transform(
            F.map_entries(RESCUED_COLUMN),
            lambda entry: self._rescued_cell(entry["key"], entry["value"]),
        )
        values_df = records_df.select(
            *keys, F.inline(F.concat(*stored, rescued))
        ).where("field IS NOT NULL")
        field_metadata = pa.table(
            {
                "field": pa.array(range(len(self.all)), pa.int32()),
                "stored_type": pa.array(
                    [node.stored_type for node in self.all], pa.string()
                ),
                "added_on": pa.array([node.added_on for node in self.all], pa.date32()),
            }
        )
        enriched_df = values_df.join(
            F.broadcast(records_df.sparkSession.createDataFrame(field_metadata)),
            "field",
        )
        value_columns = (f"{leaf_type}_value" for leaf_type in _LEAF_TYPES)
        return enriched_df.select(
            *keys, "value_path", "stored_type", "added_on", "is_rescued", *value_columns
        )

    def _is_storable(self, node: Field) -> bool:
        return node.stored_type not in _CONTAINER_TYPES or any(
            map(self._is_storable, self.children(node.path))
        )

    def _storable(self, path: Path) -> list[Field]:
        return list(filter(self._is_storable, self.children(path)))

    def _columns(self, path: Path, members: Column) -> list[Column]:
        return [
            self._typed(node, members[node.path[-1]]).alias(node.column_name)
            for node in self._storable(path)
        ]

    def _typed(self, node: Field, value: Column) -> Column:
        if node.stored_type not in _CONTAINER_TYPES:
            return cast_json_value(value, node.stored_type)
        container = value.try_cast(_CONTAINER_TYPES[node.stored_type])
        if node.stored_type == "array":
            return F.transform(
                container,
                lambda element: self._typed(self.children(node.path)[0], element),
            )
        return bind_once(
            container,
            lambda members: F.when(
                members.isNotNull(), F.struct(*self._columns(node.path, members))
            ),
        )

    def _member_rescues(self, path: Path, members: Column, pointer: Column) -> Column:
        def rescue_unknown_key(name: Column) -> Column:
            escaped = F.replace(
                F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
            )
            return self._rescues(
                None, members[name], F.concat(pointer, F.lit("/"), escaped)
            )

        known_fields = {node.path[-1]: node for node in self.children(path)}
        unknown_keys = F.array_except(
            F.map_keys(members), F.lit(list(known_fields)).cast("array<string>")
        )
        pointers = {
            name: F.concat(pointer, F.lit(_pointer_segment(name)))
            for name in known_fields
        }
        rescued = (
            self._rescues(node, members[name], pointers[name])
            for name, node in known_fields.items()
        )
        return F.concat(
            *rescued, F.flatten(F.transform(unknown_keys, rescue_unknown_key))
        )

    def _rescues(self, node: Field | None, value: Column, pointer: Column) -> Column:
        """Build the ``_rescued`` entries for the parts of ``value`` that do not fit the columns of ``node``."""

        def build_entries(json: Column) -> Column:
            return F.array(F.struct(pointer.alias("pointer"), json.alias("json")))

        def rescue_container(container: Column) -> Column:
            if node.stored_type == "struct":
                nested = self._member_rescues(node.path, container, pointer)
            else:
                element = next(iter(self.children(node.path)), None)
                nested = F.flatten(
                    F.transform(
                        container,
                        lambda item, i: self._rescues(
                            element, item, _array_element_pointer(pointer, i)
                        ),
                    )
                )
            entries = (
                nested
                if self._is_storable(node)
                else F.concat(
                    build_entries(F.lit(_EMPTY_CONTAINER_JSON[node.stored_type])),
                    nested,
                )
            )
            return F.when(container.isNotNull(), entries).otherwise(fallback)

        rescued = fallback = F.when(
            value.isNotNull() & ~F.is_variant_null(value),
            build_entries(F.to_json(value)),
        )
        if node is not None and node.stored_type in _CONTAINER_TYPES:
            rescued = bind_once(
                value.try_cast(_CONTAINER_TYPES[node.stored_type]), rescue_container
            )
        elif node is not None:
            rescued = F.when(
                cast_json_value(value, node.stored_type).isNull(), fallback
            )
        return F.coalesce(rescued, F.expr(f"CAST(array() AS {_RESCUED_VALUES_TYPE})"))

    def _cells(self, node: Field, value: Column, pointer: Column) -> Column:
        value_arrays = [
            F.array(
                _build_value_struct(
                    pointer,
                    F.lit(self.all.index(node)),
                    F.lit(False),
                    {node.stored_type: value},
                )
            )
        ]
        if node.stored_type == "array":
            (element,) = self.children(node.path)
            value_arrays.append(
                F.flatten(
                    F.transform(
                        value,
                        lambda item, i: self._cells(
                            element, item, _array_element_pointer(pointer, i)
                        ),
                    )
                )
            )
        elif node.stored_type == "struct":
            for child in self._storable(node.path):
                child_pointer = F.concat(
                    pointer, F.lit(_pointer_segment(child.path[-1]))
                )
                value_arrays.append(
                    self._cells(child, value[child.column_name], child_pointer)
                )
        return F.when(value.isNotNull(), F.concat(*value_arrays)).otherwise(F.array())

    def _rescued_cell(self, pointer: Column, json: Column) -> Column:
        def build_case(field_index: int, node: Field) -> tuple[Column, Column]:
            pattern = "".join(
                r"/\d+" if name is None else re.escape(_pointer_segment(name))
                for name in node.path
            )
            is_rescued = json != _EMPTY_CONTAINER_JSON.get(node.stored_type, "")
            return pointer.rlike(rf"\A{pattern}\z"), _build_value_struct(
                pointer, F.lit(field_index), is_rescued, {}
            )

        cases = (
            build_case(field_index, node) for field_index, node in enumerate(self.all)
        )
        base_case = F.when(
            F.lit(False), _build_value_struct(pointer, F.lit(0), F.lit(True), {})
        )
        return reduce(lambda acc, case: acc.when(*case), cases, base_case)


@dataclass(frozen=True)
class EvolvingSchema:
    """A schema made up of the ``declared`` top-level fields, followed by the inferred fields stored at ``location``.

    ``reserved`` names are never assigned to top-level columns. Spark cannot nest types indefinitely, so an object or
    array first seen at ``max_depth`` becomes a string field that holds the entire value as JSON text.
    """

    location: Table
    declared: Mapping[str, str] = field(default_factory=dict)
    reserved: Sequence[str] = ()
    max_depth: int = 32

    def fields(self) -> FieldTree:
        """Return the current fields, both declared and stored."""
        stored = [
            Field(tuple(row.path), *row[1:])
            for row in self._stored.read_or_empty().collect()
        ]
        declared = [
            Field((name,), name, stored_type)
            for name, stored_type in self.declared.items()
        ]
        return FieldTree(
            declared
            + sorted(stored, key=lambda node: (node.added_on, node.column_name))
        )

    def extend(self, lines_df: DataFrame, added_on: date) -> FieldTree:
        """Add the new fields that have a non-null value in ``lines_df`` and return all fields.

        Nothing is written if there are no non-null values. The input is scanned once per nesting level, and only the
        distinct paths and types are collected to the driver.
        """
        fields, table_exists = self.fields(), self.location.exists()
        known_count = len(fields.all)
        objects_df = with_json_object(
            lines_df, "members", F.col("body"), VARIANT_MAP_TYPE
        )
        values_df = objects_df.select(F.explode("members")).select(
            F.array("key").alias("path"), "value"
        )
        observed_types = top_level_types = _collect_json_types(
            _filter_evolution_candidates(values_df, fields)
            if table_exists
            else values_df
        )
        while observed_types:
            fields = FieldTree(
                [*fields.all, *self._new_fields(fields, observed_types, added_on)]
            )
            if not any(
                node.stored_type in _CONTAINER_TYPES and node.path in observed_types
                for node in fields.all
            ):
                break
            values_df = _explode_children(
                _filter_evolution_candidates(values_df, fields)
            )
            observed_types = _collect_json_types(values_df)
        if len(fields.all) > known_count or (top_level_types and not table_exists):
            new_fields = [node._asdict() for node in fields.all[known_count:]]
            arrow_table = pa.Table.from_pylist(
                new_fields, to_arrow_schema(self._stored.schema)
            )
            self._stored.append(
                lines_df.sparkSession.createDataFrame(arrow_table).coalesce(1)
            )
        return self.fields()

    @property
    def _stored(self) -> Table:
        return self.location.with_schema(_FIELD_METADATA_SCHEMA)

    def _new_fields(
        self,
        fields: FieldTree,
        observed_types: Mapping[Path, list[str]],
        added_on: date,
    ) -> Iterable[Field]:
        known_types = {(): "struct"} | {
            node.path: node.stored_type for node in fields.all
        }
        used_names = {(node.path[:-1], node.column_name.lower()) for node in fields.all}
        used_names |= {((), name.lower()) for name in (*self.reserved, RESCUED_COLUMN)}
        for path in sorted(
            observed_types.keys() - known_types.keys(),
            key=lambda path: (path[-1] or "").swapcase(),
        ):
            parent, name = path[:-1], path[-1] or "_"
            if known_types.get(parent) == ("array" if path[-1] is None else "struct"):
                candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
                column_name = next(
                    candidate
                    for candidate in candidates
                    if (parent, candidate.lower()) not in used_names
                )
                used_names.add((parent, column_name.lower()))
                stored_type = infer_narrowest_type(observed_types[path])
                is_too_deep = (
                    stored_type in _CONTAINER_TYPES and len(path) >= self.max_depth
                )
                yield Field(
                    path,
                    column_name,
                    "string" if is_too_deep else stored_type,
                    added_on,
                )


def _filter_evolution_candidates(values_df: DataFrame, fields: FieldTree) -> DataFrame:
    """Drop the values of known top-level scalar fields, since they cannot introduce new fields."""
    scalar_keys = [
        node.path[0]
        for node in fields.children(())
        if node.stored_type not in _CONTAINER_TYPES
    ]
    return values_df.where(~F.col("path")[0].isin(scalar_keys))


def _collect_json_types(values_df: DataFrame) -> dict[Path, list[str]]:
    non_null_df = values_df.where(~F.is_variant_null("value"))
    types_df = non_null_df.groupBy("path").agg(F.collect_set(json_type(F.col("value"))))
    return {tuple(path): type_names for path, type_names in types_df.collect()}


def _explode_children(values_df: DataFrame) -> DataFrame:
    members, elements = (
        F.col("value").try_cast(data_type) for data_type in _CONTAINER_TYPES.values()
    )
    null_key = F.lit(None).cast("string").alias("key")
    element_entries = F.transform(
        elements, lambda value: F.struct(null_key, value.alias("value"))
    )
    children_df = values_df.select(
        "path", F.inline(F.coalesce(F.map_entries(members), element_entries))
    )
    return children_df.select(
        F.array_append("path", F.col("key")).alias("path"), "value"
    )


def _pointer_segment(name: str) -> str:
    return "/" + name.replace("~", "~0").replace("/", "~1")


def _array_element_pointer(pointer: Column, index: Column) -> Column:
    return F.concat(pointer, F.lit("/"), index.cast("string"))


def _build_value_struct(
    pointer: Column,
    field_index: Column,
    is_rescued: Column,
    values_by_type: Mapping[str, Column],
) -> Column:
    value_columns = (
        values_by_type.get(leaf_type, F.lit(None))
        .cast(leaf_type)
        .alias(f"{leaf_type}_value")
        for leaf_type in _LEAF_TYPES
    )
    return F.struct(
        pointer.alias("value_path"),
        field_index.alias("field"),
        is_rescued.alias("is_rescued"),
        *value_columns,
    )
