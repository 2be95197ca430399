"""Entity contracts: the declared schema, keys, protected columns and data quality rules of each table.

Schemas are never inferred from data. See ``contracts.yaml`` in this package for the default
entities and an example of the file format.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter
from importlib.resources import files
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clinlake.functions.text import DEFAULT_TIMESTAMP_FORMAT

# Use TimestampNTZ so that dates do not depend on the session time zone.
TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}
FORMATS = ("csv", "json", "parquet")
COLUMN_BINDINGS = ("name", "position")
GZIP = "gzip"
OVERDUE_DAYS = 7
MAX_TURNAROUND_DAYS = 30
FACT, SUMMARY, OBSERVATIONS = GOLD_TABLES = (
    "fact_test_order",
    "health_summary_output",
    "fhir_observations",
)
GOLD_PARTITIONS = {FACT: ["order_dt"], SUMMARY: ["report_date"], OBSERVATIONS: []}


class ContractError(ValueError):
    """Raised when a contract is invalid or a table is missing a required column."""


@dataclass(frozen=True)
class Domain:
    """The allowed values for a categorical column."""

    column: str
    values: Sequence[str]
    enforced: bool = True


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. The column is nullable only if ``optional`` is set."""

    column: str
    parent: str
    parent_key: str
    optional: bool = False
    enforced: bool = True


@dataclass(frozen=True)
class LifecycleRule:
    """Defines which order status requires a dated row in the ``results`` entity, and which forbids one."""

    results: str
    key: str = "test_id"
    result_date: str = "result_date"
    status: str = "status"
    needs_result: str = "completed"
    forbids_result: str = "cancelled"


@dataclass(frozen=True)
class Entity:
    """The data contract for one table.

    ``compression`` may include ``gzip``. Each entry in ``time_formats`` is ``iso8601`` or a Spark datetime pattern.
    ``silver_path`` is absolute or relative to the lake root.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    folder: str
    format: str = "csv"
    bind_by: str = "name"
    compression: Sequence[str] = ()
    time_formats: Sequence[str] = (DEFAULT_TIMESTAMP_FORMAT,)
    protected: Sequence[str] = ()
    free_text: str | None = None
    silver_path: str | None = None
    partition_by: Sequence[str] = ()
    dates: Sequence[str] = ()
    mandatory: Sequence[str] = ()
    domains: Sequence[Domain] = ()
    links: Sequence[ForeignKey] = ()
    lifecycle: LifecycleRule | None = None

    def __post_init__(self) -> None:
        if not self.keys:
            raise ContractError(f"{self.name} declares no business key")
        if self.format not in FORMATS:
            raise ContractError(
                f"{self.name}: format {self.format!r} is not one of {FORMATS}"
            )
        if self.bind_by not in COLUMN_BINDINGS:
            raise ContractError(
                f"{self.name}: bind_by {self.bind_by!r} is not one of {COLUMN_BINDINGS}"
            )
        if set(self.compression) - {GZIP}:
            raise ContractError(
                f"{self.name}: compression must be a list, and can only name {GZIP}"
            )
        if not self.time_formats or isinstance(self.time_formats, str):
            raise ContractError(
                f"{self.name}: time_formats must be a list of at least one format"
            )
        if set(self.protected) & {*self.keys, *self.partition_by}:
            raise ContractError(
                f"{self.name}: a key or partition column cannot be protected"
            )
        if unknown_columns := sorted(self._columns_in_rules() - set(self.columns)):
            raise ContractError(
                f"{self.name}: rules name undeclared columns {unknown_columns}"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def prerequisites(self) -> set[str]:
        """The upstream entities whose silver tables the enforced rules depend on."""
        parents = {fk.parent for fk in self.links if fk.enforced}
        return parents | {self.lifecycle.results} if self.lifecycle else parents

    def _columns_in_rules(self) -> set[str]:
        referenced_columns = {
            *self.keys,
            *self.protected,
            *self.partition_by,
            *self.dates,
            *self.mandatory,
        }
        referenced_columns |= {rule.column for rule in (*self.domains, *self.links)}
        if self.free_text:
            referenced_columns.add(self.free_text)
        if self.lifecycle:
            referenced_columns |= {self.lifecycle.key, self.lifecycle.status}
        return referenced_columns


@dataclass(frozen=True)
class GoldTable:
    """The path (absolute or relative to the lake root) and partition columns of a gold table."""

    path: str | None = None
    partition_by: Sequence[str] | None = None


@dataclass(frozen=True)
class Contracts:
    """All entity contracts for a lake, plus the thresholds and layout of its gold tables."""

    entities: Mapping[str, Entity]
    overdue_days: int = OVERDUE_DAYS
    max_turnaround_days: int = MAX_TURNAROUND_DAYS
    gold: Mapping[str, GoldTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := sorted(self.gold.keys() - set(GOLD_TABLES)):
            raise ContractError(
                f"{unknown_tables} are not among the gold tables {GOLD_TABLES}"
            )
        for entity in self.entities.values():
            references = [(fk.parent, fk.parent_key) for fk in entity.links]
            if lifecycle := entity.lifecycle:
                references += [
                    (lifecycle.results, lifecycle.key),
                    (lifecycle.results, lifecycle.result_date),
                ]
            for table, column in references:
                if column not in self[table].columns:
                    raise ContractError(
                        f"{entity.name} refers to the undeclared column {table}.{column}"
                    )

    def __getitem__(self, name: str) -> Entity:
        if name not in self.entities:
            raise ContractError(f"no contract for {name!r}")
        return self.entities[name]

    def gold_partitions(self, name: str) -> Sequence[str]:
        partition_columns = self.gold.get(name, GoldTable()).partition_by
        return GOLD_PARTITIONS[name] if partition_columns is None else partition_columns

    def in_dependency_order(self, names: Iterable[str]) -> list[list[Entity]]:
        """Topologically sort the named entities into groups that depend only on earlier groups."""
        names = set(names)
        sorter = TopologicalSorter(
            {name: self[name].prerequisites & names for name in names}
        )
        try:
            sorter.prepare()
        except CycleError as error:
            raise ContractError(
                f"enforced rules form a cycle: {error.args[1]}"
            ) from error
        groups = []
        while ready := sorter.get_ready():
            groups.append([self[name] for name in sorted(ready)])
            sorter.done(*ready)
        return groups


def load_contracts(path: str | Path | None = None) -> Contracts:
    """Load a YAML contract file, or the default contracts if no path is given."""
    source = Path(path) if path else files("clinlake") / "contracts.yaml"
    return parse_contracts(yaml.safe_load(source.read_text(encoding="utf-8")))


def parse_contracts(config: Mapping[str, Any]) -> Contracts:
    """Build and validate contracts from a parsed config. Unknown types or keys raise ``ContractError``."""
    try:
        settings = dict(
            _from_dataset_layout(config) if "datasets" in config else config
        )
        entities = {
            name: _entity(name, **spec)
            for name, spec in settings.pop("entities").items()
        }
        gold = {
            name: GoldTable(**spec) for name, spec in settings.pop("gold", {}).items()
        }
        return Contracts(entities, gold=gold, **settings)
    except (AttributeError, KeyError, TypeError) as error:
        raise ContractError(f"malformed contract file: {error}") from error


def _entity(
    name, columns, folder=None, domains=(), links=(), lifecycle=None, **settings
) -> Entity:
    return Entity(
        name=name,
        schema=StructType(
            [
                StructField(column, _parse_data_type(dtype))
                for column, dtype in columns.items()
            ]
        ),
        folder=(folder or name).strip("/"),
        domains=[Domain(**domain) for domain in domains],
        links=[ForeignKey(**fk) for fk in links],
        lifecycle=LifecycleRule(**lifecycle) if lifecycle else None,
        **settings,
    )


def _parse_data_type(name: str) -> DataType:
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    if name not in TYPES:
        raise ContractError(
            f"unknown type {name!r}; use decimal(p,s) or one of {', '.join(TYPES)}"
        )
    return TYPES[name]


def _from_dataset_layout(config: Mapping[str, Any]) -> dict[str, Any]:
    """Convert the verbose config format (a ``datasets`` section, one mapping per column) to the standard format."""
    entities = {}
    for name, spec in config["datasets"].items():
        rules = spec.get("dq_rules") or {}
        entities[name] = {
            "columns": {column["name"]: column["type"] for column in spec["schema"]},
            "keys": spec["business_keys"],
            "folder": spec.get("raw_path"),
            "format": spec.get("source_format", "csv"),
            "protected": [
                column["name"] for column in spec["schema"] if column.get("phi_mask")
            ],
            "silver_path": spec.get("target_silver"),
            "partition_by": spec.get("partition_by", ()),
            "dates": rules.get("temporal_checks", ()),
            "mandatory": rules.get("mandatory_columns", ()),
            "domains": [
                {"column": c, "values": v}
                for c, v in rules.get("valid_domains", {}).items()
            ],
        }
        if fk := rules.get("referential_integrity"):
            entities[name]["links"] = [
                {
                    "column": fk["foreign_key"],
                    "parent": fk["parent_table"],
                    "parent_key": fk["parent_key"],
                }
            ]
    marts, gold = config.get("gold_marts", {}), {}
    for name, spec in marts.items():
        if spec.keys() & {"target_path", "partition_by"}:
            layout = {
                "path": spec.get("target_path"),
                "partition_by": spec.get("partition_by"),
            }
            gold[SUMMARY if name == "health_summary" else name] = layout
    fact_spec = marts.get(FACT, {})
    return {
        "entities": entities,
        "gold": gold,
        "overdue_days": fact_spec.get("overdue_days_threshold", OVERDUE_DAYS),
        "max_turnaround_days": fact_spec.get(
            "tat_upper_bound_days", MAX_TURNAROUND_DAYS
        ),
    }
