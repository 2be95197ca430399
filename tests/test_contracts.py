"""Test that contracts and run settings are validated before any data is read."""

import datetime as dt

import pytest

from clinlake import Run
from clinlake.contracts import ContractError, parse_contracts


def build_contract_config(**overrides):
    return {
        "entities": {
            "visits": {
                "columns": {"id": "string", "cost": "decimal(8,2)"},
                "keys": ["id"],
                **overrides,
            }
        }
    }


def test_schema_preserves_declared_column_order_and_types():
    assert (
        parse_contracts(build_contract_config())["visits"].schema.simpleString()
        == "struct<id:string,cost:decimal(8,2)>"
    )


@pytest.mark.parametrize(
    "changes, complaint",
    [
        ({"columns": {"id": "strnig"}}, "unknown type"),
        ({"keys": []}, "no business key"),
        ({"mandatory": ["price"]}, "undeclared columns"),
        ({"protected": ["id"]}, "cannot be protected"),
        ({"format": "xlsx"}, "format"),
        ({"compression": ["zip"]}, "compression"),
        ({"time_formats": "iso8601"}, "time_formats"),
        ({"protcted": ["cost"]}, "malformed"),
        (
            {"links": [{"column": "id", "parent": "people", "parent_key": "id"}]},
            "no contract for 'people'",
        ),
        (
            {"links": [{"column": "id", "parent": "visits", "parent_key": "no"}]},
            "undeclared column visits.no",
        ),
    ],
)
def test_rejects_invalid_contracts(changes, complaint):
    with pytest.raises(ContractError, match=complaint):
        parse_contracts(build_contract_config(**changes))


def test_dependency_order_puts_parents_before_children(contracts):
    groups = contracts.in_dependency_order(
        ["test_master", "survey_master", "lab_results", "employee_master"]
    )
    assert [[entity.name for entity in group] for group in groups] == [
        ["employee_master", "lab_results"],
        ["survey_master", "test_master"],
    ]


def test_rejects_cyclic_enforced_foreign_keys():
    contracts = parse_contracts(
        build_contract_config(
            links=[{"column": "id", "parent": "visits", "parent_key": "id"}]
        )
    )
    with pytest.raises(ContractError, match="cycle"):
        contracts.in_dependency_order(["visits"])


def test_verbose_and_compact_configs_are_equivalent():
    visits = {
        "source_format": "json",
        "raw_path": "raw/visits/",
        "target_silver": "clean/visits",
        "business_keys": ["id"],
        "schema": [
            {"name": "id", "type": "string"},
            {"name": "cost", "type": "decimal(8,2)", "phi_mask": True},
        ],
        "dq_rules": {"mandatory_columns": ["id"], "valid_domains": {"id": ["a"]}},
    }
    marts = {
        "fact_test_order": {"overdue_days_threshold": 3},
        "health_summary": {"target_path": "kpis"},
    }
    verbose_config = {"datasets": {"visits": visits}, "gold_marts": marts}
    rules = {"mandatory": ["id"], "domains": [{"column": "id", "values": ["a"]}]}
    compact_config = build_contract_config(
        format="json",
        folder="raw/visits",
        silver_path="clean/visits",
        protected=["cost"],
        **rules
    )
    compact_config |= {
        "overdue_days": 3,
        "gold": {"health_summary_output": {"path": "kpis"}},
    }
    assert parse_contracts(verbose_config) == parse_contracts(compact_config)


def test_run_requires_salt_and_omits_it_from_repr():
    with pytest.raises(ValueError, match="salt"):
        Run(dt.date(2025, 1, 1), "")
    assert "pepper" not in repr(Run(dt.date(2025, 1, 1), "pepper"))


def test_run_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder name"):
        Run(dt.date(2025, 1, 1), "pepper", "../silver")
