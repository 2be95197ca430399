"""Check queries with no exact SQL equivalent against a Python reference implementation or their error bounds."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from clinlake.queries import (
    batch,
    ingestion,
    interop,
    orders,
    privacy,
    quality,
    skew,
    workforce,
)
from clinlake.queries.dataset import HEALTH_RECORDS
from tests import brute_force
from tests.brute_force import TOMORROW, query_shared_sql
from tests.comparing import assert_rows_are, rows, read_table_rows


def test_json_lines(setup, contracts):
    expected = brute_force.read_landing_records(
        setup[1], contracts["lab_results"], (".json",)
    )
    assert_rows_are(ingestion.scan_json(*setup), expected)


def test_bronze_contains_all_records(setup, contracts):
    records_by_entity_date = defaultdict(list)
    for name in HEALTH_RECORDS:
        for record in brute_force.read_landing_records(
            setup[1], contracts[name], (".csv", ".json")
        ):
            records_by_entity_date[name, record["last_modified"].date()].append(record)
    expected = [
        (
            *key,
            len({r["object_key"] for r in records}),
            len(records),
            sum("corrupt_record" in r for r in records),
        )
        for key, records in records_by_entity_date.items()
    ]
    assert rows(ingestion.raw_to_bronze(*setup)) == sorted(expected)


def test_first_failing_rule_determines_record_outcome(setup, contracts):
    outcome_counts, valid = Counter(), {}

    def get_failure_reason(name, record):
        entity = contracts[name]
        if "corrupt_record" in record:
            return "CORRUPT_RECORD"
        if (record[entity.dates[0]] or TOMORROW) >= TOMORROW:
            return "TEMPORAL_VIOLATION"
        if missing := [column for column in entity.mandatory if record[column] is None]:
            return f"MISSING_{missing[0]}"
        if name == "test_master" and record["status"] not in (
            "Ordered",
            "In Progress",
            "Completed",
            "Cancelled",
        ):
            return "INVALID_DOMAIN_status"
        if (
            name in ("test_master", "survey_master")
            and record["emp_id"] not in valid["employee_master"]
        ):
            return "ORPHAN_KEY_emp_id"
        if name == "test_master" and record["status"] == (
            "Cancelled" if get_results(record) else "Completed"
        ):
            return "LIFECYCLE_ERROR"
        return "DUPLICATE_KEY" if record[entity.keys[0]] in valid[name] else None

    def get_results(test):
        return [
            result
            for result in valid["lab_results"].values()
            if result["test_id"] == test["test_id"]
        ]

    for name in (
        "employee_master",
        "lab_results",
        "test_master",
        "survey_master",
        "incident_master",
    ):
        sort_by, valid[name] = [
            "last_modified",
            *contracts[name].columns,
            "object_key",
        ], {}
        records = brute_force.read_landing_records(
            setup[1], contracts[name], (".csv", ".json")
        )
        for record in sorted(
            records,
            key=lambda r: [(r.get(c) is not None, r.get(c)) for c in sort_by],
            reverse=True,
        ):
            if not (reason := get_failure_reason(name, record)):
                valid[name][record[contracts[name].keys[0]]] = record
            outcome_counts[name, record["object_key"], reason or "VALID"] += 1

    facts = Counter()
    for test in valid["test_master"].values():
        for result in get_results(test) or [{"object_key": None}]:
            facts.update(
                (r["object_key"], "VALID")
                for r in (test, result, valid["employee_master"][test["emp_id"]])
            )
    assert facts
    assert rows(batch.landing_to_gold(*setup)) == sorted(
        (*key, n, facts[key[1:]]) for key, n in outcome_counts.items()
    )


def test_ccda_documents(setup):
    assert_rows_are(
        interop.ccda_results(*setup), brute_force.read_ccda_results(setup[1])
    )


def test_selects_result_from_highest_priority_source(setup):
    feeds = {
        "CCDA": (
            brute_force.read_ccda_results(setup[1]),
            ["received_ts", "document_id", "observation_no"],
        ),
        "HL7": (
            query_shared_sql(setup[1], "hl7_results"),
            ["received_ts", "message_id", "obx_no"],
        ),
        "TABLE": (query_shared_sql(setup[1], "silver_results"), []),
    }
    expected, sources = {}, defaultdict(set)
    for source, (results, sort_by) in feeds.items():
        for result in sorted(
            results, key=lambda row: [row[column] for column in sort_by]
        ):
            if (key := result["result_id"]) is not None and (
                result["result_date"] or TOMORROW
            ) < TOMORROW:
                sources[key].add(source)
                expected[key] = {
                    **result,
                    "source_name": source,
                    "source_count": len(sources[key]),
                }
    assert_rows_are(interop.lab_results_all_sources(*setup), list(expected.values()))


def prune_empty_values(node):
    if isinstance(node, dict):
        return {
            name: pruned
            for name, value in node.items()
            if (pruned := prune_empty_values(value)) is not None
        } or None
    if isinstance(node, list):
        return [
            pruned
            for value in node
            if (pruned := prune_empty_values(value)) is not None
        ] or None
    return None if node == "" else node


def test_fhir_resources(setup):
    expected = {}
    for result in query_shared_sql(setup[1], "numeric_results"):
        name, code, units, number = (
            result[column] for column in ("test_name", "loinc_code", "units", "number")
        )
        coding = {
            "system": "http://loinc.org",
            "code": "UNK" if code is None else code,
            "display": name,
        }
        quantity = {
            "value": number,
            "unit": "unit" if units is None else units,
            "system": "http://unitsofmeasure.org",
        }
        resource = {
            "resourceType": "Observation",
            "id": result["result_id"],
            "status": (
                "final"
                if (result["result_status"] or "").lower() in ("normal", "abnormal")
                else "preliminary"
            ),
            "code": {"text": name, "coding": [coding]},
            "subject": {
                "reference": result["emp_id"] and f"Patient/{result['emp_id']}"
            },
            "effectiveDateTime": f"{result['result_date']:%Y-%m-%dT%H:%M:%SZ}",
            "interpretation": [{"text": result["result_status"]}],
            **(
                {"valueString": result["result_value"]}
                if number is None
                else {"valueQuantity": quantity}
            ),
        }
        expected[result["result_id"] or None] = prune_empty_values(resource)

    actual = interop.fhir_json(*setup).collect()
    assert len(actual) == len(expected)
    for row in actual:
        resource = json.loads(row.resource)
        assert resource == expected[row.id]
        assert row.coding_code == resource["code"]["coding"][0].get("code")
        assert row.subject_reference == resource.get("subject", {}).get("reference")
        assert row.quantity_value == resource.get("valueQuantity", {}).get("value")
        assert (row.status, row.effective_date_time) == (
            resource["status"],
            resource["effectiveDateTime"],
        )
        assert row.value_string == resource.get("valueString")


def test_redaction(setup):
    expected = []
    for row in query_shared_sql(setup[1], "free_texts"):
        text, emails = re.subn(
            r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)",
            r"***\1",
            row["text"] or "",
        )
        text, ssns = re.subn(
            r"(?<!\d)\d{3}-\d\d-(\d{4})(?!\d)", r"***-**-\1", text, flags=re.ASCII
        )
        text, phones = re.subn(
            r"(?<!\d)(\d{3}-|\(\d{3}\) )\d{3}-(\d{4})(?!\d)",
            r"***-***-\2",
            text,
            flags=re.ASCII,
        )
        if emails or ssns or phones:
            expected.append(
                {
                    **row,
                    "redacted_text": text,
                    "emails": emails,
                    "ssns": ssns,
                    "phones": phones,
                }
            )
    assert_rows_are(privacy.phi_text_redaction(*setup), expected)


def test_answer_counts(setup):
    answer_counts = Counter()
    response_counts = Counter()
    for survey in query_shared_sql(setup[1], "silver_surveys"):
        try:
            responses = json.loads(survey["answers_raw"] or "").items()
        except (AttributeError, ValueError):
            continue
        for question, value in responses:
            values = value if isinstance(value, list) else [value]
            answers = {
                str(answer).strip(" ").lower()
                for answer in values
                if answer is not None
            } - {""}
            response_counts[survey["survey_name"], question] += bool(answers)
            answer_counts.update(
                (survey["survey_name"], question, answer) for answer in answers
            )
    expected = {
        (*key, count, count / response_counts[key[:2]])
        for key, count in answer_counts.items()
    }
    assert Counter(rows(workforce.survey_answer_counts(*setup))) == Counter(expected)


def test_deduplication_keeps_one_source_row_per_business_key(setup):
    result = quality.dedup_business_keys(*setup)
    source_rows = {
        tuple(row[column] for column in result.columns)
        for row in read_table_rows(setup[1], "lab_results")
    }
    deduplicated_rows = rows(result)
    assert set(deduplicated_rows) <= source_rows
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        {row[:2] for row in source_rows}
    )


def test_quarantine_unions_records_with_different_schemas(setup, contracts):
    expected = [
        {**row, "entity": name, "quarantine_reason": "TEMPORAL_VIOLATION"}
        for name in HEALTH_RECORDS[1:]
        for row in read_table_rows(setup[1], name)
        if (row[contracts[name].dates[0]] or TOMORROW) >= TOMORROW
    ]
    quarantine_df = quality.quarantine_union(*setup)
    assert_rows_are(quarantine_df.drop("quarantine_ts"), expected)
    [(quarantine_ts,)] = rows(quarantine_df.select("quarantine_ts").distinct())
    assert abs(
        quarantine_ts - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ) < dt.timedelta(minutes=30)


def test_hot_key_estimates_are_within_error_bounds(setup):
    estimates = {row[:3]: row[3:] for row in rows(skew.approx_hot_keys(*setup))}
    for table, column in skew.JOIN_KEYS:
        counts = Counter(
            str(row[column])
            for row in read_table_rows(setup[1], table)
            if row[column] is not None
        )
        total = counts.total()
        for value, count in counts.items():
            if estimate := estimates.pop((table, column, value), None):
                assert count >= 0.005 * total
                assert (
                    abs(estimate[0] - count) <= 0.005 * total and estimate[1] == total
                )
            else:
                assert count < 0.01 * total
    assert not estimates


def test_distinct_count_estimates_are_within_error_bounds(setup):
    groups = defaultdict(list)
    for test in read_table_rows(setup[1], "test_master"):
        if test["emp_id"] is not None and (test["order_date"] or TOMORROW) < TOMORROW:
            provider = test["provider_name"]
            month = test["order_date"].date().replace(day=1)
            for group in [(0, provider, month), (1, provider, None), (2, None, None)]:
                groups[group].append(test["emp_id"])
    estimates = rows(orders.approx_tested_employees(*setup))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for *group, row_count, approx_employee_count in estimates:
        emp_ids = groups[tuple(group)]
        assert row_count == len(emp_ids)
        assert abs(approx_employee_count - len(set(emp_ids))) <= max(
            0.05 * len(set(emp_ids)), 2
        )
