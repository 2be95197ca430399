"""Naive, record-at-a-time reference implementations used to verify the Spark readers."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from clinlake import Entity
from clinlake.queries.plain_sql import SQL_DIR, load_sql
from tests.comparing import query_rows, read_table_rows

TOMORROW = dt.datetime(2025, 7, 1)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)


def query_shared_sql(data_dir: str, name: str) -> list[dict]:
    """Run one of the shared statements that the plain SQL queries are built from and return its rows."""
    return query_rows(data_dir, load_sql(name, SQL_DIR / "shared"))


def parse_value(text: str | None, data_type: str, allow_iso8601: bool = False):
    """Parse a field as its declared type, raising ValueError if it is not valid for that type."""
    if text is None or data_type == "string":
        return text
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return dt.datetime.fromisoformat(text)
    if (
        data_type == "timestamp_ntz"
        and allow_iso8601
        and re.fullmatch(ISO_TIMESTAMP_PATTERN, text, re.ASCII)
    ):
        timestamp = dt.datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=None) - (
            timestamp.utcoffset() or dt.timedelta(0)
        )
    if data_type == "double" and re.fullmatch(NUMBER_PATTERN, text):
        return float(text)
    if (
        data_type == "int"
        and re.fullmatch("[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    raise ValueError(text)


def read_landing_records(
    data_dir: str, entity: Entity, extensions: tuple[str, ...]
) -> list[dict]:
    records = []
    for file in read_table_rows(data_dir, "landing_files"):
        key = file["object_key"]
        if key.startswith(f"{entity.name}/") and key.lower().endswith(extensions):
            is_csv = key.lower().endswith(".csv")
            records += [
                record | file
                for record in parse_text_records(
                    file["file_text"] or "", is_csv, entity
                )
            ]
    return records


def parse_text_records(text: str, is_csv: bool, entity: Entity) -> list[dict]:
    lines = [line for line in re.split("\r?\n", text.removeprefix("\ufeff")) if line]
    header = lines.pop(0) if lines and is_csv else None
    return [_parse_record(line, header, entity) for line in lines]


def _parse_record(line: str, header: str | None, entity: Entity) -> dict:
    try:
        if header is None:
            raw_values = json.loads(line, parse_int=str, parse_float=str)
        else:
            columns, fields = csv.reader([header, line])
            raw_values = {
                name.strip().lower(): field or None
                for name, field in zip(columns[::-1], fields[::-1], strict=True)
            }
        allow_iso8601 = "iso8601" in entity.time_formats
        return {
            f.name: parse_value(
                raw_values.get(f.name), f.dataType.simpleString(), allow_iso8601
            )
            for f in entity.schema
        }
    except (AttributeError, ValueError):
        return {"corrupt_record": line}


def parse_hl7_timestamp(text: str | None) -> dt.datetime | None:
    if not (
        match := re.fullmatch(
            r"(\d{8}|\d{12}|\d{14})([+-]\d{4})?", text or "", re.ASCII
        )
    ):
        return None
    digits = match[1].ljust(14, "0")
    try:
        local_time = dt.datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
        return local_time - dt.datetime.strptime(match[2] or "+0000", "%z").utcoffset()
    except ValueError:
        return None


def read_ccda_results(data_dir: str) -> list[dict]:
    results = []
    for document in read_table_rows(data_dir, "ccda_documents"):
        try:
            root = _path(
                [minidom.parseString(document["payload"] or "")], "ClinicalDocument"
            )
        except ExpatError:
            continue
        sections = _path(root, "component/structuredBody/component/section")
        sections = [
            section
            for section in sections
            if _get_attribute([section], "code", "code") == "30954-2"
        ]
        for observation_no, observation in enumerate(
            _path(sections, "entry/organizer/component/observation"), 1
        ):
            text = "".join(
                node.data
                for value in _path([observation], "value")[:1]
                for node in value.childNodes
                if isinstance(node, minidom.Text)
            )
            interpretation = _get_attribute([observation], "interpretationCode", "code")
            result = {
                "observation_no": observation_no,
                "result_id": _get_attribute([observation], "id", "extension"),
                "test_id": _get_attribute(
                    [observation.parentNode.parentNode], "id", "extension"
                ),
                "emp_id": _get_attribute(
                    root, "recordTarget/patientRole/id", "extension"
                ),
                "test_name": _get_attribute([observation], "code", "displayName"),
                "loinc_code": _get_attribute([observation], "code", "code"),
                "result_date": parse_hl7_timestamp(
                    _get_attribute([observation], "effectiveTime", "value")
                ),
                "result_status": {"N": "Normal", None: "Pending"}.get(
                    interpretation, "Abnormal"
                ),
                "result_value": _get_attribute([observation], "value", "value")
                or text.strip()
                or None,
                "units": _get_attribute([observation], "value", "unit"),
            }
            results.append(document | result)
    return results


def _path(nodes: list, path: str) -> list:
    for name in path.split("/"):
        nodes = [
            child
            for node in nodes
            for child in node.childNodes
            if child.localName == name
        ]
    return nodes


def _get_attribute(nodes: list, path: str, name: str) -> str | None:
    matches = _path(nodes, path)
    return matches[0].getAttribute(name).strip() or None if matches else None
