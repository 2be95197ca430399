"""Generate small edge-case tables that are far dirtier than real data.

Values are drawn from short lists, so ties, nulls, duplicates and boundary cases occur in every combination.
Most key columns are skewed, with one value in a third of the rows. All names, identifiers and corrupt
payloads are synthetic.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clinlake import load_contracts

TIMES = [
    None,
    dt.datetime(1970, 1, 1),
    dt.datetime(2024, 12, 30, 12),
    dt.datetime(2025, 3, 9, 2, 30),
    dt.datetime(2025, 6, 22, 23, 59, 59),
    dt.datetime(2025, 6, 23),
    dt.datetime(2025, 6, 30, 23, 59, 59),
    dt.datetime(2025, 7, 1),
    dt.datetime(2052, 1, 1),
    *[
        dt.datetime(2025, 2, 27, 23, 59) + dt.timedelta(hours=84 * step)
        for step in range(36)
    ],
]
LOAD_TIMESTAMPS = [
    dt.datetime(2025, 2, 20) + dt.timedelta(hours=390 * step) for step in range(9)
]
NAMES = [
    "Ana Lee",
    " ana  LEE ",
    "Anna Lee",
    "Ana Le",
    "Ána Lee",
    "Naa Lee",
    "o'neil-ro 𝒳",
    "o'neil-ro x",
    "",
    None,
]
SSNS = [
    "900-11-2222",
    "900112222",
    " 900 33 4444",
    "000-00-0000",
    "12",
    "٩٠٠-١١-٢٢٢٢",
    "",
    None,
]
EMAILS = [
    "a.b@staff.example",
    " A.B@Staff.Example ",
    "c@mail.example",
    "two@at@x.example",
    "@x.example",
    "",
    None,
]
PHONES = ["+1 (555) 010-0001", "555-010-0001", "555-0102", "911", "", None]
STATUSES = [
    "Ordered",
    "In Progress",
    "Completed",
    "Completed",
    "Cancelled",
    "completed",
    " Ordered",
    "a/b=c",
    "",
    None,
]
FINDINGS = ["Normal", "Abnormal", "ABNORMAL", "Abnormal ", "Pending", "", None]
VALUES = [
    "1.5",
    " 12 ",
    "-.5",
    "5.",
    "1e3",
    "1e999",
    "NaN",
    "1d",
    "<0.5",
    "7,4",
    "DETECTED",
    "",
    None,
]
UNITS = ["mg/dL", "mg/dL", " MG/L ", "µmol/L", "IU/L", "furlongs", "", None]
NOTES = [
    "ssn 900-11-2222, again 900-33-4444\nmail A.B@staff.example.",
    "1900-11-2222 900-11-22229 000-00-0000 (555) 010-0001 555-010-0001x 1555-010-0001",
    "c@mail.example+d@mail.example 900-11-2222@mail.example a@b a@@c.example",
    'said "fine", twice',
    "",
    None,
]
ANSWERS = [
    '{"smokes": "No ", "hours": 7, "tired": true, "pain": ["Back", "back", null, "", 3]}',
    '{"smokes": "n\\u006f", "Smokes": null, "pain": [], "note": "mail c@mail.example"}',
    ' {"hours": 12345678901234567890, "tired": false, "pain": "[\\"neck\\"]"} ',
    '{"smokes": "yes"} trailing',
    '{"smokes": "ye',
    "{'smokes': 'yes'}",
    '[{"smokes": "yes"}]',
    "",
    None,
]
HL7_TIMES = [
    "20250301",
    "202503011230",
    "20250309023000",
    "20250630235959-0130",
    "20250402+0200",
    "20250405101500",
]
BAD_HL7_TIMES = [
    "20250230",
    "2025030112",
    "20250301240000",
    "20250301120060",
    "202503011200+01",
    " 20250301",
    "",
]
HL7_ESCAPED_VALUES = [
    "a\\F\\b",
    "\\E\\F\\",
    "\\E\\\\S\\",
    "\\R\\F\\T\\",
    "\\X\\",
    "1~2",
    "x^y",
    " 5 ",
    "",
]


class EdgeCaseGenerator:
    """Generates random rows, files and messages from a fixed seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.contracts = load_contracts()

    def pick(self, *choices):
        return self.random.choice(choices)

    def key(self, prefix: str, cardinality: int) -> str | None:
        if self.random.random() < 0.06:
            return self.pick(
                None, None, "", f"{prefix}1 ", f"{prefix.lower()}1", f"{prefix}é"
            )
        return prefix + str(
            self.pick(
                0,
                self.random.randrange(cardinality),
                self.random.randrange(cardinality),
            )
        )

    def record(self, entity: str) -> dict:
        pick = self.pick
        suffix = self.random.randrange(120)
        start_date = dt.date(2025, 1, 1) + dt.timedelta(
            days=2 * self.random.randrange(93)
        )
        values = {
            "emp_id": self.key("E", 70 if entity == "employee_master" else 80),
            "test_id": self.key("T", 150),
            "result_id": self.key("R", 400),
            "survey_id": self.key("S", 150),
            "incident_id": self.key("I", 150),
            "claim_id": self.key("C", 500),
            "supervisor": self.key("E", 72),
            "witness_emp_id": pick(None, self.key("E", 80)),
            "emp_name": pick(*NAMES),
            "ssn": pick(*SSNS, f"900-55-{suffix:04}"),
            "email": pick(*EMAILS, f"u{suffix}@mail.example"),
            "phone_number": pick(*PHONES, f"555-011-{suffix:04}"),
            "active": pick("Active", " active ", "Inactive", "", None),
            "city": pick("Elm Bay", " elm  bay", "Örn", "", None),
            "statecode": pick("TX", " tx", "CA", "Tex", "", None),
            "zipcode": pick("75001", "75002-1", "750", "95101", None),
            "test_name": pick("Lipids", "lipids", "Iron, total", "", None),
            "provider_name": pick("North", "North", 'The "South"', "", None),
            "status": pick(*STATUSES),
            "amount": pick(10.25, -3.0, 0.0, 1e6, None),
            "quantity": pick(1, 1, 2, 0, None),
            "loinc_code": pick("1-1", "1-1", "2-2", "", None),
            "result_status": pick(*FINDINGS),
            "result_value": pick(*VALUES, "0.1", "90"),
            "units": pick(*UNITS),
            "comments": pick(*NOTES),
            "description": pick(*NOTES),
            "answers_raw": pick(*ANSWERS),
            "severity_level": pick("Low", " HIGH ", "Critical", None),
            "provider_id": pick(1, 1, 2, 3, 99, None),
            "claim_type": pick("Inpatient", "Inpatient", "inpatient", "Pharmacy", None),
            "diagnosis_code": pick("A01.1", "a011", " B2 ", "Z9", ".", None),
            "procedure_code": pick("P1", "P1", "P2", "", None),
            "service_start": pick(*[start_date] * 9, None),
            "service_end": pick(
                *[start_date + dt.timedelta(days=days) for days in (-1, 0, 2, 2, 9)],
                None,
            ),
            "billed_amount": pick(
                *map(
                    Decimal,
                    ["10.00", "10.00", "9.99", "10.00", "30.00", "30.01", "-5.00"],
                ),
                None,
            ),
            "paid_amount": pick(Decimal("7.77"), Decimal("-1.10"), None),
            "fraud_label": pick(0, 1, 7, None),
        }
        return {
            name: (
                values[name]
                if name in values
                else pick(*TIMES) if name.endswith("_date") else pick("a", "b", None)
            )
            for name in self.contracts[entity].columns
        }

    def bronze(self, entity: str, num_rows: int) -> pa.Table:
        batch_ids = [
            self.random.randrange(len(LOAD_TIMESTAMPS)) for _ in range(num_rows)
        ]
        rows = [
            {
                **self.record(entity),
                "batch_id": batch_id,
                "ingest_ts": LOAD_TIMESTAMPS[batch_id],
            }
            for batch_id in batch_ids
        ]
        audit_fields = [
            pa.field("batch_id", pa.int64()),
            pa.field("ingest_ts", pa.timestamp("us")),
        ]
        schema = pa.schema(
            [*to_arrow_schema(self.contracts[entity].schema), *audit_fields]
        )
        return pa.Table.from_pylist(rows + rows[::10], schema)

    def csv_file(self, entity: str) -> str:
        columns = self.contracts[entity].columns
        columns = self.pick(
            columns,
            columns,
            columns,
            columns[::-1],
            columns[1:],
            columns[:-1],
            [*columns, "extra", columns[1], "extra"],
        )
        lines = [
            ",".join(
                self.pick(name, name, f" {name.upper()} ", f'"{name}"')
                for name in columns
            )
        ]
        for _ in range(self.pick(0, 3, 12)):
            record = self.record(entity)
            fields = [
                "" if record.get(name) is None else str(record[name]).replace("\n", " ")
                for name in columns
            ]
            malformed_value = self.pick(
                "2025-02-30 00:00:00",
                "2025-03-01",
                " 1",
                "1.5",
                "2147483648",
                "NaN",
                '"',
                ",",
            )
            fields[self.random.randrange(len(fields))] = self.pick(
                malformed_value, "", fields[0]
            )
            buffer = io.StringIO()
            quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            fields = self.pick(*[fields] * 9, fields[1:], fields * 2)
            csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
            lines += self.pick([buffer.getvalue()], ["", buffer.getvalue()])
        line_ending = self.pick("\n", "\r\n")
        return (
            self.pick("", "\N{BYTE ORDER MARK}", line_ending)
            + line_ending.join(lines)
            + self.pick("", line_ending)
        )

    def json_file(self, entity: str) -> str:
        lines = []
        for _ in range(self.pick(1, 15)):
            overrides = self.pick(
                {},
                {},
                {"extra": [1, {}]},
                {"result_date": "2025-03-01T00:00:00"},
                {"EMP_ID": "x"},
            )
            line = json.dumps(
                self.record(entity) | overrides,
                default=str,
                ensure_ascii=self.pick(True, False),
            )
            edge_cases = [
                line[:-9],
                f"[{line}]",
                line + line,
                f" {line} ",
                "{}",
                "null",
                " ",
                "",
            ]
            lines.append(self.pick(*[line] * 9, *edge_cases))
        return self.pick("\n", "\r\n").join(lines)

    def landing_files(self) -> pa.Table:
        rows = []
        for file_index in range(160):
            entity = self.pick(
                *self.contracts.entities,
                "test_master",
                "test_master",
                "lab_results",
                "lab_results",
            )
            filename = self.pick(
                *["a.csv"] * 6,
                "a b.CSV",
                "a.json",
                "a.JSON",
                "a.csv.gz",
                ".csv",
                "a.hl7",
                "_SUCCESS",
            )
            text = (
                self.json_file(entity)
                if "json" in filename.lower()
                else self.csv_file(entity)
            )
            text, error = self.pick(
                *[(text, None)] * 12,
                ("", None),
                (None, None),
                (None, "404"),
                (None, "403"),
            )
            rows.append(
                {
                    "object_key": f"{entity}/{file_index}/{filename}",
                    "size_bytes": (
                        self.pick(31, 32) if text is None else len(text.encode())
                    ),
                    "last_modified": self.pick(*LOAD_TIMESTAMPS),
                    "content_type": self.pick("text/csv", None),
                    "storage_error": error,
                    "file_text": text,
                }
            )
        return pa.Table.from_pylist(rows)

    def landing_events(self, object_keys: list[str]) -> pa.Table:
        rows = [
            {
                "event_id": event_id,
                "event_ts": self.pick(*LOAD_TIMESTAMPS),
                "bucket_name": self.pick(*["landing"] * 5, "other", "", None),
                "object_key": self.pick(
                    *[object_keys[0], *self.random.sample(object_keys, 2)] * 5,
                    "gone.csv",
                    "",
                    None,
                ),
            }
            for event_id in range(400)
        ]
        return pa.Table.from_pylist(rows + rows[::10])

    def hl7_message(self) -> str | None:
        pick = self.pick

        def build_segment(name: str, fields: dict[int, str | None]) -> str:
            return "|".join(
                [
                    name,
                    *[
                        fields.get(position) or ""
                        for position in range(1, max(fields) + 1)
                    ],
                ]
            )

        def pick_timestamp() -> str:
            return pick(*HL7_TIMES * 4, *BAD_HL7_TIMES)

        def build_observation() -> str:
            result_fields = {
                3: "1-1^Iron",
                5: pick(*VALUES, *HL7_ESCAPED_VALUES),
                6: pick(*UNITS),
                8: pick("N", "H", "n", "", "~H"),
            }
            return build_segment(
                "OBX",
                result_fields
                | {
                    11: pick("F", "F", "C", "P", ""),
                    14: pick_timestamp(),
                    21: self.key("R", 450),
                },
            )

        adt_types = [
            "ADT",
            *[f"ADT^A0{event}^X" for event in "111233"],
            pick("ADT^A11", ""),
        ]
        message_type = pick(*["ORU^R01"] * 4, "ORU", "ORUX", "oru", *adt_types)
        header = build_segment(
            "MSH",
            {
                1: "^~\\&",
                3: pick("North", "", *HL7_ESCAPED_VALUES),
                6: pick_timestamp(),
                8: message_type,
                9: self.key("M", 300),
            },
        )
        patient = build_segment("PID", {3: f"{self.key('E', 3) or ''}^^^HR~X9"})
        order = build_segment(
            "OBR",
            {
                2: self.key("T", 150),
                4: pick("P^Panel", "P", "P^" + pick(*HL7_ESCAPED_VALUES)),
            },
        )
        visit = build_segment(
            "PV1",
            {
                2: "I",
                3: pick("ICU^1", "", "W2"),
                19: self.key("V", 40),
                44: pick_timestamp(),
                45: pick_timestamp(),
            },
        )
        body = [
            pick(
                patient,
                order,
                visit,
                visit,
                build_observation(),
                build_observation(),
                "NTE|OBX|1",
                "PID|",
            )
            for _ in range(6)
        ]
        message = pick("\r", "\r\n", "\n").join([header, *body, ""])
        return pick(
            *[message] * 12,
            message[: self.random.randrange(len(message))],
            " " + message,
            "junk",
            "",
            None,
        )

    def ccda_document(self) -> str | None:
        pick = self.pick

        def build_observation() -> str:
            parts = [
                f'<id extension="{self.key("R", 500) or ""}"/>'
                + pick("", '<id extension="second"/>'),
                pick(
                    '<code code=" 1-1 " displayName="Iron &amp; &#181;"/>',
                    '<code/><code code="second"/>',
                    "",
                ),
                f'<effectiveTime value="{pick(*HL7_TIMES * 3, *BAD_HL7_TIMES)}"/>',
                pick(
                    '<value value="1.5" unit="g/L"/>',
                    "<value> &lt;0<!-- c -->.5\n</value>",
                    "",
                ),
                pick('<value value=" "><![CDATA[a<b]]></value>', ""),
                pick(
                    '<interpretationCode code="N"/>',
                    '<interpretationCode code="H"/>',
                    "<interpretationCode/>",
                    "",
                ),
            ]
            return f"<component><observation>{''.join(parts)}</observation></component>"

        def build_section() -> str:
            observations = (
                f"{build_observation()}<!--{pick('', '<id/>')}-->{build_observation()}"
            )
            organizer = f'<organizer><id extension="T1"/>{observations}</organizer>'
            entries = f"<entry>{organizer}</entry>" * pick(0, 1, 2)
            return f'<component>\n <section><code code="{pick("30954-2", "8716-3")}"/>{entries}</section></component>'

        role = '<patientRole><id extension="E1"/><id extension="E2"/></patientRole>'
        patient = pick(f"<recordTarget>{role}</recordTarget>", "")
        body = f"{patient}<component><structuredBody>{build_section()}{build_section()}</structuredBody></component>"
        text = f'<?xml version="1.0"?><ClinicalDocument xmlns="urn:hl7-org:v3">{body}</ClinicalDocument>'
        return pick(
            *[text] * 9,
            text[:-5],
            text + "<x/>",
            text.replace("Clinical", "Other"),
            "",
            None,
        )

    def landing_blobs(self) -> pa.Table:
        pick, rows = self.pick, []
        for object_id in range(120):
            filename = pick(
                "a.csv",
                "a.csv.gz",
                "a.CSV.GZ",
                "a.json",
                "a.json.gz",
                "a.gz",
                "a.hl7",
                "a.hl7",
                "a.HL7",
            )
            if "hl7" in filename.lower():
                separators = [
                    "\r",
                    "\n",
                    "\x1c\r\x0b",
                    "\rBTS|1\rstray\r",
                    "\rFHS|\r",
                    "\x0b",
                    "",
                ]
                messages = [
                    (self.hl7_message() or "") + pick(*separators)
                    for _ in range(pick(0, 1, 6))
                ]
                key = f"feeds/{filename}"
                text = pick("", "\N{BYTE ORDER MARK}") + "".join(messages)
            else:
                key = f"lab_results/{filename}"
                text = (self.json_file if "json" in filename else self.csv_file)(
                    "lab_results"
                )
            content = uncompressed = text.encode()
            if filename.lower().endswith(".gz"):
                compressed = gzip.compress(uncompressed[:99], mtime=0) + gzip.compress(
                    uncompressed[99:], mtime=0
                )
                content = pick(
                    *[compressed] * 5,
                    compressed[:-3],
                    compressed + b"junk",
                    uncompressed,
                )
            metadata = {
                "object_id": object_id,
                "object_key": key,
                "last_modified": pick(*LOAD_TIMESTAMPS),
            }
            rows.append(metadata | {"content": pick(*[content] * 9, b"", None)})
        return pa.Table.from_pylist(rows)

    def feed(self, id_column: str, payloads: list[str | None]) -> pa.Table:
        received_timestamps = [self.pick(*LOAD_TIMESTAMPS) for _ in payloads]
        return pa.table(
            {
                id_column: range(len(payloads)),
                "received_ts": received_timestamps,
                "payload": payloads,
            }
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    generator = EdgeCaseGenerator(seed)
    row_counts = dict.fromkeys(generator.contracts.entities, 600) | {
        "employee_master": 300
    }
    tables = {
        name: generator.bronze(name, num_rows) for name, num_rows in row_counts.items()
    }
    tables["landing_files"] = generator.landing_files()
    tables["landing_events"] = generator.landing_events(
        tables["landing_files"]["object_key"].to_pylist()
    )
    tables["hl7_messages"] = generator.feed(
        "message_id", [generator.hl7_message() for _ in range(500)]
    )
    tables["ccda_documents"] = generator.feed(
        "document_id", [generator.ccda_document() for _ in range(80)]
    )
    tables["landing_blobs"] = generator.landing_blobs()
    tables["providers"] = pa.table(
        {
            "provider_id": [1, 2, 3, 4],
            "provider_name": ["North", "South", "East", "Idle"],
            "network_name": ["Net", None, "Net", "Other"],
            "statecode": ["TX", None, "CA", "CA"],
        }
    )
    tables["diagnosis_codes"] = pa.table(
        {
            "diagnosis_code": ["A01.1", "A011", "b.2", " . "],
            "description": ["dotted", "plain", "lower case", "nothing left"],
            "chapter": ["A", "A", "B", "C"],
            "is_chronic": [True, False, None, True],
        }
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
