"""Parse CCDA documents (``document_id, received_ts, payload``) into lab result rows.

Documents are parsed by ``from_xml`` with a schema pruned to the result paths. ``from_xml`` stops at the end of the root
element and does not check its name, so each document is enclosed in a wrapper element that must parse completely. DTDs
are ignored, so entities are never fetched or expanded; a document that relies on one is treated as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from clinlake.functions.hl7 import parse_utc_timestamp
from clinlake.functions.text import empty_to_null, evaluate_once
from clinlake.session import ensure_min_parallelism
from clinlake.sources.feeds import RESULT_COLUMNS, to_quarantine_records

ROOT_TAG = "ClinicalDocument"
# The LOINC code of a results section, and the interpretation code of a normal result.
RESULTS_SECTION_CODE = "30954-2"
NORMAL_CODE = "N"

# Only whitespace, comments and processing instructions are allowed around the root element.
_MISC = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_ROOT_NAME = rf"(?:[\w.-]++:)?{ROOT_TAG}"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>"
_PROLOG = rf"(?s)\A\uFEFF?+(?:<\?xml\s.*?\?>)?+({_MISC})(?:{_DOCTYPE})?+(?={_MISC}<{_ROOT_NAME}[\s/>])"
_EPILOG = rf"(?s){ROOT_TAG}(?:(?<=[/:]{ROOT_TAG})\s*+>|(?:\s[^<]*?)?/>){_MISC}\z"
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "valueTag": "_pieces",
}


def _element_array_type(*attributes: str, **children: DataType) -> ArrayType:
    """Build the array-of-structs type for a repeatable XML element."""
    fields = {f"_{name}": StringType() for name in attributes} | children
    return ArrayType(StructType([StructField(*field) for field in fields.items()]))


_ID_SCHEMA = _element_array_type("extension")
_OBSERVATION_SCHEMA = _element_array_type(
    id=_ID_SCHEMA,
    code=_element_array_type("code", "displayName"),
    effectiveTime=_element_array_type("value"),
    interpretationCode=_element_array_type("code"),
    # Declaring a child element makes the parser keep every text node when XML comments split the text.
    value=_element_array_type(
        "value",
        "unit",
        _pieces=ArrayType(StringType()),
        originalText=_element_array_type("code"),
    ),
)
_ORGANIZER_SCHEMA = _element_array_type(
    id=_ID_SCHEMA, component=_element_array_type(observation=_OBSERVATION_SCHEMA)
)
_SECTION_SCHEMA = _element_array_type(
    code=_element_array_type("code"),
    entry=_element_array_type(organizer=_ORGANIZER_SCHEMA),
)
_DOCUMENT_SCHEMA = _element_array_type(
    recordTarget=_element_array_type(patientRole=_element_array_type(id=_ID_SCHEMA)),
    component=_element_array_type(
        structuredBody=_element_array_type(
            component=_element_array_type(section=_SECTION_SCHEMA)
        )
    ),
)
_WRAPPER_SCHEMA = _element_array_type(
    **{ROOT_TAG: _DOCUMENT_SCHEMA}, end=StringType()
).elementType


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with its ``emp_id`` and a ``results`` array, which is null for malformed documents.

    A valid document is well-formed XML with a ``ClinicalDocument`` root element.
    """

    def extract_organizer_results(organizer: Column) -> Column:
        test_id = _first_element_attribute(organizer["id"], "extension").alias(
            "test_id"
        )
        observations = _elements_at_path(organizer["component"], "observation")
        return transform(
            observations,
            lambda observation: struct(test_id, observation.alias("observation")),
        )

    payload = col("payload")
    root = col("tree")[ROOT_TAG]
    wrapped_xml = concat(
        lit("<wrapper>"),
        regexp_replace(payload, _PROLOG, "$1"),
        lit("<end>.</end></wrapper>"),
    )
    tree = from_xml(
        when(payload.rlike(_PROLOG) & payload.rlike(_EPILOG), wrapped_xml),
        _WRAPPER_SCHEMA,
        _XML_OPTIONS,
    )
    parsed_df = ensure_min_parallelism(documents_df, "document_id").select(
        "document_id", "received_ts", evaluate_once(tree).alias("tree")
    )

    sections = _elements_at_path(
        root, "component", "structuredBody", "component", "section"
    )
    sections = F.filter(
        sections,
        lambda section: _first_element_attribute(section["code"], "code")
        == RESULTS_SECTION_CODE,
    )
    results = flatten(
        transform(
            _elements_at_path(sections, "entry", "organizer"), extract_organizer_results
        )
    )
    return parsed_df.select(
        "document_id",
        "received_ts",
        _first_element_attribute(
            _elements_at_path(root, "recordTarget", "patientRole", "id"), "extension"
        ).alias("emp_id"),
        when((size(root) == 1) & col("tree.end").isNotNull(), results).alias("results"),
    )


def get_malformed_documents(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine records for documents that :func:`parse_documents` could not parse."""
    return to_quarantine_records(
        parsed_df.filter(col("results").isNull()), "document_id"
    )


def lab_results(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_documents` into one row per observation in the results sections."""
    observation = col("result.observation")
    interpretation = _first_element_attribute(observation["interpretationCode"], "code")
    status = when(interpretation.isNull(), "Pending").when(
        interpretation == NORMAL_CODE, "Normal"
    )
    value_text = _trim_to_null(array_join(get(observation["value"], 0)["_pieces"], ""))
    column_exprs = {
        "result_id": _first_element_attribute(observation["id"], "extension"),
        "test_id": col("result.test_id"),
        "emp_id": col("emp_id"),
        "test_name": _first_element_attribute(observation["code"], "displayName"),
        "loinc_code": _first_element_attribute(observation["code"], "code"),
        "result_date": parse_utc_timestamp(
            _first_element_attribute(observation["effectiveTime"], "value")
        ),
        "result_status": status.otherwise("Abnormal"),
        "result_value": coalesce(
            _first_element_attribute(observation["value"], "value"), value_text
        ),
        "units": _first_element_attribute(observation["value"], "unit"),
    }
    # Use an outer explode: an inner one makes Spark re-evaluate each results array just to check that it is non-empty.
    return (
        parsed_df.select("*", posexplode_outer("results").alias("index", "result"))
        .filter(col("index").isNotNull())
        .select(
            "document_id",
            "received_ts",
            (col("index") + 1).alias("observation_no"),
            *[column_exprs[column].alias(column) for column in RESULT_COLUMNS],
        )
    )


def _elements_at_path(elements: Column, *path: str) -> Column:
    """Return all descendants of ``elements`` at ``path``, in document order."""
    for tag in path:
        elements = flatten(array_compact(elements[tag]))
    return coalesce(elements, array())


def _first_element_attribute(elements: Column, attribute: str) -> Column:
    return _trim_to_null(get(elements, 0)[f"_{attribute}"])


def _trim_to_null(text: Column) -> Column:
    return empty_to_null(btrim(text, lit(" \t\r\n")))
