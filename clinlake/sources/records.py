"""Parse landing zone files into an entity's declared schema.

Each record is validated from its full line, independently of Spark's parser mode, so the result does not depend
on which columns a downstream query selects. Malformed records never fail a load.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clinlake.contracts import GZIP, Entity
from clinlake.functions.formats import (
    parse_csv_header,
    parse_json_object,
    with_csv_fields,
)
from clinlake.functions.privacy import link_token
from clinlake.functions.text import ISO_8601, empty_to_null, evaluate_once, parse_as
from clinlake.operators.quality import CORRUPT_FILE, CORRUPT_RECORD, Validator
from clinlake.operators.skew import (
    NO_HOT_KEYS,
    HotKeyFinder,
    find_hot_keys,
    get_min_hot_rows,
)
from clinlake.session import shuffle_partitions
from clinlake.sinks.scratch import materialize
from clinlake.sources.landing import LandingZone, has_extension, in_folder
from clinlake.sources.lines import read_gzip_lines
from clinlake.sources.parquet_drops import extract_partition_value, read_rows_as_strings

TEXT_FORMATS = ("csv", "json")
DEFECT = "defect"
RAW_LINE = "corrupt_record"

# Required to link a record to a person or an order, for entities that declare them.
CRITICAL_COLUMNS = ("emp_id", "test_id")

# Assumed record size when computing the sample fraction. Deliberately high, to favor a larger sample.
_LONG_RECORD_BYTES = 1_000
_SAMPLES_PER_PARTITION = 400


def read_records(
    zone: LandingZone,
    entity: Entity,
    formats: Sequence[str] = (),
    fraction: float | None = None,
) -> DataFrame:
    """Read all records from an entity's files, in the contract's format or the given text formats.

    Returns the zone's file columns, the declared columns, ``defect`` and ``corrupt_record``. A corrupt record has
    its raw line, null declared columns and the defect ``FIELD_COUNT``, ``BAD_JSON`` or ``BAD_VALUE``. A file that
    cannot be fully read produces a single row with the defect ``CORRUPT_FILE``. If ``fraction`` is set, only a
    sample of the records is parsed.
    """

    def apply_sampling(df: DataFrame) -> DataFrame:
        return df if fraction is None else df.sample(fraction, seed=0)

    formats = list(formats or [entity.format])
    if formats == ["parquet"]:
        return apply_sampling(_read_parquet_records(zone, entity))

    read_layout = partial(_csv_layout, entity)
    lines_df = zone.lines([entity.folder], formats, read_layout)
    if GZIP in entity.compression:
        compressed_df = zone.contents(
            [entity.folder], [f"{file_format}.gz" for file_format in formats]
        )
        lines_df = lines_df.unionByName(read_gzip_lines(compressed_df, read_layout))
    raw_values = {
        column: _select_by_format(
            formats, csv=_csv_field(col("header")[index]), json=col("_members")[column]
        )
        for index, column in enumerate(entity.columns)
    }
    structural_defect = _select_by_format(
        formats,
        csv=_csv_shape_defect(),
        json=when(col("_members").isNull(), "BAD_JSON"),
    )
    return _cast_and_validate(
        _parse_lines(apply_sampling(lines_df), formats, entity),
        zone,
        entity,
        raw_values,
        structural_defect,
    )


def build_hot_key_finder(
    zone: LandingZone, entity: Entity, formats: Sequence[str], spark: SparkSession
) -> HotKeyFinder:
    """Build a hot key finder from one sample of business and foreign keys, so files are fully parsed only once."""
    estimated_rows = zone.folder_bytes(entity.folder) / _LONG_RECORD_BYTES
    if estimated_rows <= get_min_hot_rows(spark):
        return lambda _: NO_HOT_KEYS
    fraction = min(
        _SAMPLES_PER_PARTITION * shuffle_partitions(spark) / estimated_rows, 1.0
    )
    key_columns = {*entity.keys, *[link.column for link in entity.links]}
    key_columns |= {entity.lifecycle.key} if entity.lifecycle else set()
    sample_df = read_records(zone, entity, formats, fraction).select(
        *sorted(key_columns)
    )
    sample_df = (
        materialize(sample_df, "sampled-keys")
        if key_columns.isdisjoint(entity.protected)
        else sample_df
    )
    return partial(
        find_hot_keys, sample_df, min_rows=get_min_hot_rows(spark) * fraction
    )


def drop_corrupt_records(records_df: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the ``defect`` and ``corrupt_record`` columns."""
    return records_df.filter(col(DEFECT).isNull()).drop(DEFECT, RAW_LINE)


def hash_raw_lines(records_df: DataFrame, salt: str) -> DataFrame:
    """Replace raw lines with ``line_hash``. Fields in a corrupt line may be misaligned, so none is safe to keep."""
    return records_df.withColumn("line_hash", link_token(col(RAW_LINE), salt)).drop(
        RAW_LINE
    )


def corruption_reason() -> Column:
    """Map a record's ``defect`` to its quarantine reason, or null if it has no defect."""
    return when(col(DEFECT) == CORRUPT_FILE, CORRUPT_FILE).when(
        col(DEFECT).isNotNull(), CORRUPT_RECORD
    )


def build_record_validator(
    records_df: DataFrame, salt: str, hot_keys: HotKeyFinder | None = None
) -> Validator:
    """Build a validator that hashes raw lines and rejects corrupt files and records before any other rule.

    Both steps are skipped if the input has no ``corrupt_record`` column.
    """
    if RAW_LINE not in records_df.columns:
        return Validator(records_df, hot_keys)
    validator = Validator(hash_raw_lines(records_df, salt), hot_keys)
    return validator.rule(CORRUPT_FILE, col(DEFECT) == CORRUPT_FILE).rule(
        CORRUPT_RECORD, col(DEFECT).isNotNull()
    )


def find_corrupt_csv_records(
    zone: LandingZone, entities: Sequence[Entity]
) -> DataFrame:
    """Return ``entity, object_key, defect, corrupt_record`` for the entities' corrupt CSV records, in one scan."""
    # Share numbered slot columns per data type across entities to keep the generated validation code small.
    slots = defaultdict(dict)
    for entity in entities:
        slot_counts = Counter()
        for field in _non_string_fields(entity):
            type_spec = field.dataType, tuple(entity.time_formats)
            slots[type_spec, slot_counts[type_spec]][entity.folder] = _csv_index(
                entity, field.name, col("header")
            )
            slot_counts[type_spec] += 1

    field_count = _select_by_folder(
        {entity.folder: _csv_field_count(entity, col("header")) for entity in entities}
    )
    lines_df = zone.lines([entity.folder for entity in entities], ["csv"]).filter(
        ~col("is_first")
    )
    lines_df = with_csv_fields(
        lines_df,
        "_fields",
        col("line"),
        field_count,
        max(len(entity.columns) for entity in entities),
    )
    raw_values = {
        f"_slot_{slot_index}": _csv_field(_select_by_folder(indexes))
        for slot_index, indexes in enumerate(slots.values())
    }
    value_defect = _value_defect(
        (col(name), parse_as(col(name), *type_spec))
        for name, (type_spec, _) in zip(raw_values, slots)
    )
    return (
        lines_df.withColumns(raw_values)
        .withColumn(
            DEFECT,
            evaluate_once(coalesce(_file_defect(), _csv_shape_defect(), value_defect)),
        )
        .filter(col(DEFECT).isNotNull())
        .select(
            _entity_name(entities), "object_key", DEFECT, col("line").alias(RAW_LINE)
        )
    )


def detect_header_drift(zone: LandingZone, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per CSV file describing how its header differs from the declared columns.

    A file is accepted unless it is missing a business key or a critical column.
    """
    lines_df = zone.lines([entity.folder for entity in entities], ["csv"]).filter(
        col("line").isNotNull()
    )
    counts_df = lines_df.groupBy("object_key", "header").agg(
        count_if(~col("is_first")).alias("record_count")
    )
    declared_columns = _select_by_folder(
        {e.folder: lit([column.lower() for column in e.columns]) for e in entities}
    )
    critical_columns = _select_by_folder(
        {
            e.folder: lit([c.lower() for c in (*e.keys, *CRITICAL_COLUMNS)])
            for e in entities
        }
    )
    missing_columns = array_except("declared", "header")
    return counts_df.withColumn("declared", declared_columns).select(
        "object_key",
        _entity_name(entities),
        array_join(missing_columns, ",").alias("missing_columns"),
        array_join(array_except("header", "declared"), ",").alias("extra_columns"),
        (
            array_intersect("header", "declared")
            != array_intersect("declared", "header")
        ).alias("is_reordered"),
        (~arrays_overlap(missing_columns, critical_columns)).alias("is_accepted"),
        "record_count",
    )


def _read_parquet_records(zone: LandingZone, entity: Entity) -> DataFrame:
    """Scan schema-compatible Parquet files natively. Read the rest as strings and cast them like CSV fields."""
    compatible_df, fallback_df = zone.parquet(entity.folder, entity.schema)
    entity, record_dfs = (
        replace(entity, time_formats=[ISO_8601, *entity.time_formats]),
        [],
    )
    if compatible_df is not None:
        partition_values = {
            f.name: parse_as(
                extract_partition_value(f.name), f.dataType, entity.time_formats
            )
            for f in entity.schema
        }
        null_defect_columns = dict.fromkeys(
            [DEFECT, RAW_LINE], lit(None).cast("string")
        )
        record_dfs.append(
            compatible_df.withColumns(
                {c: coalesce(c, value) for c, value in partition_values.items()}
                | null_defect_columns
            )
        )
    if fallback_df is not None:
        raw_df = read_rows_as_strings(fallback_df, entity.columns).withColumn(
            "line", to_json("members")
        )
        raw_values = {
            column: coalesce(col("members")[column], extract_partition_value(column))
            for column in entity.columns
        }
        record_dfs.append(
            _cast_and_validate(raw_df, zone, entity, raw_values, lit(None))
        )
    return reduce(DataFrame.unionByName, record_dfs)


def _cast_and_validate(
    lines_df: DataFrame,
    zone: LandingZone,
    entity: Entity,
    raw_values: dict[str, Column],
    structural_defect: Column,
) -> DataFrame:
    """Cast raw strings to their declared types and set ``defect`` on corrupt records."""
    raw_df = lines_df.select(
        *zone.file_columns,
        col("line").alias("_line"),
        coalesce(_file_defect(), structural_defect).alias("_shape"),
        *[
            raw_value.alias(f"_{column}_text")
            for column, raw_value in raw_values.items()
        ],
    )
    parsed_values = {
        f.name: parse_as(col(f"_{f.name}_text"), f.dataType, entity.time_formats)
        for f in entity.schema
    }
    value_defect = _value_defect(
        (col(f"_{field.name}_text"), col(field.name))
        for field in _non_string_fields(entity)
    )
    is_valid = col(DEFECT).isNull()
    validated_df = raw_df.withColumns(parsed_values).withColumn(
        DEFECT, evaluate_once(coalesce("_shape", value_defect))
    )
    return validated_df.select(
        *zone.file_columns,
        *[when(is_valid, col(column)).alias(column) for column in entity.columns],
        DEFECT,
        when(~is_valid, col("_line")).alias(RAW_LINE),
    )


def _select_by_folder(values_by_folder: Mapping[str, Column]) -> Column:
    return coalesce(
        *[when(in_folder(folder), value) for folder, value in values_by_folder.items()]
    )


def _entity_name(entities: Sequence[Entity]) -> Column:
    return _select_by_folder(
        {entity.folder: lit(entity.name) for entity in entities}
    ).alias("entity")


def _select_by_format(formats: Sequence[str], csv: Column, json: Column) -> Column:
    if len(formats) == 1:
        return json if "json" in formats else csv
    return when(col("_is_json"), json).otherwise(csv)


def _parse_lines(
    lines_df: DataFrame, formats: Sequence[str], entity: Entity
) -> DataFrame:
    """Drop CSV header rows and parse each line into ``_fields`` (CSV) or ``_members`` (JSON)."""
    is_json, line = col("_is_json"), col("line")
    has_json_extension = has_extension("json", "json.gz")
    lines_df = lines_df.withColumn(
        "_is_json", has_json_extension if len(formats) > 1 else lit("json" in formats)
    )
    lines_df = lines_df.filter(is_json | ~col("is_first"))
    if "csv" in formats:
        field_count = col("header")[len(entity.columns)]
        lines_df = with_csv_fields(
            lines_df, "_fields", when(~is_json, line), field_count, len(entity.columns)
        )
    if "json" in formats:
        string_schema = StructType(
            [StructField(column, StringType()) for column in entity.columns]
        )
        lines_df = lines_df.withColumn(
            "_members", when(is_json, parse_json_object(line, string_schema))
        )
    return lines_df


def _csv_layout(entity: Entity, first_line: Column) -> Column:
    """Return an array of each declared column's CSV field index, followed by the expected field count."""

    def build_layout(header: Column) -> Column:
        return array(
            *[_csv_index(entity, column, header) for column in entity.columns],
            _csv_field_count(entity, header),
        )

    return transform(array(parse_csv_header(first_line)), build_layout)[0]


def _csv_index(entity: Entity, column: str, header: Column) -> Column:
    if entity.bind_by == "position":
        return lit(entity.columns.index(column))
    return array_position(header, column.lower()).cast("int") - 1


def _csv_field(index: Column) -> Column:
    return empty_to_null(get("_fields", index))


def _csv_field_count(entity: Entity, header: Column) -> Column:
    return lit(len(entity.columns)) if entity.bind_by == "position" else size(header)


def _file_defect() -> Column:
    return when(col("line").isNull(), CORRUPT_FILE)


def _csv_shape_defect() -> Column:
    return when(col("_fields").isNull(), "FIELD_COUNT")


def _non_string_fields(entity: Entity) -> list[StructField]:
    return [
        field for field in entity.schema if not isinstance(field.dataType, StringType)
    ]


def _value_defect(value_pairs: Iterable[tuple[Column, Column]]) -> Column:
    has_parse_error = lit(False)
    for raw_value, parsed_value in value_pairs:
        has_parse_error |= raw_value.isNotNull() & parsed_value.isNull()
    return when(has_parse_error, "BAD_VALUE")
