"""Identity resolution, PII leak detection and de-identification of extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lower,
    substring,
    when,
    year,
)

from clinlake.functions.privacy import link_token
from clinlake.functions.text import empty_to_null, normalize_spaces
from clinlake.operators.components import connected_components
from clinlake.operators.dedup import top_n_per_key
from clinlake.operators.privacy import (
    extract_identifiers,
    extract_identifiers_from_text,
)
from clinlake.operators.quality import union_entities
from clinlake.operators.similarity import find_pairs_within_one_edit
from clinlake.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    many_to_many_join,
    salted_join,
    with_group_totals,
)
from clinlake.sinks.scratch import materialize

IDENTIFIER_KEYS = ["identifier_type", "identifier"]
PLACEHOLDER_SSN = "000000000"
SUPPRESSED_AREA = "000"


def build_link_tokens(employee_versions: DataFrame, salt: str) -> DataFrame:
    """Return a salted ``token`` per employee and current or past identifier, with the count of employees sharing it."""
    identifiers = extract_identifiers(employee_versions, "emp_id")
    with_counts = with_group_totals(
        identifiers.distinct(),
        IDENTIFIER_KEYS,
        find_hot_keys(identifiers, IDENTIFIER_KEYS),
        holder_count=count("*"),
    )
    token = link_token(col("identifier"), salt).alias("token")
    return with_counts.select("emp_id", "identifier_type", token, "holder_count")


def build_master_person_index(
    employee_versions: DataFrame, max_holders: int = 10
) -> DataFrame:
    """Cluster employee IDs that share an identifier, directly or transitively, using the lowest as the master ID.

    An identifier shared by more than ``max_holders`` employees is treated as a placeholder and not used for linking.
    """
    identifiers = extract_identifiers(employee_versions, "emp_id").distinct()
    # max_holders + 1 rows are enough to detect a placeholder, so its remaining rows need not be shuffled.
    capped = top_n_per_key(
        identifiers, IDENTIFIER_KEYS, ["emp_id"], max_holders + 1, "_rank"
    )
    edges = with_group_totals(
        capped,
        IDENTIFIER_KEYS,
        NO_HOT_KEYS,
        holders=count("*"),
        first_holder=F.min("emp_id"),
    )
    components = connected_components(
        edges.filter(col("holders") <= max_holders), "emp_id", "first_holder"
    )
    clusters = with_group_totals(
        components, ["component"], size=count("*")
    ).withColumnRenamed("node", "emp_id")
    return (
        employee_versions.select("emp_id")
        .dropna()
        .distinct()
        .join(clusters, "emp_id", "left")
        .select(
            "emp_id",
            coalesce("component", "emp_id").alias("master_emp_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def find_duplicate_registrations(employees: DataFrame) -> DataFrame:
    """Find all employee pairs in the same city with names within edit distance 1, ignoring case and spacing."""
    normalized = {
        column: empty_to_null(lower(normalize_spaces(col(column))))
        for column in ("city", "emp_name")
    }
    pairs = find_pairs_within_one_edit(
        employees.withColumns(normalized), "emp_id", "city", "emp_name"
    )
    return pairs.toDF("emp_id_a", "emp_id_b", "name_distance")


def find_leaked_identifiers(
    texts: Mapping[str, DataFrame], employee_versions: DataFrame, salt: str
) -> DataFrame:
    """Find the employees whose SSN or email appears in each record's free text.

    ``texts`` maps each entity to a DataFrame of ``record_id, text``. The text is scanned once, and
    extracted identifiers are stored and joined only as salted tokens.
    """
    token = link_token(col("identifier"), salt).alias("token")
    join_keys = ["identifier_type", "token"]
    matches = extract_identifiers_from_text(union_entities(texts), "text").filter(
        col("identifier") != PLACEHOLDER_SSN
    )
    mentions = materialize(
        matches.select("entity", "record_id", "identifier_type", token).distinct(),
        "mentions",
    )
    identifiers = extract_identifiers(
        employee_versions, "emp_id", ["ssn", "email"]
    ).distinct()
    owners = materialize(
        identifiers.select(
            col("emp_id").alias("owner_emp_id"), "identifier_type", token
        ),
        "owners",
    )
    leaks = many_to_many_join(mentions, owners, join_keys)
    return leaks.select(
        "entity", "record_id", "identifier_type", "owner_emp_id"
    ).distinct()


def deidentify_results(
    results: DataFrame,
    employees: DataFrame,
    salt: str,
    min_residents: int = 10,
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Return known employees' results with IDs tokenized, dates reduced to years and ZIP codes truncated to ZIP3.

    ZIP3 areas with fewer than ``min_residents`` employees are suppressed. This is pseudonymization only.
    """
    zip3 = when(col("zipcode").rlike(r"\A[0-9]{5}"), substring("zipcode", 1, 3))
    residents = employees.select("emp_id", zip3.alias("area"))
    reportable_areas = (
        residents.groupBy("area").count().filter(col("count") >= min_residents)
    )
    # Safe to broadcast: there are at most 1,000 ZIP3 areas.
    subjects = residents.join(broadcast(reportable_areas), "area", "left").select(
        "emp_id",
        link_token(col("emp_id"), salt).alias("subject_token"),
        when(col("count").isNotNull(), col("area"))
        .otherwise(SUPPRESSED_AREA)
        .alias("zip3"),
    )
    passthrough_columns = ["loinc_code", "result_status", "result_value", "units"]
    projected_results = results.select(
        "emp_id", year("result_date").alias("result_year"), *passthrough_columns
    )
    joined = salted_join(
        projected_results, subjects, ["emp_id"], "inner", hot=hot_employees
    )
    return joined.select("subject_token", "result_year", "zip3", *passthrough_columns)
