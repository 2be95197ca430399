"""Data quality validation. Every row is either valid or rejected, so none is lost or counted twice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from clinlake.contracts import ContractError, Domain, Entity, LifecycleRule, ForeignKey
from clinlake.functions.dates import all_dates_on_or_before
from clinlake.operators.dedup import flag_survivors
from clinlake.operators.sieve import BloomFilter
from clinlake.operators.skew import HotKeyFinder, HotKeys, find_hot_keys, salted_join

REASON_COLUMN = "quarantine_reason"
REASONS_COLUMN = "quarantine_reasons"
HAS_RESULT_COLUMN = "has_result"

CORRUPT_FILE = "CORRUPT_FILE"
CORRUPT_RECORD = "CORRUPT_RECORD"
TEMPORAL_VIOLATION = "TEMPORAL_VIOLATION"
LIFECYCLE_ERROR = "LIFECYCLE_ERROR"
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING = "MISSING_{}"
INVALID_DOMAIN = "INVALID_DOMAIN_{}"
ORPHAN_KEY = "ORPHAN_KEY_{}"


@dataclass(frozen=True)
class ValidationResult:
    """All input ``rows`` with their ``quarantine_reason``, which is null for valid rows."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(col(REASON_COLUMN).isNull()).drop(
            REASON_COLUMN, REASONS_COLUMN
        )

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(col(REASON_COLUMN).isNotNull())


class Validator:
    """An ordered list of validation rules for one table, built by method chaining.

    >>> Validator(tests).dates(["order_date"], today).mandatory(["test_id"]).check().rejected

    Rules that join to other tables detect hot keys in ``df``, unless ``hot_keys`` supplies a cheaper lookup.
    """

    def __init__(self, df: DataFrame, hot_keys: HotKeyFinder | None = None):
        self.hot_keys = hot_keys or partial(find_hot_keys, df)
        self._input = df
        self._rows = df
        self._rules: dict[str, Column] = {}

    def rule(self, code: str, violated: Column) -> Validator:
        """Reject rows for which ``violated`` is true; a null condition passes."""
        self._rules[code] = (
            self._rules[code] | violated if code in self._rules else violated
        )
        return self

    def dates(self, columns: Sequence[str], max_date: dt.date | Column) -> Validator:
        """Require every column to hold a date on or before ``max_date``."""
        self._require(columns)
        return self.rule(TEMPORAL_VIOLATION, ~all_dates_on_or_before(columns, max_date))

    def mandatory(self, columns: Sequence[str]) -> Validator:
        """Require non-null values. Raises ``ContractError`` immediately if a column is missing from the schema."""
        self._require(columns)
        for column in columns:
            self.rule(MISSING.format(column), col(column).isNull())
        return self

    def domains(self, domains: Iterable[Domain]) -> Validator:
        """Require an exact match with one of the domain's allowed values; nulls pass."""
        for domain in domains:
            self._require([domain.column])
            self.rule(
                INVALID_DOMAIN.format(domain.column),
                ~col(domain.column).isin(list(domain.values)),
            )
        return self

    def links(
        self, foreign_keys: Iterable[ForeignKey], tables: Mapping[str, DataFrame]
    ) -> Validator:
        """Require each foreign key to exist in its parent table, which is looked up in ``tables``."""
        for fk in foreign_keys:
            has_parent_col = f"_has_{fk.parent}_for_{fk.column}"
            self._flag_presence(
                fk.column, tables[fk.parent].select(fk.parent_key), has_parent_col
            )
            is_allowed_null = col(fk.column).isNull() & lit(fk.optional)
            self.rule(
                ORPHAN_KEY.format(fk.column), ~col(has_parent_col) & ~is_allowed_null
            )
        return self

    def lifecycle(
        self, lifecycle: LifecycleRule, results: DataFrame, hot: HotKeys | None = None
    ) -> Validator:
        """Require a dated result for completed orders and none for cancelled ones. Status is case-insensitive."""
        dated_result_keys = results.filter(
            col(lifecycle.result_date).isNotNull()
        ).select(lifecycle.key)
        self._flag_presence(lifecycle.key, dated_result_keys, HAS_RESULT_COLUMN, hot)
        invalid_status = when(
            col(HAS_RESULT_COLUMN), lifecycle.forbids_result
        ).otherwise(lifecycle.needs_result)
        return self.rule(
            LIFECYCLE_ERROR, lower(lifecycle.status) == lower(invalid_status)
        )

    def essentials(self, entity: Entity, run_date: dt.date) -> Validator:
        """Add the rules required of every silver row: valid dates and a non-null business key."""
        return self.dates(entity.dates, run_date).mandatory(entity.keys)

    def declared(
        self, entity: Entity, run_date: dt.date, tables: Mapping[str, DataFrame]
    ) -> Validator:
        """Add the contract's enforced date, not-null, domain and foreign key rules, in that order."""
        self.essentials(entity, run_date).mandatory(entity.mandatory)
        self.domains(domain for domain in entity.domains if domain.enforced)
        return self.links((fk for fk in entity.links if fk.enforced), tables)

    def check(
        self, *, list_all: bool = False, keep: Sequence[str] = ()
    ) -> ValidationResult:
        """Tag each row with the code of the first rule that it fails.

        ``list_all`` adds the codes of all failed rules as the array ``quarantine_reasons``. ``keep``
        names lookup columns, such as ``has_result``, to retain in the output.
        """
        codes = [when(violated, code) for code, violated in self._rules.items()] or [
            lit(None).cast("string")
        ]
        reason_cols = [coalesce(*codes).alias(REASON_COLUMN)]
        if list_all:
            reason_cols.append(array_compact(array(*codes)).alias(REASONS_COLUMN))
        return ValidationResult(
            self._rows.select(*self._input.columns, *keep, *reason_cols)
        )

    def failure_rates(self, period: Column, threshold: float) -> DataFrame:
        """Return row counts and reject rates per period and rule, counting a row under every rule that it fails."""
        counts = self._rows.groupBy(period).agg(
            count("*").alias("total_rows"),
            *[count_if(rule).alias(code) for code, rule in self._rules.items()],
        )
        period_col = counts.columns[0]
        rate = col("rejected_rows") / col("total_rows")
        return (
            counts.unpivot(
                [period_col, "total_rows"], list(self._rules), "reason", "rejected_rows"
            )
            .filter(col("rejected_rows") > 0)
            .select(period_col, "reason", "rejected_rows", "total_rows")
            .withColumns({"reject_rate": rate, "is_breached": rate > threshold})
        )

    def _require(self, columns: Sequence[str]) -> None:
        if missing_cols := [
            column for column in columns if column not in self._input.columns
        ]:
            raise ContractError(f"the table lacks the required columns {missing_cols}")

    def _flag_presence(
        self, column: str, values: DataFrame, flag_col: str, hot: HotKeys | None = None
    ) -> None:
        self._require([column])
        hot = self.hot_keys([column]) if hot is None else hot
        lookup_df = values.toDF(column).distinct().withColumn(flag_col, lit(True))
        joined = salted_join(
            self._rows, lookup_df, [column], hot=hot, spread_by=self._input.columns[:1]
        )
        self._rows = joined.withColumn(flag_col, col(flag_col).isNotNull())


def reject_duplicates(
    result: ValidationResult,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> ValidationResult:
    """Keep each key's valid row with the highest ``order_by`` values, and reject its other valid rows as duplicates.

    This runs after the other rules so that an invalid version never supersedes a valid one.
    """
    candidates = result.rows.withColumn("_valid", col(REASON_COLUMN).isNull())
    flagged = flag_survivors(candidates, keys, ["_valid", *order_by], "_survives", hot)
    reason = coalesce(REASON_COLUMN, when(~col("_survives"), DUPLICATE_KEY))
    return ValidationResult(
        flagged.withColumn(REASON_COLUMN, reason).drop("_valid", "_survives")
    )


def split_reject_candidates(
    result: ValidationResult, keys: Sequence[str]
) -> tuple[ValidationResult, ValidationResult]:
    """Split into rows that are invalid or may have a duplicate key, and rows :func:`reject_duplicates` always keeps.

    Only keys are shuffled. The input is re-read for each output, so it must be deterministic.
    """
    duplicate_keys = (
        result.valid.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    flagged = BloomFilter.of(duplicate_keys, keys).flag(result.rows, keys, "_repeated")
    is_candidate = col("_repeated") | col(REASON_COLUMN).isNotNull()
    # A literal null reason lets Spark skip this branch when querying rejected rows.
    valid_df = flagged.filter(~is_candidate).withColumn(
        REASON_COLUMN, lit(None).cast("string")
    )
    return ValidationResult(
        flagged.filter(is_candidate).drop("_repeated")
    ), ValidationResult(valid_df.drop("_repeated"))


def union_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and tagging each row with its ``entity``."""
    labelled = [
        df.select(lit(name).alias("entity"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
