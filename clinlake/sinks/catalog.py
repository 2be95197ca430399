"""Table registration in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from clinlake.sinks import files
from clinlake.sinks.tables import VERBATIM_COLUMN_TEMPLATE, read_table_schema


def register_table(
    spark: SparkSession, name: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Register a fully written table as an external table, so that dropping it never deletes data.

    Partitions are synced to the catalog so that queries list and scan only matching partitions.
    Call this again after overwriting the table. Raises ``ValueError`` if it is registered at another path.

    String partition values that are invalid as directory names are stored in the null partition. For tables
    partitioned by strings, ``name`` is therefore a view over the external table ``<name>_files`` that restores them.
    """
    stored_columns = read_table_schema(spark, path).names
    verbatim_columns = {
        column: VERBATIM_COLUMN_TEMPLATE.format(column)
        for column in partition_by
        if VERBATIM_COLUMN_TEMPLATE.format(column) in stored_columns
    }
    _create_external_table(
        spark,
        source_table := f"{name}_files" if verbatim_columns else name,
        path,
        partition_by,
    )
    if verbatim_columns:
        columns = [
            column
            for column in stored_columns
            if column not in verbatim_columns.values()
        ]
        select_list = ", ".join(f"`{column}`" for column in columns)
        restored_select_list = ", ".join(
            (
                f"coalesce(`{c}`, `{verbatim_columns[c]}`) `{c}`"
                if c in verbatim_columns
                else f"`{c}`"
            )
            for c in columns
        )
        not_null_predicate = " AND ".join(
            f"`{column}` IS NOT NULL" for column in verbatim_columns
        )
        # Query non-null partitions in a separate UNION branch to preserve partition pruning.
        branches = (
            f"SELECT {select_list} FROM {source_table} WHERE {not_null_predicate}",
            f"SELECT {restored_select_list} FROM {source_table} WHERE NOT ({not_null_predicate})",
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {' UNION ALL '.join(branches)}",
            {"name": name},
        )


def _create_external_table(
    spark: SparkSession, name: str, path: str, partition_by: Sequence[str]
) -> None:
    partition_columns = ", ".join(f"`{column}`" for column in partition_by)
    partition_clause = f"PARTITIONED BY ({partition_columns})" if partition_by else ""
    table_ddl = f"({read_table_schema(spark, path).toNullable().toDDL()}) USING parquet {partition_clause}"
    sql_params = {"name": name, "path": path}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl} LOCATION :path",
        sql_params,
    )

    table_metadata = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", sql_params)
    location = table_metadata.filter("col_name = 'Location'").first()["data_type"]
    if files.absolute_path(spark, location) != files.absolute_path(spark, path):
        raise ValueError(f"{name} already stands for {location}")
    if partition_by:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_params)
    spark.catalog.refreshTable(name)
