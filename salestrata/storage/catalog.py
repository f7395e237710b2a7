"""Register published tables in the catalog so that analysts can query them by name."""

import posixpath

from pyspark.sql import SparkSession

from salestrata.schemas import quoted
from salestrata.storage import files
from salestrata.storage.edition import Partition, partition_of
from salestrata.storage.table import Table

# Suffixes of the two external tables that a view alternates between.
_BLUE_GREEN_SUFFIXES = ("__a", "__b")


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {_sql_literal(files.qualify_path(spark, path))}"


def _create_external_table(
    table: Table, full_name: str, paths: dict[Partition, str]
) -> None:
    spark, edition = table.spark, table.current
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        for field in edition.schema
    )
    partition_by = [quoted(name) for name in edition.partition_by]
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    table_path = (
        table.paths(edition.folders)[-1] if paths else f"{table.location}/_no_rows"
    )
    files.make_folder(spark, table_path)
    location = _location_clause(spark, table_path)
    spark.sql(
        f"CREATE TABLE {full_name} ({columns}) USING parquet {partitioning} {location}"
    )

    def build_clause(partition: Partition) -> str:
        values = (
            f"{name} = {_sql_literal(value)}"
            for name, value in zip(partition_by, partition, strict=True)
        )
        return f"PARTITION ({', '.join(values)}) {_location_clause(spark, paths[partition])}"

    if partition_by and paths:
        spark.sql(f"ALTER TABLE {full_name} ADD {' '.join(map(build_clause, paths))}")


def _drop_external_table(spark: SparkSession, full_name: str) -> None:
    """Drop the table if it exists. It must be external: dropping a managed table deletes files."""
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} is taken by something other than an external table"
            )
        spark.sql(f"DROP TABLE {full_name}")


def _get_active_suffix(spark: SparkSession, name: str) -> str | None:
    """Return the suffix of the view's backing table; None for an unused name or external table."""
    full_name = _quote_table_name(name)
    if not spark.catalog.tableExists(full_name):
        return None
    table_type = spark.catalog.getTable(full_name).tableType
    if table_type == "EXTERNAL":
        return None
    ddl = (
        spark.sql(f"SHOW CREATE TABLE {full_name}").first()[0]
        if table_type == "VIEW"
        else ""
    )
    for suffix in _BLUE_GREEN_SUFFIXES:
        if quoted(name.rpartition(".")[2] + suffix) in ddl:
            return suffix
    raise ValueError(f"{name} is taken by something other than a published table")


def register(table: Table, name: str) -> None:
    """Point ``schema.table``, or ``catalog.schema.table``, at the table's current edition.

    The name is a view of one of two external tables. The idle one is made anew, which touches no
    files, and the view then turns to it in one step, so the name is never absent or incomplete. An
    external table that has the name is replaced by the view; anything else is refused.
    """
    spark = table.spark
    schema = name.rpartition(".")[0]
    full_name = _quote_table_name(name)
    if table.current is None:
        raise ValueError(f"{table.location} must be published before it gets a name")
    leaves = table.current.leaves
    paths = dict(zip(map(partition_of, leaves), table.paths(leaves), strict=True))
    if len(paths) < len(leaves):
        raise ValueError(
            f"{table.location} has been appended to; compact it before naming it"
        )
    active_suffix = _get_active_suffix(spark, name)
    standby = _quote_table_name(
        name + next(s for s in _BLUE_GREEN_SUFFIXES if s != active_suffix)
    )

    schema_path = f"{posixpath.dirname(files.qualify_path(spark, table.location))}/_schemas/{schema}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_table_name(schema)} {_location_clause(spark, schema_path)}"
    )
    _drop_external_table(spark, standby)
    _create_external_table(table, standby, paths)
    if not active_suffix:
        _drop_external_table(spark, full_name)
    spark.sql(
        f"{'ALTER' if active_suffix else 'CREATE'} VIEW {full_name} AS SELECT * FROM {standby}"
    )
