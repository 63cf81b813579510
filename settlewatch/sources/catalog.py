"""SQL views over the warehouse, for the current session or any session that shares its catalog."""

from functools import partial

from settlewatch import schemas
from settlewatch.operators.reconcile import EXPECTED_TO_SETTLE, filter_reconcilable
from settlewatch.session import in_parallel
from settlewatch.sources.tables import AppendTable, SnapshotTable, empty_frame
from settlewatch.sources.warehouse import Warehouse

RECONCILABLE_VIEW = "reconcilable_transactions"


def register_views(warehouse: Warehouse) -> None:
    """Register temp views over the current state of every table and the reconcilable payments. Writes nothing."""
    logs = {"run_log": warehouse.run_log, "batch_progress": warehouse.batch_progress}
    for name, table in (warehouse.discover() | logs).items():
        table.read().createOrReplaceTempView(name)
    filter_reconcilable(warehouse.transactions_silver.read()).createOrReplaceTempView(
        RECONCILABLE_VIEW
    )


def define_reconcilable_view(warehouse: Warehouse) -> None:
    """Create a temp view of the silver payments that are expected to settle. The view reflects later loads."""
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {RECONCILABLE_VIEW} AS {_reconcilable_rows_sql(warehouse)}"
    )


def publish(warehouse: Warehouse, database: str) -> None:
    """Publish every table and the reconcilable payments to a catalog database. Call this after each job.

    They are published as permanent views over the files, so readers do not need this library. Views of
    append-only tables reflect each load as it is stored. Views of snapshot tables are atomically
    repointed to the current version by this call.
    """
    spark = warehouse.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {(warehouse.root / '_views').sql_literal()}"
    )
    view_queries = {RECONCILABLE_VIEW: _reconcilable_rows_sql(warehouse)}
    view_queries |= {
        name: _current_rows_sql(table) for name, table in warehouse.discover().items()
    }

    def create_or_alter_view(name: str, query: str) -> None:
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    in_parallel(
        spark,
        *[
            partial(create_or_alter_view, name, query)
            for name, query in view_queries.items()
        ],
    )


def _reconcilable_rows_sql(warehouse: Warehouse) -> str:
    silver = warehouse.transactions_silver
    if not silver.load_ids():
        # Spark SQL infers the schema from the files, so a view over the folder needs at least one file.
        silver.append(
            empty_frame(warehouse.spark, schemas.TRANSACTIONS_SILVER), "columns", "none"
        )
    return f"{_current_rows_sql(silver)} WHERE {EXPECTED_TO_SETTLE}"


def _current_rows_sql(table: AppendTable | SnapshotTable) -> str:
    if folder := table.current_folder():
        columns = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        return f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(folder.qualified().path)}"
    return f"SELECT inline(CAST(NULL AS array<{table.schema.simpleString()}>))"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
