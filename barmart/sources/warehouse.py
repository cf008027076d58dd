"""Named tables and views in one catalog namespace."""

from pyspark.sql import DataFrame, SparkSession

from barmart.sources.files import Folder, Journal
from barmart.sources.versioned import VersionedTable

RAW_TABLE = "raw_stock_prices"
STAGING_VIEW = "stg_stock_prices"
FACT_TABLE = "fct_stock_prices"
SUMMARY_TABLE = "agg_stock_prices"
LOAD_SUMMARY_TABLE = "agg_daily_summary"
WITHDRAWN_TABLE = "withdrawn_stock_prices"

# Replaces the namespace in stored view definitions, since another process may open the location under a different name.
_NAMESPACE_PLACEHOLDER = "{namespace}."


class Warehouse:
    """A catalog namespace, created if missing, whose tables are replaced without downtime.

    New data is written to a separate folder before the catalog location is updated, so a failed write leaves
    the previous version readable. Tables and views at the namespace's location are registered on initialization,
    so consecutive jobs can run in separate processes even with an in-memory catalog.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        location_clause = (
            f" LOCATION {_quote_literal(Folder(spark, location).qualified_path())}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
        )
        details = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(namespace)}").collect()
        )
        self.location = details["Location"]
        for name in Folder(spark, self.location).names():
            if not self.has(name) and self._storage(name).exists():
                self._register(name)
        self._views = Journal(spark, f"{self.location}/_views")
        for name, query in (self._views.latest() or {}).items():
            if not self.has(name):
                self._register_view(name, query)

    def full_name(self, name: str) -> str:
        """Return the qualified name to use in SQL."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.full_name(name))

    def publish_table(self, name: str, df: DataFrame) -> int:
        """Create or replace a table with the schema and rows of ``df``, and return its stored row count."""
        table = self.full_name(name)
        if (
            self.has(name)
            and self.spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} was not published by this library and is left as it is."
            )
        self._storage(name).overwrite(df)
        self._register(name)
        return self.table(name).count()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. ``query`` must reference this warehouse's tables by their ``full_name``."""
        query = query.replace(
            f"{_quote_identifier(self.namespace)}.", _NAMESPACE_PLACEHOLDER
        )
        stored_views = self._views.latest() or {}
        self._register_view(name, query)
        if stored_views.get(name) != query:
            self._views.append(stored_views | {name: query})

    def _register_view(self, name: str, query: str) -> None:
        query = query.replace(
            _NAMESPACE_PLACEHOLDER, f"{_quote_identifier(self.namespace)}."
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def _storage(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/{name}")

    def _register(self, name: str) -> None:
        storage = self._storage(name)
        table = self.full_name(name)
        (folder,) = storage.folders()
        stored_df = storage.read()
        if not self.has(name):
            self.spark.catalog.createTable(
                table, path=folder, source="parquet", schema=stored_df.schema
            )
            return
        if self.table(name).dtypes != stored_df.dtypes:
            # SQL can only add columns to a Parquet table, and dropping the table would make it unavailable to readers.
            jvm_session = self.spark._jsparkSession
            jvm_schema = jvm_session.parseDataType(stored_df.schema.json())
            jvm_session.sharedState().externalCatalog().alterTableSchema(
                self.namespace.lower(), name.lower(), jvm_schema
            )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(folder)}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
