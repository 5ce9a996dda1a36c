"""Publish views and tables to the catalog in environment-specific namespaces."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.sql import Sql, quote_identifier, literal
from tenura.storage.files import FileSystem
from tenura.storage.parts import Audit
from tenura.storage.scratch import scratch_folder
from tenura.storage.tables import SnapshotTable

PRODUCTION_TARGET = "prod"


@dataclass(frozen=True)
class Model:
    """A published table or view, identified by name and layer."""

    name: str
    layer: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """Manages one environment's namespaces in the session catalog, with data stored under `root`."""

    spark: SparkSession
    root: str
    target: str = "dev"
    default_namespace: str = "analytics"

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in a scratch directory, with namespaces unique to this run."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            "sandbox",
            f"sandbox_{uuid.uuid4().hex[:8]}",
        )

    def namespace(self, layer: str | None) -> str:
        """Return the layer's namespace, prefixed with the default namespace for non-production targets."""
        if layer is None:
            return self.default_namespace
        prefix = (
            "" if self.target == PRODUCTION_TARGET else f"{self.default_namespace}_"
        )
        return prefix + layer.strip()

    def name(self, model: Model) -> Sql:
        """Return the model's qualified name, quoted for use in SQL."""
        return quote_identifier(self.namespace(model.layer), model.name)

    def has(self, model: Model) -> bool:
        return self.spark.catalog.tableExists(self.name(model))

    def read(self, model: Model) -> DataFrame:
        return self.spark.table(self.name(model))

    def is_view(self, model: Model) -> bool:
        views = self.spark.sql(
            f"SHOW VIEWS IN {quote_identifier(self.namespace(model.layer))}"
        ).collect()
        return any(
            view.viewName == model.name and not view.isTemporary for view in views
        )

    def publish_view(self, model: Model, query: Sql) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self._create_namespace(model.layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(model)} AS {query}")

    def publish_table(
        self, model: Model, df: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite a table and return its new contents.

        The catalog entry is updated only after the new files are fully written and pass `audit`. The previous
        version stays readable on failure, and in-flight queries can keep reading it after a successful publish.
        """
        self._create_namespace(model.layer)
        table = self._files(model)
        self._name_files(model, table.replace(df, audit=audit), table.location())
        return self.read(model)

    def restore_table(self, model: Model) -> None:
        """Re-register a table published by an earlier run if its catalog entry was not persisted."""
        if not self.has(model):
            table = self._files(model)
            df = table.read()
            self._create_namespace(model.layer)
            self._name_files(model, df, table.location())

    def _name_files(self, model: Model, df: DataFrame, location: str) -> None:
        name = self.name(model)
        columns = ", ".join(
            f"{quote_identifier(column)} {data_type}" for column, data_type in df.dtypes
        )
        definition = f"({columns}) USING parquet LOCATION {literal(location)}"
        if not self.has(model):
            self.spark.sql(f"CREATE TABLE {name} {definition}")
        elif self.read(model).dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
            self.spark.catalog.refreshTable(name)
        else:
            self._redefine(model, definition)

    def _redefine(self, model: Model, definition: Sql) -> None:
        """Swap in a table with a new schema, rolling back on failure. Dropping an external table keeps its files."""
        name = self.name(model)
        run_id = uuid.uuid4().hex[:8]
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} has other columns and was not published from here; drop it first."
            )
        staging, backup = (
            self.name(Model(f"{model.name}_{suffix}_{run_id}", model.layer))
            for suffix in ("new", "old")
        )
        self.spark.sql(f"CREATE TABLE {staging} {definition}")
        try:
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup}")
            self.spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        finally:
            if not self.has(model):
                self.spark.sql(f"ALTER TABLE {backup} RENAME TO {name}")
            for temp_table in (staging, backup):
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _files(self, model: Model) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self._folder(model.layer)}/{model.name}")

    def _folder(self, layer: str | None) -> str:
        return FileSystem(self.spark, self.root).absolute(
            f"{self.root}/{self.namespace(layer)}"
        )

    def _create_namespace(self, layer: str | None) -> None:
        namespace = quote_identifier(self.namespace(layer))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(self._folder(layer))}"
        )
