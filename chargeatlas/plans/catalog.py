"""Register the warehouse as persistent catalog tables and views, for use by other sessions and SQL tools.

The three tables are external tables whose location is updated for each new version. The fact and the two register
models are SQL views. The other views are defined by DataFrame code, which a catalog cannot store, so they select
from stored snapshots; all of those are smaller than the register.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chargeatlas.models.balance import mismatch_fact_sql
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.plans.graph import BALANCE, FACT, STAGING_MODELS
from chargeatlas.settings import Settings
from chargeatlas.sources.store import TableStore, Version

DEFAULT_SCHEMA = "default"
_OWNER_PROPERTY = "chargeatlas.store"
# Replacing a view is not atomic in Spark's built-in catalog, so serialise access across the application's threads.
_CATALOG_LOCK = RLock()


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_files_sql(paths: Sequence[str], columns: str = "*") -> str:
    """Build a query that unions the given Parquet paths."""
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`" for path in paths
    )


class Schema:
    """The catalog schema for a store's models. Staging models use a separate schema whose name ends in ``stage``."""

    def __init__(self, store: TableStore, name: str = DEFAULT_SCHEMA) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a schema name has only letters, digits and underscores: {name!r}"
            )
        self.store = store
        self.name = name.lower()
        self.stage = "stage" if self.name == DEFAULT_SCHEMA else f"{self.name}_stage"

    @classmethod
    def showing(cls, store: TableStore, table: str) -> list[Schema]:
        """Return the schemas in which the store's table is registered."""
        spark = store.spark
        with _CATALOG_LOCK:
            schema_names = [name for (name,) in spark.sql("SHOW SCHEMAS").collect()]
            return [
                cls(store, name)
                for name in schema_names
                if spark.catalog.tableExists(f"`{name}`.{table}")
                and dict(
                    spark.sql(f"SHOW TBLPROPERTIES `{name}`.{table}").collect()
                ).get(_OWNER_PROPERTY)
                == store.location
            ]

    def schema_of(self, model: str) -> str:
        return self.stage if model in STAGING_MODELS else self.name

    def name_of(self, model: str) -> str:
        return f"`{self.schema_of(model)}`.{model}"

    def snapshot(self, model: str) -> str:
        """Build a query that reads the current version of a stored table."""
        return select_files_sql(self.store.locations(self.store.current(model)))

    def fact(self, boundaries: str, settings: Settings) -> dict[str, str]:
        """Return the fact view definition, which reads the balance table by name to pick up new versions."""
        return {
            FACT: mismatch_fact_sql(
                self.name_of(BALANCE), boundaries, settings.calendar
            )
        }

    def register(
        self, tables: Sequence[str], *view_layers: Mapping[str, str]
    ) -> dict[str, DataFrame]:
        """Register the tables at their current versions, create the views, and return each as read from the catalog.

        Views may depend on the tables and on earlier layers. Views in the same layer are created concurrently.
        """
        spark = self.store.spark
        models = [*tables, *chain(*view_layers)]

        def create_view(model: str, query: str) -> None:
            spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(model)} AS {query}")

        with _CATALOG_LOCK:
            for schema in set(map(self.schema_of, models)):
                schema_location = quote_literal(
                    f"{self.store.location}/_schemas/{schema}"
                )
                spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {schema_location}"
                )
            for table in tables:
                self._point(table)
            for views in view_layers:
                run_concurrently(
                    spark, *(partial(create_view, *view) for view in views.items())
                )
            dfs = run_concurrently(
                spark, *(partial(spark.table, self.name_of(model)) for model in models)
            )
        return dict(zip(models, dfs))

    def _point(self, table: str) -> None:
        spark = self.store.spark
        qualified_name = self.name_of(table)
        version = self.store.current(table)
        (path,) = self.store.locations(version)
        location_clause = f"LOCATION {quote_literal(path)}"
        owner_clause = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {quote_literal(self.store.location)})"
        if spark.catalog.tableExists(qualified_name):
            if _OWNER_PROPERTY not in dict(
                spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
            ):
                raise ValueError(
                    f"{qualified_name} exists and is not a table of a warehouse; choose another schema"
                )
            spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")
            spark.sql(f"ALTER TABLE {qualified_name} SET {owner_clause}")
        else:
            columns_ddl = StructType.fromJson(version.schema).toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {location_clause} {owner_clause}"
            )


def publish_table(store: TableStore, draft: Version, **notes: Any) -> DataFrame:
    """Publish a draft as the current version and update every catalog entry for its table."""
    schemas = Schema.showing(store, draft.table) if store.exists(draft.table) else []
    published_df = store.publish(draft, **notes)
    for schema in schemas:
        schema.register([draft.table])
    return published_df
