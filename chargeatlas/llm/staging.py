"""Checkpointing for corpus-sized intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargeatlas.operators.lineage import materialise
from chargeatlas.session import default_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    The files are no longer needed, but Spark would otherwise keep them until its next garbage collection, so
    a multi-step pipeline would need enough disk space for all of its shuffles at once.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # Spark reads the setting when a DataFrame is created, not when it is executed.
        df_with_cleanup = df.select("*")
    return materialise(df_with_cleanup)
