"""Holdout splitting and reporting of validation metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.sources.store import TableStore

HOLDOUT_FRACTION = 0.2

logger = logging.getLogger(__name__)


def is_held_out(id_col: str) -> Column:
    """Flag holdout rows with a deterministic hash, so all rows with the same id fall in the same split."""
    return F.xxhash64(id_col) < int((HOLDOUT_FRACTION - 0.5) * 2**64)


class ImputationResult(NamedTuple):
    """Predictions from a model trained on all labelled rows, and one row of holdout metrics from a separate fit."""

    predictions: DataFrame
    validation: DataFrame

    def report(self, store: TableStore, table: str) -> DataFrame:
        """Write and log the validation metrics, then return the predictions."""
        logger.info(
            "%s in %s: %s",
            table,
            store.root,
            store.write(table, self.validation).first().asDict(),
        )
        return self.predictions
