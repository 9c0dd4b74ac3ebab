"""An additive model of group medians, based on Tukey's median polish.

Each term is a table with one effect per group, such as a route or an hour. Terms are fitted
sequentially, each to the residuals of the previous ones. Medians minimize absolute error and are
robust to outliers. Because the model is a set of tables, it scales to millions of groups and
prediction is a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators import quantiles
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableChange, TableStore, replace


@dataclass(frozen=True)
class Term:
    """A grouping term. The effect of an n-row group is its median shrunk by n / (n + `caution`)."""

    name: str
    keys: tuple[str, ...]
    caution: int = 0


@dataclass(frozen=True)
class MedianEffects:
    """A fitted model with one table per term, mapping group keys to their `effect`."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        terms: Sequence[Term],
        scope: Sequence[str] = (),
    ) -> MedianEffects:
        """Fit an integer-valued target, with a separate model for each value of `scope`."""
        tables = {}
        for term in terms:
            predictions = cls(tables).predict(df, "_explained")
            residual = F.col(target) - F.col("_explained")
            shrinkage = quantiles.count() / (quantiles.count() + term.caution)
            effect = (
                F.round(quantiles.median() * shrinkage).cast("bigint").alias("effect")
            )
            groups = quantiles.distribution(predictions, [*scope, *term.keys], residual)
            tables = {**tables, term.name: materialize(groups.agg(effect))}
        return cls(tables)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sum of each row's effects as `output_col`. Unseen groups contribute zero."""
        df = df.withColumn(output_col, F.lit(0))
        for table in self.tables.values():
            joined = lookup_join(
                df, table, table.columns[:-1], "left", match_nulls=True
            )
            df = joined.withColumn(
                output_col, F.expr(f"{output_col} + coalesce(effect, 0)")
            ).drop("effect")
        return df

    def as_changes(self, model_name: str) -> dict[str, TableChange]:
        """Return the table changes that save the model under `model_name` when committed."""
        return {
            f"{model_name}_by_{name}": replace(table)
            for name, table in self.tables.items()
        }

    @classmethod
    def load(
        cls, store: TableStore, model_name: str, terms: Sequence[Term]
    ) -> MedianEffects:
        return cls(
            {term.name: store.read(f"{model_name}_by_{term.name}") for term in terms}
        )


def approx_median(df: DataFrame, column: str) -> float:
    """Return the approximate median for baselines and reports, or 0 for empty input."""
    (median,) = df.select(F.percentile_approx(column, 0.5)).first()
    return float(median or 0)
