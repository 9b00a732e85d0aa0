"""Coefficients of the linear click model."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from clickrank.functions.scores import sql_double, total
from clickrank.operators.joins import join_small_table
from clickrank.schemas import ATTRIBUTES, INTERCEPT, NUMERIC_FEATURES


@dataclass(frozen=True)
class Weights:
    """Model coefficients as a `table` with one `weight` per `feature`. Missing weights are 0."""

    table: DataFrame

    def __getitem__(self, feature: str) -> float:
        """Return the weight of a numeric feature or the intercept."""
        return self._numeric[feature]

    def without(self, feature: str) -> "Weights":
        """Return a copy with `feature` removed, so that its weight defaults to 0."""
        return Weights(self.table.where(col("feature") != feature))

    def term(self, feature: str) -> str:
        """Return SQL that multiplies a numeric feature column by its weight."""
        return f"{sql_double(self[feature])} * {feature}"

    def attach(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add `<attribute>_weight` for each categorical attribute, using 0 for null values."""
        for attribute in attributes:
            df = _with_label_weight(df, self.table, attribute)
        return df.fillna(0.0, [f"{attribute}_weight" for attribute in attributes])

    @cached_property
    def _numeric(self) -> dict[str, float]:
        names = [INTERCEPT, *NUMERIC_FEATURES]
        weights_df = self.table.where(col("feature").isin(names)).select(
            "feature", "weight"
        )
        return dict.fromkeys(names, 0.0) | dict(weights_df.collect())


def with_logits(features: DataFrame, models: Mapping[str, Weights]) -> DataFrame:
    """Add one logit column per model, named after the model.

    `features` must contain the categorical attributes and numeric features of each user-item pair.
    """
    weight_dfs = [
        weights.table.withColumnRenamed("weight", name)
        for name, weights in models.items()
    ]
    combined_weights = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), weight_dfs)
        .groupBy("feature")
        .agg(struct(*map(total, models)).alias("weight"))
    )
    df = features
    for attribute in ATTRIBUTES:
        df = _with_label_weight(df, combined_weights, attribute)

    def build_logit_sql(name: str, weights: Weights) -> str:
        categorical_terms = [
            f"coalesce({attribute}_weight.{name}, 0)" for attribute in ATTRIBUTES
        ]
        terms = [
            sql_double(weights[INTERCEPT]),
            *map(weights.term, NUMERIC_FEATURES),
            *categorical_terms,
        ]
        return f"{' + '.join(terms)} AS {name}"

    return df.selectExpr(
        *features.columns, *[build_logit_sql(*model) for model in models.items()]
    )


def _with_label_weight(
    df: DataFrame, weights_df: DataFrame, attribute: str
) -> DataFrame:
    prefix = f"{attribute}_"
    label_weights = weights_df.where(f"startswith(feature, '{prefix}')").selectExpr(
        f"substr(feature, {len(prefix) + 1}) AS {attribute}",
        f"weight AS {attribute}_weight",
    )
    return join_small_table(df, label_weights, attribute, "left")
