"""Encoding of ids and categorical labels: matrix indices, vocabularies and one-hot vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    transform,
    when,
)

from clickrank.config import Limit
from clickrank.operators.joins import join_small_table
from clickrank.operators.ordering import with_row_number
from clickrank.schemas import (
    ATTRIBUTES,
    FACETS,
    ITEM_ATTRIBUTES,
    USER_ATTRIBUTES,
    Facet,
)
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize


@dataclass(frozen=True)
class Catalog:
    """The item dimension and its row count, with integer surrogate keys for bulk processing.

    `slot` is an item's zero-based matrix index, ordered by id. `category_code` and
    `price_bucket_code` identify its labels; codes are unique across both attributes.
    """

    items: DataFrame
    size: int

    @classmethod
    def of(cls, items: DataFrame) -> "Catalog":
        size = items.count()
        numbered = with_row_number(items, ["item_id"], "slot", at_most=size)
        indexed = numbered.withColumn("slot", col("slot").cast("int"))
        encoded = indexed
        for i, facet in enumerate(FACETS):
            # A label's code is its minimum item slot, offset per attribute to avoid collisions.
            code = (F.min("slot") + i * size).alias(facet.code)
            codes = indexed.groupBy(facet.attribute).agg(code)
            encoded = join_small_table(encoded, codes, facet.attribute, "left")
        return cls(materialize(encoded, "catalog"), size)

    def labels(self, facet: Facet) -> DataFrame:
        """Return the facet's distinct labels and their `code`, using each label's first item."""
        first_items = self.items.where(f"try_mod({facet.code}, {self.size}) = slot")
        return first_items.selectExpr(f"{facet.code} AS code", facet.attribute)

    def with_slots(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add `slot` and the given item attributes. Rows with unknown items are dropped."""
        slot_lookup = self.items.select("item_id", "slot", *attributes)
        return join_small_table(df, slot_lookup, "item_id", "inner")

    def with_ids(
        self, df: DataFrame, slot_col: str = "slot", output_col: str = "item_id"
    ) -> DataFrame:
        """Look up the item id for `slot_col` and add it as `output_col`."""
        id_lookup = self.items.select(
            col("slot").alias(slot_col), col("item_id").alias(output_col)
        )
        return join_small_table(df, id_lookup, slot_col, "inner")


def id_index(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return `kind`, `id` and `idx`, each id's zero-based index within its kind, in byte order."""

    def build_index(kind: str, df: DataFrame) -> DataFrame:
        ids = df.select(col(f"{kind}_id").alias("id"))
        return with_row_number(ids, ["id"], "idx").select(
            lit(kind).alias("kind"), "id", "idx"
        )

    user_index, item_index = run_concurrently(
        users.sparkSession,
        lambda: build_index("user", users),
        lambda: build_index("item", items),
    )
    return user_index.unionByName(item_index)


def label_counts(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return `attribute`, `label`, `feature` and a `members` count per non-null dimension label."""
    labels = users.unpivot([], USER_ATTRIBUTES, "attribute", "label").unionByName(
        items.unpivot([], ITEM_ATTRIBUTES, "attribute", "label")
    )
    return (
        labels.where(col("label").isNotNull())
        .groupBy("attribute", "label")
        .agg(count("*").alias("members"))
        .withColumn("feature", concat_ws("_", "attribute", "label"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """The labels used for one-hot encoding and the cardinality of each attribute.

    `labels` has the columns of `label_counts`, plus `position` (the global index, in byte order)
    and `idx` (the index within the attribute).
    """

    labels: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> "Vocabulary":
        labels = materialize(label_counts(users, items), "labels")
        cardinalities = dict(labels.groupBy("attribute").count().collect())
        sizes = {name: cardinalities.get(name, 0) for name in ATTRIBUTES}
        numbered = with_row_number(
            labels, ["attribute", "label"], "position", sum(sizes.values())
        )
        attribute_offset = sum(
            when(col("attribute") > name, size).otherwise(0)
            for name, size in sizes.items()
        )
        idx = (col("position") - attribute_offset).cast("int")
        return cls(numbered.withColumn("idx", idx), sizes)

    @cached_property
    def features(self) -> list[str]:
        """The one-hot feature names, ordered by position."""
        Limit.MODEL_LABELS.require(self.labels.sparkSession, sum(self.sizes.values()))
        names = self.labels.select("position", "feature").toArrow().sort_by("position")
        return names["feature"].to_pylist()

    def encode(
        self, df: DataFrame, attribute: str, code: Column, output_col: str
    ) -> DataFrame:
        """Add `code`, an expression over `labels`, as `output_col`. Unmatched labels get null."""
        codes = self.labels.where(col("attribute") == attribute).select(
            col("label").alias(attribute), code.alias(output_col)
        )
        return join_small_table(df, codes, attribute, "left")


def one_hot(users: DataFrame, items: DataFrame) -> DataFrame:
    """One-hot encode user and item attributes, returning `kind`, `id` and `indicators`."""
    vocabulary = Vocabulary.of(users, items)

    def encode_dimension(
        kind: str, df: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        for attribute in attributes:
            zeros = array_repeat(lit(0.0), vocabulary.sizes[attribute])
            one_hot_vector = transform(
                zeros, lambda _, i: (i == col("idx")).cast("double")
            )
            df = vocabulary.encode(df, attribute, one_hot_vector, "block")
            df = df.withColumn(attribute, coalesce("block", zeros)).drop("block")
        return df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("id"),
            concat(*attributes).alias("indicators"),
        )

    return encode_dimension("user", users, USER_ATTRIBUTES).unionByName(
        encode_dimension("item", items, ITEM_ATTRIBUTES)
    )
