"""Ordinal encoding of categories that is consistent between training and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.joins import join_lookup
from standin.operators.lookups import with_attributes
from standin.operators.ranking import with_position
from standin.sources.scratch import materialize

DICTIONARY_SCHEMA = {"category": "string", "category_code": "int"}


def build_category_codes(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to the categories of all products in ``sales_df``, in code point order."""
    sold_products_df = with_attributes(
        sales_df.select("product_id").distinct(), products_df, ["category"]
    )
    categories_df = materialize(
        sold_products_df.select("category").distinct(), "categories"
    )
    return with_position(categories_df, ["category"]).select(
        "category", F.col("position").cast("int").alias("category_code")
    )


@dataclass(frozen=True)
class CategoryDictionary:
    """A materialized lookup table of category codes. Unseen categories all map to the next unused code."""

    codes: DataFrame

    @cached_property
    def unseen_code(self) -> int:
        return self.codes.count()

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``category_code`` by looking up ``category``, replacing the column if it already exists."""
        encoded_df = join_lookup(
            df.drop("category_code"), self.codes, ["category"]
        ).fillna({"category_code": self.unseen_code})
        return encoded_df.selectExpr(*dict.fromkeys([*df.columns, "category_code"]))
