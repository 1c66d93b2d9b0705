"""English category names for the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillwise.operators.joins import lookup


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return all products, translating category names to English where the lookup table has an exact match.

    Unmatched names are left unchanged. The ``translated`` flag indicates whether a translation was found.
    """
    category_lookup = translations.withColumnsRenamed(
        {
            "product_category_name": "category_name",
            "product_category_name_english": "english",
        }
    )
    return lookup(products, category_lookup, "category_name").select(
        "product_key",
        coalesce("english", "category_name").alias("category_name"),
        col("english").isNotNull().alias("translated"),
    )
