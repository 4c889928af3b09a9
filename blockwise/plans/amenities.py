"""Which amenities go with higher prices and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.plans.study import clean_listings
from blockwise.runtime import written_once

# A JSON array of strings and nothing else.  from_json alone would also take
# numbers as text and ignore what follows the array.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
STRING_ARRAY = rf"^{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?+\]{_SPACE}\z"


def amenity_effects(listings: DataFrame) -> DataFrame:
    """Mean price and rating bucket of clean listing rows with and without each amenity.

    Rows whose ``amenities`` text is not a JSON array of strings are left out;
    an empty array is a row without amenities.  An array that repeats an
    amenity counts once.  The means without an amenity come from the totals
    less its own sums, so no listing is paired with the amenities it lacks.
    """
    known = clean_listings(listings, keep=["amenities"]).filter(F.col("amenities").rlike(STRING_ARRAY))
    names = F.array_distinct(F.from_json("amenities", "array<string>"))
    # the null amenity stands for all rows
    per_name = (
        known.select(
            F.explode(F.concat(F.array(F.lit(None).cast("string")), names)).alias("amenity"),
            F.col("price_range").cast("decimal(38,10)").alias("price"),
            F.col("rating_range").cast("decimal(38,10)").alias("rating"),
        )
        .groupBy("amenity")
        .agg(F.count(F.lit(1)).alias("listing_rows"), F.sum("price").alias("price"), F.sum("rating").alias("rating"))
    )
    counted = written_once(per_name, "amenity-sums")
    everything = counted.filter(F.col("amenity").isNull()).collect()
    total = everything[0].asDict() if everything else {"listing_rows": 0, "price": 0, "rating": 0}
    others = F.lit(total["listing_rows"]) - F.col("listing_rows")

    def with_and_without(value: str, name: str):
        rest = F.lit(total[value]).cast("decimal(38,10)") - F.col(value)
        return [
            (F.col(value).cast("double") / F.col("listing_rows")).alias(f"{name}_with"),
            F.try_divide(rest.cast("double"), others.cast("double")).alias(f"{name}_without"),
        ]

    return counted.filter(F.col("amenity").isNotNull()).select(
        "amenity", "listing_rows", *with_and_without("price", "price"), *with_and_without("rating", "rating")
    )
