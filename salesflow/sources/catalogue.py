"""Parsing catalogue API responses landed as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numbers import NUMBER_PATTERN

# Every leaf is read as text and cast afterwards: one unexpected type in a record
# (a price sent as a string) must not void the whole response.
RECORD_SCHEMA = ("array<struct<id: string, title: string, price: string, description: string, "
                 "category: string, image: string, rating: struct<rate: string, count: string>>>")

PARSED_COLUMNS = ["pull_id", "fetched_at", "position", "product_id", "title", "price",
                  "description", "category", "image", "rate", "rating_count"]


def _decimal_number(c):
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def with_records(pulls: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed array, NULL when unusable) and ``problem`` (why)."""
    # The reader stops after the first complete value. So the body is read as the first of two, and
    # whatever else it holds leaves the second, a hash of the body, out of its place.
    text, mark = F.btrim(F.col("body"), F.lit(" \t\r\n")), F.xxhash64("body").cast("string")  # what JSON counts as white space
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"id":"'), mark, F.lit('"}]]')), f"array<{RECORD_SCHEMA}>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Within one expression, so that a body is parsed once.
    usable = F.transform(F.array(both), lambda b: F.when(
        (F.size(b) == 2) & (F.get(F.get(b, F.lit(1)), F.lit(0))["id"] == mark) & ~F.exists(F.get(b, F.lit(0)), lambda r: r.isNull()),
        F.get(b, F.lit(0))))
    parsed = F.when((F.col("http_status") == 200) & text.startswith("["), F.get(usable, F.lit(0)))
    problem = (F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
               .when(parsed.isNull(), F.lit("Body is not a JSON array of objects")))
    return pulls.withColumn("records", parsed).withColumn("problem", problem)


def parse_pulls(pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one typed row per product record, quarantined pulls with pull_id and reason)."""
    tagged = with_records(pulls)
    quarantine = tagged.where(F.col("problem").isNotNull()).select(
        "pull_id", "fetched_at", "http_status", F.col("problem").alias("reason"))
    rows = tagged.select("pull_id", "fetched_at", F.posexplode("records").alias("position", "r"))
    records = rows.select(
        "pull_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("r.id").try_cast("bigint").alias("product_id"),
        F.col("r.title").alias("title"),
        _decimal_number(F.col("r.price")).alias("price"),
        F.col("r.description").alias("description"),
        F.col("r.category").alias("category"),
        F.col("r.image").alias("image"),
        F.col("r.rating.rate").try_cast("double").alias("rate"),
        F.col("r.rating.count").try_cast("bigint").alias("rating_count"),
    )
    return records, quarantine
