"""Customer profile documents: flattening and the current revision per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.nested import flatten_columns
from salesflow.sinks.partitions import stored, upsert

# Leaf paths of a profile document, in document order.
PROFILE_LEAVES = [
    "address.geolocation.lat", "address.geolocation.long", "address.city", "address.street",
    "address.number", "address.zipcode", "id", "email", "username", "password",
    "name.firstname", "name.lastname", "phone", "__v",
]


def flatten_profiles(docs: DataFrame) -> DataFrame:
    """One flat row per document, columns named by their paths joined with '__'."""
    return docs.select(*flatten_columns(PROFILE_LEAVES))


def profile_current(docs: DataFrame) -> DataFrame:
    """The highest revision (``__v``) of each profile id.

    ``max_by`` is an ordinary aggregate, so a customer with many revisions is reduced
    map-side; rows equal in (id, __v) are identical, so ties are harmless.
    """
    latest = F.max_by(F.struct(F.col("__v"), F.col("email"), F.col("name.firstname").alias("firstname"),
                               F.col("name.lastname").alias("lastname"), F.col("address.city").alias("city")),
                      F.col("__v"))
    return (docs.groupBy("id").agg(latest.alias("p"))
            .select("id", "p.__v", "p.email", "p.firstname", "p.lastname", "p.city"))


def profile_names(docs: DataFrame) -> DataFrame:
    """(customer_id, firstname, lastname) of the current profile: one row per customer."""
    return profile_current(docs).select(F.col("id").alias("customer_id"), "firstname", "lastname")


def upsert_profiles(docs: DataFrame, path: str) -> DataFrame:
    """Merge documents into the customer profile table at ``path`` by id; returns the table.

    The higher revision always wins, so an older document never replaces a newer one.
    """
    upsert(profile_current(docs), path, ["id"], ["__v"])
    return stored(docs.sparkSession, path, "id bigint, __v int, email string, firstname string, lastname string, city string").drop("bucket")
