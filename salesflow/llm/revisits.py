"""Resolves web captures that say "not modified" to the response that they confirm.

A revisit (status 304) has no body. It stands for the latest earlier full response (status 200)
to the same canonical address on the same host, if its validators agree, with the headers of the two merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import kept
from salesflow.llm.url_rules import canonical

#: Headers of a 304 that do not describe the stored body, and so replace those stored with it.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]

HEADERS = "array<struct<name: string, value: string>>"


def _header(headers: str, name: str) -> Column:
    """The value of the first header of this name; names are compared without case."""
    found = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.get(found, F.lit(0))["value"]


def _validators(headers: str) -> Column:
    """The entity tag, compared without its mark for weak ones, and the date of the last change."""
    return F.struct(F.regexp_replace(_header(headers, "etag"), "^W/", "").alias("etag"),
                    _header(headers, "last-modified").alias("modified"))


def _merged(stored: str, new: str) -> Column:
    permitted = F.filter(F.coalesce(new, F.array().cast(HEADERS)), lambda h: F.lower(h["name"]).isin(PERMITTED))
    replaced = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, F.array().cast(HEADERS)),
                             lambda h: ~F.coalesce(F.array_contains(replaced, F.lower(h["name"])), F.lit(False))), permitted)


def resolve(captures: DataFrame) -> DataFrame:
    """For each capture `record_id`, `url`, `captured_at`, `status`, `response_id`, `headers` and
    `outcome`:

    - `full`: a response other than 304, which stands for itself;
    - `resolved`: a revisit with the response it confirms and the merged headers;
    - `changed`: the latest earlier response has another entity tag or, where either has none,
      another date of last change;
    - `unproven`: there is such a response, but no validator that both have;
    - `missing`: there is none.

    `captures` has `record_id` (unique), `url`, `captured_at`, `status` and `headers`, an array of
    struct<name, value>. Captures of equal time are ordered by record_id. NULL and malformed
    addresses, and captures without a time, resolve to nothing. Other columns are not returned."""
    order = ["captured_at", "record_id"]
    rows = captures.select("record_id", "url", "captured_at", "status", F.col("headers").cast(HEADERS).alias("headers"))
    # Sorted by address and time and cut into ranges of like size, also within one address.
    rows = (rows.withColumn("site", canonical(F.col("url"), across_hosts=False)).repartitionByRange("site", *order)
            .withColumn("part", F.spark_partition_id()))
    rows = kept(rows, "captures")
    usable = (F.col("status") == 200) & F.col("site").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.struct("captured_at", "record_id", _validators("headers").alias("v")))
    earlier = Window.partitionBy("site", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    narrow = rows.select("record_id", "site", "part", *order[:1], "status", _validators("headers").alias("v"), response.alias("r"))
    within = narrow.withColumn("last", F.last("r", ignorenulls=True).over(earlier))
    # The last response of each part of an address, carried to the parts after it.
    before = Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (narrow.where("site is not null").groupBy("site", "part").agg(F.max("r").alias("r"))
               .select("site", "part", F.last("r", ignorenulls=True).over(before).alias("carried")))
    revisits = (within.where("status = 304 and site is not null and captured_at is not null")
                .join(carried, ["site", "part"]).withColumn("last", F.coalesce("last", "carried")))
    tag, modified = [F.col(f"v.{c}") == F.col(f"last.v.{c}") for c in ("etag", "modified")]
    agrees = F.coalesce(tag, modified)
    outcome = (F.when(F.col("last").isNull(), "missing").when(agrees, "resolved").when(~agrees, "changed")
               .otherwise("unproven"))
    found = revisits.select("record_id", outcome.alias("outcome"), F.when(agrees, F.col("last.record_id")).alias("response_id"))
    stored = rows.where(usable).select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    resolved = found.join(stored, "response_id", "left")
    full = F.coalesce(F.col("status") != 304, F.lit(True))
    out = rows.join(resolved, "record_id", "left")
    return out.select(
        "record_id", "url", "captured_at", "status",
        F.when(full, F.col("record_id")).otherwise(F.col("response_id")).alias("response_id"),
        F.when(F.col("response_id").isNotNull(), _merged("stored", "headers")).otherwise(F.col("headers")).alias("headers"),
        F.when(full, "full").otherwise(F.coalesce("outcome", F.lit("missing"))).alias("outcome"))


def with_bodies(resolved: DataFrame, captures: DataFrame, body: str = "body") -> DataFrame:
    """Adds the body of the response that each capture stands for; NULL if it stands for none."""
    bodies = captures.select(F.col("record_id").alias("_id"), F.col(body))
    return resolved.drop(body).join(bodies, F.col("response_id") == F.col("_id"), "left").drop("_id")
