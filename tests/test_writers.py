"""Append and upsert steps of the catalogue and profile jobs."""

import datetime as dt

from salesflow.plans import catalogue, profiles

PULLS = "pull_id bigint, fetched_at timestamp, endpoint string, http_status int, body string"


def test_append_imported_products_adds_every_fetch_of_a_month_once(spark, scratch):
    # Made-up catalogue responses.
    pulls = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1), "/products", 200, '[{"id": 1, "title": " A ", "price": 2.5, "category": "x"}]'),
        (2, dt.datetime(2025, 1, 31), "/products", 200, '[{"id": 1, "title": "A", "price": 2.5, "category": "x"}]'),
        (3, dt.datetime(2025, 2, 1), "/products", 200, '[{"id": 1, "title": "A", "price": 3.0, "category": "x"}]'),
    ], PULLS)
    path = f"{scratch}/new_products"
    assert catalogue.fetch_months(pulls) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    for month in (1, 2, 1):
        rows = catalogue.append_imported_products(pulls, path, dt.date(2025, month, 1))
    assert rows.columns == ["load_month", "product_id", "title", "price", "category"]
    assert sorted((r.load_month, r.title, r.price) for r in rows.collect()) == [
        ("2025-01", "A", 2.5), ("2025-01", "A", 2.5), ("2025-02", "A", 3.0)]


def test_profile_upsert_keeps_the_higher_revision(spark, scratch):
    schema = ("address struct<geolocation: struct<lat: string, long: string>, city: string, street: string, "
              "number: int, zipcode: string>, id bigint, email string, username string, password string, "
              "name struct<firstname: string, lastname: string>, phone string, __v int")
    # Made-up profile documents.
    newer = spark.createDataFrame([(None, 1, "new@shop.test", "u", "p", ("ann", "lee"), "1", 2)], schema)
    older = spark.createDataFrame([(None, 1, "old@shop.test", "u", "p", ("ann", "lee"), "1", 1),
                                   (None, 2, "bo@shop.test", "b", "p", None, "2", 0)], schema)
    path = f"{scratch}/profiles"
    profiles.upsert_profiles(newer, path)
    current = {r.id: r for r in profiles.upsert_profiles(older, path).collect()}
    assert current[1].email == "new@shop.test" and current[1]["__v"] == 2
    assert current[2].firstname is None and current[2]["__v"] == 0
