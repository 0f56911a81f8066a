import datetime as dt

from salesflow.plans import catalogue

PULLS = "pull_id bigint, fetched_at timestamp, endpoint string, http_status int, body string"


def pulls(spark):
    t = dt.datetime
    # Made-up catalogue responses, including a cut-off body and an error response.
    rows = [
        (1, t(2025, 1, 1), "/products", 200,
         '[{"id": 5, "title": " \\u00a0Lamp\\t", "price": 10.5, "category": "home", "rating": {"rate": 4.5, "count": 3}},'
         ' {"id": 6, "title": "Mug", "price": "7.25", "category": "kitchen"}]'),
        (2, t(2025, 1, 2), "/products", 200, '[{"id": 5, "title": "Lamp", "price": "free", "category": "home"}'),
        (3, t(2025, 1, 3), "/products", 503, '{"error": "busy"}'),
        (4, t(2025, 1, 4), "/products", 200, '{"id": 5, "title": "Lamp", "price": 1}'),
        (5, t(2025, 1, 5), "/products", 200, '[{"id": 5, "title": "Lamp", "price": 12.0, "category": "home"},'
                                              ' {"id": 6, "title": "Mug", "price": null, "category": "kitchen"}]'),
        (6, t(2025, 1, 3), "/products", 200, '[{"id": 6, "title": "Old Mug", "price": 1.0, "category": "kitchen"}]'),
    ]
    return spark.createDataFrame(rows, PULLS)


def test_parse_and_quarantine(spark):
    p = pulls(spark)
    recs = {(r.pull_id, r.position): r for r in catalogue.catalogue_parse(p).collect()}
    assert set(recs) == {(1, 0), (1, 1), (5, 0), (5, 1), (6, 0)}
    assert recs[(1, 0)].title == "  Lamp\t" and recs[(1, 0)].rate == 4.5 and recs[(1, 0)].rating_count == 3
    assert recs[(1, 1)].price == 7.25
    q = {r.pull_id: r.reason for r in catalogue.catalogue_quarantine(p).collect()}
    assert set(q) == {2, 3, 4}
    ingest = {(r.pull_id, r.position): r.title for r in catalogue.catalogue_ingest(p).collect()}
    assert ingest[(1, 0)] == "Lamp"


def test_current_price_changes_and_rank(spark, scratch):
    p = pulls(spark)
    cur = {r.product_id: r for r in catalogue.catalogue_current(p).collect()}
    assert cur[5].price == 12.0 and cur[6].price is None and cur[6].title == "Mug"
    changes = [(r.product_id, r.pull_id, r.old_price, r.new_price) for r in
               catalogue.catalogue_price_changes(p).orderBy("product_id", "changed_at").collect()]
    assert changes == [(5, 5, 10.5, 12.0), (6, 6, 7.25, 1.0), (6, 5, 1.0, None)]
    ranks = {r.product_id: r.price_rank for r in catalogue.catalogue_price_rank(p).collect()}
    assert ranks == {5: 1, 6: 2}
    records = catalogue.catalogue_parse(p)
    once = catalogue.upsert_current_catalogue(records, f"{scratch}/current").collect()
    assert sorted(once) == sorted(cur.values()) == sorted(catalogue.upsert_current_catalogue(records, f"{scratch}/current").collect())


def test_strict_bodies(spark):
    good = '[{"id": 1, "title": "A"}]'
    # Made-up bodies: white space around an array is fine, all else is not JSON or no array of objects.
    bodies = ["\n\t" + good + "\r\n", "[{'id': 1}]", good + " more", "[null]", '[{"id": 1, "price": NaN}]', good + good, good + "]", good + "," + good,
              good + "]," + "[" + good, good + ',"x":[]', good + ' x ]', good + '} ]', "[1, 2]", "[[]]", " [ ] "]
    rows = [(i, dt.datetime(2025, 1, 1), "/products", 200, b) for i, b in enumerate(bodies)]
    p = spark.createDataFrame(rows, PULLS)
    assert [r.pull_id for r in catalogue.catalogue_parse(p).collect()] == [0]
    assert {r.pull_id for r in catalogue.catalogue_quarantine(p).collect()} == set(range(1, len(bodies) - 1))


def test_upsert_breaks_ties_by_pull(spark, scratch):
    # Made-up responses of one fetch time.
    old, new = (spark.createDataFrame([(i, dt.datetime(2025, 1, 1), "/products", 200, '[{"id": 1, "title": "%d"}]' % i)], PULLS)
                for i in (3, 9))
    for n, order in enumerate(((old, new), (new, old))):
        for p in order:
            table = catalogue.upsert_current_catalogue(catalogue.catalogue_parse(p), f"{scratch}/{n}")
        assert [r.title for r in table.collect()] == ["9"]
