"""Golden rows that tell the ranking and review-statistics variants apart."""

from pyspark.sql import functions as F

from tiffin.operators import listings as ops
from tiffin.operators import reviews as review_ops
from tiffin.sources.tables import LISTING_COLUMNS

ACTIVE = "https://www.example.com/harbourton/"


def listing_rows(spark, rows):
    """rows: dicts of listing fields; missing fields are NULL, votes as text."""
    schema = ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in LISTING_COLUMNS) for r in rows], schema)


def test_top_by_cuisine_default_and_trimmed(spark):
    # Made-up cafes in one area.
    rows = [
        {"url": ACTIVE + "x", "name": "x", "location": "L", "rest_type": "Cafe", "cuisines": "Thai, Chinese", "rate": "4.5/5"},
        {"url": ACTIVE + "y", "name": "y", "location": "L", "rest_type": "Cafe", "cuisines": "Chinese", "rate": "4.0/5"},
        {"url": ACTIVE + "z", "name": "z", "location": "L", "rest_type": "Cafe", "cuisines": "Thai", "rate": "4.5/5"},
        {"url": ACTIVE + "w", "name": "w", "location": "L", "rest_type": "Cafe", "cuisines": None, "rate": "4.9/5"},
    ]
    pairs = ops.cuisine_type_pairs(listing_rows(spark, rows))
    default = {(r.cuisine, r.name) for r in ops.top_by_cuisine(pairs).collect()}
    assert default == {("Thai", "x"), ("Thai", "z"), (" Chinese", "x"), ("Chinese", "y")}
    trimmed = {(r.cuisine, r.name) for r in ops.top_by_cuisine(ops.trim_pair_items(pairs)).collect()}
    assert trimmed == {("Thai", "x"), ("Thai", "z"), ("Chinese", "x")}


def test_top_by_cuisine_keeps_all_null_group(spark):
    rows = [
        {"url": ACTIVE + "a", "name": "a", "location": "L", "rest_type": "Bar", "cuisines": "Thai", "rate": "x/5"},
        {"url": ACTIVE + "b", "name": "b", "location": "L", "rest_type": "Bar", "cuisines": "Thai", "rate": "y/5"},
        {"url": ACTIVE + "c", "name": "c", "location": None, "rest_type": "Bar", "cuisines": "Thai", "rate": "3.0/5"},
    ]
    got = {(r.location, r.name, r.rate_out_of_5) for r in
           ops.top_by_cuisine(ops.cuisine_type_pairs(listing_rows(spark, rows))).collect()}
    assert got == {("L", "a", None), ("L", "b", None), (None, "c", 3.0)}


def cost_rows(spark):
    rows = [{"name": f"a{i}", "location": "A", "approx_cost_for_two_people": "200", "rate": f"{r}/5"}
            for i, r in enumerate([4.9, 4.8, 4.7, 4.6, 4.5, 4.5, 4.4], start=1)]
    rows.append({"name": "b1", "location": "B", "approx_cost_for_two_people": "200", "rate": "3.0/5"})
    rows.append({"name": "b2", "location": "B", "approx_cost_for_two_people": None, "rate": "5.0/5"})
    return ops.cost_buckets(listing_rows(spark, rows))


def test_top5_variants(spark):
    buckets = cost_rows(spark)

    def names(df):
        return sorted(r.name for r in df.collect())

    assert names(ops.top5_by_bucket(buckets)) == ["a1", "a2", "a3", "a4", "a5", "a6"]
    assert names(ops.top5_by_location_bucket(buckets)) == ["a1", "a2", "a3", "a4", "a5", "a6", "b1"]
    assert names(ops.top5_exact(buckets)) == ["a1", "a2", "a3", "a4", "a5", "b1"]


def test_top5_exact_tie_order(spark):
    rows = [{"name": n, "location": "A", "approx_cost_for_two_people": c, "rate": "4.0/5"}
            for n, c in [("b", "300"), ("a", "300"), ("a", "250"), ("c", "300"), ("d", "300"), ("e", "300")]]
    got = [(r.name, r.cost) for r in ops.top5_exact(ops.cost_buckets(listing_rows(spark, rows)))
           .orderBy("cost_bucket", F.desc("rate_out_of_5"), "name", "cost").collect()]
    assert sorted(got) == [("a", "250"), ("a", "300"), ("b", "300"), ("c", "300"), ("d", "300")]


def review_text(scores):
    """A made-up review payload with the given scores."""
    return ")# (".join(f"'Rated {s:.1f}'# 'RATED|  review {i}'" for i, s in enumerate(scores))


def test_review_stats_threshold_and_pairs(spark):
    listings = listing_rows(spark, [
        {"url": ACTIVE + "r30", "name": "thirty", "rate": "4.0/5", "location": "L"},
        {"url": ACTIVE + "r29", "name": "twentynine", "rate": "4.0/5", "location": "L"},
        {"url": ACTIVE + "dup", "name": "dup", "rate": "4.0/5", "location": "L"},
        {"url": ACTIVE + "dup", "name": "dup", "rate": "4.0/5", "location": "L"},
    ])
    reviews = spark.createDataFrame([
        (ACTIVE + "r30", review_text([5.0] * 15 + [3.0] * 15)),
        (ACTIVE + "r29", review_text([5.0] * 29)),
        (ACTIVE + "dup", review_text([4.0] * 30)),
        (ACTIVE + "dup", review_text([4.0] * 30)),
        ("https://www.example.com/closed", review_text([5.0] * 30)),
    ], "url string, review string")
    stats = review_ops.review_stats(reviews, listings).collect()
    by_name = {}
    for r in stats:
        by_name.setdefault(r.name, []).append((r.avg_rating, r.min_rating, r.max_rating))
    assert by_name["thirty"] == [(4.0, 3.0, 5.0)]
    assert "twentynine" not in by_name
    assert len(by_name["dup"]) == 4
    everything = review_ops.review_stats(reviews, listings, keep_sparse=True).collect()
    sparse = [r for r in everything if r.name == "twentynine"]
    assert [(r.n_ratings, r.avg_rating) for r in sparse] == [(29, None)]
    dist = {(r.url, r.stars): r["count"] for r in review_ops.star_distribution(reviews, listings).collect()}
    assert dist == {(ACTIVE + "r30", 5.0): 15, (ACTIVE + "r30", 3.0): 15, (ACTIVE + "dup", 4.0): 30}
