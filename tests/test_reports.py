"""Restaurant, menu and visitor reports against reference SQL and rows worked out by hand. All rows are made up."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck
from tiffin.operators import directory, logs, menus
from tiffin.operators.mentions import dish_reviews, mentions
from tiffin.plans import access_logs, reports
from tiffin.sources.tables import LISTING_COLUMNS

CASES = {
    "restaurant_mentions": (reports.restaurant_mentions, reports.RESTAURANT_MENTIONS_SQL),
    "restaurant_directory": (reports.restaurant_directory, reports.RESTAURANT_DIRECTORY_SQL),
    "rating_factors": (reports.rating_factors, reports.RATING_FACTORS_SQL),
    "dish_prices_by_area": (reports.dish_prices_by_area, reports.DISH_PRICES_BY_AREA_SQL),
    "dish_reviews": (reports.dish_reviews, reports.DISH_REVIEWS_SQL),
    "page_flow": (access_logs.page_flow, access_logs.PAGE_FLOW_SQL),
    "visitor_sessions": (access_logs.visitor_sessions, access_logs.VISITOR_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def listings(spark, *rows):
    """Listing rows with the given columns; the others are NULL."""
    schema = ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    return spark.createDataFrame([tuple(row.get(c) for c in LISTING_COLUMNS) for row in rows], schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_names_inside_names_are_mentioned(spark):
    names = spark.createDataFrame([("Belfen",), ("Belfen  Bistro!",), ("belfen bistro",), ("Café",), ("漢字",), (None,), ("A A",)], "name string")
    posts = spark.createDataFrame([
        (1, "ann", "At BELFEN-Bistro today"), (1, "ann", "At BELFEN-Bistro today"), (2, None, "belfen, bistros belfen"),
        (3, "bob", "caf caf a a a"), (4, "bob", None), (5, "bob", ""), (6, "cy", "xbelfen belfen1 Caf\\x83"),
    ], "post_id long, author string, text string")
    assert rows(mentions(posts, names)) == [("a a", 1, 1), ("belfen bistro", 1, 1), ("belfen", 2, 1), ("caf", 2, 2)]
    assert mentions(posts, names.limit(0)).count() == 0 == mentions(posts.limit(0), names).count()


def test_mentions_match_comparison_with_every_name(spark):
    pick = random.Random(3)
    names = [" ".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(30)]
    posts = [(k, pick.choice("xyz"), " ".join(pick.choices("abcd", k=pick.randint(0, 12)))) for k in range(80)]
    want = []
    for name in set(names):
        own = [(post, author) for post, author, text in posts if f" {name} " in f" {text} "]
        if own:
            want.append((name, len({p for p, _ in own}), len({a for _, a in own})))
    found = mentions(spark.createDataFrame(posts, "post_id long, author string, text string"),
                     spark.createDataFrame([(n,) for n in names], "name string"))
    assert rows(found) == sorted(want, key=str)


def requests(spark, *visits):
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(ip, agent, start + datetime.timedelta(seconds=at), status, True) for ip, agent, at, status in visits],
                                 "ip string, agent string, ts timestamp, status string, is_valid boolean")


def test_a_session_ends_after_more_than_thirty_minutes(spark):
    minutes = 60
    found = logs.visitor_sessions(requests(
        spark, ("1", "a", 0, "200"), ("1", "a", 30 * minutes, "404"), ("1", "a", 60 * minutes + 1, "500"), ("1", "b", 5, "399"),
        ("", "a", 0, "200"), ("2", None, 7, "599"), ("2", None, 7, "600")))
    got = [(r.ip, r.agent, r.started_at.minute, r.requests, r.errors) for r in found.collect()]
    assert sorted(got, key=str) == [("1", "a", 0, 1, 1), ("1", "a", 0, 2, 1), ("1", "b", 0, 1, 0), ("2", None, 0, 2, 1)]


def test_sessions_run_over_slices_and_midnight(spark):
    pick = random.Random(6)
    times = sorted(pick.sample(range(0, 5 * 86_400), 700)) + list(range(6 * 86_400, 8 * 86_400, 1800))
    sessions = []
    for at in times:
        if sessions and at - sessions[-1][1] <= 1800:
            sessions[-1] = (sessions[-1][0], at, sessions[-1][2] + 1)
        else:
            sessions.append((at, at, 1))
    shuffled = pick.sample(times, len(times))
    found = logs.visitor_sessions(requests(spark, *(("9", "crawler", at, "200") for at in shuffled)))
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc).timestamp()
    got = found.select(F.unix_seconds("started_at") - int(start), F.unix_seconds("ended_at") - int(start), "requests")
    assert sorted(map(tuple, got.collect())) == sessions


def test_directory_entries_take_the_most_frequent_value(spark):
    table = listings(
        spark, {"url": "u", "name": "n", "phone": "2", "rate": None, "votes": "9", "listed_in_type": "b", "location": "x"},
        {"url": "u", "name": "n", "phone": "1", "rate": "NEW", "votes": "10", "listed_in_type": "a", "location": "x"},
        {"url": "u", "name": "n", "phone": None, "rate": None, "votes": None, "listed_in_type": "a", "location": "X"},
        {"url": "u", "name": None, "phone": "é", "listed_in_type": "a"})
    named, unnamed = directory.restaurant_directory(table).orderBy(F.desc_nulls_last("name")).collect()
    assert (named.phone, named.rate, named.votes, named.listed_in_types, named.location) == ("1", "NEW", 10, ["a", "b"], "x")
    assert (unnamed.name, unnamed.phone, unnamed.votes, unnamed.is_active) == (None, "é", None, False)


def test_each_restaurant_counts_once_for_each_value(spark):
    table = listings(
        spark, {"url": "u", "rate": " 4.0 /5", "location": "x", "cuisines": "Thai, Thai,, Cafe ", "approx_cost_for_two_people": "1,200"},
        {"url": "u", "rate": "3.0/5", "location": "y", "cuisines": "Thai"}, {"url": "v", "rate": "2.0/5", "location": "x"},
        {"url": "w", "rate": "NEW", "location": "x"}, {"url": "w", "rate": "x/5", "location": "x"})
    assert rows(directory.rating_factors(table)) == [
        ("cost_bucket", ">=800", 1, 4.0), ("cuisines", "Cafe", 1, 4.0), ("cuisines", "Thai", 1, 4.0),
        ("location", "x", 2, 3.0), ("location", "y", 1, 4.0)]


def test_menus_with_both_quotes_and_even_medians(spark):
    def menu(url, text, location="x"):
        return {"url": url, "location": location, "menu_item": text}
    table = listings(
        spark, menu("a", """[('Soup', 'Rs. 10.0'), ("Chef's Pie", 'Rs. 7'), ('Soup', 'Rs. 30'), ('Tea', 'Rs. x')]"""),
        menu("a", "[('Soup', 'Rs. 10.0')]"), menu("b", "[('Soup', 'Rs. 20.5')]"), menu("c", "[('Soup', 'Rs. 90')]"),
        menu("d", "[]"), menu("e", None), menu("f", "('Soup', 'Rs. 5') and ('', 'Rs. 1')", None))
    assert rows(menus.dish_prices(table)) == [
        ("x", "Chef's Pie", 1, 7.0, 7.0, 7.0), ("x", "Soup", 3, 10.0, 25.25, 90.0), (None, "", 1, 1.0, 1.0, 1.0),
        (None, "Soup", 1, 5.0, 5.0, 5.0)]


def test_dishes_of_no_seed_cuisine_are_judged_by_their_company(spark):
    pick = random.Random(7)
    green = ["Paneer", "Dal", "Greens", "Sprouts", "Idli", "Dosa"]
    meaty = ["Kebab", "Ribs", "Crab", "Wings", "Steak", "Lamb"]
    table = []
    for k in range(240):
        dishes, seed, held_back = (green, "Salad", "Idli") if k % 2 else (meaty, "BBQ", "Lamb")
        seeded = k % 4 < 2
        own = pick.sample([d for d in dishes if not seeded or d != held_back], 3)
        table.append({"url": f"r{k}", "location": "west" if k % 2 == (k % 10 == 0) else "east", "cuisines": seed if seeded else "Cafe",
                      "dish_liked": ", ".join(own)})
    cooked = listings(spark, *table)
    leanings = {r.dish: r.leaning for r in menus.dish_leanings(cooked)[0].collect()}
    assert all(leanings[d] > 0 for d in green) and all(leanings[d] < 0 for d in meaty)
    areas = {r.location: r for r in menus.vegetarian_areas(cooked).collect()}
    assert areas["east"].mostly_vegetarian and not areas["west"].mostly_vegetarian
    assert menus.vegetarian_areas(cooked.limit(0)).count() == 0


def test_page_moves_within_a_visit(spark):
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    lines = [("GET /a?q=1 HTTP/1.1", 0), ("GET /b HTTP/1.1", 60), ("-", 1500), ("GET /b HTTP/1.1", 3000), ("GET /A", 4801),
             ("GET  HTTP/1.1", 90_000)]
    # Visits: /a, /b, (no page), /b; then /A a second too late; then one without a page.
    parsed = spark.createDataFrame(
        [(k, "1", "x", start + datetime.timedelta(seconds=at), request, True) for k, (request, at) in enumerate(lines)],
        "log_id long, ip string, agent string, ts timestamp, request string, is_valid boolean")
    assert rows(logs.page_flow(parsed)) == sorted([
        (None, "/a", 1, 0.5), (None, "/A", 1, 0.5), ("/a", "/b", 1, 1.0), ("/b", "/b", 1, 0.5), ("/b", None, 1, 0.5),
        ("/A", None, 1, 1.0)], key=str)
    assert logs.page_flow(parsed.limit(0)).count() == 0


def test_dishes_by_the_stars_of_their_reviews(spark):
    active = listings(spark, {"url": "u", "dish_liked": "Fish Curry, curry,, --"}, {"url": "v", "dish_liked": "NAAN"})
    text = "'Rated 4.0'# 'RATED|  fish-curry and curry')# ('Rated 2.0'# 'Curry naan')# ('no stars'# 'curry')# ('Rated 5.0'# 'fish and curry, currys'"
    reviews = spark.createDataFrame([("ué", text), ("u", text), ("v", None), ("w", text), (None, text)], "url string, review string")
    assert rows(dish_reviews(reviews, active)) == [
        ("u", "curry", 3, 11 / 3), ("u", "fish curry", 1, 4.0), ("u", "naan", 1, 2.0)]
    assert dish_reviews(reviews, active.limit(0)).count() == 0
