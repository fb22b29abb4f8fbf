"""Mail lists and plans on small tables made up for these tests."""

import datetime as dt

from shoplens.operators.outreach import left_in_carts, plan_mailing
from shoplens.plans import maintain
from shoplens.sources.tables import read_current

PROFILE = "customer_id long, email_key string, marketing_opt_in boolean"


def test_bought_or_removed_products_are_not_left_in_carts(spark):
    def at(day):
        return dt.datetime(2024, 12, day, 12)

    events = spark.createDataFrame([
        (1, at(5), "add_to_cart", 1, 10), (2, at(6), "add_to_cart", 1, 11), (3, at(7), "remove_from_cart", 1, 11),
        (4, at(8), "add_to_cart", 1, 12), (5, at(9), "add_to_cart", 1, 13), (6, at(9), "add_to_cart", 2, 10),
        (7, dt.datetime(2024, 11, 30), "add_to_cart", 1, 14), (8, at(9), "add_to_cart", 1, 15), (9, at(9), "add_to_cart", None, 10),
    ], "event_id long, event_time timestamp_ntz, event_type string, customer_id long, product_id long")
    orders = spark.createDataFrame([(1, 1, at(8)), (2, 1, at(7))], "order_id long, customer_id long, order_ts timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 12, at(8).date()), (2, 1, 13, at(7).date())],
                                  "order_id long, customer_id long, product_id long, order_date date")
    products = spark.createDataFrame([(i, f"p{i}", None if i != 15 else dt.date(2024, 12, 20)) for i in range(10, 16)],
                                     "product_id long, product_name string, discontinued_on date").selectExpr("*", "1.5 AS list_price")
    profiles = spark.createDataFrame([(1, "a@example.com", True), (2, "b@example.com", None)], PROFILE)
    rows = left_in_carts(events, orders, lines, products, profiles, dt.date(2025, 1, 1)).collect()
    assert {(r.customer_id, r.product_id, r.added_at) for r in rows} == {(1, 10, at(5)), (1, 13, at(9))}


def test_each_person_gets_one_mail_from_the_first_list(spark):
    profiles = spark.createDataFrame(
        [(1, "a", True), (2, "a", None), (3, "b", True), (4, "b", False), (5, "c", True), (6, "d", None), (7, "", True), (8, None, True)],
        PROFILE)
    carts = spark.createDataFrame([(2, "soap"), (1, "cream"), (2, "cream"), (3, "soap")], "customer_id long, product_name string")
    due = spark.createDataFrame([(1, "serum"), (5, "mask"), (7, "mask"), (8, "mask")], "customer_id long, subcategory string")
    lapsed = spark.createDataFrame([(5,), (6,)], "customer_id long")
    plan = plan_mailing(profiles, carts, due, lapsed)
    assert {(r.email_key, r.message, tuple(r["items"])) for r in plan.collect()} == {("a", "cart", ("cream", "soap")), ("c", "replenish", ("mask",))}


def test_the_control_group_gets_no_mail_and_stays_the_same(spark, tmp_path):
    people = spark.range(20_000).selectExpr("id AS customer_id", "concat(id, '@example.com') AS email_key", "true AS marketing_opt_in")
    none = spark.createDataFrame([], "customer_id long, product_name string, subcategory string")
    first = plan_mailing(people, none, none, people)
    held = {r.email_key for r in first.where("held_back").collect()}
    assert abs(len(held) / 20_000 - 0.1) < 1.5 / 20_000 ** 0.5
    later = plan_mailing(people, none, people.selectExpr("customer_id", "'mask' AS subcategory").where("customer_id < 9000"), none)
    maintain.export_mailing(first, str(tmp_path))
    maintain.export_mailing(later, str(tmp_path))
    kept = {r.email_key for r in read_current(spark, f"{tmp_path}/held_back").collect()}
    sent = {r.email_key for r in read_current(spark, f"{tmp_path}/mails").collect()}
    assert kept == {e for e in held if int(e.split("@")[0]) < 9000}
    assert not sent & held and len(sent) + len(kept) == 9000
