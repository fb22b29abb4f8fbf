"""Rules of cleaning, stitching and pricing on small tables made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.graph import connected_components
from shoplens.operators.customers import identity_components
from shoplens.operators.sales import seasonality
from shoplens.sources.clean import parse_attrs


def test_only_whole_json_objects_have_attributes(spark):
    texts = ['{"a":"x","b":null}', '{"a":1} junk', "{'a':1}", '{"a":', "[]", "", None, "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "payload string").select(parse_attrs().alias("m")).collect()
    assert [r.m for r in rows] == [{"a": "x", "b": "null"}, None, None, None, None, None, None, {}]


def test_attributes_are_parsed_once(spark):
    parsed = spark.range(1).select(F.col("id").cast("string").alias("payload")).select(parse_attrs().alias("m"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_numbers_keep_their_json_text(spark):
    texts = {'{"a":1.50,"b":-0,"c":1e3}': {"a": "1.50", "b": "-0", "c": "1e3"},
             '{"a": {"b": 2.10, "c": ["3.0", 4.0]}, "d": "5.0"}': {"a": '{"b":2.10,"c":["3.0",4.0]}', "d": "5.0"},
             r'{"a\"1":"say \"1.0\": 2.0","b":7.0}': {'a"1': 'say "1.0": 2.0', "b": "7.0"},
             '{"a":NaN}': None, '{"a":01}': None, '{"a":1.}': None, '{1:2}': None, '{"a":1.0': None,
             '{"a":"' + "x1" * 100_000 + '"}': {"a": "x1" * 100_000}}
    rows = spark.createDataFrame([(t,) for t in texts], "payload string").select(parse_attrs().alias("m")).collect()
    assert [r.m for r in rows] == list(texts.values())


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    alone = spark.createDataFrame([(900, 900), (901, None)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links.union(alone)).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900}


def test_a_chain_of_visitors_and_customers_is_one_person(spark):
    edges = spark.range(120).select(F.expr("(id + 1) div 2").alias("customer_id"), F.expr("1000 + id div 2").alias("visitor_id"))
    visitors, customers = identity_components(edges, edges.select("visitor_id").union(spark.range(7, 8)))
    assert {(r.label.kind, r.label.id) for r in customers.collect()} == {(0, 0)}
    assert {(r.label.kind, r.label.id) for r in visitors.collect()} == {(0, 0), (1, 7)}


def test_each_calendar_month_keeps_its_row(spark):
    months = [(dt.date(2022 + m // 12, m % 12 + 1, 1), float(m % 12 + 1)) for m in range(14)]
    rows = seasonality(spark.createDataFrame(months, "month date, revenue double")).collect()
    assert len(rows) == 12 and sum(r.ratios for r in rows) == 2
