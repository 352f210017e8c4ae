"""Strict decoding of JSON texts; all documents are made up, many of them broken on purpose."""

import datetime as dt

from cirrus.functions.jsonfmt import with_json
from cirrus.sources.documents import city_list_errors, read_city_list
from cirrus.sources.tables import CITY_LIST_DDL

GOOD = ['{"a":"x","n":1}', '{}', ' {"a":null,"l":[{"t":"3"},null]} ', '{"n":2,"other":[1,{"a":5}]}']
BAD = [None, "", "null", "5", "[]", '{"a":5}', '{"a":"x"} junk', '{"a":"x","n":"1"}', '{"n":1.5}', '{"n":99999999999}',
       '{"a":"x"},{"a":"y"}', '{"a":"x"},{"__end":1}]} z', '{"a":"x"}],"b":[{}', '{"a":"x"', '{"a":{"b":1}}',
       '{"l":[{"t":3}]}', '{"a":"x",}', "{'a':'x'}"]


def test_one_object_of_the_declared_types(spark):
    df = spark.createDataFrame([(v,) for v in GOOD + BAD], "value string")
    decoded = with_json(df, "value", "a STRING, n INT, l ARRAY<STRUCT<t: STRING>>", "doc")
    got = {r["value"]: r.doc_ok for r in decoded.collect()}
    assert got == dict.fromkeys(GOOD, True) | dict.fromkeys(BAD, False)
    first = decoded.filter("doc_ok and doc.a = 'x'").first().doc
    assert (first.a, first.n, first.l) == ("x", 1, None)


def test_each_text_is_decoded_once(spark):
    df = spark.createDataFrame([(GOOD[0],)], "value string")
    rows = with_json(df, "value", "a STRING, n INT", "doc").filter("doc_ok and doc.n > 0 and doc.a <> 'y'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_location_lists_that_do_not_parse(spark):
    bodies = {
        None: ['{"cities":[{"city":"Ok","state":"AZ"},null,{"city":"No state"}]}', "null", '{"cities":[],"update_interval_minutes":-5}',
               '{"cities":null,"x":1}'],
        "syntax": ["", '{"cities":[]} {}', '﻿{"cities":[]}', '{"cities":[],}', "{'cities':[]}", '{"cities":[]', "<html></html>",
                   '{"cities":[] /* none */}', '{"cities":[{"city":"a\nb"}]}'],
        "type": ["5", "[]", '"x"', '{"cities":{"city":"Ok"}}', '{"cities":["Ok"]}', '{"cities":[{"city":5}]}',
                 '{"update_interval_minutes":"30"}', '{"update_interval_minutes":30.0}', '{"update_interval_minutes":3e1}',
                 '{"update_interval_minutes":4294967296}'],
    }
    rows = [(reason, body) for reason, group in bodies.items() for body in group]
    lists = spark.createDataFrame([(i, dt.datetime(2025, 6, 1), body) for i, (_, body) in enumerate(rows)], CITY_LIST_DDL)
    got = {r.list_id: r.reason for r in city_list_errors(lists).collect()}
    assert {body: got.get(i) for i, (_, body) in enumerate(rows)} == {body: reason for reason, body in rows}
    assert [(r.position, r.city, r.state) for r in read_city_list(lists).orderBy("position").collect()] == [
        (0, "Ok", "AZ"), (1, "", ""), (2, "No state", "")]
