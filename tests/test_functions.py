"""Column expressions: tokenising, ad-click parsing, day and minute labels,
traffic-line parsing, prefix buckets and the city remark."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickforge.functions.adlog import (event_day, minute_label, with_click_fields,
                                        with_rejection_reason)
from clickforge.functions.flow import prefix_bucket, with_flow_fields
from clickforge.functions.remark import with_city_remark
from clickforge.functions.text import code_points, is_blank, is_digits, split_tokens


def java_split(line: str, delimiter: str) -> list[str]:
    """Brute-force model of the splitting rule: trailing empty tokens dropped."""
    if line == "":
        return [""]
    parts = line.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, lines, delimiter=" "):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", split_tokens(F.col("line"), delimiter).alias("t")).collect()
    return [r["t"] for r in sorted(rows, key=lambda r: r["i"])]


def test_split_rule_cases(spark):
    got = tokens_of(spark, [" a  b  ", "", "  ", "a", "a b", "\ta b\t"])
    assert got == [["", "a", "", "b"], [""], [], ["a"], ["a", "b"], ["\ta", "b\t"]]


def test_split_on_tab_and_regex_characters(spark):
    assert tokens_of(spark, ["a\t\tb\t\t"], "\t") == [["a", "", "b"]]
    assert tokens_of(spark, ["a.b..", "x|y"], ".") == [["a", "b"], ["x|y"]]
    assert tokens_of(spark, ["a::b::", "::"], "::") == [["a", "b"], []]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "B", "é", "\t", "😀", ","], max_size=12),
                min_size=1, max_size=8))
def test_split_matches_model(spark, lines):
    assert tokens_of(spark, lines) == [java_split(s, " ") for s in lines]


def test_code_points(spark):
    df = spark.createDataFrame([("héllo😀",), ("",), (" \t",)], "line string")
    got = [r[0] for r in df.select(code_points("line")).collect()]
    assert got == [["h", "é", "l", "l", "o", "😀"], [], [" ", "\t"]]


def test_digits_and_blank(spark):
    df = spark.createDataFrame([("123",), ("",), (" 1",), ("-1",), ("1a",), (None,), ("٣",)],
                               "v string")
    got = [r[0] for r in df.select(is_digits(F.col("v"))).collect()]
    assert got == [True, False, False, False, False, False, False]
    blank = spark.createDataFrame([("",), ("  \t",), (" a ",)], "v string")
    assert [r[0] for r in blank.select(is_blank("v")).collect()] == [True, True, False]


def test_click_parsing(spark):
    # Made-up click records, most of them deliberately malformed.
    values = [
        "1772409646007 Estrand Renford 128 12",        # valid
        "1772409646007 Estrand Renford 128 12 extra",  # extra fields ignored
        "1772409646007 Estrand  Renford 128 12",       # doubled space: empty field
        "17724x09646007 Estrand Renford 128 12",       # non-numeric time
        "1772409646007 Estrand Renford 128",           # too few fields
        "",
        "1772409646007 Östrand Ågård 128 12 ",         # trailing space: sixth empty field
    ]
    df = spark.createDataFrame([(v,) for v in values], "msg_value string")
    rows = with_click_fields(df).select("_valid", "area", "city", "userid", "adid").collect()
    assert [r["_valid"] for r in rows] == [True, True, False, False, False, False, True]
    assert tuple(rows[1])[1:] == ("Estrand", "Renford", "128", "12")
    assert rows[6]["city"] == "Ågård"


def test_rejection_reasons_match_validity(spark):
    # Made-up click records, most of them deliberately malformed.
    values = [
        "1772409646007 Estrand Renford 128 12",        # valid
        "1772409646007 Estrand Renford 128 12 extra",  # extra fields ignored
        "1772409646007 Estrand  Renford 128 12",       # doubled space: empty field
        "17724x09646007 Estrand Renford 128 12",       # non-numeric time
        "99999999999999999999 Estrand Renford 128 12",  # time too large for a long
        "1772409646007 Estrand Renford 128",           # too few fields
        "",
        "     ",                                       # only spaces
        None,
        "1772409646007 Östrand Ågård 128 12 ",         # trailing space: sixth empty field
        " 1772409646007 Estrand Renford 128 12",       # leading space: empty time
    ]
    df = spark.createDataFrame([(v,) for v in values], "msg_value string")
    rows = with_click_fields(with_rejection_reason(df)).select("reason", "_valid").collect()
    assert [r.reason for r in rows] == [None, None, "empty_field", "bad_time", "bad_time",
                                        "too_few_fields", "empty", "empty", "empty", None,
                                        "bad_time"]
    assert all((r.reason is None) == r["_valid"] for r in rows)


def test_day_and_minute_labels_are_utc(spark):
    # 2026-03-02T23:59:30Z and 2026-03-03T00:00:10Z
    df = spark.createDataFrame([(1772495970000,), (1772496010000,)], "ms long")
    rows = df.select(event_day(F.col("ms")).alias("d"),
                     minute_label(F.floor(F.col("ms") / 60000) * 60000).alias("m")).collect()
    assert [tuple(r) for r in rows] == [("2026-03-02", "23:59"), ("2026-03-03", "00:00")]


def test_flow_lines(spark):
    # Made-up request lines and phone numbers, some deliberately malformed.
    lines = ["1\t13600000001\tip\thost\t10\t20\t200",
             "2\t13600000001\tip\t1\t2\t200\t",
             "3\t13600000002\tip\t-\t2\t200",
             "", "4\t13700000003", "5\t13800000004\tip\t5\t6\t200\t\t"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = with_flow_fields(df).select("_good", "phone", "up_flow", "down_flow",
                                       "sum_flow").collect()
    assert [r["_good"] for r in rows] == [True, True, False, False, False, True]
    assert tuple(rows[0])[1:] == ("13600000001", 10, 20, 30)
    assert tuple(rows[1])[1:] == ("13600000001", 1, 2, 3)
    assert tuple(rows[5])[1:] == ("13800000004", 5, 6, 11)


# Made-up phone numbers, one per prefix bucket, plus short and empty ones.
@pytest.mark.parametrize("phone,bucket", [("13600000000", 0), ("13712345678", 1),
                                          ("138", 2), ("13999999999", 3), ("15000000000", 4),
                                          ("13", 4), ("", 4)])
def test_prefix_bucket(spark, phone, bucket):
    df = spark.createDataFrame([(phone,)], "phone string")
    assert df.select(prefix_bucket(F.col("phone"))).first()[0] == bucket


@pytest.mark.parametrize("counts,expected", [
    ({"A": 4}, "A 100%"),
    ({"A": 2, "B": 1}, "A 66%, B 33%"),
    ({"A": 1, "B": 1, "C": 1}, "A 33%, B 33%, 其他 34%"),
    ({"Zed": 3, "Amy": 3, "Bo": 3, "Cy": 1}, "Amy 30%, Bo 30%, 其他 40%"),
])
def test_city_remark(spark, counts, expected):
    cities = [(name, n) for name, n in counts.items()]
    df = spark.createDataFrame([(cities, sum(counts.values()))],
                               "cities array<struct<city:string,cnt:bigint>>, total bigint")
    assert with_city_remark(df, "cities", "total").first()["city_remark"] == expected


def test_every_minute_of_a_day_has_its_label(spark, capsys):
    minutes = spark.range(-1440, 1440).select("id", minute_label(F.col("id") * 60_000).alias("m"))
    assert {r.id: r.m for r in minutes.collect()} == {k: f"{k % 1440 // 60:02d}:{k % 60:02d}" for k in range(-1440, 1440)}
    # A format string would be parsed anew for each label.
    minutes.explain()
    plan = capsys.readouterr().out
    assert "concat" in plan and "format_string" not in plan
