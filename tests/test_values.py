import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from lendscope.functions import terms, text, values
from lendscope.functions.json_values import json_field, json_number, unwrap_jsonp
from tests.brute_force import values as expected
from tests.helpers import evaluate_expression

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"


def assert_cases(spark, expression, cases, dtype="string"):
    assert evaluate_expression(spark, expression, cases, dtype) == list(cases.values())


def test_whitespace_matches_unicode_definition():
    assert sorted(text.WHITESPACE) == sorted(expected.SPACE)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789" * 3 + f",.-+eE% \n５{IDEOGRAPHIC_SPACE}", max_size=22),
        min_size=40,
        max_size=80,
    )
)
def test_number_parsing_matches_brute_force(spark, texts):
    parsed = struct(
        values.parse_money("x", "万"),
        values.parse_number("x", values.RATE_TYPE),
        values.parse_integer("x"),
    )
    expected_rows = [
        (expected.money(x, 10_000), expected.rate(x), expected.whole(x)) for x in texts
    ]
    assert evaluate_expression(spark, parsed, texts) == expected_rows


def test_parse_money(spark):
    valid_cases = {
        f"{IDEOGRAPHIC_SPACE}1,234.565\n": Decimal("1234.57"),
        "-0.005": Decimal("-0.01"),
        "9" * 16: 10**16 - 1,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "--", "1.", ".5", "+1", "1e3", "1 000", "５", "9" * 16 + ".995"]
    )
    assert_cases(spark, values.parse_money("x"), valid_cases | invalid_cases)


def test_parse_cn_amount_with_units(spark):
    cases = {
        "1.5亿元": 150_000_000,
        "5,000.00万元": 50_000_000,
        "8000元的": 8000,
        "约5元": None,
        "5 元": None,
        "5.万": None,
    }
    assert_cases(spark, values.parse_cn_amount("x"), cases)


def test_parse_rate(spark):
    assert_cases(
        spark, values.parse_rate("x"), {"8.5%+1%": Decimal("8.5"), "7": 7, "%": None}
    )


def test_date_parsing(spark):
    invalid_cases = dict.fromkeys(
        ["2017-02-29", "2017-2-1", "0000-01-01", "2017-01-01 10:00", "2017", None]
    )
    assert_cases(
        spark,
        values.parse_date("x"),
        {" 2016-02-29\n": date(2016, 2, 29)} | invalid_cases,
    )
    assert_cases(
        spark,
        values.parse_date_from_text("x", ["融资方于"]),
        {"\r\n融资 方于 2018-03-01 发布": date(2018, 3, 1)},
    )
    cases = {1522352813382: date(2018, 3, 29), -1: date(1969, 12, 31), 2**62: None}
    assert_cases(spark, values.epoch_ms_to_date("x"), cases, "bigint")


def test_loan_term_helpers(spark):
    bucket_cases = {
        None: None,
        0: "1m",
        1: "1m",
        2: "3m",
        3: "3m",
        4: "6m",
        6: "6m",
        7: "12m",
        12: "12m",
        13: "over_12m",
    }
    assert_cases(spark, terms.maturity_bucket("x"), bucket_cases, "int")
    assert_cases(spark, terms.days_to_months("x"), {0: 0, 30: 1, 31: 2}, "int")
    assert_cases(
        spark,
        terms.start_date(lit(date(2017, 3, 1)), "x"),
        {1: date(2017, 2, 28), -(2**31): None},
        "int",
    )
    end_date_cases = {
        None: None,
        0: date(2017, 3, 1),
        2: date(2017, 4, 30),
        2**31 - 1: date.max,
    }
    assert_cases(
        spark, terms.end_date(lit(date(2017, 3, 1)), "x"), end_date_cases, "int"
    )


@pytest.mark.parametrize(("start", "stop"), [(0, -1), (4, -3), (5, None), (1, 3)])
def test_slice_text_indexes_by_code_point(spark, start, stop):
    assert_cases(
        spark,
        text.slice_text("x", start, stop),
        {x: x[start:stop] for x in ["", "🌱a", "芷禾🌱划2016第9期"]},
    )


def test_text_helpers(spark):
    assert_cases(spark, text.flatten_text("x"), {"a\n\n\nb\r\n": "a  b\r "})
    assert_cases(
        spark, text.normalize_whitespace("x"), {f"\n a{IDEOGRAPHIC_SPACE} b\xa0": "a b"}
    )
    assert_cases(
        spark,
        text.reverse_words("x"),
        {f"Hello{IDEOGRAPHIC_SPACE} World!": "World! Hello", " ": "", None: None},
    )
    assert_cases(
        spark, text.join_fields(["x", lit(1)], ","), {"a": "a,1", None: "NA,1"}
    )
    assert_cases(
        spark,
        text.build_url("/q?k={}&p=1", "x", encode=True),
        {"A & B": "/q?k=A+%26+B&p=1", None: None},
    )
    assert_cases(
        spark,
        values.sentinel_to_null("x"),
        {"": None, "check later": None, "Check later": "Check later"},
    )


def test_json_helpers(spark):
    malformed_cases = dict.fromkeys(
        ['{"a": 1', '{"a": 1} x', '{"a": 1}}', "{'a': 1}", '{"a": NaN}', "", None]
    )
    number_cases = {
        '{"a": 1.5e12}': "1500000000000",
        '{"a": "1E3"}': "1E3",
        ' {"a": 0.25}\n': "0.25",
        '{"a": null}': None,
    }
    assert_cases(
        spark,
        json_number(json_field("x", "$.a", "variant")),
        number_cases | malformed_cases,
    )
    assert_cases(spark, unwrap_jsonp("x"), {'cb_1(["(a)"]\n);': '["(a)"]\n', "cb(": ""})


def test_json_field_requires_single_valid_value_and_allows_large_payloads_and_duplicate_keys(
    spark,
):
    valid_payloads = [
        '{"a": [{"b": 1}]}',
        '{"c": 0, "c": 0, "a": [{"b": 1}]}',
        '{"a": [{"b": 0, "b": 1}]}',
    ]
    invalid_suffixes = [',"x":1', "}] junk", '},{"a":1', "] junk", ",0", ",0]", "\x00"]
    malformed_payloads = [
        payload + suffix for payload in valid_payloads for suffix in invalid_suffixes
    ] + [payload[:-1] for payload in valid_payloads]
    malformed_payloads += [
        valid_payloads[1].replace("0", value) for value in ("NaN", "'0'", '"\n"', "01")
    ]
    large_payload = json.dumps({"c": "x" * 21_000_000, "a": [{"b": 1}]})
    assert_cases(
        spark,
        json_field("x", "$.a[0].b"),
        dict.fromkeys([*valid_payloads, large_payload], "1")
        | dict.fromkeys(malformed_payloads),
    )
