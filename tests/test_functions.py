import csv
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from settlebook.functions import csv_text, dates, numbers

spark_property = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, rows, schema, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def round_fraction(quotient, places, rounding_mode):
    scaled = abs(quotient) * 10**places
    rounded = round(scaled) if rounding_mode == "even" else int(scaled + Fraction(1, 2))
    return Fraction(rounded if quotient >= 0 else -rounded, 10**places)


def money_strategy(max_cents):
    return st.integers(-max_cents, max_cents).map(
        lambda cents: Decimal(cents).scaleb(-2)
    )


@spark_property
@given(
    st.lists(
        st.tuples(
            money_strategy(10**23),
            st.integers(1, 10**13 - 1) | st.sampled_from([2, 4, 8, 40]),
        ),
        min_size=50,
    )
)
@pytest.mark.parametrize(
    ("mean", "ties"), [(numbers.mean_half_up, "up"), (numbers.mean_half_even, "even")]
)
def test_mean_rounding_matches_exact_fractions(spark, mean, ties, cases):
    results = evaluate(
        spark, cases, "total decimal(38,2), count bigint", mean("total", "count", 2)
    )
    assert results == [
        round_fraction(Fraction(total) / count, 2, ties) for total, count in cases
    ]


def test_mean_rounding_at_and_near_ties(spark):
    max_count = 10**13 - 1
    cases = [
        (1, 8),
        (-1, 8),
        (3, 8),
        ("199.99", 40000),
        (5 * 10**10, max_count),
        ("49999999999.99", max_count),
        (1, 0),
    ]
    rows = [(Decimal(total), count) for total, count in cases]
    schema = "total decimal(38,2), count bigint"
    half_up = evaluate(
        spark, rows, schema, numbers.mean_half_up("total", "count", 2).cast("string")
    )
    half_even = evaluate(
        spark, rows, schema, numbers.mean_half_even("total", "count", 2).cast("string")
    )
    assert half_up == ["0.13", "-0.13", "0.38", "0.00", "0.01", "0.00", None]
    assert half_even == ["0.12", "-0.12", "0.38", "0.00", "0.01", "0.00", None]


@spark_property
@given(
    st.lists(
        st.tuples(money_strategy(10**22), money_strategy(10**24).filter(bool)),
        min_size=50,
    )
)
def test_decimal_division_rounding_matches_exact_fractions(spark, cases):
    cases += [
        (Decimal("0.01"), Decimal("200.00")),
        (Decimal("49999999.99"), Decimal("-1000000000000.00")),
    ]
    quotient = numbers.divide_half_up(col("a"), col("b"), 4)
    results = evaluate(spark, cases, "a decimal(38,2), b decimal(38,2)", quotient)
    assert results == [
        round_fraction(Fraction(a) / Fraction(b), 4, "up") for a, b in cases
    ]


def test_usd_rounding_matches_numpy(spark):
    amounts = [
        Decimal(thousandths).scaleb(-3) for thousandths in range(-3000, 20000, 5)
    ]
    for rate in (1.0, 1.08, 0.0067):
        results = evaluate(
            spark, list(zip(amounts)), "a decimal(19,3)", numbers.to_usd("a", lit(rate))
        )
        assert (
            list(map(float, results))
            == np.round(np.array(amounts, dtype=float) * rate, 2).tolist()
        )


def test_overflow_safe_sum_exceeds_64_bits_and_skips_nulls(spark):
    groups = {
        "high": [2**63 - 1] * 5,
        "low": [-(2**63)] * 3,
        "mixed": [-1, 2**42, None, -(2**21) - 7],
        "none": [None],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "g string, v long")
    totals = dict(df.groupBy("g").agg(numbers.overflow_safe_sum("v")).collect())
    assert totals == {
        "high": 5 * (2**63 - 1),
        "low": -3 * 2**63,
        "mixed": 2**42 - 2**21 - 8,
        "none": None,
    }


def test_clip_preserves_null_and_ratio_handles_division_by_zero(spark):
    rows = [(-5.0,), (0.0,), (5.0,), (None,)]
    assert evaluate(spark, rows, "x double", numbers.clip(col("x"), -1.0, 1.0)) == [
        -1.0,
        0.0,
        1.0,
        None,
    ]
    assert evaluate(spark, rows, "x double", numbers.ratio(lit(10), "x")) == [
        -2.0,
        None,
        2.0,
        None,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 5, 11])
def test_add_business_days_matches_numpy(spark, count):
    days = [date(2020, 12, 20) + timedelta(offset) for offset in range(21)]
    results = evaluate(
        spark, [(day,) for day in days], "d date", dates.add_business_days("d", count)
    )
    assert results == np.busday_offset(days, count, roll="forward").tolist()


def test_month_is_complete_when_no_weekdays_remain(spark):
    cases = {
        "2022-12-29": "2022-11",
        "2022-12-30": "2022-12",
        "2022-12-31": "2022-12",
        "2023-01-01": "2022-12",
    }
    rows = [(date.fromisoformat(day),) for day in cases]
    assert evaluate(
        spark, rows, "d date", dates.month_label(dates.last_complete_month("d"))
    ) == list(cases.values())


@spark_property
@given(
    st.lists(
        st.tuples(*[st.text(alphabet='a ,"\\é😀\r\n', max_size=6)] * 3), min_size=50
    )
)
def test_csv_format_and_split_round_trip(spark, rows):
    line = csv_text.format_line([col(name) for name in "abc"])
    results = evaluate(
        spark,
        rows,
        "a string, b string, c string",
        struct(line, csv_text.split_line(line)),
    )
    assert [tuple(fields) for _, fields in results] == rows
    assert [tuple(next(csv.reader([text]))) for text, _ in results] == rows


def split_by_hand(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
        elif character != '"' and state != "closed":
            fields[-1], state = fields[-1] + character, "plain"
        else:
            return None
    return None if state == "quoted" else fields


def test_split_line_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a ,"', repeat=length)
    ]
    results = evaluate(
        spark, list(zip(lines)), "line string", csv_text.split_line(col("line"))
    )
    assert results == list(map(split_by_hand, lines))
    assert all(
        results[lines.index(line)] is None
        for line in ['a"a,a', '"a"a,a', 'a,"a', 'a, "a"', '"""', '"a" ,a']
    )


def test_split_line_handles_very_long_quoted_field(spark):
    field = 'x",' * 200_000
    line = '"' + field.replace('"', '""') + '",end'
    assert evaluate(
        spark, [(line,)], "line string", csv_text.split_line(col("line"))
    ) == [[field, "end"]]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "2024-02-29\n": None,
            },
        ),
        (
            "boolean",
            {"TRUE": True, "False": False, "t": None, "1": None, " true": None},
        ),
        (
            "smallint",
            {"-32768": -32768, "007": 7, "32768": None, "+1": None, "1.0": None},
        ),
        (
            "decimal(6,1)",
            {
                "-0.05": Decimal("-0.1"),
                "99999.94": Decimal("99999.9"),
                "99999.95": None,
                "1e2": None,
            },
        ),
        ("string", {"NA": "NA", " ": " ", "": None}),
    ],
)
def test_parse_field_enforces_strict_formats(spark, data_type, cases):
    rows = [(text,) for text in cases]
    assert evaluate(
        spark, rows, "t string", csv_text.parse_field(col("t"), data_type)
    ) == list(cases.values())
