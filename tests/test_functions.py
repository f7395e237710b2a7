"""Test column expressions on selected edge cases and against the Python standard library.

All names and malformed strings are synthetic.
"""

import csv
import hashlib
import io
import itertools
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, transform

from salestrata.functions import dates, delimited, hashing, names, numbers
from salestrata.schemas import plain_name, snake_name
from tests.awkward import BAD_DATES
from tests.helpers import make_df, collect_tuples, utc


def apply_to_values(spark, column_fn, values, data_type: str = "string") -> dict:
    """Apply a column function to each value and return a mapping from input to output."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", column_fn(col("value")))))


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    assert apply_to_values(spark, column_fn, expected, data_type) == expected


def test_parse_date_accepts_valid_dates(spark):
    days = [date(2019, 12, 1) + timedelta(days=n) for n in range(460)]
    days += [date.min, date.max, date(1582, 10, 10)]
    assert_maps(
        spark,
        dates.parse_date,
        {f"{d.day:02}/{d.month:02}/{d.year:04}": d for d in days},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    assert_maps(
        spark, dates.parse_date, dict.fromkeys([*BAD_DATES, "8T/01/2018", "8 /01/2018"])
    )


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        ("MM/dd/yyyy", "01/08/2018"),
        ("yyyyMMdd", "20180108"),
        ("d.M.yyyy", "8.1.2018"),
        ("yyyy年MM月dd日", "2018年01月08日"),
    ],
)
def test_parse_date_supports_custom_formats(spark, date_format, text):
    expected = {text: date(2018, 1, 8), f"{text} ": None}
    assert_maps(spark, lambda value: dates.parse_date(value, date_format), expected)


def test_inferred_date_column_is_parsed_as_iso_string(spark):
    day = date(2018, 1, 8)
    assert_maps(
        spark, lambda value: dates.parse_date(value, "yyyy-MM-dd"), {day: day}, "date"
    )


@pytest.mark.parametrize(
    "date_format", ["dd/MM/yy", "dd MMM yyyy", "MM/yyyy", "dd/MM/yyyy HH"]
)
def test_unsupported_date_format_is_rejected(date_format):
    with pytest.raises(ValueError, match="date format"):
        dates.validate_date_format(date_format)


def test_recover_date_accepts_only_known_formats(spark):
    recoverable = ["8/1/2018", " 08/01/2018 ", "8.01.2018", "2018-01-08"]
    unrecoverable = [
        "1/13/2018",
        "8/1/18",
        "2018-1-8",
        "8/1.2018",
        "\t8/1/2018",
        "8/1/2018 10:00",
    ]
    expected = dict.fromkeys(recoverable, date(2018, 1, 8)) | dict.fromkeys(
        unrecoverable
    )
    assert_maps(spark, dates.recover_date, expected)


def test_windows_are_clamped_to_month_end(spark):
    expected = {
        date(2018, 8, 31): [date(2018, 8, 1), date(2018, 2, 28), date(2017, 8, 31)],
        date(2020, 2, 29): [date(2020, 1, 30), date(2019, 8, 29), date(2019, 2, 28)],
    }
    assert_maps(
        spark,
        lambda day: array(*dates.trailing_window_starts(day).values()),
        expected,
        "date",
    )


def test_timestamps_truncate_to_utc_day_and_hour(spark):
    end_of_day = utc(2019, 3, 1, 23, 59, 59, 999_999)
    pre_epoch = utc(1969, 12, 31, 23, 30)
    expected_days = {end_of_day: date(2019, 3, 1), pre_epoch: date(1969, 12, 31)}
    expected_hours = {end_of_day: utc(2019, 3, 1, 23), pre_epoch: utc(1969, 12, 31, 23)}
    assert_maps(spark, dates.utc_day, expected_days, "timestamp")
    assert_maps(spark, dates.utc_hour, expected_hours, "timestamp")


def test_names_split_at_the_first_space_only(spark):
    expected = {
        "Ada Brook": ["Ada", "Brook"],
        "Solo": ["Solo", ""],
        "A  B": ["A", " B"],
        "Mia Jo Ann ": ["Mia", "Jo Ann "],
        " Lead": ["", "Lead"],
        "Tab\tBed": ["Tab\tBed", ""],
        "No Break": ["No Break", ""],
        "": ["", ""],
        None: [None, ""],
    }
    assert_maps(
        spark, lambda n: array(names.first_name(n), names.last_name(n)), expected
    )


def test_name_words_ignore_case_accents_and_punctuation(spark):
    spellings = ["Zoë O'Dea-Lund", "ZOË  odea,\tLund ", "zoe o’dea lund"]
    assert_maps(
        spark, names.name_words, dict.fromkeys(spellings, ["zoe", "odea", "lund"])
    )


@pytest.mark.parametrize(
    ("header", "plain", "snake"),
    [
        ("Order ID", "order_id", "order_id"),
        ("OrderID", "orderid", "order_id"),
        ("Sub-Category", "sub-category", "sub_category"),
        (" Two  Gaps ", "_two__gaps_", "two_gaps"),
    ],
)
def test_column_name_normalization_matches_in_python_and_spark(
    spark, header, plain, snake
):
    assert (plain_name(header), snake_name(header)) == (plain, snake)
    assert_maps(spark, names.plain_column_name, {header: plain, plain: plain})
    assert_maps(spark, names.snake_column_name, {header: snake, snake: snake})


def generate_csv_lines(count: int) -> dict[str, list[str]]:
    rng, fields_by_line = random.Random(5), {}
    for _ in range(count):
        widths = [rng.randrange(5) for _ in range(rng.randint(1, 6))]
        fields = ["".join(rng.choices('a,"" \\é', k=width)) for width in widths]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    return fields_by_line


def field_texts(line):
    return transform(delimited.split_fields(line), delimited.field_text)


def test_split_fields_round_trips_csv_writer_output(spark):
    fields_by_line = generate_csv_lines(2000)
    assert_maps(spark, field_texts, fields_by_line)
    assert_maps(spark, delimited.has_sound_quoting, dict.fromkeys(fields_by_line, True))
    third_fields = {
        line: [*fields, "", ""][2] or None for line, fields in fields_by_line.items()
    }
    assert_maps(
        spark,
        lambda line: delimited.parse_field(delimited.field_at(line, 2)),
        third_fields,
    )


def test_split_fields_preserves_very_long_field(spark):
    field = 'say "this", ' * 50_000
    line = 'a,"' + field.replace('"', '""') + '",b'
    assert_maps(spark, field_texts, {line: ["a", field, "b"]})


def test_malformed_quoting_is_detected_without_data_loss(spark):
    expected = {
        'a,"b,c': ["a", '"b', "c"],
        'a"b,c': ['a"b', "c"],
        '"a"b,c': ['"a"b', "c"],
    }
    assert_maps(spark, field_texts, expected)
    assert_maps(spark, delimited.has_sound_quoting, dict.fromkeys(expected, False))


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(["", " 5", "1,000", "5d", "NaN", "0x1p3", "٥", None])
    integer_cases = {
        "007": 7,
        "-5": -5,
        "1.0": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_maps(spark, numbers.parse_bigint, invalid_cases | integer_cases)
    assert_maps(
        spark,
        numbers.parse_double,
        invalid_cases | {"-1.5": -1.5, ".5": 0.5, "1e3": 1000.0},
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    cents = {
        0.125: "0.13",
        -0.125: "-0.13",
        0.004: "0",
        1e15: "0",
        float("inf"): "0",
        None: "0",
    }
    expected = {amount: Decimal(text) for amount, text in cents.items()}
    assert_maps(spark, numbers.to_cents, expected, "double")


def test_only_null_safe_hash_avoids_collisions(spark):
    triples = list(itertools.product([None, "", "a", "-", "a||a", "1:a"], repeat=3))
    columns = ["x", "y", "z"]
    df = make_df(spark, "x string, y string, z string", triples)
    hashed_rows = collect_tuples(
        df.select(
            *columns, hashing.concat_hash(columns), hashing.null_safe_hash(columns)
        )
    )
    for *values, concat_digest, _ in hashed_rows:
        text = "||".join(value for value in values if value is not None)
        assert concat_digest == hashlib.sha256(text.encode()).hexdigest()
    assert len({null_safe_digest for *_, null_safe_digest in hashed_rows}) == len(
        triples
    )
