from datetime import date
from decimal import Decimal

from pyspark.sql.functions import concat, lit

from tests.support.compare import assert_evaluates_to, evaluate
from tests.support.rows import NOON, at
from weirflow.functions import values
from weirflow.functions.headers import get_numeric_header, build_numeric_header


def test_timestamp_parsing_requires_exact_format(spark):
    valid_inputs = [
        "2024-02-29 23:59:59.999",
        "1969-12-31 00:00:00.001",
        "9999-12-31 00:00:00.000",
    ]
    invalid_inputs = [
        None,
        "",
        "2025-02-29 00:00:00.000",
        "2025-02-03 24:00:00.000",
        "2025-02-03 00:00:60.000",
        "2025-02-03 00:00:00",
        "2025-02-03T00:00:00.000",
        "2025-2-3 00:00:00.000",
        " 2025-02-03 00:00:00.000",
        "2025-02-03 00:00:00.000\n",
        "２０２５-02-03 00:00:00.000",
    ]
    expected = {text: at(text) for text in valid_inputs} | dict.fromkeys(invalid_inputs)
    assert_evaluates_to(spark, values.readable_time, expected)


def test_amount_parsing_allows_up_to_12_integer_and_6_fractional_digits(spark):
    valid_inputs = ["0", "-0.5", "007", "999999999999.999999"]
    invalid_inputs = [
        "",
        "+1",
        ".5",
        "5.",
        "1,5",
        "1e3",
        " 1",
        "1\n",
        "1234567890123",
        "0.1234567",
    ]
    expected = {text: Decimal(text) for text in valid_inputs} | dict.fromkeys(
        invalid_inputs
    )
    assert_evaluates_to(spark, values.readable_amount, expected)


def test_boolean_parsing_accepts_only_lowercase_true_or_false(spark):
    expected = {
        "true": True,
        "false": False,
        "True": None,
        "1": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, values.readable_flag, expected)


def test_date_and_hour_truncation_use_utc(spark):
    end_of_day = at("2025-02-03 23:59:59.999")
    before_epoch = at("1969-12-31 23:59:59.5")
    expected_dates = {end_of_day: date(2025, 2, 3), before_epoch: date(1969, 12, 31)}
    expected_hours = {
        end_of_day: at("2025-02-03 23:00"),
        before_epoch: at("1969-12-31 23:00"),
    }
    assert_evaluates_to(spark, values.utc_date, expected_dates, "timestamp")
    assert_evaluates_to(spark, values.utc_hour, expected_hours, "timestamp")


def test_millis_between_floors_positive_and_negative_intervals(spark):
    expected = {at("2025-02-10 12:00:00.0019"): 1, at("2025-02-10 11:59:59.9999"): -1}
    assert_evaluates_to(
        spark, lambda end: values.millis_between(lit(NOON), end), expected, "timestamp"
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    assert_evaluates_to(
        spark, values.as_text, {b"a\xffb": "a\ufffdb", b"": "", None: None}, "binary"
    )


def test_only_ascii_letters_are_lowercased(spark):
    assert_evaluates_to(spark, values.ascii_lower, {"AZ-ÄİK": "az-Äİk"})


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ["ab", ""],
        ["a", "b"],
        ["", "ab"],
        [None, "ab"],
        ["ab", None],
        ["null", "ab"],
    ]
    fingerprints = evaluate(
        spark, lambda pair: values.fingerprint(pair[0], pair[1]), pairs, "array<string>"
    )
    assert len(set(fingerprints)) == len(pairs)


def test_numeric_header_round_trips(spark):
    def round_trip(number):
        headers = concat(
            build_numeric_header("x", lit(1)), build_numeric_header("n", number)
        )
        return get_numeric_header(headers, "n")

    assert_evaluates_to(spark, round_trip, {0: 0, -(2**63): -(2**63)}, "bigint")
