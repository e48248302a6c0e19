import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strongroom.functions.conversions import to_flag, to_integer, to_number, to_time
from strongroom.functions.hashing import hash_diff, hash_key
from strongroom.functions.json_text import (
    LISTED_KEYS,
    is_json_value,
    parse_object_entries,
    with_object_fields,
)
from strongroom.functions.times import (
    OPEN_END,
    hour_start,
    seconds_between,
    timestamp_literal,
    format_timestamp,
    format_utc_iso,
    week_start,
)
from tests.builders import make_df, md5

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    dict: "object",
    list: "array",
}


def apply_to_texts(spark, function, texts):
    return dict(
        make_df(spark, "text string", zip(texts))
        .select("text", function(F.col("text")))
        .collect()
    )


def parse_json_fields(spark, texts):
    return with_object_fields(
        make_df(spark, "text string", zip(texts)), "text", ("a", "b"), "fields"
    )


def generate_mutated_json(count):
    """Yield synthetic JSON strings for fuzzing, each with up to two random mutations."""
    rng = random.Random(1)
    seeds = [
        '{"a":"x","b":1}',
        '{"a":null,"b":{"a":[1,"}"]},"a":2}',
        ' {\n"b":true, "a":"q\\"\\\\\\u00e9"}\n',
        "{ }",
        "[7]",
    ]
    noise = [
        *"{}[]\",:\\ \n\t01-x'é\0\f",
        "null",
        "NaN",
        '"a":',
        ',"_seal":"1"',
        *seeds,
        "",
    ]
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(noise)
                + text[position + rng.randrange(2) :]
            )
        yield text


def parse_json_strictly(text):
    try:
        return True, json.loads(text, parse_constant=int)
    except ValueError:
        return False, None


def test_json_parsing_matches_strict_parser(spark):
    df = parse_json_fields(spark, set(generate_mutated_json(30_000)))
    df = df.select("*", is_json_value(df.text), parse_object_entries(df.text))
    for text, fields, is_valid, entries in df.collect():
        expected_valid, value = parse_json_strictly(text)
        assert is_valid == expected_valid, text
        assert (
            (fields is not None) == (entries is not None) == isinstance(value, dict)
        ), text
        if fields is None:
            continue
        assert len(entries) == len(value), text
        assert set(entries) == {
            (
                key,
                JSON_TYPES.get(type(item), "number"),
                len(item) if isinstance(item, str) else None,
            )
            for key, item in value.items()
        }, text
        for key in "ab":
            item = value.get(key)
            assert item == (
                fields[key] if isinstance(item, str | None) else json.loads(fields[key])
            ), text
            assert (key in value) == (
                fields[key] is not None or key in (fields[LISTED_KEYS] or ())
            ), text


def test_json_numbers_are_normalized_to_shortest_plain_notation(spark):
    cases = {
        "7": "7",
        "7.0": "7.0",
        "1.50": "1.5",
        "1e3": "1000.0",
        "0.00042": "0.00042",
        "-12345678.5": "-12345678.5",
        "12345678.0": "12345678.0",
        "123456789012345678901234567890": "123456789012345678901234567890",
        '"4.2E-4"': "4.2E-4",
        '"4.2\\u0045-4"': "4.2E-4",
        '0.00042, "note": "4.2E-4"': "0.00042",
        '"1.0E7", "a": 1e7': "10000000.0",
        "0.0000001": "0.0000001",
        "-120e-9": "-0.00000012",
        "2e23": "2" + "0" * 23 + ".0",
        "1.5E+300": "15" + "0" * 299 + ".0",
        "1e999": "1e999",
        '"\\"Infinity\\""': '"Infinity"',
        "0": "0",
        "-0": "-0",
        '1.50, "b": -0': "1.5",
        '"1.50", "b": 1e-9': "1.50",
        "9" * 1200: "9" * 1200,
    }
    expected = {f'{{"a": {number}}}': text for number, text in cases.items()}
    assert (
        dict(parse_json_fields(spark, expected).select("text", "fields.a").collect())
        == expected
    )


def test_json_fields_are_preserved_with_deep_nesting_and_long_numbers(spark):
    nested_array = "[" * 1100 + "]" * 1100
    texts = [
        f'{{"other": {value}, "a": 1e-9, "b": null}}'
        for value in (nested_array, "9" * 1200)
    ]
    for row in parse_json_fields(spark, texts).collect():
        assert row.fields.a == "0.000000001" and "b" in row.fields[LISTED_KEYS]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("conversion", "accepted", "refused"),
    [
        (
            to_integer,
            {"7": 7, "007": 7, " +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            [
                "7.0",
                "",
                "2147483648",
                "\t7",
                "7\n",
                "1e3",
                "\N{ARABIC-INDIC DIGIT SEVEN}",
                "true",
            ],
        ),
        (
            to_number,
            {"0.50": 0.5, "-1e1": -10.0, "+2": 2.0},
            ["NaN", "Infinity", "0,5", " 1", ".5", "1e999", "1d"],
        ),
        (to_flag, {"true": True, "false": False}, ["True", "yes", "1", ""]),
        (
            to_time,
            {
                "2024-01-01T10:00:00+03:00": datetime(2024, 1, 1, 10),
                "2024-03-10 02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500_000),
                "2024-02-29T23:59:59.999999": datetime(
                    2024, 2, 29, 23, 59, 59, 999_999
                ),
            },
            [
                "2024-01-01",
                "2023-02-29T00:00:00",
                "0000-01-01T00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T10:00:60",
                "2024-01-01T10:00:00.1234567",
                "2024-01-01T10:00:00\n",
                "1710000000000",
            ],
        ),
    ],
)
def test_conversions_parse_valid_input_and_return_null_otherwise(
    spark, ansi, conversion, accepted, refused
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = accepted | dict.fromkeys([*refused, None])
    assert apply_to_texts(session, conversion, expected) == expected


def test_hashes_are_compatible_with_existing_vaults(spark):
    null_string = F.lit(None).cast("string")
    hashes_df = spark.range(1).select(
        hash_key(F.lit("007")),
        hash_key(null_string),
        hash_diff(F.lit("17.0"), F.lit(True)),
        hash_diff(null_string, null_string),
        hash_diff(F.lit("é"), null_string, separator="|", null_text="-"),
    )
    assert hashes_df.first() == (
        "9e94b15ed312fa42232fd87a55db0d39",
        None,
        md5("17.0true"),
        md5(""),
        md5("é|-"),
    )


def test_time_functions_preserve_wall_clock_time_in_dst_gap(spark):
    dst_gap_time = timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 120_000))
    result_df = spark.range(1).select(
        format_timestamp(dst_gap_time),
        format_timestamp(timestamp_literal(OPEN_END)),
        format_utc_iso(dst_gap_time),
        format_utc_iso(hour_start(dst_gap_time)),
        week_start(dst_gap_time),
        seconds_between(timestamp_literal(datetime(2024, 3, 10, 3, 30)), dst_gap_time),
    )
    assert result_df.first() == (
        "2024-03-10 02:30:00.120000",
        "9999-12-31 00:00:00.000000",
        "2024-03-10T02:30:00.120000+00:00",
        "2024-03-10T02:00:00+00:00",
        date(2024, 3, 4),
        -3599.88,
    )
