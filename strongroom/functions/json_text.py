"""Strict JSON parsing on top of `from_json`.

`from_json` stops at the end of the first value and ignores trailing content, so `{"a": 1} junk` would pass.
To detect this, a sentinel containing the input's hash is appended before parsing. The input can't contain its
own hash, so the sentinel appears in the result only if the parser consumed the entire input as one value.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Field added by `with_object_fields` to distinguish an explicit JSON null from a missing key.
LISTED_KEYS = "_listed_keys"

_TEMP_COLUMN = "_json"
_SENTINEL_KEY = "_seal"
_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_WHITESPACE = " \t\r\n"
_EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}"
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_NUMBER_TOKEN_PATTERN = r"(-?\d[\d.eE+-]*+)"
_DECIMAL_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
# Matches the parser's output for numbers it reformats: -0, and decimals that are small, large or out of double range.
_REFORMATTED_NUMBER_PATTERN = r'\n(?:0|-?\d\.\d+E-?\d+|"-?Infinity")\n'


def with_object_fields(
    df: DataFrame, input_col: str, keys: tuple[str, ...], output_col: str
) -> DataFrame:
    """Parse the top-level `keys` of the JSON in `input_col` into a struct of strings named `output_col`.

    The struct is null unless the input is exactly one JSON object. Strings are unescaped, other values are
    returned as JSON, and duplicate keys take the last value. Integers keep their original text. Decimals are
    parsed as doubles and formatted without an exponent, or keep their original text if out of double range.
    A field is null if its key is missing or set to JSON null. When the input may contain a JSON null, the extra
    field `LISTED_KEYS` lists the object's keys; all other inputs skip that second parse.

    The struct is emitted through a single-row generator. Catalyst doesn't push filters through a generator, so
    each row is parsed once instead of once per field referenced by a downstream filter.
    """
    for step in _build_parse_steps(input_col, keys):
        df = df.withColumn(_TEMP_COLUMN, step)
    return df.selectExpr(
        f"* EXCEPT ({_TEMP_COLUMN})",
        f"explode_outer(array({_TEMP_COLUMN})) AS {output_col}",
    )


@cache
def _build_parse_steps(
    input_col: str, keys: tuple[str, ...]
) -> tuple[Column, Column, Column]:
    """Build the sentinel, parse and extract steps. Separate projections let all but the parse use codegen."""
    text = F.col(input_col)
    previous = F.col(_TEMP_COLUMN)
    schema = StructType(
        [
            StructField(key, StringType())
            for key in (*keys, _SENTINEL_KEY, _CORRUPT_RECORD_COLUMN)
        ]
    )
    # `json_object_keys` is cheaper, but needs a fallback because its depth and number limits aren't configurable.
    listed_keys = F.when(
        text.contains("null"),
        F.coalesce(F.json_object_keys(text), _present_keys(text, keys)),
    )

    def build_struct(values: Column | list[Column]) -> Column:
        return F.struct(
            *(values[index].alias(key) for index, key in enumerate(keys)),
            listed_keys.alias(LISTED_KEYS),
        )

    def restore_numbers(tokens: Column) -> Column:
        return F.zip_with(
            F.array(*fields),
            F.array(*(tokens[f":{key}"] for key in keys)),
            _restore_exact_number,
        )

    fields = [previous[key] for key in keys]
    is_reformatted = F.concat_ws("\n", F.lit(""), *fields, F.lit("")).rlike(
        _REFORMATTED_NUMBER_PATTERN
    )
    extracted = F.when(
        is_reformatted,
        _bind(_bind(_parse_tagged_tokens(text, keys), restore_numbers), build_struct),
    ).otherwise(build_struct(fields))
    return (
        _append_sentinel_key(text, _seal(text)),
        F.when(
            previous.isNotNull(), F.from_json(previous, schema, _STRICT_JSON_OPTIONS)
        ),
        F.when(
            previous[_CORRUPT_RECORD_COLUMN].isNull()
            & (previous[_SENTINEL_KEY] == _seal(text)),
            extracted,
        ),
    )


def parse_object_entries(text: Column) -> Column:
    """Return (key_name, json_type, string_length) per distinct top-level key, or null if `text` isn't a JSON object.

    `7` and `"7"` are indistinguishable once parsed as strings, so each JSON string is first prefixed with a marker.
    """
    tagged_json = F.regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1"')

    def describe_entry(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == _STRING_MARKER, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key_name"),
            json_type.alias("json_type"),
            F.when(first_char == _STRING_MARKER, F.length(entry["value"]) - 1)
            .cast("bigint")
            .alias("string_length"),
        )

    def deduplicate_entries(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        unique_entries = F.filter(
            reversed_entries,
            lambda entry, i: (i > 0) & (F.array_position(keys, entry["key"]) == i + 1),
        )
        return F.when(
            F.get(reversed_entries, 0)["value"] == _seal(text),
            F.transform(unique_entries, describe_entry),
        )

    json_with_sentinel = _bind(
        tagged_json, lambda json_text: _append_sentinel_key(json_text, _seal(text))
    )
    parsed = F.from_json(json_with_sentinel, "map<string,string>", _STRICT_JSON_OPTIONS)
    return _bind(F.reverse(F.map_entries(parsed)), deduplicate_entries)


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type."""
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(_seal(text))


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _append_sentinel_key(text: Column, sentinel: Column) -> Column:
    """Insert the sentinel entry before the closing brace of `text`, or return null if it doesn't end with one."""

    def insert_sentinel(trimmed: Column) -> Column:
        unclosed_json = F.substr(
            trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
        ).cast("string")
        key = F.when(
            trimmed.rlike(_EMPTY_OBJECT_PATTERN), f'"{_SENTINEL_KEY}":"'
        ).otherwise(f',"{_SENTINEL_KEY}":"')
        return F.when(
            trimmed.endswith("}"), F.concat(unclosed_json, key, sentinel, F.lit('"}'))
        )

    return F.coalesce(
        insert_sentinel(text), insert_sentinel(F.btrim(text, F.lit(_WHITESPACE)))
    )


def _present_keys(text: Column, keys: tuple[str, ...]) -> Column:
    """Return the `keys` present in the object. JSON nulls are replaced before parsing so their keys are included."""
    without_nulls = F.regexp_replace(text, r"(?<=[:\s])null\b", "true")
    parsed = F.from_json(
        without_nulls,
        StructType([StructField(key, StringType()) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )
    return _bind(
        parsed,
        lambda fields: F.array_compact(
            F.array(*(F.when(fields[k].isNotNull(), k) for k in keys))
        ),
    )


def _parse_tagged_tokens(text: Column, keys: tuple[str, ...]) -> Column:
    """Parse the object with tagged tokens: a string or key `x` becomes `:x`, and a number like `1e3` becomes `1e3:`."""
    tagged_json = F.regexp_replace(
        text, f"{_STRING_TOKEN_PATTERN}|{_NUMBER_TOKEN_PATTERN}", '"$2:$1"'
    )
    return F.from_json(
        tagged_json,
        StructType([StructField(f":{key}", StringType()) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )


def _restore_exact_number(field: Column, tagged_token: Column) -> Column:
    """Reformat a parsed field if its source token is a number, leaving other fields unchanged."""

    def format_token(token: Column) -> Column:
        shorter = F.when(F.length(token) < F.length(field), token).otherwise(field)
        number = F.when(field.contains("E"), _bind(shorter, _to_plain_decimal)).when(
            field.contains("."), field
        )
        return F.when(token.rlike(_DECIMAL_PATTERN), number.otherwise(token)).otherwise(
            field
        )

    return _bind(F.substring_index(tagged_token, ":", 1), format_token)


def _to_plain_decimal(decimal: Column) -> Column:
    """Convert scientific notation to plain decimal notation, trimming redundant leading and trailing zeros."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(decimal, _DECIMAL_PATTERN, group) for group in range(1, 5)
    )
    shift = F.coalesce(exponent.try_cast("int"), F.lit(0))
    padding = F.repeat(F.lit("0"), F.abs(shift) + 1)
    point_position = F.length(padding) + F.length(integer_part) + shift
    shifted = F.overlay(
        F.concat(padding, integer_part, fraction, padding),
        F.lit("."),
        point_position + 1,
        0,
    )
    return F.concat(sign, F.regexp_extract(shifted, r"\A0*(\d+\.\d+?)0*\z", 1))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)
