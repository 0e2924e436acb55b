"""Strict JSON parsing with built-in Spark functions.

By default, `from_json` accepts single quotes and NaN, ignores trailing content after the first value,
does not distinguish the number 7 from the string "7", and rejects a whole document over one very long
number or key or one deeply nested value. These helpers work around those limitations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Spark can skip a value of any depth, but cannot return one nested about 1,000 levels deep.
_MAX_NESTING_DEPTH = 500

# Spark also cannot read keys over 50,000 characters. Capture a string's quotes and its first 1,000 characters.
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'
_STRING_START_AND_END = rf'("{_CHARACTER}{{0,1000}}+){_CHARACTER}*+("?)'

# Every string is prefixed with this tag before parsing. No other JSON value starts with it,
# so strings can still be identified after Spark strips their quotes.
_STRING_TAG = "~"
_STRING_AFTER_QUOTE = r'((?:[^"\\]++|\\.)*+"?)'

_NO_BRACKET = rf'[^"\[\]{{}}]++|"{_STRING_AFTER_QUOTE}'
_FLAT_RUN_OR_BRACKET = (
    rf"(?:{_NO_BRACKET}|[\[{{](?:{_NO_BRACKET})*+[\]}}])++|[\[\]{{}}]"
)

# Fast path: a compact object of short ASCII strings and integers is well-formed, and Spark returns it unchanged.
_PLAIN_STRING = r'"[ !#-\[\]-~]{0,1000}+"'
_PLAIN_MEMBER = rf"{_PLAIN_STRING}:(?:{_PLAIN_STRING}|0|-?[1-9][0-9]{{0,18}}+)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"


def is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel parses as the
    second and last element only if the text is one complete value with no trailing content.

    Text that fails but is long enough to exceed a parser limit is parsed again with its value skipped: once as
    an object member and once as an array element. Only a single value is valid in both positions.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    fallback_json = F.format_string(
        '{"member": %1$s, "elements": [%1$s], "seal": %2$s}',
        _truncate_long_strings(text),
        sentinel,
    )
    passes_fallback = F.from_json(fallback_json, "seal string", _STRICT_JSON_OPTIONS)[
        "seal"
    ].eqNullSafe(sentinel)
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel)) | (
        (F.octet_length(text) > 2 * _MAX_NESTING_DEPTH) & passes_fallback
    )


def is_well_formed_element(text: Column) -> Column:
    """Like `is_well_formed`, but optimized for many short inputs: simple objects bypass the parser."""
    return F.when(text.rlike(_PLAIN_OBJECT), True).otherwise(is_well_formed(text))


def is_array(text: Column) -> Column:
    """Check whether the text is a well-formed JSON array."""
    return text.rlike(r"\A\s*\[") & is_well_formed(text)


def is_object_with_key(text: Column, key: str) -> Column:
    """Check whether the text is a well-formed JSON object with the given top-level key."""
    has_key = F.map_contains_key(_parse_json(text, "map<string, string>"), key)
    return text.rlike(r"\A\s*\{") & is_well_formed(text) & has_key


def parse_array_values(text: Column) -> Column:
    """Parse a well-formed JSON array into elements, with strings tagged as the functions below expect."""
    return _parse_json(_tag_strings(text), "array<string>")


def parse_element_value(text: Column) -> Column:
    """Parse a single well-formed element into the value that `parse_array_values` would return for it."""
    parsed = F.get(parse_array_values(F.concat(F.lit("["), text, F.lit("]"))), 0)
    return F.when(text.rlike(_PLAIN_OBJECT), _tag_strings(text)).otherwise(parsed)


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_STRING_AFTER_QUOTE}', f'"{_STRING_TAG}$1')


def _parse_json(text: Column, schema: str) -> Column:
    """Parse well-formed JSON. If it exceeds Spark's limits, truncate long strings and deep nesting and retry."""
    return F.coalesce(
        *(
            F.from_json(candidate, schema, _STRICT_JSON_OPTIONS)
            for candidate in (
                text,
                _truncate_deep_nesting(_truncate_long_strings(text)),
            )
        )
    )


def _truncate_long_strings(text: Column) -> Column:
    return F.regexp_replace(text, _STRING_START_AND_END, "$1$2")


def _truncate_deep_nesting(text: Column) -> Column:
    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        appended = F.when(
            F.least(depth, acc["depth"]) < _MAX_NESTING_DEPTH,
            F.concat(acc["text"], token),
        )
        return F.struct(
            depth.alias("depth"), appended.otherwise(acc["text"]).alias("text")
        )

    initial = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_FLAT_RUN_OR_BRACKET), 0),
        initial,
        consume_token,
    )["text"]


def is_object(value: Column) -> Column:
    """Check whether a parsed value is a JSON object."""
    return value.isNotNull() & value.startswith("{")


def members(value: Column, keys: list[str]) -> Column:
    """Extract an object's values for `keys` into a struct. Keys are case-sensitive; duplicates use the last value."""

    def build_schema(prefix: str) -> StructType:
        return StructType([StructField(prefix + key, StringType()) for key in keys])

    return F.when(
        is_object(value),
        F.from_json(value, build_schema(_STRING_TAG), _STRICT_JSON_OPTIONS).cast(
            build_schema("")
        ),
    )


def extract_string_value(value: Column) -> Column:
    """Return the untagged content of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2)))


def serialize_json(value: Column) -> Column:
    """Serialize a parsed value back to JSON."""
    array_json = F.to_json(F.array(extract_string_value(value)))
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), F.btrim(array_json, F.lit("[]")))
        .otherwise(
            F.regexp_replace(value, f'"{_STRING_TAG}{_STRING_AFTER_QUOTE}', '"$1')
        )
    )
