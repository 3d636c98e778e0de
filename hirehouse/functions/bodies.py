"""Expressions for parsing request bodies of the form ``{"table": name, "rows": [record, ...]}``.

Values are parsed as strings: JSON strings are decoded, JSON null becomes null and any other value
keeps its JSON text. Unlike a typed parse, one invalid value does not affect the others. Keys are
case-sensitive, and a duplicate key takes its last value. Numbers of any length are kept verbatim.

Spark's JSON library has one limit that cannot be configured: a body fails to parse if a value that
must be read as a string is nested more than 1,000 levels deep.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirehouse.functions.columns import let, quote_identifier
from hirehouse.functions.convert import INTEGER_PATTERN, is_full_match

RECORD_MAPS_TYPE = "array<map<string,string>>"
STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
PLACEHOLDER_KEY = "unused"
STRING_MARKER = " "
MARKED_TABLE_KEY = STRING_MARKER + "table"
MARKED_ROWS_KEY = STRING_MARKER + "rows"
STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+")'

# The parser would reformat floats and reject very long keys, so both are escaped as string values
# with a marker: 1.50 becomes "<number>1.50", and "k": v becomes "<key>": "k", "<value>": v.
ESCAPE_MARKER = "~5c1f0e7a9b3d4862~"
NUMBER_MARK, KEY_MARK, VALUE_MARK = (
    ESCAPE_MARKER + kind for kind in ("number", "key", "value")
)
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
FLOAT_PATTERN = (
    r"(?:-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)
UP_TO_FLOAT_PATTERN = (
    rf'(?:{STRING_PATTERN}|[^"\d-]++|(?!{FLOAT_PATTERN})[-+.\deE]++)*+'
)
LONG_KEY_LENGTH = 20_000
LONG_KEY_PATTERN = rf'"(?:[^"\\]|\\.){{{LONG_KEY_LENGTH},}}+"(?=\s*+:)'
UP_TO_LONG_KEY_PATTERN = rf'(?:[^"]++|(?!{LONG_KEY_PATTERN}){STRING_PATTERN})*+'
MAYBE_NON_STRING_PATTERN = rf"\A(?:[-\d\[{{]|{NUMBER_MARK}|(?:true|false)\z)"


def parse(body: Column, keys: Collection[str]) -> Column:
    """Parse a body into ``struct<table, rows>``; null for invalid JSON or non-record rows.

    Records retain only ``keys``; read them with ``get_record_value``. A JSON null in ``rows``
    becomes a null record.
    """
    json_schema, safe_schema = (
        f"table: string, rows: array<{schema}>"
        for schema in _build_record_schemas(keys)
    )
    return let(
        _parse_json_object(body, json_schema).cast(f"struct<{safe_schema}>"),
        lambda parsed: parsed.withField(
            "rows", F.transform(parsed["rows"], _make_record_unescaper(keys))
        ),
    )


def parse_record(element: Column, keys: Collection[str]) -> Column:
    """Parse an element's JSON text into a record; null if it is not a JSON object."""
    json_schema, safe_schema = _build_record_schemas(keys)
    record = F.from_json(_escape_tokens(element), json_schema, STANDARD_JSON_OPTIONS)
    return F.when(
        element.startswith("{"),
        let(record.cast(safe_schema), _make_record_unescaper(keys)),
    )


def get_record_value(record: Column, key: str) -> Column:
    """Return the record's value for ``key``; null if the key is missing or set to JSON null."""
    return record[_case_safe_field_name(key)]


def table_name(body: Column, parsed: Column) -> Column:
    """Return the body's ``table`` if it is a JSON string, reparsing if its type is ambiguous."""
    marked = _parse_json_object(mark_strings(body), f"`{MARKED_TABLE_KEY}`: string")[
        MARKED_TABLE_KEY
    ]
    is_string = ~parsed["table"].rlike(MAYBE_NON_STRING_PATTERN)
    return F.when(is_string, parsed["table"]).otherwise(let(marked, unmark))


def extract_record_keys(body: Column) -> Column:
    """Return all keys of each record, to distinguish missing keys from null values."""
    return F.transform(
        _parse_json_object(body, f"rows: {RECORD_MAPS_TYPE}")["rows"],
        lambda r: F.map_keys(r),
    )


def extract_record_json(body: Column) -> Column:
    """Return the JSON text of each record, assuming ``rows`` contains only records."""
    return F.transform(
        _parse_json_object(body, "rows: array<string>")["rows"], _unescape_tokens
    )


def elements(body: Column) -> Column:
    """Return the JSON text of each ``rows`` element of any type; null if it is not an array."""

    def to_json_text(element: Column, marked: Column) -> Column:
        requoted = F.when(
            marked.startswith(STRING_MARKER), F.to_json(element.cast("variant"))
        )
        return F.coalesce(requoted, element, F.lit("null"))

    marked = _parse_json_object(
        mark_strings(body), f"`{MARKED_ROWS_KEY}`: array<string>"
    )[MARKED_ROWS_KEY]
    return F.zip_with(extract_record_json(body), marked, to_json_text)


def mark_strings(body: Column) -> Column:
    """Prefix every JSON string, including keys, with a marker space.

    The marker distinguishes ``7`` from ``"7"`` when both are parsed as strings. If there are no
    escaped quotes, adding a space after every quote is enough: JSON ignores spaces outside strings.
    """
    return F.when(
        body.contains('\\"'),
        F.regexp_replace(body, STRING_TOKEN_PATTERN, f'"{STRING_MARKER}$1'),
    ).otherwise(F.replace(body, F.lit('"'), F.lit(f'"{STRING_MARKER}')))


def parse_marked(body: Column) -> Column:
    """Parse into ``struct<table, rows>`` with strings marked and records as maps of all entries."""
    fields = f"`{MARKED_TABLE_KEY}`: string, `{MARKED_ROWS_KEY}`: {RECORD_MAPS_TYPE}"
    return _parse_json_object(mark_strings(body), fields).cast(
        f"struct<table: string, rows: {RECORD_MAPS_TYPE}>"
    )


def entries(record: Column) -> Column:
    """Convert a ``parse_marked`` record to ``array<struct<key, value>>``.

    Entry order and duplicate keys are preserved.
    """

    def restore_long_keys(items: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            long_key = F.when(
                entry["key"] == VALUE_MARK, F.get(items, index - 1)["value"]
            )
            return entry.withField("key", F.coalesce(long_key, entry["key"]))

        return F.filter(
            F.transform(items, restore_key), lambda entry: entry["key"] != KEY_MARK
        )

    raw_entries = F.map_entries(record)
    return F.when(
        F.map_contains_key(record, KEY_MARK), let(raw_entries, restore_long_keys)
    ).otherwise(raw_entries)


def unmark(marked: Column) -> Column:
    """Strip the string marker from a key or value; null if the value was not a JSON string."""
    return F.when(
        marked.startswith(STRING_MARKER),
        F.substr(marked, F.lit(len(STRING_MARKER) + 1)),
    )


def json_kind(marked: Column) -> Column:
    """Classify a marked value as null, string, object, array, boolean, integer or fraction."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(is_full_match(marked, f"(?:{NUMBER_MARK})?{INTEGER_PATTERN}"), "integer")
        .otherwise("fraction")
    )


def _build_record_schemas(keys: Collection[str]) -> tuple[str, str]:
    """Return two struct schemas for ``keys``: one with original names, one with case-safe names."""
    keys = sorted(keys) or [PLACEHOLDER_KEY]
    json_fields, safe_fields = (
        ", ".join(f"{quote_identifier(name)}: string" for name in names)
        for names in (keys, map(_case_safe_field_name, keys))
    )
    return f"struct<{json_fields}>", f"struct<{safe_fields}>"


def _case_safe_field_name(key: str) -> str:
    """Return a field name that keeps ``ID`` distinct from ``id``, since Spark ignores case."""
    return key if key == key.lower() else f"{key}_{key.encode().hex()}"


def _escape_tokens(text: Column) -> Column:
    """Escape the floats and long keys in JSON text so that parsing preserves them."""

    def escape_floats(raw: Column) -> Column:
        escaped = F.regexp_replace(
            raw, rf"\G({UP_TO_FLOAT_PATTERN})({FLOAT_PATTERN})", f'$1"{NUMBER_MARK}$2"'
        )
        return F.when(raw.rlike(r"\d(?:[.eE]|(?<=-0)(?!\d))"), escaped).otherwise(raw)

    replacement = f'$1"{KEY_MARK}":$2,"{VALUE_MARK}"'
    keys_escaped = F.regexp_replace(
        text, rf"\G({UP_TO_LONG_KEY_PATTERN})({LONG_KEY_PATTERN})", replacement
    )
    is_long = F.octet_length(text) > LONG_KEY_LENGTH
    return let(F.when(is_long, keys_escaped).otherwise(text), escape_floats)


def _unescape_tokens(value: Column) -> Column:
    """Reverse ``_escape_tokens`` for an escaped float or JSON text containing escape markers."""
    keys_restored = F.regexp_replace(
        value, f'"{KEY_MARK}":({STRING_PATTERN}),"{VALUE_MARK}"', "$1"
    )
    unescaped = F.regexp_replace(
        keys_restored, rf'"?{NUMBER_MARK}([-+.\deE]++)"?', "$1"
    )
    return F.when(value.contains(ESCAPE_MARKER), unescaped).otherwise(value)


def _make_record_unescaper(keys: Collection[str]) -> Callable[[Column], Column]:
    """Return a function that applies ``_unescape_tokens`` to a record's values for ``keys``."""
    fields = [_case_safe_field_name(key) for key in sorted(keys) or [PLACEHOLDER_KEY]]
    return lambda record: F.when(
        record.isNotNull(),
        F.struct(*(_unescape_tokens(record[field]).alias(field) for field in fields)),
    )


def _parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` from the text; null unless it is exactly one JSON object of that schema.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text
    is parsed inside an array, between two sentinel objects that hold its digest. A text cannot
    contain its own digest, so input that closes or reopens the array fails the sentinel check.
    """

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        array_items = F.concat(
            sentinel, F.lit(","), _escape_tokens(text), F.lit(","), sentinel
        )
        parsed = F.from_json(
            F.concat(F.lit('{"documents":['), array_items, F.lit("]}")),
            f"documents array<struct<{fields}, seal: string>>, unparsed string",
            STANDARD_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unparsed"},
        )
        return let(
            parsed, lambda envelope: _extract_between_sentinels(envelope, digest)
        )

    return let(F.sha2(text, 256), parse_with_sentinels)


def _extract_between_sentinels(envelope: Column, digest: Column) -> Column:
    documents = envelope["documents"]
    has_sentinels = (F.get(documents, 0)["seal"] == digest) & (
        F.get(documents, 2)["seal"] == digest
    )
    return F.when(
        F.isnull(envelope["unparsed"]) & has_sentinels,
        F.get(documents, 1).dropFields("seal"),
    )
