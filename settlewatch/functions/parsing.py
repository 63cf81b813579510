"""Strict parsers for untrusted text. Malformed input returns null instead of failing the job.

Each parser takes the name of the string column to parse.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from settlewatch.schemas import MONEY, STRING, struct_of

# Spark's casts are more lenient than the wire formats, so validate against these patterns first.
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_EXPONENT = f"[eE]{_INTEGER}"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Use SQL literals because a Python datetime this early would be converted via the Julian calendar.
_MIN_TIMESTAMP = "TIMESTAMP_LTZ '0001-01-01 00:00:00Z'"
_MAX_TIMESTAMP = "TIMESTAMP_LTZ '9999-12-31 23:59:59.999999Z'"

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
# Matches a field's enclosing quotes or an escaped (doubled) quote inside it.
_CSV_QUOTING = r'\A"|"\z|"(")'

# Random token that senders cannot guess or forge.
_SENTINEL = f"s{secrets.token_hex(8)}"
# Match everything up to the next numeric JSON value, skipping string literals, and then the number itself.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matching(column, {_INTEGER: column}, "INT")


def parse_amount(column: str) -> Column:
    """Parse a decimal with optional sign and exponent, rounding half away from zero to whole cents."""
    text = f"trim({column})"
    # Extreme exponents make even try_cast to decimal raise or hang. Such values either round to 0 cents or
    # overflow regardless of their digits, so a double approximation is enough to tell which.
    approx = f"try_cast({text} AS DOUBLE)"
    formats = {
        _DECIMAL: text,
        _DECIMAL
        + _EXPONENT: f"if(abs({approx}) BETWEEN 1e-3 AND 1e9, {text}, string({approx}))",
    }
    return _cast_if_matching(text, formats, MONEY.simpleString())


def parse_date(column: str) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    text = f"trim({column})"
    return _cast_if_matching(text, {_DAY: text}, "DATE")


def parse_timestamp(column: str) -> Column:
    """Parse an ISO date or timestamp in the years 1 to 9999, assuming UTC if it has no offset."""
    text = f"trim({column})"
    formats = {
        _DAY + _TIME + _ZONE: text,
        _DAY + _TIME: f"{text} || 'Z'",
        _DAY: f"{text} || 'T00:00:00Z'",
    }
    timestamp = _cast_if_matching(text, formats, "TIMESTAMP_LTZ")
    return F.when(
        timestamp.between(F.expr(_MIN_TIMESTAMP), F.expr(_MAX_TIMESTAMP)), timestamp
    )


def parse_json(column: str | Column, schema: DataType) -> Column:
    """Parse a string containing exactly one well-formed JSON document that matches ``schema``.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped as the first
    entry of a two-entry map. The second key is a sentinel that input escaping the wrapper cannot forge.
    """
    wrapper = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"text":'),
            column,
            F.lit(f',"{_SENTINEL}":null}}}}'),
        ),
        struct_of(**{_SENTINEL: MapType(STRING, schema)}, unreadable=STRING),
        _STRICT_JSON,
    )
    entries = wrapper[_SENTINEL]
    return F.when(
        wrapper["unreadable"].isNull()
        & (F.map_keys(entries) == F.lit(["text", _SENTINEL])),
        entries["text"],
    )


def may_have_reformatted_number(column: str) -> Column:
    """Check whether a string from :func:`parse_json` may contain a number reformatted by conversion to double."""
    return F.expr(
        f"""{column} < ':' AND (contains({column}, '.') OR contains({column}, 'Infinity') OR {column} = '0')
            OR startswith({column}, '[') OR startswith({column}, '{{')"""
    )


def parse_json_verbatim(column: str, field_names: Sequence[str]) -> Column:
    """Parse the given JSON fields into a struct of strings, preserving the original number formatting.

    Each number is rewritten as a sentinel-prefixed string before parsing. This function is slow.
    """

    def strip_sentinel(text: Column) -> Column:
        return F.regexp_replace(text, f'\\A{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1")

    tagged = F.regexp_replace(
        column, _UP_TO_NUMBER + _JSON_NUMBER, f'$1"{_SENTINEL}$2"'
    )
    # Bind each intermediate value through a single-element array so it is evaluated only once.
    parsed = F.transform(
        F.array(tagged),
        lambda text: parse_json(text, struct_of(**dict.fromkeys(field_names, STRING))),
    )
    return F.transform(
        parsed,
        lambda fields: F.struct(
            [strip_sentinel(fields[name]).alias(name) for name in field_names]
        ),
    )[0]


def split_csv(column: str) -> Column:
    """Split an RFC 4180 line into fields, with quotes intact, so the field count can be validated."""
    quote_aware_split = f"regexp_extract_all({column} || ',', r'{_CSV_FIELD}')"
    return F.expr(
        f"""if(contains({column}, '"'), {quote_aware_split}, split({column}, ','))"""
    )


def csv_field(column: str, index: int) -> Column:
    """Extract and unquote a field from :func:`split_csv`. Return null if it is empty or missing."""
    field = f"get({column}, {index})"
    return F.expr(f"""CASE WHEN {field} IN ('', '""') THEN NULL
                 WHEN startswith({field}, '"') THEN regexp_replace({field}, r'{_CSV_QUOTING}', '$1')
                 ELSE {field} END""")


def _cast_if_matching(text: str, formats: dict[str, str], sql_type: str) -> Column:
    """Find the first pattern in ``formats`` that fully matches ``text`` and cast its SQL expression."""
    cases = " ".join(
        rf"WHEN {text} RLIKE r'\A{pattern}\z' THEN {expr}"
        for pattern, expr in formats.items()
    )
    return F.expr(f"try_cast(CASE {cases} END AS {sql_type})")
