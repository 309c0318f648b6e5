"""Parse JSON text into VARIANT values, strictly and without losing numeric precision.

The parsers are built as SQL strings so that catalog views can use them too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark builds and traverses values recursively, so deeper nesting could overflow a task's stack.
MAX_DEPTH = 2000
# Spark's parser rejects keys over 50,000 UTF-16 code units, and one character can take two units.
LONG_KEY_THRESHOLD = 25_000

_MAX_DECIMAL_DIGITS = 38
_JSON_OPTIONS_SQL = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{MAX_DEPTH + 1}', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647'
)"""

_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
# Spark stores a number as a double if it has an exponent or does not fit in a decimal.
_DOUBLE_PATTERN = rf"-?[0-9][0-9.]{{0,{_MAX_DECIMAL_DIGITS - 1}}}+[0-9.eE]"
_DOUBLE_CANDIDATE_PATTERN = rf"[,:\[]\s*+{_DOUBLE_PATTERN}"
# Expanding such an exponent would take over a megabyte, so the number keeps its original notation.
_HUGE_EXPONENT_PATTERN = r"[eE][-+]?0*+[0-9]{7}"
_NUMBER_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[-0-9][-+0-9.eE]*+|[^-"0-9]++'
_KEY_TOKEN_PATTERN = rf'{_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++|".*+'
_IS_LONG_KEY_SQL = f"length(token) > {LONG_KEY_THRESHOLD} AND endswith(token, ':') AND startswith(token, '\"')"
_QUOTED_TOKEN_SQL = """'"' || token || '"'"""
_BRACKET_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++'


def strict_parse_sql(text: str) -> str:
    """Build SQL that parses a single JSON value; null if it is malformed or has duplicate keys.

    Strings and numbers may have any length. If parsing fails and the text has an oversized key,
    it is retried with that key replaced by its SHA-256 hash.
    """
    key = f"from_json('[' || rtrim(':', token) || ']', 'array<string>', {_JSON_OPTIONS_SQL})[0]"
    with_hashed_keys = _replace_tokens_sql(
        text,
        _KEY_TOKEN_PATTERN,
        _IS_LONG_KEY_SQL,
        f"""'"' || sha2({key}, 256) || '":'""",
    )
    return f"coalesce({_parse_json_sql(text)}, if({has_long_key_sql(text)}, {_parse_json_sql(with_hashed_keys)}, NULL))"


def exact_parse_sql(text: str) -> str:
    """Like ``strict_parse_sql``, but numbers cast back to strings in plain notation.

    A double would render as ``1.2E7`` or lose precision, so the rare input containing one is
    rewritten first. The number is expanded to plain notation, and quoted if it is too long for
    a decimal. Arrays and objects nested in an array are stringified too; otherwise the quotes
    added around their numbers would appear in the output.
    """
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
    is_double = rf"token RLIKE r'\A(?={_DOUBLE_PATTERN}){number_pattern}\z'"
    can_expand = f"{is_double} AND token NOT RLIKE r'{_HUGE_EXPONENT_PATTERN}'"
    expanded = _replace_tokens_sql(
        text, _NUMBER_TOKEN_PATTERN, can_expand, _expand_exponent_sql("token")
    )
    quoted = _replace_tokens_sql(
        _stringify_nested_elements_sql(expanded),
        _NUMBER_TOKEN_PATTERN,
        is_double,
        _QUOTED_TOKEN_SQL,
    )
    return f"""
        aggregate(
            if({text} RLIKE r'{_DOUBLE_CANDIDATE_PATTERN}', array({text}, {quoted}), array({text})),
            0::variant,
            (parsed, form) -> if(parsed IS NULL, NULL, {strict_parse_sql("form")}))
    """


def has_long_key_sql(text: str) -> str:
    """Build SQL that checks for a key that may exceed the parser's length limit."""
    tokens = f"regexp_extract_all({text}, r'{_KEY_TOKEN_PATTERN}', 0)"
    return f"(octet_length({text}) > {LONG_KEY_THRESHOLD} AND exists({tokens}, token -> {_IS_LONG_KEY_SQL}))"


def parse_error_sql(text: str, parsed: str) -> str:
    """Build SQL that returns the parse error code, or null if ``parsed`` matches its source text.

    ``invalid_json`` and ``nested_too_deep`` mean there is no parsed value. ``long_key`` means a
    key may have been replaced by its hash.
    """
    without_strings = f"regexp_replace({text}, r'{_STRING_PATTERN}', '')"
    depth = rf"""
        aggregate(
            regexp_extract_all({without_strings}, r'[\[\]{{}}]', 0), 0,
            (depth, bracket) -> depth + if(bracket IN ('[', '{{') OR depth > {MAX_DEPTH}, 1, -1))
    """
    return f"""
        CASE WHEN {parsed} IS NULL THEN if({depth} > {MAX_DEPTH}, 'nested_too_deep', 'invalid_json')
             WHEN {has_long_key_sql(text)} THEN 'long_key' END
    """


def get_field(value: Column | str, *keys: str, as_type: str = "variant") -> Column:
    """Return the nested field at the case-sensitive ``keys``; null if missing or of another type."""
    path = "$" + "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return F.try_variant_get(value, path, as_type)


def get_object_as_map(value: Column | str, *keys: str) -> Column:
    """Return the object at ``keys`` as a map, or null if it is missing or not an object."""
    return get_field(value, *keys, as_type="map<string,variant>")


def _parse_json_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON value and rejects trailing content.

    Spark's parser stops after the first value and ignores whatever follows, such as a second
    response or an error page. To detect this, the text is wrapped in an array with its own hash
    as a sentinel, which parses as the second element only if there is no trailing content.
    """
    return f"""
        transform(array({text}), whole -> transform(
            array(from_json('[' || whole || ',' || xxhash64(whole) || ']',
                            'array<variant>', {_JSON_OPTIONS_SQL})),
            pair -> if(try_cast(get(pair, 1) AS bigint) = xxhash64(whole), pair[0], NULL))[0])[0]
    """


def _replace_tokens_sql(
    text: str, token_pattern: str, condition: str, replacement: str
) -> str:
    """Build SQL that replaces each ``token`` matching ``condition``.

    A null replacement is written as ``?``, which makes the JSON invalid.
    """
    return f"""
        array_join(transform(regexp_extract_all({text}, r'{token_pattern}', 0),
                             token -> if({condition}, {replacement}, token)), '', '?')
    """


def _stringify_nested_elements_sql(text: str) -> str:
    """Build SQL that converts each array or object inside an array to a compact JSON string."""
    depth_delta = """CASE WHEN token = '[' OR (token = '{' AND seen.depth > 0) THEN 1
                   WHEN token IN (']', '}') AND seen.depth > 0 THEN -1 ELSE 0 END"""
    compact_token = rf"regexp_replace(token, r'({_STRING_PATTERN})|\s++', '$1')"
    output_token = rf"""
        CASE WHEN seen.depth = 1 AND token IN ('[', '{{') THEN '"' || token
             WHEN seen.depth = 2 AND token IN (']', '}}') THEN token || '"'
             WHEN seen.depth > 1 THEN regexp_replace({compact_token}, r'["\\]', r'\\$0')
             ELSE token END
    """
    return f"""
        aggregate(regexp_extract_all({text}, r'{_BRACKET_TOKEN_PATTERN}', 0), (0 AS depth, '' AS text),
                  (seen, token) -> (seen.depth + {depth_delta} AS depth, seen.text || {output_token} AS text)
        ).text
    """


def _expand_exponent_sql(number: str) -> str:
    """Build SQL that converts a number from scientific to plain notation."""
    sign = f"regexp_extract({number}, '^-?', 0)"
    digits = f"regexp_replace({number}, '[-.]|[eE].*', '')"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)') AS int), 0)"
    zeros = f"repeat('0', abs({exponent}))"
    point_position = (
        f"abs({exponent}) + length(regexp_extract({number}, '[0-9]+', 0)) + {exponent}"
    )
    padded = f"overlay({zeros} || {digits} || {zeros}, '.', {point_position} + 1, 0)"
    return f"{sign} || regexp_replace(rtrim('.', rtrim('0', {padded})), '^0+(?=[0-9])', '')"
