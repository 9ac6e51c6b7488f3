"""Column expressions for JSON parsing, truck ids and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    trim,
    try_parse_json,
    try_variant_get,
    upper,
    url_decode,
    when,
    xxhash64,
)

# Detects JSON numbers that may lose precision as both a 38-digit decimal and a double.
_EXTREME = r"\d(?:[\d.]{37}|[\d.]{16,}+[eE]|[eE][-+]?\d{3})"
# Matches, in a single pass, text whose digit runs are all short and have no exponent.
_MODEST = r"\A\D*+(?:[\d.]{1,37}+(?![\d.eE])\D*+)*+\z"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would silently drop trailing content, such as
    a second ping on the same line. To detect this, the text is wrapped in an array with its own
    hash as a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    return _only_if(is_single_value, try_variant_get(wrapped, "$[0]", "variant"))


def has_extreme_number(text: Column) -> Column:
    """Return whether parsing JSON text might round a number. Digits inside strings also match."""
    # Run the cheap check first: the _EXTREME search restarts at every digit, so it costs more
    # than parsing the text.
    return ~text.rlike(_MODEST) & text.rlike(_EXTREME)


def quote_extreme_numbers(text: Column) -> Column:
    """Replace JSON numbers that might lose precision during parsing with tagged strings."""
    skip_pattern = rf'(?:[^"\d-]++|{_STRING}|(?![-\d.]*?{_EXTREME})[-\d][-+.\deE]*+)*+'
    extreme_pattern = rf"\G({skip_pattern})({_NUMBER})(?=\s*+[,\]}}])"
    return regexp_replace(text, extreme_pattern, r'$1"\\u0000number $2"')


def unquote_extreme_numbers(text: Column) -> Column:
    """Undo `quote_extreme_numbers` in JSON text, or in the value of a single tagged string."""
    tagged_pattern = rf'"\\u0000number ({_NUMBER})"|\A\x00number ({_NUMBER})\z'
    return regexp_replace(text, tagged_pattern, "$1$2")


def json_fields(variant: Column) -> Column:
    """Return the top-level fields of a variant as a map, or null if it is not an object."""
    return variant.try_cast("map<string,variant>")


def json_field(variant: Column, name: str) -> Column:
    """Extract a top-level field as text: strings unescaped, JSON null as null, others as JSON."""
    return try_variant_get(variant, f"$['{name}']", "string")


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant."""
    sql_type = schema_of_variant(variant)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def to_finite_double(text: Column) -> Column:
    """Cast text to a double, returning null if the cast fails or the result is not finite."""
    number = text.try_cast("double")
    return _only_if(F.abs(number) < float("inf"), number)


def clean_id(raw_id: Column | str) -> Column:
    """Trim spaces from an id, returning null if it ends up empty. Case and tabs are preserved."""
    return nullif(trim(raw_id), lit(""))


def normalize_id(truck_id: Column | str) -> Column:
    """Return an id's ASCII letters and digits in upper case, or null if it has none."""
    return nullif(upper(regexp_replace(truck_id, "[^A-Za-z0-9]", "")), lit(""))


def decode_path(uri: Column) -> Column:
    """Percent-decode a file URI, treating plus signs as literals."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def file_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def _only_if(condition: Column, value: Column) -> Column:
    """Like `when`, but with neither argument in a branch, so common subexpressions run once."""
    return get(array(value), when(condition, 0))
