"""JSON column functions, all evaluated in the JVM.

Validity follows RFC 8259 exactly: one JSON value with only white space around it. Spark's
parsers stop at the end of the first value, so the text is wrapped twice, as ``[text\n]`` and
as ``[text\n,0]``. The first is parsed strictly (no single quotes, NaN, comments, leading
zeros or raw control characters) and must hold exactly one element; the second only has its
elements counted (``json_array_length``) and must hold exactly two. A non-blank rest after the
first value either adds elements to the first wrap or closes the second one early. Repeated
object keys are allowed, as in the RFC, and nothing is built into maps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text value may be as long as a Spark string; the parser's own limit is 20 million characters.
LONG_TEXTS = {"maxStringLen": str(2**31 - 1)}

# Parser options that make Spark's JSON reader follow RFC 8259.
STRICT_JSON = LONG_TEXTS | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false",
               "allowComments": "false", "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false",
               "allowBackslashEscapingAnyCharacter": "false", "mode": "PERMISSIVE"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parsed_json(col: Column | str, schema: str) -> Column:
    """The value of a JSON text in the given schema, with texts of any length."""
    return F.from_json(_c(col), schema, LONG_TEXTS)


def _wrapped(c: Column, tail: str) -> Column:
    return F.concat(F.lit("["), c, F.lit(tail))


def json_valid(col: Column | str) -> Column:
    """True when the text is exactly one JSON value; false for null, cut-short or error pages."""
    c = _c(col)
    one = F.from_json(_wrapped(c, "\n]"), "array<string>", STRICT_JSON)
    checked = F.when(F.size(one) == 1, F.json_array_length(_wrapped(c, "\n,0]")) == 2)
    return F.coalesce(checked, F.lit(False))


def json_top_type(col: Column | str) -> Column:
    """'array', 'object', 'string', 'number', 'boolean' or 'null' for a valid JSON text, else null.

    A valid text's first non-blank character decides its type.
    """
    c = _c(col)
    first = F.regexp_extract(c, r"(?s)^[ \t\n\r]*(.)", 1)
    kind = (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    return F.when(json_valid(c), kind)


# Schemas of the documents the results sites publish. Maps keep the document's own key order,
# which matters because tally cells are matched to their labels by position.
LISTING_SCHEMA = "array<map<string,string>>"
TALLY_SCHEMA = ("struct<title:map<string,string>, data:array<map<string,string>>, "
                "resumen:array<map<string,string>>>")
# The counting-board record is read on its own, so an odd board never hides a tally's rows.
BOARD_SCHEMA = "struct<colegioEscrutador:map<string,string>>"


# A private-use character put before a number's text while it is carried as a JSON string.
NUMBER_MARK = "\ue000"

# From the end of the last number: texts and other characters, then the next number.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(col: Column | str) -> Column:
    """A JSON text whose numbers are turned into marked strings.

    Spark's reader turns numbers into doubles, which rewrites 1.10 and rounds long numbers; as
    strings they keep their digits. :func:`unmarked_numbers` turns read values back.
    """
    return F.regexp_replace(_c(col), _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def unmarked_numbers(col: Column | str) -> Column:
    """A value read from :func:`numbers_as_text`, with its numbers as they were written."""
    c = _c(col)
    return F.when(c.contains(NUMBER_MARK), F.regexp_replace(c, f'"?{NUMBER_MARK}(-?[0-9][0-9.eE+-]*+)"?', "$1")).otherwise(c)


def json_canonical(col: Column | str) -> Column:
    """Compact text of a JSON value, key order kept: white space, key spacing and escapes do not count.

    The value is re-serialised by the strict parser (strings decoded and written back the same
    way every time, numbers digit by digit without closing zeros of a fraction), and its type is prefixed so a JSON string never equals another type's
    text. Two documents hold the same value exactly when their canonical texts are equal;
    null for invalid JSON.
    """
    c = _c(col)
    one = F.from_json(_wrapped(numbers_as_text(c), "\n]"), "array<string>", STRICT_JSON)
    closing_zeros = rf"({NUMBER_MARK}-?[0-9]++)(?:\.0++|(\.[0-9]*[1-9])0++)(?![0-9])"
    value = F.get(one, 0)
    value = F.when(value.contains(NUMBER_MARK), F.regexp_replace(value, closing_zeros, "$1$2")).otherwise(value)
    return F.when(json_valid(c), F.concat(json_top_type(c), F.lit(":"), value))
