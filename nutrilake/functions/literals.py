"""Read nested text stored either as JSON or as Python literal text.

Earlier ingests stored ingredient lists and nutrient objects with Python's
``repr``: single quotes, ``None``, ``True``, ``False``, ``nan`` and ``\\xHH``
escapes.  Rewriting the bare tokens and escapes lets Spark's JSON reader,
with single quotes allowed, parse both forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutrilake.functions.numbers import decimal_text_to_double

_BEFORE = r"(?<=[:\[,])(\s*)"
_AFTER = r"(?=\s*[,}\]])"
# A backslash that is not itself escaped, with x and two digits.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def literal_to_json(text: Column) -> Column:
    """Rewrite Python literal tokens into their JSON spelling."""
    t = F.regexp_replace(text, _BEFORE + r"(None|nan|-?inf)" + _AFTER, "$1null")
    t = F.regexp_replace(t, _BEFORE + "True" + _AFTER, "$1true")
    t = F.regexp_replace(t, _BEFORE + "False" + _AFTER, "$1false")
    return F.regexp_replace(t, _HEX_ESCAPE, r"$1\\u00$2")


# A quoted string, or the text between two of them.
_PIECES = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|['"]"""


def quoted_literal_to_json(text: Column) -> Column:
    """Like ``literal_to_json``, but leaves words inside quoted strings alone whatever surrounds them."""

    def rewrite(piece: Column) -> Column:
        bare = F.regexp_replace(piece, r"None|nan|-?inf", "null")
        bare = F.replace(F.replace(bare, F.lit("True"), F.lit("true")), F.lit("False"), F.lit("false"))
        return F.when(piece.rlike("^['\"]"), piece).otherwise(bare)

    pieces = F.regexp_extract_all(text, F.lit("(?s)" + _PIECES), F.lit(0))
    t = F.when(text.rlike("None|nan|inf|True|False"), F.array_join(F.transform(pieces, rewrite), "")).otherwise(text)
    return F.regexp_replace(t, _HEX_ESCAPE, r"$1\\u00$2")


def parse_object(text: Column) -> Column:
    """JSON or Python-literal object text as ``map<string,string>``; null if unparsable."""
    return F.from_json(literal_to_json(text), "map<string,string>", JSON_OPTIONS)


def parse_object_list(text: Column) -> Column:
    """JSON or Python-literal list-of-objects text as ``array<map<string,string>>``."""
    return F.from_json(quoted_literal_to_json(text), "array<map<string,string>>", JSON_OPTIONS)


def nutrient_value(values: Column, key: str) -> Column:
    """A nutrient from a parsed object: finite number or decimal text, else null."""
    return decimal_text_to_double(values[key])
