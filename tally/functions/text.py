"""String expressions: tokenizing rules and name handling.

All of them are built-in Spark expressions (no Python UDF), so they run in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, vertical tab, form feed, carriage
# return (the body of a regex character class).
WHITESPACE = r" \t\n\x0B\f\r"

# Title terms are separated by underscores.
UNDERSCORE = "_"

BOM = "﻿"


def base_name(path: Column) -> Column:
    """The last '/'-separated segment of a path, exactly as written."""
    return F.substring_index(path, "/", -1)


def strip_bom(line: Column, line_no: Column) -> Column:
    """Remove a U+FEFF byte-order mark that opens the first line of a file."""
    opens_file = (line_no == 1) & line.startswith(BOM)
    return F.when(opens_file, line.substr(F.lit(2), F.length(line))).otherwise(line)


def alnum_pieces(text: Column, separators: str) -> Column:
    """The pieces of ``text`` between ``separators`` that are entirely ASCII letters and digits.

    ``separators`` is the body of a character class. Pieces are separated by
    runs of those characters; a piece holding anything else (``end.``,
    ``it's``, ``café``) is dropped, not cleaned. One regex pass finds the
    kept pieces in order, so the 1-based index in the result is the position
    among kept pieces: a run of ASCII letters and digits counts only when
    neither neighbour is a non-separator character.
    """
    pattern = rf"(?<![^{separators}])[A-Za-z0-9]+(?![^{separators}])"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def percent_decoded(text: Column) -> Column:
    """``text`` with its percent escapes resolved once, or unchanged if that is not valid UTF-8.

    ``+`` stays, and so does a ``%`` without two hexadecimal digits.
    """
    plain = F.replace(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(plain)

    def unreadable(value):
        """Characters that stand for bytes which are not UTF-8 (U+FFFD)."""
        return F.length(value) - F.length(F.replace(value, F.lit("\ufffd"), F.lit("")))

    # The character may also be meant, written out or escaped.
    meant = unreadable(F.regexp_replace(text, "(?i)%EF%BF%BD", "\ufffd"))
    return F.when(~text.contains("%"), text).when(unreadable(decoded) == meant, decoded).otherwise(text)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
