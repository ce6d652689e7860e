"""Column expressions for processing lines and tags as raw bytes.

Tag files may contain invalid UTF-8, and tags are compared byte for byte. Spark's regular
expressions require strings, so bytes are decoded as Latin-1, which is lossless because it maps
each byte to a distinct character.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    decode,
    encode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

SINGLE_BYTE_ENCODING = "ISO-8859-1"

# Matches a line terminated by CRLF, CR, LF or end of input. A match cannot start at end of input.
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"


def decode_latin1(content: Column | str) -> Column:
    """Decode bytes as Latin-1, with one character per byte."""
    return decode(content, SINGLE_BYTE_ENCODING)


def raw_bytes(text: Column | str) -> Column:
    """Encode text as Latin-1 bytes, reversing `decode_latin1`."""
    return encode(text, SINGLE_BYTE_ENCODING)


def split_lines(text: Column | str) -> Column:
    """Split text into lines. Blank lines become '', and a trailing newline adds no extra line."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 1)


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8 for display, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(call_function("string", content))


def match_key(text: Column | str) -> Column:
    """Remove spaces and lowercase ASCII letters, so that the tag 'seaLion' matches 'sea lion'."""
    return translate(text, string.ascii_uppercase + " ", string.ascii_lowercase)
