"""Text column expressions: Unicode white space, legacy decoding, line splitting.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: the ASCII controls
# 09-0D, the separators 1C-1F, space, NEL, no-break space, ogham space mark,
# the en quad to hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space. The
# \x{...} escapes read the same in Java and RE2 regular expressions.
WS = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NOT_WS = r"[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The same white space as a plain set of characters, for trimming.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Line boundaries as Python's str.splitlines() defines them: CRLF as one
# boundary, then LF, CR, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR and
# PARAGRAPH SEPARATOR.
BREAK_CHARACTERS = r"\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}"
LINE_BREAK = rf"\r\n|[{BREAK_CHARACTERS}]"
# White space that does not end a line.
INLINE_WS = r"[\t\x1f\x20\x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]"

# Windows-1252 leaves these five bytes undefined; a file holding any of them
# cannot be cp1252 text.
CP1252_UNDEFINED = "\x81\x8d\x8f\x90\x9d"


def _cp1252_upper_half() -> tuple[str, str]:
    """Latin-1 characters 0x80-0x9F and their Windows-1252 meanings."""
    source, target = [], []
    for byte in range(0x80, 0xA0):
        char = chr(byte)
        if char in CP1252_UNDEFINED:
            continue
        source.append(char)
        target.append(bytes([byte]).decode("cp1252"))
    return "".join(source), "".join(target)


_CP1252_FROM, _CP1252_TO = _cp1252_upper_half()


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing stays."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(col, F.lit(WS_CHARS))


def decode_log_bytes(content: Column | str) -> Column:
    """Decode a whole file: UTF-8 if valid, else Windows-1252, else Latin-1.

    Returns ``struct<text string, encoding string>``. Windows-1252 differs
    from Latin-1 only in 0x80-0x9F, so it is decoded as Latin-1 with that
    range translated; it applies only when none of its five undefined bytes
    occurs in the file.
    """
    content = F.col(content) if isinstance(content, str) else content
    latin = F.decode(content, "ISO-8859-1")
    is_utf8 = F.is_valid_utf8(content.cast("string"))
    is_cp1252 = ~latin.rlike(f"[{CP1252_UNDEFINED}]")
    text = (
        F.when(is_utf8, content.cast("string"))
        .when(is_cp1252, F.translate(latin, _CP1252_FROM, _CP1252_TO))
        .otherwise(latin)
    )
    encoding = F.when(is_utf8, F.lit("utf-8")).when(is_cp1252, F.lit("cp1252")).otherwise(F.lit("latin-1"))
    return F.struct(text.alias("text"), encoding.alias("encoding"))


def encode_log_text(text: Column | str, encoding: Column | str) -> Column:
    """The bytes that :func:`decode_log_bytes` read this text from."""
    latin = F.when(F.col(encoding) == "cp1252", F.translate(text, _CP1252_TO, _CP1252_FROM)).otherwise(F.col(text))
    return F.when(F.col(encoding) == "utf-8", F.encode(text, "UTF-8")).otherwise(F.encode(latin, "ISO-8859-1"))


def split_lines(text: Column | str) -> Column:
    """Split text into lines like str.splitlines(): no line after a final break."""
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_base_name(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def station_of(source_file: Column | str) -> Column:
    """Station number: the file stem up to its first ``-``."""
    stem = F.regexp_replace(source_file, r"(.)\.[^.]*$", "$1")
    return F.substring_index(stem, "-", 1)
