"""Text cleaning helpers, all JVM-side expressions.

Spark's ``trim`` removes only the ASCII space and ``initcap`` only starts a word
after a space.  Landed text also carries tabs and no-break spaces and city names
such as ``bogotá d.c.``, so both are rebuilt here from regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Punctuation after which title case starts a new word, besides whitespace.
TITLE_CASE_DELIMITERS = "[]{}()/|\\<>!?@\"^#$&~_,.:;*%+-"

_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _delimiter_class() -> str:
    escaped = "".join("\\" + ch for ch in TITLE_CASE_DELIMITERS)
    return f"(?:{UNICODE_SPACE_CLASS}|[{escaped}])"


# Zero-width split point right after a whitespace or delimiter character.
_WORD_START = f"(?<={_delimiter_class()})"


def trim_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_code(col: Column | str) -> Column:
    """Trimmed and upper-cased status code, NULL stays NULL."""
    return F.upper(trim_unicode(col))


def title_case(col: Column | str) -> Column:
    """Title case after a Unicode trim.

    A letter is upper-case when it starts the value or follows whitespace or one
    of the delimiters, otherwise lower-case; inner spacing and accents are kept.
    The value is split at every word start, each piece is title-cased (pieces
    start exactly at a word start) and the pieces are joined back.
    """
    pieces = F.split(trim_unicode(col), _WORD_START)
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")
