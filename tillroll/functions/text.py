"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: the Unicode White_Space set
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F, which is
# what Python's str.strip() removes.
WHITE_SPACE_CODE_POINTS: list[int] = (
    list(range(0x09, 0x0E)) + [0x20, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000] + list(range(0x1C, 0x20))
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is unchanged.

    An all-blank value becomes the empty string and null stays null. This is
    Spark's native ``btrim`` with an explicit character set, so it runs in
    generated code without a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))
