"""Text cleaning expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab to carriage return, the file/group/record/unit
# separators, next line, and every space separator (Zs), line and paragraph
# separator (Zl, Zp) - no-break space and ideographic space included.
WHITE_SPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x20)) + [0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)
# Text that starts and ends with a visible ASCII character has nothing to trim.
_TRIMMED = r"^[!-~](?:.*[!-~])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind; null stays null.

    Plain ``trim`` only removes spaces, which leaves tabs and no-break spaces; a
    character-set ``btrim`` is much cheaper than replacing by a regular expression, and
    most texts need neither.
    """
    col = _col(c)
    return F.when(col.rlike(_TRIMMED), col).otherwise(F.btrim(col, F.lit(WHITE_SPACE)))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    ``dry-bag 8l`` becomes ``Dry-Bag 8L``; ``initcap`` alone would give ``Dry-bag 8l``
    because it only splits on spaces. The text is cut into runs of letters and
    non-letters, each run gets an upper-case first character and lower-case rest
    (a no-op on non-letters), and the runs are joined again.
    """
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    # Text made only of letters and plain spaces takes the cheap built-in path:
    # there the two rules agree, and most categories look like that.
    return F.when(col.rlike(r"^[\p{L} ]*$"), F.initcap(col)).otherwise(F.array_join(capitalised, ""))
