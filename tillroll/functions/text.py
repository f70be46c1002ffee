"""Text normalisation rules as JVM-side column expressions.

White space means every Unicode white-space character: Java's ASCII ``\\s``,
the information separators 0x1C-0x1F, NEL (0x85) and the Unicode separator
category ``\\p{Z}`` (no-break space, ideographic space and friends). Spark's
``trim`` only removes ASCII spaces, so stripping is a regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_CLASS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]"

# Every character Python's str.isspace() accepts: ASCII controls, separators,
# NEL, no-break space, Ogham space mark, the U+2000 spaces, line/paragraph
# separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Exact title-cased country spellings restored to their acronym form.
COUNTRY_ACRONYMS = {"Eire": "EIRE", "Usa": "USA", "Uae": "UAE"}

# White space that collapsing changes: a run of two or more, or one character that is not an ASCII space.
_LOOSE_SPACE = f"{WS_CLASS}{{2,}}|[{WS_CLASS}&&[^ ]]"
# Words in title case with single spaces between them. "\z" is the very end, "$" would let a line break follow.
_TITLED = r"^[A-Z][a-z]*( [A-Z][a-z]*)*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space; inner characters are kept."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def collapse_space(c) -> Column:
    """Turn each white-space run into one ASCII space, then strip."""
    return F.trim(F.regexp_replace(_col(c), _LOOSE_SPACE, " "), F.lit(" "))


def normalize_invoice_no(c) -> Column:
    """Strip and upper-case, so a lower-case ``c`` prefix marks a cancellation."""
    return F.upper(strip_space(c))


def normalize_stock_code(c) -> Column:
    """Strip, upper-case, drop a float-export ``.0`` after an all-digit code; blank is null."""
    code = F.upper(strip_space(c))
    whole = F.when(code.endswith(".0"), F.regexp_replace(code, r"^([0-9]+)\.0$", "$1")).otherwise(code)
    return F.nullif(whole, F.lit(""))


def normalize_description(c) -> Column:
    """Collapse white-space runs and strip; letter case is kept."""
    return collapse_space(c)


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    The value is cut into alternating runs of letters and non-letters; each letter
    run gets an upper-case first letter.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.array_join(titled, "")


def normalize_country(c) -> Column:
    """Collapse white space, title-case, then restore exactly EIRE, USA and UAE.

    Most names are in that form already, and a single comparison with it is much faster than the rules.
    """
    out = title_case(collapse_space(c))
    for spelled, acronym in COUNTRY_ACRONYMS.items():
        out = F.regexp_replace(out, f"^{spelled}$", acronym)
    return F.when(_col(c).rlike(_TITLED) & ~_col(c).isin(*COUNTRY_ACRONYMS), _col(c)).otherwise(out)
