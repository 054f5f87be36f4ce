"""Text cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Placeholders for missing values in supplier CSV files.
NULL_MARKERS = ("", "N/A", "NULL")

_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# The second branch captures an unclosed tail in one match, keeping many unmatched '<' linear-time.
_TAG_OR_UNCLOSED_TAIL_PATTERN = r"<[^>]++>|(<[^>]*+\z)"


def strip_whitespace(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_tags(text: Column) -> Column:
    """Remove HTML tags in a single left-to-right pass, preserving entities and an empty ``<>``."""
    return F.regexp_replace(text, _TAG_OR_UNCLOSED_TAIL_PATTERN, "$1")


def title_case(text: Column) -> Column:
    """Capitalise every run of Unicode letters, so ``o'NEL-eva`` becomes ``O'Nel-Eva``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?={_CASED_LETTER_PATTERN})", "")


def canonicalize(
    text: Column, aliases: Mapping[str, Sequence[str]], default: Column
) -> Column:
    """Map exact matches in ``aliases`` to their canonical value, falling back to ``default``."""
    cases = [F.when(text.isin(*variants), value) for value, variants in aliases.items()]
    return F.coalesce(*cases, default)


def mask(text: Column) -> Column:
    """Mask PII with a SHA-256 hash, which remains usable in joins and counts."""
    return F.sha2(text, 256)


def null_if_marker(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any leading byte-order mark; invalid bytes become U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\ufeff", "")


def file_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)
