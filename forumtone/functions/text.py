"""Comment text as Spark column expressions.

Every function here takes and returns a ``Column``. Text is normalised by
native expressions; tokens and n-grams are cut from whole Arrow batches, which
takes a fraction of the time of regular expressions. Nothing runs in Python per
row, and all of it scales with the partitions of the table it is applied to.

The chain, in order:

1. line feeds and tabs become spaces (carriage returns stay),
2. Markdown links ``[anchor](target)`` become their anchor text and bare web
   addresses are deleted,
3. the text is lower-cased,
4. characters outside printable ASCII are deleted,
5. the text is split into word tokens and stop marks,
6. unigrams, bigrams and trigrams are built from runs of words that contain
   no stop mark, joined by ``_``.
"""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from forumtone.functions import ngrams

# The batch functions travel with a query, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(ngrams)

# Characters that count as white space when deciding where a web address
# ends: the ASCII controls tab to carriage return, the four information
# separators 0x1C-0x1F, space, next line, no-break space and the Unicode
# space characters.
WHITE_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_NON_SPACE = f"[^{WHITE_SPACE_CLASS}]"
# The same white space as single characters, for trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Domain suffixes that mark a piece of text as a web address (case-sensitive).
URL_SUFFIXES = (".com", ".edu", ".gov", ".org", ".net", ".us")
_SUFFIX_ALT = "(?:" + "|".join(s.replace(".", r"\.") for s in URL_SUFFIXES) + ")"

# A Markdown link whose target is one white-space-free run holding a suffix
# after at least one character. The anchor is greedy and does not cross a
# line feed, so with two links on a line it reaches to the last one.
MARKDOWN_LINK_PATTERN = (
    r"\[([^\n]*)\]\(" + _NON_SPACE + "+" + _SUFFIX_ALT + _NON_SPACE + r"*\)"
)

# A bare address: a white-space-free run holding a suffix after at least one
# character, deleted whole. A match can only begin where a run begins, so the
# look-behind changes no result and keeps the scan linear on long runs.
BARE_URL_PATTERN = (
    f"(?<!{_NON_SPACE})" + _NON_SPACE + "+" + _SUFFIX_ALT + _NON_SPACE + "*"
)

_TERMS = ArrayType(StringType())

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spaces_for_breaks(text: Column | str) -> Column:
    """Line feed and tab become a space; carriage return is kept."""
    return F.replace(F.replace(_col(text), F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))


def _holds_suffix(t: Column) -> Column:
    """True when the text contains one of the address suffixes; without one
    neither address pattern can match."""
    found = t.contains(URL_SUFFIXES[0])
    for suffix in URL_SUFFIXES[1:]:
        found = found | t.contains(suffix)
    return found


def strip_links(text: Column | str) -> Column:
    """Replace Markdown links by their anchor text, then delete bare addresses.

    Both patterns need an address suffix, and a link also needs '](', so the
    regular expressions only run on the bodies that pass these plain
    substring tests; the result is the same as running them on every body.
    """
    t = _col(text)
    anchored = F.when(t.contains("]("), F.regexp_replace(t, MARKDOWN_LINK_PATTERN, "$1")).otherwise(t)
    return F.when(_holds_suffix(anchored), F.regexp_replace(anchored, BARE_URL_PATTERN, "")).otherwise(
        anchored
    )


def printable_ascii(text: Column | str) -> Column:
    """Delete every character outside space to '~'."""
    return F.regexp_replace(_col(text), "[^ -~]", "")


def _lower_text(text: Column | str) -> Column:
    """Breaks to spaces, links removed, lower case."""
    return F.lower(strip_links(spaces_for_breaks(text)))


def normalize(text: Column | str) -> Column:
    """Breaks to spaces, links removed, lower case, printable ASCII only.

    NULL stays NULL; runs of spaces are not collapsed.
    """
    return printable_ascii(_lower_text(text))


def tokens(text: Column | str) -> Column:
    """Word tokens and stop marks of raw text; NULL or empty gives []."""
    return F.arrow_udf(ngrams.tokens, _TERMS)(_lower_text(text))


def _runs(toks: Column | str, *sizes: int) -> Column:
    """All runs of as many adjacent words as ``sizes`` say, joined by '_'."""
    return F.arrow_udf(lambda lists: ngrams.ngrams(lists, sizes), _TERMS)(_col(toks))


def unigrams(toks: Column | str) -> Column:
    """Tokens that are not stop marks, in order, duplicates kept."""
    return _runs(toks, 1)


def bigrams(toks: Column | str) -> Column:
    """Adjacent word pairs ``a_b``, never across a stop mark."""
    return _runs(toks, 2)


def trigrams(toks: Column | str) -> Column:
    """Runs of three adjacent words ``a_b_c``, never across a stop mark."""
    return _runs(toks, 3)


def terms_from_tokens(toks: Column | str) -> Column:
    """Unigrams, then bigrams, then trigrams, duplicates kept."""
    return _runs(toks, 1, 2, 3)


def terms(text: Column | str) -> Column:
    """The term list of raw text, as used for features."""
    return terms_from_tokens(tokens(text))


def with_terms(df: DataFrame, text: str = "body", out: str = "terms") -> DataFrame:
    """Adds the term list of column ``text`` as ``out``."""
    return df.withColumn(out, terms(text))


def weigh_terms(text: Column | str, terms: list[str], weights: np.ndarray) -> Column:
    """For each row of ``weights`` (one weight for each of ``terms``) the sum over the
    distinct terms of raw text, as an array. Terms are followed word by word within
    the batch, so they are neither built nor joined."""
    known = ngrams.known_terms(terms)
    return F.arrow_udf(lambda lists: ngrams.weigh(lists, known, weights), ArrayType(DoubleType()))(tokens(text))


def clean_text(toks: Column | str) -> Column:
    """Tokens rejoined by single spaces, stop marks included."""
    return F.array_join(_col(toks), " ")


def explode_terms(df: DataFrame, terms_col: str, *keep: str, distinct: bool = False,
                  position: str | None = None, out: str = "term") -> DataFrame:
    """One row per term of ``terms_col`` with the columns ``keep``; rows
    with no terms give none. ``distinct`` counts each term once per row;
    ``position`` names a 0-based position column.

    The outer explode is used and its NULL row for an empty list dropped
    afterwards. With the plain explode the optimizer infers a non-empty
    filter on the list and pushes it below the projection that builds the
    list, so the whole text chain would be evaluated twice per row.
    """
    terms_list = F.array_distinct(F.col(terms_col)) if distinct else F.col(terms_col)
    if position is None:
        exploded = df.select(*keep, F.explode_outer(terms_list).alias(out))
    else:
        exploded = df.select(*keep, F.posexplode_outer(terms_list).alias(position, out))
    return exploded.where(F.col(out).isNotNull())
