"""Text normalisation and the token, hashtag and mention rules.

Tokens, hashtags and locations are compared after Unicode NFKC folding, which Spark lacks as a
built-in. It runs as an Arrow-batched pandas UDF on non-ASCII strings only; ASCII text is its
own NFKC form and never leaves the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of letters, combining marks, decimal digits and underscore.
WORD = r"[\p{L}\p{M}\p{Nd}_]+"
# Characters that may not directly precede the # of a hashtag or the @ of a mention.
WORD_BEFORE = r"(?<![\p{L}\p{Nd}_])"
HASHTAG = WORD_BEFORE + r"#(" + WORD + r")"
MENTION = WORD_BEFORE + r"@([A-Za-z0-9_]+)"
# A leading retweet marker, "rt @handle:" and one following space, after lower-casing.
RETWEET_PREFIX = r"^rt @[A-Za-z0-9_]+: ?"


def _make_nfkc_udf():
    # Built in a closure so workers receive the function itself and need not import this package.
    def normalise(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda x: unicodedata.normalize("NFKC", x) if isinstance(x, str) else x)

    return F.pandas_udf(normalise, "string")


_NFKC_UDF = None


def nfkc(text: Column) -> Column:
    """NFKC form of ``text``; ASCII strings pass through without leaving the JVM."""
    global _NFKC_UDF
    if _NFKC_UDF is None:
        _NFKC_UDF = _make_nfkc_udf()
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    return F.coalesce(_NFKC_UDF(F.when(~ascii_only, text)), text)


def folded(text: Column) -> Column:
    """NFKC, then lower case: the form in which words, tags and rules are compared."""
    return F.lower(nfkc(text))


def words(text: Column) -> Column:
    """All words of the folded text, in order, repeats kept."""
    return F.regexp_extract_all(folded(text), F.lit("(" + WORD + ")"), 1)


def words_of_folded(folded_text: Column) -> Column:
    return F.regexp_extract_all(folded_text, F.lit("(" + WORD + ")"), 1)


def hashtags(text: Column) -> Column:
    """Distinct hashtags of the text, NFKC-folded and lower-cased, without the #."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(nfkc(text), F.lit(HASHTAG), 1), lambda t: F.lower(t))
    )


def mentions(text: Column) -> Column:
    """Distinct lower-cased @handles of the text (ASCII handles, retweet prefixes included)."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(MENTION), 1), lambda t: F.lower(t))
    )


def squeeze_space(text: Column) -> Column:
    """Trim edge white space (tabs and newlines included) and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def rule_terms(rule: Column) -> Column:
    """The words a rule requires, ignoring case, #, and edge or repeated white space."""
    return F.array_distinct(words(rule))
