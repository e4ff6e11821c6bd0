"""Headline words, display fallbacks and URL keys as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A headline word: only a-z and 0-9 after lowercasing. \z so a trailing newline fails.
WORD_PATTERN = r"^[a-z0-9]+\z"

#: Words must be longer than this many characters.
MIN_WORD_LENGTH = 3

#: Snippets keep this many code points, then always end in '...'.
SNIPPET_LENGTH = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_words(title: Column | str, stopwords: Iterable[str]) -> Column:
    """The trend words of a headline as an array, duplicates kept, in title order.

    Lowercase, split at every single space, keep pieces longer than three characters
    that are no stopword and consist only of a-z and 0-9. A null title gives null,
    which ``explode`` turns into no rows.
    """
    stop = sorted(set(stopwords))
    pieces = F.split(F.lower(_col(title)), " ")
    return F.filter(
        pieces,
        lambda w: (F.length(w) > MIN_WORD_LENGTH) & w.rlike(WORD_PATTERN) & ~w.isin(stop))


def first_non_empty(*cols: Column | str) -> Column:
    """The first value that is neither null nor ``''``; null when there is none."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def or_default(c: Column | str, default: str) -> Column:
    """``c`` unless it is null or ``''``, else ``default``."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def snippet(text: Column | str, length: int = SNIPPET_LENGTH) -> Column:
    """The first ``length`` code points of ``text`` followed by '...', always."""
    return F.concat(F.substring(_col(text), 1, length), F.lit("..."))


def url_hash_key(url: Column | str) -> Column:
    """First 8 lower-case hex digits of the MD5 of the URL's UTF-8 bytes.

    The RSS topic's partition key. 32 bits is too few to identify a URL; it only spreads
    records over partitions.
    """
    return F.substring(F.md5(F.encode(_col(url), "UTF-8")), 1, 8)


def normalise_headline(title: Column | str) -> Column:
    """Lowercased, runs of white space (space, tab, newline, no-break space) collapsed
    to one space, trimmed; null or empty headlines give null."""
    collapsed = F.trim(F.regexp_replace(F.lower(_col(title)), r"[\s\u00a0]+", " "))
    return F.nullif(collapsed, F.lit(""))
