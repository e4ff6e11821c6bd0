"""Word lists of the jobs: stopwords and the two keyword classifiers.

The lists live in a table (``word_list, priority, category, keyword``). They are
configuration, not data: they do not grow with the news. A job reads them once and
compiles them into column expressions (an ``IN`` set for stopwords, an ordered ``CASE
WHEN`` of ``contains`` tests for categories), which keeps classification inside
whole-stage code generation. A list of more than a thousand keywords is searched with an
automaton instead, which reads a text once however many keywords there are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keywords up to which a list is compiled into one test each.
MAX_COMPILED = 1_000

#: Category of text no keyword matches.
GENERAL = "general"


@dataclass(frozen=True)
class Lexicon:
    """Stopwords plus the ordered title and URL keyword lists."""

    stopwords: tuple[str, ...] = ()
    title_categories: tuple[tuple[str, tuple[str, ...]], ...] = ()
    url_categories: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @classmethod
    def from_rows(cls, rows) -> Lexicon:
        """Build from ``(word_list, priority, category, keyword)`` rows.

        A priority is the rank of a category within its list, so a row missing one of
        the two is repaired from the other rows of the list: a missing priority is the
        category's rank, a missing category is the category holding that rank. A row
        that cannot be repaired ranks last (no priority) or is ignored (no category).
        """
        rows = [tuple(r) for r in rows]
        stop = {kw for wl, _, _, kw in rows if wl == "stopword"}
        lists: dict[str, tuple] = {}
        for name in ("title_category", "url_category"):
            own = [r for r in rows if r[0] == name]
            rank_of: dict[str, int] = {}
            category_of: dict[int, set[str]] = {}
            for _, priority, category, _ in own:
                if priority is not None and category is not None:
                    rank_of[category] = min(priority, rank_of.get(category, priority))
                    category_of.setdefault(priority, set()).add(category)
            groups: dict[tuple[int, str], set[str]] = {}
            for _, priority, category, keyword in own:
                if category is None and priority is not None and len(category_of.get(priority, ())) == 1:
                    category = next(iter(category_of[priority]))
                if category is None:
                    continue
                if priority is None:
                    priority = rank_of.get(category, 1 << 30)
                groups.setdefault((priority, category), set()).add(keyword)
            lists[name] = tuple((cat, tuple(sorted(words))) for (_, cat), words in sorted(groups.items()))
        return cls(tuple(sorted(stop)), lists["title_category"], lists["url_category"])

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> Lexicon:
        """Read a lexicon table."""
        return cls.from_rows(df.select("word_list", "priority", "category", "keyword").collect())


#: Automata that a worker has built, by the checksum of their keywords.
_automata: dict[str, object] = {}


def _searched_category(lowered: Column, categories) -> Column:
    """The first category with a keyword in the text, by one search for all keywords."""
    ranks: dict[str, int] = {}
    for rank, (_, keywords) in enumerate(categories):
        for keyword in keywords:
            ranks.setdefault(keyword, rank)
    names = [category for category, _ in categories] + [GENERAL]
    # The empty keyword is in every text.
    everywhere = ranks.pop("", len(categories))
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @F.pandas_udf("string")
    def category(texts: pd.Series) -> pd.Series:
        import ahocorasick
        if key not in _automata:
            _automata[key] = ahocorasick.Automaton()
            for keyword, rank in ranks.items():
                _automata[key].add_word(keyword, rank)
            _automata[key].make_automaton()
        search = _automata[key].iter
        return texts.map(lambda text: names[min([everywhere, *(rank for _, rank in search(text))])])

    return F.when(lowered.isNull(), F.lit(GENERAL)).otherwise(category(F.coalesce(lowered, F.lit(""))))


def _category(text: Column, categories) -> Column:
    lowered = F.lower(text)
    if sum(len(keywords) for _, keywords in categories) > MAX_COMPILED:
        return _searched_category(lowered, categories)
    expr = None
    for category, keywords in categories:
        test = None
        for kw in keywords:
            hit = lowered.contains(kw)
            test = hit if test is None else (test | hit)
        if test is None:
            continue
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    if expr is None:
        return F.lit(GENERAL)
    return F.coalesce(expr.otherwise(F.lit(GENERAL)), F.lit(GENERAL))


def title_category(title: Column | str, lexicon: Lexicon) -> Column:
    """First category, by priority, with a keyword inside the lowercased headline.

    Substring match, also inside words ('pantai' matches 'ai'); 'general' otherwise and
    for a null headline.
    """
    return _category(F.col(title) if isinstance(title, str) else title, lexicon.title_categories)


def url_category(url: Column | str, lexicon: Lexicon) -> Column:
    """Same rule over the lowercased URL with the URL keyword list."""
    return _category(F.col(url) if isinstance(url, str) else url, lexicon.url_categories)
