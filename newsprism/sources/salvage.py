"""Items that a damaged RSS document had finished before the fault.

A parser follows the document's open elements up to the fault. What lies behind the last
finished item is cut off and the elements still open are closed, which leaves a
well-formed document that is read like any other.
"""

from __future__ import annotations

import re
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsprism.sources.feeds import classified_documents, rss_items

_END_TAG = re.compile(rb"</item\s*>")


def finished_part(body: str) -> str | None:
    """A well-formed document with all items that end before the first fault of ``body``;
    None if there are none."""
    text = body.encode()
    parser = expat.ParserCreate("UTF-8")
    opened: list[str] = []
    last = None

    def end(_: str) -> None:
        nonlocal last
        if opened == ["rss", "channel", "item"]:
            last = parser.CurrentByteIndex
        opened.pop()

    parser.StartElementHandler = lambda name, _: opened.append(name)
    parser.EndElementHandler = end
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        # The fault; everything before it has been reported.
        pass
    if last is None:
        return None
    # The place is that of the end tag, or behind an element that is empty.
    end_tag = _END_TAG.match(text, last)
    return (text[:end_tag.end() if end_tag else last] + b"</channel></rss>").decode()


@F.pandas_udf(StringType())
def _finished(bodies: pd.Series) -> pd.Series:
    return bodies.map(finished_part)


def salvaged_items(documents: DataFrame) -> DataFrame:
    """The finished items of documents that are rejected as malformed, with the columns of
    :func:`newsprism.sources.feeds.rss_items`. Only those documents are parsed twice."""
    damaged = classified_documents(documents).where(F.col("reason") == "malformed").select(*documents.columns)
    repaired = damaged.withColumn("body", _finished("body")).where(F.col("body").isNotNull())
    return rss_items(repaired)
