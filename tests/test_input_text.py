"""RSS documents and topic values in unusual but valid forms. All inputs are made up."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from newsprism.sources.feeds import feed_rejects, rss_items
from newsprism.sources.topics import topic_decode

BODIES = {
    "doctype": '<?xml version="1.0"?><!DOCTYPE rss [<!ENTITY co "ACME &#233;"> <!-- it\'s > --> <!ENTITY two \'a > b\'>]>\n'
               "<rss><channel><item><title>&co; &amp; &two;</title><link>1</link></item></channel></rss>",
    "after the root": "<rss><channel><item><title>t</title><link>1</link></item></channel></rss>\n<?end of=file?><!-- bye -->",
    "two channels": "<rss><channel><item><link>1</link></item></channel><channel/><channel><item><link>2</link></item>"
                    "<item><title/><link>3</link><link>4</link></item></channel></rss>",
    "empty root": '<rss version="2.0"/>',
    "two roots": "<rss></rss><rss></rss>",
    "text after": "<rss><channel/></rss> more",
    "tags in marked text": "<rss><!-- </rss> <b> --><channel><item><title><![CDATA[</rss> <b>x</b> <!-- ]]></title><link>1</link></item></channel></rss>",
    "marked text after": "<rss><channel/></rss><![CDATA[x]]>",
    "entities in marked text": '<!DOCTYPE rss [<!ENTITY co "Company">]><rss><channel><item><title>&co;<![CDATA[ R&co; ]]>&co;</title>'
                               "<link>1</link></item></channel></rss>",
    "entities of entities": '<!DOCTYPE rss [<!ENTITY a "1&b;1"><!ENTITY b "2&c;2"><!ENTITY c "3">]><rss><channel><item><title>&a;</title>'
                            "<link>&b;</link></item></channel></rss>",
    "an entity of itself": '<!DOCTYPE rss [<!ENTITY a "1&a;1">]><rss><channel><item><title>&a;</title></item></channel></rss>',
}


def test_rss_forms_match_a_plain_reading(spark):
    docs = spark.createDataFrame([(i, "f", body) for i, body in enumerate(BODIES.values())], "document_id long, feed_name string, body string")
    docs = docs.withColumn("fetched_at", F.lit("2026-04-27").cast("timestamp"))
    items, rejects = [], []
    for i, body in enumerate(BODIES.values()):
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            rejects.append((i, None, "malformed"))
            continue
        items += [(i, pos, item.findtext("title"), item.findtext("link")) for pos, item in enumerate(root.findall("./channel/item"))]
    assert [tuple(r) for r in rss_items(docs).select("document_id", "pos", "title", "link").orderBy("document_id", "pos").collect()] == items
    assert [tuple(r) for r in feed_rejects(docs).orderBy("document_id").collect()] == rejects


def test_topic_fields_keep_their_json_text(spark):
    value = ('{"title": 12.50, "url":1e3,"image":{"z":1.10,"a":["x 1.50", -2.0, null]}, "source": "a \\"b\\" 7.10, 8.10",'
             '"summary": true, "description": null, "timestamp": "5.10"}')
    records = spark.createDataFrame([("news-api", 0, 1, None, bytearray(value.encode()))],
                                    "topic string, partition int, offset long, key binary, value binary")
    row = topic_decode(records.withColumn("timestamp", F.current_timestamp())).first()
    assert (row["title"], row["url"], row["image"]) == ("12.50", "1e3", '{"z":1.10,"a":["x 1.50",-2.0,null]}')
    assert (row["source"], row["summary"], row["description"], row["timestamp"]) == ('a "b" 7.10, 8.10', "true", None, "5.10")
