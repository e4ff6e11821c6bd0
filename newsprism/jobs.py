"""One entry point per job: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the input tables as ``{name}.parquet``. Each entry point
reads the tables it needs and calls the operator that does the work; the operators
themselves take DataFrames and can be reused on streams or other sources.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism import schemas
from newsprism.operators import (approx, articles, cards, dedup, drilldown, followups, headline_topics, keyword_ideas, quality,
                                 seen_urls, shares, stories, story_reach, trends, volume, words)
from newsprism.plans import dashboard_run, ingest, report, retention, storage, trend_history
from newsprism.session import prepare, work_dir
from newsprism.sources import api, feeds, salvage, snapshots, tables, topics
from newsprism.streaming import aggregates, landing, runner
from newsprism.streaming import dedup as streaming_dedup
from newsprism.streaming import ingest as streaming_ingest
from newsprism.streaming import stories as streaming_stories


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.landed_events(prepare(spark), base_dir)


def _lexicon(spark: SparkSession, base_dir: str):
    return tables.lexicon(spark, base_dir)


# Headline words -----------------------------------------------------------------------

def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every headline word over the whole landing history."""
    return words.word_counts(_events(spark, base_dir), _lexicon(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent headline words, ranked."""
    return words.top_words(_events(spark, base_dir), _lexicon(spark, base_dir))


def trending_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's 15 trending words with frequency relative to the top word."""
    return words.trending_panel(_events(spark, base_dir), _lexicon(spark, base_dir))


def words_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 headline words of each source."""
    return words.words_by_source(_events(spark, base_dir), _lexicon(spark, base_dir))


def words_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 headline words of each news category."""
    return words.words_by_category(_events(spark, base_dir), _lexicon(spark, base_dir))


def word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 word pairs most often sharing a headline."""
    return words.word_pairs(_events(spark, base_dir), _lexicon(spark, base_dir))


def word_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily word counts with the change from the previous day."""
    return words.word_daily_trend(_events(spark, base_dir), _lexicon(spark, base_dir))


def recent_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 words of the last 24 hours of fetches."""
    return words.recent_top_words(_events(spark, base_dir), _lexicon(spark, base_dir))


# Shares ---------------------------------------------------------------------------------

def source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles and percentage share per source."""
    return shares.source_share(_events(spark, base_dir))


def source_share_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles and share per source within each channel."""
    return shares.source_share_by_channel(_events(spark, base_dir))


def source_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each source per fetch day."""
    return shares.source_share_daily(_events(spark, base_dir))


def category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each category within each channel."""
    return shares.category_mix(_events(spark, base_dir), _lexicon(spark, base_dir))


def topic_partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic, partition and key with the share within the topic."""
    return shares.topic_partition_skew(tables.topic_records(prepare(spark), base_dir))


def coverage_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and URLs by source, category and hour, at every level of detail."""
    return drilldown.coverage_drilldown(_events(spark, base_dir), _lexicon(spark, base_dir))


# Volume ---------------------------------------------------------------------------------

def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC fetch hour."""
    return volume.hourly_volume(_events(spark, base_dir))


def hourly_volume_local_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per local publication hour in Western Indonesia time."""
    return volume.hourly_volume_local_publish(_events(spark, base_dir))


def weekday_hour_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per local weekday and hour of fetch."""
    return volume.weekday_hour_volume(_events(spark, base_dir))


def source_hour_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source and UTC fetch hour."""
    return volume.source_hour_matrix(_events(spark, base_dir))


def category_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per category and UTC fetch hour."""
    return volume.category_hourly_volume(_events(spark, base_dir), _lexicon(spark, base_dir))


def batch_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows per channel per five-minute consume window."""
    return volume.batch_throughput(_events(spark, base_dir))


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct and new URLs per channel and fetch day."""
    return volume.daily_volume(_events(spark, base_dir))


# Landing-zone health --------------------------------------------------------------------

def channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per channel and in total, with rows carrying any time."""
    return quality.channel_counts(_events(spark, base_dir))


def publish_date_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, garbled and future publication times per channel and source."""
    return quality.publish_date_quality(_events(spark, base_dir))


def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, empty, blank and distinct counts of every landed field per channel."""
    return quality.field_profile(_events(spark, base_dir))


def duplicate_rate_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an already landed URL, per channel and source."""
    return quality.duplicate_rate_by_source(_events(spark, base_dir))


def source_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source names differing only in case or surrounding white space."""
    return quality.source_name_variants(_events(spark, base_dir))


def ingest_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch-to-consume delay per channel with exact percentiles."""
    return quality.ingest_latency(_events(spark, base_dir))


# URL identity ---------------------------------------------------------------------------

def dedup_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of every URL per channel."""
    return dedup.dedup_first_seen(_events(spark, base_dir))


def dedup_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs of the increment since the cutoff that the history has not seen."""
    return dedup.dedup_incremental(_events(spark, base_dir))


def unseen_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same URLs, for a history too large to shuffle."""
    return seen_urls.unseen_urls(_events(spark, base_dir))


def cross_channel_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs that arrived on both channels."""
    return dedup.cross_channel_overlap(_events(spark, base_dir))


def url_hash_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL hash keys of the RSS topic shared by different URLs."""
    return dedup.url_hash_collisions(_events(spark, base_dir))


# Classification and the article table ---------------------------------------------------

def landing_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, categorised article table."""
    return articles.landing_scan(_events(spark, base_dir), _lexicon(spark, base_dir))


def title_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category of every distinct headline by the title keyword list."""
    return articles.title_categories(_events(spark, base_dir), _lexicon(spark, base_dir))


def url_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category of every distinct URL by the URL keyword list."""
    return articles.url_categories(_events(spark, base_dir), _lexicon(spark, base_dir))


def category_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline category against URL category, with agreement."""
    return articles.category_crosstab(_events(spark, base_dir), _lexicon(spark, base_dir))


# Cards ----------------------------------------------------------------------------------

def feed_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display card of every landed row."""
    return cards.feed_cards(_events(spark, base_dir))


def recent_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards of the 20 most recently fetched rows."""
    return cards.recent_feed(_events(spark, base_dir))


# Raw inputs: API responses, RSS documents, topic records ---------------------------------

def api_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted article of the landed news-API responses."""
    return api.api_articles(tables.api_responses(prepare(spark), base_dir))


def api_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected news-API responses and articles with the reason."""
    return api.api_rejects(tables.api_responses(prepare(spark), base_dir))


def rss_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of the well-formed landed RSS documents."""
    return feeds.rss_items(tables.feed_documents(prepare(spark), base_dir))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable RSS documents and items without a link."""
    return feeds.feed_rejects(tables.feed_documents(prepare(spark), base_dir))


def feed_salvage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The finished items of damaged RSS documents, written to a table of their own."""
    work = work_dir(prepare(spark), "feed_salvage")
    return storage.write_quarantine(salvage.salvaged_items(tables.feed_documents(spark, base_dir)), f"{work}/items")


def topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest-topic records decoded into event rows."""
    return topics.topic_decode(tables.topic_records(prepare(spark), base_dir))


def topic_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest-topic records whose value cannot be decoded."""
    return topics.topic_rejects(tables.topic_records(prepare(spark), base_dir))


def topic_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed events encoded back into keyed topic records and written per topic, each
    run to a folder of its own."""
    folder = f"{work_dir(prepare(spark), 'topic_encode')}/run={uuid.uuid4().hex}"
    topics.write_topic_files(topics.topic_encode(_events(spark, base_dir), _lexicon(spark, base_dir)), folder)
    return topics.read_topic_files(spark, folder)


def topic_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records whose key disagrees with their event."""
    return topics.topic_key_audit(tables.topic_records(prepare(spark), base_dir), _lexicon(spark, base_dir))


# Ingest runs and their yield ------------------------------------------------------------

def api_poll_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ingest run over all landed API responses: the articles sent to news-api."""
    out = work_dir(prepare(spark), "api_poll_ingest")
    return ingest.run_api_ingest(spark, tables.api_responses(spark, base_dir),
                                 _lexicon(spark, base_dir), out, run_id=uuid.uuid4().hex)


def rss_poll_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ingest run over all landed RSS documents: the items sent to news-rss."""
    out = work_dir(prepare(spark), "rss_poll_ingest")
    return ingest.run_rss_ingest(spark, tables.feed_documents(spark, base_dir), out, run_id=uuid.uuid4().hex)


def api_poll_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider and day: polls, usable polls, articles, rejects and new articles."""
    return ingest.api_poll_yield(tables.api_responses(prepare(spark), base_dir), _lexicon(spark, base_dir))


def feed_poll_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: documents, usable documents, items, link-less items and new items."""
    return ingest.feed_poll_yield(tables.feed_documents(prepare(spark), base_dir))


def continuous_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both producers as streams: every landed URL once per topic, as keyed records."""
    work = work_dir(prepare(spark), "continuous_ingest")
    streaming_ingest.run_ingest(runner.table_stream(spark, base_dir, "api_responses"),
                                runner.table_stream(spark, base_dir, "feed_documents"), _lexicon(spark, base_dir), work)
    return streaming_ingest.sent_records(spark, work)


# Streams --------------------------------------------------------------------------------

def stream_api_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the API response stream through durable URL dedup (90-day horizon)."""
    work = work_dir(prepare(spark), "stream_api_dedup")
    stream = streaming_dedup.dedup_api_stream(runner.table_stream(spark, base_dir, "api_responses"), "90 days")
    return streaming_dedup.run_dedup(spark, stream, work)


def stream_rss_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the feed document stream through durable link dedup (90-day horizon)."""
    work = work_dir(prepare(spark), "stream_rss_dedup")
    stream = streaming_dedup.dedup_rss_stream(runner.table_stream(spark, base_dir, "feed_documents"), "90 days")
    return streaming_dedup.run_dedup(spark, stream, work)


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream through live word counts."""
    work = work_dir(prepare(spark), "stream_word_counts")
    return aggregates.stream_word_counts(spark, runner.table_stream(spark, base_dir, "landed_events"),
                                         _lexicon(spark, base_dir), work)


def stream_source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream through live source shares."""
    work = work_dir(prepare(spark), "stream_source_share")
    return aggregates.stream_source_share(spark, runner.table_stream(spark, base_dir, "landed_events"), work)


def stream_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream through live hourly volume."""
    work = work_dir(prepare(spark), "stream_hourly_volume")
    return aggregates.stream_hourly_volume(spark, runner.table_stream(spark, base_dir, "landed_events"), work)


def stream_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream through live five-minute throughput."""
    work = work_dir(prepare(spark), "stream_throughput")
    return aggregates.stream_throughput(spark, runner.table_stream(spark, base_dir, "landed_events"), work)


def topic_to_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the topic stream into the landing area; return the landed rows."""
    work = work_dir(prepare(spark), "topic_to_landing")
    landing.topic_to_landing(spark, runner.table_stream(spark, base_dir, "topic_records"),
                             f"{work}/landing", f"{work}/rejects", f"{work}/checkpoints")
    return landing.read_landing_rows(spark, f"{work}/landing")


def live_snapshot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream into per-channel snapshots of the 50 newest events."""
    work = work_dir(prepare(spark), "live_snapshot_refresh")
    landing.live_snapshot(spark, runner.table_stream(spark, base_dir, "landed_events"), work)
    return landing.latest_snapshot_rows(spark, work)


def channel_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream; which channel had each article first, and by how long."""
    work = work_dir(prepare(spark), "channel_lead_times")
    streaming_stories.store_first_fetches(runner.table_stream(spark, base_dir, "landed_events"), work)
    return streaming_stories.channel_lead_times(spark, work)


def finished_stories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the landing stream into a table of stories that have gone quiet."""
    work = work_dir(prepare(spark), "finished_stories")
    return streaming_dedup.run_dedup(spark, streaming_stories.finished_stories(runner.table_stream(spark, base_dir, "landed_events")), work)


# Reports and storage --------------------------------------------------------------------

def trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the trend report, save it as latest and history, and return it."""
    work = work_dir(prepare(spark), "trend_report")
    result = report.run_trend_report(_events(spark, base_dir), _lexicon(spark, base_dir),
                                     f"{work}/latest", f"{work}/history")
    if result is None:
        return spark.createDataFrame([], snapshots.REPORT)
    return snapshots.read_report(spark, f"{work}/latest")


def dashboard_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a report and live snapshots from the landed events, then assemble the payload."""
    work = work_dir(prepare(spark), "dashboard_payload")
    events, lexicon = _events(spark, base_dir), _lexicon(spark, base_dir)
    report.run_trend_report(events, lexicon, f"{work}/report/latest", f"{work}/report/history")
    landing.write_snapshot(cards.latest_per_channel(events), f"{work}/snapshots")
    return report.dashboard_payload(spark, f"{work}/report/latest", f"{work}/snapshots")


def incremental_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trend report as it stood after every landing day, from stored daily counts."""
    table = f"{work_dir(prepare(spark), 'incremental_trend_report')}/counts"
    trend_history.store_counts(_events(spark, base_dir), _lexicon(spark, base_dir), table)
    return trend_history.report_history(spark, table)


def raw_to_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw API responses and RSS documents to one published dashboard document."""
    root = work_dir(prepare(spark), "raw_to_dashboard")
    return dashboard_run.run_to_dashboard(spark, tables.api_responses(spark, base_dir), tables.feed_documents(spark, base_dir),
                                          _lexicon(spark, base_dir), root)


def landing_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the events in an area of this run, drop the days older than a week before
    1 May 2026, and return every day with its rows and whether it expired."""
    area = retention.LandingArea(prepare(spark), f"{work_dir(spark, 'landing_retention')}/run={uuid.uuid4().hex}")
    area.land(_events(spark, base_dir))
    return area.expire(dt.date(2026, 5, 1))


def landing_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the landed rows as Parquet partitioned by channel and fetch date."""
    work = work_dir(prepare(spark), "landing_compaction")
    storage.compact_landing(_events(spark, base_dir), f"{work}/table")
    return storage.read_compacted(spark, f"{work}/table")


def curated_articles_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the daily increments into the curated URL table: the later half of each month
    first, then the earlier half, then the first week again, which shows that arrival
    order and repeated merges do not change the table."""
    work = work_dir(prepare(spark), "curated_articles_merge")
    increments = storage.daily_increments(_events(spark, base_dir))
    day = F.dayofmonth(F.col("increment").cast("date"))
    for part in (day > 15, day <= 15, day <= 7):
        storage.merge_increments(increments.filter(part), f"{work}/curated")
    return storage.read_curated(spark, f"{work}/curated")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows consumed more than an hour after their fetch."""
    work = work_dir(prepare(spark), "late_arrivals")
    return storage.write_quarantine(quality.late_arrivals(_events(spark, base_dir)), f"{work}/quarantine")


def dataset_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and last change of every input table, zeros where one is absent."""
    return storage.dataset_inventory(prepare(spark), base_dir, [f"{name}.parquet" for name in schemas.TABLES])


# Approximate answers, stories and topics ------------------------------------------------

def approx_distinct_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct URLs per channel and fetch day."""
    return approx.approx_distinct_urls(_events(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 words from bounded-memory summaries."""
    return approx.approx_top_words(_events(spark, base_dir), _lexicon(spark, base_dir))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile delay per channel."""
    return approx.approx_latency_quantiles(_events(spark, base_dir))


def story_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs grouped into stories through identical normalised headlines."""
    return stories.story_clusters(_events(spark, base_dir))


def title_topic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latent headline topics ranked by the articles assigned to them."""
    return headline_topics.headline_topics(_events(spark, base_dir), _lexicon(spark, base_dir))


# Follow-ups -----------------------------------------------------------------------------

def api_article_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of headlines and teasers that changed between news-API polls."""
    return followups.api_article_edits(tables.api_responses(prepare(spark), base_dir), tables.api_followups(spark, base_dir))


def ingest_gap_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers that delivered nothing for longer than two polls in the last day."""
    return followups.ingest_gap_alerts(_events(spark, base_dir))


def trending_word_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles behind each word of the trending panel."""
    return followups.trending_word_articles(_events(spark, base_dir), _lexicon(spark, base_dir))


def lexicon_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that could become category keywords, judged by the section in the URL."""
    return keyword_ideas.lexicon_suggestions(_events(spark, base_dir), _lexicon(spark, base_dir))


def lexicon_keyword_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each category keyword matches, inside longer words and on its own."""
    return followups.lexicon_keyword_audit(_events(spark, base_dir), tables.read_table(spark, base_dir, "lexicon"))


# Trend signals --------------------------------------------------------------------------

def word_burst_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words whose daily count jumps well above their trailing weekly mean."""
    return trends.word_burst_alerts(_events(spark, base_dir), _lexicon(spark, base_dir))


def source_publish_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, exact percentiles of the delay from publication to fetch."""
    return trends.source_publish_lag(_events(spark, base_dir))


def daily_hot_stories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 stories that most outlets carried on each day, with their peak hour."""
    return story_reach.daily_hot_stories(_events(spark, base_dir))


def source_scoops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which outlets break stories, which follow, and how far behind they are."""
    return story_reach.source_scoops(_events(spark, base_dir))


def story_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per story, its size, reach and first and last fetch."""
    return trends.story_timeline(_events(spark, base_dir))


def source_category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, articles and share of each news category."""
    return trends.source_category_profile(_events(spark, base_dir), _lexicon(spark, base_dir))


def ingest_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten longest stretches without a fetched article, per channel."""
    return trends.ingest_gaps(_events(spark, base_dir))


def word_source_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word and fetch day, its occurrences and the distinct sources using it."""
    return trends.word_source_spread(_events(spark, base_dir), _lexicon(spark, base_dir))


def feed_item_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed fetch, the items new since the feed's previous fetch."""
    return ingest.feed_item_churn(tables.feed_documents(prepare(spark), base_dir))
