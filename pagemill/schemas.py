"""Declared schemas of the stored tables. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRAWL_SECTIONS = _struct(("section", S), ("source_type", S), ("url_prefix", S), ("last_page", I))

SENTIMENT_WORDS = _struct(("word", S), ("score", I))

LIST_PAGES = _struct(
    ("fetch_id", L), ("section", S), ("page", I), ("url", S), ("fetched_at", TS), ("html", S)
)

ITEM_FETCHES = _struct(
    ("fetch_id", L), ("url", S), ("attempt", I), ("fetched_at", TS), ("error", S), ("html", S)
)

TOPIC_QUEUE = _struct(
    ("seq_no", L), ("source_type", S), ("source_url", S), ("status", S), ("retry_count", I),
    ("error_msg", S), ("create_dt", TS), ("update_dt", TS), ("comment_cnt", I),
)

NEWS_QUEUE = _struct(
    ("seq_no", L), ("source_type", S), ("source_url", S), ("status", S), ("create_dt", TS), ("update_dt", TS)
)

TOPIC_MASTER = _struct(
    ("seq_no", L), ("ready_seq_no", L), ("topic_id", S), ("news_url", S), ("external_url", S),
    ("news_title", S), ("news_desc", S), ("topic_info", S), ("author", S), ("vote_count", I),
    ("comment_count", I), ("view_count", I), ("news_comments", S), ("full_contents", S),
    ("news_pub_date", S), ("news_update", TS), ("crawl_dt", TS),
)

# Column defaults declared for the topic content table: the three counters default to 0.
TOPIC_MASTER_DEFAULTS = {"vote_count": 0, "comment_count": 0, "view_count": 0}

NEWS_MASTER = _struct(
    ("seq_no", L), ("news_title", S), ("news_desc", S), ("news_category", S), ("news_author", S),
    ("publisher", S), ("news_pub_date", S), ("news_url", S), ("news_update", TS),
)

CSV_LINES = _struct(("line_id", L), ("file_name", S), ("line_no", L), ("line", S))

WEATHER_PAYLOADS = _struct(("payload_id", L), ("requested_at", TS), ("body", S))

PAGES = _struct(("page_id", L), ("url", S), ("html", S))

RIDES = _struct(("seq_no", L), ("t_type", S), ("t_date", T.DateType()), ("t_count", I))

TABLES: dict[str, T.StructType] = {
    "crawl_sections": CRAWL_SECTIONS,
    "sentiment_words": SENTIMENT_WORDS,
    "list_pages": LIST_PAGES,
    "item_fetches": ITEM_FETCHES,
    "topic_queue": TOPIC_QUEUE,
    "news_queue": NEWS_QUEUE,
    "topic_master": TOPIC_MASTER,
    "news_master": NEWS_MASTER,
    "ride_csv": CSV_LINES,
    "store_csv": CSV_LINES,
    "weather_payloads": WEATHER_PAYLOADS,
    "pages": PAGES,
}
