"""Follow load-more links through stored topic list pages, one chain per section.

Each step of a chain depends on the page reached by the previous step, so the
chains are walked level by level: the frontier (one row per section still
walking) is joined with a per-URL edge table that is built once. The edge
table is written to the run folder and every level of the result is
checkpointed, so lineage stays short however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators import pages
from pagemill.profiles import TOPIC_LIST_SECTIONS, TOPICS, TopicSite
from pagemill.sources.snapshots import publish


def load_more_edges(list_pages: DataFrame, site: TopicSite = TOPICS) -> DataFrame:
    """Per stored list URL: its page (latest fetch, of URLs that have one with HTML) and the resolved load-more target."""
    topic = list_pages.where(F.col("section").isin(*TOPIC_LIST_SECTIONS))
    chosen = (
        topic.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m"), F.max(F.col("html").isNotNull()).alias("_stored"))
        .where("_stored")
        .select("url", F.col("_m.fetch_id").alias("fetch_id"))
    )
    links = pages.next_page_link(topic.join(chosen.select("fetch_id"), "fetch_id", "left_semi"))
    href = F.col("next_href")
    resolved = F.when(href.startswith("/"), F.concat(F.lit(site.base), href)).otherwise(href)
    return chosen.join(links.select("fetch_id", resolved.alias("next_url")), "fetch_id", "left")


def follow_load_more(list_pages: DataFrame, work_dir: str, site: TopicSite = TOPICS) -> DataFrame:
    """One row per (section, depth) reached from the section's page-1 URL: section, depth, url, fetch_id.

    A chain stops when a page has no load-more target, when the target has no
    stored page with HTML, or when it returns to a URL already in the chain.
    """
    edges = publish(load_more_edges(list_pages, site), f"{work_dir}/edges")
    starts = (
        list_pages.where(F.col("section").isin(*TOPIC_LIST_SECTIONS) & (F.col("page") == 1))
        .select("section", "url")
        .distinct()
    )
    level = starts.join(edges, "url").select("section", F.lit(0).alias("depth"), "url", "fetch_id", "next_url")
    level = publish(level, f"{work_dir}/level=0")
    reached = level
    depth = 0
    while not level.isEmpty():
        depth += 1
        step = level.where(F.col("next_url").isNotNull()).select("section", F.col("next_url").alias("url"))
        nxt = step.join(edges, "url").join(reached.select("section", "url"), ["section", "url"], "left_anti")
        level = publish(
            nxt.select("section", F.lit(depth).alias("depth"), "url", "fetch_id", "next_url"),
            f"{work_dir}/level={depth}",
        )
        reached = reached.unionByName(level)
    return reached.select("section", F.col("depth").cast("int").alias("depth"), "url", "fetch_id")
