"""Link graph analysis of a site, based on request referers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import clock_reading
from tallyloom.operators.graphs import page_rank, shortest_hops

HOME_PAGE = "/"


def _filter_with_referer(requests: DataFrame) -> DataFrame:
    return requests.filter(~F.col("referer").isin("", "-"))


def build_link_edges(requests: DataFrame) -> DataFrame:
    """Return an edge from referer to URL for every request that has a referer."""
    return _filter_with_referer(requests).select(
        F.col("referer").alias("src"), F.col("url").alias("dst")
    )


def rank_pages(requests: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each URL, weighting links by request count."""
    ranked = page_rank(build_link_edges(requests), iterations=iterations)
    return ranked.withColumnsRenamed({"node": "url", "edges_in": "links_in"})


def click_depths(requests: DataFrame, home_url: str = HOME_PAGE) -> DataFrame:
    """Compute each URL's minimum click depth from ``home_url`` and its parent on that path."""
    depths = shortest_hops(build_link_edges(requests), home_url)
    return depths.withColumnsRenamed({"node": "url", "parent": "parent_url"})


def broken_links(requests: DataFrame) -> DataFrame:
    """Return the links whose latest request got HTTP 404 or 410, with their failure counts."""
    is_failure = F.col("response").isin("404", "410")
    last_failure = F.max(F.when(is_failure, F.col("time")))
    unresolved_failure_time = F.when(last_failure == F.max("time"), last_failure)
    return (
        _filter_with_referer(requests)
        .groupBy("referer", "url")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_failure).alias("failures"),
            clock_reading(unresolved_failure_time).alias("last_failure"),
        )
        .dropna(subset=["last_failure"])
    )
