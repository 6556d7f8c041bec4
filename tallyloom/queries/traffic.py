"""Queries on the requests in the two web logs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import weblogs
from tallyloom.plans import links, sessions, traffic
from tallyloom.queries.inputs import REQUESTS, load_log_lines, load_requests
from tallyloom.sources.scratch import new_scratch_path

SESSION_REQUESTS = f"""(
    SELECT *, max(if(pause <= 1800, NULL, request_time)) OVER in_order AS session_start
    FROM (
        SELECT *, epoch(request_time - lag(request_time) OVER in_order) AS pause FROM {REQUESTS}
        WINDOW in_order AS (PARTITION BY host ORDER BY request_time)
    )
    WINDOW in_order AS (PARTITION BY host ORDER BY request_time)
)"""

LINKS = f"(SELECT referer AS src, url AS dst FROM {REQUESTS} WHERE referer NOT IN ('', '-'))"


def weblog_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs into a typed table in a scratch directory, quarantining malformed lines."""
    output_dir = new_scratch_path(spark, "web-requests")
    lines = load_log_lines(spark, data_dir)
    requests = weblogs.load_requests(
        lines, f"{output_dir}/requests", f"{output_dir}/quarantine"
    )
    return requests.drop("file_name", "request_day")


WEBLOG_TYPED_LOAD_SQL = f"""
    SELECT log_name, line_id, host, nullif(nullif(logname, ''), '-') AS logname, request_time,
        method, url,
        CASE WHEN regexp_full_match(response, '[0-9]{{3}}') THEN response::INT END AS response,
        bytes, nullif(nullif(referer, ''), '-') AS referer
    FROM {REQUESTS}
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, error count and total bytes per hour."""
    return traffic.hourly_totals(load_requests(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
    SELECT date_trunc('hour', request_time) AS hour_start, count(*) AS requests,
        count(*) FILTER (regexp_full_match(response, '[45][0-9][0-9]')) AS errors,
        coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM {REQUESTS} GROUP BY ALL
"""


def host_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the July and August logs to identify retained, churned and new hosts."""
    return traffic.host_turnover(load_requests(spark, data_dir), "july", "august")


HOST_TURNOVER_SQL = f"""
    SELECT host, if(count(DISTINCT log_name) = 2, 'both', min(log_name) || '_only') AS status,
        count(*) FILTER (log_name = 'july') AS july_requests,
        coalesce(sum(bytes) FILTER (log_name = 'july'), 0)::BIGINT AS july_bytes,
        count(*) FILTER (log_name = 'august') AS august_requests,
        coalesce(sum(bytes) FILTER (log_name = 'august'), 0)::BIGINT AS august_bytes
    FROM {REQUESTS} GROUP BY host
"""


def daily_host_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts shared by each pair of days to measure visitor retention."""
    return traffic.returning_hosts(load_requests(spark, data_dir))


DAILY_HOST_OVERLAP_SQL = f"""
    WITH days AS (SELECT request_day, list(DISTINCT host) AS hosts FROM {REQUESTS} GROUP BY ALL)
    SELECT a.request_day AS day_a, b.request_day AS day_b,
        len(a.hosts) AS hosts_a, len(b.hosts) AS hosts_b,
        len(list_intersect(a.hosts, b.hosts)) AS common_hosts, common_hosts / hosts_a AS return_rate
    FROM days a JOIN days b ON a.request_day < b.request_day
"""


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested URLs per day."""
    return traffic.top_urls_by_day(load_requests(spark, data_dir))


TOP_URLS_PER_DAY_SQL = f"""
    SELECT request_day,
        row_number() OVER (PARTITION BY request_day ORDER BY count(*) DESC, url)::INT AS position,
        url, count(*) AS requests, count(DISTINCT host) AS hosts,
        coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM {REQUESTS} GROUP BY request_day, url QUALIFY position <= 10
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by host and return each session's entry URL, exit URL and counts."""
    return sessions.summarize_sessions(load_requests(spark, data_dir))


HOST_SESSIONS_SQL = f"""
    SELECT host, session_start, max(request_time) AS session_end,
        first(url ORDER BY request_time, url) AS entry_url,
        last(url ORDER BY request_time, url) AS exit_url,
        count(*) AS requests, count(DISTINCT url) AS urls
    FROM {SESSION_REQUESTS} GROUP BY host, session_start
"""


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and bounce rate per landing page."""
    return sessions.landing_pages(load_requests(spark, data_dir))


LANDING_PAGES_SQL = f"""
    SELECT entry_url, count(*) AS sessions, count(*) FILTER (urls = 1) AS bounces,
        bounces / sessions AS bounce_rate
    FROM ({HOST_SESSIONS_SQL}) GROUP BY entry_url
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links whose latest request returned HTTP 404 or 410."""
    return links.broken_links(load_requests(spark, data_dir))


BROKEN_LINKS_SQL = f"""
    SELECT referer, url, count(*) AS requests,
        count(*) FILTER (response IN ('404', '410')) AS failures,
        max(request_time) FILTER (response IN ('404', '410')) AS last_failure
    FROM {REQUESTS} WHERE referer NOT IN ('', '-')
    GROUP BY referer, url HAVING last_failure = max(request_time)
"""


def approx_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct host count for each day and its trailing week."""
    return traffic.estimate_daily_hosts(load_requests(spark, data_dir))


def sampled_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily requests per response code from a 10% sample, with standard errors."""
    return traffic.estimate_from_sample(load_log_lines(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each URL from the links that visitors followed."""
    return links.rank_pages(load_requests(spark, data_dir))


PAGE_RANK_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY src) AS links_out FROM {LINKS}
    ), pages AS MATERIALIZED (
        SELECT url, count(*) OVER () AS n
        FROM (SELECT src AS url FROM links UNION SELECT dst FROM links)
    ), scores AS (
        SELECT 0 AS step, url, 1 / n AS score FROM pages
        UNION ALL
        SELECT step + 1, url, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores WHERE url NOT IN (SELECT src FROM links)
        ) / n)
        FROM scores JOIN pages USING (url) LEFT JOIN (
            SELECT dst AS url, sum(score / links_out) AS received
            FROM scores JOIN links ON src = url GROUP BY dst
        ) USING (url)
        WHERE step < 20
    )
    SELECT url, (SELECT count(*) FROM links WHERE dst = url) AS links_in, score
    FROM scores WHERE step = 20
"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click depth of each URL from the home page."""
    return links.click_depths(load_requests(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT * FROM {LINKS}),
    pages AS (SELECT src AS url FROM links UNION SELECT dst FROM links),
    reached(url, depth, parent_url) USING KEY (url) AS (
        SELECT url, 0, NULL::TEXT FROM pages WHERE url = '/'
        UNION ALL
        SELECT dst, min(depth) + 1, min(src) FROM reached JOIN links ON src = url
        WHERE dst NOT IN (SELECT url FROM recurring.reached) GROUP BY dst
    )
    SELECT * FROM pages LEFT JOIN reached USING (url)
"""


def urls_visited_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of URLs visited in the same session, with their lift."""
    return sessions.frequent_url_sets(load_requests(spark, data_dir))
