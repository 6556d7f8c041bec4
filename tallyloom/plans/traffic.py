"""Traffic reports over parsed web requests: by hour, day, URL and host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import SECONDS_PER_HOUR, clock_reading
from tallyloom.functions.numbers import floor_to_multiple, sum_or_zero
from tallyloom.operators import sketches
from tallyloom.operators.overlap import count_shared_items
from tallyloom.operators.ranking import descending_order, top_k_per_group
from tallyloom.plans.requests import parse_requests, request_day
from tallyloom.sources.scratch import materialize, scratch_table

_DAYS_PER_PAGE = 256


def hourly_totals(requests: DataFrame) -> DataFrame:
    """Return the request count, 4xx and 5xx ``errors`` and total bytes for each UTC hour."""
    return (
        requests.groupBy(
            floor_to_multiple("time", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("response").rlike(r"\A[45][0-9]{2}\z")).alias("errors"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
        .withColumn("hour_start", clock_reading("hour_start"))
    )


def top_urls_by_day(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most requested URLs, with distinct host counts and total bytes."""
    totals = requests.groupBy(request_day(), "url").agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        sum_or_zero("bytes").alias("total_bytes"),
    )
    return top_k_per_group(
        totals, ["request_day"], descending_order("requests", "url"), k
    )


def host_turnover(requests: DataFrame, earlier: str, later: str) -> DataFrame:
    """Compare two logs, identified by ``log_name``, to find retained, churned and new hosts."""
    metrics = {}
    for name in (earlier, later):
        in_log = F.col("log_name") == name
        metrics[f"{name}_requests"] = F.count_if(in_log)
        metrics[f"{name}_bytes"] = sum_or_zero("bytes", where=in_log)
    status = (
        F.when(F.col(f"{later}_requests") == 0, f"{earlier}_only")
        .when(F.col(f"{earlier}_requests") == 0, f"{later}_only")
        .otherwise("both")
    )
    return (
        requests.groupBy("host")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("host", status.alias("status"), *metrics)
    )


def returning_hosts(requests: DataFrame) -> DataFrame:
    """Compute the exact number of each day's hosts that return on each later day."""
    epoch_day = F.unix_date(request_day()).cast("bigint").alias("set_id")
    daily_hosts = scratch_table(
        requests.select(epoch_day, F.col("host").alias("item")).distinct()
    )
    daily_counts = materialize(daily_hosts.groupBy("set_id").count())

    # Outlier timestamps can produce many distinct days, so partition the dates into pages.
    paged = daily_counts.withColumn("page", F.floor(F.col("set_id") / _DAYS_PER_PAGE))
    last_page, page_count = paged.agg(F.max("page"), F.count_distinct("page")).first()
    page_days = F.collect_list(F.struct("set_b", "hosts_b")).alias("calendar")
    pages = paged.toDF("set_b", "hosts_b", "page").groupBy("page").agg(page_days)
    later_days = F.filter("calendar", lambda day: day["set_b"] > F.col("set_a"))
    common_hosts = F.coalesce("shared", F.lit(0))
    return (
        paged.toDF("set_a", "hosts_a", "page")
        .withColumn("page", F.explode(F.sequence("page", F.lit(last_page or 0))))
        .repartition(page_count or 1, "page")
        .join(pages, "page")
        .select("set_a", "hosts_a", F.inline(later_days))
        .join(
            count_shared_items(daily_hosts, daily_counts.count()),
            ["set_a", "set_b"],
            "left",
        )
        .select(
            F.date_from_unix_date(F.col("set_a").cast("int")).alias("day_a"),
            F.date_from_unix_date(F.col("set_b").cast("int")).alias("day_b"),
            "hosts_a",
            "hosts_b",
            common_hosts.alias("common_hosts"),
            (common_hosts / F.col("hosts_a")).alias("return_rate"),
        )
    )


def estimate_daily_hosts(requests: DataFrame) -> DataFrame:
    """Estimate the distinct host count for each day and its trailing seven-day window.

    Builds one HyperLogLog sketch per day. Weekly counts union seven sketches, avoiding a rescan.
    """
    daily_sketches = sketches.tree_aggregate(
        requests.select(request_day(), "host"),
        {
            "requests": sketches.exact_count("host"),
            "sketch": sketches.distinct_sketch("host"),
        },
        keys=("request_day",),
    )
    is_same_day = F.col("days_later") == 0
    same_day_sketch = F.when(is_same_day, F.col("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("request_day", "days_later").alias("request_day"))
        .agg(
            sum_or_zero("requests", where=is_same_day).alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg(same_day_sketch)).alias("hosts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_hosts"),
        )
        .filter(F.col("requests") > 0)
    )


def estimate_from_sample(
    lines: DataFrame, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Estimate each day's requests per response code from a sample drawn with replacement.

    Takes raw lines and samples first, so only the sampled lines are parsed.
    """
    sampled_lines = lines.sample(
        withReplacement=True, fraction=float(fraction), seed=seed
    )
    sample_count, scale = F.count("*"), 1 / fraction
    return (
        parse_requests(sampled_lines)
        .groupBy(request_day(), "response")
        .agg(
            sample_count.alias("draws"),
            F.round(sample_count * scale).cast("bigint").alias("estimate"),
            (F.sqrt(sample_count) * scale).alias("standard_error"),
        )
    )
