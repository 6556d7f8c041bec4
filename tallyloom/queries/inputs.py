"""Shared input loaders and the equivalent reference SQL subqueries."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.sets import union_with_source_label
from tallyloom.plans.broadcast import Lookups
from tallyloom.plans.quality import LOOKUP_NAMES
from tallyloom.plans.requests import parse_requests
from tallyloom.sources.schemas import BROADCAST_LOG
from tallyloom.sources.tables import load_table, load_tables


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Load the three lookup tables for the broadcast log."""
    return Lookups(*load_tables(spark, data_dir, *LOOKUP_NAMES))


def load_star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookups]:
    """Load the broadcast log and its lookup tables."""
    return load_table(spark, data_dir, "broadcast_logs"), load_lookups(spark, data_dir)


def duration_part_sql(start: int) -> str:
    """Build SQL that parses the two characters of ``Duration`` at ``start`` as an integer."""
    part = f"substr(Duration, {start}, 2)"
    return rf"CASE WHEN regexp_full_match({part}, '\s*[+-]?[0-9]+\s*') THEN {part}::INT END"


ENTRIES = f"""(
    SELECT *, {duration_part_sql(1)} * 3600 + {duration_part_sql(4)} * 60 + {duration_part_sql(7)}
        AS duration_seconds
    FROM broadcast_logs
)"""

CHANNEL_ENTRIES = f"""(
    SELECT * FROM {ENTRIES} JOIN log_identifiers USING (LogServiceID) WHERE PrimaryFG = 1
)"""

ENRICHED_ENTRIES = f"""(
    SELECT e.*, CategoryCD, c.EnglishDescription AS Category_Description,
        ProgramClassCD, p.EnglishDescription AS ProgramClass_Description
    FROM {CHANNEL_ENTRIES} e
    LEFT JOIN cd_category c ON c.CategoryID = e.CategoryID
    LEFT JOIN cd_program_class p ON p.ProgramClassID = e.ProgramClassID
)"""

HAS_COMMERCIAL_CODE = "trim(ProgramClassCD, ' ') IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL')"

FLAGGED_ENTRIES = f"""(
    SELECT *, EXISTS (
        FROM cd_program_class p WHERE p.ProgramClassID = e.ProgramClassID AND {HAS_COMMERCIAL_CODE}
    ) AS is_commercial
    FROM {ENTRIES} e
)"""

LATEST_VERSIONS = f"""(
    SELECT * FROM main.broadcast_logs
    QUALIFY row_number() OVER (
        PARTITION BY BroadcastLogID ORDER BY ReceivedAt DESC, {", ".join(BROADCAST_LOG)}
    ) = 1
)"""


def load_weblogs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load both web logs, keyed by name in chronological order."""
    return {
        name: load_table(spark, data_dir, f"weblog_{name}")
        for name in ("july", "august")
    }


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union both web logs, recording each line's source in ``log_name``."""
    return union_with_source_label(load_weblogs(spark, data_dir), "log_name")


LOG_LINES = """(
    SELECT 'july' AS log_name, * FROM weblog_july UNION ALL SELECT 'august', * FROM weblog_august
)"""


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed requests from both web logs."""
    return parse_requests(load_log_lines(spark, data_dir))


REQUESTS = f"""(
    SELECT log_name, line_id, f[1] AS host, f[2] AS logname, f[4] AS method, f[5] AS url,
        f[6] AS response, f[8] AS referer,
        make_timestamp(try_cast(f[3] AS BIGINT) * 1000000) AS request_time,
        request_time::DATE AS request_day,
        CASE WHEN regexp_full_match(f[7], '[0-9]{{1,12}}') THEN f[7]::BIGINT END AS bytes
    FROM (SELECT *, string_split(value, chr(9)) AS f FROM {LOG_LINES})
    WHERE len(f) = 8 AND f[1] <> '' AND regexp_full_match(f[3], '[0-9]{{1,10}}')
)"""


def words_sql(alphabet: str) -> str:
    """Build SQL that tokenises ``book_lines`` into words with their positions in the line."""
    escaped = alphabet.replace("'", "''")
    return rf"""(
        SELECT file_name, line_id, place, regexp_extract(lower(token), '^[{escaped}]*') AS word
        FROM (
            SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
            FROM (SELECT *, string_split_regex(value, '[ \r\n]') AS tokens FROM book_lines)
        )
        WHERE word <> ''
    )"""


PLAIN_WORDS = words_sql("a-z")
WORDS = words_sql("a-z'")
