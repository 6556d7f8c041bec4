"""Queries on the ``airport_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.fields import format_fields, split_quoted
from tallyloom.jobs.airports import split_by_country
from tallyloom.plans import airports
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import load_table

# A newline is appended as an end-of-line sentinel, which also closes any unterminated quote.
RECORDS = r"""(
    SELECT line_id, len(f) AS field_count,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INT) END AS Id,
        f[2] AS Name, f[3] AS City, f[4] AS Country, f[5] AS IATA_code, f[6] AS ICAO_code,
        try_cast(f[7] AS DOUBLE) AS Latitude, try_cast(f[8] AS DOUBLE) AS Longitude,
        try_cast(f[9] AS DOUBLE) AS Altitude, f[10] AS Timezone_DST, f[11] AS Timezone_Oslon,
        len(f) <> 11 OR list_count([f[1], f[7], f[8], f[9]])
            > list_count([Id, Latitude, Longitude, Altitude]) AS malformed
    FROM (
        SELECT line_id, [
            nullif(if(field[1] = '"',
                replace(regexp_extract(field, '^"((?:[^"\\\n]|\\.?)*)', 1), '\"', '"'),
                field[:-2]), '')
            FOR field IN regexp_extract_all(
                value || chr(10), '(?:"(?:[^"\\\n]|\\.?)*"?|[^,\n]*)[,\n]')
        ] AS f
        FROM airport_lines WHERE regexp_matches(value, '\S')
    )
)"""

RAW_FIELDS = """(
    SELECT line_id, value, [value[cuts[i] + 1 : cuts[i + 1] - 1] FOR i IN range(1, len(cuts))] AS f
    FROM (
        SELECT *, [0] || [
            i FOR i IN range(1, len(value) + 1)
            IF value[i] = ',' AND len(string_split(value[i:], '"')) % 2 = 1
        ] || [len(value) + 1] AS cuts
        FROM airport_lines
    )
)"""


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "airport_lines")


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and city of the default country's airports, from typed records."""
    return airports.extract_country(_load_lines(spark, data_dir))


EXTRACT_RECORDS_SQL = (
    f"SELECT Name, City FROM {RECORDS} WHERE Country = 'United States'"
)


def extract_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and city of the default country's airports, preserving source quoting."""
    return airports.extract_country_raw(_load_lines(spark, data_dir))


EXTRACT_RAW_RECORDS_SQL = f"""
    SELECT f[2] || ', ' || f[3] AS value FROM {RAW_FIELDS} WHERE f[4] = '"United States"'
"""


def airports_extract_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines selected by either the typed or the raw extract, but not both."""
    return airports.extract_mismatches(_load_lines(spark, data_dir))


AIRPORTS_EXTRACT_MISMATCHES_SQL = f"""
    SELECT line_id, value, if(Country = 'United States', 'typed', 'raw') AS selected_by
    FROM {RECORDS} JOIN {RAW_FIELDS} USING (line_id)
    WHERE coalesce(Country = 'United States', false) <> coalesce(f[4] = '"United States"', false)
"""


def airports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's airports to a scratch directory and return a per-country summary."""
    return split_by_country(
        _load_lines(spark, data_dir), new_scratch_path(spark, "airports-by-country")
    )


AIRPORTS_BY_COUNTRY_SQL = f"""
    SELECT Country, count(*) AS airports, count(DISTINCT City) AS cities,
        max(Altitude) AS max_altitude
    FROM {RECORDS} GROUP BY Country
"""


def raw_country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose raw country field is the default country in quotes."""
    matches_country = airports.raw_field_equals(
        airports.COUNTRY, f'"{airports.DEFAULT_COUNTRY}"'
    )
    return (
        _load_lines(spark, data_dir).filter(matches_country).select("line_id", "value")
    )


RAW_COUNTRY_LINES_SQL = f"""
    SELECT line_id, value FROM {RAW_FIELDS} WHERE f[4] = '"United States"'
"""


def raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per raw field, with its zero-based index."""
    fields = F.posexplode(split_quoted("value")).alias("field_index", "field")
    return _load_lines(spark, data_dir).select("line_id", fields)


RAW_FIELDS_SQL = f"""
    SELECT line_id, (generate_subscripts(f, 1) - 1)::INT AS field_index, unnest(f) AS field
    FROM {RAW_FIELDS}
"""


def raw_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw country field, or null if the line has too few fields."""
    country = F.get(split_quoted("value"), airports.COUNTRY).alias("country")
    return _load_lines(spark, data_dir).select("line_id", country)


RAW_COUNTRIES_SQL = f"SELECT line_id, f[4] AS country FROM {RAW_FIELDS}"


def raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each line's raw name and city into one label."""
    label = format_fields(split_quoted("value"), airports.NAME, airports.CITY).alias(
        "label"
    )
    return _load_lines(spark, data_dir).select("line_id", label)


RAW_LABELS_SQL = (
    f"SELECT line_id, concat_ws(', ', f[2], f[3]) AS label FROM {RAW_FIELDS}"
)


def nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's three nearest neighbours, with their great-circle distances."""
    return airports.nearest_others(load_table(spark, data_dir, "airport_lines"))
