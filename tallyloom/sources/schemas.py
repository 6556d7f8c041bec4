"""Declared table and file schemas, as mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

BROADCAST_LOG = {
    "BroadcastLogID": "bigint",
    "SequenceNO": "int",
    "LogServiceID": "bigint",
    "CategoryID": "bigint",
    "ProgramClassID": "bigint",
    "LogDate": "date",
    "ProgramTitle": "string",
    "Duration": "string",
    "ClosedCaptionID": "bigint",
    "LogFileID": "bigint",
    "StartTime": "timestamp_ntz",
    "ReceivedAt": "timestamp_ntz",
}

BROADCAST_PRODUCERS = {
    "BroadcastProducersID": "bigint",
    "BroadcastLogID": "bigint",
    "ProducerNO": "bigint",
}

CHANNELS = {"LogServiceID": "bigint", "LogIdentifierID": "string", "PrimaryFG": "int"}

CATEGORIES = {
    "CategoryID": "bigint",
    "CategoryCD": "string",
    "EnglishDescription": "string",
}

PROGRAM_CLASSES = {
    "ProgramClassID": "bigint",
    "ProgramClassCD": "string",
    "EnglishDescription": "string",
}

CAPTIONS = {
    "ClosedCaptionID": "bigint",
    "ClosedCaptionCD": "string",
    "ActiveFG": "int",
    "EnglishDescription": "string",
    "FrenchDescription": "string",
}

# Lookup table of submitted log files: LogFileID is unique, and neither column is null.
FEEDS = {"LogFileID": "bigint", "FeedID": "bigint"}

COLOR_COUNTS = {"State": "string", "Color": "string", "Count": "int"}

# The spelling of Timezone_Oslon is intentional: downstream consumers of these files expect it.
AIRPORTS = {
    "Id": "int",
    "Name": "string",
    "City": "string",
    "Country": "string",
    "IATA_code": "string",
    "ICAO_code": "string",
    "Latitude": "double",
    "Longitude": "double",
    "Altitude": "double",
    "Timezone_DST": "string",
    "Timezone_Oslon": "string",
}

# Text files stored as a table: line_id is unique and defines the line order within a file.
LINES = {"line_id": "bigint", "file_name": "string", "value": "string"}

TABLES: Mapping[str, Schema] = {
    "broadcast_logs": BROADCAST_LOG,
    "broadcast_producers": BROADCAST_PRODUCERS,
    "log_identifiers": CHANNELS,
    "cd_category": CATEGORIES,
    "cd_program_class": PROGRAM_CLASSES,
    "cd_closed_caption": CAPTIONS,
    "log_feeds": FEEDS,
    "candy_counts": COLOR_COUNTS,
    "airport_lines": LINES,
    "book_lines": LINES,
    "weblog_july": LINES,
    "weblog_august": LINES,
    "number_lines": LINES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )
