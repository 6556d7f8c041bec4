"""Build small test warehouses from synthetic data, including deliberately malformed text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.schemas import BROADCAST_LOG, LINES, TABLES, Schema, to_ddl

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

WEBLOG_HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes\treferer"


def _arrow_table(rows: list[tuple], schema: Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = (
        pa.array(values, ARROW_TYPES[dtype])
        for values, dtype in zip(columns, schema.values())
    )
    return pa.table(dict(zip(schema, arrays)))


def table(spark: SparkSession, rows, schema: Schema | str) -> DataFrame:
    """Create a DataFrame from tuples and a schema or DDL string such as ``"a int, b string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(_arrow_table(list(rows), schema), to_ddl(schema))


def make_lines_df(
    spark: SparkSession, lines, file_name: str = "sample.txt"
) -> DataFrame:
    """Create a DataFrame with one row per line of a single file."""
    return table(
        spark, ((line_id, file_name, line) for line_id, line in enumerate(lines)), LINES
    )


def log(spark: SparkSession, entries) -> DataFrame:
    """Create a broadcast log from dicts. IDs default to the row index, other columns to null."""
    log_rows = (
        {"BroadcastLogID": log_id, **entry} for log_id, entry in enumerate(entries)
    )
    return table(
        spark, (tuple(map(row.get, BROADCAST_LOG)) for row in log_rows), BROADCAST_LOG
    )


def make_weblog_line(
    host: str, time, url="/", referer="-", response="200", size="1"
) -> str:
    """Format a GET request as a tab-separated web log line."""
    return f"{host}\t-\t{time}\tGET\t{url}\t{response}\t{size}\t{referer}"


def write_warehouse(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every warehouse table as three Parquet files. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = _arrow_table(tables.get(name, [])[part::3], schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from small pools of edge-case values, so ties and duplicates are common."""
    rng = random.Random(seed)
    return {
        **_generate_broadcast_tables(rng),
        "candy_counts": _generate_color_counts(rng),
        "airport_lines": _assign_line_ids(
            rng, ["a.text", "b.text", "c.text"], _generate_airport_lines(rng)
        ),
        "book_lines": _generate_book_lines(rng),
        "weblog_july": _assign_line_ids(
            rng, ["j1.tsv", "j2.tsv"], _generate_weblog_lines(rng, "left")
        ),
        "weblog_august": _assign_line_ids(
            rng, ["a1.tsv"], _generate_weblog_lines(rng, "new")
        ),
        "number_lines": _generate_number_file_lines(rng),
    }


def _assign_line_ids(
    rng: random.Random, files: list[str], lines: list[str]
) -> list[tuple]:
    """Assign each line a random file and a unique ID from narrow, widely separated ranges."""
    range_starts = (-(2**62), -50, 2**20 - 50, 2**42 - 50, 2**62)
    ids = rng.sample(
        [start + offset for start in range_starts for offset in range(100)], len(lines)
    )
    return [(line_id, rng.choice(files), line) for line_id, line in zip(ids, lines)]


def _generate_broadcast_tables(rng: random.Random) -> dict[str, list[tuple]]:
    titles = [
        None,
        "",
        " ",
        "News",
        "news",
        "News ",
        "Café",
        "￮",
        "🙂",
        "12.5",
        " 1e2 ",
        "NaN",
    ]
    titles += [
        'a "b" | c',
        "back\\slash",
        "ends, with\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "#x",
    ]
    durations = [
        None,
        "",
        "bad",
        "00:00",
        "25:61:61",
        "00:00:-5",
        " 1:00:00",
        "+1:5.:00",
    ]
    durations += [
        "00:00:00",
        "99:59:59",
        "00:00:5",
        *["00:00:30.0000000", "00:10:00"] * 8,
    ]
    # The second base time exercises the daylight saving time gap in the tests' time zone.
    base_times = [
        datetime(1969, 12, 31, 23, 40),
        datetime(2023, 3, 12, 1, 50),
        datetime(2023, 8, 31),
    ]

    def generate_timestamp() -> datetime | None:
        offset = timedelta(
            seconds=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 750])
        )
        return rng.choice([None, *(base_time + offset for base_time in base_times * 3)])

    entries = [
        (
            rng.choice([0, 2**40]) + rng.randrange(120),
            rng.choice([None, 2**31 - 1, *range(-4, 12), *range(65530, 65542)]),
            rng.choice([None, 1, 1, 1, *range(2, 11)]),
            rng.choice([None, 1, 2, 3, 4, 99]),
            rng.choice([None, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99]),
            rng.choice(
                [
                    None,
                    *(date(2023, 8, 20) + timedelta(days) for days in range(0, 24, 2)),
                ]
            ),
            rng.choice(titles),
            rng.choice(durations),
            rng.choice([None, 1, 2, 3, 99]),
            rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 6]),
            generate_timestamp(),
            rng.choice([None, *base_times]),
        )
        for _ in range(400)
    ]
    entries += [
        (500, 1, 11, *[None] * 9),
        (501, 1, 12, 1, 1, None, "x", "00:00:00", *[None] * 4),
    ]
    credits = [
        (
            rng.randrange(50),
            rng.choice([None, *range(130)]),
            rng.choice([None, *range(-5, 70)]),
        )
        for _ in range(150)
    ]
    channel_names = ["A", "A", "a", "A ", "", None, 'Q"|', "É", "A", "Silent", "Zero"]
    return {
        "broadcast_logs": entries + rng.sample(entries, 40),
        "broadcast_producers": [*credits, *credits[:10], (1, None, 900)],
        "log_feeds": [(1, 10), (2, 10), (3, 11), (4, 10), (77, 12)],
        "log_identifiers": [
            *(
                (service_id, name, 1)
                for service_id, name in zip([*range(1, 9), 1, 11, 12], channel_names)
            ),
            *[(2, "B", 1), (3, "Old", 0), (9, "Unflagged", None)],
        ],
        "cd_category": [
            (1, "070", "One"),
            (2, "07D", None),
            (2, "1 ", ""),
            (3, None, "Three"),
        ]
        + [(4, "4", "Four")] * 2,
        "cd_program_class": [
            *[
                (1, " COM ", "Spot"),
                (2, "SHW", "Show"),
                (3, "PRO\t", None),
                (4, "MER", "Offer"),
            ],
            *[
                (4, "CLP", "Clip"),
                (5, None, None),
                (6, "com", "Old"),
                (6, "com", "Old"),
            ],
        ],
        "cd_closed_caption": [
            (caption_id, "T", flag, None, None)
            for caption_id, flag in [(1, 1), (1, 1), (2, 0), (3, None)]
        ],
    }


def _generate_color_counts(rng: random.Random) -> list[tuple]:
    states = [None, "", "CA", "CA", "CA", "ca", "CA ", "NV", "OR"]
    colors = [
        None,
        "",
        " Red",
        "Red",
        "RED",
        "Rose, dark",
        "Crème",
        '"Q"',
        "a",
        "b",
        "c",
        "d",
        "e",
    ]
    counts = [None, 0, -5, 5, 5, 10, 2**31 - 1]
    random_rows = [tuple(map(rng.choice, (states, colors, counts))) for _ in range(150)]
    return random_rows + [
        ("TX", "a", 5),
        ("TX", "b", 5),
        ("TX", "z", -10),
        ("WA", "z", 10),
    ]


def _generate_airport_lines(rng: random.Random) -> list[str]:
    names = ['"North, Field"', '"9\\" Pad"', '"A \\"B\\", C"', '""', "Bare", '" Ünï "']
    countries = ['"United States"'] * 4 + [
        "United States",
        '"united states"',
        '"a/b"',
        "",
    ]

    def generate_line() -> str:
        fields = [
            rng.choice(["", "x1", "99999999999", *map(str, range(-2, 20))]),
            rng.choice(names),
            rng.choice(['"Alder"', '"alder"', "\\N", ""]),
            rng.choice(countries),
            '"ABC"',
            "\\N",
            *(
                rng.choice(["1.5", "-20", "300", "1e3", "7", "", "5N"])
                for _ in range(3)
            ),
            '"A"',
            rng.choice(['"Zone/City"', '""', ""]),
            '"extra"',
        ]
        return ",".join(fields[: rng.choice([11] * 8 + [1, 3, 4, 10, 12])])

    truncated_lines = [
        '5,"Open, never closed',
        '6,"a","b","United States',
        f'7,"a","b","{"é" * 300}',
    ]
    return (
        [generate_line() for _ in range(150)]
        + truncated_lines
        + ["", "  ", ",,,,,,,,,,"]
    )


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    tokens = [
        "the",
        "The",
        "the",
        "cat",
        "CAT's",
        "cat’s",
        "'tis",
        "'",
        "well-known",
        "(aside)",
    ]
    tokens += [
        "café",
        "été",
        "42",
        "",
        "tab\tbed",
        "no\xa0break",
        "ёж",
        "end.",
        "x",
        "y",
        "z",
    ]
    tokens += [f"rare{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    weights = [1 / rank for rank in range(1, len(tokens) + 1)]
    lines = [
        " ".join(rng.choices(tokens, weights, k=rng.randrange(6))) for _ in range(200)
    ]
    files = [
        "one.txt",
        "one.txt",
        "two.txt",
        "loud.TXT",
        "old.txt.bak",
        "notes.md",
        "_a b%.txt",
    ]
    return _assign_line_ids(rng, files, lines) + [
        (777, "wordless.txt", "1 2"),
        (778, "tiny.txt", "the"),
    ]


def _generate_weblog_lines(rng: random.Random, exclusive_host: str) -> list[str]:
    hosts = [
        "busy",
        "busy",
        "busy",
        "Busy",
        " busy",
        "host7",
        "host",
        "",
        "b",
        "c",
        exclusive_host,
    ]
    urls = ["/", "/", "/bytes", "/é", "", *(f"/page{number}" for number in range(40))]

    def generate_line() -> str:
        base_time = rng.choice(
            [0, 1678579200, 1678579200, 1678838400, 1679356800, 9999900000]
        )
        timestamp = base_time + 900 * rng.randrange(40) + rng.choice([0, 0, 1])
        return make_weblog_line(
            rng.choice(hosts),
            rng.choice(
                [timestamp] * 12 + ["", "-1", "unset", "12345678901", "٣", "007"]
            ),
            rng.choice(urls),
            rng.choice(["-", "-", "", rng.choice(urls)]),
            rng.choice(["200", "200", "404", "500", "4xx", "4000", ""]),
            rng.choice(["10", "-", "", "999999999999", "1000000000000", "+5"]),
        )

    invalid_lines = [
        "",
        "cut\t-",
        WEBLOG_HEADER,
        WEBLOG_HEADER,
        make_weblog_line("tabs", 5) + "\t",
    ]
    isolated_requests = [make_weblog_line("lost", 86400 * 3, "/island", "/shore")]
    random_lines = [generate_line() for _ in range(250)]
    return random_lines + random_lines[:20] + invalid_lines + isolated_requests


def _generate_number_file_lines(rng: random.Random) -> list[tuple]:
    valid = ["1", " 20", "3  ", "-4", "+5", "007", "", "9" * 24, "-" + "8" * 20]
    invalid = ["n/a", "12.5", "  ", "-", "1 2", "1e3", "1" * 25, "٣"]
    pools = {
        "clean.text": valid,
        "dirty.text": valid * 3 + invalid,
        "junk.text": invalid,
        "blank.text": [""],
    }
    return [
        (
            line_id,
            file_name,
            "\t".join(rng.choices(pools[file_name], k=rng.randrange(5))),
        )
        for line_id, file_name in enumerate(list(pools) * 15)
    ]
