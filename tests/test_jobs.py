"""Test the file-based jobs through the CLI using small synthetic files."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.jobs.files import export_table
from tallyloom.plans.broadcast import with_duration_seconds
from tests.compare import assert_rows, read_output_lines
from tests.warehouse import WEBLOG_HEADER, make_lines_df, make_weblog_line, table

AIRPORTS = [
    '1,"North, Field","Alder","Freedonia","A","B",1.5,2.5,30,"E","Zone"',
    '2,"South",,Freedonia',
    '3,"East","Cedar","Sylvania","A","B",1.5,2.5,70,"E","Zone"',
    '4,"Short"',
    "",
]

BROADCAST = {
    "broadcast_logs": [
        "BroadcastLogID|LogServiceID|CategoryID|ProgramClassID|LogDate|ProgramTitle|Duration",
        "1|1|10|100|2023-07-01|Spot|00:00:30",
        "2|1|10|200|2023-07-01|Show|00:01:00",
        "3|1|99|999|2023-07-01|Stray|00:00:30",
        "4|2|10|100||Silent|",
        "5|4|10|100|2023-07-01|Hidden|01:00:00",
        "6|5||100|2023-07-02|Long|23:59:59",
    ],
    "log_identifiers": [
        "LogServiceID|LogIdentifierID|PrimaryFG",
        *["1|A|1", "1|A-OLD|0", "2|B |1", "4|D|0", "5|E|1"],
    ],
    "cd_category": ["CategoryID|CategoryCD|EnglishDescription", "10|070|News"],
    "cd_program_class": [
        "ProgramClassID|ProgramClassCD|EnglishDescription",
        *["100|COM |Advert", "200|PGR |Programme"],
    ],
}


@pytest.fixture
def run(spark, capsys):
    """Return a CLI runner that captures stdout, removing spaces to ignore table padding."""

    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def save(tmp_path):
    def write_input_file(name: str, lines) -> Path:
        path = tmp_path / "in" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return path

    return write_input_file


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def broadcast_files(save) -> list[Path]:
    return [save(f"{name}.csv", lines) for name, lines in BROADCAST.items()]


def test_missing_path_argument_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["tally-totals"])
    assert "input_path" in capsys.readouterr().err


def test_queries_are_listed_with_descriptions(run):
    assert "longest_entriesListthetenlongestentries." in run("queries").splitlines()


def test_invalid_arguments_exit_with_error_message(run, save):
    input_dir = save("a.txt", ["words"]).parent
    with pytest.raises(SystemExit, match="word-count: the output .* overlaps"):
        run("word-count", input_dir, input_dir / "counts")
    with pytest.raises(SystemExit, match="there is no query 'nothing'"):
        run("query", "nothing", input_dir)


def test_describe_files(run, broadcast_files):
    stdout = run("describe-files", *broadcast_files[:2], "--sep", "|")
    assert "|Duration|7|string|6|" in stdout and "|PrimaryFG|3|int|5|" in stdout


def test_show_stored_displays_streaming_output(run, save, out):
    run(
        "stream-tallies",
        save("t.csv", ["State,Color,Count", "WA,Red,90", "WA,Red,3"]).parent,
        out,
    )
    assert "|WA|Red|2|93|" in run("show-stored", out)
    assert run("list-superseded", out) == ""


def test_tally_reports(run, save):
    path = save(
        "t.csv", ["State,Color,Count", "WA,Red,90", "CA,Blue,7", "WA,Red,3", "CA,Red,"]
    )
    stdout = run("tally-totals", path)
    assert stdout.index("|WA|Red|93|1|") < stdout.index("|CA|Blue|7|2|")
    assert "Groups:3" in stdout
    stdout = run("tally-state", path, "CA")
    assert "|1|CA|Blue|7|\n|2|CA|Red|NULL|" in stdout and "WA" not in stdout


def test_airport_extracts_overwrite_existing_output(run, save, out):
    path = save("airports.text", AIRPORTS)
    run("airports-json", path, out, "--country", "Freedonia")
    records = list(map(json.loads, read_output_lines(out)))
    assert records == [{"Name": "North, Field", "City": "Alder"}, {"Name": "South"}]
    run("airports-text", path, out, "--country", "Freedonia")
    assert read_output_lines(out) == ['"North, Field", "Alder"']


def test_airport_load_writes_malformed_lines_to_side_output(spark, run, save, out):
    run(
        "airports-load",
        save("airports.text", AIRPORTS),
        out / "table",
        out / "malformed",
    )
    assert read_output_lines(out / "malformed") == [AIRPORTS[1], AIRPORTS[3]]
    output_df = spark.read.parquet(str(out / "table")).select("Id", "malformed")
    assert_rows(output_df, [(1, False), (2, True), (3, False), (4, True)])


def test_rerun_removes_stale_country_partitions(run, save, out, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    assert "|Freedonia|2|1|30.0|" in run(
        "airports-split", save("a.text", AIRPORTS), out
    )
    assert len(read_output_lines(out / "Country=Freedonia")) == 2
    run("airports-split", save("b.text", AIRPORTS[2:3]), out)
    assert [partition.name for partition in out.glob("Country=*")] == [
        "Country=Sylvania"
    ]


def test_airport_profile_preserves_fractional_values_and_counts_strings(run, save):
    stdout = run("airports-profile", save("a.text", AIRPORTS))
    assert "|Id|int|4|1.0|1.0|4.0|4.0|" in stdout
    assert "|City|string|2|NULL|NULL|NULL|NULL|" in stdout
    assert "|Latitude|double|2|1.5|1.5|1.5|1.5|" in stdout
    assert "|Timezone_Oslon|string|2|" in stdout


def test_word_count_reads_files_matching_glob(run, save, out):
    input_dir = save("a.txt", ["The cat,  the CAT's hat.", ""]).parent
    save("b.txt", ["(hidden) 'tis"])
    save("c.TXT", ["unread"])
    stdout = run("word-count", input_dir / "*.txt", out, "--max-files", 1)
    assert read_output_lines(out) == ["cat,2", "hat,1", "the,2"]
    assert len(list(out.glob("part-*"))) == 1
    assert "|1|cat|2|" in stdout
    run("word-count", input_dir / "*.txt", out, "--apostrophes")
    assert read_output_lines(out) == ["'tis,1", "cat's,1", "cat,1", "hat,1", "the,2"]


def test_common_hosts_and_merged_sample(run, save, out):
    first_log = save("a.tsv", ["host\tbytes", "a\t1", "a\t1", "b\t2", "host7\t/bytes"])
    second_log = save("b.tsv", ["host\tbytes", "a\t3", "c\t4", "host7\t5"])
    run("common-hosts", first_log, second_log, out)
    assert read_output_lines(out) == ["a", "host7"]
    run("weblog-sample", first_log, second_log, out, "--fraction", 30, "--seed", 1)
    assert set(read_output_lines(out)) == {"a\t1", "b\t2", "a\t3", "c\t4", "host7\t5"}


def test_weblog_load_partitions_by_day_and_quarantines_malformed_lines(
    spark, run, save, out
):
    lines = [
        WEBLOG_HEADER,
        make_weblog_line("host7", 0, "/bytes"),
        make_weblog_line("a", 86400),
        "cut\t-",
        "",
    ]
    run("weblog-load", save("log.tsv", lines), out / "table", out / "bad")
    partitions = sorted(partition.name for partition in out.glob("table/request_day=*"))
    assert partitions == ["request_day=1970-01-01", "request_day=1970-01-02"]
    output_df = spark.read.parquet(str(out / "table")).select("host", "request_time")
    assert_rows(
        output_df, [("host7", datetime(1970, 1, 1)), ("a", datetime(1970, 1, 2))]
    )
    assert_rows(
        spark.read.parquet(str(out / "bad")), [("log.tsv", "cut\t-"), ("log.tsv", "")]
    )


def test_sum_of_first_hundred_primes(run, save):
    primes = [n for n in range(2, 542) if all(n % divisor for divisor in range(2, n))]
    lines = ["\t".join(f"{n:3}" for n in primes[i : i + 10]) for i in range(0, 100, 10)]
    assert "|24133|100|0|" in run("sum-numbers", save("primes.text", lines), "--strict")


def test_strict_sum_reports_invalid_token(run, save):
    path = save("numbers.text", [" 4\t\t10", "", "-3\tn/a"])
    assert "|11|3|1|" in run("sum-numbers", path)
    with pytest.raises(Exception, match="not an integer: 'n/a'"):
        run("sum-numbers", path, "--strict")


def test_commercial_ratio_end_to_end(run, broadcast_files, out):
    stdout = run("commercial-ratio", *broadcast_files, out, "--max-files", 1)
    assert read_output_lines(out) == [
        "A,30,120,0.25",
        "B ,0,0,0.0",
        "E,86399,86399,1.0",
    ]
    assert "|1|E|86399|86399|1.0|" in stdout


def test_commercial_report_has_four_sections(run, broadcast_files):
    stdout = run("commercial-report", broadcast_files[0].parent)
    assert "|1|5|2023-07-02|Long|23:59:59|86399|" in stdout
    assert "|2|A|60|" in stdout
    assert "|COM|Advert|86429|1|" in stdout
    assert "|2|A|30|120|0.25|" in stdout


def test_profile_keeps_durations_as_strings(run, broadcast_files):
    stdout = run(
        "broadcast-profile", broadcast_files[0], "--csv-option", "multiLine=true"
    )
    assert "Duration:string" in stdout and "LogDate:date" in stdout
    assert "logserviceid:long" in stdout and "broadcastlogid" not in stdout
    assert "|Duration|5|NULL|NULL|00:00:30|23:59:59|" in stdout


def test_timestamp_duration_column_is_rejected(spark):
    with pytest.raises(TypeError, match="Duration must be text"):
        with_duration_seconds(
            spark.range(1).select(F.current_timestamp().alias("Duration"))
        )


def test_validation_splits_valid_and_invalid_rows(spark, run, broadcast_files, out):
    for path in broadcast_files:
        run("import-table", path.stem, path, out)
    assert "|A|30|120|0.25|" in run("query", "commercial_ratio", out)

    stdout = run(
        "broadcast-validate", broadcast_files[0], out, out / "good", out / "bad"
    )
    assert "|no_channel|1|" in stdout
    assert_rows(
        spark.read.parquet(str(out / "good")).select("BroadcastLogID"),
        [(1,), (2,), (6,)],
    )
    assert_rows(
        spark.read.parquet(str(out / "bad")).select("ProgramTitle", "reasons"),
        [
            ("Stray", "unknown_category,no_class"),
            ("Silent", "no_date,bad_duration"),
            ("Hidden", "no_channel"),
        ],
    )


def test_import_lines_preserves_order_across_splits(spark, run, save, out, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "a b+é.txt": [f"line {n}" for n in range(99)],
        "b.txt": ["", "x", ""],
        "c.txt": ["y"],
    }
    for name, lines in files.items():
        input_dir = save(name, lines).parent
    run("import-lines", input_dir, out, "--first-id", 5)
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert_rows(
        spark.read.parquet(str(out)), [(n, *row) for n, row in enumerate(expected, 5)]
    )


def test_export_round_trip(spark, out):
    day = date(2023, 7, 1)
    preserved = [
        'a,"b"|c',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "é🙂",
        "#",
        '""',
        'a\0"',
    ]
    csv_normalized = {" a\t": "a", "": None, " ": None, None: None}
    df = table(
        spark,
        [(day, text) for text in [*preserved, *csv_normalized]],
        "day date, text string",
    )
    assert_rows(
        export_table(df, str(out), max_files=1),
        [("json", day, text) for text in [*preserved, *csv_normalized]]
        + [("csv", day, text) for text in [*preserved, *csv_normalized.values()]],
    )
    assert len(list(out.glob("*/part-*"))) == 2
    with pytest.raises(AnalysisException, match="already exists"):
        export_table(df, str(out))
    assert export_table(df.limit(1), str(out), replace=True).count() == 2
