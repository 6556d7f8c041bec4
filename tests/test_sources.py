import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallyloom.sources import delimited, scratch, sinks
from tests.compare import assert_rows, read_output_lines
from tests.warehouse import table


def test_types_are_inferred_from_all_files(spark, tmp_path):
    cases = {
        "small": ("1", "-2147483648", "int"),
        "large": ("1", "2147483648", "bigint"),
        "huge": ("1", "9" * 20, "double"),
        "fraction": ("1", "1.5e3", "double"),
        "day": ("2020-02-29", "", "date"),
        "loose_day": ("2020-02-03", "2020-2-3", "string"),
        "no_such_day": ("2020-02-03", "2021-02-29", "string"),
        "day_and_number": ("2020-02-03", "2020", "string"),
        "time": ("2020-02-03 01:02:03", "", "string"),
        "duration": ("01:02:03", "00:00:30.0000000", "string"),
        "code": ("07D", "14F", "string"),
        "grouped": ("1,234", "5", "string"),
        "flag": ("true", "false", "string"),
        "empty": ("", "", "string"),
    }
    for part in (0, 1):
        row = "|".join(case[part] for case in cases.values())
        (tmp_path / f"{part}.csv").write_text(f"{'|'.join(cases)}\n{row}\n")
    actual = delimited.infer_schema(spark, str(tmp_path), sep="|")
    assert actual == {name: case[2] for name, case in cases.items()}


def test_known_types_override_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,code,blank,day\n1,070,,2020-02-03\n")
    known_types = {"id": "bigint", "code": "string", "blank": "int"}
    df = delimited.read_delimited(spark, str(tmp_path), known=known_types)
    assert df.dtypes == [
        ("ID", "bigint"),
        ("code", "string"),
        ("blank", "int"),
        ("day", "date"),
    ]
    assert_rows(df, [(1, "070", None, date(2020, 2, 3))])


def test_rejects_text_in_known_numeric_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\nseven\n")
    with pytest.raises(ValueError, match="id should be bigint"):
        delimited.read_delimited(spark, str(tmp_path), known={"id": "bigint"})


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,count\n1,20\n")
    (tmp_path / "b.csv").write_text("count,id\n30,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_delimited(spark, str(tmp_path)).select("count").collect()


def test_schema_inference_can_be_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,other\n1,2\nseven,3\n")
    df = delimited.read_delimited(
        spark, str(tmp_path), known={"id": "int"}, inferSchema=False
    )
    assert_rows(df, [(1, "2"), (None, "3")])


def test_writes_expected_csv_json_and_text_output(spark, tmp_path):
    df = table(spark, [(1, " a "), (2, None), (3, "")], "id int, text string")
    sinks.write_csv(df, str(tmp_path / "csv"))
    sinks.write_json(df, str(tmp_path / "json"))
    sinks.write_text(df.select("text").dropna(), str(tmp_path / "text"))
    assert read_output_lines(tmp_path / "csv") == ["1,a", "2,", '3,""']
    records = list(map(json.loads, read_output_lines(tmp_path / "json")))
    assert records == [{"id": 1, "text": " a "}, {"id": 2}, {"id": 3, "text": ""}]
    assert read_output_lines(tmp_path / "text") == ["", " a "]


@pytest.mark.parametrize(
    "max_files, files", [(None, 5), (0, 5), (-1, 5), (1, 1), (2, 2)]
)
def test_max_files_limits_output_file_count(spark, tmp_path, max_files, files):
    sinks.write_csv(
        spark.range(0, 50, numPartitions=5), str(tmp_path / "out"), max_files=max_files
    )
    assert len(list(tmp_path.glob("out/part-*"))) == files
    assert read_output_lines(tmp_path / "out") == sorted(map(str, range(50)))


def test_existing_output_is_replaced_only_in_overwrite_mode(spark, tmp_path):
    path = tmp_path / "out"
    sinks.write_csv(spark.range(3), str(path))
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_csv(spark.range(1), str(path))
    (path / "_temporary" / "0").mkdir(parents=True)
    sinks.write_csv(spark.range(1), str(path), mode="overwrite")
    assert read_output_lines(path) == ["0"]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_non_spark_files_are_never_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="refusing to replace"):
        sinks.write_csv(spark.range(1), str(tmp_path / target), mode="overwrite")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    output = f"file:{tmp_path}/data/"
    sinks.validate_no_path_overlap(
        spark, output, f"{tmp_path}/data-in", f"{tmp_path}/*.txt"
    )
    for overlapping in ("data", "x/../data/*.txt", "", "d*"):
        with pytest.raises(ValueError, match="overlaps"):
            sinks.validate_no_path_overlap(spark, output, f"{tmp_path}/{overlapping}")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch.new_scratch_path(spark, "x")
    second = scratch.new_scratch_path(spark, "x")
    assert first != second
    assert Path(first).parent == Path(second).parent
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_read_with_schema_maps_fields_by_position(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    lines = [
        '1,"a, b",1.5',
        "2,short",
        "",
        "x,bad,y",
        "3,wide,2" + ",extra" * 100_000,
        '4,"cut',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    actual = delimited.read_with_schema(
        spark, str(tmp_path), {"n": "int", "s": "string", "x": "double"}
    )
    expected = [
        (1, "a, b", 1.5),
        (2, "short", None),
        (None, "bad", None),
        (3, "wide", 2.0),
    ]
    assert_rows(actual, [*expected, (4, "cut", None)])


@pytest.mark.parametrize("bad", ["06:00:00.0000000", "01/07/2023 06:00"])
def test_timestamp_parse_error_includes_column_name(spark, tmp_path, bad):
    known_types = {"ReceivedAt": "timestamp_ntz"}
    (tmp_path / "a.csv").write_text("n,ReceivedAt\n1,2023-07-01T06:00:00.000\n2,\n")
    actual = delimited.read_delimited(spark, str(tmp_path), known=known_types)
    assert_rows(actual, [(1, datetime(2023, 7, 1, 6)), (2, None)])
    (tmp_path / "b.csv").write_text(f"n,ReceivedAt\n3,{bad}\n")
    with pytest.raises(Exception, match="ReceivedAt should be a date and time"):
        delimited.read_delimited(spark, str(tmp_path), known=known_types).collect()


def test_parses_timestamps_with_custom_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text("at\n01/07/2023 06:00\n")
    options = {
        "known": {"at": "timestamp_ntz"},
        "timestampNTZFormat": "dd/MM/yyyy HH:mm",
    }
    actual = delimited.read_delimited(spark, str(tmp_path), **options)
    assert_rows(actual, [(datetime(2023, 7, 1, 6),)])
