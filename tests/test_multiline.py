"""Test reading large multiline CSV files using synthetic data, some of it deliberately malformed."""

import pytest

from tallyloom.sources import multiline
from tallyloom.sources.delimited import infer_schema, read_delimited
from tests.compare import assert_rows

OPTIONS = {"sep": "|", "multiLine": True}

TEXTS = ["é", "a\nb", "\n", "|\n|", '"', 'a"\n"b', "a\\", '\n7|"c"\n', "id|text\n" * 80]


@pytest.fixture(autouse=True)
def small_limits(monkeypatch, configure):
    monkeypatch.setattr(multiline, "LARGE_FILE_BYTES", 500)
    monkeypatch.setattr(multiline, "PIECE_BYTES", 100)
    monkeypatch.setattr(multiline, "_BLOCK_BITS", 2)
    configure({"spark.sql.files.maxPartitionBytes": 700})


def max_rows_per_file(df) -> int:
    return max(
        row["count"] for row in df.groupBy("_metadata.file_path").count().collect()
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("escape, encoding", [("\\", "UTF-8"), ('"', "ISO-8859-1")])
def test_large_file_is_split_at_record_boundaries(
    spark, tmp_path, ending, escape, encoding
):
    rows = list(enumerate(TEXTS * 5))
    escape_table = str.maketrans({escape: escape * 2, '"': f'{escape}"'})
    lines = [
        "id|text",
        *(f'{row_id}|"{text.translate(escape_table)}"' for row_id, text in rows),
    ]
    (tmp_path / "a.csv").write_bytes(ending.join(lines).encode(encoding))
    df = read_delimited(
        spark, str(tmp_path), escape=escape, encoding=encoding, **OPTIONS
    )
    assert_rows(df, rows)
    assert max_rows_per_file(df) <= len(TEXTS)


def test_unescaped_quotes_match_unsplit_read(spark, tmp_path):
    lines = ['1|12" disc', '2|"a" b', '3|"a""b\nc"', '4|"a"b"', "", '5| "a', "id|text"]
    (tmp_path / "a.csv").write_text("\n".join(["id|text", *lines * 20]))
    df = read_delimited(spark, str(tmp_path), **OPTIONS)
    assert_rows(df, spark.read.csv(str(tmp_path), header=True, **OPTIONS).collect())
    assert max_rows_per_file(df) < 25


@pytest.mark.parametrize(
    "odd", ['1|"a"\\b', '1|"a"\\b|c"', '1|"a\n\n\n\n"\\b|c"\n2|"\nd"']
)
def test_splitting_resumes_after_ambiguous_lines(spark, tmp_path, odd):
    lines = [odd, '3|"e"', '4|"f\ng"', '5|"h"', "6|i", "7|j"]
    (tmp_path / "a.csv").write_text("\n".join(["id|text", *lines * 30]))
    df = read_delimited(spark, str(tmp_path), **OPTIONS)
    unsplit_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True, **OPTIONS)
    assert_rows(df, unsplit_df.collect())
    assert max_rows_per_file(df) < 50


@pytest.mark.parametrize(
    "ending, odd", [("\n", 'x|"never closed'), ("\r\n", 'x|"a" b')]
)
def test_file_is_split_up_to_unresolved_quote_ambiguity(spark, tmp_path, ending, odd):
    lines = ["id|text", *["x|y"] * 400, odd, *["x|" + "z" * 60] * 10, ""]
    (tmp_path / "a.csv").write_bytes(ending.join(lines).encode())
    with pytest.warns(UserWarning, match="A stretch of .* one task reads it"):
        df = read_delimited(spark, str(tmp_path), **OPTIONS)
    assert_rows(df, spark.read.csv(str(tmp_path), header=True, **OPTIONS).collect())
    assert max_rows_per_file(df) < 50


def test_no_newline_is_appended_to_truncated_quoted_field(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id|text\n" + "x|y\n" * 200 + 'x|"broken o')
    with pytest.warns(UserWarning, match="one task reads it"):
        df = read_delimited(spark, str(tmp_path), **OPTIONS)
    assert_rows(df, [("x", "y")] * 200 + [("x", "broken o")])


def test_small_files_are_read_in_place_and_used_for_schema_inference(spark, tmp_path):
    (tmp_path / "large [1].csv").write_text("n|text\n" + '1|"a\nb"\n' * 100)
    (tmp_path / "small 2%.csv").write_text("n|text\n2.5|c\n")
    (tmp_path / "other.txt").write_text("n|text\n" + "3|d\n" * 200)
    options = {"pathGlobFilter": "*.csv", **OPTIONS}
    assert infer_schema(spark, str(tmp_path), **options) == {
        "n": "double",
        "text": "string",
    }
    df = read_delimited(spark, str(tmp_path), **options)
    assert_rows(df, [(1.0, "a\nb")] * 100 + [(2.5, "c")])
    assert sum(str(tmp_path) in file for file in df.inputFiles()) == 1


def test_splits_preserve_source_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id|count\n" + "1|20\n" * 120)
    (tmp_path / "b.csv").write_text("count|id\n" + "30|2\n" * 120)
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), **OPTIONS).select("count").collect()


@pytest.mark.parametrize(
    "start, options",
    [
        ('id|"long\nname"\n', {}),
        ("\nid|text\n", {}),
        ('id|text\nx|"never closed\n', {}),
        ('id|text\nx|"a"\\b\n', {}),
        ('id|text\n#|"\n', {"comment": "#"}),
    ],
)
def test_file_with_ambiguous_record_boundaries_is_not_split(
    spark, tmp_path, start, options
):
    (tmp_path / "a.csv").write_text(start + "x|y\n" * 200)
    with pytest.warns(UserWarning, match="one task reads it"):
        df = read_delimited(spark, str(tmp_path), **OPTIONS, **options)
    assert_rows(
        df, spark.read.csv(str(tmp_path), header=True, **OPTIONS, **options).collect()
    )
