"""Tests for reading and writing CSV. The malformed records here are synthetic."""

import csv
import io
from datetime import date
from random import Random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, transform

from doorstep.functions.cells import cell_text, split_record
from doorstep.operators.feeds import parse_records
from doorstep.period import Period
from doorstep.queries.common import decided
from doorstep.rules import STANDARD_REASONS
from doorstep.sources.csv import read_csv, scan_date_range, write_csv, write_daily_files
from doorstep.sources.inputs import InputTables, scan_table
from doorstep.sources.lines import read_daily_files, read_feed_files, read_lines
from tests.rows import attempt, create_df, unordered, values

SPECIAL_CHARS = 'a,"\n\r\\ #é🚚\t'


def record(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def generate_special_char_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(8))) for _ in range(count)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(
        st.lists(st.text(SPECIAL_CHARS, max_size=5), min_size=1, max_size=4),
        min_size=20,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    lines_df = create_df(
        spark, "row_id int, line string", list(enumerate(map(record, records)))
    )
    cell_texts = transform("cells", lambda _, index: cell_text("cells", index + 1))
    parsed_df = lines_df.withColumn("cells", split_record("line")).withColumn(
        "cells", cell_texts
    )
    assert values(parsed_df, "cells") == records


def test_large_field_does_not_overflow_the_stack(spark):
    lines_df = create_df(spark, "line string", [(record(['x",' * 200_000, "end"]),)])
    assert lines_df.select(size(split_record("line"))).first()[0] == 2


@pytest.mark.parametrize("line_end, block_bytes", [("\n", "64"), ("\r\n", "1m")])
def test_reads_records_across_input_split_boundaries(
    spark, tmp_path, configure, line_end, block_bytes
):
    texts = generate_special_char_texts(300)
    records = [record(texts[start : start + 3]) for start in range(0, len(texts), 3)]
    records[20:20] = [
        'stray " quote,x',
        "",
        record(["many\nlines," * 30]),
        '"closed"junk,"a\nb"',
    ]
    path = tmp_path / "a feed+1.csv"
    path.write_bytes(line_end.join([*records, ""]).encode())
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    lines_df = read_feed_files(spark, [str(path)])
    expected = [(path.name, line_no, line) for line_no, line in enumerate(records, 1)]
    assert values(lines_df, "file_name", "line_no", "line", by="line_no") == expected


@pytest.mark.parametrize("block_bytes", ["16", "1m"])
def test_unterminated_quote_affects_only_its_own_line(
    spark, tmp_path, configure, block_bytes
):
    records = [
        '1,"open',
        "2,plain",
        '3,"quoted, too"',
        '4,"open',
        '5,"two\nlines"',
        '6,"four\nlines\nin\nall"',
    ]
    records += ['7,"open', '8,""']
    (tmp_path / "feed.csv").write_text("\n".join(records))
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    lines_df = read_lines(spark, [str(tmp_path / "feed.csv")])
    assert values(lines_df, "line_no", "line", by="line_no") == list(
        enumerate(records, 1)
    )


def test_quoted_multiline_field_stays_in_one_record_regardless_of_length(
    spark, tmp_path, configure
):
    multiline_text = "".join(f"{number},{number}\n" for number in range(100_010))
    records = ["id,reason", record([1, multiline_text]), '2,"never closed', "3,plain"]
    (tmp_path / "feed.csv").write_text("\n".join(records))
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    assert values(
        read_feed_files(spark, [str(tmp_path)]), "line_no", "line", by="line_no"
    ) == [*enumerate(records, 1)]


def test_feed_parser_treats_only_commas_quotes_and_newlines_as_special(spark, tmp_path):
    characters = [
        *(chr(code) for code in range(32) if chr(code) not in "\r\n"),
        *"\\\x7f\x85\u2028\u2029\ufeff🚚",
    ]
    lines = [f'{character},"{character}",a{character}' for character in characters]
    (tmp_path / "feed.csv").write_bytes(
        "\r\n".join(["reason,callee,region", *lines]).encode()
    )
    parsed_df = parse_records(read_feed_files(spark, [str(tmp_path)]))
    expected = [
        ("ok", character, character, f"a{character}") for character in characters
    ]
    assert (
        values(parsed_df, "state", "reason", "callee", "region", by="line_no")
        == expected
    )


def test_rejects_duplicate_feed_file_names(spark, tmp_path):
    for subdir in ("north", "south"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "feed.csv").write_text("order_id\n1\n")
    with pytest.raises(ValueError, match="feed.csv"):
        read_feed_files(spark, [str(tmp_path / "*" / "feed.csv")])


def test_csv_round_trip_preserves_strings_and_arrays(spark, tmp_path):
    texts = [
        None,
        "",
        "007",
        "null",
        "\\N",
        "a\0b",
        "\ufeffx",
        "\u2028",
        *generate_special_char_texts(500),
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    df = df.selectExpr("text", "array(text) AS list", "text AS last")
    write_csv(df, str(tmp_path / "out"))
    assert unordered(read_csv(spark, [str(tmp_path / "out")], df.schema)) == unordered(
        df
    )


def test_scan_date_range_prunes_paths_by_date_in_name(spark, tmp_path):
    days = [date(2022, 12, day) for day in (1, 2, 4, 5)]
    df = create_df(
        spark,
        "attempt_date date, text string",
        [(None, "x"), *zip(days, ["a", " b\n", "", "c"])],
    )
    daily_dir = tmp_path / "days"
    write_daily_files(df, str(daily_dir))
    (daily_dir / "2022-12-03.csv").write_text("attempt_date,text\n2022-12-02,late\n")
    for ignored_name in ("notes.txt", "backup.csv", "2022-13-45.csv", "2022-12-03.txt"):
        (daily_dir / ignored_name).write_text("other,header\n1,2\n")

    scanned_df = scan_date_range(
        spark, str(daily_dir), Period(days[1], days[2]), df.schema
    )
    assert values(scanned_df, "text", by="file_date") == [" b\n", "late", None]
    assert len(scanned_df.inputFiles()) == 3
    empty_df = scan_date_range(
        spark, str(daily_dir), Period(date(2030, 1, 1)), df.schema
    )
    assert (empty_df.dtypes, empty_df.count()) == (scanned_df.dtypes, 0)


def test_same_named_part_files_in_different_daily_dirs_use_their_own_headers(
    spark, tmp_path
):
    files = {
        "2022-12-01.csv/part-0.csv": "reason,region\nrain,HN\n",
        "2022-12-02.csv/part-0.csv": "region,reason\nHCM,flood\n",
        "desk a+b 2022-12-03.csv": "reason,region\nclosed,North\n",
    }
    daily_dir = tmp_path / "50% of [days]"
    for name, text in files.items():
        (daily_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (daily_dir / name).write_text(text)
    parsed_df = parse_records(
        read_daily_files(spark, str(daily_dir), Period(date(2022, 12, 1)))
    )
    expected = zip(files, ["rain", "flood", "closed"], ["HN", "HCM", "North"])
    assert values(parsed_df, "file_name", "reason", "region", by="file_name") == list(
        expected
    )


def test_loads_evidence_from_exported_sheets(spark, tmp_path, given):
    sheets = {
        "reviews 1.csv": "Waypoint ID,note,FinalQualified/ Unqualified2\n1.0,,Unqualified\n,,\n\n",
        "later.csv": "waypoint_id,Status\n2,Rejected\n",
        "earlier.csv": "Status,waypoint_id\nPending,9\nCorrected,2\n",
        "bug_form_1.csv": "Mã đơn hàng (TID),PDT confirm\nP3,accept\nP3,reject\n",
        "bug_form_2.csv": "PDT confirm,Mức ảnh hưởng,Mã route (Route ID)\naccept,Route report,4; 8\n",
    }
    manifest_entries = [
        ("pod", "reviews 1"),
        ("dispute", "earlier"),
        ("dispute", "later"),
        ("dispute", "earlier"),
    ]
    manifest_body = "".join(
        f"{kind},{tmp_path}/{name}.csv\n" for kind, name in manifest_entries
    )
    for name, text in {
        **sheets,
        "sheet_manifest.csv": f"kind,url\n{manifest_body}",
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    inputs = InputTables(
        spark,
        str(tmp_path),
        attempts=given(attempts=map(attempt, range(1, 6)))["attempts"],
    )

    flags = values(
        decided(inputs), "final_pod_result", "dispute_upheld", "bug_reported"
    )
    assert flags == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0)]
    assert inputs["disputes"].count() == 3
    assert (
        tuple(values(inputs["reason_codes"], "phrase", by="reason_code"))
        == STANDARD_REASONS
    )


def test_scan_table_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "disputes.csv").write_text(
        "waypoint_id,Status\n1,no\n2,Corrected,extra\n"
    )
    with pytest.raises(ValueError, match="Record 3"):
        scan_table(spark, str(tmp_path / "disputes.csv"), "disputes")


def test_scan_table_reports_type_mismatches(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(
        'hub_id,volume_date,volume\n1,2022-12-05T00:00:00,5\n1,2022-12-06,\n1,2022-12-07,"1,200"\n'
    )
    with pytest.raises(
        ValueError,
        match="Record 2 .* volume_date: 2022-12-05T00:00:00\nRecord 4 .* volume: 1,200$",
    ):
        scan_table(spark, str(path), "hub_volume")
