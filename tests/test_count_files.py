"""Test parsing and validation of CSV count files. All files, including the malformed ones, are synthetic."""

from tests.support import collect_dicts, make_source_df
from tripgauge.columns import BRAKES_3, BRAKES_10
from tripgauge.sources.count_files import check_count_lines

HEADER = f"trip_id,{BRAKES_10},{BRAKES_3}"

VALID_LINES = {
    "a,1,2": ("a", 1, 2),
    " A ,,NA": (" A ", None, None),
    '"a,""b""","3",""': ('a,"b"', 3, None),
    "a, +1.5e1 ,-.5": ("a", 15, -0.5),
    "a,5.,0": ("a", 5, 0),
    '"' + "x" * 50_000 + '",1,2': ("x" * 50_000, 1, 2),
}
REJECTED_LINES = {
    "a,1": "cell_count",
    "a,1,2,": "cell_count",
    " ": "cell_count",
    '"a,1,2': "cell_count",
    '"a"b,1,2': "cell_count",
    ",x,2": "no_trip_id",
    "NA,1,2": "no_trip_id",
    "a,NaN,2": "bad_number",
    "a,1,Inf": "bad_number",
    "a,1e999,2": "bad_number",
    "a,1d,2": "bad_number",
    "a, ,2": "bad_number",
    HEADER: "bad_number",
}


def collect_checked_lines(spark, *contents):
    files_df = make_source_df(
        spark,
        "accel_files",
        [{"file_id": i, "content": text} for i, text in enumerate(contents)] * 2,
    )
    return sorted(
        collect_dicts(check_count_lines(files_df)),
        key=lambda line: (line["file_id"], line["line_no"]),
    )


def test_valid_lines_are_parsed_into_typed_columns(spark):
    lines = collect_checked_lines(spark, "\n".join([HEADER, *VALID_LINES]))
    assert [
        (line["trip_id"], line[BRAKES_10], line[BRAKES_3]) for line in lines
    ] == list(VALID_LINES.values())
    assert {line["reason"] for line in lines} == {None}


def test_rejected_lines_report_first_failing_check(spark):
    assert {
        line["line_text"]: line["reason"]
        for line in collect_checked_lines(spark, "\r\n".join([HEADER, *REJECTED_LINES]))
    } == REJECTED_LINES


def test_columns_are_resolved_from_file_header(spark):
    [line] = collect_checked_lines(
        spark,
        f'\ufeff"{BRAKES_3}",note,{BRAKES_10},trip_id,{BRAKES_3}\r\n\r\n1,x,2,a,ignored\r\n',
    )
    assert (
        line["line_no"],
        line["trip_id"],
        line[BRAKES_10],
        line[BRAKES_3],
        line["reason"],
    ) == (3, "a", 2, 1, None)


def test_invalid_header_rejects_every_line(spark):
    headers = ["", f"trip_id,{BRAKES_10},other", HEADER.upper(), f'"{HEADER}']
    lines = collect_checked_lines(spark, *[f"{header}\na,1,2" for header in headers])
    assert [line["reason"] for line in lines] == ["bad_header"] * 4


def test_empty_and_header_only_files_return_no_rows(spark):
    assert collect_checked_lines(spark, None, "", HEADER, f"{HEADER}\n\n") == []
