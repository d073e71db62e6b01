"""Tests for reading and writing CSV files. The edge-case strings are synthetic."""

import datetime
import math
import re
from itertools import product
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from clutchwork import schemas
from clutchwork.operators.exports import EXPORT_HEADERS
from clutchwork.plans.ingest import exposure_from_exports, visit_export_ingest
from clutchwork.plans.steps import saved_treatment_lines
from clutchwork.sources.csv_files import scan_lines, scan_raw_csv, scan_typed_csv
from clutchwork.sources.inline import create_inline_table
from clutchwork.sources.sinks import write_csv
from clutchwork.sources.tables import InputError, read_table
from tests.support import (
    assert_same_rows,
    make_input_table,
    read_csv,
    read_input,
    collect_rows,
    run_reference_sql_rows,
    write_study,
)

EDGE_CASE_FRAGMENTS = [*" \t\n\r\",\\#'aé🐣\x00\x1f\ufeff", "NA"]


def test_strings_round_trip_except_for_trimming_and_null_markers(spark, tmp_path):
    path = tmp_path / "table"
    texts = [
        None,
        *(
            "".join(fragments)
            for length in range(4)
            for fragments in product(EDGE_CASE_FRAGMENTS, repeat=length)
        ),
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = create_inline_table(spark, rows, "first string, at int, last string")
    write_csv(df, path)
    trimmed = [(text or "").strip(" \t") for text in texts]
    normalized = [None if text in ("", "NA") else text for text in trimmed]
    expected = [
        {"first": text, "at": i, "last": text} for i, text in enumerate(normalized)
    ]
    assert_same_rows(scan_typed_csv(spark, path, df.schema), expected)


def test_numbers_and_dates_round_trip_exactly(spark, tmp_path):
    doubles = [0.1 + 0.2, 5e-324, 1.7e308, math.inf, -math.inf, math.nan, None]
    dates = [
        datetime.date(1, 1, 1),
        datetime.date(1582, 10, 10),
        datetime.date(9999, 12, 31),
        None,
    ] * 2
    df = create_inline_table(
        spark,
        zip(range(2**63 - 7, 2**63), doubles, dates),
        "whole long, decimal double, day date",
    )
    write_csv(df, tmp_path / "table")
    assert_same_rows(
        scan_typed_csv(spark, tmp_path / "table", df.schema), df, tolerance=0
    )


def test_write_csv_overwrites_table_and_writes_null_as_na(spark, tmp_path):
    write_csv(spark.range(50), tmp_path / "table")
    write_csv(
        create_inline_table(
            spark, [(None, " kept ", "")], "id int, padded string, blank string"
        ),
        tmp_path / "table",
    )
    assert read_csv(tmp_path / "table") == [
        {"id": "NA", "padded": " kept ", "blank": ""}
    ]


def test_write_csv_does_not_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "field notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "field notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert (tmp_path / "field notes.txt").read_text() == "keep"


def test_typed_scan_trims_infers_schema_and_rejects_invalid_input(spark, tmp_path):
    (tmp_path / "edited.csv").write_bytes(b"nest,days\r\n a , 3 \r\nNA,\r\n")
    (tmp_path / "plain.csv").write_text("day,days\n2021-06-04,3\nNA,NA\n")
    (tmp_path / "wrong.csv").write_text("nest,days\na,three\n")
    (tmp_path / "swapped.csv").write_text("days,nest\n1,2\n")
    schema = StructType.fromDDL("nest string, days int")
    assert scan_typed_csv(spark, tmp_path / "edited.csv", schema).collect() == [
        ("a", 3),
        (None, None),
    ]
    assert scan_typed_csv(spark, tmp_path / "plain.csv").dtypes == [
        ("day", "date"),
        ("days", "int"),
    ]
    with pytest.raises(Exception, match="'three'.*cannot be cast to .INT"):
        scan_typed_csv(spark, tmp_path / "wrong.csv", schema).collect()
    with pytest.raises(Exception, match="swapped.csv"):
        scan_typed_csv(spark, tmp_path / "swapped.csv", schema).collect()


def test_raw_scan_maps_headers_and_distinguishes_empty_from_null(spark, tmp_path):
    (tmp_path / "nest_visits.csv").write_text(
        '# 15 Day,Chick Status,Nest,Crew\n2,,I-1 ,x\n,NA,"a\nb",y\n'
    )
    visits_df = scan_raw_csv(spark, tmp_path / "nest_visits.csv", schemas.VISIT_LOG)
    assert visits_df.dtypes == create_inline_table(spark, [], schemas.VISIT_LOG).dtypes
    assert sorted(
        visits_df.select("seq", "nest", "chick_status", "n_15day", "site").collect()
    ) == [
        (1, "I-1 ", "", 2, None),
        (2, "a\nb", None, None, None),
    ]


def test_padded_missing_values_are_null_in_every_type(spark, tmp_path):
    (tmp_path / "padded.csv").write_text(
        "n,share,day\n 3 , 0.5 , 2021-06-04 \n NA ,\tNA, NA\n , , \n"
    )
    for schema in (StructType.fromDDL("n int, share double, day date"), None):
        df = scan_typed_csv(spark, tmp_path / "padded.csv", schema)
        assert df.dtypes == [("n", "int"), ("share", "double"), ("day", "date")]
        assert df.collect() == [
            (3, 0.5, datetime.date(2021, 6, 4)),
            (None,) * 3,
            (None,) * 3,
        ]


def test_missing_column_raises_for_parquet_and_csv(spark, tmp_path):
    pq.write_table(
        make_input_table("nest_visits", []).drop_columns("chick_status"),
        tmp_path / "nest_visits.parquet",
    )
    (tmp_path / "study_sites.csv").write_text("name\nGull Bar\n")
    for name, column in {"nest_visits": "chick_status", "study_sites": "site"}.items():
        with pytest.raises(InputError, match=f"{name}: no column {column}"):
            read_table(spark, tmp_path, name)


def test_raw_scan_reads_single_file_in_parallel_and_quarantines_malformed_records(
    crowded_spark, tmp_path
):
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    notes = ["plain", 'two\r\nlines, "quoted"', "\n", '\n\n",\n', "a,b"]
    malformed = {
        20: ('20,1,"left open', "bad_quote"),
        41: ("41,2?,x", "bad_value"),
        62: ("62,1", "field_count"),
    }
    valid_rows = {
        i: (str(i), i % 7, notes[i % 5]) for i in range(300) if i not in malformed
    }
    records = {
        i: '{},{},"{}"'.format(*row[:2], row[2].replace('"', '""'))
        for i, row in valid_rows.items()
    }
    records |= {i: text for i, (text, _) in malformed.items()}
    (tmp_path / "log.csv").write_bytes(
        "\r\n".join(["Nest,# 15 Day,Notes", *map(records.get, range(300))]).encode()
    )

    visits_df = scan_raw_csv(
        session, tmp_path / "log.csv", schemas.VISIT_LOG, quarantine=tmp_path / "aside"
    )
    assert len(visits_df.inputFiles()) > 3
    assert visits_df.orderBy("seq").select(
        "nest", "n_15day", "notes"
    ).collect() == list(valid_rows.values())
    quarantined = pq.read_table(tmp_path / "aside").sort_by("line_no").to_pylist()
    assert [(row["line_text"].strip(), row["problem"]) for row in quarantined] == list(
        malformed.values()
    )


def test_raw_scan_round_trips_strings_exactly(spark, tmp_path):
    texts = [
        "".join(fragments)
        for length in range(4)
        for fragments in product('\n\r", a', repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = create_inline_table(spark, rows, "first string, at int, last string")
    write_csv(df, tmp_path / "table")
    assert_same_rows(scan_raw_csv(spark, tmp_path / "table", df.schema), df)


def read_with_rejects(spark, directory, lines, **options):
    (directory / "log.csv").write_text("\n".join(["Nest,Site,Notes", *lines]))
    visits_df = scan_raw_csv(
        spark, directory / "log.csv", quarantine=directory / "aside", **options
    )
    quarantined = pq.read_table(directory / "aside").sort_by("line_no").to_pylist()
    return visits_df.orderBy("seq").drop("seq").collect(), [
        (row["line_text"], row["problem"]) for row in quarantined
    ]


def test_rows_between_unbalanced_quotes_are_preserved(crowded_spark, tmp_path, caplog):
    bad_quotes = {
        10: '10,Gull Bar,"unclosed, wet',
        90: '90,Gull Bar,water rose 3"',
        120: '120,"Gull Bar,',
        122: '122,Bar",',
    }
    # This quote could be paired with the opening quote of the valid multiline field five lines later.
    bad_quotes |= {150: '150,Gull Bar,"left open'}
    malformed = {i: (line, "bad_quote") for i, line in bad_quotes.items()} | {
        50: ("50,cut off", "field_count")
    }
    valid_rows = {
        i: (str(i), "Gull Bar", "calm") for i in range(200) if i not in malformed
    }
    lines = {i: ",".join(row) for i, row in valid_rows.items()} | {
        i: line for i, (line, _) in malformed.items()
    }
    valid_rows[155] = ("155", "Gull Bar", "\nwind, rain, hail\nall day")
    lines[155] = '{},{},"{}"'.format(*valid_rows[155])

    parsed, quarantined = read_with_rejects(
        crowded_spark, tmp_path, map(lines.get, range(200))
    )
    assert parsed == list(valid_rows.values())
    assert quarantined == [malformed[i] for i in sorted(malformed)]
    assert "set 6 records" in caplog.text


def test_ambiguous_quotes_without_enclosed_rows_are_reported_and_kept(
    spark, tmp_path, caplog
):
    notes = {
        "1": "unclosed\n2,Gull Bar,water rose 3",
        "3": "a note\nof two lines",
        "4": "open\ncut off\n5,Gull Bar,2",
    }
    records = [f'{nest},Gull Bar,"{note}"' for nest, note in notes.items()]
    parsed, flagged = read_with_rejects(spark, tmp_path, records)
    assert parsed == [(nest, "Gull Bar", note) for nest, note in notes.items()]
    assert flagged == [(records[0], "doubtful_quotes"), (records[2], "doubtful_quotes")]
    assert "kept 2 records" in caplog.text and "aside in" not in caplog.text


def test_trust_quotes_allows_row_like_text_in_quoted_fields(spark, tmp_path):
    lines = ['1,Gull Bar,"copied:', "7,Tern Spit,wet", '8,Tern Spit,dry"']
    expected = [("1", "Gull Bar", "copied:\n7,Tern Spit,wet\n8,Tern Spit,dry")]
    assert read_with_rejects(spark, tmp_path, lines, trust_quotes=True) == (
        expected,
        [],
    )


def test_multiline_records_are_unbounded_unless_max_record_lines_is_set(
    spark, tmp_path
):
    note = "\n".join(map(str, range(150_000)))
    lines = [f'1,Gull Bar,"{note}"', "2,Gull Bar,"]
    assert read_with_rejects(spark, tmp_path, lines) == (
        [("1", "Gull Bar", note), ("2", "Gull Bar", "")],
        [],
    )
    parsed, quarantined = read_with_rejects(
        spark, tmp_path, ['1,x,"a', 'b"', '2,x,"a', "b", 'c"'], max_record_lines=2
    )
    assert parsed == [("1", "x", "a\nb")]
    assert quarantined == [
        ('2,x,"a', "bad_quote"),
        ("b", "field_count"),
        ('c"', "bad_quote"),
    ]


def test_raw_scan_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Nest,Site\n1,2\n")
    (tmp_path / "b.csv").write_text("Site,Nest\n2,1\n")
    with pytest.raises(ValueError, match="differ in their headers"):
        scan_raw_csv(spark, tmp_path)


def test_row_order_is_preserved_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for name, numbers in {"a.csv": range(1, 900), "b.csv": range(900, 1200)}.items():
        (tmp_path / name).write_text(
            "Nest\n" + "".join(f"{number}\n" for number in numbers)
        )
    rows = scan_raw_csv(session, tmp_path).collect()
    assert sorted(rows) == [(number, str(number)) for number in range(1, 1200)]
    lines_df = (
        scan_lines(session, tmp_path)
        .filter("file_name = 'b.csv'")
        .select("line_no", "line_text")
    )
    assert sorted(lines_df.collect()) == list(
        enumerate((tmp_path / "b.csv").read_text().splitlines(), 1)
    )


def test_saved_treatments_can_be_read_back_as_input(spark, odd_dir, tmp_path):
    management = read_input(odd_dir, "site_management")
    assert (
        saved_treatment_lines(spark, odd_dir, tmp_path).count() == len(management) + 1
    )
    expected = [
        row | {"site": None} if row["site"] == "NA" else row for row in management
    ]
    assert_same_rows(read_table(spark, tmp_path, "site_management"), expected)


def reference_split_line(line):
    """Split a CSV line into fields with a character-level state machine. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def reference_normalize_header(header):
    sanitized = "".join(
        char if char.isalnum() or char == "_" else "." for char in header
    )
    return sanitized if header[:1].isalpha() else "X" + sanitized


def reference_parse_line(header, line):
    names = None if header is None else reference_split_line(header)
    fields = reference_split_line(line)
    null_row = dict.fromkeys(EXPORT_HEADERS.values())
    if fields is None:
        return null_row | {"problem": "bad_quote"}
    if names is None or len(names) != len(fields):
        return null_row | {"problem": "field_count"}
    normalized = [reference_normalize_header(name) for name in names]
    raw_values = {
        column: fields[normalized.index(name)]
        for name, column in EXPORT_HEADERS.items()
        if name in normalized
    }
    values = null_row | {
        column: text for column, text in raw_values.items() if text != "NA"
    }
    for count_col in ("n_15day", "n_fledge_age"):
        if values[count_col] and not re.fullmatch("-?[0-9]{1,9}", values[count_col]):
            return null_row | {"problem": "bad_count"}
        values[count_col] = int(values[count_col]) if values[count_col] else None
    return values | {"problem": None}


def reference_ingest(data_dir):
    lines = sorted(
        tuple(line.values()) for line in read_input(data_dir, "visit_export_lines")
    )
    headers = {name: text for name, line_no, text in lines if line_no == 1}
    return [
        {
            "file_name": name,
            "line_no": line_no,
            **reference_parse_line(headers.get(name), text),
        }
        for name, line_no, text in lines
        if line_no > 1
    ]


def reference_exposure(data_dir):
    visits = [line for line in reference_ingest(data_dir) if line["problem"] is None]
    visits_table = make_input_table(
        "nest_visits", [visit | {"seq": seq} for seq, visit in enumerate(visits)]
    )
    for row in run_reference_sql_rows(
        "staged_exposure", data_dir, nest_visits=visits_table
    ):
        line = visits[row.pop("seq")]
        yield {"file_name": line["file_name"], "line_no": line["line_no"], **row}


@pytest.mark.parametrize(
    "session, data", [("spark", "sample_dir"), ("crowded_spark", "odd_dir")]
)
def test_export_visits_and_exposure_match_reference(request, session, data, tmp_path):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    expected_lines = reference_ingest(data_dir)
    expected_exposure = list(reference_exposure(data_dir))
    assert_same_rows(
        exposure_from_exports(spark, data_dir, tmp_path), expected_exposure
    )
    saved = read_csv(tmp_path / "export_nest_exposure") + read_csv(
        tmp_path / "export_chick_exposure"
    )
    assert len(saved) == len(expected_exposure)
    assert_same_rows(visit_export_ingest(spark, data_dir, tmp_path), expected_lines)
    input_lines = read_input(data_dir, "visit_export_lines")
    quarantined = (
        pq.read_table(tmp_path / "export_quarantine")
        .drop_columns("problem")
        .to_pylist()
    )
    assert len(quarantined) == sum(
        line["problem"] is not None for line in expected_lines
    )
    assert all(line in input_lines for line in quarantined)


def test_very_long_lines_are_parsed_without_truncation(spark, tmp_path):
    nest = 'a",' * 100_000
    lines = [
        ("a.csv", 1, "Nest" + ",x" * 20_000),
        ("a.csv", 2, '"' + nest.replace('"', '""') + '"' + ',""' * 20_000),
    ]
    (row,) = collect_rows(
        visit_export_ingest(spark, write_study(tmp_path, visit_export_lines=lines))
    )
    assert (row["nest"], row["problem"]) == (nest, None)


def test_exposure_can_be_computed_from_csv_only_inputs(spark, sample_dir, tmp_path):
    lines_by_path: dict[Path, list[str]] = {}
    for name, _, text in sorted(
        tuple(line.values()) for line in read_input(sample_dir, "visit_export_lines")
    ):
        lines_by_path.setdefault(tmp_path / "visit_exports" / f"é +%{name}", []).append(
            text + "\r\n"
        )
    (tmp_path / "visit_exports").mkdir()
    for path, lines in lines_by_path.items():
        path.write_bytes("".join(lines).encode())
    for name in ("study_sites", "site_management", "site_climate"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pyarrow.csv.write_csv(
            table.rename_columns({"site": "Site"}), tmp_path / f"{name}.csv"
        )
    expected = [
        row | {"file_name": "é +%" + row["file_name"]}
        for row in reference_exposure(sample_dir)
    ]
    assert_same_rows(exposure_from_exports(spark, tmp_path), expected)
