"""Tests for validating the raw text of upload files. All person data and file corruption are synthetic."""

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F
from rollbook.sources import csv_records
from rollbook.storage.files import resolve_location
from tests.sample_school import SWD_FILES
from tests.support import assert_rows_equal


def teacher(code, family_name="Wren"):
    return f"41,{code},{family_name},A,Ms,T,,,Ada,,"


def build_class_record(class_code, teacher_code="AdaW", class_number="1"):
    return f"41,2025,1,ENG,10,{class_number},,1,{teacher_code},{class_code},J"


def build_enrolment_record(
    class_code, student_code="S01", registration="", class_number="1"
):
    return f"41,{registration},{student_code},2025,1,1,ENG,10,,J,,41,41,{class_number},E,N,{class_code},,,{student_code}"


def write_swd_files(folder, records_by_file):
    folder.mkdir(parents=True, exist_ok=True)
    for name, (header, *_) in SWD_FILES.items():
        if (lines := records_by_file.get(name, [])) is not None:
            (folder / name).write_bytes(
                "".join(f"{line}\r\n" for line in [header, *lines]).encode()
            )
    return folder


@pytest.fixture(params=["whole", "split"])
def either_way(request, settings, monkeypatch):
    """Run a test with whole-file reads, then with the split reads used for large files."""
    if request.param == "split":
        monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(csv_records, "LINES_PER_STRETCH", 3)
        settings({"spark.sql.files.maxPartitionBytes": "200"})


def read_all_records(spark, folder):
    return csv_records.read_csv_records(
        resolve_location(spark, folder),
        "*.csv",
        lambda path: {"path": path},
        F.isnotnull,
    )


def reference_parse_csv(text):
    """Split CSV text into records character by character. A record with malformed quoting ends at its first newline."""
    quote_transitions = {"start": "quoted", "quoted": "closed", "closed": "quoted"}

    def find_record_end(start):
        state = "start"
        for pos in range(start, len(text)):
            if state != "quoted" and text.startswith(("\n", "\r\n"), pos):
                return text.index("\n", pos)
            if text[pos] == '"':
                state = quote_transitions.get(state)
            elif state != "quoted":
                state = (
                    "start"
                    if text[pos] == ","
                    else None if state == "closed" or text[pos] == "\r" else "bare"
                )
            if state is None:
                break
        return text.index("\n", start)

    start = 0
    while start < len(text):
        end = find_record_end(start)
        yield text[start:end].removesuffix("\r")
        start = end + 1


def test_record_boundaries_match_reference_parser_for_malformed_quoting(
    spark, either_way, tmp_path
):
    rng = random.Random(11)
    file_contents = {
        f"{n}.csv": "".join(
            rng.choices(['"', ",", "a", "\n", "\r\n", "\r"][:n], k=1500)
        )
        + "\n"
        for n in (4, 6)
    }
    file_contents["plain.csv"] = "a,b\r\n\r\nc\rd\r\r\ne\n\r\n"
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *record)
        for name, text in file_contents.items()
        for record in enumerate(reference_parse_csv(text))
    ]
    assert sum("\n" in line for *_, line in expected) > 20
    assert_rows_equal(read_all_records(spark, tmp_path), expected)


def test_small_files_are_coalesced_and_files_of_every_size_are_read_once(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(csv_records, "SMALL_FILE_BYTES", 10)
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 20)
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    line_counts = {f"small{index}.csv": 1 for index in range(160)}

    def write_and_read_records():
        for name, count in line_counts.items():
            (tmp_path / name).write_bytes(b"a,b\r\n" * count)
        return read_all_records(spark, tmp_path)

    # By default, Spark would launch one task per file. The empty scan of medium-sized files may add one partition.
    assert write_and_read_records().rdd.getNumPartitions() in (10, 11)
    line_counts |= {f"{count}.csv": count for count in range(7)}
    assert_rows_equal(
        write_and_read_records(),
        [
            (name, line_no, "a,b")
            for name, count in line_counts.items()
            for line_no in range(count)
        ],
    )
