"""Tests that pseudonymisation preserves join and export behaviour. All secrets and personal data are synthetic."""

import hashlib
import hmac
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollbook.exports.queries import route_class_files, route_enrolment_files
from rollbook.identity import pseudonyms
from rollbook.identity.pseudonyms import COPIED_TABLES, Pseudonyms
from rollbook.identity.queries import pseudonymised_timetables
from tests.support import (
    create_arrow_table,
    run_reference_sql,
    create_input_df,
    to_row_multiset,
)

SECRET = "a made-up secret"
PSEUDONYMISED_COLUMNS = (
    "staff_code",
    "first_name",
    "last_name",
    "student_code",
    "bos_code",
)


def rows_of(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").cast(
        create_arrow_table(table_name, []).schema
    )
    return table.sort_by(table.schema.names[0]).to_pylist()


def teacher_code(row):
    return (
        row["first_name"][:7] + row["last_name"][0]
        if row["first_name"] is not None and row["last_name"]
        else None
    )


def assert_one_to_one(pairs):
    assert (
        len(pairs)
        == len({before for before, _ in pairs})
        == len({after for _, after in pairs})
    )


@pytest.fixture(scope="module")
def copied(spark, mixed_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("copies")
    return output_dir, pseudonymised_timetables(
        spark, mixed_dir, str(output_dir), SECRET
    )


def test_pii_is_replaced_one_to_one_and_other_columns_are_unchanged(mixed_dir, copied):
    (output_dir, result), mappings, expected_rows = copied, defaultdict(set), set()
    assert sorted(path.stem for path in output_dir.iterdir()) == sorted(COPIED_TABLES)
    for name in COPIED_TABLES:
        for old, new in zip(
            rows_of(mixed_dir, name), rows_of(output_dir, name), strict=True
        ):
            assert [col for col in new if new[col] != old[col]] == [
                col for col in old if col in PSEUDONYMISED_COLUMNS and old[col]
            ]
            for col in set(PSEUDONYMISED_COLUMNS) & set(old):
                mappings[col, col == "bos_code" or old["school_number"]].add(
                    (old[col], new[col])
                )
            if name == "teachers":
                mappings["teacher_code", old["school_number"]].add(
                    (teacher_code(old), teacher_code(new))
                )
            if set(PSEUDONYMISED_COLUMNS) & set(old):
                expected_rows.add(
                    (
                        name,
                        *list(new.values())[:4],
                        *map(new.get, PSEUDONYMISED_COLUMNS),
                    )
                )
    for pairs in mappings.values():
        assert_one_to_one(pairs)
    format_matches = {
        tuple(bool(re.fullmatch("[0-9]+[A-Z]", code or "")) for code in pair)
        for pair in mappings["bos_code", True]
    }
    assert format_matches == {(True, True), (False, False)}
    assert to_row_multiset(result) == Counter(expected_rows)


@pytest.mark.parametrize("job", [route_class_files, route_enrolment_files])
def test_pseudonymisation_preserves_export_row_counts(spark, mixed_dir, copied, job):
    assert to_row_multiset(job(spark, copied[0])) == to_row_multiset(
        run_reference_sql(mixed_dir, job.__name__)
    )


def test_pseudonym_matches_standard_hmac_and_requires_secret(spark):
    tables = {
        name: create_input_df(
            spark, name, [{"school_number": 41, "student_code": "007"}]
        )
        for name in COPIED_TABLES
    }
    key = hashlib.pbkdf2_hmac(
        "sha512", SECRET.encode(), b"rollbook pseudonyms", 200_000
    )
    expected = "S" + hmac.new(key, b"student_code:41:007", "sha256").hexdigest()[:30]
    assert (
        Pseudonyms(SECRET).copies(tables)["students"].first().student_code == expected
    )
    with pytest.raises(ValueError):
        Pseudonyms("")


def test_teacher_codes_stay_distinct_with_prefix_collisions_and_many_initials_in_any_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(pseudonyms, "ascii_lowercase", "abc")
    names = [
        (f"Name{number:03d}{suffix}", chr(0x400 + number % 80))
        for number in range(150)
        for suffix in "xy"
    ]
    rows = [
        {"teacher_pos": i, "school_number": 1, "first_name": first, "last_name": last}
        for i, (first, last) in enumerate(names)
    ]

    def pseudonymise(teachers):
        tables = {
            name: create_input_df(spark, name, teachers) for name in COPIED_TABLES
        }
        return sorted(Pseudonyms(SECRET).copies(tables)["teachers"].collect())

    teachers = pseudonymise(rows)
    assert_one_to_one(
        {
            (teacher_code(old), teacher_code(new))
            for old, new in zip(rows, teachers, strict=True)
        }
    )
    assert (
        len({row.first_name[:7] for row in teachers}) == 150
        and len({row.last_name[0] for row in teachers}) == 80
    )
    assert pseudonymise(rows[::-1]) == teachers
