"""Synthetic test data for a few tiny schools with every kind of data quality issue, including malformed files.

Values are sampled from short lists, so id collisions, duplicate keys and ties are frequent. Positions are
sparse and often negative, so a term spans many of the blocks used by order-dependent operators.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product

from rollbook.sources.documents import RECORD_ARRAYS
from rollbook.sources.tables import RECORD_TABLES

RECORD_SCHOOLS = (1, 2, 9_000_000_003)
FILE_SCHOOLS = (11, 12, 9_000_000_013)

_TEACHER_IDS = ["1", "2", "3", "4", "T5", "t5", "", None]
_CLASS_IDS = [*map(str, range(1, 11)), "", None]
_CLASS_CODES = [
    "A",
    "B",
    "C",
    "D",
    "a",
    "ASWD",
    'x,"y"',
    "a\r\nb",
    "EXACTLY10_",
    "ELEVEN𠮷CHAR",
    "",
    None,
]
_PACKED_CODES = [
    *["1ENG10", "1ENG20", "2ENG20", "2MAT20", "2RPA10"] * 3,
    *[
        "1ENG10SWD",
        "2SWD20",
        "1ENG10swd",
        "XENG10",
        "YENG10",
        "3AIF10",
        " 1ENG1",
        "1A",
        "1en,10",
        "2ENG1\n",
    ],
    *["", None],
]
_STUDENT_CODES = ["1", "01", "2", "3", "4", "5", "6", "é", "", None]
_CLASS_NUMBERS = [
    "1A",
    "2A",
    "3B",
    "4C",
    "5D",
    "6E",
    "7F",
    "1a",
    "1A\n",
    "TBA",
    " ",
    "\t",
    "",
    None,
]
_COLUMN_VALUE_CHOICES = {
    "teachers": {
        "teacher_id": _TEACHER_IDS,
        "staff_code": ["AB", "AB", "CD", None],
        "first_name": [
            "Ann",
            "Ann",
            "Marigold",
            "Marigolda",
            "𠮷é Lou-Lou",
            'Bo "B"\\',
            "Cy",
            "",
            None,
        ],
        "last_name": ["Lee", "Lee", "Low", "Öz, Jr", "Two\nLines", "", None],
        "salutation": ["Ms", "Ms", "Dr", "", None],
    },
    "class_names": {
        "class_name_id": _CLASS_IDS,
        "class_code": _CLASS_CODES,
        "subject_code": ["EN", "EN", "MA", "MA", "", None],
        "bos_class_code": _PACKED_CODES,
    },
    "timetable_slots": {"class_name_id": _CLASS_IDS, "teacher_id": _TEACHER_IDS},
    "students": {"student_code": _STUDENT_CODES, "bos_code": _CLASS_NUMBERS},
}
_TABLE_SIZES = {"teachers": 8, "class_names": 16, "timetable_slots": 24, "students": 12}


def generate_edge_case_tables(seed=1):
    """Generate the rows of every input table as dictionaries."""
    rng = random.Random(seed)
    terms = [
        {"school_number": school, "school_year": year, "semester": semester}
        for school, year, semester in product(RECORD_SCHOOLS, (2024, 2025), (1, 2, 3))
    ]
    tables = {}
    for table_name, array in zip(RECORD_TABLES, RECORD_ARRAYS, strict=True):
        rows = [
            term | record
            for term in terms
            for record in _generate_records(rng, table_name)
        ]
        positions = rng.sample(range(len(rows)), len(rows))
        offset = rng.choice([-(2**62), 2**62])
        tables[table_name] = [
            row | {array.position: offset + position * 50_000}
            for row, position in zip(rows, positions, strict=True)
        ]
    return tables | {
        "schools": _build_schools(),
        "timetable_files": _shuffle_with_duplicates(rng, _generate_files(rng)),
        "lesson_changes": _shuffle_with_duplicates(rng, _generate_changes(rng, terms)),
    }


def _generate_records(rng, table_name):
    size = 0 if rng.random() < 0.08 else _TABLE_SIZES[table_name]
    choices = _COLUMN_VALUE_CHOICES[table_name].items()
    records = [
        {column: rng.choice(values) for column, values in choices} for _ in range(size)
    ]
    if table_name == "students":
        entries = [
            *({"class_code": code} for code in [*_CLASS_CODES, "UNLISTED"]),
            None,
        ]
        for student in records:
            student["lessons"] = (
                None if rng.random() < 0.1 else rng.choices(entries, k=rng.randrange(9))
            )
    return records


def _build_schools():
    return [
        {"school_number": 1, "district": "unknown", "channel": "records"},
        {"school_number": 2, "district": None, "channel": "records"},
        {"school_number": 11, "channel": "files", "swd_export": True},
        {"school_number": 12, "channel": "files", "swd_export": None},
        {"school_number": 14, "channel": "files", "swd_export": True},
    ]


def _generate_files(rng):
    files = []
    for school, year, semester in product(FILE_SCHOOLS, (2024, 2025), (1, 2)):
        for _ in range(rng.randrange(1, 6)):
            name = f"TTD_{year}_S{semester}.tfx"
            text = _generate_document(rng)
            malformed_texts = [text[:-1], text + "{}", f"[{text}]", "{}", "", None]
            minutes = rng.choice([0, 0, 20, 900, 3000])
            saved_at = datetime(2025, 8, 12, tzinfo=UTC) + timedelta(minutes=minutes)
            files.append(
                {
                    "school_number": school,
                    "file_name": rng.choice(
                        [name] * 20 + [name.lower(), name + "\n", name + ".bak"]
                    ),
                    "saved_at": saved_at,
                    "received_at": saved_at + timedelta(days=rng.choice([0, 0, 0, 3])),
                    "json_text": rng.choice([text] * 25 + malformed_texts),
                }
            )
    return _assign_ids(rng, files, "file_id")


def _generate_document(rng):
    def to_json_value(value):
        if isinstance(value, list):
            return [entry and {"ClassCode": entry["class_code"]} for entry in value]
        return int(value) if value in ("1", "2", "3") and rng.random() < 0.5 else value

    document = {"Settings": {"Teachers": 0}}
    for table_name, array in zip(RECORD_TABLES, RECORD_ARRAYS, strict=True):
        document[array.name] = [
            {
                key: to_json_value(record[column])
                for key, column in array.fields.items()
                if record[column] is not None or rng.random() < 0.5
            }
            | rng.choice([{}, {"code": {"Code": None}}])
            for record in _generate_records(rng, table_name)
        ]
    return json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_changes(rng, terms):
    census_window_start = datetime(2025, 8, 30, 22, tzinfo=UTC)
    changes = []
    for term in terms[::2]:
        for _ in range(rng.choice([8, 150])):
            changed_at = census_window_start + timedelta(minutes=5 * rng.randrange(36))
            changes.append(
                term
                | {
                    "student_code": rng.choice(
                        ["1"] * 8 + [*_STUDENT_CODES, "UNLISTED"]
                    ),
                    "class_code": rng.choice(["A"] * 8 + [*_CLASS_CODES, "UNLISTED"]),
                    "change_kind": rng.choice(
                        ["add", "drop"] * 8 + ["DROP", "hold", None]
                    ),
                    "changed_at": changed_at,
                    "received_at": changed_at
                    + timedelta(hours=rng.choice([-1, 0, 0, 24, 25, 700])),
                }
            )
    return _assign_ids(rng, changes, "change_id")


def _assign_ids(rng, rows, id_column):
    ids = rng.sample(range(len(rows)), len(rows))
    return [
        row | {id_column: 10**12 + row_id}
        for row, row_id in zip(rows, ids, strict=True)
    ]


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with a fifth of them duplicated."""
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
