"""Two sample timetables for one small school, with the expected upload files computed by hand.

All names and registration numbers are fictional.
"""

import json
from datetime import UTC, datetime

from rollbook.keys import TERM
from rollbook.sources.documents import RECORD_ARRAYS
from rollbook.sources.tables import RECORD_TABLES


def build_timetable_json(teachers=(), classes=(), slots=(), students=()):
    """Build a timetable JSON document from record tuples, omitting fields whose value is None."""

    def to_json_objects(keys, records):
        pairs = (zip(keys.split(), record, strict=True) for record in records)
        return [
            {key: value for key, value in record if value is not None}
            for record in pairs
        ]

    students = [
        (*codes, [{"ClassCode": code} for code in lessons.split()])
        for *codes, lessons in students
    ]
    arrays = {
        "Teachers": to_json_objects(
            "TeacherID Code FirstName LastName Salutation", teachers
        ),
        "ClassNames": to_json_objects(
            "ClassNameID Code SubjectCode BOSClassCode1", classes
        ),
        "Timetable": to_json_objects("ClassNameID TeacherID", slots),
        "Students": to_json_objects("Code BOSCode StudentLessons", students),
    }
    return json.dumps(arrays, ensure_ascii=False)


def build_record_tables(documents):
    """Build the rows of the four record tables from JSON documents keyed by school, year and semester."""
    tables = {name: [] for name in RECORD_TABLES}
    for term, text in documents.items():
        for rows, array in zip(tables.values(), RECORD_ARRAYS, strict=True):
            for record in json.loads(
                text.replace('"ClassCode"', '"class_code"'), parse_int=str
            )[array.name]:
                fields = {array.fields[key]: value for key, value in record.items()}
                rows.append(
                    {
                        array.position: len(rows) + 1,
                        **dict(zip(TERM, term, strict=True)),
                        **fields,
                    }
                )
    return tables


def save(file_id, school, semester, text, year=2025, day=1):
    """Build a row of the timetable_files table."""
    timestamp = datetime(2025, 2, day, tzinfo=UTC)
    return {
        "file_id": file_id,
        "school_number": school,
        "file_name": f"TTD_{year}_S{semester}.tfx",
        "saved_at": timestamp,
        "received_at": timestamp,
        "json_text": text,
    }


SEMESTER_1 = build_timetable_json(
    teachers=[
        (1, "WRE", "Ada", "Wren", "Ms"),
        (2, "QUI", "Bartholomew", "Quill", "Dr"),
        (3, "NGO", "Zoë", "Ngo", "Ms"),
        (
            4,
            "WOL",
            "Ada",
            "Wolfe, Jr",
            "Mx",
        ),  # Has no classes, but gets the same teacher code as teacher 1.
        (5, "REI", "D'Arcy", "Reid", "Mr"),  # Teaches in the disability unit only.
        (6, "KIM", "Ana", "Kim", "Ms"),  # Teaches non-SACE classes only.
    ],
    classes=[
        (1, "11ENGA", "ENG", "1ENG10"),
        (
            2,
            "11ENGB",
            "ENG",
            "1ENG10",
        ),  # Team taught, and appears before 11ENGA in the student lessons.
        (3, "12MATHMETH1", "MAT", "2MHS20"),
        (4, "12RESEARCH", "RES", "2RPA10"),
        (5, "11ENGSWD", "ENG", "1ENM10SWD"),
        (6, "08ART", "ART", None),
        (7, "11BIO", None, "1BGY10"),  # Enrolments but no class row.
        (8, "11PHY", "PHY", "1PYI10"),  # No students, so no class number.
        (9, "11CHE", "CHE", "1CEM10"),  # Not scheduled.
    ],
    slots=[
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 2),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 1),
        (8, 1),
    ],
    students=[
        ("S01", "100001A", "11ENGB 11BIO 11CHE"),
        ("S02", None, "11ENGA 08ART"),
        ("S03", "100003C", "12MATHMETH1 12RESEARCH"),
        ("S04", "100004D", "11ENGSWD"),
        ("S05", "100005E", ""),
    ],
)

SEMESTER_2 = build_timetable_json(
    teachers=[
        (1, "WRE", "Ada", "Wren", "Ms"),
        (2, "QUI", "Bartholomew", "Quill", "Dr"),
        (
            3,
            "NGO",
            "Zoë",
            "Tran",
            "Ms",
        ),  # Renamed, but keeps the teacher code from semester 1.
    ],
    classes=[
        (
            1,
            "11ENGA",
            "ENG",
            "1ENG10",
        ),  # Class number changes from 2 in semester 1 to 1 here.
        (3, "12MATHMETH1", "MAT", "2MHS20"),
        (10, "12RPB", "RES", "2RPA10"),
        (11, "11HIS", "HIS", "1MOD10"),
    ],
    slots=[(1, 1), (3, 2), (10, 3), (11, 2)],
    students=[
        ("S01", "100001A", "11HIS"),
        ("S02", None, "11ENGA"),
        ("S03", "100003C", "12MATHMETH1 12RPB"),
    ],
)

# A timetable whose only data quality issue is missing registration numbers.
CLEAN_TIMETABLE = build_timetable_json(
    teachers=[(1, "WRE", "Ada", "Wren", "Ms")],
    classes=[(1, "11ENGA", "ENG", "1ENG10")],
    slots=[(1, 1)],
    students=[("S01", None, "11ENGA")],
)

_TEACHER_HEADER = (
    "Contact School Number,Teacher Code,Family Name,Initials,Title,Type,Teachers Registration Number,"
    "Email Address,Given Names,Date of Birth,Gender"
)
_CLASS_HEADER = (
    "Contact School Number,Year,Stage,SACE Code,Credits,Class Number,Program Variant,Semester,Teacher Code,"
    "School Class Code,Results Due"
)
_ENROLMENT_HEADER = (
    "Contact School Number,Registration Number,Student Code,Year,Semester,Stage,SACE Code,Credits,"
    "Enrolment Number,Results Due,Program Variant,Teaching School Number,Assessment School Number,"
    "Class Number,Enrolment Status,Repeat Indicator,School Class Code,Stage 1 Grade,Partial Credits,ED ID"
)

# Expected upload files for school 41 in 2025.
MAINSTREAM_FILES = {
    "TeacherImport.csv": [
        _TEACHER_HEADER,
        "41,AdaW,Wren,A,Ms,T,,,Ada,,",
        "41,BartholQ,Quill,B,Dr,T,,,Bartholomew,,",
        "41,ZoëN,Ngo,Z,Ms,T,,,Zoë,,",
        '41,AdaW,"Wolfe, Jr",A,Mx,T,,,Ada,,',
    ],
    "Stage1_S1_CLASSIMP.csv": [
        _CLASS_HEADER,
        "41,2025,1,ENG,10,2,,1,AdaW,11ENGA,J",
        "41,2025,1,ENG,10,1,,1,AdaW,11ENGA,J",
        "41,2025,1,PYI,10,,,1,AdaW,11PHY,J",
        "41,2025,1,ENG,10,1,,1,BartholQ,11ENGB,J",
        "41,2025,1,ENG,10,1,,1,ZoëN,11ENGB,J",
    ],
    "Stage1_S2_CLASSIMP.csv": [_CLASS_HEADER, "41,2025,1,MOD,10,1,,2,BartholQ,11HIS,D"],
    "Stage2_CLASSIMP.csv": [
        _CLASS_HEADER,
        "41,2025,2,MHS,20,1,,1,BartholQ,12MATHMETH1,D",
        "41,2025,2,RPA,10,1,,1,ZoëN,12RESEARCH,J",
        "41,2025,2,RPA,10,1,,2,ZoëN,12RPB,D",
    ],
    "Duplicate_Classes.csv": [
        _CLASS_HEADER,
        "41,2025,1,ENG,10,2,,1,AdaW,11ENGA,J",
        "41,2025,1,ENG,10,1,,1,AdaW,11ENGA,J",
        "41,2025,1,ENG,10,1,,1,BartholQ,11ENGB,J",
        "41,2025,1,ENG,10,1,,1,ZoëN,11ENGB,J",
    ],
    "Stage1_S1_ENRLIMP.csv": [
        _ENROLMENT_HEADER,
        "41,100001A,S01,2025,1,1,ENG,10,,J,,41,41,1,E,N,11ENGB,,,S01",
        "41,100001A,S01,2025,1,1,ENG,10,,J,,41,41,1,E,N,11ENGB,,,S01",
        "41,100001A,S01,2025,1,1,BGY,10,,J,,41,41,1,E,N,11BIO,,,S01",
        "41,,S02,2025,1,1,ENG,10,,J,,41,41,2,E,N,11ENGA,,,S02",
    ],
    "Stage1_S2_ENRLIMP.csv": [
        _ENROLMENT_HEADER,
        "41,100001A,S01,2025,2,1,MOD,10,,D,,41,41,1,E,N,11HIS,,,S01",
        "41,,S02,2025,2,1,ENG,10,,D,,41,41,1,E,N,11ENGA,,,S02",
    ],
    "Stage2_S1_ENRLIMP.csv": [
        _ENROLMENT_HEADER,
        "41,100003C,S03,2025,1,2,MHS,20,,J,,41,41,1,E,N,12MATHMETH1,,,S03",
        "41,100003C,S03,2025,1,2,RPA,10,,J,,41,41,1,E,N,12RESEARCH,,,S03",
    ],
}

SWD_FILES = {
    "SWD_Stage1_S1_CLASSIMP.csv": [
        _CLASS_HEADER,
        "41,2025,1,ENM,10,,,1,D'ArcyR,11ENGSWD,D",
    ],
    "SWD_Stage1_S2_CLASSIMP.csv": [_CLASS_HEADER],
    "SWD_Stage2_CLASSIMP.csv": [_CLASS_HEADER],
    "SWD_Stage1_S1_ENRLIMP.csv": [
        _ENROLMENT_HEADER,
        "41,100004D,S04,2025,1,1,ENM,10,,D,,41,41,1,E,N,11ENGSWD,,,S04",
    ],
    "SWD_Stage1_S2_ENRLIMP.csv": [_ENROLMENT_HEADER],
    "SWD_Stage2_S1_ENRLIMP.csv": [_ENROLMENT_HEADER],
}
