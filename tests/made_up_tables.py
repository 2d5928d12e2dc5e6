"""Small test tables covering edge cases. All records, specs and corrupted lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.sources.tables import (
    EMERGENCY_SCHEMA,
    INPATIENT_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
)

SKEWED_PATIENT_ID = 999
SURGERY_SCHEMA = """
    record_key BIGINT, file_name STRING, visitlink BIGINT, daystoevent BIGINT, data_year BIGINT, age BIGINT,
    female BIGINT, race BIGINT, pay1 BIGINT, dshospid STRING, dispuniform BIGINT, los BIGINT, dx1 STRING,
    pr1 STRING, service_codes STRING, totchg DOUBLE
"""
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
DIAGNOSES = [
    "25000",
    "25000",
    "250.1",
    " 250",
    "0389",
    "v700",
    "V700",
    "",
    'a,"b"',
    "É1",
    None,
]
COLUMN_VALUES = {
    "data_year": [2014, 2015, 2016, None],
    "age": [-7, 0, 34, 35, 36, 80, None],
    "female": [0, 1, 1, None],
    "race": [1, 1, 2, None],
    "pay1": [1, 2, 3, None],
    "zip": ["00501", "501", " 7 ", "", None],
    "los": [0, 0, 0, 1, 1, 3, 40, -2, None],
    "dshospid": ["01", "1", "A", "a", "B", "C", "D", "", None],
    "hosp_nis": ["7", "8", None],
    "mrn": [*map(str, range(40)), "", "", *[None] * 120],
    "dispuniform": [1, 2, 2, None],
    "asource": [1, 2, 2, None],
    "died": [0, 0, 0, 1, None],
    "pr1": ["3611", "36.12", "3610", "361", *[None] * 30],
    "service_codes": ["A1,B2", " A1 ,,a1", "", "C\\3", "line\nbreak", None],
    "totchg": [0.0, 12.5, -3.0, 12500000.0, 1234.56, 0.0005, None],
    **{f"dx{number}": DIAGNOSES + [None] * 4 * (number - 1) for number in range(1, 7)},
}


def make_state_spec(
    variables: Sequence[tuple[str, object, object]], end_range: str = "21- 25"
) -> list[str]:
    """Build the lines of a state spec from ``(name, start, end)`` variables."""
    header = [
        "A made-up layout",
        "  1- 14   Variable name  ",
        " 15- 19   Starting column of variable in ASCII file",
        f" {end_range}   Ending column of variable in ASCII file",
        " 30- 40   Variable name",
    ]
    body = [f"{name:<14}{start:>5} {end:>5}" for name, start, end in variables]
    return [*header, *[""] * (20 - len(header)), *body]


def make_national_spec(
    elements: Sequence[tuple[object, str, str]], legend: int = 4
) -> list[str]:
    """Build national spec lines from ``(number, name, label)`` elements; ``legend`` limits the legend entries."""
    legend_entries = [
        " 1 -  3  Data element number",
        " 5  Decimal places",
        " 7- 16 Data element name",
        "18-60 Data element label",
    ]
    body = [f"{number:>3} 0 {name:<10} {label}" for number, name, label in elements]
    return [*legend_entries[:legend], *[""] * (18 - legend), *body, "   "]


NOTICE = ["NOTICE", "   7 60  100 1500"]
VISIT_VARIABLES = [
    ("KEY", 1, 4),
    ("AGE", 5, 7),
    ("VisitLink", 8, 13),
    ("DaysToEvent", 14, 18),
    ("DX1", 19, 23),
]
STATE_SPECS = {
    "XT_SID_2015_CORE.loc": make_state_spec(
        [
            *VISIT_VARIABLES,
            ("", 1, 2),
            ("BAD", 9, 3),
            ("WORSE", "x", 3),
            ("LOS", 24, 27),
        ]
    ),
    "XT_SEDD_2015q4_CORE.loc": make_state_spec(
        [
            *VISIT_VARIABLES,
            ("age", 1, 1),
            ("DX1", 19, 20),
            ("DX1.1", 21, 23),
            ("a `b`", 24, 24),
        ]
    ),
    "XT_SEDD_2016_CORE.loc": make_state_spec(VISIT_VARIABLES),
    "XT_SASD_2016_CORE.loc": make_state_spec(VISIT_VARIABLES, end_range="21 - 25"),
    "XU_SID_2015_CORE.loc": make_state_spec(
        [("VISITLINK", 1, 4), ("daystoevent", 5, 9)]
    ),
}
STATE_FILES = {
    "XT_SID_2015_CORE.asc": [
        *NOTICE,
        "   1 60   100 150025000 0.0",
        "   2-99   100 15300389 -0.0",
        "",
        "   3 -7    42-9999V700 1.50 and more than the layout holds",
        "   2-99   100 15300389 -0.0",
        "     ",
        "   4 45    42 16",
        NOTICE[1],
    ],
    "XT_SEDD_2015q4_CORE.asc": [
        *NOTICE,
        "   1 60 100.0 1500é𝄞123x",
        "   2    42.0  14F-9   y",
        "   3 -9 100.0 1560-9.0 z",
    ],
    "XT_SEDD_2016_CORE.asc": NOTICE,
    "XT_SASD_2016_CORE.asc": [*NOTICE, "   1 60"],
    "XU_SID_2015_CORE.asc": ["", "", " 100 1510", " 100 1510"],
    "XV_SID_2015_CORE.asc": [*NOTICE, "no spec", "no spec"],
}

SURVEY_DESIGN_ELEMENTS = [
    (1, "STRATUM", "Stratum"),
    (2, "HOSPID", "Hospital"),
    (3, "DISCWT", "Weight, to nation"),
    (4, "PAY1", "Payer"),
]
NATIONAL_SPECS = {
    "FileSpecifications_NIS_2009_Core.TXT": make_national_spec(
        [
            *SURVEY_DESIGN_ELEMENTS,
            (5, "AGE", "Âge (years)"),
            (6, "", ""),
            ("x", "Z", "z"),
        ]
    ),
    "FileSpecifications_NEDS_2016_Core.TXT": make_national_spec(
        [(1, "A", "a"), (2, "B", "a"), (3, "C", "a.1"), (4, "D", "A")]
    ),
    "FileSpecifications_NASS_2016_Core.TXT": make_national_spec(
        SURVEY_DESIGN_ELEMENTS, legend=3
    ),
    "FileSpecifications_NASS_2017_Core.TXT": make_national_spec(
        SURVEY_DESIGN_ELEMENTS, legend=2
    ),
    "Notes.TXT": make_national_spec(SURVEY_DESIGN_ELEMENTS),
}
NATIONAL_FILES = {
    "NIS_2009_Core.csv": [
        "  ",
        "1,10,2.5,1,60",
        '1,11," 4 ",2,-99',
        "1,11,4,,14F,extra",
        "1,12,-9,1,30",
        "2,20,1e1,1,.5",
        ",20,3,1,5",
        "1,13,1.5",
    ],
    "NEDS_2016_CORE.csv": [
        '"x,y","say ""hi""", 007 ,NA,beyond',
        'back\\slash,"ends in\\",-7,"never closed, to the end',
        "",
        '#1,""," -9",in"side',
        ",,,",
        ' "padded,quote",é𝄞,""""',
    ],
    "NASS_2016_CORE.csv": ["1,10,2,1", "1,10,2,1"],
    "NASS_2017_CORE.csv": ["1,10,2,1"],
    "NASS_2018_CORE.csv": ["1,10"],
}


def _fields(schema: str) -> pa.Schema:
    return pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )


def _generate_record(rng: random.Random, source: str, key: int) -> dict:
    period = rng.choice(["2014", "2015q1q3", "2015q4", "2016", "undated"])
    is_skewed = rng.random() < 1 / 3
    day = (
        rng.choice([-31, 0, 1, 30, 31, 61, 241, 365, 366])
        if rng.random() < 0.6
        else rng.randrange(900)
    )
    if source == "SEDD":
        day = rng.choice(
            [
                *[str(day)] * 8,
                f" {day} ",
                f"{day}.0",
                f"{day}.5",
                f"{day}e0",
                f"{day}F",
                "",
                "NaN",
            ]
        )
    return {
        "record_key": key,
        "file_name": f"XT_{source}_{period}_CORE.parquet",
        "visitlink": (
            SKEWED_PATIENT_ID if is_skewed else rng.choice([None, -5, *range(70, 125)])
        ),
        "daystoevent": None if rng.random() < 0.03 else day,
        **{name: rng.choice(values) for name, values in COLUMN_VALUES.items()},
    }


def _generate_records(
    rng: random.Random, source: str, count: int, copies: int
) -> list[dict]:
    records = [_generate_record(rng, source, key) for key in range(count)]
    records[0] |= {
        "visitlink": SKEWED_PATIENT_ID,
        "daystoevent": "30" if source == "SEDD" else 30,
    }
    records += rng.choices(records, k=copies) + [records[0]] * copies
    rng.shuffle(records)
    return records


def _generate_messages(rng: random.Random, count: int) -> list[dict]:
    messages = []
    for update_id in range(count):
        record = _generate_record(rng, "SEDD", rng.randrange(380, 480))
        is_void = rng.random() < 0.25
        sent_at = datetime(2017, 1, 1, 23, 59, tzinfo=UTC) + timedelta(
            minutes=rng.choice([0, 0, 1, 1440])
        )
        payload = (
            {name: record[name] for name in ("record_key", "file_name", "dshospid")}
            if is_void
            else record
        )
        messages.append(
            {"update_id": update_id, "sent_at": sent_at, "is_void": is_void, **payload}
        )
    return rng.sample(messages, count) + rng.choices(messages, k=count // 5)


def _to_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ][::-1]


def write_synthetic_tables(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write all eight tables. A third of the visits belong to one patient, many of them duplicates of one row."""
    rng = random.Random(seed)
    tables = {
        "emergency_visits": (
            EMERGENCY_SCHEMA,
            _generate_records(rng, "SEDD", 450, copies=90),
        ),
        "inpatient_stays": (
            INPATIENT_SCHEMA,
            _generate_records(rng, "SID", 300, copies=0),
        ),
        "surgery_visits": (
            SURGERY_SCHEMA,
            _generate_records(rng, "SASD", 80, copies=10),
        ),
        "emergency_updates": (MESSAGE_SCHEMA, _generate_messages(rng, 120)),
        "state_spec_lines": (LINE_SCHEMA, _to_line_rows(STATE_SPECS)),
        "state_file_lines": (LINE_SCHEMA, _to_line_rows(STATE_FILES)),
        "national_spec_lines": (LINE_SCHEMA, _to_line_rows(NATIONAL_SPECS)),
        "national_file_lines": (LINE_SCHEMA, _to_line_rows(NATIONAL_FILES)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, _fields(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_text_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write one text file per entry in ``files``, which maps file names to lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)
