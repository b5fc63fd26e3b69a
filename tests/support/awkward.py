"""A small synthetic hospital dataset with a high rate of edge cases."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import BooleanType

from staycast.plans.inputs_sql import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from staycast.sources import schemas
from tests.support.tables import write_table

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(hours=24)

# Includes the start boundaries of the later periods and the day before each daylight saving transition in New York.
START_TIMES = [
    None,
    datetime(2150, 3, 7, 2, 30),
    datetime(2150, 3, 7, 23, 59, 59, 999999),
    datetime(2150, 10, 31, 12),
    datetime(2164, 1, 1) - MICROSECOND,
    datetime(2164, 1, 1),
    datetime(2167, 1, 1),
]
TIME_OFFSETS = [
    -MICROSECOND,
    timedelta(0),
    DAY,
    DAY + MICROSECOND,
    2 * DAY,
    *(timedelta(hours=hours) for hours in (1, 6, 12, 23.5)),
]
LOS_VALUES = [
    None,
    math.nan,
    -1.0,
    0.0,
    0.5,
    1.999999,
    2.0,
    3.0,
    7.0,
    7.000001,
    14.0,
    14.5,
]
NUMERIC_VALUES = [None, math.nan, 0.0, -2.5, 0.1, 1.0, 250.0, 9999.0]
SCALES = [None, math.nan, -1.0, 0.0, 0.25, 1 / 3, 0.5, 2 / 3, 1.0, 9.99]
ITEM_IDS = [*range(1, 15), *range(95, 110)]
TEXT_VALUES = [
    *(
        None,
        "",
        " ",
        "!!",
        "NA",
        "Missing",
        "unknown",
        "IV Drip",
        "iv-drip ",
        "Émile's ½ dose",
        "点滴",
        "\U0001d11e",
    ),
    *(
        "￮",
        "back\\slash",
        "`tick`",
        "${env:HOME}",
        "100%s",
        'say "hi", twice\r\n',
        "x" * 59 + " and more",
    ),
    *("Foley", "AVOID", "urine out", "Insulin + cefazolin", "HEPARIN", "Propofol"),
]
TEXT_BY_COLUMN = {
    "amountuom": [None, "mL", "ML", "l", "L", "mL ", "cc"],
    "valueuom": [None, "mL", "ml", "L", " l", "mg"],
    "linksto": [None, "inputevents", "outputevents", "procedureevents", "OutputEvents"],
    "dose_val_rx": [
        None,
        "",
        " 5. ",
        ".5",
        "-1E-2",
        "1e999",
        "1-2",
        "1,000.0",
        "2d",
        "NaN",
        "Infinity",
        "٣",
        "7\n",
    ],
    "stoptime": [
        None,
        "2152-02-29",
        "2150-02-29",
        " 2150-03-08 02:30:00 ",
        "2150-01-01 24:00:00",
        "2150-1-1",
        "now",
    ],
    "text": [
        None,
        "",
        "intact lungs",
        "CT\r\nHEAD",
        "ct\nbeforehand",
        "Chest (PA) IMPRESSION: no effusion",
        " us ",
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all raw tables and the processed table. Events are skewed: a third belong to the first stay."""
    rng = random.Random(seed)

    def generate_row(table: schemas.Table, **overrides) -> dict:
        choices = {
            schemas.LONG: [None, 0, 1, 65],
            schemas.DOUBLE: NUMERIC_VALUES,
            BooleanType(): [None, True, False],
        }
        row = {
            field.name: (
                rng.choice(TEXT_BY_COLUMN.get(field.name, TEXT_VALUES))
                if field.dataType == schemas.TEXT
                else rng.choice(choices.get(field.dataType, [None]))
            )
            for field in table.schema
        }
        return row | {name: value for name, value in overrides.items() if name in row}

    def generate_stay(index: int) -> dict:
        subject_id = rng.randrange(30)
        ids = {
            "stay_id": index - 5,
            "subject_id": subject_id,
            "hadm_id": 2**53 + 2 * subject_id + rng.randrange(2),
        }
        return ids | {"intime": rng.choice(START_TIMES), "los": rng.choice(LOS_VALUES)}

    def generate_event(table: schemas.EventTable, index: int) -> dict:
        stay = stays[0] if index % 3 == 0 else rng.choice(stays[:-10])
        event_time = (stay["intime"] or START_TIMES[1]) + rng.choice(TIME_OFFSETS)
        values = {
            table.time: event_time,
            "storetime": rng.choice(
                [None, event_time + DAY, event_time + DAY + MICROSECOND]
            ),
        }
        values |= {"itemid": rng.choice(ITEM_IDS), "note_id": f"note {index}"}
        values |= dict.fromkeys(("labevent_id", "specimen_id", "pharmacy_id"), index)
        invalid_overrides = [
            {table.time: None},
            {"stay_id": 999},
            {"hadm_id": 999},
            {"subject_id": 999},
            {table.keys[-1]: None},
        ]
        return generate_row(
            table,
            **(
                stay
                | values
                | (rng.choice(invalid_overrides) if rng.random() < 0.2 else {})
            ),
        )

    def generate_processed_row(stay: dict) -> dict:
        scales = {name: rng.choice(SCALES) for name in NUMERIC_FEATURES[-3:]}
        return generate_row(
            processed_table, **stay, **scales, weight_kg=0.1, perfusion_mean_24h=None
        )

    stays = [generate_stay(i) for i in range(90)]
    stays[0] |= {"intime": START_TIMES[1], "los": 3.0}
    admissions = {
        stay["hadm_id"]: stay | {"admittime": rng.choice(START_TIMES[:3])}
        for stay in stays[5:]
    }
    column_types = dict.fromkeys(CATEGORICAL_FEATURES, schemas.TEXT) | dict.fromkeys(
        NUMERIC_FEATURES, schemas.DOUBLE
    )
    column_types |= dict.fromkeys(
        ("anchor_age", "coma_scale_min_24h", "tele_consult_24h"), schemas.LONG
    )
    column_types |= {
        "ventilated_24h": BooleanType(),
        "Midodrine_used_24h": schemas.LONG,
        "outtime": schemas.TIME,
    }
    stay_column_types = {name: schemas.STAYS.schema[name].dataType for name in stays[0]}
    processed_table = schemas.Table(
        name=schemas.PROCESSED_TABLE,
        schema=schemas.build_schema(**stay_column_types, **column_types),
    )

    write_table(
        output_dir,
        schemas.STAYS,
        [generate_row(schemas.STAYS, **stay) for stay in stays],
    )
    write_table(
        output_dir,
        schemas.PATIENTS,
        [generate_row(schemas.PATIENTS, subject_id=i) for i in range(3, 33)],
    )
    write_table(
        output_dir,
        schemas.ADMISSIONS,
        [
            generate_row(schemas.ADMISSIONS, **admission)
            for admission in admissions.values()
        ],
    )
    write_table(
        output_dir,
        schemas.ITEMS,
        [generate_row(schemas.ITEMS, itemid=rng.choice(ITEM_IDS)) for _ in range(150)],
    )
    write_table(
        output_dir, processed_table, [generate_processed_row(stay) for stay in stays]
    )
    for table in schemas.EVENT_TABLES:
        write_table(output_dir, table, [generate_event(table, i) for i in range(400)])
