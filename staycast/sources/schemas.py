"""Raw table schemas and the join keys that link each event table to stays."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from staycast.columns import STAY_IDS

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()

STAY_JOIN_KEYS = ("stay_id",)
ADMISSION_JOIN_KEYS = ("subject_id", "hadm_id")

PROCESSED_TABLE = "modeling_dataset"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, kw_only=True)
class Table:
    """A raw table definition. Source data may omit the ``optional`` columns, which no feature depends on.

    ``multiline`` marks a table whose string fields are known to contain line breaks.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    multiline: bool = False


@dataclass(frozen=True, kw_only=True)
class EventTable(Table):
    """An event table definition. ``time`` is the event time column and ``keys`` are the join keys to stays."""

    keys: tuple[str, ...]
    time: str


STAYS = Table(
    name="icustays",
    schema=build_schema(
        stay_id=LONG,
        subject_id=LONG,
        hadm_id=LONG,
        first_careunit=TEXT,
        last_careunit=TEXT,
        intime=TIME,
        outtime=TIME,
        los=DOUBLE,
    ),
    optional=("last_careunit", "outtime"),
)

PATIENTS = Table(
    name="patients",
    schema=build_schema(
        subject_id=LONG, gender=TEXT, anchor_age=LONG, anchor_year=LONG, dod=DATE
    ),
    optional=("anchor_year", "dod"),
)

ADMISSIONS = Table(
    name="admissions",
    schema=build_schema(
        hadm_id=LONG,
        subject_id=LONG,
        admittime=TIME,
        dischtime=TIME,
        deathtime=TIME,
        admission_type=TEXT,
        admission_location=TEXT,
        insurance=TEXT,
        language=TEXT,
        marital_status=TEXT,
        race=TEXT,
        discharge_location=TEXT,
        hospital_expire_flag=LONG,
    ),
    optional=("dischtime", "deathtime", "discharge_location", "hospital_expire_flag"),
)

ITEMS = Table(
    name="d_items",
    schema=build_schema(
        itemid=LONG,
        label=TEXT,
        linksto=TEXT,
        category=TEXT,
        unitname=TEXT,
        param_type=TEXT,
    ),
    optional=("label", "linksto", "category", "unitname", "param_type"),
)

CHART_EVENTS = EventTable(
    name="chartevents",
    keys=STAY_JOIN_KEYS,
    time="charttime",
    schema=build_schema(
        subject_id=LONG,
        hadm_id=LONG,
        stay_id=LONG,
        charttime=TIME,
        storetime=TIME,
        itemid=LONG,
        value=TEXT,
        valuenum=DOUBLE,
        valueuom=TEXT,
    ),
    optional=("subject_id", "hadm_id", "storetime", "value", "valueuom"),
)

LAB_EVENTS = EventTable(
    name="labevents",
    keys=ADMISSION_JOIN_KEYS,
    time="charttime",
    schema=build_schema(
        labevent_id=LONG,
        subject_id=LONG,
        hadm_id=LONG,
        specimen_id=LONG,
        charttime=TIME,
        storetime=TIME,
        itemid=LONG,
        value=TEXT,
        valuenum=DOUBLE,
        valueuom=TEXT,
    ),
    optional=("labevent_id", "specimen_id", "storetime", "value", "valueuom"),
)

INPUT_EVENTS = EventTable(
    name="inputevents",
    keys=STAY_IDS,
    time="starttime",
    schema=build_schema(
        subject_id=LONG,
        hadm_id=LONG,
        stay_id=LONG,
        starttime=TIME,
        endtime=TIME,
        storetime=TIME,
        itemid=LONG,
        amount=DOUBLE,
        amountuom=TEXT,
        ordercategoryname=TEXT,
    ),
    optional=("endtime", "storetime"),
)

OUTPUT_EVENTS = EventTable(
    name="outputevents",
    keys=STAY_IDS,
    time="charttime",
    schema=build_schema(
        subject_id=LONG,
        hadm_id=LONG,
        stay_id=LONG,
        charttime=TIME,
        storetime=TIME,
        itemid=LONG,
        value=DOUBLE,
        valueuom=TEXT,
    ),
    optional=("storetime",),
)

PROCEDURE_EVENTS = EventTable(
    name="procedureevents",
    keys=STAY_IDS,
    time="starttime",
    schema=build_schema(
        subject_id=LONG,
        hadm_id=LONG,
        stay_id=LONG,
        starttime=TIME,
        endtime=TIME,
        itemid=LONG,
        ordercategoryname=TEXT,
    ),
    optional=("endtime",),
)

PRESCRIPTIONS = EventTable(
    name="prescriptions",
    keys=ADMISSION_JOIN_KEYS,
    time="starttime",
    schema=build_schema(
        subject_id=LONG,
        hadm_id=LONG,
        pharmacy_id=LONG,
        starttime=TIME,
        stoptime=TEXT,
        drug_type=TEXT,
        drug=TEXT,
        dose_val_rx=TEXT,
        dose_unit_rx=TEXT,
        route=TEXT,
    ),
    optional=("pharmacy_id", "stoptime", "drug_type", "dose_val_rx", "dose_unit_rx"),
)

RADIOLOGY_NOTES = EventTable(
    name="radiology",
    keys=ADMISSION_JOIN_KEYS,
    time="charttime",
    schema=build_schema(
        note_id=TEXT,
        subject_id=LONG,
        hadm_id=LONG,
        note_type=TEXT,
        charttime=TIME,
        storetime=TIME,
        text=TEXT,
    ),
    optional=("storetime",),
    multiline=True,
)

STAY_TABLES = (STAYS, PATIENTS, ADMISSIONS)
EVENT_TABLES = (
    CHART_EVENTS,
    LAB_EVENTS,
    INPUT_EVENTS,
    OUTPUT_EVENTS,
    PROCEDURE_EVENTS,
    PRESCRIPTIONS,
    RADIOLOGY_NOTES,
)
RAW_TABLES = (*STAY_TABLES, ITEMS, *EVENT_TABLES)
