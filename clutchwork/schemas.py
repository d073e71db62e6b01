"""Schemas for the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clutchwork.study import CLIMATE, FATE_FLAGS, TREATMENTS

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TREATMENT_FIELDS = dict.fromkeys(TREATMENTS, _INT)
_CLIMATE_FIELDS = dict.fromkeys(CLIMATE, _DOUBLE)
_OBSERVATION_FIELDS = {
    "nest": _TEXT,
    "species": _TEXT,
    "site": _TEXT,
    "visit_date": _TEXT,
    "nest_status": _TEXT,
    "chick_status": _TEXT,
    "n_15day": _INT,
    "n_fledge_age": _INT,
}
_INTERVAL_FIELDS = {
    "nest": _TEXT,
    "species": _TEXT,
    "site": _TEXT,
    "year": _INT,
    "technique": _TEXT,
    "visit_date": _DATE,
    "julian_day": _INT,
    "exposure": _INT,
    **_TREATMENT_FIELDS,
    **dict.fromkeys(FATE_FLAGS, _INT),
    **_CLIMATE_FIELDS,
}

OBSERVATION = _schema(**_OBSERVATION_FIELDS)
VISIT_LOG = _schema(seq=_LONG, **_OBSERVATION_FIELDS, notes=_TEXT)
STUDY_SITES = _schema(site=_TEXT)
SITE_MANAGEMENT = _schema(site=_TEXT, year=_INT, **_TREATMENT_FIELDS)
SITE_CLIMATE = _schema(site=_TEXT, year=_INT, **_CLIMATE_FIELDS)
VISIT_CHANGES = _schema(
    change_id=_LONG,
    changed_at=_TIME,
    op=_TEXT,
    seq=_LONG,
    **_OBSERVATION_FIELDS,
    notes=_TEXT,
)
CLIMATE_REVISIONS = _schema(
    revision_id=_LONG, released_at=_TIME, site=_TEXT, year=_INT, **_CLIMATE_FIELDS
)
EXPORT_LINES = _schema(file_name=_TEXT, line_no=_INT, line_text=_TEXT)
NEST_COUNTS = _schema(
    count_id=_LONG,
    site=_TEXT,
    survey_date=_DATE,
    technique=_TEXT,
    species=_TEXT,
    nests_seen=_INT,
)

STORED_LOG = _schema(
    seq=_LONG,
    **_OBSERVATION_FIELDS,
    notes=_TEXT,
    changed_at=_TIME,
    change_id=_LONG,
    deleted=BooleanType(),
)
EXPOSURE = _schema(seq=_LONG, **_INTERVAL_FIELDS)
STAGED_EXPOSURE = _schema(seq=_LONG, stage=_TEXT, **_INTERVAL_FIELDS)
BROODS = _schema(
    nest=_TEXT,
    species=_TEXT,
    site=_TEXT,
    technique=_TEXT,
    first_date=_DATE,
    last_date=_DATE,
    julian_day=_INT,
    exposure=_INT,
    max_chicks=_INT,
    proportion=_DOUBLE,
    prop_flag=_TEXT,
    year=_INT,
    **_TREATMENT_FIELDS,
)

INPUT_TABLES = {
    "nest_visits": VISIT_LOG,
    "study_sites": STUDY_SITES,
    "site_management": SITE_MANAGEMENT,
    "site_climate": SITE_CLIMATE,
    "visit_changes": VISIT_CHANGES,
    "climate_revisions": CLIMATE_REVISIONS,
    "visit_export_lines": EXPORT_LINES,
    "exposure_archive": STAGED_EXPOSURE,
    "nest_counts": NEST_COUNTS,
}
