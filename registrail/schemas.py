"""Document fields, table schemas and keys for the business register."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


class Field(NamedTuple):
    """A typed column and the case-sensitive JSON path it is read from."""

    name: str
    path: str
    type: DataType

    @property
    def steps(self) -> list[str]:
        """The object keys that make up the JSON path."""
        return self.path.split(".")[1:]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def combine_schemas(
    *schemas: StructType, required: list[str] | tuple[str, ...] = ()
) -> StructType:
    """Concatenate schemas, marking the ``required`` columns as non-nullable."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                field.nullable and field.name not in required,
            )
            for schema in schemas
            for field in schema
        ]
    )


# Maps each curated column to its JSON path in an exported business document.
FIELDS = (
    Field("registration_number", "$.registration_number", TEXT),
    Field("business_id", "$.id", BIGINT),
    Field("business_type_slug", "$.business_type_slug", TEXT),
    Field("name", "$.name", TEXT),
    Field("email", "$.email", TEXT),
    Field("phone_number", "$.phone_number", TEXT),
    Field("registration_date", "$.registration_date", DATE),
    Field("status", "$.status", TEXT),
    Field("verified", "$.verified", BOOLEAN),
    Field("entity_id", "$.entity.id", BIGINT),
    Field("entity_type", "$.entity.entity_type", TEXT),
    Field("dataset_id", "$.entity.dataset_id", BIGINT),
    Field("entity_inserted_at", "$.entity.inserted_at", TIME),
    Field("entity_updated_at", "$.entity.updated_at", TIME),
    Field("entity_uuid", "$.entity.uuid", TEXT),
)
KEY_FIELD = FIELDS[0]

FILE_KEY = ["country", "file_name"]
BUSINESS_KEY = ["country", "registration_number"]
TURN_KEY = ["session_id", "turn"]
ATTEMPT_KEY = [*TURN_KEY, "attempt"]

VALUE_COLUMNS = tuple(field.name for field in FIELDS if field is not KEY_FIELD)
TRACKED_COLUMNS = tuple(name for name in VALUE_COLUMNS if name != "entity_uuid")

UPLOAD_ORDER = ["landed_at", "upload_id"]
CHANGE_ORDER = ["committed_at", "change_id"]
RUN_ORDER = ["scheduled_time", "run_id"]

STAGE_TO_RAW = "stage_to_raw"
RAW_TO_CURATED = "raw_to_curated"
CURATED_TO_ANALYSIS = "curated_to_analysis"

UPLOADS = columns(
    upload_id=BIGINT,
    country=TEXT,
    file_name=TEXT,
    landed_at=TIME,
    last_modified=TIME,
    file_text=TEXT,
)
RAW = combine_schemas(
    columns(country=TEXT, file_name=TEXT),
    columns(s3_last_modified=TIME, load_timestamp=TIME, raw_data=TEXT),
    required=FILE_KEY,
)
AUDIT_TIMES = columns(inserted_at=TIME, updated_at=TIME, raw_load_timestamp=TIME)
CURATED = combine_schemas(
    columns(country=TEXT, **{field.name: field.type for field in FIELDS}),
    AUDIT_TIMES,
    required=BUSINESS_KEY,
)
CHANGE = columns(
    change_id=BIGINT, committed_at=TIME, change_action=TEXT, is_update=BOOLEAN
)
PARSE_ERRORS = ArrayType(columns(column_name=TEXT, bad_value=TEXT))
MALFORMED_LINES = columns(
    country=TEXT, file_name=TEXT, line_number=BIGINT, line_text=TEXT, reason=TEXT
)
TASK_RUNS = columns(
    run_id=BIGINT,
    deployment_id=BIGINT,
    task_name=TEXT,
    scheduled_time=TIME,
    started_at=TIME,
    completed_at=TIME,
    run_state=TEXT,
    rows_inserted=BIGINT,
    rows_updated=BIGINT,
    error_message=TEXT,
)
TABLE_COLUMNS = columns(table_name=TEXT, ordinal=INT, column_name=TEXT, data_type=TEXT)
SESSIONS = columns(session_id=BIGINT, user_id=BIGINT, started_at=TIME, memory_size=TEXT)
QUESTIONS = columns(
    session_id=BIGINT, turn=BIGINT, asked_at=TIME, country_input=TEXT, question=TEXT
)
REPLIES = columns(
    session_id=BIGINT, turn=BIGINT, attempt=INT, reply=TEXT, call_error=TEXT
)
QUERY_LOG = columns(
    session_id=BIGINT,
    turn=BIGINT,
    attempt=INT,
    logged_at=TIME,
    country=TEXT,
    question=TEXT,
    sql_text=TEXT,
    ok=BOOLEAN,
    error_message=TEXT,
    elapsed_ms=BIGINT,
    result_rows=ArrayType(TEXT),
)
