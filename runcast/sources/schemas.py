"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROJECT_ATTRIBUTES = (
    "project_mag_code",
    "project_life_cycle",
    "project_type",
    "pf_product_type",
    "pf_product_group_name",
    "complexity_code",
    "ifrs_type",
    "ifrs_code",
    "technology",
    "pf_segment_name",
    "pf_level_6",
)
PROFILE_ATTRIBUTES = (
    "bl",
    "pl",
    "mag",
    "city",
    "country",
    "directmanagerid",
    "sitecode",
    "identitystatus",
    "identitytype",
)


def _build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    column_types = dict.fromkeys(string_columns, StringType()) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "job_runs": _build_schema(
        "row_sha2",
        "project_name",
        "user_name",
        "user_group",
        "cluster_name",
        "queue_name",
        "job_description",
        "job_name",
        "job_cmd",
        "job_exit_status",
        submit_time_gmt=TimestampNTZType(),
        start_time=TimestampNTZType(),
        start_time_gmt=TimestampNTZType(),
        finish_time_gmt=TimestampNTZType(),
        job_run_time=LongType(),
        mem_req=DoubleType(),
        job_mem_usage=DoubleType(),
        num_slots=IntegerType(),
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
    ),
    "tool_usage": _build_schema(
        "user_name",
        "job_description",
        "package",
        year=IntegerType(),
        month=IntegerType(),
    ),
    "project_aliases": _build_schema("project_id", "alias"),
    "project_registry": _build_schema("project_id", "registered_name"),
    "projects": _build_schema(
        "project_id",
        "version_code",
        *PROJECT_ATTRIBUTES,
        start_date=DateType(),
        finish_date=DateType(),
    ),
    "project_plan": _build_schema(
        "project_id",
        "version_code",
        "design_revision_code",
        "milestone_code",
        "phase_gate_milestone_code",
        actual_date=DateType(),
        forecast_date=DateType(),
    ),
    "milestone_map": _build_schema("milestone_code", "milestone_code_mapping"),
    "user_allocations": _build_schema("user_name", "job_classification", "skills"),
    "user_snapshots": _build_schema(
        "user_name", *PROFILE_ATTRIBUTES, ingestion_time=TimestampNTZType()
    ),
    "city_zones": _build_schema("city", "country", "timezone"),
}

# Source tables for the runtime models.
MODEL_SOURCES = tuple(name for name in SCHEMAS if name != "city_zones")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate ``actual_schema``, raising `SchemaMismatch` with the table and any missing or mistyped columns."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
