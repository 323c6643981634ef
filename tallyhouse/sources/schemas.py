"""Schema definitions and validation for the input tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

COLUMNS = {
    "raw_customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "created_at": "date",
    },
    "raw_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "amount": "double",
        "status": "string",
    },
    "customer_demographics": {
        "customer_id": "bigint",
        "country": "string",
        "region": "string",
        "age_group": "string",
        "gender": "string",
        "household_income": "bigint",
    },
    "product_catalog": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "price": "decimal(10,2)",
    },
    "web_events": {
        "event_id": "bigint",
        "customer_id": "bigint",
        "event_type": "string",
        "page_url": "string",
        "event_timestamp": "string",
    },
    "csv_lines": {
        "line_id": "bigint",
        "target": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "dataset_catalog": {
        "dataset_id": "bigint",
        "project_id": "bigint",
        "dataset_key": "string",
        "resource_type": "string",
        "materialized": "string",
        "fqn": "array<string>",
        "tags": "array<string>",
        "code_version": "string",
    },
    "dataset_edges": {"src_id": "bigint", "dst_id": "bigint"},
    "dataset_updates": {
        "update_id": "bigint",
        "dataset_id": "bigint",
        "run_id": "bigint",
        "updated_at": "timestamp_ntz",
        "code_version": "string",
        "row_count": "bigint",
    },
    "dataset_runs": {
        "step_id": "bigint",
        "run_id": "bigint",
        "job_id": "bigint",
        "dataset_id": "bigint",
        "status": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    },
    "job_schedules": {
        "job_id": "bigint",
        "project_id": "bigint",
        "job_name": "string",
        "cron_schedule": "string",
        "selection": "string",
    },
    "source_arrivals": {
        "arrival_id": "bigint",
        "source": "string",
        "arrived_at": "timestamp_ntz",
    },
}

# Maps each incremental source to the table of its delivered rows and their arrival timestamps.
DELIVERY_TABLES = {
    "raw_customers": "arriving_customers",
    "raw_orders": "arriving_orders",
    "web_events": "arriving_web_events",
}
COLUMNS |= {
    table: COLUMNS[source] | {"arrived_at": "timestamp_ntz"}
    for source, table in DELIVERY_TABLES.items()
}

# Stored types that the Parquet reader converts losslessly to a declared type.
_COMPATIBLE_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
}

# Per-type sentinels that flag a column missing from a file, chosen far outside real value ranges.
_SENTINELS = {
    "bigint": "-9223372036854770411L",
    "double": "-1.7976931348620411E308D",
    "decimal(10,2)": "-99999994.11",
    "date": "DATE '+99411-04-11'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9994-11-04 04:11:04.110411'",
    "string": "'\U0010ffff no such column'",
    "array<string>": "array('\U0010ffff no such column')",
}


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


def declared_schema(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def sentinel_schema(table: str) -> StructType:
    """Return the declared schema with missing columns defaulting to a sentinel instead of null."""
    schema = StructType.fromDDL(declared_schema(table))
    for field, dtype in zip(schema, COLUMNS[table].values(), strict=True):
        field.metadata = {"EXISTS_DEFAULT": _SENTINELS[dtype]}
    return schema


def has_missing_column(table: str) -> Column:
    """Return a predicate matching rows read with :func:`sentinel_schema` that have a sentinel."""
    conditions = (
        col(name) == expr(_SENTINELS[dtype]) for name, dtype in COLUMNS[table].items()
    )
    return reduce(or_, conditions)


def check_schema(table: str, actual_schema: StructType, path: str) -> None:
    """Raise if a declared column is missing or has an incompatible type; allow extra columns.

    Reading with the declared schema does not validate it: Spark fills missing columns with nulls.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in COLUMNS[table].items()
        if dtype
        not in (actual_types.get(name), _COMPATIBLE_TYPES.get(actual_types.get(name)))
    ]
    if errors:
        raise SchemaMismatch(f"{path}: {'; '.join(errors)}")
