"""Declared schemas of the input tables and readers for them.

Tables are read with their declared schema, never an inferred one, so a file
that drifts from its declared schema fails loudly instead of changing types silently.
A table named ``name`` in ``data_dir`` lives at ``{data_dir}/{name}.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dataward.sources import files

S, I, L, D, TS, DT = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_TEXT_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "phone",
    "birth_date",
    "registered_on",
    "gender",
    "status",
]

SCHEMAS: dict[str, T.StructType] = {
    "customer_staging": _schema(
        ("arrival_seq", L), ("batch_id", I), *[(c, S) for c in STAGING_TEXT_COLUMNS]
    ),
    "trips": _schema(
        ("trip_id", S),
        ("vendor_id", I),
        ("pickup_datetime", TS),
        ("dropoff_datetime", TS),
        ("passenger_count", I),
        ("trip_duration", I),
        ("pickup_longitude", D),
        ("pickup_latitude", D),
        ("dropoff_longitude", D),
        ("dropoff_latitude", D),
        ("store_and_fwd_flag", S),
    ),
    "retail_feed": _schema(
        ("invoice_no", S),
        ("stock_code", S),
        ("description", S),
        ("quantity", I),
        ("invoice_date", TS),
        ("unit_price", T.DecimalType(10, 2)),
        ("customer_id", I),
        ("country", S),
    ),
    "cards": _schema(("customer_id", I), ("card_number", S)),
    "students": _schema(("student_id", L), ("full_name", S), ("department", S)),
    "books": _schema(("book_id", L), ("title", S), ("author", S)),
    "loans": _schema(("loan_id", L), ("student_id", L), ("book_id", L), ("borrowed_on", DT)),
    "book_changes": _schema(
        ("seq", L), ("commit_ts", TS), ("op", S), ("book_id", L), ("title", S), ("author", S)
    ),
    "backup_history": _schema(
        ("backup_id", L),
        ("backup_type", S),
        ("backup_date", TS),
        ("file_path", S),
        ("file_size_kb", I),
        ("duration_ms", I),
        ("status", S),
        ("error_message", S),
    ),
    "backup_runs": _schema(
        ("run_id", L),
        ("job_type", S),
        ("started_at", TS),
        ("ended_at", TS),
        ("exit_code", I),
        ("output", S),
        ("file_path", S),
        ("file_size_kb", I),
    ),
    "retention_log": _schema(
        ("retention_id", L),
        ("deleted_file_path", S),
        ("deleted_date", TS),
        ("file_size_kb", I),
        ("status", S),
    ),
    "statement_log": _schema(
        ("request_id", L),
        ("logged_at", TS),
        ("role", S),
        ("tenant_id", I),
        ("table_name", S),
        ("action", S),
        ("invoice_no", S),
        ("object_name", S),
        ("statement", S),
        ("exec_ms", D),
        ("rows_out", L),
    ),
}

# The tables of the five workloads, in the order reports list them.
PROJECT_TABLES = list(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read table ``name`` with its declared schema, optionally only ``columns``.

    Selecting columns here lets the Parquet scan read only those columns.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A file stream watches a folder; when the table is a single file the path
    becomes a one-file glob so the stream still sees exactly that table.
    """
    path = table_path(data_dir, name)
    if not files.is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
