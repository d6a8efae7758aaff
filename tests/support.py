"""Test data builders and comparison helpers. All people, places and numbers are synthetic."""

from __future__ import annotations

import csv
import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.operators import baskets, frames, ordering
from martwright.schema import (
    CSV_HEADER,
    DIMENSIONS,
    EXPORT_SCHEMA,
    FACT_COLUMNS,
    FEED_SCHEMA,
    get_schema,
)
from martwright.session import session_settings
from martwright.sources.tables import STORED_STAGING_COLUMNS

HEADER_LINE = ",".join(CSV_HEADER)
RUN_DATE = date(2025, 1, 1)


def _build_lowercase_schema(columns) -> StructType:
    return StructType(
        [StructField(f.name.lower(), f.dataType) for f in get_schema(columns)]
    )


INPUT_SCHEMAS = {
    "sales_export": EXPORT_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_csv": (
        StructType()
        .add("file_name", "string")
        .add("line_no", "long")
        .add("line_text", "string")
    ),
    "stored_fact": _build_lowercase_schema(FACT_COLUMNS),
    "stored_staging": _build_lowercase_schema(STORED_STAGING_COLUMNS),
    **{f"stored_{d.name}": _build_lowercase_schema(d.columns) for d in DIMENSIONS},
}

_DEFAULT_SALE = {
    "order_id": 1,
    "ref_num": 900,
    "order_date": date(2024, 3, 5),
    "status": "complete",
    "year": 2024,
    "month": 3,
    "item_id": 10,
    "sku": "blue kettle",
    "category": "Kitchen",
    "cust_id": 100,
    "user_name": "testuser",
    "gender": "F",
    "state": "Northland",
    "county": "Hill",
    "city": "Ford",
    "place_name": "Ford Green",
    "zip": "00420",
    "region": "Coast",
    "age": 35,
    "discount_amount": Decimal("2.00"),
    "price": Decimal("10.00"),
    "qty_ordered": 3,
    "total": Decimal("18.00"),
    "value": Decimal("20.00"),
    "discount_percent": Decimal("10.00"),
    "payment_method": "card",
    "bi_st": "booked",
    "name_prefix": "Dr.",
    "first_name": "Test",
    "middle_initial": None,
    "last_name": "Person",
    "full_name": "Person, Test",
    "e_mail": "test@shop.example",
    "phone_no": "000-0000-0001",
    "ssn": "000-00-0000",
    "customer_since": "1/2/2020",
}


def make_sale(**overrides) -> dict:
    """Build a valid raw sales export row with the given field overrides."""
    assert overrides.keys() <= _DEFAULT_SALE.keys()
    return {**_DEFAULT_SALE, **overrides}


def make_change_record(
    change_id: int, offset_minutes: float, delay_days: int = 1, **overrides
) -> dict:
    """Build a change feed row timestamped `offset_minutes` after the start of 2025 (UTC)."""
    changed_at = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        minutes=offset_minutes
    )
    batch_date = changed_at.date() + timedelta(days=delay_days)
    change_metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "batch_date": batch_date,
    }
    return {**change_metadata, **make_sale(**overrides)}


def to_csv_line(row: dict) -> str:
    """Serialize a raw row as a CSV line in the source system's export format."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in EXPORT_SCHEMA.names
    )
    return buffer.getvalue()


def write_landing_file(
    folder: Path, file_name: str, *lines: str, ending: str = "\n"
) -> None:
    """Write a CSV file with the standard header to a landing directory."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(
        "".join(line + ending for line in (HEADER_LINE, *lines)).encode()
    )


def create_df(spark, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def query_duckdb(
    data_dir: str, sql: str, tables=INPUT_SCHEMAS
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_raw_sales(data_dir: str) -> list[dict]:
    """Read the sales export rows in `data_dir` that record a purchase or a return."""
    rows = pq.read_table(f"{data_dir}/sales_export.parquet").to_pylist()
    return [row for row in rows if row["qty_ordered"] not in (None, 1)]


def bag(rows) -> Counter:
    """Return rows as a multiset, with floats at 12 significant digits and naive UTC timestamps."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(normalize_value, row)) for row in rows)


@contextmanager
def large_cluster_paths(spark):
    """Force large-cluster code paths on small inputs: salted joins, many ranges and many tiles."""
    with (
        patch.object(ordering, "MIN_RANGE_ROWS", 3),
        patch.object(baskets, "TILE_ITEMS", 3),
        patch.object(frames, "EXPANSION_CHUNK", 7),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


def count_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its Spark tasks read from storage."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from its status store.
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


def to_local_path(location: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(location.removeprefix("file:"))


def list_data_files(location: str) -> set[str]:
    """Return the relative paths of data files under `location`. Each write uses new file names."""
    root = to_local_path(location)
    return {str(file.relative_to(root)) for file in root.rglob("part-*")}
