"""The date dimension shared by all dated KPI tables. It covers full years and is append-only."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dayofmonth,
    explode,
    month,
    quarter,
    weekday,
    weekofyear,
)

from tillhouse.functions.dates import date_key
from tillhouse.operators.compare import union_all
from tillhouse.schema import (
    BOOLEAN,
    DATE,
    INT,
    SMALLINT,
    TEXT,
    conform_to_schema,
    fields,
)
from tillhouse.silver.star import FACT_TIMESTAMP_COLUMNS, StarSchema, YearRanges
from tillhouse.storage.warehouse import GOLD, Warehouse, add_audit_columns

CALENDAR_TABLE = "dim_date"
DIM_DATE_SCHEMA = fields(
    date_key=INT,
    full_date=DATE,
    year=SMALLINT,
    quarter=SMALLINT,
    month=SMALLINT,
    month_name=TEXT,
    year_month=TEXT,
    week_of_year=SMALLINT,
    day_of_month=SMALLINT,
    day_of_week=SMALLINT,
    day_name=TEXT,
    is_weekend=BOOLEAN,
)
SATURDAY = 6

# KPI tables are built concurrently, and each may need to extend the calendar.
_write_lock = Lock()


def build_calendar(spark: SparkSession, years: range) -> DataFrame:
    """Build one row per day for the given years, using ISO weeks with Monday as day 1."""
    date_col = "full_date"
    dates_df = spark.range(years.start, years.stop, numPartitions=1).selectExpr(
        f"explode(sequence(make_date(id, 1, 1), make_date(id, 12, 31))) AS {date_col}"
    )
    day_of_week = weekday(date_col) + 1
    date_attributes = {
        "date_key": date_key(date_col),
        "year": F.year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "year_month": date_format(date_col, "yyyy-MM"),
        "week_of_year": weekofyear(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": day_of_week,
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": day_of_week >= SATURDAY,
    }
    return conform_to_schema(dates_df.withColumns(date_attributes), DIM_DATE_SCHEMA)


def years_between(first: int | None, last: int | None) -> range:
    """Return the years from ``first`` to ``last`` inclusive; empty if ``first`` is None."""
    return range(0) if first is None else range(first, last + 1)


def get_fact_year_range(
    star: StarSchema, year_ranges: YearRanges | None = None
) -> range:
    """Return the years from the earliest to the latest timestamp across all fact tables.

    Skips the scan if ``year_ranges`` already has each table's range from an earlier pass.
    """
    if year_ranges and year_ranges.keys() >= FACT_TIMESTAMP_COLUMNS.keys():
        years = [
            year
            for name in FACT_TIMESTAMP_COLUMNS
            for year in years_between(**year_ranges[name])
        ]
        return years_between(min(years, default=None), max(years, default=None))
    order_ts_cols = FACT_TIMESTAMP_COLUMNS["fact_order_items"]
    cart_ts_cols = FACT_TIMESTAMP_COLUMNS["fact_cart_items"]
    timestamps_df = union_all(
        df.select(explode(array(*columns)).alias("time"))
        for df, columns in (
            (star.order_sums(*order_ts_cols), order_ts_cols),
            (star.cart_sums(*cart_ts_cols), cart_ts_cols),
            (star.table("fact_payments"), FACT_TIMESTAMP_COLUMNS["fact_payments"]),
        )
    )
    return years_between(
        *timestamps_df.agg(F.year(F.min("time")), F.year(F.max("time"))).first()
    )


def extend_calendar(
    warehouse: Warehouse,
    star: StarSchema,
    run_id: str,
    year_ranges: YearRanges | None = None,
) -> int:
    """Extend the calendar to all fact years in one logged run; return the number of days added."""
    with warehouse.log.run(GOLD, CALENDAR_TABLE, run_id) as run:
        run.rows_written = add_missing_years(
            warehouse, get_fact_year_range(star, year_ranges), run_id
        )
        run.table_rows = warehouse.table(GOLD, CALENDAR_TABLE).version().rows
    return run.rows_written


def add_missing_years(warehouse: Warehouse, years: range, run_id: str) -> int:
    """Append missing years, keeping the calendar contiguous; return the number of days added."""
    table = warehouse.table(GOLD, CALENDAR_TABLE)
    with _write_lock:
        base = table.current()
        stored_years = range(*base.properties["years"]) if base else range(0)
        all_years = [*stored_years, *years]
        target_years = years_between(
            min(all_years, default=None), max(all_years, default=None)
        )
        if base and target_years == stored_years:
            return 0
        is_stored = col("year").between(stored_years.start, stored_years.stop - 1)
        missing_df = build_calendar(warehouse.spark, target_years).where(~is_stored)
        staged = table.stage(add_audit_columns(missing_df, run_id))
        table.amend(base, [staged], years=[target_years.start, target_years.stop])
    return staged.rows
