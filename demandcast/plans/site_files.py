"""Jobs on the files that single sites deliver: workbooks and demand exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import decode_year_month, month_sequence
from demandcast.operators.panel import FILLED_COLUMNS, derive_features
from demandcast.operators.policy import with_relief
from demandcast.operators.windows import fill_gaps
from demandcast.plans.common import materialize
from demandcast.sources.csv_io import read_csv, write_csv
from demandcast.sources.demand_files import MEASURES, demand_lines
from demandcast.sources.schemas import SITE_PANEL
from demandcast.sources.store import new_version
from demandcast.sources.tables import read_table
from demandcast.sources.usage import first_line_per_key, parse_usage
from demandcast.sources.workbooks import parse_cells

SITE = ("site_id",)
DATE_HEADER = "Date"
TEMPERATURE_HEADER = "Temperature(℃)"
PRECIPITATION_HEADER = "Precipitation(mm)"
POPULATION_HEADER = "population"


def _readable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all workbooks that can be read, headers included; the others are reported in the store."""
    parsed = materialize(spark, parse_cells(read_table(spark, data_dir, "workbooks")), "workbook_cells", data_dir)
    failures = parsed.where("error is not null").select("file_id", "error")
    failures.write.parquet(new_version(spark, "unreadable_workbooks", data_dir))
    return parsed.join(failures, "file_id", "left_anti").drop("error")


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty data cell of the workbooks, as number, moment or text under its header."""
    return _readable_cells(spark, data_dir).where("row_no > 1")


def _sheet_rows(cells: DataFrame, files: DataFrame, kind: str, **columns: tuple[str, Column]) -> DataFrame:
    """``site_id, file_id, row_no`` and one column per header, for the rows of one kind of workbook.

    ``columns`` maps each name to a header and the value to take from its
    cells. Of columns with equal headers only the leftmost counts.
    """
    own = cells.join(files.where(F.col("kind") == kind).select("file_id", "site_id"), "file_id")
    own = own.where(F.col("header").isin(*[header for header, _ in columns.values()]))
    leftmost = own.where("row_no = 1").groupBy("file_id", "header").agg(F.min("col_no").alias("col_no"))
    data = own.where("row_no > 1").join(leftmost, ["file_id", "header", "col_no"])
    values = [F.max(F.when(F.col("header") == header, value)).alias(name) for name, (header, value) in columns.items()]
    return data.groupBy("site_id", "file_id", "row_no").agg(*values)


def site_weather(days: DataFrame) -> DataFrame:
    """Monthly mean temperature and precipitation sum per site, for every month from its first to its last day.

    A month without readings has no temperature and no precipitation, that is null and 0.
    """
    monthly = days.groupBy("site_id", F.trunc("day", "month").alias("month")).agg(
        F.avg("temperature").alias("temperature"), F.sum("precipitation").alias("precipitation")
    )
    span = monthly.groupBy("site_id").agg(F.explode(month_sequence(F.min("month"), F.max("month"))).alias("month"))
    return span.join(monthly, ["site_id", "month"], "left").fillna(0.0, ["precipitation"])


def site_population(rows: DataFrame) -> DataFrame:
    """Population per site and month; the first row of a month counts, by file and row, even without a value."""
    months = rows.withColumn("month", decode_year_month(F.col("period"))).where("month is not null")
    return months.groupBy("site_id", "month").agg(F.min_by("population", F.struct("file_id", "row_no")).alias("population"))


def site_panel(demand: DataFrame, weather: DataFrame, population: DataFrame, windows: DataFrame) -> DataFrame:
    """The filled monthly panel of every site; only relief windows for all zones apply."""
    joined = demand.join(weather, ["site_id", "month"], "left").join(population, ["site_id", "month"], "left")
    joined = with_relief(joined.withColumn("zone_id", F.lit(None).cast("bigint")), windows.where("zone_id is null"))
    filled = fill_gaps(derive_features(joined, SITE), FILLED_COLUMNS, SITE)
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in SITE_PANEL.fields])


def panel_from_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of every site from its files, write it as CSV and return it read back.

    Demand lines without a valid date are set aside in the store.
    """
    lines = parse_usage(materialize(spark, demand_lines(read_table(spark, data_dir, "demand_files")), "site_demand", data_dir))
    undated = lines.where("period_date is null").drop("period_date")
    undated.write.parquet(new_version(spark, "quarantine/site_demand", data_dir))
    dated = lines.where("period_date is not null").withColumn("month", F.trunc("period_date", "month"))
    demand = first_line_per_key(dated, ["site_id", "month"], "line_no", list(MEASURES))

    files = read_table(spark, data_dir, "workbooks").select("file_id", "site_id", "kind")
    cells = _readable_cells(spark, data_dir)
    day = F.coalesce(F.to_date("moment"), F.when(F.col("text").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("text", "yyyy-MM-dd")))
    days = _sheet_rows(
        cells,
        files,
        "weather",
        day=(DATE_HEADER, day),
        temperature=(TEMPERATURE_HEADER, F.col("number")),
        precipitation=(PRECIPITATION_HEADER, F.col("number")),
    )
    residents = _sheet_rows(
        cells,
        files,
        "population",
        period=(DATE_HEADER, F.col("number")),
        population=(POPULATION_HEADER, F.col("number")),
    )
    windows = read_table(spark, data_dir, "policy_windows")
    panel = site_panel(demand, site_weather(days.where("day is not null")), site_population(residents), windows)

    path = new_version(spark, "site_panel_csv", data_dir)
    names = [f.name for f in SITE_PANEL.fields]
    written = panel.select("date", *[n for n in names if n != "date"])
    write_csv(written, path)
    return read_csv(spark, path, written.schema).select(*names)
