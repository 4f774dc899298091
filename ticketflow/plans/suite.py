"""The dashboard as a batch job: load sales once, clean once, write every report.

``run_report_suite`` reads every received file (rows already split into fields and
files that arrived as CSV text), cleans them once into the journey table, writes that
table (cutting the lineage, so reports do not re-run cleaning), computes each
dashboard report from it and writes it, and writes the cleaned CSV export.

``load_with_fallback`` mirrors how a dashboard run picks its input: supplied uploads if
there are any, else the files at the default location, else generated stand-in
journeys. ``load_sales_files`` does the same for CSV file paths.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.expressions import period_predicate
from ticketflow.operators import cleaning, demand, intervals, routes, revenue, service, state
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import child, path_exists
from ticketflow.schema import LINE_NO, PERIOD_OFF_PEAK, PERIOD_PEAK, TRANSACTION_ID, UPLOAD_ID
from ticketflow.sources import csv_files, csv_text, export, generate
from ticketflow.sources.tables import read_ticket_sales, read_upload_files, read_upload_lines

log = logging.getLogger(__name__)

SUPPLIED_SOURCE = "web_upload"
DEFAULT_SOURCE = "default_path"


def sales_of_files(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Raw sale rows of the listed files, whichever form each file arrived in."""
    ids = files.select(UPLOAD_ID, "format")
    fields_ids = ids.where(F.col("format") == "fields").select(UPLOAD_ID)
    text_ids = ids.where(F.col("format") == "csv_text").select(UPLOAD_ID)
    split = join_small(read_ticket_sales(spark, data_dir), fields_ids, UPLOAD_ID, "left_semi")
    lines = join_small(read_upload_lines(spark, data_dir), text_ids, UPLOAD_ID, "left_semi")
    parsed, _ = csv_text.parse_upload_lines(lines)
    return split.unionByName(parsed.select(*split.columns))


def all_received_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale row, also of files that the list of received files lacks."""
    split = read_ticket_sales(spark, data_dir)
    parsed, _ = csv_text.parse_upload_lines(read_upload_lines(spark, data_dir))
    return split.unionByName(parsed.select(*split.columns))


def latest_sales_of_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales of all listed files, each transaction id once, from the file received last.

    Sales without a transaction id all stay, copies of a reloaded row excepted. If a file's row is
    stored in both forms, the one split into fields counts.
    """
    files = read_upload_files(spark, data_dir)
    split = state.with_received_at(read_ticket_sales(spark, data_dir), files).withColumn("is_split", F.lit(True))
    parsed, _ = csv_text.parse_upload_lines(read_upload_lines(spark, data_dir))
    rows = split.unionByName(state.with_received_at(parsed, files).withColumn("is_split", F.lit(False)))
    known = state.merge_latest(None, rows.where(F.col(TRANSACTION_ID).isNotNull()), (*state.VERSION, "is_split"))
    rows = rows.drop("is_split")
    unknown = rows.where(F.col(TRANSACTION_ID).isNull()).dropDuplicates([UPLOAD_ID, LINE_NO])
    return known.unionByName(unknown).drop("received_at")


def load_with_fallback(spark: SparkSession, data_dir: str, stand_in_rows: int = 400) -> DataFrame:
    """Cleaned journeys of the supplied uploads, else of the default-path files, else of
    generated stand-in journeys; the leading ``loaded_from`` column says which.

    Supplied uploads are all files received through the ``web_upload`` channel and
    default-path files all files of the ``default_path`` channel; the first channel
    with any file is cleaned as one data set.
    """
    files = read_upload_files(spark, data_dir)
    for source in (SUPPLIED_SOURCE, DEFAULT_SOURCE):
        chosen = files.where(F.col("source") == source)
        if chosen.take(1):
            raw = sales_of_files(spark, data_dir, chosen)
            return cleaning.clean_journeys(raw).select(F.lit(source).alias("loaded_from"), "*")
    log.warning("No uploaded or default-path sales files; using %d generated journeys.", stand_in_rows)
    stand_in = generate.as_raw_text(generate.generate_journeys(spark, stand_in_rows))
    return cleaning.clean_journeys(stand_in).select(F.lit("generated").alias("loaded_from"), "*")


def load_sales_files(
    spark: SparkSession, uploaded: str | None = None, default_path: str | None = None, stand_in_rows: int = 400
) -> DataFrame:
    """Raw sales from an uploaded CSV path, else ``default_path`` if it exists, else stand-ins."""
    if uploaded:
        return csv_files.read_sales_csv(spark, uploaded, multiline=True)
    if default_path and path_exists(spark, default_path):
        return csv_files.read_sales_csv(spark, default_path, multiline=True)
    log.warning("No sales file supplied and none at the default path; using %d generated journeys.", stand_in_rows)
    return generate.as_raw_text(generate.generate_journeys(spark, stand_in_rows))


def dashboard_reports(clean: DataFrame, period: str = "all", top_n: int = 10) -> dict[str, DataFrame]:
    """Every report the dashboard shows, for one period and top-N setting."""
    return {
        "top_routes": routes.top_routes_by_period(clean, period, top_n),
        "top_routes_by_revenue": routes.top_routes_by_revenue(clean, period, top_n),
        "quick_revenue_routes": routes.top_routes_by_revenue(clean, period, 5, with_mean=False),
        "departure_hour_counts": demand.departure_hour_counts(clean),
        "top_hours": demand.top_hours(clean, 24),
        "auto_peak_hours": demand.auto_peak_hours(clean, 0.5),
        "day_hour_heatmap": demand.day_hour_heatmap(clean),
        "price_by_ticket_railcard": revenue.price_by_ticket_railcard(clean),
        "revenue_by_ticket_type": revenue.revenue_by_ticket_type(clean),
        "refund_share": service.refund_share(clean, decimals=2),
        "refund_share_period": service.refund_share(clean, period, decimals=2),
        "price_by_refund_status": service.price_by_refund_status(clean, period),
        "price_mean_interval": intervals.bootstrap_mean_interval(clean, ("ticket_type", "railcard")),
        "price_refund_interval": intervals.bootstrap_mean_interval(
            clean.where(period_predicate(period)), ("refund_request", "journey_status")
        ),
        "delay_reason_by_status": service.delay_reason_by_status(clean),
        "ontime_overall": service.ontime_overall(clean),
        "ontime_by_route": service.ontime_by(clean, "route", 10),
        "ontime_by_departure": service.ontime_by(clean, "departure_station", 10),
        "refunds_by_delay_group": service.refunds_by_delay_group(clean),
        "dataset_shape": cleaning.dataset_shape(clean),
        "preview_rows": cleaning.preview(clean, 200),
        "top_routes_peak": routes.top_routes_by_period(clean, PERIOD_PEAK, top_n),
        "top_routes_off_peak": routes.top_routes_by_period(clean, PERIOD_OFF_PEAK, top_n),
    }


def run_report_suite(
    spark: SparkSession, data_dir: str, out_path: str, period: str = "all", top_n: int = 10, parallel_reports: int = 4
) -> DataFrame:
    """Clean all received sales once, write each report and the export under ``out_path``.

    Returns one row per written output: its name, folder and row count, taken while writing.
    """

    def write(name: str, table: DataFrame, folder: str) -> tuple[str, str, int]:
        path, seen = child(out_path, folder), Observation()
        counted = table.observe(seen, F.count(F.lit(1)).alias("rows"))
        if name == "export_csv":
            export.write_journeys_csv(counted, path)
        else:
            counted.write.mode("errorifexists").parquet(path)
        return name, path, seen.get.get("rows", 0)

    written = [write("journeys", cleaning.clean_journeys(all_received_sales(spark, data_dir)), "journeys")]
    clean = spark.read.parquet(child(out_path, "journeys"))
    tasks = [(name, report, f"reports/{name}") for name, report in dashboard_reports(clean, period, top_n).items()]
    tasks.append(("export_csv", clean, "export_csv"))
    # Each report is a small job over the written journey table; submitting a few at a
    # time keeps the cluster busy between their stages.
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        written += pool.map(lambda task: write(*task), tasks)
    return spark.createDataFrame(written, "output string, path string, rows bigint")
