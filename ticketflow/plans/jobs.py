"""Runnable jobs: each reads the stored tables from ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)``; the folder holds the ``ticket_sales``,
``upload_lines`` and ``upload_files`` parquet tables. Report jobs clean the whole
``ticket_sales`` table and run one report on it. Jobs whose purpose is a table (the
cleaned journeys, the route revenue table) also write it under the session's shared
work folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.expressions import period_predicate
from ticketflow.operators import cleaning, connections, delays, demand, forecast, harmonise, intervals, journey_totals, misspellings, punctuality, quality, routes, revenue, service, state, tickets
from ticketflow.plans import suite
from ticketflow.plans.storage import child, new_folder, path_exists, write_parquet
from ticketflow.schema import ID_COLUMNS, PERIOD_OFF_PEAK, PERIOD_PEAK
from ticketflow.sources import csv_text, export, generate
from ticketflow.sources.tables import read_ticket_sales, read_upload_files, read_upload_lines, table_path
from ticketflow.streaming import sales_stream, ticket_outcomes


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned journey table of ``data_dir`` for a report on some of its columns (lazy; not written)."""
    return cleaning.clean_journeys(read_ticket_sales(spark, data_dir), by_digest=True)


# -- cleaning -------------------------------------------------------------------------


def clean_journeys(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the whole sales table once and write the journey table every report reads."""
    path = out_path or new_folder(spark, "clean_journeys")
    return write_parquet(cleaning.clean_journeys(read_ticket_sales(spark, data_dir)), path)


def clean_each_upload(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean each received file on its own and write the result partitioned by upload."""
    path = out_path or new_folder(spark, "clean_each_upload")
    df = cleaning.clean_each_upload(read_ticket_sales(spark, data_dir))
    return write_parquet(df, path, partition_by=["upload_id"])


def upload_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per received file, each file cleaned on its own."""
    return service.upload_kpis(cleaning.clean_each_upload(read_ticket_sales(spark, data_dir), by_digest=True))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for what cleaning did: rows in and out, duplicates, fills, unparseable values."""
    return cleaning.cleaning_audit(read_ticket_sales(spark, data_dir))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the cleaned journey table."""
    return cleaning.dataset_shape(cleaned(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 200 cleaned rows in a fixed order (every column ascending, NULLs last)."""
    return cleaning.preview(cleaning.clean_journeys(read_ticket_sales(spark, data_dir)), 200)


# -- demand ---------------------------------------------------------------------------


def departure_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys per departure hour, the unknown hour -1 included."""
    return demand.departure_hour_counts(cleaned(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 busiest departure hours, most journeys first."""
    return demand.top_hours(cleaned(spark, data_dir), 24)


def auto_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hours that together cover at most half of all journeys."""
    return demand.auto_peak_hours(cleaned(spark, data_dir), 0.5)


def auto_peak_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-detected peak hours for coverage 0.1 to 0.9, to choose a coverage."""
    return demand.auto_peak_coverage_sweep(cleaned(spark, data_dir))


def auto_peak_vs_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-detected peak hours next to the defined peak hours, hour by hour."""
    return demand.auto_peak_vs_defined(cleaned(spark, data_dir), 0.5)


def period_journey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and revenue for peak, off-peak, unknown-hour and all journeys."""
    return demand.period_journey_counts(cleaned(spark, data_dir))


def day_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled journeys per weekday and departure hour, Monday first."""
    return demand.day_hour_heatmap(cleaned(spark, data_dir))


def day_hour_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday x hour heatmap as a grid, one column per observed hour."""
    return demand.day_hour_heatmap_wide(cleaned(spark, data_dir))


def monthly_journey_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and revenue per calendar month of travel."""
    return demand.monthly_journey_trend(cleaned(spark, data_dir))


# -- routes ---------------------------------------------------------------------------


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes with the most journeys."""
    return routes.busiest_routes(cleaned(spark, data_dir), 10)


def top_routes_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes with the most journeys departing in peak hours."""
    return routes.top_routes_by_period(cleaned(spark, data_dir), PERIOD_PEAK, 10)


def top_routes_off_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes with the most journeys departing in off-peak hours."""
    return routes.top_routes_by_period(cleaned(spark, data_dir), PERIOD_OFF_PEAK, 10)


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes earning the most, with journeys and mean price."""
    return routes.top_routes_by_revenue(cleaned(spark, data_dir), top_n=10)


def top_revenue_routes_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes earning the most from peak-hour departures."""
    return routes.top_routes_by_revenue(cleaned(spark, data_dir), PERIOD_PEAK, top_n=10)


def quick_revenue_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five routes earning the most, without the mean."""
    return routes.top_routes_by_revenue(cleaned(spark, data_dir), top_n=5, with_mean=False)


def revenue_by_route(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Journeys, revenue and mean price for every route, written as a full table."""
    path = out_path or new_folder(spark, "revenue_by_route")
    return write_parquet(routes.revenue_by_route(cleaned(spark, data_dir)), path)


def route_period_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and revenue per route and period label, side by side."""
    return routes.route_period_matrix(cleaned(spark, data_dir))


# -- revenue --------------------------------------------------------------------------


def revenue_by_ticket_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, journeys and mean price per ticket type, highest revenue first."""
    return revenue.revenue_by_ticket_type(cleaned(spark, data_dir))


def ticket_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys per ticket type, most frequent first."""
    return revenue.ticket_type_counts(cleaned(spark, data_dir))


def price_by_ticket_railcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per ticket type and railcard."""
    return revenue.price_by_ticket_railcard(cleaned(spark, data_dir))


def price_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals of the mean price per ticket type and railcard."""
    return intervals.bootstrap_mean_interval(cleaned(spark, data_dir), ("ticket_type", "railcard"))


def price_refund_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals of the mean price per refund answer and journey status."""
    return intervals.bootstrap_mean_interval(cleaned(spark, data_dir), ("refund_request", "journey_status"))


def price_refund_interval_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intervals of mean price per refund answer and status, peak-hour journeys."""
    peak = cleaned(spark, data_dir).where(period_predicate(PERIOD_PEAK))
    return intervals.bootstrap_mean_interval(peak, ("refund_request", "journey_status"))


def price_mean_normal_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass normal 95% intervals of the mean price per ticket type and railcard."""
    return intervals.normal_mean_interval(cleaned(spark, data_dir), ("ticket_type", "railcard"))


# -- service --------------------------------------------------------------------------


def ontime_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys, on-time journeys and the on-time percentage overall."""
    return service.ontime_overall(cleaned(spark, data_dir))


def ontime_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes with the highest on-time percentage."""
    return service.ontime_by(cleaned(spark, data_dir), "route", 10)


def ontime_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten departure stations with the highest on-time percentage."""
    return service.ontime_by(cleaned(spark, data_dir), "departure_station", 10)


def ontime_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten destinations with the highest on-time percentage."""
    return service.ontime_by(cleaned(spark, data_dir), "arrival_destination", 10)


def ontime_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time figures overall, by route, by departure station and by destination, in one pass."""
    return service.ontime_all_grains(cleaned(spark, data_dir))


def refund_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of journeys for each refund answer."""
    return service.refund_share(cleaned(spark, data_dir))


def refund_share_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of peak-hour journeys for each refund answer, rounded."""
    return service.refund_share(cleaned(spark, data_dir), PERIOD_PEAK, decimals=2)


def refund_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund answer percentages for all, peak and off-peak journeys."""
    return service.refund_share_by_period(cleaned(spark, data_dir), decimals=2)


def refunds_by_delay_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys, revenue and refund rate per band of delay minutes, empty bands kept."""
    return service.refunds_by_delay_group(cleaned(spark, data_dir))


def delay_reason_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys per delay reason and journey status, reasons ranked by frequency."""
    return service.delay_reason_by_status(cleaned(spark, data_dir))


def refund_rate_by_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rate per delay reason among journeys that were not on time."""
    return service.refund_rate_by_delay_reason(cleaned(spark, data_dir))


def station_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late journeys, mean delay and 90th-percentile delay per departure station."""
    return service.station_delay_minutes(cleaned(spark, data_dir))


def route_ontime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time journeys and rate per route and month of travel."""
    return service.route_ontime_trend(cleaned(spark, data_dir))


def price_by_refund_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per refund answer and journey status."""
    return service.price_by_refund_status(cleaned(spark, data_dir))


def price_by_refund_status_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per refund answer and journey status, peak-hour journeys."""
    return service.price_by_refund_status(cleaned(spark, data_dir), PERIOD_PEAK)


# -- data quality ---------------------------------------------------------------------


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Split distinct sale rows into a quarantine table (with failing field names) and a
    valid feed; both are written, and the quarantine table is returned."""
    path = out_path or new_folder(spark, "quarantine")
    flagged = quality.flag_invalid_rows(read_ticket_sales(spark, data_dir))
    outcome = F.when(F.size("bad_fields") > 0, F.lit("quarantine")).otherwise(F.lit("valid"))
    flagged = flagged.withColumn("outcome", outcome)
    flagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    written = spark.read.schema(flagged.schema).parquet(path)
    return quality.quarantine_rows(written.where(F.col("outcome") == "quarantine"))


def valid_sales(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The valid feed written by ``quarantine_invalid_rows`` at ``quarantine_path``."""
    written = spark.read.parquet(quarantine_path)
    return quality.valid_rows(written.where(F.col("outcome") == "valid").drop("outcome"))


def upload_validation_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per received file: rows, repeats, unparseable fields and reused ids; written."""
    path = out_path or new_folder(spark, "upload_validation")
    report = quality.upload_validation_report(read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir))
    return write_parquet(report, path)


def duplicate_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale records that appear more than once when identifiers are ignored."""
    return quality.duplicate_sales_report(read_ticket_sales(spark, data_dir))


def late_sales_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys by days between travel and the arrival of the file holding them."""
    return quality.late_sales_by_lag(read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir))


# -- current state --------------------------------------------------------------------


def latest_ticket_state(spark: SparkSession, data_dir: str, previous_state: str | None = None) -> DataFrame:
    """Merge every file into a current-state table keyed by transaction id and write it.

    When ``previous_state`` names an earlier state table, the files are merged into it,
    so the job can be re-run as new files arrive; the new state is written to a new
    folder and returned.
    """
    current = spark.read.parquet(previous_state) if previous_state and path_exists(spark, previous_state) else None
    incoming = state.with_received_at(read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir))
    merged = state.merge_latest(current, incoming)
    return write_parquet(merged, new_folder(spark, "ticket_state"))


def incremental_ingest_uploads(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Load the 'fields' files that a raw sales table doesn't have yet, and commit them together.

    Run twice: the second run finds every file committed and adds nothing.
    """
    path = table_path or new_folder(spark, "raw_sales")
    raw, files = read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir)
    state.incremental_ingest(raw, files, path)
    state.incremental_ingest(raw, files, path)
    return state.read_loaded(spark, path)


def _latest(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The latest version of every sale, with its identifiers and the sale ``fields`` that a report needs."""
    sales = read_ticket_sales(spark, data_dir).select(*ID_COLUMNS, *fields)
    return state.latest_ticket_state(sales, read_upload_files(spark, data_dir))


def refund_lag_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a journey and the file that first carries its refund request, per status."""
    return tickets.refund_lag_by_status(read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir))


def ticket_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every version of each sale with the time it held."""
    history = tickets.ticket_history(read_ticket_sales(spark, data_dir), read_upload_files(spark, data_dir))
    return write_parquet(history, out_path or new_folder(spark, "ticket_history"))


def train_runs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write passengers, revenue and outcome of every train run."""
    return write_parquet(tickets.train_runs(_latest(spark, data_dir, *tickets.TRAIN_FIELDS)), out_path or new_folder(spark, "train_runs"))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead each ticket type is bought, and at what mean price."""
    return tickets.booking_curve(cleaned(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Sales priced far from the usual fare of the same route and product."""
    sales = write_parquet(_latest(spark, data_dir, *tickets.FARE_GROUP, "price"), new_folder(spark, "ticket_state"))
    usual = write_parquet(tickets.usual_fares(sales), new_folder(spark, "usual_fares"))
    return tickets.fare_outliers(sales, usual, factor)


def harmonise_journeys(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the journey table with one spelling per station, ticket type and other category."""
    clean = clean_journeys(spark, data_dir)
    spellings = write_parquet(harmonise.changed_spellings(clean), new_folder(spark, "spellings"))
    return write_parquet(harmonise.harmonise_journeys(clean, spellings), out_path or new_folder(spark, "harmonised"))


def journeys_from_all_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one journey table from split rows and CSV text, each sale in its latest version."""
    sales = write_parquet(suite.latest_sales_of_all_files(spark, data_dir), new_folder(spark, "latest_sales"))
    return write_parquet(cleaning.clean_journeys(sales), out_path or new_folder(spark, "all_journeys"))


def forecast_station_demand(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Expected journeys per departure station for each of the next ``days`` days, to plan staff and trains."""
    daily = forecast.daily_journeys(harmonise_journeys(spark, data_dir))
    return forecast.forecast_station_demand(write_parquet(daily, new_folder(spark, "daily_journeys")), days)


def inherited_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each late train with the last one that left its station before, to see which delays were passed on."""
    return delays.inherited_delays(train_runs(spark, data_dir))


def connecting_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrival per day between all stations, changes allowed, to see which pairs no direct train serves."""
    return connections.connecting_trips(harmonise_journeys(spark, data_dir))


def reports_from_new_files(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Journeys and revenue per route, weekday and hour, brought up to date from files not counted yet.

    Without stored totals at ``table_path``, the first run takes half of the files and a second one the rest,
    so that no run holds the whole history.
    """
    path, raw = table_path or new_folder(spark, "journey_totals"), read_ticket_sales(spark, data_dir)
    if not path_exists(spark, path):
        files = raw.select("upload_id").distinct().count()
        journey_totals.add_new_files(raw, path, max_files=(files + 1) // 2)
    journey_totals.add_new_files(raw, path)
    return journey_totals.read_totals(spark, path)


def punctuality_changes(spark: SparkSession, data_dir: str, penalty: float = 25) -> DataFrame:
    """Periods of steady punctuality per route, to find the days on which something changed."""
    return punctuality.punctuality_changes(cleaned(spark, data_dir), penalty)


def station_typos(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Station names that look like misspellings, with the more common name to use instead."""
    uses = write_parquet(misspellings.name_uses(cleaned(spark, data_dir)), new_folder(spark, "station_names"))
    return misspellings.station_typos(uses, max_edits)


# -- sources and sinks ----------------------------------------------------------------


def ingest_csv_uploads(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse files that arrived as CSV text into raw sale rows, each file with its own header.

    All records are written once, partitioned by whether their field count matches the
    header: the matching ones form the raw sales table and the others the rejects
    (quarantine) table. The raw sales table is returned.
    """
    path = out_path or new_folder(spark, "csv_uploads")
    parsed = csv_text.parse_upload_records(read_upload_lines(spark, data_dir))
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return csv_text.accepted(spark.read.schema(parsed.schema).parquet(path))


def csv_upload_rejects(spark: SparkSession, ingest_path: str) -> DataFrame:
    """The rejects written by ``ingest_csv_uploads`` at ``ingest_path``."""
    return csv_text.rejected(spark.read.parquet(ingest_path))


def export_cleaned_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned journeys as a CSV folder with a header and return it read back as text."""
    path = out_path or new_folder(spark, "journeys_csv")
    clean = cleaning.clean_journeys(read_ticket_sales(spark, data_dir))
    export.write_journeys_csv(clean, path)
    return export.read_journeys_csv(spark, path, clean.columns)


def generate_journeys(spark: SparkSession, data_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """``n`` stand-in journeys, by default as many as the stored sales rows (none of them copied), or 400 without such a table."""
    if n is None:
        n = read_ticket_sales(spark, data_dir).count() if path_exists(spark, table_path(data_dir, "ticket_sales")) else 400
    return generate.generate_journeys(spark, n=n, seed=seed)


def load_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the user uploads, else the default-path files, else generated stand-in rows."""
    return suite.load_with_fallback(spark, data_dir)


def dashboard_report_suite(
    spark: SparkSession, data_dir: str, out_path: str | None = None, period: str = "all", top_n: int = 10
) -> DataFrame:
    """Load and clean all received sales once, then write every dashboard report and the export.

    ``period`` ('all', 'peak' or 'off-peak') and ``top_n`` are the choices that a dashboard user has.
    """
    return suite.run_report_suite(spark, data_dir, out_path or new_folder(spark, "dashboard"), period, top_n)


# -- streaming ------------------------------------------------------------------------


def _sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sale rows read as a stream of arriving files."""
    path = table_path(data_dir, "ticket_sales")
    return sales_stream.read_sales_stream(spark, path, spark.read.parquet(path).schema)


def _running(spark: SparkSession, data_dir: str, name: str, empty_schema: str) -> DataFrame:
    """Run one running report over the whole stream and return its latest snapshot."""
    folders = sales_stream.stream_folders(new_folder(spark, f"stream_{name}"))
    query = sales_stream.start_running_report(
        _sales_stream(spark, data_dir), sales_stream.RUNNING_REPORTS[name], folders["table"], folders["checkpoint"]
    )
    query.awaitTermination()
    return sales_stream.read_snapshot(spark, folders["table"], empty_schema)


def stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sale rows into a raw table, each row position once; returns the table."""
    folders = sales_stream.stream_folders(new_folder(spark, "stream_ingest"))
    stream = _sales_stream(spark, data_dir)
    sales_stream.start_ingest(stream, folders["table"], folders["checkpoint"]).awaitTermination()
    return spark.read.schema(stream.schema).parquet(folders["table"])


def stream_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running journeys per departure hour over sale files as they arrive."""
    return _running(spark, data_dir, "hour_counts", "departure_hour int, journeys bigint")


def stream_route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running journeys and revenue per route over sale files as they arrive."""
    snap = _running(
        spark,
        data_dir,
        "route_revenue",
        "departure_station string, arrival_destination string, journeys bigint, revenue_exact decimal(28,4)",
    )
    return sales_stream.finish_route_revenue(snap)


def stream_ontime_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running on-time counts per departure station over arriving sale files."""
    return _running(spark, data_dir, "ontime_by_departure", "departure_station string, total bigint, on_time bigint")


def stream_refund_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of refund answers over arriving sale files."""
    return _running(spark, data_dir, "refund_counts", "refund_request string, journeys bigint")


def stream_daily_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running journeys per travel day, late files counted toward their own day."""
    return _running(spark, data_dir, "daily_journeys", "journey_date date, journeys bigint")


def stream_clean_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale rows into the journey table as files stream in; returns the journey table."""
    base = new_folder(spark, "stream_clean")
    stream = _sales_stream(spark, data_dir)
    sales_stream.start_raw_feed(stream, child(base, "raw"), child(base, "checkpoint")).awaitTermination()
    return sales_stream.refresh_journeys(spark, child(base, "raw"), child(base, "journeys"), stream.schema)


def stream_ticket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcomes as sale files stream in, each sale in its newest version."""
    folders = sales_stream.stream_folders(new_folder(spark, "stream_outcomes"))
    stream, files = _sales_stream(spark, data_dir), read_upload_files(spark, data_dir)
    ticket_outcomes.start_ticket_outcomes(stream, files, folders["table"], folders["checkpoint"]).awaitTermination()
    return ticket_outcomes.read_ticket_outcomes(spark, folders["table"])
