"""Every query as a function of ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``. Each function reads the
tables it needs and returns the query's DataFrame; queries that publish tables write them
under a new folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.spread import in_order
from cellflow.operators import (
    analytics,
    approx,
    daily,
    distances,
    hourly,
    location,
    movement,
    presence,
    profiles,
    quality,
    sampling,
    spend,
    synth,
)
from cellflow.plans import jobs
from cellflow.sources import checked as _checked
from cellflow.sources import publish as _publish
from cellflow.sources import reference as _reference
from cellflow.sources.storage import run_folder
from cellflow.sources.tables import read_table, table_path

RUN_DATE = _dt.date(2024, 3, 10)


def time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Pings with their UTC hour bucket and calendar date."""
    return hourly.time_buckets(read_table(spark, root, "pings"))


def cashless_with_tower(spark: SparkSession, root: str) -> DataFrame:
    """Payments with the tower of their register, unknown registers kept."""
    return hourly.cashless_with_tower(read_table(spark, root, "cashless"), read_table(spark, root, "registers"))


def _written_hourly(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish an hourly table sorted by (date, hour, key), NULLs first, and read it back."""
    out = run_folder(spark, name)
    _publish.publish(df, out, sort_by=jobs.sink_order(hourly.HOURLY_TABLE_KEYS[name]))
    return _publish.read_back(spark, out)


def pings_by_hour_tower(spark: SparkSession, root: str) -> DataFrame:
    """Ping count and distinct subscribers per tower and hour, written in key order."""
    pings = read_table(spark, root, "pings")
    return _written_hourly(spark, "pings_by_hour_tower", hourly.pings_by_hour_tower(pings, deal=in_order(pings)))


def cashless_by_hour_register(spark: SparkSession, root: str) -> DataFrame:
    """Payment statistics per register and hour, written in key order."""
    cashless = read_table(spark, root, "cashless")
    return _written_hourly(spark, "cashless_by_hour_register", hourly.cashless_by_hour_register(cashless, deal=in_order(cashless)))


def cashless_by_hour_tower(spark: SparkSession, root: str) -> DataFrame:
    """Spend around each tower per hour through the register dictionary, written in key order."""
    cashless, registers = _t(spark, root, "cashless", "registers")
    return _written_hourly(spark, "cashless_by_hour_tower",
                           hourly.cashless_by_hour_tower(cashless, registers, deal=in_order(cashless)))


def cashless_by_hour_msisdn(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and money per subscriber and hour, written in key order."""
    cashless = read_table(spark, root, "cashless")
    return _written_hourly(spark, "cashless_by_hour_msisdn", hourly.cashless_by_hour_msisdn(cashless, deal=in_order(cashless)))


# ---------------------------------------------------------------------------------------------
# Checked loads and reference lists
# ---------------------------------------------------------------------------------------------



def _t(spark, root, *names):
    out = tuple(read_table(spark, root, n) for n in names)
    return out if len(out) > 1 else out[0]


def load_pings_checked(spark: SparkSession, root: str) -> DataFrame:
    """Pings with their four required columns, failing on a missing or mistyped one."""
    return _checked.checked(_t(spark, root, "pings"), "pings")


def load_cashless_checked(spark: SparkSession, root: str) -> DataFrame:
    """Payments with their five required columns, failing on a missing or mistyped one."""
    return _checked.checked(_t(spark, root, "cashless"), "cashless")


def load_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the three reference lists after checking their key columns and non-emptiness."""
    return _reference.reference_sizes(*_t(spark, root, "msisdns", "towers", "registers"))


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Found type and verdict for every required column of every input table."""
    tables = {n: read_table(spark, root, n) for n in _checked.REQUIRED_COLUMNS}
    return spark.createDataFrame(_checked.schema_report(tables), _checked.SCHEMA_REPORT_SCHEMA)


def stage_reference(spark: SparkSession, root: str) -> str:
    """Publish the three reference lists as committed folders in a new run folder; returns it."""
    ref_root = run_folder(spark, "reference")
    jobs.publish_reference(ref_root, *_t(spark, root, "msisdns", "towers", "registers"))
    return ref_root


def reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Commit marker and row count verdict of each reference list, staged as committed folders."""
    return _reference.reference_check(spark, stage_reference(spark, root))


# ---------------------------------------------------------------------------------------------
# Quality audits
# ---------------------------------------------------------------------------------------------

def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing a key or the event time in pings, payments and payments with towers."""
    return quality.null_audit(*_t(spark, root, "pings", "cashless", "registers"))


def _published_hourly(spark: SparkSession, root: str, show: bool = False) -> tuple[str, DataFrame]:
    out = run_folder(spark, "hourly")
    summary = jobs.hourly_aggregates_job(spark, table_path(root, "pings"), table_path(root, "cashless"),
                                         _t(spark, root, "registers"), out, show=show)
    return out, summary


def output_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the four hourly tables, read back from where they were written."""
    return _published_hourly(spark, root)[1]


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of the flagship tower table in key order."""
    return quality.preview(cashless_by_hour_tower(spark, root), ["date", "hour", "cell_tower_id"])


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish pings then payments at one path; the path reads back as exactly the payments."""
    path = run_folder(spark, "roundtrip")
    _publish.publish(_t(spark, root, "pings"), path)
    return _publish.roundtrip(_t(spark, root, "cashless"), path)


def dedupe_pings(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct ping_id."""
    return quality.dedupe(_t(spark, root, "pings"), "ping_id")


def dedupe_cashless(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct log_id."""
    return quality.dedupe(_t(spark, root, "cashless"), "log_id")


def _quarantine(spark, name, clean, bad):
    out = run_folder(spark, f"quarantine-{name}")
    _publish.publish(clean, f"{out}/clean")
    _publish.publish(bad, f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


def quarantine_pings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined pings with their reason; clean and quarantined rows written as two tables."""
    clean, bad = quality.quarantine_pings(*_t(spark, root, "pings", "towers"))
    return _quarantine(spark, "pings", clean, bad)


def quarantine_cashless(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined payments with their reason; clean and quarantined rows written as two tables."""
    clean, bad = quality.quarantine_cashless(*_t(spark, root, "cashless", "registers"))
    return _quarantine(spark, "cashless", clean, bad)


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling foreign keys for each of the five references between tables."""
    return quality.orphan_keys_report(*_t(spark, root, "pings", "cashless", "registers", "msisdns", "towers"))


def register_tower_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registers that the dictionary places under more than one tower."""
    return quality.register_tower_conflicts(_t(spark, root, "registers"))


def dimension_repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and repeated rows of each reference list."""
    return quality.dimension_repeats_report(*_t(spark, root, "msisdns", "towers", "registers"))


def late_pings_report(spark: SparkSession, root: str) -> DataFrame:
    """Pings stored more than an hour after a later event had already been stored."""
    return quality.late_rows(_t(spark, root, "pings"), "ping_id", 3600)


def amount_range_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL, refund, zero, small, large and sub-cent payment amounts."""
    return quality.amount_range_audit(_t(spark, root, "cashless"))


def amount_mixture_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, extremes and large and negative shares of payment amounts."""
    return quality.amount_mixture_profile(_t(spark, root, "cashless"))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of pings and of payments in each UTC hour of day."""
    return quality.hour_of_day_profile(*_t(spark, root, "pings", "cashless"))


def totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payment counts and totals of the register, tower and subscriber tables side by side."""
    cashless, registers = _t(spark, root, "cashless", "registers")
    return quality.totals_reconciliation(
        hourly.cashless_by_hour_register(cashless),
        hourly.cashless_by_hour_tower(cashless, registers),
        hourly.cashless_by_hour_msisdn(cashless),
    )


def output_invariants_check(spark: SparkSession, root: str) -> DataFrame:
    """Row totals and money-statistic order of the written hourly tables."""
    out, _ = _published_hourly(spark, root)
    pings, cashless, registers = _t(spark, root, "pings", "cashless", "registers")
    tables = {n: spark.read.parquet(f"{out}/{n}") for n in jobs.HOURLY_TABLES}
    sources = {
        "pings_by_hour_tower": pings,
        "cashless_by_hour_register": cashless,
        "cashless_by_hour_tower": hourly.cashless_with_tower(cashless, registers),
        "cashless_by_hour_msisdn": cashless,
    }
    return quality.output_invariants(tables, sources)


# ---------------------------------------------------------------------------------------------
# Daily, network and analytic tables
# ---------------------------------------------------------------------------------------------

def pings_by_day_tower(spark: SparkSession, root: str) -> DataFrame:
    """Daily pings, distinct subscribers and active hours per tower."""
    return daily.pings_by_day_tower(_t(spark, root, "pings"))


def cashless_by_day_tower(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per tower through the register dictionary."""
    return daily.cashless_by_day_tower(*_t(spark, root, "cashless", "registers"))


def cashless_by_day_register(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and money statistics per register."""
    return daily.cashless_by_day_register(_t(spark, root, "cashless"))


def network_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide pings, payments, subscribers and spend per hour."""
    return daily.network_hourly_totals(*_t(spark, root, "pings", "cashless"))


def top_towers_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest towers in every hour."""
    return analytics.top_towers_per_hour(_t(spark, root, "pings"))


def top_spenders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten subscribers with the highest net spend each day."""
    return analytics.top_spenders_per_day(_t(spark, root, "cashless"))


def peak_hour_per_tower(spark: SparkSession, root: str) -> DataFrame:
    """Each tower's busiest hour of day over the span."""
    return analytics.peak_hour_per_tower(_t(spark, root, "pings"))


def subscriber_home_tower(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's most frequent tower between midnight and six."""
    return analytics.subscriber_home_tower(_t(spark, root, "pings"))


def subscriber_daily_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per subscriber and day: pings, towers, payments and net spend."""
    return analytics.subscriber_daily_footprint(*_t(spark, root, "pings", "cashless"))


def tower_activity_vs_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per tower and hour: presence, spend, and pinging subscribers who paid there."""
    return analytics.tower_activity_vs_spend(*_t(spark, root, "pings", "cashless", "registers"))


def register_spend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Register-hours spending more than three deviations above the register's usual hour."""
    return analytics.register_spend_anomalies(_t(spark, root, "cashless"))


def exact_percentiles_by_hour_tower(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 95th percentile of amount per tower and hour."""
    return analytics.exact_percentiles_by_hour_tower(*_t(spark, root, "cashless", "registers"))


def cumulative_spend_by_tower_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per tower with its running total."""
    return analytics.cumulative_spend_by_tower_day(*_t(spark, root, "cashless", "registers"))


def approx_distinct_msisdns_by_tower_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct subscribers per tower and hour."""
    return approx.approx_distinct_msisdns_by_tower_hour(_t(spark, root, "pings"))


def approx_daily_unique_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active, pinging and paying subscribers per day."""
    return approx.approx_daily_unique_subscribers(*_t(spark, root, "pings", "cashless"))


def approx_amount_quantiles_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily quantiles of payment amounts."""
    return approx.approx_amount_quantiles_by_day(_t(spark, root, "cashless"))


def tower_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Towers grouped into four traffic types by their 24-hour ping profile."""
    return profiles.tower_profile_clusters(_t(spark, root, "pings"))


def hourly_ping_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly ping forecast per tower from the preceding week."""
    return profiles.hourly_ping_forecast(_t(spark, root, "pings"))


def tower_handovers(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: subscribers' moves from one tower to another."""
    return movement.tower_handovers(_t(spark, root, "pings"))


def subscriber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stays of subscribers at towers, split by gaps of more than 30 minutes."""
    return movement.subscriber_sessions(_t(spark, root, "pings"))


def commuter_flows(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per pair of home and work tower."""
    return movement.commuter_flows(_t(spark, root, "pings"))


def subscriber_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new subscribers who are active on later days."""
    return movement.subscriber_retention(*_t(spark, root, "pings", "cashless"))


def register_hour_of_week_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each register's payments in each hour of the week."""
    return movement.register_hour_of_week_profile(_t(spark, root, "cashless"))


def tower_spend_per_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend at a tower's registers per subscriber seen there."""
    return movement.tower_spend_per_visitor(*_t(spark, root, "pings", "cashless", "registers"))


def payment_location_check(spark: SparkSession, root: str) -> DataFrame:
    """Per payment: the tower that last saw the payer, and whether the register stands there."""
    return location.payment_location_check(*_t(spark, root, "cashless", "pings", "registers"))


def complete_register_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The register dictionary with one tower per register, written as a table that the hourly jobs can read."""
    fixed = location.complete_register_dictionary(*_t(spark, root, "registers", "cashless", "pings", "towers"))
    return _publish.roundtrip(fixed, f"{run_folder(spark, 'dictionary')}/registers")


def tower_silent_spells(spark: SparkSession, root: str) -> DataFrame:
    """Spells of more than twelve hours in which a tower saw no handset."""
    return presence.tower_silent_spells(*_t(spark, root, "towers", "pings"))


def tower_peak_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per tower and day: the most subscribers present at one moment."""
    return presence.tower_peak_presence(_t(spark, root, "pings"))


def rolling_tower_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate subscribers that each tower reached in the week up to each date, from written daily sketches."""
    sketches = presence.daily_reach_sketches(_t(spark, root, "pings"))
    return presence.rolling_tower_reach(_publish.roundtrip(sketches, f"{run_folder(spark, 'reach')}/daily"))


def spend_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Spend by tower, by register and in total in one table."""
    return spend.spend_subtotals(*_t(spark, root, "cashless", "registers"))


def register_spend_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a register's level of daily spend changed for good."""
    return spend.register_spend_shifts(_t(spark, root, "cashless"))


def subscriber_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per subscriber and day: distance travelled between towers, and the farthest from home."""
    return distances.subscriber_daily_distance(*_t(spark, root, "pings", "tower_sites"))


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Handsets seen at two towers too far apart for the time between."""
    return distances.impossible_travel(*_t(spark, root, "pings", "tower_sites"))


def tower_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The six nearest other towers of each tower."""
    return distances.tower_neighbours(*_t(spark, root, "towers", "tower_sites"))


# ---------------------------------------------------------------------------------------------
# Sampling and generation
# ---------------------------------------------------------------------------------------------

def dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers numbered 0..n-1 in key order."""
    return sampling.dense_index(_t(spark, root, "msisdns"), "msisdn")


def uniform_pick(spark: SparkSession, root: str, n: int = 20_000, seed: int = 44) -> DataFrame:
    """Each of ``n`` ids given one subscriber, uniformly over the list's rows."""
    msisdns = _t(spark, root, "msisdns")
    idx = sampling.dense_index(msisdns, "msisdn")
    return sampling.uniform_pick(sampling.draw_ids(spark, n), idx, msisdns.count(), seed, "msisdn")


def weight_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each tower's slice of the running total weight."""
    towers = _t(spark, root, "towers")
    return sampling.weight_bounds(towers.select("cell_tower_id", "weight"), "cell_tower_id")[0]


def weighted_join(spark: SparkSession, root: str, n: int = 20_000, seed: int = 61) -> DataFrame:
    """Draws matched to the tower whose weight slice holds them."""
    bounds, total = sampling.weight_bounds(_t(spark, root, "towers").select("cell_tower_id", "weight"), "cell_tower_id")
    draws = sampling.draw_ids(spark, n).withColumn("_rnd", sampling.md5_uniform(seed, F.col("id")) * F.lit(total))
    return sampling.weighted_join(draws, bounds, ["cell_tower_id"], total)


def weighted_tower_sample(spark: SparkSession, root: str, n: int = 100_000, seed: int = 61) -> DataFrame:
    """How often each tower is drawn in ``n`` draws proportional to weight."""
    return sampling.weighted_sample_counts(_t(spark, root, "towers"), n, seed)


def sample_pings_fraction(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 71) -> DataFrame:
    """A reproducible 1% sample of pings, copies of an event kept or dropped together."""
    return sampling.hash_sample(_t(spark, root, "pings"), "ping_id", fraction, seed)


def generate_pings(spark: SparkSession, root: str, n: int = 500_000) -> DataFrame:
    """One day of synthetic pings from the subscriber and tower lists."""
    return synth.generate_pings(spark, *_t(spark, root, "msisdns", "towers"), RUN_DATE, n)


def generate_pings_weighted(spark: SparkSession, root: str, n: int = 500_000) -> DataFrame:
    """One day of synthetic pings whose towers follow the towers' weights."""
    return synth.generate_pings(spark, *_t(spark, root, "msisdns", "towers"), RUN_DATE, n, weighted_towers=True)


def generate_cashless(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """One day of synthetic payments from the subscriber and register lists."""
    return synth.generate_cashless(spark, *_t(spark, root, "msisdns", "registers"), RUN_DATE, n)


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def generate_mock_events(spark: SparkSession, root: str) -> DataFrame:
    """The generator job: one day of pings and payments written and audited."""
    out = run_folder(spark, "generated")
    return jobs.generate_mock_events(spark, *_t(spark, root, "msisdns", "towers", "registers"),
                                     f"{out}/pings", f"{out}/cashless", RUN_DATE, show=True)


def hourly_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    """The processing job: the four hourly tables written and previewed, with their row counts."""
    return _published_hourly(spark, root, show=True)[1]


def daily_mock_etl(spark: SparkSession, root: str) -> DataFrame:
    """The daily run: reference check, one generated day, the four hourly tables."""
    ref_root = stage_reference(spark, root)
    return jobs.daily_mock_etl(spark, ref_root, run_folder(spark, "daily"), RUN_DATE)


def delivered_events_etl(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for delivered events: clean and quarantined rows and the hourly tables written, with their row counts."""
    return jobs.delivered_events_etl(spark, *_t(spark, root, "pings", "cashless", "towers", "registers"), run_folder(spark, "delivered"))


def etl_rerun_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A daily run stopped after generation and in the middle of processing, then run again whole."""
    ref_root = stage_reference(spark, root)
    out = run_folder(spark, "daily")
    jobs.daily_mock_etl(spark, ref_root, out, RUN_DATE, stop_after="generate")
    jobs.daily_mock_etl(spark, ref_root, out, RUN_DATE, stop_after="pings_by_hour_tower")
    return jobs.daily_mock_etl(spark, ref_root, out, RUN_DATE)


def date_partitioned_processing(spark: SparkSession, root: str) -> DataFrame:
    """The four hourly tables rebuilt for one date, other date partitions kept."""
    out = run_folder(spark, "by-date")
    pings, cashless, registers = _t(spark, root, "pings", "cashless", "registers")
    jobs.date_partitioned_processing(spark, pings, cashless, registers, out, RUN_DATE - _dt.timedelta(days=1))
    return jobs.date_partitioned_processing(spark, pings, cashless, registers, out, RUN_DATE)


def multi_day_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Generation and hourly processing for three dates, one partition per date."""
    return jobs.multi_day_backfill(spark, *_t(spark, root, "msisdns", "towers", "registers"),
                                   run_folder(spark, "backfill"), RUN_DATE, RUN_DATE + _dt.timedelta(days=2))


def incremental_hourly_refresh(spark: SparkSession, root: str, split: float = 0.9) -> DataFrame:
    """The hourly tower table built from the first 90% of pings, then updated with the rest."""
    state = run_folder(spark, "incremental")
    positioned = jobs.storage_position(_t(spark, root, "pings"))
    n = positioned.count()
    cut = int(n * split)
    earlier = positioned.where(F.col("_pos") < cut).drop("_pos")
    batch = positioned.where(F.col("_pos") >= cut).drop("_pos")
    jobs.fold_ping_batch(spark, state, earlier, "initial")
    return jobs.fold_ping_batch(spark, state, batch, "next")
