"""Market-screening jobs over the ``home_values`` and ``rent_values`` wide panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import screener as S
from ..outputs import job_output, write_table
from ..sinks import write_csv_report, read_csv_report
from ..sources.panels import ISO_MONTHS, joined_panel, melt_panel, panel_ingest, read_panel_csv
from ..tables import read_table


def _panels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "home_values"), read_table(spark, folder, "rent_values")


def _home_long(spark: SparkSession, folder: str) -> DataFrame:
    return melt_panel(read_table(spark, folder, "home_values"))


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    home, rent = _panels(spark, folder)
    return joined_panel(home, rent)


def _joined_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.screener_features(_joined(spark, folder))


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Home panel melted to one row per region and month."""
    return melt_panel(read_table(spark, folder, "home_values"))


def ingest_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Both panels melted into one long, cleaned table tagged home/rent."""
    home, rent = _panels(spark, folder)
    return panel_ingest(home, rent)


def join_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Home panel with the matching rent value of each home region-month."""
    return _joined(spark, folder).select("region_id", "size_rank", "region_name", "region_type",
                                         "state_name", "date", "home_value", "rent_value")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """3-, 6- and 9-row trailing means of home value per region."""
    return S.moving_averages(_home_long(spark, folder)).select("region_id", "date", "ma_3m", "ma_6m", "ma_9m")


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of home value per region, gaps carried forward."""
    w = S.series_window([S.KEY], S.DATE)
    return _home_long(spark, folder).select("region_id", "date", S.pct_change("value", 1, w).alias("mom_pct"))


def yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-row change of home and rent values per region over the joined panel."""
    w = S.series_window([S.KEY], S.DATE)
    return _joined(spark, folder).select("region_id", "date", S.pct_change("home_value", 12, w).alias("yoy_pct"),
                                         S.pct_change("rent_value", 12, w).alias("rent_yoy_pct"))


def acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the monthly change from the previous row, per region."""
    w = S.series_window([S.KEY], S.DATE)
    df = _home_long(spark, folder).withColumn("mom_pct", S.pct_change("value", 1, w))
    return df.select("region_id", "date", S.series_diff("mom_pct", w).alias("acceleration"))


def crossover_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Moving-average crossover and stack flags per region and month."""
    df = S.ma_crossover_flags(S.moving_averages(_home_long(spark, folder)))
    return df.select("region_id", "date", "ma_3_above_6", "ma_6_above_9", "bullish_3_6_cross",
                     "bullish_3_6_9_stack")


def stack_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the 3-, 6- and 9-row averages are stacked upward."""
    return S.momentum_features(_home_long(spark, folder)).select("region_id", "date", "bullish_ma_stack")


def recovery_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Positive change and acceleration with the short average above the medium one."""
    return S.momentum_features(_home_long(spark, folder)).select("region_id", "date", "recovery_signal")


def pickup_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Early-pickup flag per region and month of the joined panel."""
    return _joined_features(spark, folder).select("region_id", "date", "early_pickup_signal")


def rent_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Annual rent over home value for every home region-month."""
    return _joined(spark, folder).select("region_id", "date", S.gross_rent_yield().alias("gross_rent_yield"))


def momentum_features(spark: SparkSession, folder: str) -> DataFrame:
    """Price averages, changes, acceleration and trend flags per region and month."""
    return S.momentum_features(_home_long(spark, folder)).select(
        "region_id", "date", "value", "ma_3m", "ma_6m", "ma_9m", "mom_pct", "acceleration",
        "mom_pct_3m_avg", "acceleration_3m_avg", "yoy_pct", "bullish_ma_stack", "recovery_signal",
        "bullish_3_6_cross")


def rent_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rent change and gross yield per home region and month."""
    return S.rent_features(_joined(spark, folder)).select(
        "region_id", "date", "home_value", "rent_value", "rent_mom_pct", "rent_yoy_pct", "gross_rent_yield")


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    home, rent = _panels(spark, folder)
    joined, as_of = S.prepare_panels(home, rent, months=1)
    return S.latest_snapshot(S.screener_features(joined), as_of)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each ranked region's last-month row of the joined panel."""
    return _snapshot(spark, folder).select("region_id", "region_name", "state_name", "date",
                                           "home_value", "rent_value")


def snapshot_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The five percentile ranks of the snapshot metrics."""
    return S.ranked_snapshot(_snapshot(spark, folder)).select(
        "region_id", "velocity_rank", "acceleration_rank", "yoy_rank", "rent_growth_rank", "gross_yield_rank")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_snapshot(_snapshot(spark, folder))


def momentum_score(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("region_id", "momentum_score")


def investment_score(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("region_id", "investment_score")


def pickup_score(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("region_id", "pickup_score")


def screen_markets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full screener report, best pickup score first.

    The report is written as a Parquet table at ``out``, where it replaces an earlier one, and
    the written table is returned.
    """
    report = write_table(S.market_screener(*_panels(spark, folder)), out or job_output(spark, folder, "market_report"))
    return report.orderBy(*S.report_order())


def screen_panel_files(spark: SparkSession, home: str, rent: str, out: str, months: str = ISO_MONTHS) -> DataFrame:
    """Screen two wide CSV panels as vendors publish them and write the report as CSV at ``out``.

    ``months`` matches the headings of month columns. Returns the report read back, best first.
    """
    report = S.market_screener(read_panel_csv(spark, home), read_panel_csv(spark, rent), pattern=months)
    write_csv_report(report, out)
    return read_csv_report(spark, out, report.schema).orderBy(*S.report_order())


def top_markets(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    home, rent = _panels(spark, folder)
    return S.rank_top_n(S.market_screener(home, rent), n)


def export_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report as headed CSV files at ``out``, replacing earlier ones, and return the rows read back."""
    home, rent = _panels(spark, folder)
    report = S.market_screener(home, rent)
    path = out or job_output(spark, folder, "market_report_csv")
    write_csv_report(report, path)
    back = read_csv_report(spark, path, report.schema)
    return back.select("region_id", "region_name", "state_name", "date", "pickup_score",
                       "investment_score", "momentum_score", "early_pickup_signal")


def history_backtest(spark: SparkSession, folder: str, months: int = 24) -> DataFrame:
    home, rent = _panels(spark, folder)
    return S.market_history_backtest(home, rent, months)


def signal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's growth of markets with and without each of the screener's signals."""
    return S.signal_outcomes(*_panels(spark, folder))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    home, rent = _panels(spark, folder)
    return S.state_market_summary(S.market_screener(home, rent))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    home, rent = _panels(spark, folder)
    return S.panel_coverage(home, "home").unionByName(S.panel_coverage(rent, "rent"))
