"""Market weather and demand analyses. Each query reads only the years it reports on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.operators import analysis, events, forecasts, regional
from thermoload.plans import layers
from thermoload.sources.landing import read_landed


def _load_analysis_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.weather_with_demand(spark, data_dir, analysis.ANALYSIS_START)


def temp_demand_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's demand with temperature and degree days."""
    return analysis.demand_correlations(_load_analysis_days(spark, data_dir))


def temp_demand_corr_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by the correlation between temperature and demand."""
    return analysis.rank_regions_by_correlation(_load_analysis_days(spark, data_dir))


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 recent market days by demand, with their temperature category."""
    return analysis.peak_days(_load_analysis_days(spark, data_dir))


def peak_demand_days_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 market days by demand over the full history."""
    return analysis.get_peak_demand_days(layers.weather_with_demand(spark, data_dir))


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, temperature and degree days by market and quarter."""
    return analysis.quarterly_demand(
        layers.weather_with_demand(spark, data_dir, analysis.SEASONS_START)
    )


def heating_cooling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's heating and cooling degree-day shares and mean demand."""
    start = analysis.ANALYSIS_START
    year_df = layers.weather_with_demand(
        spark, data_dir, start, start.replace(month=12, day=31)
    )
    return analysis.heating_cooling_mix(year_df, start.year)


def heating_share_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by heating degree-day share, highest first."""
    degree_day_mix = heating_cooling_mix(spark, data_dir)
    return degree_day_mix.select("region", "annual_hdd", "annual_cdd", "pct_heating")


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's demand change per degree of day-over-day temperature change."""
    return analysis.weather_sensitivity(_load_analysis_days(spark, data_dir))


def extreme_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's demand on extremely cold, extremely hot and normal days."""
    return analysis.extreme_weather_impact(_load_analysis_days(spark, data_dir))


def precipitation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and temperature by market and precipitation level."""
    return analysis.precipitation_impact(_load_analysis_days(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's weather and demand across years."""
    return analysis.yearly_comparison(layers.weather_with_demand(spark, data_dir))


def regional_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's demand per heating degree day and per cooling degree day."""
    return analysis.demand_per_degree_day(_load_analysis_days(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weather, lag, rolling mean and calendar features for training demand models."""
    return analysis.forecast_features(_load_analysis_days(spark, data_dir))


def forecast_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic feature set: temperature, degree days, recent demand, weekday and month."""
    return analysis.basic_forecast_features(_load_analysis_days(spark, data_dir))


def extreme_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and cold snaps, with the increase in demand over the preceding week."""
    return events.find_extreme_events(layers.market_days(spark, data_dir))


def lagged_weather_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's demand with weather at lags of up to a week."""
    return events.lagged_correlations(layers.market_days(spark, data_dir))


def gas_price_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's daily degree days and demand with the gas price as of that date."""
    prices = read_landed(spark, data_dir, "gas_prices")
    return events.with_gas_prices(layers.market_days(spark, data_dir), prices)


def gridded_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market temperature and degree days weighted by area rather than by station."""
    return regional.gridded_degree_days(layers.clean_weather(spark, data_dir))


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast errors by market and lead time."""
    valid_df = forecasts.filter_valid_forecasts(
        read_landed(spark, data_dir, "weather_forecasts")
    )
    return forecasts.forecast_errors(valid_df, layers.clean_weather(spark, data_dir))
