"""Jobs for weather archives and forecasts."""

from tallyloom.plans.weather.archive import weather_archive_merge, weather_days_load
from tallyloom.plans.weather.backtest import running_verdict_backtest
from tallyloom.plans.weather.forecasts import (
    approx_forecast_profile,
    forecast_error_by_lead,
    location_weather_describe,
    measure_summary_flow,
    running_day_labels,
)
from tallyloom.plans.weather.running_model import (
    weather_forecast_scoring,
    weather_model_training,
)

__all__ = [
    "approx_forecast_profile",
    "forecast_error_by_lead",
    "location_weather_describe",
    "measure_summary_flow",
    "running_day_labels",
    "running_verdict_backtest",
    "weather_archive_merge",
    "weather_days_load",
    "weather_forecast_scoring",
    "weather_model_training",
]
