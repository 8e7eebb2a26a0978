"""Forecast sales from stock movements."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import literal, aliased_columns, total
from tillstream.learning.customers import CUTOFF, HORIZON_DAYS
from tillstream.model import INVENTORY
from tillstream.plans.entities import deduplicate_movements
from tillstream.session import materialize
from tillstream.sources.tables import Tables

_TRAINING_WEEKS = 10
_HALF_LIVES_IN_WEEKS = (1, 2, 4, 8, 16)


def _smoothed_weekly_sales(half_life: int, weeks: range) -> str:
    """Return SQL for the exponentially weighted mean of `weekly` sales over `weeks`, with `half_life` in weeks."""
    weights = {week: 0.5 ** ((weeks[-1] - week) / half_life) for week in weeks}
    terms = (
        f"{weight / sum(weights.values())!r}D * weekly[{week}]"
        for week, weight in weights.items()
    )
    return f"({' + '.join(terms)})"


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each product's daily sales for the two weeks from `cutoff`, using the previous ten weeks.

    A forecast is the product's exponentially smoothed weekly sales, distributed by the day-of-week seasonality
    of all products. The half-life is selected by holding out the last two training weeks for validation.
    """
    start = cutoff - timedelta(weeks=_TRAINING_WEEKS)
    end = cutoff + timedelta(days=HORIZON_DAYS)
    training_days = 7 * _TRAINING_WEEKS
    sales = (
        deduplicate_movements(Tables(spark, data_dir).read(INVENTORY, start, end))
        .filter("reason = 'sale' AND quantity_change < 0 AND product_id IS NOT NULL")
        .groupBy(
            "product_id",
            *aliased_columns(offset=f"datediff(timestamp, {literal(start)})"),
        )
        .agg(*aliased_columns(units="-sum(quantity_change)"))
    )

    def sum_units_array(conditions: list[str]) -> str:
        return f"array({', '.join(total('units', where=condition) for condition in conditions)})"

    products = materialize(
        sales.groupBy("product_id")
        .agg(
            *aliased_columns(
                learned=total("units", where=f"offset < {training_days}"),
                weekly=sum_units_array(
                    [f"offset DIV 7 = {week}" for week in range(_TRAINING_WEEKS)]
                ),
                by_weekday=sum_units_array(
                    [
                        f"offset < {training_days} AND pmod(offset, 7) = {day}"
                        for day in range(7)
                    ]
                ),
                actual=sum_units_array(
                    [
                        f"offset = {training_days + days_ahead}"
                        for days_ahead in range(HORIZON_DAYS)
                    ]
                ),
            )
        )
        .filter("learned > 0")
    )

    fit_weeks = range(_TRAINING_WEEKS - 2)
    holdout_mean = (
        f"(weekly[{_TRAINING_WEEKS - 2}] + weekly[{_TRAINING_WEEKS - 1}]) / 2"
    )
    errors = (
        total(
            f"pow({_smoothed_weekly_sales(half_life, fit_weeks)} - {holdout_mean}, 2) / (1 + learned / {training_days})"
        )
        for half_life in _HALF_LIVES_IN_WEEKS
    )
    weekday_totals = (total(f"by_weekday[{day}]") for day in range(7))
    stats = products.agg(
        *aliased_columns(
            errors=f"array({', '.join(errors)})",
            weekdays=f"array({', '.join(weekday_totals)})",
        )
    ).first()
    _, half_life = min(zip(stats.errors, _HALF_LIVES_IN_WEEKS, strict=True))
    weekday_shares = ", ".join(
        f"{(units + 1) / (sum(stats.weekdays) + 7)!r}D" for units in stats.weekdays
    )

    level = _smoothed_weekly_sales(half_life, range(_TRAINING_WEEKS))
    product_days = products.selectExpr(
        "product_id", f"{level} AS level", "posexplode(actual) AS (ahead, actual_units)"
    )
    return product_days.selectExpr(
        "product_id",
        f"date_add({literal(cutoff)}, ahead) AS day",
        "actual_units",
        f"level * array({weekday_shares})[pmod(ahead, 7)] AS forecast_units",
    )
