"""Business rule settings shared by all jobs."""

from dataclasses import dataclass, fields

# Labels used in the published reports.
REVIEW_LABEL = "REVISAR"
WAREHOUSE_PREFIX = "Almacén "
HISTORY_KIND = "historico"
FORECAST_KIND = "forecast"

# Cap windows at ten years to bound the size of each product's series.
MAX_WEEKS = 520


@dataclass(frozen=True)
class Settings:
    """Thresholds and window lengths.

    A lookback counts the weeks before the latest one, so a lookback of 24 spans 25 weeks.

    Attributes:
        rotation_lookback: Lookback used to compute a product's class and weekly average.
        class_a_weeks: Minimum active weeks (weeks with a sale) in that window for class A.
        class_b_weeks: Minimum active weeks for class B.
        class_c_weeks: Minimum active weeks for class C. Products with fewer are class D.
        min_stock: A product counts as in stock only above this quantity.
        short_lead_days: Lead times at or below this threshold are implausible and are replaced.
        default_lead_days: Replacement value for implausibly short lead times.
        max_lead_days: Products with a longer lead time are rejected from the master.
        forecast_lookback: Lookback for the history passed to the forecasting models.
        chart_lookback: Lookback for the history shown in the forecast chart.
        holdout_weeks: Weeks at the end of a series held out to score the models.
        min_training_weeks: Minimum weeks before the holdout required to forecast a series.
        horizon: Number of weeks to forecast.
        average_weeks: Window size of the moving average.
        smoothing_span: Span used for exponential smoothing.
        season_weeks: Length of the seasonal cycle.
        legacy: Reproduce two bugs in the original reports: a week key that mixes calendar
            year and ISO week, and a rotation report whose weekly average column contains
            the number of active weeks.
    """

    rotation_lookback: int = 24
    class_a_weeks: int = 11
    class_b_weeks: int = 5
    class_c_weeks: int = 2
    min_stock: float = 0.5
    short_lead_days: float = 10.0
    default_lead_days: float = 11.0
    max_lead_days: float = 365.0
    forecast_lookback: int = 78
    chart_lookback: int = 13
    holdout_weeks: int = 8
    min_training_weeks: int = 10
    horizon: int = 4
    average_weeks: int = 4
    smoothing_span: int = 8
    season_weeks: int = 13
    legacy: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.type is int and not 1 <= getattr(self, field.name) <= MAX_WEEKS:
                raise ValueError(f"{field.name} must lie between 1 and {MAX_WEEKS}")
        if not self.class_c_weeks <= self.class_b_weeks <= self.class_a_weeks:
            raise ValueError("A better class cannot need fewer weeks than a worse one")

    @property
    def min_series_weeks(self) -> int:
        """The minimum series length, in weeks, required for backtesting."""
        return self.min_training_weeks + self.holdout_weeks

    @property
    def smoothing_weight(self) -> float:
        """The exponential smoothing factor (alpha) derived from ``smoothing_span``."""
        return 2 / (self.smoothing_span + 1)


DEFAULTS = Settings()
