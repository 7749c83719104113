"""Date window settings for a daily run."""

from dataclasses import dataclass
from datetime import date, timedelta

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own date.
DEFAULT_RUN_DATE = date(2024, 4, 3)


@dataclass(frozen=True)
class RunWindow:
    """A run's report window and the preceding warm-up period needed to compute returns and volatility."""

    run_date: date
    lookback_days: int = 30
    warmup_days: int = 10
    include_run_date_bar: bool = False

    @property
    def start(self) -> date:
        """The first date of the report window."""
        return self.run_date - timedelta(days=self.lookback_days)

    @property
    def warmup_start(self) -> date:
        """The earliest price bar date to read."""
        return self.start - timedelta(days=self.warmup_days)

    @property
    def last_bar_date(self) -> date:
        """The latest price bar date to read. The run date's trading session is normally still open."""
        return (
            self.run_date
            if self.include_run_date_bar
            else self.run_date - timedelta(days=1)
        )

    @property
    def next_day(self) -> date:
        """The day after the run date, used as the exclusive upper bound on fetch time."""
        return self.run_date + timedelta(days=1)

    @property
    def months(self) -> set[date]:
        """The first day of each month that overlaps the report window."""
        return {
            (self.start + timedelta(days=offset)).replace(day=1)
            for offset in range(self.lookback_days + 1)
        }
