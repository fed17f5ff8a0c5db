"""Run configuration. Job results never depend on the system clock."""

from dataclasses import dataclass, field
from datetime import date

SHOP_TIME_ZONE = "America/Sao_Paulo"


@dataclass(frozen=True)
class Settings:
    """A run's as-of date, the time zone for business months, and the secret used to pseudonymize tax IDs."""

    as_of: date
    time_zone: str = SHOP_TIME_ZONE
    secret: str = field(default="", repr=False)

    @property
    def current_month(self) -> date:
        return self.as_of.replace(day=1)


# Default settings for the predefined queries. The secret is public and offers no protection;
# the CLI never falls back to it.
DEMO = Settings(as_of=date(2026, 11, 15), secret="demo-secret")
