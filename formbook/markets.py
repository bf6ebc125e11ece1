"""Market definitions: the target stat and the features used to predict it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from formbook.schema import LABEL, LINE_COLUMNS, SCHEDULE_CONTEXT

FORM_WINDOW_SIZES = (3, 5, 8)
AUXILIARY_WINDOW_SIZE = 5
HEAD_TO_HEAD = "h2h_mean_alltime"


@dataclass(frozen=True)
class Market:
    """A prediction target, which determines the training table schema and the model features."""

    name: str
    stat: str
    auxiliary: tuple[str, ...] = ()
    sigma_floor: float = 1.0

    @property
    def families(self) -> dict[str, tuple[str, ...]]:
        """Feature names grouped by family, in model input order."""
        return {
            "schedule": SCHEDULE_CONTEXT,
            "form": tuple(f"{self.stat}_l{size}" for size in FORM_WINDOW_SIZES),
            "auxiliary": tuple(
                f"{stat}_l{AUXILIARY_WINDOW_SIZE}" for stat in self.auxiliary
            ),
            "defense": tuple(
                f"{self.stat}_allowed_l{size}" for size in FORM_WINDOW_SIZES
            ),
            "h2h": (HEAD_TO_HEAD,),
        }

    @property
    def features(self) -> tuple[str, ...]:
        return self._members(self.families)

    @property
    def means(self) -> tuple[str, ...]:
        """Features averaged over prior games, which may need imputation, in table column order."""
        return self._members(("form", "h2h", "auxiliary", "defense"))

    @property
    def table_columns(self) -> tuple[str, ...]:
        return (*LINE_COLUMNS, *SCHEDULE_CONTEXT, LABEL, *self.means)

    def shared_name(self, feature: str) -> str:
        """Return the feature's column name in the feature table shared by all markets."""
        return f"{self.stat}_h2h" if feature == HEAD_TO_HEAD else feature

    def sigma(self, rmse: float) -> float:
        """Return the error scale used for pricing: the RMSE, floored at ``sigma_floor``."""
        return max(rmse, self.sigma_floor)

    def _members(self, families: Iterable[str]) -> tuple[str, ...]:
        return tuple(
            feature for family in families for feature in self.families[family]
        )


# Supported markets: name, target stat, auxiliary stats and minimum sigma.
RECEPTIONS = Market("player_receptions", "receptions", ("targets",), 0.9)
RECEPTION_YARDS = Market(
    "player_reception_yds", "receiving_yards", ("receptions", "targets"), 12.0
)
RUSH_YARDS = Market("player_rush_yds", "rushing_yards", ("carries",), 9.0)
PASS_YARDS = Market("player_pass_yds", "passing_yards", (), 35.0)

MARKETS = (RECEPTIONS, RECEPTION_YARDS, RUSH_YARDS, PASS_YARDS)
MARKET_STATS = tuple(market.stat for market in MARKETS)


def get_market(name: str) -> Market:
    for market in MARKETS:
        if market.name == name:
            return market
    raise ValueError(
        f"Unknown market {name!r}; choose from {[m.name for m in MARKETS]}"
    )


def predicted_stats(markets: Iterable[Market]) -> list[str]:
    return list(dict.fromkeys(market.stat for market in markets))


def shared_mean_columns(markets: Iterable[Market]) -> list[str]:
    """Return the distinct mean columns that the markets use from the shared feature table."""
    return list(dict.fromkeys(m.shared_name(mean) for m in markets for mean in m.means))
