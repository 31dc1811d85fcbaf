"""Column expressions on opportunities and targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from .decimals import NUMERIC, exact_quotient

AMOUNT = DecimalType(18, 2)

# Pipeline stages the model knows, in funnel order, after '-' has become '_'.
STAGES = ("closed_won", "closed_lost", "open", "discovery", "qualified")
WON = "closed_won"
LOST = "closed_lost"

# Team prefixes that roll up into one planning region (North American teams form 'na').
REGION_PREFIXES = {"us-": "na"}
# Regions whose target is shared by several teams, and the number of shares each team gets.
REGION_SPLITS = {"na": 2}
# Annual targets are scaled by this factor before spreading over months.
TARGET_MULTIPLIER = 300


def normalize_stage(stage: Column) -> Column:
    """Every '-' becomes '_'; no trimming or case folding; NULL stays NULL."""
    return F.replace(stage, F.lit("-"), F.lit("_"))


def fill_null_amount(amount: Column) -> Column:
    """A missing deal amount counts as zero."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT)


def team_to_region(team: Column, prefixes: dict[str, str] | None = None) -> Column:
    """Planning region of a team: prefix matches (case-sensitive) share a region; others are their own."""
    prefixes = REGION_PREFIXES if prefixes is None else prefixes
    expr = team
    for prefix, region in reversed(list(prefixes.items())):
        expr = F.when(team.startswith(prefix), F.lit(region)).otherwise(expr)
    return expr


def split_regional_target(region: Column, target: Column, splits: dict[str, int] | None = None) -> Column:
    """Each team's share of its region's target: divided where several teams share a region."""
    splits = REGION_SPLITS if splits is None else splits
    expr = target.cast(NUMERIC)
    for name, parts in splits.items():
        expr = F.when(region == name, exact_quotient(target, F.lit(parts))).otherwise(expr)
    return expr.cast(NUMERIC)


def scale_revenue_target(rev_percentage: Column, rev_target: Column, multiplier: int = TARGET_MULTIPLIER) -> Column:
    """Monthly revenue target: weight × (annual target × multiplier), exact.

    The weights are used as given: not normalized and not divided by 100.
    """
    scaled = rev_target.cast("decimal(20,0)") * F.lit(multiplier).cast("decimal(10,0)")
    return (rev_percentage.cast("decimal(12,9)") * scaled.cast("decimal(24,0)")).cast(NUMERIC)


def lag_win_share(wins_at_lag: Column, total_wins: Column) -> Column:
    """Share of a team's wins that closed at one lag, as a double."""
    return wins_at_lag.cast("double") / total_wins.cast("double")


def win_rate(won: Column, lost: Column) -> Column:
    """won / (won + lost), exact at 9 places; other stages do not count."""
    return exact_quotient(won, won + lost)


def won_deals_target(revenue_target: Column, closed_won_asp: Column) -> Column:
    """Won deals needed: revenue goal / average won deal size, left fractional."""
    return exact_quotient(revenue_target, closed_won_asp)


def opportunities_needed(won_deals: Column, win_rate_value: Column) -> Column:
    """Opportunities needed: won-deal goal / win rate, before any shift by lag."""
    return exact_quotient(won_deals, win_rate_value)


def weight_need_by_share(need: Column, share: Column) -> Column:
    """need × lag share as a double; a NULL share (no win at that lag) gives NULL."""
    return need.cast("double") * share
