"""Column expressions: exact decimals, dates and the model's mappings."""

from .columns import (
    LOST,
    STAGES,
    WON,
    fill_null_amount,
    lag_win_share,
    normalize_stage,
    opportunities_needed,
    scale_revenue_target,
    split_regional_target,
    team_to_region,
    weight_need_by_share,
    win_rate,
    won_deals_target,
)
from .dates import (
    MONTH_NAMES,
    cast_to_date,
    cohort_month,
    cohort_year,
    derive_close_date,
    month_name_to_date_string,
    month_start,
    months_to_close,
    shift_month_back,
)
from .decimals import NUMERIC, exact_quotient, to_numeric

__all__ = [
    "LOST", "MONTH_NAMES", "NUMERIC", "STAGES", "WON", "cast_to_date", "cohort_month",
    "cohort_year", "derive_close_date", "exact_quotient", "fill_null_amount", "lag_win_share",
    "month_name_to_date_string", "month_start", "months_to_close", "normalize_stage",
    "opportunities_needed", "scale_revenue_target", "shift_month_back", "split_regional_target",
    "team_to_region", "to_numeric", "weight_need_by_share", "win_rate", "won_deals_target",
]
