"""A small hand-worked planning example with its expected results.

Sixteen opportunities over five teams, four seasonality rows and three targets, built
so that each rule of the model shows: NULL amounts, a NULL age, a negative lag, a lag
beyond 4, a team that never wins, a team without target and a teamless row.
"""

from datetime import date
from decimal import Decimal as D

from pipecast.sources.schemas import OPPORTUNITIES, SEASONALITY, TARGETS

OPPORTUNITY_ROWS = [
    (1, "A", "us-east", D("100"), "closed-won", date(2021, 1, 10), 5),
    (2, "B", "us-east", D("300"), "closed-won", date(2021, 1, 31), 1),
    (3, "C", "us-east", D("50"), "closed-lost", date(2021, 2, 1), 10),
    (4, "D", "us-east", None, "closed-lost", date(2021, 2, 1), 20),
    (5, "E", "us-west", D("100"), "closed-won", date(2020, 12, 15), 0),
    (6, "F", "us-west", D("100"), "closed-won", date(2020, 12, 15), 50),
    (7, "G", "us-west", D("200"), "closed-won", date(2020, 12, 15), 110),
    (8, "H", "us-west", None, "closed_won", date(2020, 12, 15), 150),
    (9, "I", "emea", D("500"), "closed-won", date(2020, 2, 28), 63),
    (10, "J", "emea", D("700"), "closed-won", date(2021, 3, 1), None),
    (11, "K", "emea", D("900"), "open", date(2021, 3, 1), 3),
    (12, "L", "apac", D("400"), "closed-lost", date(2021, 3, 1), 3),
    (13, "M", "apac", D("80"), "discovery", date(2021, 3, 1), 3),
    (14, "N", "latam", D("250"), "closed-won", date(2021, 3, 1), -1),
    (15, "O", "latam", D("60"), "qualified", date(2021, 3, 1), 3),
    (16, "P", None, D("999"), "closed-won", date(2021, 3, 1), 3),
]

SEASONALITY_ROWS = [
    (2022, "January", D("0.25")),
    (2022, "February", D("0.25")),
    (2022, "March", D("0.5")),
    (2023, "January", D("1")),
]

TARGET_ROWS = [(2022, "na", 16), (2022, "emea", 8), (2022, "apac", 4)]

# team, region, month, revenue_target, won_deals_target, opps_needed (default model)
EXPECTED_GOALS = [
    ("emea", "emea", date(2021, 10, 1), None, None, 0.5),
    ("emea", "emea", date(2021, 11, 1), None, None, 0.5),
    ("emea", "emea", date(2021, 12, 1), None, None, 1.0),
    ("emea", "emea", date(2022, 1, 1), D("600"), D("1"), None),
    ("emea", "emea", date(2022, 2, 1), D("600"), D("1"), None),
    ("emea", "emea", date(2022, 3, 1), D("1200"), D("2"), None),
    ("us-east", "na", date(2021, 10, 1), None, None, None),
    ("us-east", "na", date(2021, 11, 1), None, None, None),
    ("us-east", "na", date(2021, 12, 1), None, None, 3.0),
    ("us-east", "na", date(2022, 1, 1), D("600"), D("3"), 3.0),
    ("us-east", "na", date(2022, 2, 1), D("600"), D("3"), 9.0),
    ("us-east", "na", date(2022, 3, 1), D("1200"), D("6"), 6.0),
    ("us-west", "na", date(2021, 11, 1), None, None, 1.5),
    ("us-west", "na", date(2021, 12, 1), None, None, 1.5),
    ("us-west", "na", date(2022, 1, 1), D("600"), D("6"), 4.5),
    ("us-west", "na", date(2022, 2, 1), D("600"), D("6"), 1.5),
    ("us-west", "na", date(2022, 3, 1), D("1200"), D("12"), 3.0),
    ("us-west", "na", date(2021, 10, 1), None, None, None),
]

# (team, month) -> opps_needed of the corrected model (lags 0-4, no merging)
EXPECTED_CORRECTED = {
    ("emea", date(2021, 9, 1)): None,
    ("emea", date(2021, 10, 1)): 0.5,
    ("emea", date(2021, 11, 1)): 0.5,
    ("emea", date(2021, 12, 1)): 1.0,
    ("emea", date(2022, 1, 1)): None,
    ("emea", date(2022, 2, 1)): None,
    ("emea", date(2022, 3, 1)): None,
    ("us-east", date(2021, 9, 1)): None,
    ("us-east", date(2021, 10, 1)): None,
    ("us-east", date(2021, 11, 1)): None,
    ("us-east", date(2021, 12, 1)): 3.0,
    ("us-east", date(2022, 1, 1)): 6.0,
    ("us-east", date(2022, 2, 1)): 9.0,
    ("us-east", date(2022, 3, 1)): 6.0,
    ("us-west", date(2021, 9, 1)): 1.5,
    ("us-west", date(2021, 10, 1)): 1.5,
    ("us-west", date(2021, 11, 1)): 4.5,
    ("us-west", date(2021, 12, 1)): 1.5,
    ("us-west", date(2022, 1, 1)): 4.5,
    ("us-west", date(2022, 2, 1)): 1.5,
    ("us-west", date(2022, 3, 1)): 3.0,
}


def frames(spark, opportunities=None, seasonality=None, targets=None):
    """The three example sources as DataFrames, optionally with replaced rows."""
    return (
        spark.createDataFrame(opportunities or OPPORTUNITY_ROWS, OPPORTUNITIES),
        spark.createDataFrame(seasonality or SEASONALITY_ROWS, SEASONALITY),
        spark.createDataFrame(targets or TARGET_ROWS, TARGETS),
    )
