"""Data tests and the quarantine split, on the example with odd rows added."""

import datetime as dt
from decimal import Decimal as D

from pipecast.operators import checks as Q
from pipecast.operators.history import clean_opportunities
from pipecast.plans.build import quarantine_opportunities
from pipecast.sources.tables import TableStore

from .example import OPPORTUNITY_ROWS, frames

ODD_ROWS = OPPORTUNITY_ROWS + [
    (1, "A", "us-east", D("100"), "closed-won", dt.date(2021, 1, 10), 5),   # exact copy of id 1
    (2, "Z", "emea", D("1"), "Closed-Won", dt.date(2021, 1, 1), 1),        # id 2 again, odd stage
    (None, "Y", "emea", D("1"), "on-hold", dt.date(2021, 1, 1), 1),         # no id, unaccepted stage
    (None, "W", "emea", D("1"), None, dt.date(2021, 1, 1), 1),              # no id, NULL stage
    (30, "V", "", D("1"), " open", dt.date(2021, 1, 1), 1),                 # blank team, leading space
    (31, "U", None, D("1"), "bogus", dt.date(2021, 1, 1), 1),               # dropped by cleaning
]


def _clean(spark):
    return clean_opportunities(frames(spark, opportunities=ODD_ROWS)[0])


def test_checks_find_violations(spark):
    clean = _clean(spark)
    assert sorted(tuple(r) for r in Q.check_unique(clean).collect()) == [(1, 2), (2, 2)]
    assert Q.check_not_null(clean).count() == 2
    assert sorted(tuple(r) for r in Q.check_accepted_values(clean).collect()) == [
        (" open", 1), ("Closed_Won", 1), ("on_hold", 1)
    ]
    summary = {r.check: (r.failures, r.status) for r in Q.check_summary(clean).collect()}
    assert summary == {"unique_id": (2, "fail"), "not_null_id": (2, "fail"), "accepted_values_stage": (3, "fail")}


def test_quarantine_partitions_rows(spark, tmp_path):
    clean = _clean(spark)
    store = TableStore(spark, str(tmp_path / "tables"))
    failing = quarantine_opportunities(store, clean)
    passing = store.read("validated_opportunities")
    assert passing.columns == clean.columns and failing.columns == [*clean.columns, "reasons"]
    assert passing.count() + failing.count() == clean.count()
    reasons = {(r.id, r.company): r.reasons for r in failing.collect()}
    assert reasons[(2, "Z")] == ["id_repeated", "stage_not_accepted"]
    assert reasons[(None, "Y")] == ["id_null", "stage_not_accepted"]
    assert reasons[(None, "W")] == ["id_null"]
    assert reasons[(1, "A")] == ["id_repeated"]
    assert sorted(r.id for r in passing.collect()) == [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15]


def test_quarantine_without_failures_is_an_empty_table(spark, tmp_path):
    clean = clean_opportunities(frames(spark)[0])
    store = TableStore(spark, str(tmp_path / "tables"))
    assert quarantine_opportunities(store, clean).count() == 0
    assert store.read("validated_opportunities").count() == clean.count()


def test_clean_example_passes(spark):
    clean = clean_opportunities(frames(spark)[0])
    assert all(r.status == "pass" for r in Q.check_summary(clean).collect())
