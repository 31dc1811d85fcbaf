"""Win-probability model: held-out accuracy on made-up rows with a planted signal."""

import datetime as dt
import math
import os
import random
from decimal import Decimal as D

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pipecast.operators import scoring as M
from pipecast.operators.history import clean_opportunities
from pipecast.sources.scan import scan_opportunities
from pipecast.sources.schemas import OPPORTUNITIES


def _made_up_history(n=3000, seed=5):
    # Made-up history: team "alpha" wins 85% of the time, "beta" 15%, large deals lose more.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        team = rnd.choice(["alpha", "beta", "gamma", ""])
        amount = rnd.choice([100, 1000, 100000])
        p = {"alpha": 0.85, "beta": 0.15, "gamma": 0.5, "": 0.5}[team] - (0.2 if amount == 100000 else 0)
        stage = "closed-won" if rnd.random() < p else "closed-lost"
        if i % 7 == 0:
            stage = rnd.choice(["open", "discovery", "qualified"])
        age = None if i % 50 == 0 else rnd.randint(0, 300)
        created = None if i % 97 == 0 else dt.date(2020, 1 + i % 12, 1)
        rows.append((i, "made-up co", team, D(amount) if i % 40 else None, stage, created, age))
    return rows


def test_learns_planted_signal(spark):
    clean = clean_opportunities(spark.createDataFrame(_made_up_history(), OPPORTUNITIES))
    closed = M.closed_outcomes(clean)
    train, test = closed.randomSplit([0.75, 0.25], seed=11)
    model = M.fit_win_model(train)
    auc = BinaryClassificationEvaluator(labelCol="_label").evaluate(model.transform(M._features(test)))
    assert auc > 0.8


def test_scores_every_open_row(spark):
    clean = clean_opportunities(spark.createDataFrame(_made_up_history(), OPPORTUNITIES))
    scored = M.learn_win_probability(clean)
    open_rows = clean.filter(F.col("stage").isin(*M.OPEN_STAGES)).count()
    assert scored.count() == open_rows
    lo, hi = scored.agg(F.min("win_probability"), F.max("win_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_beats_prior_on_held_out_history(spark, data_dir):
    clean = clean_opportunities(scan_opportunities(spark, os.path.join(data_dir, "sf0.01")))
    closed = M.closed_outcomes(clean)
    train, test = closed.randomSplit([0.8, 0.2], seed=3)
    prior = train.agg(F.avg("_label")).first()[0]
    scored = M.win_probability(M.fit_win_model(train), test).select(
        "_label", F.col("win_probability").alias("p")
    )

    def log_loss(p_col):
        p = F.least(F.greatest(p_col, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.avg(-(F.col("_label") * F.log(p) + (1 - F.col("_label")) * F.log(1 - p)))

    model_loss, prior_loss = scored.agg(log_loss(F.col("p")), log_loss(F.lit(prior))).first()
    assert model_loss < prior_loss
    assert not math.isnan(model_loss)
