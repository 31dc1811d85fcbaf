"""Win probability of open opportunities, learned from closed outcomes with Spark MLlib.

Training rows are cleaned opportunities that closed as won (label 1) or lost (label 0);
scored rows are those still open, in discovery or qualified. Features: the team and the
creation month (one-hot), the amount (log-scaled; credits count as zero) and the age in
days (NULL as 0 with a flag). Logistic regression trains with distributed tree
aggregation, so the data never gathers on one machine; only the fitted coefficients and
the list of team names come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import LOST, WON

OPEN_STAGES = ("open", "discovery", "qualified")
FEATURES = ("team", "amount", "age", "creation month")


def _features(df: DataFrame) -> DataFrame:
    amount = F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))
    return df.select(
        "*",
        F.concat(F.lit("team="), F.coalesce(F.col("team"), F.lit(""))).alias("_team"),
        F.log1p(amount).alias("_log_amount"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("_age"),
        F.col("age").isNull().cast("double").alias("_age_missing"),
        F.coalesce(F.month("created"), F.lit(0)).cast("double").alias("_month"),
    )


def _pipeline(reg_param: float, max_iter: int) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="_team", outputCol="_team_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_team_ix", "_month"], outputCols=["_team_vec", "_month_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_team_vec", "_month_vec", "_log_amount", "_age", "_age_missing"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg_param,
                           maxIter=max_iter, standardization=True),
    ])


def closed_outcomes(clean: DataFrame) -> DataFrame:
    """Cleaned won and lost opportunities with label 1 for won."""
    return clean.filter(F.col("stage").isin(WON, LOST)).withColumn(
        "_label", (F.col("stage") == WON).cast("double")
    )


def fit_win_model(clean: DataFrame, reg_param: float = 0.001, max_iter: int = 100) -> PipelineModel:
    """Fit the win-probability model on closed outcomes."""
    return _pipeline(reg_param, max_iter).fit(_features(closed_outcomes(clean)))


def win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``win_probability``, the model's probability of a win."""
    scored = model.transform(_features(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("win_probability"))


def learn_win_probability(clean: DataFrame, reg_param: float = 0.001) -> DataFrame:
    """Each open opportunity with its learned probability of being won."""
    model = fit_win_model(clean, reg_param)
    open_rows = clean.filter(F.col("stage").isin(*OPEN_STAGES)).select(
        "id", "company", "team", "amount", "stage", "created", "age"
    )
    return win_probability(model, open_rows)
