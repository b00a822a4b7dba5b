"""Estimate late-delivery odds ratios with logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.delivery.features import LABEL, STATE
from ordermart.delivery.forest import fit_state_encoding
from ordermart.delivery.sampling import count_classes
from ordermart.sources.scratch import materialize

_NUMERIC_TERMS = {
    "log_freight": "log1p(greatest(total_freight, 0))",
    "log_weight": "log1p(total_weight_g)",
    "approval_delay_days": "approval_delay_days",
    "weekend": "INT(purchase_day_of_week IN (1, 7))",
}


def late_odds_ratios(features: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Return the late-delivery odds ratio for each regression ``term``.

    The terms are one indicator per state, log freight, log weight, approval delay in days and a
    weekend indicator. The fit minimizes mean log loss plus ``l2_penalty`` times the sum of squared
    coefficients on the unscaled terms, which prevents extreme odds ratios for rare states.
    """
    term_exprs = {STATE: f"concat('state=', {STATE})", **_NUMERIC_TERMS}
    terms = features.selectExpr(
        LABEL, *(f"{expr} AS {name}" for name, expr in term_exprs.items())
    )
    terms = materialize(terms, "terms")
    count_classes(terms)
    indexer = fit_state_encoding(terms)
    states = indexer.labelsArray[0]

    # The encoder drops the last index, which represents null states.
    encoding_stages = [
        indexer,
        OneHotEncoder(inputCol="state_index", outputCol="states"),
    ]
    input_cols = ["states", *_NUMERIC_TERMS] if states else list(_NUMERIC_TERMS)
    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=500,
        tol=1e-9,
    )
    stages = [VectorAssembler(inputCols=input_cols, outputCol="features"), regression]
    model = (
        Pipeline(stages=[*encoding_stages, *stages] if states else stages)
        .fit(terms)
        .stages[-1]
    )

    names = [*states, *_NUMERIC_TERMS]
    coefficients = model.coefficients.toArray().tolist()
    coefficients_df = terms.sparkSession.tvf.explode(
        F.map_from_arrays(F.lit(names), F.lit(coefficients))
    )
    return coefficients_df.selectExpr("key AS term", "exp(value) AS odds_ratio")
