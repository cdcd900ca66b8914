"""Generalized linear models used by the planning forecasts."""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayfold.errors import ModelError

# Just enough regularization to converge with collinear features or perfect separation.
L2_REG_PARAM = 1e-4
TOLERANCE = 1e-5
MAX_ITERATIONS = 60

Encoder = Estimator | Transformer

_SOLVER_PARAMS = {"regParam": L2_REG_PARAM, "tol": TOLERANCE, "maxIter": MAX_ITERATIONS}


def fit_predict_logistic(
    df: DataFrame,
    train_df: DataFrame,
    encoder: Encoder,
    label_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability as ``estimate``."""
    estimator = LogisticRegression(
        family="binomial", labelCol=label_col, **_SOLVER_PARAMS
    )
    if weight:
        estimator.setWeightCol(weight)
    predictions_df = Pipeline(stages=[encoder, estimator]).fit(train_df).transform(df)
    return predictions_df.select(
        *df.columns, vector_to_array("probability")[1].alias("estimate")
    )


def fit_predict_poisson(
    df: DataFrame, train_df: DataFrame, encoder: Encoder, label_col: str
) -> DataFrame:
    """Fit a Poisson regression to a non-negative, often zero label and add its ``estimate``."""
    label_mean = train_df.selectExpr(f"double(avg({label_col}))").first()[0]
    if not label_mean:
        raise ModelError(f"No training row has any {label_col}")
    # Scale labels by their mean, since the solver's initialization works best for values near 1.
    scaled_df = train_df.withColumn("label", col(label_col) / label_mean)
    estimator = GeneralizedLinearRegression(family="poisson", **_SOLVER_PARAMS)
    model = Pipeline(stages=[encoder, estimator]).fit(scaled_df)
    if model.stages[-1].summary.numIterations >= MAX_ITERATIONS:
        raise ModelError(
            f"The fit of {label_col} did not settle within {MAX_ITERATIONS} iterations"
        )
    estimate = (col("prediction") * label_mean).alias("estimate")
    return model.transform(df).select(*df.columns, estimate)
