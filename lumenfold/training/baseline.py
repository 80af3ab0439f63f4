"""An MLlib linear classifier used as a baseline for the classification head."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from lumenfold.functions.numbers import argmax
from lumenfold.schemas import CLASSES


def fit_predict_logistic_regression(
    df: DataFrame, regularization: float = 0.01, tolerance: float = 1e-4
) -> DataFrame:
    """Fit class-weighted multinomial logistic regression on the train split and score all rows.

    ``df`` is the output of ``stratified_split`` with a ``features`` column. The result adds ``probabilities`` (in
    label order) and ``prediction``. If the train split is empty, the probabilities are uniform.
    """
    n_classes = len(CLASSES)
    vectorized_df = df.withColumn("vector", array_to_vector("features"))
    train_df = vectorized_df.filter("split = 'train'")
    if train_df.isEmpty():
        scored_df = df.withColumn(
            "probabilities", expr(f"array_repeat(1 / {n_classes}, {n_classes})")
        )
    else:
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="class_weight",
            family="multinomial",
            regParam=regularization,
            tol=tolerance,
        )
        # MLlib infers the number of classes from the highest training label, so zero-pad the missing classes.
        padded_probs = concat(
            vector_to_array("probability"), expr(f"array_repeat(0D, {n_classes})")
        )
        scored_df = estimator.fit(train_df).transform(vectorized_df)
        scored_df = scored_df.select(
            *df.columns, F.slice(padded_probs, 1, n_classes).alias("probabilities")
        )
    return scored_df.withColumn("prediction", argmax("probabilities"))
