"""Predict from a payment's payload whether it will become a reconciliation exception."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.sources.scratch import materialize

INPUT_COLUMNS = ("status", "payee_bank", "channel", "txn_type", "amount")

# All features are categorical. Feature hashing needs no vocabulary, so unseen values get zero weight.
FEATURES = {
    "by_status": "status",
    "by_bank": "coalesce('=' || payee_bank, 'none')",
    "by_status_and_bank": "concat_ws('|', status, payee_bank)",
    "by_channel": "channel",
    "by_type": "txn_type",
    "by_size": "string(floor(log2(amount)))",
}

_HASH_BUCKETS = 1 << 14
# L2 penalty strength, in examples: the coefficient of a category seen this often shrinks by about half.
_REGULARIZATION_WEIGHT = 5.0


def train_risk_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression to gold rows that have a payment, and save it to ``path``, which must not exist.

    Examples with identical features and label are aggregated into one weighted row. The payments are
    read only once, and the solver iterates over a table whose size is nearly independent of the input size.
    """
    weighted_examples = (
        _with_features(examples)
        .groupBy(*FEATURES, "flag")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # Add one featureless example per class so the fit is defined for single-class or empty training data.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS flag", "1D AS weight"
    )
    training = materialize(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    total_weight = training.agg(F.sum("weight")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
        ),
        LogisticRegression(
            labelCol="flag",
            weightCol="weight",
            regParam=_REGULARIZATION_WEIGHT / total_weight,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ),
    ]
    Pipeline(stages=stages).fit(training).save(path)


def with_risk_score(payments: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the probability of an exception according to the model saved under ``path``."""
    scored = PipelineModel.load(path).transform(_with_features(payments))
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("risk")
    )


def _with_features(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {name: F.expr(expression) for name, expression in FEATURES.items()}
    )
