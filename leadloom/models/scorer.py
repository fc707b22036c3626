"""A probabilistic binary classifier over categorical features, shared by the scoring jobs."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.sinks.exports import store
from leadloom.sinks.files import Folder
from leadloom.workspace import materialize

log = logging.getLogger(__name__)

# Number of histogram bins used to approximate the area under the ROC curve.
_SCORE_BINS = 10_000


def log2_bucket(value: Column | str) -> Column:
    """Bucket `value` as floor(log2(value + 1)), returning null for null or negative values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value >= 0, F.floor(F.log2(value + 1)))


@dataclass(frozen=True)
class Scorer:
    """Logistic regression on hashed categorical features.

    Feature hashing keeps the model size fixed and avoids collecting a vocabulary. Null and unseen
    values contribute nothing to the score.
    """

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        path: str,
        prior_strength: float = 20.0,
        hash_bits: int = 14,
    ) -> "Scorer":
        """Fit a model to predict the boolean `label_col` and save it to the new directory `path`.

        `prior_strength` is the precision of a Gaussian prior on each weight (L2 regularization). It
        shrinks the weights of rare values and has less effect as their sample counts grow.
        """
        # Add one featureless row per class so that the fit is well defined for any input.
        dummy_rows = train_df.sparkSession.range(2).select(
            F.expr("id = 1").alias(label_col)
        )
        weighted_df = materialize(
            train_df.select(*feature_cols, label_col)
            .unionByName(dummy_rows, allowMissingColumns=True)
            .groupBy(*feature_cols, F.col(label_col).cast("double").alias("label"))
            .agg(F.expr("double(count(*)) AS weight"))
        )
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            categoricalCols=list(feature_cols),
            outputCol="features",
            numFeatures=1 << hash_bits,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=prior_strength / weighted_df.agg(F.sum("weight")).first()[0],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        Pipeline(stages=[hasher, regression]).fit(weighted_df).save(path)
        # Reload because a newly fitted model references its session, which is not always serializable.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "Scorer":
        """Load a saved model from `path`."""
        return cls(PipelineModel.load(path))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability."""
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(df).select(*df.columns, probability.alias("score"))


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing scores with known labels. A metric is None if there are too few labels."""

    cases: int
    positive_share: float | None
    mean_score: float | None
    area_under_roc: float | None


def evaluate_scores(scored_df: DataFrame, label_col: str) -> EvaluationMetrics:
    """Evaluate `score` against the non-null labels using a fixed-size histogram."""
    histogram = (
        scored_df.where(F.col(label_col).isNotNull())
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum("score"))
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    num_samples = positives + negatives
    return EvaluationMetrics(
        num_samples,
        positives / num_samples if num_samples else None,
        score_sum / num_samples if num_samples else None,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
    )


def write_scores(
    scorer: Scorer, df: DataFrame, key_col: str, label_col: str, output_dir: str
) -> DataFrame:
    """Write the `scores` of `cases` and their `quality.json` below `output`; return the scores."""
    scores = store(
        scorer.score(df).select(key_col, label_col, "score"), f"{output_dir}/scores"
    )
    metrics = evaluate_scores(scores, label_col)
    Folder(df.sparkSession, output_dir).write_json("quality.json", asdict(metrics))
    log.info("Scores in %s: %s", output_dir, metrics)
    return scores
