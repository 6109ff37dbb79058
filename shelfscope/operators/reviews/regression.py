"""A sentiment model in Spark ML: multinomial logistic regression on TF-IDF."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct

from shelfscope.functions.labels import LABELS
from shelfscope.functions.text import fill_null
from shelfscope.operators.core.frames import create_literal_frame
from shelfscope.storage.files import exists, join_path

# Number of hashed features, which bounds the model size regardless of vocabulary size.
N_FEATURES = 1 << 15
# Variance of the Gaussian prior on each weight. Regularization weakens as the training set grows.
PRIOR_VARIANCE = 2.0
MAX_ITERATIONS = 40


class RegressionModel:
    """Scores reviews inside the JVM with a pipeline from `train_regression`."""

    name = "Logistic regression on TF-IDF (3-class)"

    def __init__(self, pipeline: PipelineModel, model_id: str):
        self._pipeline, self.model_id = pipeline, model_id

    @staticmethod
    def is_stored_at(spark: SparkSession, path: str) -> bool:
        """Return True if `path` contains a saved Spark ML pipeline."""
        return exists(spark, join_path(path, "stages"))

    def save(self, path: str) -> None:
        """Save the pipeline for `PipelineModel.load`. `path` must not already exist."""
        self._pipeline.save(path)

    def with_probabilities(self, reviews: DataFrame) -> DataFrame:
        """Add class `probabilities` predicted from the full, untruncated `text`."""
        scored = self._pipeline.transform(
            reviews.withColumn("_text", fill_null("text"))
        )
        scored = scored.withColumn("_shares", vector_to_array(col("_probability")))
        class_probs = (col("_shares")[i].alias(label) for i, label in enumerate(LABELS))
        return scored.select(
            *reviews.columns, struct(*class_probs).alias("probabilities")
        )


def train_regression(
    labelled_reviews: DataFrame, n_features: int = N_FEATURES
) -> PipelineModel:
    """Fit the pipeline on `text` and `rating_label` using distributed L-BFGS.

    One empty example is added per class, so the model covers all three classes even if some are
    missing from the training data, and predicts uniform probabilities if the training data is empty.
    """
    prior_rows = [{"text": "", "rating_label": label} for label in LABELS]
    prior = create_literal_frame(
        labelled_reviews.sparkSession, prior_rows, "text STRING, rating_label STRING"
    )
    label_index = array_position(lit(list(LABELS)), col("rating_label")) - 1
    examples = labelled_reviews.select(prior.columns).union(prior)
    examples = examples.select(
        fill_null("text").alias("_text"), label_index.alias("_class")
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_class",
        rawPredictionCol="_margins",
        probabilityCol="_probability",
        predictionCol="_prediction",
        family="multinomial",
        standardization=False,
        regParam=1 / (PRIOR_VARIANCE * examples.count()),
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    stages = [
        RegexTokenizer(
            inputCol="_text", outputCol="_words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=n_features),
        IDF(inputCol="_counts", outputCol="_weighted", minDocFreq=1),
        Normalizer(inputCol="_weighted", outputCol="_features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(examples)
