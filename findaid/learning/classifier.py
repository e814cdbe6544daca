"""Binary classifier that separates genuine assistive technology from listings that only claim to be assistive."""

from base64 import b64decode, b64encode
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.lists import tag_set
from findaid.operators.relational import last_per_key
from findaid.search.analyzer import Analyzer

# Hash buckets per distinct training token, chosen to keep collisions rare.
BUCKETS_PER_FEATURE = 8
# Each optimizer iteration exchanges one value per used bucket with the driver, which retains about twenty iterations.
MAX_BUCKETS = 2**20
# Convergence tolerance: the optimizer stops when the improvement per iteration falls below this.
TOLERANCE = 1e-6
# Variance of the zero-mean Gaussian prior on feature weights.
PRIOR_VARIANCE = 5.0

# Approximate mean of p * (1 - p) over the training set, i.e. the per-example curvature of the loss.
_CURVATURE = 0.15
_PRECONDITIONER_VALUE = 1e9


class UsedBucketSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Project the sparse `normalized` vectors to `features`, keeping only the hash buckets seen in training.

    Unused buckets would have zero weight, so dropping them gives the same fit with less data transfer per iteration.
    """

    bitmap = Param(
        Params._dummy(), "bitmap", "a bit for each bucket, set if it is used, in base64"
    )

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        """Select the buckets used by `examples`, or bucket 0 if there are none, since training requires a feature."""
        buckets = (
            examples.select(F.explode(F.unwrap_udt("normalized")["indices"]))
            .distinct()
            .toArrow()[0]
        )
        is_used = np.bincount(buckets.to_numpy() if len(buckets) else [0]) > 0
        selector = cls()
        selector.set(selector.bitmap, b64encode(np.packbits(is_used)).decode())
        return selector

    def buckets(self) -> np.ndarray:
        """Return the bucket index of each output feature, in ascending order."""
        bits = np.unpackbits(
            np.frombuffer(b64decode(self.getOrDefault(self.bitmap)), np.uint8)
        )
        return np.flatnonzero(bits).astype(np.int32)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        used_buckets = self.buckets()

        @F.udf(VectorUDT(), useArrow=False)
        def select_buckets(vector):
            indices = used_buckets.searchsorted(vector.indices)
            is_used = used_buckets.take(indices, mode="clip") == vector.indices
            return SparseVector(
                len(used_buckets), indices[is_used], vector.values[is_used]
            )

        return dataset.withColumn("features", select_buckets("normalized"))


def with_latest_labels(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each listing's latest non-null `label` and its `subset`: train, test or unlabeled."""
    latest_labels = last_per_key(
        labels.filter("is_assistive IS NOT NULL"), ["url"], ["label_id"]
    )
    url_labels = latest_labels.selectExpr(
        "url", "IF(holdout, 'test', 'train') AS subset", "is_assistive AS label"
    )
    return listings.join(url_labels, "url", "left").fillna({"subset": "unlabeled"})


def with_feature_tokens(listings: DataFrame) -> DataFrame:
    """Add `clues`, the model's only input: stemmed name and description tokens, plus tags."""
    terms = Analyzer().terms(F.concat_ws(" ", "name", "description"))
    tags = F.transform(tag_set("tags"), lambda tag: F.concat(F.lit("#"), tag))
    return listings.withColumn("clues", F.concat(terms, tags))


def train(examples: DataFrame, max_buckets: int = MAX_BUCKETS) -> PipelineModel:
    """Fit a logistic regression on `clues` and `label`, with a Gaussian prior on the weights (L2 regularization).

    The model has at most `max_buckets` weights. Large vocabularies are not truncated. Instead, each token is hashed
    twice (Weinberger et al., 2009), so tokens that collide in one bucket can still be distinguished by the other.
    """
    # Add one featureless pseudo-example per class so the fit is defined with few labels or only one class.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS clues", "double(id) AS target"
    )
    train_df = examples.selectExpr("clues", "double(label) AS target").unionByName(
        pseudo_examples
    )
    reg_param = 1 / (PRIOR_VARIANCE * train_df.count())
    vocab_size = train_df.selectExpr("explode_outer(clues)").distinct().count()
    stages = _build_hashing_stages(BUCKETS_PER_FEATURE * vocab_size, max_buckets)
    stages.append(Normalizer(inputCol="present", outputCol="normalized"))
    selector = UsedBucketSelector.of(PipelineModel(stages).transform(train_df))
    train_df = (
        PipelineModel([*stages, selector])
        .transform(train_df)
        .selectExpr("features", "target", "1D AS weight")
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        tol=TOLERANCE,
        maxIter=2**30,
    )
    model = regression.fit(
        train_df.unionByName(
            _preconditioner_row(train_df.sparkSession, len(selector.buckets()))
        )
    )
    return PipelineModel([*stages, selector, model])


def _preconditioner_row(spark: SparkSession, n_features: int) -> DataFrame:
    """Build a synthetic row that speeds up convergence without changing the optimum.

    Spark scales each feature by its standard deviation, ignoring that the prior constrains a rare feature's weight far
    more than the data does. This row adds the prior's contribution to every variance: a diagonal preconditioner.
    Variance grows quadratically with the row's values but loss only linearly, so its sample weight can be negligible.
    """
    values = array_to_vector(
        F.array_repeat(F.lit(_PRECONDITIONER_VALUE), F.col("id").cast("int"))
    ).alias("features")
    weight = F.lit(
        1 / (PRIOR_VARIANCE * _CURVATURE * _PRECONDITIONER_VALUE**2)
    ).alias("weight")
    return spark.range(n_features, n_features + 1, numPartitions=1).select(
        values, F.lit(0.0).alias("target"), weight
    )


def _build_hashing_stages(n_buckets: int, max_buckets: int) -> list[Transformer]:
    if n_buckets <= max_buckets:
        return [
            HashingTF(
                inputCol="clues",
                outputCol="present",
                numFeatures=n_buckets,
                binary=True,
            )
        ]
    double_hash_sql = "SELECT *, concat(clues, transform(clues, clue -> concat('~', clue))) AS clues_twice FROM __THIS__"
    hashing_tf = HashingTF(
        inputCol="clues_twice",
        outputCol="present",
        numFeatures=max_buckets,
        binary=True,
    )
    return [SQLTransformer(statement=double_hash_sql), hashing_tf]


def score(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add the assistive-class `probability` and the `predicted` label to listings from `with_feature_tokens`."""
    scored = model.transform(listings).select(
        *listings.columns, vector_to_array("probability")[1].alias("probability")
    )
    return scored.selectExpr("*", "probability >= 0.5 AS predicted")


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the row count, accuracy and ROC AUC for labeled rows. AUC is None unless both classes are present."""
    stats = scored.selectExpr(
        "count(*)", "avg(int(predicted = label))", "any(label) AND NOT every(label)"
    ).first()
    row_count, accuracy, has_both_classes = stats
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(scored.selectExpr("probability", "double(label) AS label"))
        if has_both_classes
        else None
    )
    return {"rows": row_count, "accuracy": accuracy, "area_under_roc": auc}
