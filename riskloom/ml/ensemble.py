"""Voting ensemble of the three classifiers."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.stats import sum_columns, indicator
from riskloom.ml.classifiers import LOGISTIC, Examples, get_model_features
from riskloom.policy import ALERT_THRESHOLD, DECISION_THRESHOLD
from riskloom.schema import SCORE
from riskloom.sources.files import Folder

MEMBER_SCORES = {
    LOGISTIC: "logistic_probability",
    "random_forest": "forest_probability",
    "boosted_trees": "boosted_probability",
}
VOTE_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in MEMBER_SCORES.values()),
        "n_fraud_votes int",
        "hard_vote int",
    ]
)

_ENSEMBLE_DIR = "ensemble"


@dataclass(frozen=True)
class Ensemble:
    """A single pipeline whose member models share the feature assembly and scaling stages."""

    model: PipelineModel

    @classmethod
    def fit(cls, examples: Examples) -> "Ensemble":
        pipelines = examples.fit_all()
        members = [
            pipelines[name]
            .stages[-1]
            .setProbabilityCol(score_col)
            .setRawPredictionCol("")
            .setPredictionCol("")
            for name, score_col in MEMBER_SCORES.items()
        ]
        return cls(PipelineModel([*pipelines[LOGISTIC].stages[:-1], *members]))

    @property
    def features(self) -> list[str]:
        return get_model_features(self.model)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `VOTE_SCHEMA` columns, `fraud_probability` and `is_fraud`.

        `fraud_probability` is the mean member probability; `is_fraud` is 1 when it exceeds `ALERT_THRESHOLD`.
        """
        scores = [
            vector_to_array(name)[1].alias(name) for name in MEMBER_SCORES.values()
        ]
        probs = [col(name) for name in MEMBER_SCORES.values()]
        mean_prob = sum_columns(probs) / len(probs)
        votes = sum_columns(indicator(p > DECISION_THRESHOLD) for p in probs)
        predictions = {
            "is_fraud": indicator(mean_prob > ALERT_THRESHOLD),
            "hard_vote": indicator(2 * votes > len(probs)),
        }
        scored_df = self.model.transform(df).select(*df.columns, *scores)
        return scored_df.withColumns(
            {SCORE: mean_prob, "n_fraud_votes": votes, **predictions}
        )

    def save(self, model_dir: str) -> None:
        self.model.write().overwrite().save(f"{model_dir}/{_ENSEMBLE_DIR}")

    @classmethod
    def load(cls, model_dir: str) -> "Ensemble":
        return cls(PipelineModel.load(f"{model_dir}/{_ENSEMBLE_DIR}"))

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return _ENSEMBLE_DIR in Folder(spark, path).names()
