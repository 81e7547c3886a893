"""The risk model: a fitted pipeline saved with the metadata needed for scoring."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.values import risk_score
from wardsignal.models.encoding import binary_label, fill_null_sql, sort_and_checkpoint
from wardsignal.models.families import BoostedTrees
from wardsignal.models.pipeline import build_risk_pipeline
from wardsignal.operators.features import scoring_features
from wardsignal.operators.model_input import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    drop_empty_vitals,
    with_split,
)
from wardsignal.sources import files, outputs
from wardsignal.sources.records import Records


@dataclass(frozen=True)
class RiskModel:
    """A fitted imputation and GBT pipeline, with its feature encodings and training metadata."""

    pipeline: PipelineModel
    settings: BoostedTrees
    medications: str
    obesity: str
    test_share: float
    split_seed: int
    train_rows: int
    train_cases: int

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        study: Study,
        settings: BoostedTrees,
        *,
        test_share: float = DEFAULT_TEST_SHARE,
        split_seed: int = DEFAULT_SEED,
    ) -> RiskModel:
        """Fit a model on the training split of the staged ``rows``."""
        train_df = with_split(rows, test_share, split_seed).filter("NOT is_test")
        num_rows, num_cases = train_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_rows == 0:
            raise ValueError("there are no rows to train on")
        input_df = train_df.select("anchor_id", binary_label(), *study.model_features)
        checkpointed_df = sort_and_checkpoint(
            _cast_to_double(input_df, study.model_features), num_rows
        )
        pipeline = build_risk_pipeline(study.model_features, settings).fit(
            checkpointed_df
        )
        encodings = study.medications, study.obesity
        return cls(
            pipeline, settings, *encodings, test_share, split_seed, num_rows, num_cases
        )

    @property
    def identity(self) -> str:
        """Unique ID of this fitted model, preserved across save and load."""
        return self.pipeline.uid

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @cached_property
    def fills(self) -> dict[str, float]:
        """The value used to impute nulls in each feature."""
        return self.pipeline.stages[0].surrogateDF.first().asDict()

    def filled_values(self) -> Column:
        """Return the imputed feature values as an array column."""
        return F.expr(
            f"array({', '.join(fill_null_sql(f, self.fills[f]) for f in self.features)})"
        )

    def with_split(self, rows: DataFrame) -> DataFrame:
        """Add ``is_test``, which flags rows whose stay was held out of this model's training."""
        return with_split(rows, self.test_share, self.split_seed)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of an RRT call and the risk ``score``, preserving feature nulls.

        Builds dense vectors directly. The pipeline's assembler would produce mostly sparse ones,
        forcing an index search for the feature at every node of every tree.
        """
        imputer, assembler, classifier = self.pipeline.stages
        imputed_df = imputer.transform(_cast_to_double(rows, self.features))
        dense_vector = array_to_vector(F.array(*assembler.getInputCols()))
        scored_df = classifier.transform(
            imputed_df.withColumn(assembler.getOutputCol(), dense_vector)
        )
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        output_df = scored_df.select(*rows.columns, probability)
        return output_df.withColumn("score", risk_score("probability"))

    def score_windows(
        self, records: Records, study: Study, obs_nbr: int | None = None
    ) -> DataFrame:
        """Return features and scores for windows with vitals, optionally only one per stay."""
        features_df = scoring_features(records, self.adapt(study), obs_nbr=obs_nbr)
        return self.score_features(features_df, study)

    def score_features(self, features_df: DataFrame, study: Study) -> DataFrame:
        """Like ``score_windows``, but for ``scoring_features`` output in the model's encodings."""
        windows_df = drop_empty_vitals(features_df, study)
        scored_df = self.score(windows_df.drop("timestart", "timeend"))
        return scored_df.withColumnRenamed("probability", "model_probability_of_rrt")

    @staticmethod
    def window_scores_schema(study: Study) -> str:
        features_ddl = ", ".join(f"{name} double" for name in study.model_features)
        scores_ddl = "model_probability_of_rrt double, score int"
        return f"encntr_id string, obs_nbr int, {features_ddl}, {scores_ddl}"

    def adapt(self, study: Study) -> Study:
        """Return a copy of ``study`` with the feature encodings used to train this model."""
        return replace(study, medications=self.medications, obesity=self.obesity)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically replace the model in ``folder``, keeping the previous one on failure."""
        path = pipeline_path(folder)
        if files.list_dir(spark, path) and not self.is_saved(spark, folder):
            raise FileExistsError(f"will not replace {path}: it holds no saved model")
        manifest = {field.name: getattr(self, field.name) for field in fields(self)[1:]}
        with outputs.replacing(
            spark, path, manifest | {"settings": asdict(self.settings)}
        ) as staging_path:
            self.pipeline.save(staging_path)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return outputs.read_metadata(spark, pipeline_path(folder)) is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        manifest = outputs.read_metadata(spark, pipeline_path(folder))
        if manifest is None:
            raise FileNotFoundError(f"there is no saved model in {folder}")
        pipeline = PipelineModel.load(
            outputs.resolve_read_path(spark, pipeline_path(folder))
        )
        return cls(
            pipeline, **manifest | {"settings": BoostedTrees(**manifest["settings"])}
        )

    def saved_nodes(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the tree node table that Spark ML wrote when the model was saved."""
        stages_dir = f"{outputs.resolve_read_path(spark, pipeline_path(folder))}/stages"
        nodes_df = spark.read.parquet(
            f"{stages_dir}/{files.list_dir(spark, stages_dir)[-1]}/data"
        )
        return nodes_df.select("treeID", "nodeData.*")


def pipeline_path(folder: str) -> str:
    """Return the ``PipelineModel.load`` path for the model saved in ``folder``."""
    return f"{folder}/pipeline"


def _cast_to_double(rows: DataFrame, features: list[str]) -> DataFrame:
    """Cast features to double so Spark's imputer does not truncate means in integer columns."""
    cols_to_cast = [
        name for name, dtype in rows.dtypes if name in features and dtype != "double"
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in cols_to_cast})
