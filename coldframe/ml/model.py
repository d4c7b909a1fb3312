"""Save, load and score with a fitted classifier and its metadata."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.ml.trees import extract_forest_nodes, forest_probability
from coldframe.sources.commits import (
    Version,
    get_latest_version,
    generate_folder_name,
    publish,
)
from coldframe.sources.files import Location

_PIPELINE_DIR = "pipeline"
_METADATA_FILE = "metadata.json"


class ModelUnavailableError(FileNotFoundError):
    pass


@dataclass(frozen=True)
class ModelMetadata:
    """Metadata saved with a model. ``features`` lists its input columns, which are resolved by name."""

    version: str
    trained_at: str
    features: list[str]
    umidade_solo_threshold: float
    medians: dict[str, float] = field(default_factory=dict)
    params: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Model:
    """A fitted Spark ML pipeline whose last stage is a binary classifier."""

    pipeline: PipelineModel
    metadata: ModelMetadata

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, ``proba_irrigar`` and ``margin``.

        If the classifier outputs only margins, the probability is the sigmoid of the margin; otherwise ``margin`` is
        null. If it outputs neither probabilities nor margins, the probability is null too. Missing feature columns are
        treated as all null.
        """
        scored = self.pipeline.transform(self._with_every_feature(df))

        def get_output_col(param: str) -> str | None:
            return (
                self.classifier.getOrDefault(param)
                if self.classifier.hasParam(param)
                else None
            )

        margin = probability = F.lit(None).cast("double")
        if get_output_col("probabilityCol"):
            probability = vector_to_array(F.col(get_output_col("probabilityCol")))[1]
            pred = probability > 0.5
        elif get_output_col("rawPredictionCol"):
            margin = vector_to_array(F.col(get_output_col("rawPredictionCol")))[1]
            probability = 1 / (1 + F.exp(-margin))
            pred = margin > 0
        else:
            pred = F.col(get_output_col("predictionCol"))
        output_cols = (
            pred.cast("int").alias("pred"),
            probability.alias("proba_irrigar"),
            margin.alias("margin"),
        )
        return scored.select(*df.columns, *output_cols)

    def score_in_bulk(self, df: DataFrame) -> DataFrame:
        """Return the same result as ``score``, optimized for large inputs.

        Extracting a random forest's nodes has a fixed setup cost but makes scoring much cheaper per row.
        """
        forest = self.classifier
        if (
            not isinstance(forest, RandomForestClassificationModel)
            or forest.numClasses != 2
        ):
            return self.score(df)
        nodes = extract_forest_nodes(df.sparkSession, forest)
        if nodes["by_category"].any():
            return self.score(df)
        features_df = PipelineModel(self.pipeline.stages[:-1]).transform(
            self._with_every_feature(df)
        )
        scored = features_df.withColumn(
            "proba_irrigar", forest_probability(nodes, forest.getFeaturesCol())
        )
        output_cols = (
            F.expr("int(proba_irrigar > 0.5) AS pred"),
            "proba_irrigar",
            F.expr("double(NULL) AS margin"),
        )
        return scored.select(*df.columns, *output_cols)

    def _with_every_feature(self, df: DataFrame) -> DataFrame:
        missing_cols = {
            name: F.lit(None).cast("double")
            for name in self.metadata.features
            if name not in df.columns
        }
        return df.withColumns(missing_cols)


def save_model(model: Model, location: Location) -> None:
    """Commit the pipeline and metadata atomically, replacing the previous version only after both are written."""
    version_number = get_latest_version(location).number + 1
    folder = generate_folder_name(location, version_number, "replace")
    model.pipeline.save((location / folder / _PIPELINE_DIR).path)
    (location / folder / _METADATA_FILE).write_text(
        json.dumps(asdict(model.metadata), indent=2)
    )
    publish(location, folder, Version(version_number, [folder]))


def load_latest_model(location: Location) -> Model:
    """Load the latest model version saved at ``location``."""
    folders = get_latest_version(location).folders
    if not folders:
        raise ModelUnavailableError(
            f"no saved model at {location.path}; train one first"
        )
    return _load_model_version(location / folders[0])


@lru_cache(maxsize=4)
def _load_model_version(folder: Location) -> Model:
    """Load and cache one model version.

    Commits are immutable, so a stream can request the latest model in every micro-batch and read each version once.
    """
    for artifact in (_PIPELINE_DIR, _METADATA_FILE):
        if not (folder / artifact).exists():
            raise ModelUnavailableError(
                f"the model at {folder.path} lacks its {artifact}"
            )
    metadata = json.loads((folder / _METADATA_FILE).read_text() or "{}")
    if not metadata.get("features"):
        raise ModelUnavailableError(f"the model at {folder.path} has no feature list")
    return Model(
        PipelineModel.load((folder / _PIPELINE_DIR).path), ModelMetadata(**metadata)
    )
