"""Resumable end-to-end job, from raw tables to a saved model and its report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.errors import SEGMENT_METRICS
from panelcast.functions.literals import quote
from panelcast.operators import reports
from panelcast.operators.models import ModelOptions
from panelcast.operators.sequences import filter_trainable
from panelcast.operators.training import (
    DEFAULT_TRAINING,
    Candidate,
    TrainingSet,
    TrainingSettings,
    fit_forecasters,
)
from panelcast.plans.datasets import save_datasets, load_saved_sequences
from panelcast.plans.inputs import Inputs
from panelcast.plans.reports import save_report
from panelcast.plans.training import PAIR_COLUMNS, predict_test_pairs
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import resolve_output_folder
from panelcast.sources.dataset_store import DatasetStore
from panelcast.sources.model_store import ModelStore
from panelcast.sources.sequence_store import SequenceStore
from panelcast.spec import DEFAULT_SPEC, EVERYONE, HORIZON, MODEL, PanelSpec

log = logging.getLogger(__name__)


class Workflow:
    """A five-stage pipeline whose stages share data only through saved outputs.

    Each stage gets a completion marker when it finishes. A restart reruns the first incomplete
    stage and all later ones; training resumes from its last checkpointed epoch.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: Folder,
        candidate: Candidate,
        settings: TrainingSettings,
    ):
        self.inputs = inputs
        self.folder = folder
        self.candidate = candidate
        self.settings = settings
        self.spec = inputs.spec
        self.dataset = DatasetStore(folder.child("dataset"), self.spec)
        self.sequences = SequenceStore(folder.child("sequences"), self.spec)
        self.models = ModelStore(folder.child("models"))
        self.levels = reports.funnel_levels(self.spec)

    @property
    def stages(self) -> dict[str, Callable[[], None]]:
        return {
            "dataset": self.prepare,
            "sequences": self.build_sequences,
            "model": self.train,
            "predictions": self.predict,
            "report": self.report,
        }

    def prepare(self) -> None:
        save_datasets(self.inputs, self.dataset.folder)

    def build_sequences(self) -> None:
        padded_df = load_saved_sequences(self.dataset, EVERYONE)
        trainable_df = filter_trainable(padded_df, self.spec, keep_subscribers=True)
        self.sequences.save(trainable_df, self.dataset.layout(EVERYONE))

    def train(self) -> None:
        training_set = TrainingSet.describe(self.sequences.read(), self.spec)
        fit = self.dataset.fit(EVERYONE)
        checkpoint_dir = self.folder.child("progress")
        models = fit_forecasters(
            training_set,
            [self.candidate],
            fit.vocabulary,
            self.spec,
            self.settings,
            checkpoint_dir,
        )
        self.models.save(models, fit)

    def predict(self) -> None:
        model, fit = self.models.load(self.candidate.name, self.spec)
        segments = reports.level_inputs(self.levels)
        pairs_df = predict_test_pairs(
            self.sequences.read(), [model], fit, self.spec, segments
        )
        pairs_df = pairs_df.select(MODEL, *PAIR_COLUMNS, *map(quote, segments))
        pairs_df.write.parquet(self.folder / "predictions", mode="overwrite")

    def report(self) -> None:
        pairs_df = self.inputs.spark.read.parquet(self.folder / "predictions")
        save_report(pairs_df, self.levels, self.folder.child("report"))

    def run(self) -> None:
        run_signature = (
            f"{self.inputs.signature()} {self.candidate} {self.settings} {self.spec}"
        )
        markers = {
            name: self.folder.read_marker(f"finished/{name}.json")
            for name in self.stages
        }
        if any(
            marker and marker["setup"] != run_signature for marker in markers.values()
        ):
            raise ValueError(
                f"{self.folder.path} holds a run with other settings or input files"
            )
        pending_stages = list(dropwhile(markers.get, self.stages))
        for name in filter(markers.get, pending_stages):
            self.folder.write_marker(f"finished/{name}.json", {})
        for name in pending_stages:
            log.info("running stage %s", name)
            self.stages[name]()
            self.folder.write_marker(f"finished/{name}.json", {"setup": run_signature})


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cnn_lstm",
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Prepare, train, predict and report; return test error metrics by horizon and state.

    ``model`` selects the model family, ``options`` overrides its settings and ``spec`` defines the
    calendars. Rerun with the same ``output_dir`` to resume an interrupted run.
    """
    candidate = Candidate.of_family(model, options)
    folder = resolve_output_folder(spark, output_dir, "forecast_end_to_end")
    Workflow(Inputs(spark, data_dir, spec), folder, candidate, settings).run()
    state_metrics_df = spark.read.parquet(folder / "report/metrics").filter(
        "report_level = 'state'"
    )
    return state_metrics_df.select(HORIZON, quote(spec.state), *SEGMENT_METRICS)
