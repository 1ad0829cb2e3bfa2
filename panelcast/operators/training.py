"""Distributed training with local AdamW and weight averaging (McMahan et al., 2017).

Each epoch reshuffles all customers into batches and assigns the batches to workers. In each round
of an epoch, every worker starts from the shared weights and takes one AdamW step per batch. The
weights and both moments are then averaged, weighted by each worker's customer count. An embedding
row is averaged only over the workers that used it. The number of sequential steps per epoch thus
scales with the data, and the number of tasks per round with the cluster.

Layer weights and local embedding rows are averaged on the executors. The driver receives one
compressed copy per round, whose size is independent of the data. All other embedding rows remain
in a Spark table; see ``operators.vectors``.

Each round is shared by all models being trained. An epoch's first round also validates its starting
weights, which saves a pass over the data; its updates are discarded if those weights turn out to be
final. For a fixed worker count, batches, seeds and summation order depend only on the data, so
retried tasks and resumed fits produce the same model.
"""

from __future__ import annotations

import io
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import quote as url_quote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.literals import array_sql
from panelcast.kernels.descent import ShardTrainer, TrainingUpdate, unflatten
from panelcast.kernels.network import Architecture, Network
from panelcast.operators.models import (
    Epoch,
    Forecaster,
    ModelOptions,
    family,
    select_local_codes,
    get_parameter_shapes,
    get_category_indices_by_table,
)
from panelcast.operators.shards import (
    ShardedDataset,
    RoundResults,
    Schedule,
    RoundTask,
    stage_sharded_dataset,
)
from panelcast.operators.vectors import (
    MAX_LOCAL_CODES,
    STATES_SCHEMA,
    RemoteStates,
    initialise_vectors,
    with_zero_moments,
)
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import cached
from panelcast.spec import COHORT, EVERYONE, SPLIT, SPLITS, TRAIN, PanelSpec

log = logging.getLogger(__name__)

# Batch log records are buffered on the executors until the epoch ends or this many rounds pass.
ROUNDS_PER_WRITE = 16


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and parallelism settings.

    The learning rate is multiplied by ``rate_decay`` after every epoch. The final model uses the
    last epoch's weights, so they should not come from a few large, noisy steps.

    AdamW's ``epsilon`` is far above the usual 1e-8. Most features and categories are rare, and
    without that damping their sparse gradients get full-size steps, which causes overfitting.

    At most ``workers`` batches are processed in parallel; the default is one per cluster core. A
    cohort uses only as many workers as it can supply with about ``shard_rows`` customers each. At
    most ``fan_in`` worker results are merged at once. Every task keeps a local copy of the first
    ``held_codes`` rows of each embedding table.

    With ``reshuffle_validation``, validation batches are also reshuffled every epoch. This adds
    noise to the mean of the batch means, so early stopping uses the mean over all customers.
    """

    max_epochs: int = 50
    patience: int = 3
    batch_size: int = 128
    learning_rate: float = 0.01
    rate_decay: float = 0.95
    weight_decay: float = 1e-5
    epsilon: float = 3e-5
    shard_rows: int = 1_280
    fan_in: int = 64
    workers: int | None = None
    held_codes: int = MAX_LOCAL_CODES
    reshuffle_validation: bool = False

    def __post_init__(self):
        values = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        zero_ok = [
            values.pop(n)
            for n in ("weight_decay", "held_codes", "reshuffle_validation")
        ]
        if min(values.values()) <= 0 or min(zero_ok) < 0 or self.fan_in < 2:
            raise ValueError(
                f"settings must be positive, and the fan-in at least 2: {self}"
            )


DEFAULT_TRAINING = TrainingSettings()


@dataclass(frozen=True)
class Candidate:
    """A model to train on one cohort's sequences, from scratch or warm-started from ``start``."""

    name: str
    architecture: Architecture
    cohort: str = EVERYONE
    start: Forecaster | None = field(default=None, repr=False)

    @classmethod
    def of_family(
        cls, name: str, options: ModelOptions | None = None, **overrides
    ) -> Candidate:
        """Create a candidate for all customers, named after its model family."""
        return cls(name, family(name, **overrides | dict(options or {})))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled sequences that are cheap to re-read, with split sizes and mean training labels."""

    sequences: DataFrame
    sizes: dict[str, dict[str, int]]
    mean_labels: dict[str, list[float]]

    @classmethod
    def describe(cls, sequences: DataFrame, spec: PanelSpec) -> TrainingSet:
        # Sum as integers so that the means do not depend on row order.
        means = array_sql(
            f"sum(bigint(if({SPLIT} = '{TRAIN}', scaled_labels[{i}], 0) * 1e6)) / count(*) / 1e6"
            for i in range(spec.horizons)
        )
        stats = (
            sequences.groupBy(COHORT, SPLIT)
            .agg(expr("count(*)"), expr(means))
            .collect()
        )
        sizes = {cohort: dict.fromkeys(SPLITS, 0) for cohort, *_ in stats}
        for cohort, split, count, _ in stats:
            sizes[cohort][split] = count
        mean_labels = {
            cohort: mean for cohort, split, _, mean in stats if split == TRAIN
        }
        return cls(sequences, sizes, mean_labels)

    def size(self, split: str, cohort: str = EVERYONE) -> int:
        return self.sizes.get(cohort, {}).get(split, 0)


@dataclass
class _TrainingRun:
    """Training state of one candidate. ``trained`` holds totals for batches awaiting validation."""

    name: str
    descent: ShardTrainer
    schedule: Schedule
    settings: TrainingSettings
    state: np.ndarray | None = None
    remote: RemoteStates | None = None
    epochs: list[Epoch] = field(default_factory=list)
    trained: Counter = field(default_factory=Counter)

    @classmethod
    def of(
        cls,
        candidate: Candidate,
        data: TrainingSet,
        vocabulary: Vocabulary,
        spec: PanelSpec,
        settings: TrainingSettings,
    ) -> _TrainingRun:
        """Create an uninitialised run; call ``begin`` or resume it from a checkpoint before use."""
        architecture = candidate.architecture
        cohort = candidate.cohort
        warm_start = candidate.start
        if not (num_rows := data.size(TRAIN, cohort)):
            raise ValueError(f"there are no training sequences for {candidate.name}")
        shapes = get_parameter_shapes(architecture, vocabulary, spec, cohort)
        local_codes = select_local_codes(
            architecture, vocabulary, spec, cohort, settings.held_codes
        )
        if warm_start:
            if warm_start.shapes != shapes:
                raise ValueError(
                    f"{candidate.name} has other shapes than {warm_start.name}"
                )
            local_codes = warm_start.network.held
        trainer = ShardTrainer(
            cohort,
            architecture,
            shapes
            | {
                name: (len(codes), shapes[name][1])
                for name, codes in local_codes.items()
            },
            get_category_indices_by_table(architecture, spec),
            spec.seed,
            settings.batch_size,
            settings.learning_rate,
            settings.rate_decay,
            settings.weight_decay,
            settings.epsilon,
            local_codes,
            tuple(f"emb_{name}" for name in architecture.zero_for_code_0),
        )
        schedule = Schedule.of(
            num_rows, settings.batch_size, settings.shard_rows, settings.workers
        )
        return cls(candidate.name, trainer, schedule, settings)

    def begin(self, data: TrainingSet, warm_start: Forecaster | None) -> None:
        self.state = self.descent.initial_state(data.mean_labels[self.descent.cohort])
        if warm_start:
            for name, values in unflatten(self.state[0], self.descent.shapes).items():
                values[:] = warm_start.network.params[name]
        if self.descent.held:
            spark = data.sequences.sparkSession
            vectors = (
                warm_start.remote
                if warm_start
                else initialise_vectors(spark, self.descent)
            )
            self.remote = RemoteStates(with_zero_moments(vectors))

    @property
    def is_over(self) -> bool:
        bad_epochs = self.epochs[-1].rises if self.epochs else 0
        return (
            len(self.epochs) >= self.settings.max_epochs
            or bad_epochs >= self.settings.patience
        )

    @property
    def next_epoch(self) -> int:
        return len(self.epochs) + bool(self.trained) + 1

    def turn(self, epoch_no: int, round_no: int) -> RoundTask:
        global_step = (
            epoch_no - 1
        ) * self.schedule.updates + round_no * self.schedule.steps
        should_validate = round_no == 0 and bool(self.trained)
        should_train = epoch_no <= self.settings.max_epochs
        return RoundTask(
            self.state, self.remote, global_step, should_validate, should_train
        )

    def close_epoch(self, metrics: Mapping[str, float]) -> None:
        val_loss, val_mse, bad_epochs = None, None, 0
        if metrics["val_rows"]:
            val_loss = metrics["val_loss"] / metrics["val_batches"]
            val_mse = metrics["val_error"] / metrics["val_rows"]
            for previous in self.epochs[-1:]:
                use_mse = self.settings.reshuffle_validation
                is_worse = (
                    val_mse > previous.val_mse
                    if use_mse
                    else val_loss > previous.val_loss
                )
                bad_epochs = previous.rises + 1 if is_worse else 0
        train_loss = self.trained["loss"] / self.trained["batches"]
        self.epochs.append(
            Epoch(len(self.epochs) + 1, train_loss, val_loss, val_mse, bad_epochs)
        )
        self.trained.clear()
        log.info("%s: %s", self.name, self.epochs[-1])

    def adopt(self, update: TrainingUpdate, results: RoundResults) -> None:
        """Update the training state with a round's averaged weights and moments."""
        average = update.sums[:-1] / update.sums[-1]
        if not np.isfinite(average).all():
            raise FloatingPointError(f"{self.name} diverged; lower the learning rate")
        if self.remote:
            self.remote.average(results.changes(self.name))
        self.state[:, update.positions] = average
        self.trained.update(update.totals)

    def forecaster(self) -> Forecaster:
        trainer = self.descent
        params = unflatten(self.state[0].astype(np.float64), trainer.shapes)
        network = Network(
            trainer.architecture, params, readers=trainer.readers, held=trainer.held
        )
        remote_vectors = self.remote and self.remote.vectors()
        return Forecaster(
            self.name, network, trainer.cohort, tuple(self.epochs), remote_vectors
        )


@dataclass(frozen=True)
class _EpochCheckpointStore:
    """Epoch checkpoints on shared storage. Writes the state, then a marker with the losses."""

    folder: Folder
    data: TrainingSet
    settings: TrainingSettings

    def cores_at_the_start(self, current_cores: int) -> int:
        """Return the initial core count, so resizing the cluster does not change worker count."""
        if not self.folder.read_marker("cluster.json"):
            self.folder.write_marker("cluster.json", {"cores": current_cores})
        return self.folder.read_marker("cluster.json")["cores"]

    def _setup(self, run: _TrainingRun) -> str:
        cohort = run.descent.cohort
        data_summary = self.data.size(TRAIN, cohort), self.data.mean_labels[cohort]
        return f"{run.descent} {self.settings} {data_summary}"

    def save(self, run: _TrainingRun) -> None:
        stem = f"{url_quote(run.name, safe='')}/epoch-{len(run.epochs):05d}"
        buffer = io.BytesIO()
        np.save(buffer, run.state)
        self.folder.write_bytes(f"{stem}.npy", buffer.getvalue())
        if run.remote:
            run.remote.states.write.parquet(
                self.folder / f"{stem}.vectors", "overwrite"
            )
        marker = {"setup": self._setup(run), "epochs": run.epochs, "stem": stem}
        self.folder.write_marker(f"{stem}.json", marker)

    def resume(self, run: _TrainingRun) -> bool:
        """Restore a run from its latest checkpoint and return whether one was found."""
        name = url_quote(run.name, safe="")
        marker = self.folder.last_marker(name)
        if not marker:
            return False
        if marker["setup"] != self._setup(run):
            raise ValueError(
                f"{self.folder / name} holds a fit of other settings or data"
            )
        stem, run.epochs = marker["stem"], [Epoch(*epoch) for epoch in marker["epochs"]]
        run.state = np.load(io.BytesIO(self.folder.read_bytes(f"{stem}.npy")))
        if run.descent.held:
            reader = self.folder.spark.read.schema(STATES_SCHEMA)
            run.remote = RemoteStates(reader.parquet(self.folder / f"{stem}.vectors"))
        log.info("%s resumes after epoch %d", run.name, len(run.epochs))
        return True


def _count_driver_replicas(runs: Sequence[_TrainingRun]) -> int:
    """Return how many model replicas the driver may collect.

    With one round per epoch and at most one replica per worker, the results are small enough to
    skip the final aggregation stage.
    """
    settings = runs[0].settings
    few_replicas = sum(run.schedule.workers for run in runs) <= settings.workers
    return (
        settings.fan_in
        if few_replicas and all(run.schedule.rounds == 1 for run in runs)
        else 1
    )


def _run_epoch(
    dataset: ShardedDataset,
    epoch_no: int,
    runs: Sequence[_TrainingRun],
    checkpoints: _EpochCheckpointStore | None,
    batch_log: str | None,
) -> None:
    """Execute all rounds of an epoch for the runs whose next epoch is ``epoch_no``."""
    runs, round_no = [run for run in runs if run.next_epoch == epoch_no], 0
    pending_logs: list[DataFrame] = []

    def flush_batch_log():
        if pending_logs:
            log_df = reduce(DataFrame.union, pending_logs).coalesce(sum(dataset.tasks))
            log_df.write.parquet(batch_log, "append")
            pending_logs.clear()

    with ExitStack() as cache_stack:
        while runs := [
            run for run in runs if round_no < run.schedule.rounds and not run.is_over
        ]:
            tasks = {run.name: run.turn(epoch_no, round_no) for run in runs}
            results = dataset.play(epoch_no, round_no, tasks)
            has_remote_rows = any(run.remote for run in runs)
            if batch_log or has_remote_rows:
                cache_stack.enter_context(cached(results.rows))
            updates = results.outcomes(
                runs[0].settings.fan_in, _count_driver_replicas(runs)
            )
            if batch_log:
                pending_logs.append(results.batch_log())
            # Lost log records cannot be recomputed once their remote rows are superseded, and a
            # checkpointed epoch must have a complete log.
            should_flush = (
                has_remote_rows or checkpoints or len(pending_logs) >= ROUNDS_PER_WRITE
            )
            if should_flush:
                flush_batch_log()
            for run in runs:
                if tasks[run.name].validates:
                    run.close_epoch(updates[run.name].totals)
                    if checkpoints:
                        checkpoints.save(run)
                if not run.is_over:
                    run.adopt(updates[run.name], results)
            if should_flush:
                cache_stack.close()
            round_no += 1
        flush_batch_log()


def fit_forecasters(
    data: TrainingSet,
    candidates: Sequence[Candidate],
    vocabulary: Vocabulary,
    spec: PanelSpec,
    settings: TrainingSettings = DEFAULT_TRAINING,
    progress: Folder | None = None,
    pause_after: int | None = None,
    batch_log: str | None = None,
) -> list[Forecaster]:
    """Train the candidates in parallel on mean squared error, keeping their final weights.

    Each stops early once its validation loss has increased for ``patience`` consecutive epochs. If
    ``progress`` is set, every completed epoch is checkpointed there and a later call resumes from
    the latest checkpoint. ``pause_after`` ends this call after that epoch. Test sequences are not
    used.

    ``batch_log`` is a Parquet directory that receives one record per batch. A model that stops
    early also leaves records from one discarded round, with an epoch number past its final epoch.
    """
    if len({candidate.name for candidate in candidates}) != len(candidates):
        raise ValueError("every candidate needs a name of its own")
    checkpoints = progress and _EpochCheckpointStore(progress, data, settings)
    cores = data.sequences.sparkSession.sparkContext.defaultParallelism
    settings = replace(
        settings,
        max_epochs=min(settings.max_epochs, pause_after or settings.max_epochs),
        workers=settings.workers
        or (checkpoints.cores_at_the_start(cores) if checkpoints else cores),
    )
    runs = [
        _TrainingRun.of(candidate, data, vocabulary, spec, settings)
        for candidate in candidates
    ]
    for run, candidate in zip(runs, candidates):
        if not (checkpoints and checkpoints.resume(run)):
            run.begin(data, candidate.start)

    if not all(run.is_over for run in runs):
        schedules = {run.descent.cohort: run.schedule for run in runs}
        dataset = stage_sharded_dataset(
            data.sequences, schedules, {run.name: run.descent for run in runs}, spec
        )
        while next_epochs := [run.next_epoch for run in runs if not run.is_over]:
            epochs = range(min(next_epochs), settings.max_epochs + 2)[
                : dataset.epochs_per_deal
            ]
            with dataset.dealt(
                epochs, settings.reshuffle_validation
            ) as shuffled_dataset:
                for epoch_no in epochs:
                    _run_epoch(shuffled_dataset, epoch_no, runs, checkpoints, batch_log)
    return [run.forecaster() for run in runs]
