"""Reshard the training data for each epoch and run training rounds on it.

Each epoch shuffles all of a cohort's customers into batches with ``sampling.deal_batches`` and
assigns the batches to workers round-robin. A *shard* is the set of batches that one worker
processes between two weight-averaging steps, and a *round* is one Spark job with a task per shard.
Each customer is sent over the network once per epoch, packed into a compressed *block* (the
``parcel`` column) with others from its shard, and stays cached on its worker until its round runs.

Validation can need more shards than there are workers, in which case a worker processes several
sequentially. Giving those shards their own partitions would leave idle tasks in all later rounds,
and the number of idle tasks would grow quadratically with the data size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline, lit
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.draws import sampling_key
from panelcast.functions.literals import typed_literal, index_in
from panelcast.kernels.batches import (
    STATE_ROW_TYPE,
    from_table_rows,
    to_table_rows,
    to_tensor,
    replace_infinities,
)
from panelcast.kernels.descent import ShardTrainer, TrainingUpdate
from panelcast.kernels.records import (
    PACKED_FIELDS,
    Codebook,
    from_parcel,
    group_by_keys,
    coalesce_batches,
    iter_key_groups,
    serialize_rows,
)
from panelcast.operators.ranking import rank_by_random_key
from panelcast.operators.sampling import deal_batches
from panelcast.operators.vectors import RemoteStates, get_remote_keys
from panelcast.runtime.workspace import cached
from panelcast.spec import COHORT, ENTITY, MODEL, SPLIT, TEST, TRAIN, VAL, PanelSpec

# Maximum customers that a task holds, and that a worker trains on between weight-averaging steps.
MAX_SHARD_ROWS = 16_384
# Optional sequence column whose per-batch mean is logged alongside the batch loss.
BASELINE = "baseline_loss"
# Number of sequences sampled to find common values. Affects only compression, never the results.
CODEBOOK_EXAMPLES = 2_000
# Bytes of packed records that a task buffers before grouping them into blocks.
HEAP_BYTES = 64 << 20

_OUTCOME_SCHEMA = pa.schema(
    {MODEL: pa.string(), "shard": pa.int64(), "outcome": pa.binary()}
)
_BATCH_LOG_FIELDS = {
    "epoch_no": pa.int32(),
    "phase": pa.string(),
    "batch_no": pa.int32(),
}
_BATCH_LOG_FIELDS |= {"batch_size": pa.int32(), "updates_before": pa.int64()}
_BATCH_LOG_FIELDS |= {"loss": pa.float64(), BASELINE: pa.float64()}
_DETAIL_FIELDS = {
    "rows": pa.int64(),
    "changed": pa.list_(STATE_ROW_TYPE),
    "lines": pa.list_(pa.struct(_BATCH_LOG_FIELDS)),
}
_RESULT_SCHEMA = pa.unify_schemas([_OUTCOME_SCHEMA, pa.schema(_DETAIL_FIELDS)])


@dataclass(frozen=True)
class Schedule:
    """The split of an epoch's ``batches`` across ``workers``, with up to ``steps`` each per round."""

    batches: int
    workers: int
    steps: int

    @classmethod
    def of(cls, rows: int, batch_size: int, shard_rows: int, workers: int) -> Schedule:
        """Build a schedule that uses as many ``workers`` as can get about ``shard_rows`` rows each.

        Once all workers are in use, the number and length of rounds both grow with the square root
        of the rows per worker. At that rate, local SGD converges as fast as averaging after every
        step (Stich, 2019).
        """
        num_batches = ceil(rows / batch_size)
        workers = min(workers, ceil(rows / shard_rows), num_batches)
        rows_per_worker = rows / workers
        num_rounds = max(
            round(sqrt(rows_per_worker / shard_rows)),
            ceil(rows_per_worker / MAX_SHARD_ROWS),
        )
        return cls(num_batches, workers, ceil(num_batches / (workers * num_rounds)))

    @property
    def updates(self) -> int:
        """The maximum number of sequential update steps in an epoch."""
        return ceil(self.batches / self.workers)

    @property
    def rounds(self) -> int:
        return ceil(self.updates / self.steps)


class RoundTask(NamedTuple):
    """A model's current training state and the phases it should run in a round."""

    state: np.ndarray
    remote: RemoteStates | None
    updates: int
    validates: bool
    trains: bool


@dataclass(frozen=True)
class RoundResults:
    """A round's results: one row per model and shard, with at most ``most_shards`` per model."""

    rows: DataFrame
    most_shards: int

    def outcomes(
        self, fan_in: int, max_driver_partials: int
    ) -> dict[str, TrainingUpdate]:
        """Sum each model's updates by tree aggregation, merging at most ``fan_in`` per node.

        The driver collects at most ``max_driver_partials`` partial sums per model. This limit does
        not affect the averaged result.
        """
        schema = _OUTCOME_SCHEMA

        def sum_updates(rows):
            sorted_rows = sorted(rows, key=lambda row: row["shard"])
            return TrainingUpdate.total(
                [TrainingUpdate.from_bytes(row["outcome"]) for row in sorted_rows]
            )

        def aggregate_level(partials, is_root):
            def sum_group(key, table):
                name, group = (part.as_py() for part in key)
                total = sum_updates(table.to_pylist()).to_bytes(averaged=is_root)
                return pa.table([[name], [group], [total]], schema=schema)

            groups = partials.selectExpr("*", f"shard DIV {fan_in} AS group").groupBy(
                MODEL, "group"
            )
            return groups.applyInArrow(sum_group, from_arrow_schema(schema))

        results = self.rows.selectExpr(*schema.names)
        num_partials = self.most_shards
        while num_partials > max_driver_partials:
            num_partials = ceil(num_partials / fan_in)
            results = aggregate_level(results, is_root=num_partials == 1)
        collected = results.collect()
        names = {row[MODEL] for row in collected}
        return {
            name: sum_updates(row for row in collected if row[MODEL] == name)
            for name in names
        }

    def changes(self, model: str) -> DataFrame:
        """Return the remote embedding rows updated by each of a model's shards."""
        return self.rows.where(col(MODEL) == model).selectExpr(
            "shard", "rows", "inline(changed)"
        )

    def batch_log(self) -> DataFrame:
        return self.rows.selectExpr(MODEL, "inline(lines)")


@dataclass(frozen=True)
class ShardedDataset:
    """The training and validation customers of a set of cohorts, with their model trainers.

    Each customer row has its index within its split (``place``), the size of that split
    (``total``) and its cohort's sharding ``plan``.
    """

    rows: DataFrame
    descents: Mapping[str, ShardTrainer]
    # The trainers and the codebook, with their kernels; pickled once instead of in every round.
    pickled: bytes
    # Worker count per cohort, and the maximum shard count of any cohort in an epoch's first round.
    tasks: list[int]
    most_shards: int
    # Small datasets are sharded for several epochs in one shuffle, as many as fit in a task.
    epochs_per_deal: int

    @contextmanager
    def dealt(
        self, epochs: range, reshuffle_validation: bool
    ) -> Iterator[ShardedDataset]:
        """Yield the dataset shuffled for ``epochs`` as cached blocks, one partition per round task.

        An epoch's first round also includes the validation batches, which evaluate the weights
        from the previous epoch.
        """
        trainer = next(iter(self.descents.values()))
        is_train = f"{SPLIT} = '{TRAIN}'"
        batch_idx = "(batch_no - 1)"
        round_no = f"if({is_train}, {batch_idx} DIV (plan.workers * plan.steps), 0)"
        # Each shard gets a unique task ID; that ID modulo the partition count is its worker.
        worker = "plan.first_task + shard % plan.workers"
        wave = "shard DIV plan.workers"
        blocks = (
            self.rows.selectExpr(
                "*", f"explode(sequence({epochs[0]}, {epochs[-1]})) AS epoch"
            )
            .selectExpr(
                "*", f"if({is_train} OR {reshuffle_validation}, epoch, 0) AS epoch_no"
            )
            .transform(deal_batches, trainer.batch_size, trainer.seed)
            .selectExpr(
                "* EXCEPT (plan, total, epoch_no)",
                f"int({is_train}) AS is_train",
                f"{round_no} AS round_no",
                f"{batch_idx} % if({is_train}, plan.workers, plan.shards) AS shard",
                f"int({worker} + ({wave}) * {sum(self.tasks)}) AS task",
            )
            .transform(_pack_shard_blocks)
            # A string round key is not inlined by codegen, so all rounds reuse the generated code.
            .selectExpr(
                "* EXCEPT (epoch, round_no)", "concat(epoch, '/', round_no) AS round"
            )
            .repartitionById(sum(self.tasks), "task")
            .sortWithinPartitions("round", "task")
        )
        with cached(blocks):
            yield replace(self, rows=blocks)

    def _fetched(self, rows: DataFrame, name: str, remote: RemoteStates) -> DataFrame:
        trainer = self.descents[name]
        cohort_df = rows.where(col(COHORT) == trainer.cohort)
        requests = cohort_df.select(
            "task", inline(get_remote_keys(trainer.readers, trainer.held))
        )
        fetched = remote.fetch(requests.distinct()).withColumn(MODEL, lit(name))
        return fetched.withColumnRenamed("task", "asker")

    def play(
        self, epoch_no: int, round_no: int, round_tasks: Mapping[str, RoundTask]
    ) -> RoundResults:
        """Lazily run a round: apply each model to its cohort's shards and their remote rows."""
        pickled, schema = self.pickled, _RESULT_SCHEMA
        task_args = {
            name: tuple(task._replace(remote=None))
            for name, task in round_tasks.items()
        }

        def read_batches(shard, is_train):
            blocks = (
                shard["parcel"]
                .filter(pc.equal(shard["is_train"], is_train))
                .to_pylist()
            )
            if not blocks:
                return {}
            records = pa.concat_batches(list(map(from_parcel, blocks))).sort_by("place")
            batch_numbers, starts = np.unique(
                records["batch_no"].to_numpy(), return_index=True
            )
            batches = (
                records[start:end] for start, end in pairwise([*starts, len(records)])
            )
            return dict(zip(batch_numbers.tolist(), batches))

        def unpack_batches(batches, codebook, baselines):
            """Unpack batches lazily, so each is still in the CPU cache when it is used."""
            for batch in map(codebook.unpack, batches.values()):
                baselines.append(batch["baseline"].mean())
                yield batch

        def iter_log_rows(epoch, phase, batches, losses, baselines, updates):
            for i, (batch_no, batch) in enumerate(batches.items()):
                updates_before = updates + i * (phase == TRAIN)
                yield epoch, phase, batch_no, len(batch), updates_before, losses[
                    i
                ], baselines[i]

        def process_shard(shard, fetched):
            (trainers, codebook), results = pickle.loads(pickled), []
            cohort = shard[COHORT][0].as_py()
            shard_no = shard["shard"][0].as_py()
            phase_batches = read_batches(shard, 1), read_batches(shard, 0)
            for name, (state, _, updates, do_validate, do_train) in task_args.items():
                if (trainer := trainers[name]).cohort != cohort:
                    continue
                train = phase_batches[0] if do_train else {}
                val = phase_batches[1] if do_validate else {}
                remote_rows = trainer.held and to_table_rows(
                    fetched.filter(pc.equal(fetched[MODEL], name))
                )
                train_baselines, val_baselines = [], []
                batch_iters = unpack_batches(
                    train, codebook, train_baselines
                ), unpack_batches(val, codebook, val_baselines)
                result = trainer.visit(
                    shard_no, *batch_iters, state, remote_rows, updates, epoch_no
                )
                changed = from_table_rows(result.changed)
                log = [
                    *iter_log_rows(
                        epoch_no - 1,
                        VAL,
                        val,
                        result.val_losses,
                        val_baselines,
                        updates,
                    ),
                    *iter_log_rows(
                        epoch_no,
                        TRAIN,
                        train,
                        result.train_losses,
                        train_baselines,
                        updates,
                    ),
                ]
                update_bytes = result.outcome.to_bytes(averaged=True)
                scalar_cols = (
                    [name],
                    [shard_no],
                    [update_bytes],
                    [sum(map(len, train.values()))],
                )
                list_cols = pa.ListArray.from_arrays([0, len(changed)], changed), [log]
                results.append(
                    pa.record_batch([*scalar_cols, *list_cols], schema=schema)
                )
            return pa.Table.from_batches(results, schema)

        def process_partition(batches):
            for shard in iter_key_groups(batches, "task"):
                yield from process_shard(shard, None).to_batches()

        spark_schema = from_arrow_schema(schema)
        max_shards = self.most_shards if round_no == 0 else max(self.tasks)
        round_df = self.rows.where(f"round = '{epoch_no}/{round_no}'")
        if len(cohorts := {self.descents[name].cohort for name in round_tasks}) < len(
            self.tasks
        ):
            round_df = round_df.where(col(COHORT).isin(*cohorts))
        if not (
            remote := {
                name: task.remote for name, task in round_tasks.items() if task.remote
            }
        ):
            return RoundResults(
                round_df.mapInArrow(process_partition, spark_schema), max_shards
            )
        fetched = reduce(
            DataFrame.union, (self._fetched(round_df, *item) for item in remote.items())
        )
        shards, vectors = (
            df.repartitionById(sum(self.tasks), key).groupBy(key)
            for df, key in ((round_df.drop("cat_seq"), "task"), (fetched, "asker"))
        )
        return RoundResults(
            shards.cogroup(vectors).applyInArrow(process_shard, spark_schema),
            max_shards,
        )


def _pack_shard_blocks(rows: DataFrame) -> DataFrame:
    """Serialize the customers that a task sends to the same shard and phase into one block row.

    If the input has ``cat_seq``, the block's ``cat_seq`` concatenates all its customers' steps.
    """
    keys = ["epoch", "round_no", "task", "is_train"]
    buffer_bytes = HEAP_BYTES
    routing_cols = [*keys, COHORT, "shard"]
    payload_cols = ["place", "batch_no", *PACKED_FIELDS]
    code_cols = ["cat_seq"] * ("cat_seq" in rows.columns)

    def build_blocks(batches):
        for buffer in coalesce_batches(batches, buffer_bytes):
            buffer, offsets = group_by_keys(buffer, keys)
            blocks, payload = buffer.select(routing_cols).take(
                offsets[:-1]
            ), buffer.select(payload_cols)
            for name in code_cols:
                starts = buffer[name].offsets.take(offsets)
                steps = buffer[name].values
                blocks = blocks.append_column(
                    name, pa.ListArray.from_arrays(starts, steps)
                )
            serialized = [
                serialize_rows(payload[start:end]) for start, end in pairwise(offsets)
            ]
            yield blocks.append_column("parcel", pa.array(serialized, pa.binary()))

    schema = (
        rows.select(*routing_cols, *code_cols)
        .schema.toNullable()
        .add("parcel", "binary")
    )
    return rows.select(*routing_cols, *code_cols, *payload_cols).mapInArrow(
        build_blocks, schema
    )


def _packed(
    sequences: DataFrame, record_dtype: np.dtype, keep: list[str]
) -> tuple[DataFrame, Codebook]:
    """Return the sequences as packed ``record_dtype`` records, and the codebook to unpack them.

    The codebook is fitted on an executor, so no sequences are collected to the driver.
    """

    def to_records(batch):
        records = np.empty(len(batch), record_dtype)
        num_features = record_dtype["numerics"].shape[1]
        records["codes"] = to_tensor(batch["cat_seq"])
        numerics = to_tensor(batch["num_seq"])[..., -num_features:].astype(
            np.float32, copy=False
        )
        records["numerics"] = replace_infinities(numerics)
        records["labels"] = to_tensor(batch["scaled_labels"])
        records["baseline"] = batch[BASELINE].to_numpy(zero_copy_only=False)
        return records

    def fit_codebook(batches):
        fitted = Codebook.like(np.concatenate([to_records(batch) for batch in batches]))
        tables = fitted.usual, fitted.order, fitted.features, fitted.common
        yield pa.record_batch([[pickle.dumps(tables)]], ["tables"])

    def pack_batches(batches):
        for batch in batches:
            columns = batch.select(keep).columns + codebook.pack(to_records(batch))
            yield pa.record_batch(columns, [*keep, *PACKED_FIELDS])

    if BASELINE not in sequences.columns:
        sequences = sequences.withColumn(BASELINE, lit(None).cast("double"))
    record_cols = ["cat_seq", "num_seq", "scaled_labels", BASELINE]
    sample_df = sequences.select(record_cols).limit(CODEBOOK_EXAMPLES).coalesce(1)
    (codebook_row,) = sample_df.mapInArrow(fit_codebook, "tables binary").collect()
    codebook = Codebook(record_dtype, *pickle.loads(codebook_row.tables))
    fields = [
        sequences.select(keep).schema.toDDL(),
        *(f"{name} binary" for name in PACKED_FIELDS),
    ]
    inputs = sequences.select(*dict.fromkeys([*keep, *record_cols]))
    return inputs.mapInArrow(pack_batches, ", ".join(fields)), codebook


def stage_sharded_dataset(
    sequences: DataFrame,
    schedules: Mapping[str, Schedule],
    trainers: Mapping[str, ShardTrainer],
    spec: PanelSpec,
) -> ShardedDataset:
    """Pack and index the training and validation sequences of the scheduled cohorts.

    They are written to shared storage, so recovering from a lost executor only repeats sharding.
    """
    uses_value = any(trainer.architecture.uses_value for trainer in trainers.values())
    num_features = len(spec.numerics if uses_value else spec.behaviour)
    record_dtype = np.dtype(
        [
            ("baseline", np.float64),
            ("codes", np.int32, (spec.steps, len(spec.categories))),
            ("numerics", np.float32, (spec.steps, num_features)),
            ("labels", np.float32, (spec.horizons,)),
        ]
    )
    keep = [
        COHORT,
        ENTITY,
        SPLIT,
        *["cat_seq"] * any(trainer.held for trainer in trainers.values()),
    ]
    cohort_no = index_in(schedules, COHORT)
    split_no = 2 * cohort_no + (col(SPLIT) == VAL).cast("int")
    scheduled = sequences.where((cohort_no >= 0) & (col(SPLIT) != TEST))
    packed, codebook = _packed(scheduled, record_dtype, keep)
    key = sampling_key(spec.seed, SPLIT, ENTITY)
    ranked, sizes = rank_by_random_key(packed, key, split_no, 2 * len(schedules))

    task_counts = [schedule.workers for schedule in schedules.values()]
    shard_counts = [
        max(workers, ceil(val_rows / MAX_SHARD_ROWS))
        for workers, val_rows in zip(task_counts, sizes[1::2])
    ]
    plans = [
        {
            "workers": schedule.workers,
            "steps": schedule.steps,
            "shards": num_shards,
            "first_task": first_task,
        }
        for schedule, num_shards, first_task in zip(
            schedules.values(), shard_counts, accumulate(task_counts, initial=0)
        )
    ]
    plans_array = typed_literal(
        plans, "array<struct<workers long, steps long, shards int, first_task int>>"
    )
    df = ranked.withColumns(
        {
            "place": col("draw_rank") - 1,
            "total": get(typed_literal(sizes, "array<bigint>"), split_no),
            "plan": get(plans_array, cohort_no),
        }
    )
    pickled = cloudpickle.dumps((trainers, codebook))
    epochs_per_shuffle = max(MAX_SHARD_ROWS * sum(task_counts) // sum(sizes), 1)
    return ShardedDataset(
        df.drop(ENTITY, "draw_rank"),
        trainers,
        pickled,
        task_counts,
        max(shard_counts),
        epochs_per_shuffle,
    )
