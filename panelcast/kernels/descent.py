"""Minibatch AdamW training and validation, run by one task on one shard per round."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import prod
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from panelcast.kernels.layers import find_code_indices
from panelcast.kernels.network import Architecture, Network, TableRows

# AdamW decay rates for the first and second moments.
BETA_1, BETA_2 = 0.9, 0.999

COUNTERS = ("batches", "loss", "val_rows", "val_error", "val_batches", "val_loss")

# Larger than one step's arrays combined, but within the C allocator's 32 MB adaptive threshold.
WORKING_MEMORY_BYTES = 30 << 20


class TrainingUpdate(NamedTuple):
    """A sparse state update from one or more shards, along with their ``COUNTERS``.

    For each index in ``positions``, ``sums`` holds the three state rows weighted by training row
    count, followed by a row of those averaging weights.
    """

    counters: np.ndarray
    positions: np.ndarray
    sums: np.ndarray

    @classmethod
    def total(cls, shard_updates: Sequence[TrainingUpdate]) -> TrainingUpdate:
        counters, positions, sums = zip(*shard_updates)
        all_positions = np.concatenate(positions)
        positions = np.flatnonzero(np.bincount(all_positions))
        merged_sums = [
            np.bincount(all_positions, row)[positions] for row in np.hstack(sums)
        ]
        return cls(sum(counters), positions, np.array(merged_sums, np.float64))

    @property
    def totals(self) -> dict[str, float]:
        return dict(zip(COUNTERS, self.counters.tolist()))

    def to_bytes(self, averaged: bool = False) -> bytes:
        """Serialize the update; with ``averaged``, store the sums as float32 averages.

        The state is also float32, so averaging is lossless for a single shard's update and for an
        aggregate that becomes the next state.
        """
        values, weights = self.sums[:-1], self.sums[-1]
        values = (values / weights).astype(np.float32) if averaged else values
        deltas = np.diff(self.positions, prepend=0).astype(np.uint32)
        return pickle.dumps(
            (self.counters, averaged, *map(_compress_array, (deltas, values, weights)))
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> TrainingUpdate:
        counters, averaged, *arrays = pickle.loads(payload)
        deltas, values, weights = (_decompress_array(*array) for array in arrays)
        sums = np.vstack([values * weights if averaged else values, weights])
        return cls(counters, deltas.cumsum(dtype=np.int64), sums)


def _compress_array(array: np.ndarray) -> tuple[bytes, str, tuple[int, ...]]:
    """Compress an array losslessly with a byte shuffle followed by zstd."""
    byte_planes = (
        array.ravel().view(np.uint8).reshape(array.size, array.itemsize).T.copy()
    )
    return (
        pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
        array.dtype.str,
        array.shape,
    )


def _decompress_array(payload: bytes, dtype: str, shape: tuple[int, ...]) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    size = prod(shape)
    byte_planes = np.frombuffer(
        pa.decompress(payload, itemsize * size, "zstd", asbytes=True), np.uint8
    )
    return np.stack(byte_planes.reshape(itemsize, size), 1).view(dtype).reshape(shape)


class ShardResult(NamedTuple):
    """A shard's update (``outcome``), modified fetched rows (``changed``) and per-batch losses."""

    outcome: TrainingUpdate
    changed: dict[str, TableRows]
    train_losses: list[float]
    val_losses: list[float]


@dataclass(frozen=True)
class ShardTrainer:
    """Trainer for one model. The *state* stacks the flattened weights and both AdamW moments.

    For an embedding table in ``held``, the state and ``shapes`` cover only the listed codes. Other
    rows are fetched with their own state: the weights and both moments, concatenated. For tables in
    ``zeroed``, code 0 is fixed at the zero vector. Embedding tables come first in ``shapes``.
    """

    cohort: str
    architecture: Architecture
    shapes: dict[str, tuple[int, ...]]
    readers: dict[str, tuple[int, ...]]
    seed: int
    batch_size: int
    learning_rate: float
    rate_decay: float
    weight_decay: float
    epsilon: float
    held: dict[str, np.ndarray] = field(default_factory=dict, repr=False)
    zeroed: tuple[str, ...] = ()

    def initial_rows(self, table: str, codes: np.ndarray) -> np.ndarray:
        """Initialize small random embeddings by hashing codes, so any task can reproduce them."""
        width = self.shapes[table][1]
        bits = np.add.outer(codes.astype(np.int64) * width, np.arange(width)).view(
            np.uint64
        )
        bits += np.uint64(crc32(f"{self.seed} {table}".encode()) << 32)
        # SplitMix64 finalizer.
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ bits >> shift) * np.uint64(factor)
        rows = (bits.view(np.int64) / 2.0**63 * width**-0.5).astype(np.float32)
        rows[(codes == 0) & (table in self.zeroed)] = 0
        return rows

    def initial_state(self, mean_labels: Sequence[float]) -> np.ndarray:
        """Initialize small random weights and zero moments; the head starts near the mean label."""
        state = np.zeros((3, sum(map(prod, self.shapes.values()))), np.float32)
        params = unflatten(state[0], self.shapes)
        rng = np.random.default_rng(self.seed)
        for name, values in params.items():
            if name in self.readers:
                values[:] = self.initial_rows(
                    name, self.held.get(name, np.arange(len(values)))
                )
            elif values.ndim > 1:
                values[:] = (
                    rng.uniform(-1, 1, values.shape) * prod(values.shape[1:]) ** -0.5
                )
        for name in params.keys() & {"head_w", "highway_w"}:
            params[name] *= 0.1
        params["head_b"][:] = mean_labels
        return state

    def visit(
        self,
        shard_id: int,
        train_batches: Iterable[np.ndarray],
        val_batches: Iterable[np.ndarray],
        state: np.ndarray,
        fetched: Mapping[str, TableRows],
        updates: int,
        epoch_no: int,
    ) -> ShardResult:
        """Compute the validation loss of ``state``, then run one optimizer step per training batch.

        ``updates`` is the number of steps already applied to the state. Each step reads and updates
        only the embedding rows its batch references. Batches are streamed and never retained.
        """
        # Allocate and free a large block so that the allocator reuses memory between steps.
        np.empty(WORKING_MEMORY_BYTES, np.uint8)
        local_state = _LocalState(self, state, fetched)
        val_losses = []
        val_sizes = []
        train_losses = []
        num_train_rows = 0
        for batch in val_batches:
            outputs = local_state.network.run(batch["codes"], batch["numerics"])[0]
            val_losses.append(_mse_loss(outputs - batch["labels"]))
            val_sizes.append(len(batch))
        rng = np.random.default_rng([self.seed, updates, shard_id])
        lr = self.learning_rate * self.rate_decay ** (epoch_no - 1)
        for step, batch in enumerate(train_batches, updates + 1):
            train_losses.append(self._step(local_state, batch, step, lr, rng))
            num_train_rows += len(batch)

        val_counters = (
            sum(val_sizes),
            np.dot(val_sizes, val_losses),
            len(val_sizes),
            sum(val_losses),
        )
        positions = np.flatnonzero(local_state.touched[: state.shape[1]])
        sums = (
            np.vstack([local_state.state[:, positions], np.ones(len(positions))])
            * num_train_rows
        )
        shard_update = TrainingUpdate(
            np.array([len(train_losses), sum(train_losses), *val_counters]),
            positions,
            sums,
        )
        return ShardResult(
            shard_update, local_state.changed_rows(), train_losses, val_losses
        )

    def _step(self, local_state, batch, step, lr, rng):
        positions, batch_state, network, codes = local_state.narrowed(
            batch["codes"], rng
        )
        outputs, backward = network.run(codes, batch["numerics"])
        error = outputs - batch["labels"]
        # Weight all customers equally, so an epoch's partial last batch has a smaller gradient.
        backward(error * (2 / (self.batch_size * error.shape[1])))
        for table in self.zeroed:
            network.gradients[table][0] *= (
                batch["codes"][..., self.readers[table]].min() > 0
            )
        flat_grads = [network.gradients[name].ravel() for name in self.shapes]
        grad, (weights, exp_avg, exp_avg_sq) = (
            np.concatenate(flat_grads, dtype=np.float32),
            batch_state,
        )
        exp_avg += (1 - BETA_1) * (grad - exp_avg)
        exp_avg_sq += (1 - BETA_2) * (grad * grad - exp_avg_sq)
        denom = np.sqrt(exp_avg_sq / (1 - BETA_2**step)) + self.epsilon
        weights *= 1 - lr * self.weight_decay
        weights -= lr / (1 - BETA_1**step) * exp_avg / denom
        local_state.put_back(positions, batch_state)
        return _mse_loss(error)


class _LocalState:
    """A task-local copy of the state, with the fetched embedding rows appended.

    ``network`` holds the weights as of the start of the task, including all fetched rows.
    """

    def __init__(
        self, trainer: ShardTrainer, state: np.ndarray, fetched: Mapping[str, TableRows]
    ):
        self.descent = trainer
        blocks = [state]
        end = state.shape[1]
        table_shapes = {
            name: shape
            for name, shape in trainer.shapes.items()
            if name in trainer.readers
        }
        self.layers = slice(sum(map(prod, table_shapes.values())), end)
        self.positions = unflatten(np.arange(self.layers.start), table_shapes)
        self.codes = {
            name: np.arange(trainer.shapes[name][0]) for name in trainer.readers
        }
        self.codes |= trainer.held
        self.fetched = {}
        for name, (codes, rows) in fetched.items():
            blocks.append(rows.reshape(len(codes), 3, -1).swapaxes(0, 1).reshape(3, -1))
            new_positions = end + np.arange(blocks[-1].shape[1]).reshape(len(codes), -1)
            self.fetched[name], end = (
                TableRows(codes, new_positions),
                end + new_positions.size,
            )
            merged = TableRows(self.codes[name], self.positions[name]).merged(
                self.fetched[name]
            )
            self.codes[name], self.positions[name] = merged
        self.state = np.hstack(blocks, dtype=np.float32)
        self.touched = np.zeros(end, bool)
        self._number_rows()
        params = unflatten(state[0].astype(np.float32, copy=False), trainer.shapes)
        params |= {
            name: self.state[0, indices] for name, indices in self.positions.items()
        }
        local_codes = {name: self.codes[name] for name in trainer.held}
        self.network = Network(
            trainer.architecture, params, readers=trainer.readers, held=local_codes
        )

    def _number_rows(self):
        """Build row ``keys`` that are unique across tables: the table's offset plus the code."""
        codes = [self.codes[name] for name in self.positions]
        columns_by_table = [self.descent.readers[name] for name in self.positions]
        self.spans = np.array([table_codes[-1] + 1 for table_codes in codes], np.intp)
        self.firsts = np.concatenate([[0], self.spans.cumsum()])
        self.keys = np.concatenate(
            [table_codes + offset for table_codes, offset in zip(codes, self.firsts)]
        )
        self.table_of_column = np.empty(sum(map(len, columns_by_table)), np.intp)
        for table_idx, columns in enumerate(columns_by_table):
            self.table_of_column[list(columns)] = table_idx
        # State positions of each key's row, padded with -1 to the maximum embedding width.
        max_width = max(indices.shape[1] for indices in self.positions.values())
        end = 0
        self.cells = np.full((len(self.keys), max_width), -1)
        for indices in self.positions.values():
            start, end = end, end + len(indices)
            self.cells[start:end, : indices.shape[1]] = indices

    def narrowed(self, codes, rng):
        """Gather the subset of the state needed for a batch of codes.

        Return the embedding positions, a copy of that subset, a network backed by the copy, and
        the remapped codes. The copy holds those positions followed by the layer parameters, which
        every batch needs in full.
        """
        keys = codes.T.astype(np.intp, order="C")
        # Viewed as unsigned, negative codes also fail the upper bound check.
        if (keys.view(np.uintp).max((1, 2)) >= self.spans[self.table_of_column]).any():
            raise ValueError("a category code lies outside its embedding table")
        keys += self.firsts[self.table_of_column, None, None]
        unique_keys, remapped_codes = distinct_codes(keys)
        starts = unique_keys.searchsorted(self.firsts)
        remapped_codes -= starts[self.table_of_column, None, None]
        padded_positions = self.cells[find_code_indices(self.keys, unique_keys)]
        positions = padded_positions[padded_positions >= 0]
        batch_state = np.concatenate(
            [self.state.take(positions, axis=1), self.state[:, self.layers]], 1
        )
        sizes = zip(self.positions.items(), (starts[1:] - starts[:-1]).tolist())
        table_shapes = {
            name: (size, indices.shape[1]) for (name, indices), size in sizes
        }
        params = unflatten(batch_state[0], self.descent.shapes | table_shapes)
        return (
            positions,
            batch_state,
            self.network.in_training(params, rng),
            remapped_codes.T,
        )

    def put_back(self, positions, batch_state):
        """Write an updated batch state from ``narrowed`` back to the task-local state."""
        self.state[:, positions] = batch_state[:, : len(positions)]
        self.state[:, self.layers] = batch_state[:, len(positions) :]
        self.touched[positions] = self.touched[self.layers] = True

    def changed_rows(self) -> dict[str, TableRows]:
        changed = {}
        for name, (codes, positions) in self.fetched.items():
            is_updated = self.touched[positions[:, 0]]
            changed[name] = TableRows(
                codes[is_updated], np.hstack(self.state[:, positions[is_updated]])
            )
        return changed


def distinct_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique codes and inverse indices, avoiding a sort when codes are small."""
    codes = np.ascontiguousarray(codes, np.intp)
    if codes.min() < 0 or codes.max() > codes.size:
        return np.unique(codes, return_inverse=True)
    is_present = np.bincount(codes.ravel()) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1).take(codes)


def _mse_loss(error: np.ndarray) -> float:
    return float(np.square(error, dtype=np.float64).mean())


def unflatten(
    flat_params: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Split a flat parameter vector into named views with the given shapes."""
    views, end = {}, 0
    for name, shape in shapes.items():
        start, end = end, end + prod(shape)
        views[name] = flat_params[start:end].reshape(shape)
    return views
