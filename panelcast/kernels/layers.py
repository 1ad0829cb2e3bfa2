"""Neural network layers.

Arrays are laid out as [step, unit, customer], which keeps each gate of each step contiguous.
A layer returns its output and a function that runs its backward pass.
"""

from __future__ import annotations

from copy import copy

import numpy as np


def tile_bias(bias, x):
    """Tile a bias along the customer axis of ``x``; adding it is faster than broadcasting."""
    return bias.repeat(x.shape[-1]).reshape(-1, x.shape[-1])


def affine(weights, bias, x):
    """Compute ``weights @ x`` and add the bias in place."""
    result = weights @ x
    result += tile_bias(bias, x)
    return result


def weight_gradient(grad, inputs):
    """Return the gradient of a weight matrix, summed over customers and steps."""
    product = grad @ inputs.swapaxes(-1, -2)
    return product if product.ndim == 2 else product.sum(0)


def bias_gradient(grad):
    return weight_gradient(grad, np.ones((1, grad.shape[-1]), grad.dtype))[:, 0]


def _dropout_mask(x, rate, rng):
    """Return a keep mask for dropout at ``rate``, using 16 random bits per element of ``x``."""
    samples = rng.bit_generator.random_raw(-(-x.size // 4)).view(np.uint16)[: x.size]
    return (samples < round((1 - rate) * 2**16)).reshape(x.shape)


def dropout(x, rate, rng):
    """Apply inverted dropout at ``rate`` and return the output and the scaled mask."""
    mask = _dropout_mask(x, rate, rng).astype(x.dtype)
    mask *= 1 / (1 - rate)
    return x * mask, mask


def relu_dropout(x, rate, rng):
    """Apply ReLU, then dropout if ``rng`` is given. Modifies ``x`` and the gradient in place.

    Only units with a positive output propagate a gradient, so no mask is stored.
    """
    np.maximum(x, np.zeros_like(x[0]), out=x)
    if rng:
        x *= _dropout_mask(x, rate, rng).view(np.uint8)
        x *= 1 / (1 - rate)

    def backward(grad):
        grad *= (x > 0).view(np.uint8)
        if rng:
            grad *= 1 / (1 - rate)
        return grad

    return x, backward


def clip_row_norms(table, max_norm=None):
    """Clip each row's L2 norm to ``max_norm``, which defaults to the square root of the width."""
    max_norm = table.shape[1] ** 0.5 if max_norm is None else max_norm
    return table * (
        max_norm / np.maximum(np.sqrt(np.vecdot(table, table))[:, None], max_norm)
    )


def mish(x):
    """Return the Mish activation (Misra, 2019) and its derivative."""
    softplus = np.logaddexp(0, x)
    gate = np.tanh(softplus)
    return x * gate, gate + x * (1 - gate * gate) * np.exp(x - softplus)


def find_code_indices(sorted_codes, codes):
    """Return the indices of ``codes`` in the ascending ``sorted_codes``; raise if any is absent."""
    indices = np.searchsorted(sorted_codes[:-1], codes)
    if (sorted_codes[indices] != codes).any():
        raise ValueError("a category code lies outside its embedding table")
    return indices


class Embeddings:
    """Embedding tables for all categorical features, stacked to allow a single lookup.

    ``readers`` maps each table to the code columns that index it. A table with one column is
    norm-clipped and activated. A table with several is an embedding bag, whose raw rows are summed.
    """

    def __init__(
        self, tables: dict[str, np.ndarray], readers: dict[str, tuple[int, ...]]
    ):
        self.dtype = np.result_type(*tables.values())
        widths = np.array([table.shape[1] for table in tables.values()])
        self.width = int(widths.sum())
        self.widest = int(widths.max())
        self.table_limits = (widths**0.5).astype(self.dtype)
        self.is_bag = np.array([len(readers[name]) > 1 for name in tables])
        # One lookup per code column and element; ``pooling`` sums the lookups into output units.
        lookups = [
            (column, table_idx, element, end - width + element)
            for table_idx, (name, width, end) in enumerate(
                zip(tables, widths, widths.cumsum())
            )
            for column in readers[name]
            for element in range(width)
        ]
        self.columns, self.table_nos, self.elements, output_units = np.transpose(
            lookups
        )
        self.pooling = np.equal.outer(np.arange(self.width), output_units).astype(
            self.dtype
        )
        self._stack(tables)

    def with_tables(self, tables: dict[str, np.ndarray]) -> Embeddings:
        """Return a copy backed by ``tables``, whose rows may differ but whose widths must match."""
        clone = copy(self)
        clone._stack(tables)
        return clone

    def _stack(self, tables):
        self.tables, self._fixed = tables, None
        sizes = np.array([len(table) for table in tables.values()])
        starts = sizes.cumsum() - sizes
        self.limits = self.table_limits.repeat(sizes)[:, None]
        self.in_bag = self.is_bag.repeat(sizes)[:, None]
        self.shape = len(self.limits), self.widest
        self.places = {
            name: np.s_[start : start + len(table), : table.shape[1]]
            for (name, table), start in zip(tables.items(), starts.tolist())
        }
        self.sizes = sizes[self.table_nos]
        self.first_cells = starts[self.table_nos] * self.widest + self.elements

    def _activate(self, keep_cap):
        stacked = np.zeros(self.shape, self.dtype)
        for name, table_slice in self.places.items():
            stacked[table_slice] = self.tables[name]
        stacked = np.where(self.in_bag, stacked, clip_row_norms(stacked, self.limits))
        if keep_cap:
            for name, table_slice in self.places.items():
                self.tables[name][:] = stacked[table_slice]
        activated, derivative = mish(stacked)
        return np.where(self.in_bag, stacked, activated), np.where(
            self.in_bag, 1, derivative
        )

    def look_up(self, codes, training):
        """Look up the embeddings for ``codes``; raise if a code is out of range for its table.

        During training, clipped rows are written back to the tables as a max-norm constraint.
        During inference the tables do not change, so their activations are cached.
        """
        if not training and self._fixed is None:
            self._fixed = self._activate(keep_cap=False)
        activated, derivative = (
            self._activate(keep_cap=True) if training else self._fixed
        )
        codes = codes.astype(np.intp, order="C")
        # Viewed as unsigned, negative codes also fail the upper bound check.
        if (codes.view(np.uintp).max(0).max(1)[self.columns] >= self.sizes).any():
            raise ValueError("a category code lies outside its embedding table")
        codes *= self.shape[1]
        flat_indices, has_bags = (
            codes.take(self.columns, axis=1),
            len(self.columns) > self.width,
        )
        flat_indices += self.first_cells[:, None]

        def backward(grad):
            grad_gathered = self.pooling.T @ grad if has_bags else grad
            grad_activated = np.bincount(
                flat_indices.ravel(), grad_gathered.ravel(), activated.size
            )
            grad_stacked = grad_activated.reshape(self.shape) * derivative
            return {
                name: grad_stacked[table_slice]
                for name, table_slice in self.places.items()
            }

        gathered = activated.take(flat_indices)
        return self.pooling @ gathered if has_bags else gathered, backward


def lstm(gates, weights, bias):
    """Run an LSTM from a zero state. ``gates`` holds the input projections and is overwritten."""
    num_steps = len(gates)
    width = weights.shape[1]
    batch_size = gates.shape[2]
    input_gate, forget_gate, cell_gate, output_gate = np.split(gates, 4, axis=1)
    # Append a hidden unit fixed at 1 to fold the bias into the same matrix multiplication.
    augmented_weights = np.column_stack([weights, bias])
    augmented_hidden = np.ones((num_steps + 1, width + 1, batch_size), gates.dtype)
    cell, tanh_cell = np.empty((2, num_steps + 1, width, batch_size), gates.dtype)
    hidden = augmented_hidden[:, :width]
    hidden[0] = cell[0] = 0
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
    scale = np.full((4 * width, batch_size), 0.5, gates.dtype)
    scale[2 * width : 3 * width] = 1
    shift = 1 - scale
    for t, gate in enumerate(gates):
        gate += augmented_weights @ augmented_hidden[t]
        gate *= scale
        np.tanh(gate, out=gate)
        gate *= scale
        gate += shift
        np.add(forget_gate[t] * cell[t], input_gate[t] * cell_gate[t], out=cell[t + 1])
        np.multiply(
            output_gate[t], np.tanh(cell[t + 1], out=tanh_cell[t]), out=hidden[t + 1]
        )

    def backward(grad):
        """Return the gradients with respect to the gates, weights and bias."""
        # Compute in place, since each copy of the gates evicts another from the CPU cache.
        dh_dc = np.square(tanh_cell[:-1])
        grad_gates = gates - shift
        np.subtract(1, dh_dc, out=dh_dc)
        dh_dc *= output_gate
        np.subtract(
            scale * scale, np.square(grad_gates, out=grad_gates), out=grad_gates
        )
        grad_by_gate = grad_gates.reshape(num_steps, 4, width, batch_size)
        for gate_idx, factor in enumerate(
            [cell_gate, cell[:-1], input_gate, tanh_cell[:-1]]
        ):
            grad_by_gate[:, gate_idx] *= factor
        grad_hidden = grad_cell = 0
        for t in reversed(range(num_steps)):
            grad_hidden = grad_hidden + grad[t]
            grad_cell = grad_cell + grad_hidden * dh_dc[t]
            grad_by_gate[t, :3] *= grad_cell
            grad_by_gate[t, 3] *= grad_hidden
            if t:
                grad_hidden = weights.T @ grad_gates[t]
                grad_cell = grad_cell * forget_gate[t]
        grad_augmented = weight_gradient(grad_gates, augmented_hidden[:-1])
        return grad_gates, grad_augmented[:, :width], grad_augmented[:, width]

    return hidden[1:], backward


def attend(query, keys, values, heads):
    """Apply scaled dot-product attention over the time steps, with one query per customer."""
    num_steps, width, batch_size = keys.shape
    scale = (width // heads) ** -0.5
    q = query.reshape(heads, -1, batch_size)
    k = keys.reshape(num_steps, heads, -1, batch_size)
    v = values.reshape(num_steps, heads, -1, batch_size)
    scores = (k * q).sum(2, keepdims=True) * scale
    weights = np.exp(scores - scores.max(0))
    weights /= weights.sum(0)

    def backward(grad):
        grad = grad.reshape(q.shape)
        grad_weights = (v * grad).sum(2, keepdims=True)
        grad_scores = weights * (grad_weights - (weights * grad_weights).sum(0)) * scale
        grad_keys, grad_values = (
            x.reshape(keys.shape) for x in (grad_scores * q, weights * grad)
        )
        return (grad_scores * k).sum(0).reshape(query.shape), grad_keys, grad_values

    return (weights * v).sum(0).reshape(width, batch_size), backward
