"""The forecasting network: embeddings, an optional convolution, LSTM layers and a linear head."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property
from math import isfinite
from typing import NamedTuple

import numpy as np

from panelcast.kernels.layers import (
    Embeddings,
    affine,
    attend,
    bias_gradient,
    dropout,
    tile_bias,
    lstm,
    find_code_indices,
    relu_dropout,
    weight_gradient,
)

ATTENTION_HEADS = 3


class EmbeddingBag(NamedTuple):
    """Categorical features that share one embedding table and whose embeddings are summed."""

    name: str
    categories: tuple[str, ...]
    width: int


class TableRows(NamedTuple):
    """A subset of an embedding table's ``rows`` with their category ``codes``."""

    codes: np.ndarray
    rows: np.ndarray

    def merged(self, other: TableRows) -> TableRows:
        """Return the union of both row sets, deduplicated and sorted by code."""
        codes, first_idx = np.unique(
            np.concatenate([self.codes, other.codes]), return_index=True
        )
        return TableRows(codes, np.concatenate([self.rows, other.rows])[first_idx])


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters that define the network architecture.

    ``conv_units`` adds a convolution over ``kernel`` time steps before the LSTM. ``attention`` is
    None, "dot" or "multihead". ``highway`` adds a linear autoregressive term over that many recent
    values. ``lookback`` truncates the input to the most recent steps. Outputs below ``threshold``
    are multiplied by ``reflection``, since customer value is rarely negative.

    ``embedding_widths`` overrides the default widths with one per categorical feature; a feature
    in one of the ``bags`` uses the bag's width. For features listed in ``zero_for_code_0``, code 0
    maps to a non-trainable zero vector.
    """

    hidden: int = 12
    layers: int = 1
    conv_units: int = 0
    kernel: int = 1
    attention: str | None = None
    highway: int = 0
    lookback: int | None = None
    uses_value: bool = True
    dropout: float = 0.2
    threshold: float = -0.6
    reflection: float = -0.001
    embedding_widths: tuple[int, ...] = ()
    bags: tuple[EmbeddingBag, ...] = ()
    zero_for_code_0: tuple[str, ...] = ()

    def __post_init__(self):
        bags = tuple(
            EmbeddingBag(name, tuple(members), width)
            for name, members, width in self.bags
        )
        object.__setattr__(self, "bags", bags)
        object.__setattr__(self, "embedding_widths", tuple(self.embedding_widths))
        object.__setattr__(self, "zero_for_code_0", tuple(self.zero_for_code_0))
        sizes = [
            self.hidden,
            self.layers,
            self.kernel,
            self.conv_units + 1,
            self.highway + 1,
        ]
        sizes += [*self.embedding_widths, *(bag.width for bag in bags)]
        if not all(isinstance(size, int) and size > 0 for size in sizes):
            raise ValueError("sizes must be positive whole numbers")
        if not (
            0 <= self.dropout < 1
            and isfinite(self.threshold)
            and isfinite(self.reflection)
        ):
            raise ValueError(
                "dropout must be from 0 to below 1, and the output rule finite"
            )
        bag_members = [name for bag in bags for name in bag.categories]
        if len(set(bag_members)) < len(bag_members) or len(
            {bag.name for bag in bags}
        ) < len(bags):
            raise ValueError("bags can share neither a category nor a name")
        if any(len(bag.categories) < 2 for bag in bags):
            raise ValueError("a bag needs at least two categories")
        if self.attention not in (None, "dot", "multihead"):
            raise ValueError(f"unknown attention {self.attention!r}")
        if self.attention == "multihead" and self.hidden % ATTENTION_HEADS:
            raise ValueError(
                f"a width of {self.hidden} is no multiple of {ATTENTION_HEADS} heads"
            )
        if self.highway and not self.uses_value:
            raise ValueError("the autoregressive term needs current value")
        if self.lookback is not None and self.lookback < max(self.kernel, self.highway):
            raise ValueError(
                "the lookback is shorter than the kernel or the autoregressive term"
            )


@dataclass
class Network:
    """An architecture and its parameters. Setting ``noise`` enables training mode and dropout.

    Like the layers, each component returns its output and a backward function, which stores the
    parameter gradients in ``gradients``. ``readers`` maps each embedding table to its code columns;
    by default, tables map to columns one-to-one in order. ``held`` maps each partially loaded
    table to the sorted codes of its loaded rows.
    """

    architecture: Architecture
    params: dict[str, np.ndarray]
    noise: np.random.Generator | None = None
    gradients: dict[str, np.ndarray] = field(default_factory=dict)
    readers: dict[str, tuple[int, ...]] | None = None
    held: dict[str, np.ndarray] = field(default_factory=dict)

    def with_rows(self, fetched: dict[str, TableRows]) -> Network:
        """Return a copy with the fetched embedding rows merged in."""
        params = dict(self.params)
        loaded_codes = dict(self.held)
        for name, rows in fetched.items():
            loaded_codes[name], params[name] = TableRows(
                loaded_codes[name], params[name]
            ).merged(rows)
        return replace(self, params=params, held=loaded_codes)

    def in_training(
        self, params: dict[str, np.ndarray], rng: np.random.Generator
    ) -> Network:
        """Return a training-mode copy that uses ``params`` and shares the embedding lookups.

        The embedding tables in ``params`` must be complete, but can have any number of rows.
        """
        network = Network(self.architecture, params, rng, readers=self.readers)
        tables = {name: params[name] for name in self._embeddings.tables}
        network._embeddings = self._embeddings.with_tables(tables)
        return network

    def run(self, codes, numerics):
        """Compute [customer, horizon] outputs from two [customer, step, feature] arrays."""
        numerics = self._visible(numerics)
        projected, projection_backward = self._enter(
            numerics[:, -self._entry_weights.shape[2] :]
        )
        numeric_gates, numeric_backward = self._numeric_gates(projected)
        category_gates, category_backward = self._category_gates(
            self._visible(codes)[-len(projected) :]
        )
        gates = np.add(numeric_gates, category_gates, out=numeric_gates)
        del category_gates
        outputs, output_backward = self._read_out(gates, numerics[:, 0])

        def backward(grad):
            grad_gates = output_backward(grad)
            if self.architecture.conv_units:
                grad_projected, grad_numeric_weights = numeric_backward(grad_gates)
                self.gradients["conv_w"] = projection_backward(grad_projected)
            else:
                grad_numeric_weights = projection_backward(grad_gates)[:, 0]
            self.gradients["lstm0_w_ih"] = np.hstack(
                [grad_numeric_weights, category_backward(grad_gates)]
            )

        return outputs, backward

    def run_replaced(self, codes, numerics, new_codes, new_numerics):
        """Return the baseline outputs, then the outputs with each feature replaced in turn.

        Numeric features come before categorical ones. The input projection is linear, so replacing
        a numeric feature only requires adding the projection of its delta.
        """
        codes, numerics, new_codes, new_numerics = (
            self._visible(x).copy() for x in (codes, numerics, new_codes, new_numerics)
        )
        num_unused = numerics.shape[1] - self._entry_weights.shape[2]
        projected, _ = self._enter(numerics[:, num_unused:])
        codes, new_codes = codes[-len(projected) :], new_codes[-len(projected) :]
        numeric_gates, _ = self._numeric_gates(projected.copy())
        category_gates, _ = self._category_gates(codes)
        values = numerics[:, 0]
        new_values = new_numerics[:, 0]
        outputs = [self._read_out(numeric_gates + category_gates, values)[0]] * (
            1 + num_unused
        )

        deltas = (new_numerics - numerics)[:, num_unused:]
        for i in range(deltas.shape[1]):
            perturbed, _ = self._enter(deltas[:, i : i + 1], slice(i, i + 1))
            perturbed += projected
            gates, _ = self._numeric_gates(perturbed)
            gates += category_gates
            outputs.append(self._read_out(gates, new_values if i == 0 else values)[0])
        for i in range(codes.shape[1]):
            perturbed_codes = codes.copy()
            perturbed_codes[:, i] = new_codes[:, i]
            gates = numeric_gates + self._category_gates(perturbed_codes)[0]
            outputs.append(self._read_out(gates, values)[0])
        return np.stack(outputs, 1)

    def _visible(self, sequences):
        """Truncate to the lookback window and transpose to [step, feature, customer]."""
        return sequences[:, -(self.architecture.lookback or 0) :].transpose(1, 2, 0)

    @cached_property
    def _embeddings(self):
        table_names = (name for name in self.params if name.startswith("emb_"))
        columns_by_table = self.readers or {
            name: (i,) for i, name in enumerate(table_names)
        }
        return Embeddings(
            {name: self.params[name] for name in columns_by_table}, columns_by_table
        )

    @property
    def _numeric_weights(self):
        """The first LSTM layer's input weights, excluding the embedding columns."""
        return self.params["lstm0_w_ih"][:, : -self._embeddings.width]

    @property
    def _entry_weights(self):
        """The [unit, tap, numeric] weights of the linear input projection."""
        if self.architecture.conv_units:
            return self.params["conv_w"]
        return self._numeric_weights[:, None, :]

    def _dropout(self, x):
        return (
            dropout(x, self.architecture.dropout, self.noise) if self.noise else (x, 1)
        )

    def _linear(self, x, name, suffix=""):
        weight_key = f"{name}_w{suffix}"
        bias_key = f"{name}_b{suffix}"

        def backward(grad):
            self.gradients[weight_key] = weight_gradient(grad, x)
            self.gradients[bias_key] = bias_gradient(grad)
            return self.params[weight_key].T @ grad

        return affine(self.params[weight_key], self.params[bias_key], x), backward

    def _enter(self, numerics, columns=slice(None)):
        """Apply the input projection to all numeric features in use, or only to ``columns``."""
        weights = self._entry_weights[:, :, columns]
        _, num_taps, width = weights.shape
        windows = [
            numerics[tap : len(numerics) - num_taps + tap + 1]
            for tap in range(num_taps)
        ]
        product = np.matmul if width > 1 else np.multiply
        projected = product(weights[:, 0], windows[0])
        for tap in range(1, num_taps):
            projected += product(weights[:, tap], windows[tap])

        def backward(grad):
            return np.stack([weight_gradient(grad, window) for window in windows], 1)

        return projected, backward

    def _numeric_gates(self, projected):
        """Compute the numeric features' contribution to the first LSTM layer's gates.

        ``projected`` may be modified in place or returned as is, so callers must not reuse it.
        """
        if not self.architecture.conv_units:
            return projected, None
        projected += tile_bias(self.params["conv_b"], projected)
        activations, relu_backward = relu_dropout(
            projected, self.architecture.dropout, self.noise
        )

        def backward(grad):
            grad_projected = relu_backward(self._numeric_weights.T @ grad)
            self.gradients["conv_b"] = bias_gradient(grad_projected)
            return grad_projected, weight_gradient(grad, activations)

        return self._numeric_weights @ activations, backward

    def _category_gates(self, codes):
        """Compute the contribution of the embeddings and bias to the first LSTM layer's gates."""
        if self.held:
            codes = codes.copy()
            for name, loaded_codes in self.held.items():
                codes[:, self.readers[name]] = find_code_indices(
                    loaded_codes, codes[:, self.readers[name]]
                )
        vectors, lookup_backward = self._embeddings.look_up(
            codes, training=bool(self.noise)
        )
        weights = self.params["lstm0_w_ih"][:, -self._embeddings.width :]

        def backward(grad):
            self.gradients |= lookup_backward(weights.T @ grad)
            self.gradients["lstm0_b_ih"] = bias_gradient(grad)
            return weight_gradient(grad, vectors)

        return affine(weights, self.params["lstm0_b_ih"], vectors), backward

    def _lstm(self, gates, layer):
        weight_key = f"lstm{layer}_w_hh"
        bias_key = f"lstm{layer}_b_hh"
        states, lstm_backward = lstm(
            gates, self.params[weight_key], self.params[bias_key]
        )

        def backward(grad):
            grad_gates, self.gradients[weight_key], self.gradients[bias_key] = (
                lstm_backward(grad)
            )
            return grad_gates

        return states, backward

    def _attention(self, states):
        if self.architecture.attention == "dot":
            return attend(states[-1], states, states, heads=1)
        query, query_backward = self._linear(states[-1], "att_q")
        keys, key_backward = self._linear(states, "att_k")
        values, value_backward = self._linear(states, "att_v")
        attended, attention_backward = attend(query, keys, values, ATTENTION_HEADS)
        context, context_backward = self._linear(attended, "att_o")

        def backward(grad):
            grad_query, grad_keys, grad_values = attention_backward(
                context_backward(grad)
            )
            return (
                query_backward(grad_query),
                key_backward(grad_keys),
                value_backward(grad_values),
            )

        return context, backward

    def _read_out(self, gates, values):
        """Compute the outputs from the first layer's gates and the [step, customer] values."""
        arch = self.architecture
        states, first_layer_backward = self._lstm(gates, 0)
        upper_layers = []
        for layer in range(1, arch.layers):
            layer_input, mask = self._dropout(states)
            gates, input_backward = self._linear(layer_input, f"lstm{layer}", "_ih")
            states, layer_backward = self._lstm(gates, layer)
            upper_layers.append((mask, input_backward, layer_backward))
        head_input, last_mask = (
            self._dropout(states[-1]) if arch.conv_units else (states[-1], 1)
        )
        if arch.attention:
            context, context_backward = self._attention(states)
            head_input = np.concatenate([context, head_input])
        raw_outputs, head_backward = self._linear(head_input, "head")
        if arch.highway:
            highway_output, highway_backward = self._linear(
                values[-arch.highway :], "highway"
            )
            raw_outputs += highway_output
        scale = np.where(raw_outputs < arch.threshold, arch.reflection, 1).astype(
            raw_outputs.dtype
        )

        def backward(grad):
            grad = grad.T * scale
            if arch.highway:
                highway_backward(grad)
            grad_head_input = head_backward(grad)
            grad_states = np.zeros_like(states)
            grad_states[-1] = grad_head_input[-arch.hidden :] * last_mask
            if arch.attention:
                grad_query, grad_keys, grad_values = context_backward(
                    grad_head_input[: arch.hidden]
                )
                grad_states += grad_keys + grad_values
                grad_states[-1] += grad_query
            for mask, input_backward, layer_backward in reversed(upper_layers):
                grad_states = input_backward(layer_backward(grad_states)) * mask
            return first_layer_backward(grad_states)

        return (raw_outputs * scale).T, backward
