"""Forecaster model families and their required parameters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from math import prod
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelcast.kernels.batches import to_table_rows
from panelcast.kernels.network import Architecture, EmbeddingBag, Network
from panelcast.operators.vectors import MAX_LOCAL_CODES, is_local_row
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.bounded import collect_bounded
from panelcast.runtime.workspace import stage
from panelcast.spec import MODEL, PanelSpec

CNN_LSTM = Architecture(hidden=12, conv_units=35)

FAMILIES = {
    "lstm": Architecture(hidden=24, layers=2),
    "dot_attention": Architecture(hidden=24, attention="dot"),
    "multihead": Architecture(hidden=24, attention="multihead"),
    "cnn_lstm": CNN_LSTM,
    "cnn_extended": replace(CNN_LSTM, kernel=3, attention="multihead", highway=3),
    "cnn_no_value": replace(CNN_LSTM, uses_value=False),
}

LOOKBACK_MODELS = {
    f"cnn_{steps}": replace(CNN_LSTM, lookback=steps) for steps in (12, 6, 3)
}

# Architectures for the models in the ``model_weights`` input table, which does not store them.
STORED_MODELS = {
    "lstm": FAMILIES["lstm"],
    "lstm_dot": FAMILIES["dot_attention"],
    "lstm_multihead": FAMILIES["multihead"],
    "cnn_extended": FAMILIES["cnn_extended"],
    "cnn_no_value": FAMILIES["cnn_no_value"],
    **LOOKBACK_MODELS,
}

EMBEDDING_WIDTHS = {"country": 3}
DEFAULT_EMBEDDING_WIDTH = 2

# Related categories, and the width of the embedding table they can share.
BAGS = (
    EmbeddingBag("source", ("cc_source", "dc_source"), 3),
    EmbeddingBag("purpose", ("cc_purpose", "dc_purpose"), 3),
)

# A model's layers are sent to every task, so their size is capped. It depends only on the
# architecture; the embedding tables, which grow with the data, have no limit.
MAX_WEIGHTS = 1 << 25
MAX_PARAMETERS = 200

Shapes = dict[str, tuple[int, ...]]
# Overrides for any ``Architecture`` fields.
ModelOptions = Mapping[str, Any]


class Epoch(NamedTuple):
    """Metrics for one epoch. The losses are means of batch means; ``val_mse`` is over all rows."""

    epoch_no: int
    train_loss: float
    val_loss: float | None
    val_mse: float | None
    rises: int


@dataclass(frozen=True)
class Forecaster:
    """A named network and its training history. If ``cohort`` is set, it scores only that cohort.

    ``remote`` contains any embedding rows that are not stored locally in the network.
    """

    name: str
    network: Network
    cohort: str | None = None
    epochs: tuple[Epoch, ...] = ()
    remote: DataFrame | None = None

    @property
    def shapes(self) -> Shapes:
        """The full shape of every parameter. A table's last row (a null code) is always local."""
        shapes = {name: values.shape for name, values in self.network.params.items()}
        local_codes = self.network.held.items()
        return shapes | {
            name: (int(codes[-1]) + 1, shapes[name][1]) for name, codes in local_codes
        }


def family(name: str, **overrides) -> Architecture:
    """Return a model family's architecture with the given field overrides."""
    if name not in FAMILIES:
        raise ValueError(f"unknown family {name!r}; choose from {sorted(FAMILIES)}")
    if unknown := overrides.keys() - {field.name for field in fields(Architecture)}:
        raise ValueError(f"unknown model options {sorted(unknown)}")
    return replace(FAMILIES[name], **overrides)


def list_embedding_tables(
    architecture: Architecture, spec: PanelSpec
) -> list[EmbeddingBag]:
    """List embedding tables under their parameter names: per-category tables, then shared ones."""
    widths = architecture.embedding_widths or [
        EMBEDDING_WIDTHS.get(name, DEFAULT_EMBEDDING_WIDTH) for name in spec.categories
    ]
    if len(widths) != len(spec.categories):
        raise ValueError(
            f"there must be one embedding width for each of {spec.categories}"
        )
    bag_categories = {name for bag in architecture.bags for name in bag.categories}
    if unknown := bag_categories - set(spec.categories):
        raise ValueError(f"bags name unknown categories: {sorted(unknown)}")
    if unknown := set(architecture.zero_for_code_0) - (
        set(spec.categories) - bag_categories
    ):
        raise ValueError(
            f"these have no table of their own to keep a zero in: {sorted(unknown)}"
        )
    category_tables = [
        EmbeddingBag(f"emb_{name}", (name,), width)
        for name, width in zip(spec.categories, widths)
        if name not in bag_categories
    ]
    return category_tables + [
        bag._replace(name=f"bag_{bag.name}") for bag in architecture.bags
    ]


def get_category_indices_by_table(
    architecture: Architecture, spec: PanelSpec
) -> dict[str, tuple[int, ...]]:
    """Map each embedding table to the indices of the categories that use it."""
    tables = list_embedding_tables(architecture, spec)
    return {
        table.name: tuple(map(spec.categories.index, table.categories))
        for table in tables
    }


def select_local_codes(
    architecture: Architecture,
    vocabulary: Vocabulary,
    spec: PanelSpec,
    cohort: str,
    first: int,
) -> dict[str, np.ndarray]:
    """Return each table's codes below ``first`` plus null codes, omitting fully covered tables."""
    local_codes = {}
    for table, categories, _ in list_embedding_tables(architecture, spec):
        null_codes = [vocabulary.null_code(name, cohort) for name in categories]
        codes = np.union1d(np.arange(min(first, max(null_codes))), null_codes)
        if len(codes) <= codes[-1]:
            local_codes[table] = codes
    return local_codes


def validate_architecture(architecture: Architecture, spec: PanelSpec) -> None:
    """Raise ``ValueError`` if the architecture is incompatible with the calendar or categories."""
    if max(architecture.kernel, architecture.highway) > spec.steps:
        raise ValueError(
            f"the network looks further back than the {spec.steps} history dates"
        )
    list_embedding_tables(architecture, spec)


def get_parameter_shapes(
    architecture: Architecture, vocabulary: Vocabulary, spec: PanelSpec, cohort: str
) -> Shapes:
    """Return parameter shapes by name, starting with the embedding tables (one row per code)."""
    validate_architecture(architecture, spec)
    shapes: Shapes = {
        table: (
            max(vocabulary.null_code(name, cohort) for name in categories) + 1,
            width,
        )
        for table, categories, width in list_embedding_tables(architecture, spec)
    }
    embedding_tables = set(shapes)
    embedding_width = sum(width for _, width in shapes.values())
    numeric_count = len(spec.numerics if architecture.uses_value else spec.behaviour)
    hidden_size = architecture.hidden

    def add_layer(name, output_size, *input_dims, suffix=""):
        shapes[f"{name}_w{suffix}"] = (output_size, *input_dims)
        shapes[f"{name}_b{suffix}"] = (output_size,)

    if architecture.conv_units:
        add_layer("conv", architecture.conv_units, architecture.kernel, numeric_count)
    for layer in range(architecture.layers):
        input_size = (
            hidden_size
            if layer
            else (architecture.conv_units or numeric_count) + embedding_width
        )
        add_layer(f"lstm{layer}", 4 * hidden_size, input_size, suffix="_ih")
        add_layer(f"lstm{layer}", 4 * hidden_size, hidden_size, suffix="_hh")
    if architecture.attention == "multihead":
        for projection in "qkvo":
            add_layer(f"att_{projection}", hidden_size, hidden_size)
    add_layer(
        "head",
        spec.horizons,
        2 * hidden_size if architecture.attention else hidden_size,
    )
    if architecture.highway:
        add_layer("highway", spec.horizons, architecture.highway)
    if (
        sum(prod(shapes[name]) for name in shapes.keys() - embedding_tables)
        > MAX_WEIGHTS
    ):
        raise ValueError(
            f"layers of these shapes have more than {MAX_WEIGHTS} weights: {shapes}"
        )
    return shapes


def read_parameters(
    weights: DataFrame, names: Sequence[str]
) -> dict[str, dict[str, np.ndarray]]:
    """Collect the named models' parameters from a weights table, raising if a model is missing.

    Embedding tables with remote rows are not collected. Sizes are validated before collecting any
    array: ``MAX_WEIGHTS`` applies separately to a model's layers and to its local embedding tables.
    """
    embedding_filter = "param_name RLIKE '^(emb|bag)_'"
    remote_filter = (
        f"{embedding_filter} AND coalesce(get(dims, 0), 0) > {MAX_LOCAL_CODES + 1}"
    )
    model_weights = weights.filter(col(MODEL).isin(*names))
    metadata = model_weights.selectExpr(
        MODEL, "param_name", "dims", "size(weights)", embedding_filter, remote_filter
    )
    limit = MAX_PARAMETERS * len(names)
    weight_counts = Counter()
    models = {}
    for model, name, dims, size, is_embedding, is_remote in collect_bounded(
        metadata, limit, "model parameters"
    ):
        weight_counts[model, is_embedding] += 0 if is_remote else prod(dims)
        if weight_counts[model, is_embedding] > MAX_WEIGHTS or size != prod(dims):
            raise ValueError(
                f"{model}.{name} is too large or does not fill its shape {dims}"
            )
        models[model] = {}
    if missing := [name for name in names if name not in models]:
        raise ValueError(f"no stored model is called {', '.join(missing)}")
    local_weights = model_weights.filter(f"NOT ({remote_filter})").select(
        MODEL, "param_name", "dims", "weights"
    )
    *metadata_cols, arrays = local_weights.toArrow().columns
    for model, name, dims, values in zip(
        *(column.to_pylist() for column in metadata_cols), arrays
    ):
        models[model][name] = np.array(values.values, np.float64).reshape(dims)
    return {name: models[name] for name in names}


def _infer_table_shapes(vectors: DataFrame) -> Shapes:
    """Return the shapes of tables with unique, contiguous codes from 0 and equal-width vectors."""
    agg_exprs = "count(*)", "count(DISTINCT code)", "max(code) + 1", "min(code)"
    agg_exprs += "min(coalesce(size(vector), 0))", "max(size(vector))"
    table_stats = vectors.groupBy("param_name").agg(*map(expr, agg_exprs)).collect()
    return {
        name: (row_count, min_width)
        for name, row_count, code_count, code_end, code_start, min_width, max_width in table_stats
        if row_count == code_count == code_end
        and code_start == 0
        and min_width == max_width
    }


def load_forecaster(
    name: str,
    architecture: Architecture,
    arrays: Mapping[str, np.ndarray],
    load_vectors: Callable[[], DataFrame],
    vocabulary: Vocabulary,
    spec: PanelSpec,
) -> Forecaster:
    """Build a forecaster, validating its parameters against its architecture and vocabulary.

    An embedding table missing from ``arrays`` is read from ``load_vectors``, which returns the
    embedding rows of all models. It is validated in Spark, and only its local rows are collected.
    """
    (cohort,) = vocabulary.cohorts
    expected_shapes = get_parameter_shapes(architecture, vocabulary, spec, cohort)
    category_indices, params = get_category_indices_by_table(architecture, spec), dict(
        arrays
    )
    actual_shapes = {parameter: values.shape for parameter, values in arrays.items()}
    if tables_to_load := [table for table in category_indices if table not in arrays]:
        model_vectors = load_vectors().filter(
            (col(MODEL) == name) & col("param_name").isin(tables_to_load)
        )
        vectors = stage(model_vectors.drop(MODEL), "vectors")
        actual_shapes |= _infer_table_shapes(vectors)
    for parameter in sorted(expected_shapes.keys() | actual_shapes.keys()):
        if (actual := actual_shapes.get(parameter)) != (
            expected := expected_shapes.get(parameter)
        ):
            raise ValueError(
                f"{name}.{parameter} has shape {actual}, expected {expected}"
            )

    partial_table_codes = select_local_codes(
        architecture, vocabulary, spec, cohort, MAX_LOCAL_CODES
    )
    local_codes = {
        table: partial_table_codes[table]
        for table in tables_to_load
        if table in partial_table_codes
    }
    remote = None
    if tables_to_load:
        full_table_codes = {
            table: np.arange(expected_shapes[table][0])
            for table in tables_to_load
            if table not in local_codes
        }
        is_local = is_local_row(local_codes | full_table_codes)
        local_tables = to_table_rows(vectors.filter(is_local).toArrow().sort_by("code"))
        params |= {table: table_rows.rows for table, table_rows in local_tables.items()}
        remote = vectors.filter(~is_local) if local_codes else None
    ordered_params = {parameter: params[parameter] for parameter in expected_shapes}
    network = Network(
        architecture, ordered_params, readers=category_indices, held=local_codes
    )
    return Forecaster(name, network, remote=remote)
