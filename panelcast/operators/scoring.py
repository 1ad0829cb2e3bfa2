"""Score sequences with forecasting models, one partition at a time.

Scoring needs no shuffle unless a model has remote embedding rows. In that case, each customer is
joined to the few rows that its category codes reference.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, inline, lit, struct, when
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from panelcast.functions.literals import quote
from panelcast.kernels.batches import (
    slice_batch,
    to_list_array,
    to_table_rows,
    to_tensor,
    replace_infinities,
)
from panelcast.operators.models import Forecaster
from panelcast.operators.scaling import Ranges
from panelcast.operators.skew import SALT, compute_salt, replicate_by_salt
from panelcast.operators.vectors import VECTOR_KEY, codes_in_sequence, get_remote_keys
from panelcast.runtime.workspace import checkpoint, stage
from panelcast.spec import COHORT, ENTITY, HORIZON, MODEL, PanelSpec

SLICE_ROWS = 256


def _with_remote_rows(
    sequences: DataFrame,
    forecasters: Sequence[Forecaster],
    codes_of: Callable[[int], Column],
) -> DataFrame:
    """Add a ``fetched`` column with the remote embedding rows each customer needs, if any."""

    def build_lookup_request(model: Forecaster) -> Column:
        keys = get_remote_keys(model.network.readers, model.network.held, codes_of)
        if model.cohort is not None:
            keys = when(col(COHORT) == model.cohort, keys)
        return struct(lit(model.name).alias(MODEL), keys.alias("keys"))

    sequences = checkpoint(sequences)
    join_keys = [MODEL, *VECTOR_KEY]
    by_model = sequences.select(
        ENTITY, inline(array(*map(build_lookup_request, forecasters)))
    )
    salt = compute_salt(sequences, [ENTITY]).alias(SALT)
    requests = stage(by_model.select(ENTITY, salt, MODEL, inline("keys")), "requests")
    tables = (model.remote.withColumn(MODEL, lit(model.name)) for model in forecasters)
    replicated = replicate_by_salt(
        requests, reduce(DataFrame.unionByName, tables), join_keys
    )
    embeddings_agg = collect_list(struct(*join_keys, "vector")).alias("fetched")
    fetched = (
        requests.join(replicated, [*join_keys, SALT])
        .groupBy(ENTITY)
        .agg(embeddings_agg)
    )
    return sequences.join(fetched, ENTITY, "left")


def map_networks(
    sequences: DataFrame,
    forecasters: Sequence[Forecaster],
    keep: Sequence[str],
    inputs: Sequence[str],
    outputs: Sequence[str],
    compute: Callable,
    codes_of: Callable[[int], Column] = codes_in_sequence,
) -> DataFrame:
    """Apply ``compute`` with each network, returning one row per sequence and forecaster.

    Each row has the ``keep`` columns, the model name and the ``outputs`` arrays. Sequences are
    transferred to Python once for all forecasters.

    ``compute`` takes a network and one tensor per ``inputs`` column, and returns one matrix per
    output. ``codes_of`` maps a category's index to all the codes ``compute`` looks up for it.
    """
    models = [(model.name, model.network, model.cohort) for model in forecasters]
    cohort_cols = (
        [COHORT] if any(model.cohort is not None for model in forecasters) else []
    )
    schema = StructType(
        [StructField(name, sequences.schema[name].dataType) for name in keep]
        + [StructField(MODEL, StringType())]
        + [StructField(name, ArrayType(DoubleType())) for name in outputs]
    )
    col_names = schema.names

    def attach_remote_rows(network, name, rows):
        fetched = pa.Table.from_struct_array(rows["fetched"].flatten())
        return network.with_rows(
            to_table_rows(fetched.filter(pc.equal(fetched[MODEL], name)))
        )

    def score_partition(batches):
        for batch in batches:
            for name, network, cohort in models:
                cohort_batch = (
                    batch
                    if cohort is None
                    else batch.filter(pc.equal(batch[COHORT], cohort))
                )
                for rows in slice_batch(cohort_batch, SLICE_ROWS):
                    full_network = (
                        attach_remote_rows(network, name, rows)
                        if network.held
                        else network
                    )
                    results = compute(
                        full_network, *(to_tensor(rows[column]) for column in inputs)
                    )
                    columns = [rows[column] for column in keep] + [
                        pa.repeat(name, len(rows))
                    ]
                    yield pa.record_batch(
                        columns + [to_list_array(matrix) for matrix in results],
                        col_names,
                    )

    remote_models = [model for model in forecasters if model.network.held]
    required_cols = dict.fromkeys(
        [*keep, *cohort_cols, *inputs, *[ENTITY] * bool(remote_models)]
    )
    sequences = sequences.select(*map(quote, required_cols))
    if remote_models:
        sequences = _with_remote_rows(sequences, remote_models, codes_of)
    return sequences.mapInArrow(score_partition, schema)


def predict_output_vectors(
    sequences: DataFrame, forecasters: Sequence[Forecaster], keep: Sequence[str]
) -> DataFrame:
    """Return one row per sequence and forecaster with an ``outputs`` array in scaled units."""
    return map_networks(
        sequences,
        forecasters,
        keep,
        inputs=["cat_seq", "num_seq"],
        outputs=["outputs"],
        compute=lambda network, codes, numerics: network.run(
            codes, replace_infinities(numerics)
        )[:1],
    )


def predict_horizon_outputs(
    sequences: DataFrame, forecasters: Sequence[Forecaster], keep: Sequence[str]
) -> DataFrame:
    """Return one row per sequence, forecaster and horizon with ``net_output`` in scaled units."""
    scored = predict_output_vectors(sequences, forecasters, keep)
    return scored.selectExpr("*", "posexplode(outputs) AS (at, net_output)").selectExpr(
        MODEL, *map(quote, keep), f"at + 1 AS {HORIZON}", "net_output"
    )


def forecast(
    sequences: DataFrame,
    forecasters: Sequence[Forecaster],
    ranges: Ranges,
    keep: Sequence[str],
    spec: PanelSpec,
) -> DataFrame:
    """Return ``predict_horizon_outputs`` with ``y_pred``, the forecast in monetary units.

    Outputs are floored at 0 before unscaling, so no forecast is below the smallest training label.
    """
    outputs = predict_horizon_outputs(sequences, forecasters, keep)
    return ranges.restore(outputs, "greatest(net_output, 0D)", "y_pred", spec)


def forecast_vectors(
    sequences: DataFrame,
    forecasters: Sequence[Forecaster],
    ranges: Ranges,
    keep: Sequence[str],
    spec: PanelSpec,
) -> DataFrame:
    """Return the ``forecast`` values as one ``pred_cltv`` array per sequence and forecaster."""
    outputs = predict_output_vectors(sequences, forecasters, keep)
    floored = "transform(outputs, x -> greatest(x, 0D))"
    return ranges.restore_all(outputs, floored, "pred_cltv", spec).drop("outputs")
