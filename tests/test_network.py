"""Tests for the per-task numerical kernels: gradients, optimiser and architecture validation."""

import tracemalloc
import weakref
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from panelcast.kernels.batches import to_tensor, replace_infinities
from panelcast.kernels.descent import (
    ShardTrainer,
    TrainingUpdate,
    _LocalState,
    distinct_codes,
    unflatten,
)
from panelcast.kernels.layers import Embeddings, clip_row_norms, lstm, mish
from panelcast.kernels.network import Architecture, EmbeddingBag, Network
from panelcast.operators.models import (
    FAMILIES,
    get_parameter_shapes,
    get_category_indices_by_table,
)
from panelcast.operators.vocabulary import Vocabulary
from panelcast.spec import EVERYONE
from tests.tiny_panel import TINY_SPEC

ARCHITECTURES = {
    **FAMILIES,
    "short_lookback": replace(FAMILIES["cnn_lstm"], lookback=2),
    "deep_with_attention": Architecture(
        hidden=6, layers=3, attention="multihead", highway=2
    ),
    "often_reflected": Architecture(hidden=4, threshold=0.1, reflection=-0.5),
    "uneven_embeddings": Architecture(hidden=4, embedding_widths=(5, 1)),
    "with_a_bag": Architecture(
        hidden=4, bags=[EmbeddingBag("both", TINY_SPEC.categories, 3)]
    ),
}


def shapes_of(architecture):
    sizes = {(EVERYONE, name): 3 for name in TINY_SPEC.categories}
    vocabulary = Vocabulary(None, (EVERYONE,), TINY_SPEC.categories, sizes, {})
    return get_parameter_shapes(architecture, vocabulary, TINY_SPEC, EVERYONE)


def build_network(architecture, params, rng=None):
    return Network(
        architecture,
        params,
        rng,
        readers=get_category_indices_by_table(architecture, TINY_SPEC),
    )


def make_random_batch(rng, batch_size):
    codes = rng.integers(0, 4, (batch_size, TINY_SPEC.steps, len(TINY_SPEC.categories)))
    numerics = rng.normal(size=(batch_size, TINY_SPEC.steps, len(TINY_SPEC.numerics)))
    return codes, numerics, rng.normal(size=(batch_size, TINY_SPEC.horizons))


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name):
    architecture = ARCHITECTURES[name]
    rng = np.random.default_rng(1)
    params = {
        key: rng.uniform(-0.5, 0.5, shape)
        for key, shape in shapes_of(architecture).items()
    }
    codes, numerics, grad_output = make_random_batch(rng, 5)

    def evaluate(values):
        network = build_network(architecture, values, np.random.default_rng(2))
        outputs, backward = network.run(codes, numerics)
        backward(grad_output)
        return (outputs * grad_output).sum(), network.gradients

    _, gradients = evaluate(params)
    for key, value in params.items():
        step = rng.normal(size=value.shape) * 1e-6
        loss_delta = (
            evaluate(params | {key: value + step})[0]
            - evaluate(params | {key: value - step})[0]
        )
        assert (gradients[key] * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-5, abs=1e-13
        ), key


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_feature_replacement_matches_scoring_perturbed_sequence(name):
    rng = np.random.default_rng(3)
    shapes = shapes_of(ARCHITECTURES[name])
    params = {key: rng.normal(size=shape) for key, shape in shapes.items()}
    network = build_network(ARCHITECTURES[name], params)
    (codes, numerics, _), (new_codes, new_numerics, _) = make_random_batch(
        rng, 4
    ), make_random_batch(rng, 4)
    expected = [network.run(codes, numerics)[0]]
    for mask in np.eye(numerics.shape[2], dtype=bool):
        expected.append(network.run(codes, np.where(mask, new_numerics, numerics))[0])
    for mask in np.eye(codes.shape[2], dtype=bool):
        expected.append(network.run(np.where(mask, new_codes, codes), numerics)[0])
    outputs = network.run_replaced(codes, numerics, new_codes, new_numerics)
    np.testing.assert_allclose(outputs, np.stack(expected, 1), rtol=1e-9, atol=1e-12)


def test_lstm_backward_pass_allocates_one_copy_of_gates():
    rng = np.random.default_rng(5)
    gates, weights, bias = (
        rng.normal(size=shape) for shape in [(12, 48, 128), (48, 12), 48]
    )
    states, backward = lstm(gates, weights, bias)
    tracemalloc.start()
    try:
        backward(states)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * gates.nbytes


def test_convolution_training_stores_only_activations_and_gradients():
    architecture = Architecture(hidden=2, conv_units=500)
    rng = np.random.default_rng(7)
    params = {
        key: rng.normal(size=shape) for key, shape in shapes_of(architecture).items()
    }
    codes, numerics, grad_output = make_random_batch(rng, 128)
    tracemalloc.start()
    try:
        build_network(architecture, params, rng).run(codes, numerics)[1](grad_output)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * architecture.conv_units * numerics[..., 0].nbytes


def make_training_setup(codes=None):
    """Return a trainer for a small network, its initial state and a batch of ten customers."""
    architecture = Architecture(hidden=3, dropout=0)
    shapes = shapes_of(architecture)
    category_indices = get_category_indices_by_table(architecture, TINY_SPEC)
    random_codes, numerics, labels = make_random_batch(np.random.default_rng(4), 10)
    codes = (
        random_codes if codes is None else np.broadcast_to(codes, random_codes.shape)
    )
    columns = {
        "codes": codes,
        "numerics": np.float32(numerics),
        "labels": np.float32(labels - 9),
    }
    records = np.empty(10, [(key, x.dtype, x.shape[1:]) for key, x in columns.items()])
    for key, x in columns.items():
        records[key] = x
    optimiser_kwargs = {
        "batch_size": 64,
        "learning_rate": 0.1,
        "weight_decay": 0.5,
        "epsilon": 1e-8,
    }
    trainer = ShardTrainer(
        EVERYONE,
        architecture,
        shapes,
        category_indices,
        seed=1,
        rate_decay=0.5,
        **optimiser_kwargs,
    )
    return trainer, trainer.initial_state([0.5] * TINY_SPEC.horizons), records


def run_first_step(codes=None):
    """Run one training step on ten customers and return the parameter shapes and the update."""
    trainer, state, records = make_training_setup(codes)
    return (
        trainer.shapes,
        trainer.visit(0, [records], [], state, {}, updates=0, epoch_no=1).outcome,
    )


def test_trainer_consumes_batches_lazily():
    (trainer, state, records), batch_refs = make_training_setup(), []

    def generate_batches():
        for _ in range(5):
            assert sum(ref() is not None for ref in batch_refs) <= 2
            batch_refs.append(weakref.ref(batch := records.copy()))
            yield batch

    lazy_result = trainer.visit(
        0, generate_batches(), generate_batches(), state, {}, 0, 1
    )
    eager_result = trainer.visit(0, [records] * 5, [records] * 5, state, {}, 0, 1)
    np.testing.assert_equal(lazy_result, eager_result)


def test_validation_applies_embedding_activation_once_for_all_batches(monkeypatch):
    (trainer, state, records), mish_spy = make_training_setup(), Mock(wraps=mish)
    batches = [records[:1], records[1:4], records[4:]]
    expected = [
        trainer.visit(0, [batch], [], state, {}, 0, 1).train_losses[0]
        for batch in batches
    ]
    monkeypatch.setattr("panelcast.kernels.layers.mish", mish_spy)
    assert trainer.visit(0, [], batches, state, {}, 0, 1).val_losses == expected
    assert mish_spy.call_count == 1


def test_trainer_reuses_embedding_lookup_plan_across_steps(monkeypatch):
    (trainer, state, records), embeddings_spy = make_training_setup(), Mock(
        wraps=Embeddings
    )
    batches = [records, make_training_setup([1, 3])[2], records[:1]]
    expected_state = state.copy()
    for step, batch in enumerate(batches):
        _, positions, sums = trainer.visit(
            0, [batch], [], expected_state, {}, step, 1
        ).outcome
        expected_state[:, positions] = sums[:-1] / sums[-1]
    monkeypatch.setattr("panelcast.kernels.network.Embeddings", embeddings_spy)
    _, positions, sums = trainer.visit(0, batches, [], state, {}, 0, 1).outcome
    np.testing.assert_equal(sums[:-1] / sums[-1], expected_state[:, positions])
    assert embeddings_spy.call_count == 1


def test_first_adamw_step_applies_weight_decay_and_moves_by_learning_rate():
    shapes, update = run_first_step()
    updated_params = unflatten(update.sums[0] / 10, shapes)
    assert updated_params["head_b"] == pytest.approx(0.5 * (1 - 0.1 * 0.5) - 0.1)


def test_shard_update_contains_only_referenced_embedding_rows():
    (_, update_a), (_, update_b) = run_first_step([1, 3]), run_first_step([1, 0])
    # Each of the two tables has four rows of two weights.
    assert update_a.positions[:5].tolist() == [2, 3, 14, 15, 16]
    total = TrainingUpdate.total(
        [TrainingUpdate.from_bytes(update_a.to_bytes()), update_b]
    )
    assert total.positions[:7].tolist() == [2, 3, 8, 9, 14, 15, 16]
    assert total.sums[-1, :7].tolist() == [20, 20, 10, 10, 10, 10, 20]


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize("averaged", [False, True])
def test_update_serialisation_round_trip_is_lossless(size, averaged):
    rng = np.random.default_rng(6)
    state = rng.standard_normal((3, size), np.float32)
    weights = rng.integers(1, 10**6, size)
    positions = rng.integers(1, 999, size).cumsum()
    sums = np.vstack([state * weights, weights])
    update = TrainingUpdate(rng.random(6), positions, sums)
    np.testing.assert_equal(
        TrainingUpdate.from_bytes(update.to_bytes(averaged)), update
    )


def test_step_gathers_only_embedding_weights_by_index(monkeypatch):
    original_narrowed = _LocalState.narrowed
    gathered = []

    def record_positions(*args):
        positions, *rest = original_narrowed(*args)
        gathered.extend(positions)
        return positions, *rest

    monkeypatch.setattr(_LocalState, "narrowed", record_positions)
    shapes, update = run_first_step([1, 3])
    assert gathered == [2, 3, 14, 15]
    assert update.positions.tolist() == [
        *gathered,
        *range(16, sum(map(np.prod, shapes.values()))),
    ]


@pytest.mark.parametrize(("low", "high"), [(0, 1), (3, 90), (-2, 5), (0, 10**9)])
def test_distinct_codes_matches_numpy_unique(low, high):
    codes = np.random.default_rng(0).integers(low, high, (20, 4, 2), np.int32)
    np.testing.assert_equal(
        distinct_codes(codes), np.unique(codes, return_inverse=True)
    )


def test_step_avoids_sorting_small_codes(monkeypatch):
    _, expected = run_first_step()
    with monkeypatch.context() as patch:
        patch.setattr(np, "unique", None)
        _, update = run_first_step()
    np.testing.assert_equal(update, expected)


def test_step_indexes_codes_for_all_tables_in_one_pass(monkeypatch):
    distinct_codes_spy = Mock(wraps=distinct_codes)
    monkeypatch.setattr("panelcast.kernels.descent.distinct_codes", distinct_codes_spy)
    _, update = run_first_step([3, 0])
    assert distinct_codes_spy.call_count == 1 and update.positions[:5].tolist() == [
        6,
        7,
        8,
        9,
        16,
    ]
    # A code just past the end of the first table must not resolve to a row of the second.
    with pytest.raises(ValueError, match="outside"):
        run_first_step([4, 0])


@pytest.mark.parametrize("code", [-1, 4])
def test_rejects_out_of_range_code(code):
    with pytest.raises(ValueError, match="outside"):
        run_first_step([0, code])
    with pytest.raises(ValueError, match="outside"):
        Embeddings({"a": np.ones((4, 2))}, {"a": (0,)}).look_up(
            np.full((1, 1, 1), code), False
        )


def test_embedding_bag_sums_rows_without_activation():
    bag = Embeddings({"bag": np.array([[9.0, -9.0], [1.0, 2.0]])}, {"bag": (0, 1)})
    vectors, _ = bag.look_up(np.array([[[0, 1, 0], [1, 0, 0]]]), training=True)
    assert vectors[0].T.tolist() == [[10, -7], [10, -7], [18, -18]]


def test_only_infinite_inputs_are_replaced():
    assert replace_infinities(np.array([1e300, -np.inf, 0.5])).tolist() == [
        1e300,
        -1e15,
        0.5,
    ]


def test_embedding_norms_are_clipped_before_mish():
    activated, _ = mish(clip_row_norms(np.array([[3.0], [-1.0], [0.0]])))
    assert activated.ravel() == pytest.approx([0.865098, -0.303401, 0], abs=1e-6)


@pytest.mark.parametrize(
    "settings",
    [
        {"hidden": 10, "attention": "multihead"},
        {"attention": "additive"},
        {"dropout": 1},
        {"layers": 0},
        {"conv_units": -1},
        {"threshold": float("nan")},
        {"embedding_widths": (2, 0)},
        {"bags": [("alone", ["a"], 3)]},
        {"bags": [("one", ["a", "b"], 3), ("two", ["b", "c"], 3)]},
        {"highway": 3, "uses_value": False},
        {"conv_units": 4, "kernel": 3, "lookback": 2},
    ],
)
def test_rejects_invalid_architectures(settings):
    with pytest.raises(ValueError):
        Architecture(**settings)


@pytest.mark.parametrize(
    "rows", [[[1.0], [2.0, 3.0, 4.0]], [[1.0], None], [[1.0], [None]]]
)
def test_rejects_ragged_or_null_inputs(rows):
    with pytest.raises(ValueError):
        to_tensor(pa.array(rows))
