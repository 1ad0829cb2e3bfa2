"""Tests for embedding tables of any size: join-based lookups, distributed training and scoring."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelcast.kernels.layers import clip_row_norms, mish
from panelcast.kernels.network import Architecture, EmbeddingBag
from panelcast.operators import embeddings, importance, models
from panelcast.operators.features import FeatureFit
from panelcast.operators.scaling import Ranges
from panelcast.operators.scoring import predict_output_vectors
from panelcast.operators.training import (
    Candidate,
    TrainingSet,
    TrainingSettings,
    fit_forecasters,
)
from panelcast.operators.vectors import MAX_LOCAL_CODES, RemoteStates
from panelcast.operators.vocabulary import Vocabulary
from panelcast.plans.inputs import Inputs
from panelcast.plans.training import Experiment
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.runtime.folders import Folder
from panelcast.sources.model_store import ModelStore
from panelcast.sources.tables import WEIGHTS_SCHEMA
from panelcast.spec import EVERYONE
from tests.helpers import assert_same_rows
from tests.planted import FAST_SETTINGS
from tests.tiny_panel import TINY_SPEC

COUNTRY_EMBEDDING = f"emb_{TINY_SPEC.categories[0]}"
SMALL_ARCHITECTURE = Architecture(hidden=3)
CANDIDATES = [
    Candidate(
        "zeroed", replace(SMALL_ARCHITECTURE, zero_for_code_0=TINY_SPEC.categories[:1])
    ),
    Candidate(
        "bagged",
        replace(
            SMALL_ARCHITECTURE, bags=[EmbeddingBag("both", TINY_SPEC.categories, 3)]
        ),
    ),
]
TWO_ROUND_SETTINGS = replace(FAST_SETTINGS, max_epochs=2, workers=3, shard_rows=25)


def stored(spark, path, **matrices):
    rows = [
        ("m", name, matrix.shape, matrix.ravel()) for name, matrix in matrices.items()
    ]
    create_local_dataframe(spark, rows, WEIGHTS_SCHEMA).write.parquet(str(path))
    return embeddings.load_embedding_tables(
        spark.read.parquet(str(path)), "m", list(matrices)
    )


def collect_full_parameters(spark, model):
    params = dict(model.network.params)
    for name, table in embeddings.get_forecaster_tables(spark, model).items():
        rows = table.rows.toArrow().sort_by("code")
        np.testing.assert_equal(rows["code"].to_numpy(), np.arange(table.size))
        params[name] = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(table.size, -1)
        )
    return params


def test_embeds_sequence_with_zero_vector_for_code_0(spark, tmp_path):
    matrix = np.array([[3.0], [-1.0]])
    tables = stored(spark, tmp_path / "weights", emb_a=matrix, emb_b=matrix)
    tables = embeddings.apply_table_activations(
        tables, ["a", "b"], zero_for_code_0=["b"]
    )

    def embed_sequence(codes):
        df = create_local_dataframe(
            spark, [("c", codes)], "entity_id string, cat_seq array<array<int>>"
        )
        return embeddings.build_sequence_embeddings(df, tables).first().embedding_seq

    expected = [[0.865098, 0], [-0.303401, -0.303401]]
    np.testing.assert_allclose(embed_sequence([[0, 0], [1, 1]]), expected, atol=1e-6)
    with pytest.raises(Exception, match="outside its embedding table"):
        embed_sequence([[0, 2]])


def test_large_table_join_avoids_skew_with_constant_plan_size(
    shuffling_spark, tmp_path
):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def build_lookup(size):
        matrix = np.random.default_rng(0).normal(size=(size, 2))
        table = stored(shuffling_spark, tmp_path / str(size), shared=matrix)["shared"]
        # Skew the join key: half the rows have the null code and a third share another code.
        code_expr = f"int(CASE WHEN id % 6 < 3 THEN {size - 1} WHEN id % 6 < 5 THEN 7777 ELSE id END)"
        df = shuffling_spark.range(64_000).selectExpr(
            "id", f"{code_expr} code", "int(2 * id) other"
        )
        code_col = col("code")
        other_col = col("other")
        lookups = {
            "bag": (table, [other_col, code_col]),
            "seen": (table.activated(), [code_col]),
        }
        result_df = embeddings.with_embedding_lookups(df, lookups, ["id"])
        plan = result_df._jdf.queryExecution().sparkPlan().toString()
        return matrix, result_df, re.sub(r"\d+", "0", plan)

    matrix, result_df, plan = build_lookup(500_000)
    assert plan == build_lookup(150_000)[2] and not re.search(
        "Broadcast|Python|Arrow", plan
    )
    result_df = result_df.withColumn("task", spark_partition_id()).toPandas()
    np.testing.assert_allclose(
        np.vstack(result_df.seen), mish(clip_row_norms(matrix))[0][result_df.code]
    )
    np.testing.assert_equal(
        np.vstack(result_df.bag), matrix[result_df.other] + matrix[result_df.code]
    )
    assert (
        len(result_df) == 64_000
        and result_df.task.value_counts().max() < 1.6 * 64_000 / 32
    )


def test_rejects_missing_table_or_shape_mismatch(spark):
    weights_df = create_local_dataframe(
        spark, [("m", "emb_a", [2, 2], [1.0] * 3)], WEIGHTS_SCHEMA
    )
    for name, message in {"emb_a": "does not fill", "emb_b": "no stored model"}.items():
        with pytest.raises(ValueError, match=message):
            embeddings.load_embedding_tables(weights_df, "m", [name])


def test_rejects_model_when_total_layer_size_exceeds_limit(spark, monkeypatch):
    sizes = {"conv_w": 3, "head_w": 3, "emb_small": 4, "emb_large": MAX_LOCAL_CODES + 2}
    rows = [("m", name, [size, 2], [1.0] * size * 2) for name, size in sizes.items()]
    weights_df = create_local_dataframe(spark, rows, WEIGHTS_SCHEMA)
    monkeypatch.setattr(models, "MAX_WEIGHTS", 12)
    assert models.read_parameters(weights_df, ["m"])["m"].keys() == {
        "conv_w",
        "head_w",
        "emb_small",
    }
    monkeypatch.setattr(models, "MAX_WEIGHTS", 11)
    with pytest.raises(ValueError, match="too large"):
        models.read_parameters(weights_df, ["m"])


@pytest.fixture(scope="module")
def experiment(spark, planted_dir, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("experiment"))
    return Experiment.prepare(Inputs(spark, planted_dir, TINY_SPEC), folder)


@pytest.fixture(scope="module")
def all_held(experiment):
    vocabulary = experiment.fit.vocabulary
    return fit_forecasters(
        experiment.data, CANDIDATES, vocabulary, TINY_SPEC, TWO_ROUND_SETTINGS
    )


@pytest.fixture(scope="module")
def all_remote(experiment):
    """Fit the same models with only null-code embeddings kept local, pausing and resuming once."""
    settings = replace(TWO_ROUND_SETTINGS, held_codes=0)
    checkpoint_dir = experiment.store.folder.child("fit")
    fit_args = (
        experiment.data,
        CANDIDATES,
        experiment.fit.vocabulary,
        TINY_SPEC,
        settings,
        checkpoint_dir,
    )
    fit_forecasters(*fit_args, pause_after=1)
    return fit_forecasters(*fit_args)


def test_local_and_remote_embeddings_produce_identical_models(
    spark, all_held, all_remote
):
    for local, remote in zip(all_held, all_remote):
        assert (
            local.remote is None
            and remote.network.held.keys() == remote.network.readers.keys()
        )
        assert (remote.epochs, remote.shapes) == (local.epochs, local.shapes)
        np.testing.assert_equal(
            collect_full_parameters(spark, remote), local.network.params
        )
    country_vectors = all_held[0].network.params[COUNTRY_EMBEDDING]
    assert not country_vectors[0].any() and country_vectors[1:].all()


def test_local_and_remote_forecasts_and_importances_match(
    experiment, all_held, all_remote
):
    test_df = experiment.data.sequences.where("split = 'test'")
    vocabulary = experiment.fit.vocabulary

    def compute_results(forecasters):
        yield experiment.predict(forecasters)
        yield importance.error_changes(
            test_df, forecasters, vocabulary, ["entity_id"], TINY_SPEC
        )
        yield importance.compute_permutation_errors(
            test_df, replace(forecasters[0], cohort=None), 80, TINY_SPEC
        )

    for actual_df, expected_df in zip(
        compute_results(all_remote), compute_results(all_held)
    ):
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_round_can_be_recomputed_until_all_models_are_updated(
    spark, experiment, monkeypatch
):
    fit_args = experiment.data, CANDIDATES, experiment.fit.vocabulary, TINY_SPEC
    settings = replace(TWO_ROUND_SETTINGS, max_epochs=1)
    original_average = RemoteStates.average

    def average_and_simulate_executor_loss(states, changes):
        original_average(states, changes)
        spark.catalog.clearCache()

    monkeypatch.setattr(RemoteStates, "average", average_and_simulate_executor_loss)
    recovered_models = fit_forecasters(*fit_args, replace(settings, held_codes=0))
    for model, expected in zip(recovered_models, fit_forecasters(*fit_args, settings)):
        assert model.epochs == expected.epochs
        np.testing.assert_equal(
            collect_full_parameters(spark, model), expected.network.params
        )


def test_trains_saves_and_scores_with_million_value_vocabulary(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(models, "MAX_WEIGHTS", 1_000)
    vocab_size = 1_000_000
    codes_df = spark.range(vocab_size).selectExpr(
        "'home.land' AS feature", "string(id) AS category", "int(id) AS code"
    )
    fit = FeatureFit(
        Vocabulary.from_table(codes_df, TINY_SPEC.categories), Ranges({EVERYONE: {}})
    )
    # Each customer's label depends only on its code, one of 400 spread across the table.
    sequences_df = spark.range(6_000).selectExpr(
        f"'{EVERYONE}' AS cohort_name",
        "string(id) AS entity_id",
        "if(id < 5600, 'train', 'test') AS split",
        "array_repeat(array(int(id % 400 * 2500 + 1), 0), 4) AS cat_seq",
        "array_repeat(array_repeat(0D, 4), 4) AS num_seq",
        "array_repeat(float(id % 2), 2) AS scaled_labels",
    )
    settings = TrainingSettings(
        max_epochs=2, batch_size=32, learning_rate=0.05, workers=2
    )
    data = TrainingSet.describe(sequences_df, TINY_SPEC)
    store = ModelStore(folder)
    (trained,) = fit_forecasters(
        data,
        [Candidate("wide", SMALL_ARCHITECTURE)],
        fit.vocabulary,
        TINY_SPEC,
        settings,
    )
    store.save([trained], fit)
    loaded, _ = store.load("wide", TINY_SPEC)
    for model in (trained, loaded):
        assert model.shapes[COUNTRY_EMBEDDING] == (vocab_size + 1, 2)
        assert len(model.network.params[COUNTRY_EMBEDDING]) == MAX_LOCAL_CODES + 1

    passthrough_cols = ["cat_seq", "num_seq", "scaled_labels"]
    scored = predict_output_vectors(
        sequences_df.where("split = 'test'"), [loaded], passthrough_cols
    ).collect()
    cat_seq, num_seq, labels, _, outputs = map(np.array, zip(*scored))
    full_network = replace(
        trained.network, params=collect_full_parameters(spark, trained), held={}
    )
    np.testing.assert_allclose(outputs, full_network.run(cat_seq, num_seq)[0])
    assert (
        len(scored) == 400 and np.square(outputs - labels).mean() < 0.2 * labels.var()
    )

    next(Path(folder / "model_vectors.parquet").glob("*/*.parquet")).unlink()
    with pytest.raises(ValueError, match="has shape"):
        store.load("wide", TINY_SPEC)
