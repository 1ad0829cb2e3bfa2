"""Tests for the category encoding and scaling stages of a ``pyspark.ml`` pipeline."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from panelcast.functions.literals import quote
from panelcast.operators.datasets import FullPopulation
from panelcast.operators.stages import CategoryCoder, CategoryCoderModel, RangeScaler
from panelcast.plans.inputs import Inputs
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.spec import ROW_KEY
from tests.helpers import assert_same_rows
from tests.tiny_panel import TINY_SPEC


def test_reloaded_pipeline_matches_feature_fit_output(spark, planted_dir, folder):
    inputs = Inputs(spark, planted_dir, TINY_SPEC)
    population = FullPopulation(inputs.history, inputs.labels, TINY_SPEC)
    stages = [
        CategoryCoder(inputCols=TINY_SPEC.categories),
        RangeScaler(inputCols=TINY_SPEC.numerics),
    ]
    Pipeline(stages=stages).fit(population.rows().where("split = 'train'")).save(
        folder / "chain"
    )
    columns = list(map(quote, (*ROW_KEY, *TINY_SPEC.code_columns, *TINY_SPEC.numerics)))
    actual = (
        PipelineModel.load(folder / "chain").transform(inputs.history).select(columns)
    )
    expected = population.fit().transform(inputs.history, TINY_SPEC).select(columns)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect(), tolerance=0)


def test_stages_compose_with_builtin_stages_and_can_be_saved_unfitted(spark, folder):
    df = spark.range(60).selectExpr("id", "if(id % 3 = 0, 'rare', 'usual') AS kind")
    stages = [
        SQLTransformer(statement="SELECT *, id * id AS square FROM __THIS__"),
        CategoryCoder(inputCols=["kind"], outputCols=["code"]),
        RangeScaler(inputCols=["square"], outputCols=["scaled"], min=-1, max=1),
        VectorAssembler(inputCols=["code", "scaled"], outputCol="features"),
        LinearRegression(),
    ]
    Pipeline(stages=stages).save(folder / "recipe")
    labelled = df.selectExpr("*", "double(id * id + if(kind = 'rare', 50, 0)) AS label")
    actual = (
        Pipeline.load(folder / "recipe").fit(labelled).transform(labelled).toPandas()
    )
    assert (actual.scaled.min(), actual.scaled.max()) == (-1, 1)
    assert actual.prediction.tolist() == pytest.approx(actual.label.tolist(), abs=1e-6)


def test_large_vocabulary_is_saved_as_table(spark, folder):
    df = spark.range(3_000).selectExpr("id", "format_string('v%04d', id) AS note")
    CategoryCoder(inputCols=["note"]).fit(df.where("id < 2000")).save(folder / "coder")
    model = CategoryCoderModel.load(folder / "coder")
    assert sum(map(len, model.vocabulary.inline.values())) < 300
    codes = dict(model.transform(df).drop("note").collect())
    assert codes == {number: min(number, 2_000) for number in range(3_000)}


def test_scaler_params_control_target_range_and_null_filling(spark):
    schema = "x double, constant int, empty int"
    train_df = create_local_dataframe(
        spark, [(10, 7, None), (30, 7, None), (math.nan, None, None)], schema
    )
    test_df = create_local_dataframe(spark, [(40, 9, 1), (None, 7, None)], schema)
    scaler = RangeScaler(inputCols=train_df.columns)
    model = scaler.fit(train_df, {scaler.max: 2.0})
    assert model.transform(test_df).collect() == [(3, 0, 0), (0, 0, 0)]
    assert model.transform(test_df, {model.fill: False}).first() == (3, None, None)
    assert scaler.fit(train_df.limit(0)).transform(test_df).first() == (0, 0, 0)


@pytest.mark.parametrize(
    "stage",
    [
        lambda: CategoryCoder(inputCols=["id"]),
        lambda: CategoryCoder(inputCols=["a", "a"]),
        lambda: RangeScaler(inputCols=["id"], outputCols=["a", "b"]),
        lambda: RangeScaler(inputCols=["id"], min=1, max=1),
    ],
)
def test_rejects_invalid_params(spark, stage):
    with pytest.raises(ValueError):
        stage().fit(spark.range(1))
