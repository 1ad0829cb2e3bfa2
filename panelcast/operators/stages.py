"""Categorical encoding and min-max scaling as ``pyspark.ml`` stages.

The stages can be combined with built-in or custom stages in a ``Pipeline``, and are saved and
loaded with it. Unlike ``StringIndexer``, the encoder stores its vocabulary in a DataFrame, so it
can be as large as the data. Unlike ``MinMaxScaler``, the scaler works on nullable scalar columns.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from panelcast.functions.literals import quote
from panelcast.operators.scaling import Ranges, nan_to_null_array_expr
from panelcast.operators.vocabulary import Vocabulary
from panelcast.sources.tables import CODES_SCHEMA
from panelcast.spec import COHORT, EVERYONE, code_column


class _ColumnStage(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    def setParams(self, **params):
        """Set the stage's parameters by name, ignoring None values."""
        return self._set(
            **{name: value for name, value in params.items() if value is not None}
        )

    @staticmethod
    def _default_output(name: str) -> str:
        return name

    def _columns(self) -> tuple[list[str], list[str]]:
        inputs = self.getInputCols()
        has_outputs = self.isDefined(self.outputCols)
        outputs = (
            self.getOutputCols()
            if has_outputs
            else list(map(self._default_output, inputs))
        )
        if not 0 < len(inputs) == len(set(inputs)) == len(outputs) == len(set(outputs)):
            raise ValueError(
                "there must be distinct input columns, each with an output of its own"
            )
        return inputs, outputs


class _CodingStage(_ColumnStage):
    _default_output = staticmethod(code_column)


class CategoryCoder(Estimator, _CodingStage):
    """Encodes string columns as zero-based codes, ordered by descending frequency, then code point.

    For a column with K distinct values, nulls and unseen values map to code K. Output columns are
    named ``cat_<column>`` unless ``outputCols`` is set.
    """

    @keyword_only
    def __init__(
        self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None
    ):
        super().__init__()
        self.setParams(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryCoderModel:
        inputs, _ = self._columns()
        if invalid_cols := [
            name for name in inputs if dict(dataset.dtypes).get(name) != "string"
        ]:
            raise ValueError(
                f"these are not text columns of the dataset: {invalid_cols}"
            )
        if COHORT in inputs:
            raise ValueError(f"a category cannot be called {COHORT}")
        df = dataset.select(*map(quote, inputs), lit(EVERYONE).alias(COHORT))
        return self._copyValues(
            CategoryCoderModel(Vocabulary.fit(df, inputs, [EVERYONE]))
        )


class CategoryCoderModel(Model, _CodingStage):
    """A fitted ``CategoryCoder``. ``vocabulary.table`` lists every feature, category and code."""

    def __init__(self, vocabulary: Vocabulary | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs, outputs = self._columns()
        if tuple(inputs) != self.vocabulary.categories:
            raise ValueError(
                f"the codes were fitted on the columns {self.vocabulary.categories}"
            )
        return self.vocabulary.encode(dataset, outputs=outputs)

    def write(self) -> DefaultParamsWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CodesReader(cls)


class _CodesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the vocabulary, then the parameters, so a partial save cannot be loaded."""
        self.instance.vocabulary.table.drop(COHORT).write.parquet(f"{path}/codes")
        super().saveImpl(path)


class _CodesReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryCoderModel:
        model = super().load(path)
        codes_df = self.sparkSession.read.schema(CODES_SCHEMA).parquet(f"{path}/codes")
        model.vocabulary = Vocabulary.from_table(codes_df, model.getInputCols())
        return model


class _ScalingStage(_ColumnStage):
    min = Param(
        Params._dummy(), "min", "what a fitted minimum becomes", TypeConverters.toFloat
    )
    max = Param(
        Params._dummy(), "max", "what a fitted maximum becomes", TypeConverters.toFloat
    )
    fill = Param(
        Params._dummy(),
        "fill",
        "whether what cannot be scaled becomes 0",
        TypeConverters.toBoolean,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(min=0.0, max=1.0, fill=True)

    def _target(self) -> tuple[float, float]:
        low = self.getOrDefault(self.min)
        high = self.getOrDefault(self.max)
        if not low < high:
            raise ValueError("the target range must have a minimum below its maximum")
        return low, high


class RangeScaler(Estimator, _ScalingStage):
    """Rescales each numeric column from its fitted range to [``min``, ``max``], without clipping.

    Nulls and NaNs are ignored when fitting. With ``fill`` they are replaced with 0, as is every
    value of a column whose range is zero or unknown. The input columns are overwritten unless
    ``outputCols`` is set.
    """

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        outputCols: list[str] | None = None,
        min: float = 0.0,
        max: float = 1.0,
        fill: bool = True,
    ):
        super().__init__()
        self.setParams(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        (inputs, _), _ = self._columns(), self._target()
        values_col = expr(nan_to_null_array_expr(dataset, inputs)).alias("cells")
        df = dataset.select(lit(EVERYONE).alias(COHORT), values_col)
        ranges = Ranges.fit(df, "cells", inputs, [EVERYONE]).by_cohort[EVERYONE]
        return self._copyValues(RangeScalerModel()).setParams(fittedRanges=ranges)


class RangeScalerModel(Model, _ScalingStage):
    """A fitted ``RangeScaler``. The transform is a simple projection."""

    fittedRanges = Param(
        Params._dummy(), "fittedRanges", "each column's minimum and maximum"
    )

    @property
    def ranges(self) -> Ranges:
        fitted = self.getOrDefault(self.fittedRanges)
        return Ranges(
            {EVERYONE: {name: tuple(bounds) for name, bounds in fitted.items()}}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (inputs, outputs), fill = self._columns(), self.getOrDefault(self.fill)
        if unfitted_cols := set(inputs) - self.getOrDefault(self.fittedRanges).keys():
            raise ValueError(f"no range was fitted for {sorted(unfitted_cols)}")
        return self.ranges.scale(dataset, inputs, fill, self._target(), outputs)
