"""Categorical encoding and numeric scaling that turn raw snapshot rows into model features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions.literals import quote
from panelcast.operators.history import fill_categories
from panelcast.operators.scaling import Ranges
from panelcast.operators.vocabulary import Vocabulary
from panelcast.spec import PanelSpec


@dataclass(frozen=True)
class FeatureFit:
    """Vocabulary and scaling ranges fitted on training data, applied to each row independently."""

    vocabulary: Vocabulary
    ranges: Ranges

    def transform(
        self,
        df: DataFrame,
        spec: PanelSpec,
        by_entity: bool = False,
        partitions: int | None = None,
    ) -> DataFrame:
        """Encode, scale and fill missing values; ``by_entity`` first repartitions by customer."""
        encoded_df = self.vocabulary.encode(df, by_entity, partitions=partitions)
        scaled_df = self.ranges.scale(encoded_df, spec.numerics, fill=True)
        return fill_categories(scaled_df, spec.categories)

    def prepare(self, df: DataFrame, spec: PanelSpec) -> DataFrame:
        """Encode and scale for storage, leaving monetary values unscaled and nulls unfilled."""
        return self.ranges.scale(self.vocabulary.encode(df), spec.behaviour)

    def finish(self, prepared_df: DataFrame, spec: PanelSpec) -> DataFrame:
        """Scale the current value and fill all missing values in the output of ``prepare``."""
        scaled_df = self.ranges.scale(prepared_df, [spec.value], fill=True)
        filled_df = scaled_df.fillna(0.0, [quote(name) for name in spec.behaviour])
        return fill_categories(filled_df, spec.categories)
