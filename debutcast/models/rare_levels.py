"""Effects of rare categorical levels, which are too numerous to each get a regression coefficient.

The effects are stored in a DataFrame and joined, so there is no limit on cardinality. A level's effect
is its mean regression residual, shrunk towards zero to account for noise in small samples.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, when

from debutcast.functions.measures import or_zero
from debutcast.functions.vectors import array_sum
from debutcast.operators.joins import lookup
from debutcast.session import materialize


class RareLevelEffects(Transformer, MLReadable, MLWritable):
    """Pipeline stage that looks up ``rare_effects``, one per entry in ``levels``, and adds them to ``log_units``."""

    def __init__(self, effects: DataFrame, positions: list[int]):
        super().__init__()
        self.effects, self.positions = effects, positions

    @classmethod
    def fit(
        cls, scored_df: DataFrame, residual: Column, frequent_levels: list[str]
    ) -> RareLevelEffects:
        """Fit effects for levels not in ``frequent_levels``, one feature at a time on the remaining residuals."""
        residuals_df = materialize(scored_df.select("levels", residual.alias("error")))
        rare_df = residuals_df.select(
            posexplode("levels").alias("position", "level")
        ).filter(~col("level").isin(frequent_levels))
        positions = sorted(
            row.position for row in rare_df.select("position").distinct().collect()
        )
        effects_df = None
        for position in positions:
            residuals_df = residuals_df.withColumn("level", col("levels")[position])
            feature_effects_df = materialize(
                _shrunken_means(residuals_df, ~col("level").isin(frequent_levels))
            )
            residuals_df = lookup(
                residuals_df, feature_effects_df, "level", "left"
            ).select("levels", (col("error") - or_zero("effect")).alias("error"))
            effects_df = (
                feature_effects_df
                if effects_df is None
                else effects_df.union(feature_effects_df)
            )
        return cls(effects_df, positions)

    def write(self) -> MLWriter:
        return _RareLevelEffectsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RareLevelEffectsReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = dataset
        effect_exprs = [lit(0.0)] * (self.positions[-1] + 1)
        for position in self.positions:
            level_col = f"level_{position}"
            effect_col = f"effect_{position}"
            joined_df = lookup(
                joined_df.withColumn(level_col, col("levels")[position]),
                self.effects.toDF(level_col, effect_col),
                level_col,
                "left",
            )
            effect_exprs[position] = or_zero(effect_col)
        with_effects_df = joined_df.select(
            *dataset.columns, array(*effect_exprs).alias("rare_effects")
        )
        return with_effects_df.withColumn(
            "log_units", col("log_units") + array_sum("rare_effects")
        )


def _shrunken_means(df: DataFrame, is_rare: Column) -> DataFrame:
    """Return the mean residual of each rare level, shrunk towards zero.

    Rows with a frequent level estimate the noise variance. The excess mean squared error of rows
    with a rare level estimates the variance of the effects.
    """
    squared_error = col("error") ** 2
    noise_var, rare_mse = df.agg(
        or_zero(avg(when(~is_rare, squared_error))), avg(when(is_rare, squared_error))
    ).first()
    shrinkage = (
        noise_var / (rare_mse - noise_var) if rare_mse > noise_var else float("inf")
    )
    return (
        df.filter(is_rare)
        .groupBy("level")
        .agg((F.sum("error") / (count("*") + shrinkage)).alias("effect"))
    )


class _RareLevelEffectsWriter(MLWriter):
    def __init__(self, stage: RareLevelEffects):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"positions": self._stage.positions}
        )
        self._stage.effects.write.parquet(f"{path}/effects")


class _RareLevelEffectsReader(MLReader):
    def load(self, path: str) -> RareLevelEffects:
        positions = DefaultParamsReader.loadMetadata(path, self.sparkSession)[
            "positions"
        ]
        return RareLevelEffects(
            self.sparkSession.read.parquet(f"{path}/effects"), positions
        )
