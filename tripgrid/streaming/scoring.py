"""Streaming destination predictions for in-progress trips."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripgrid.functions.grid import AXES, packed_cell_from_coords
from tripgrid.models.store import has_predictors, load_predictors, save_predictors
from tripgrid.models.trees import (
    FOREST,
    Predictor,
    fit_all,
    build_specs_per_axis,
    predict_all,
    materialize_examples,
)
from tripgrid.operators.features import (
    DEFAULT_FRONT,
    build_destination_examples,
    prefix_feature_columns,
)
from tripgrid.streaming import state
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.state import LEG_SCHEMA, LegSummary, flag_leg_boundary_moves

_PREFIX_SCHEMA = "ready_ts bigint, lat array<double>, lon array<double>"
_PREDICTION_SCHEMA = "ready_ts bigint, pred_lat double, pred_lon double"


class DestinationScores(StreamJob):
    """Scores each trip once it has entered enough cells, and rescores it if late fixes change its path prefix."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model_folder = f"{folder}/models"

    def train_once(
        self, history: DataFrame, prefix_length: int = DEFAULT_FRONT
    ) -> None:
        """Train and save one random forest per axis on completed trips. A resumed job reuses its saved models."""
        if not has_predictors(self.spark, self.model_folder):
            forests = fit_all(
                build_specs_per_axis([FOREST], front=prefix_length),
                materialize_examples(
                    build_destination_examples(history, prefix_length)
                ),
            )
            save_predictors(self.spark, forests, self.model_folder)

    @cached_property
    def forests(self) -> list[Predictor]:
        return load_predictors(self.spark, self.model_folder)

    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        prefix_length = self.forests[0].recipe.front

        def extract_prefix(legs: list[LegSummary]) -> Iterator[tuple]:
            moves = []
            for leg, is_boundary_move in zip(legs, flag_leg_boundary_moves(legs)):
                if is_boundary_move:
                    moves.append((leg.first_ts, leg.first_lat, leg.first_lon))
                moves += zip(leg.move_ts, leg.move_lat, leg.move_lon)
                if len(moves) >= prefix_length:
                    timestamps, *coords = zip(*moves[:prefix_length])
                    yield timestamps[-1], *coords
                    return

        yield self.append_to(
            "legs", state.track_legs(feed, packed_cell_from_coords(), prefix_length)
        )
        prefixes = state.track_trips(
            self.follow("legs", LEG_SCHEMA), extract_prefix, _PREFIX_SCHEMA
        )
        examples = prefixes.withColumn("prefix", F.arrays_zip(*AXES)).withColumns(
            prefix_feature_columns()
        )
        predictions = predict_all(self.forests, examples, "pred_{axis}")
        yield self.append_to(
            "prediction_changes",
            predictions.drop("prefix", *AXES, *prefix_feature_columns()),
        )

    def result(self) -> DataFrame:
        predictions = state.resolve_change_log(
            self.read("prediction_changes", state.change_log_schema(_PREDICTION_SCHEMA))
        )
        return state.micros_to_timestamps(predictions, "ready_ts")
