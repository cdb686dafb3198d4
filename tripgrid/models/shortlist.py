"""Top-k destination sector prediction over all sectors of a grid, using coarse-to-fine classification.

A random forest stores per-class counts for every node and bin, which does not scale to thousands of classes. The grid
is therefore split into at most 100 districts, with P(sector) = P(district) * P(sector | district). A random forest
estimates the first factor. The second is estimated from counts at three context levels, each smoothed towards the
previous one: all trips to the district, those with the same start district, and those with the same start sector.
Every destination sector in the training data remains a separate class, and table sizes are bounded by the grid size
regardless of the number of trips.
"""

from dataclasses import asdict, dataclass
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import STUDY_GRID, Grid
from tripgrid.functions.literals import create_literal_df
from tripgrid.functions.measures import floor_div
from tripgrid.models.trees import MODEL_SEED, N_TREES, materialize_examples
from tripgrid.operators.features import build_sector_examples, build_sector_prefixes
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import skew_join, materialize_lookup_table
from tripgrid.operators.trips import filter_long_trips
from tripgrid.sources.storage import (
    materialize,
    get_next_version,
    read_current_version,
    version_location,
    write_table,
)

SHORTLIST_LENGTH = 5

_DISTRICTS_PER_SIDE = 10
_CONTEXT_LEVELS = (
    ["district"],
    ["district", "start_district"],
    ["district", "start_district", "start"],
)

# Weight of the popularity prior in a district's probability, so that the forest cannot rule out a district.
_POPULARITY_WEIGHT = 0.01

# Probabilities are rounded down to multiples of this value so that rounding error never pushes their sum above 1.
_PRECISION = 2.0**-48

_SHORTLIST_COLUMN_TYPES = {
    "place": "int",
    "predicted_sector": "bigint",
    "probability": "double",
}
_PARTS, _MANIFEST = "ranker", "ranker_manifest"
_TABLE_NAMES = (
    "popularity",
    *(f"likeliest_{level}" for level in range(len(_CONTEXT_LEVELS))),
)
_MANIFEST_SCHEMA = (
    "number int, front int, length int,"
    " grid struct<lat_min int, lat_max int, lon_min int, lon_max int, cells_per_degree int, unique_sectors boolean>"
)


@dataclass(frozen=True)
class SectorRanker:
    """A district classifier, district priors (`popularity`) and top sectors per district and context (`likeliest`)."""

    grid: Grid
    length: int
    forest: RandomForestClassificationModel
    popularity: DataFrame
    likeliest: tuple[DataFrame, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        grid: Grid = STUDY_GRID,
        length: int = SHORTLIST_LENGTH,
        depth: int = 8,
        smoothing: float = 8.0,
    ) -> "SectorRanker":
        """Fit on the materialized, non-empty output of `build_sector_examples`.

        `smoothing` is the weight of the parent context, as a pseudo-count of trips.
        """
        if length < 1 or smoothing <= 0:
            raise ValueError(
                f"the length of a shortlist and the smoothing must be positive: {length}, {smoothing}"
            )
        examples = _with_context_features(train, grid).withColumn(
            "district", _district(F.col("label_sector"), grid)
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": _DISTRICTS_PER_SIDE**2}
        }
        estimator = RandomForestClassifier(
            labelCol="district", numTrees=N_TREES, maxDepth=depth, seed=MODEL_SEED
        )
        forest = estimator.fit(examples.withMetadata("district", label_metadata))

        counts = materialize(
            examples.groupBy(
                *_CONTEXT_LEVELS[-1], F.col("label_sector").alias("sector")
            ).count()
        )
        n_trips = counts.agg(F.sum("count")).first()[0]
        popularity = materialize_lookup_table(
            counts.groupBy("district").agg(
                (F.sum("count") / n_trips).alias("popularity")
            )
        )
        top_sector_tables, probs = [], None
        for level, context_cols in enumerate(_CONTEXT_LEVELS):
            probs = materialize(
                _compute_smoothed_probabilities(
                    counts, context_cols, probs, length, smoothing
                )
            )
            sector_list = F.collect_list(F.struct("sector", "share")).alias(
                f"likeliest_{level}"
            )
            top_sector_tables.append(
                materialize_lookup_table(
                    probs.where(F.col("place") <= length)
                    .groupBy(context_cols)
                    .agg(sector_list)
                )
            )
        return cls(grid, length, forest, popularity, tuple(top_sector_tables))

    def shortlist(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and 1-based rank (`place`), with `predicted_sector` and `probability`.

        Ties go to the lowest sector ID. The overall top sectors are always among the top sectors of their districts,
        so the result matches that of the full model. Each distinct `sector_features` value is scored only once.
        """
        scored = self.forest.transform(
            _with_context_features(
                examples.select("sector_features").distinct(), self.grid
            )
        )
        votes = F.posexplode(vector_to_array(F.col("probability"))).alias(
            "district", "votes"
        )
        candidates = scored.select(
            "sector_features", *_CONTEXT_LEVELS[-1][1:], votes
        ).join(self.popularity, "district")
        for context_cols, table in zip(_CONTEXT_LEVELS, self.likeliest):
            candidates = skew_join(candidates, table, context_cols, "left")
        most_specific_sectors = F.coalesce(
            *(f"likeliest_{level}" for level in reversed(range(len(_CONTEXT_LEVELS))))
        )
        district_prob = (1 - _POPULARITY_WEIGHT) * F.col(
            "votes"
        ) + _POPULARITY_WEIGHT * F.col("popularity")
        probability = (
            F.floor(F.col("of_district") * F.col("share") / _PRECISION) * _PRECISION
        )
        sectors = candidates.select(
            "sector_features",
            district_prob.alias("of_district"),
            F.inline(most_specific_sectors),
        )
        sectors = sectors.withColumns(
            {"predicted_sector": F.col("sector"), "probability": probability}
        )
        top_sectors = top_k_per_group(
            sectors, ["sector_features"], [F.desc("probability"), "sector"], self.length
        )
        return skew_join(examples, top_sectors, "sector_features").select(
            *examples.columns, *_SHORTLIST_COLUMN_TYPES
        )


@dataclass(frozen=True)
class ShortlistModel:
    """A ranker with the `grid` and prefix length (`front`) of its features. `ranker` is None without training trips."""

    grid: Grid
    front: int
    ranker: SectorRanker | None

    @classmethod
    def fit(
        cls, fixes: DataFrame, grid: Grid, front: int, length: int = SHORTLIST_LENGTH
    ) -> "ShortlistModel":
        """Fit on all long trips that end inside the grid. Expects valid fixes."""
        train = materialize_examples(build_sector_examples(fixes, grid, grid, front))
        return cls(
            grid,
            front,
            None if train.isEmpty() else SectorRanker.fit(train, grid, length),
        )

    def shortlist(self, fixes: DataFrame) -> DataFrame:
        """Return a shortlist for each trip that has entered at least `front` sectors. Expects valid fixes.

        `n_sectors` is the number of sectors entered so far.
        """
        eligible_trips = filter_long_trips(
            build_sector_prefixes(fixes, self.grid, self.front), self.front
        )
        shortlists = (
            self.ranker.shortlist(materialize(eligible_trips))
            if self.ranker
            else _empty_shortlists(eligible_trips)
        )
        return shortlists.select(
            "order_id",
            F.col("path_length").alias("n_sectors"),
            *_SHORTLIST_COLUMN_TYPES,
        )

    def save(self, spark: SparkSession, base_path: str) -> None:
        """Save as the current model in `base_path`. The manifest is written last to hide partial saves from readers."""
        manifest = {"grid": asdict(self.grid), "front": self.front}
        if self.ranker:
            manifest |= {
                "number": get_next_version(spark, base_path, _PARTS),
                "length": self.ranker.length,
            }
            ranker_path = version_location(base_path, _PARTS, manifest["number"])
            self.ranker.forest.save(f"{ranker_path}/forest")
            for name, table in zip(
                _TABLE_NAMES, (self.ranker.popularity, *self.ranker.likeliest)
            ):
                write_table(table, ranker_path, name)
        write_table(
            create_literal_df(spark, [manifest], _MANIFEST_SCHEMA), base_path, _MANIFEST
        )

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> "ShortlistModel":
        manifest = read_current_version(spark, base_path, _MANIFEST).first()
        grid = Grid(**manifest.grid.asDict())
        if manifest.number is None:
            return cls(grid, manifest.front, None)
        ranker_path = version_location(base_path, _PARTS, manifest.number)
        popularity, *top_sector_tables = (
            materialize_lookup_table(read_current_version(spark, ranker_path, name))
            for name in _TABLE_NAMES
        )
        forest = RandomForestClassificationModel.load(f"{ranker_path}/forest")
        return cls(
            grid,
            manifest.front,
            SectorRanker(
                grid, manifest.length, forest, popularity, tuple(top_sector_tables)
            ),
        )


def shortlist_sectors(
    train: DataFrame, test: DataFrame, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Fit on `train` and return each test example's shortlist with its `label_sector`. Empty if `train` is empty."""
    shortlists = (
        _empty_shortlists(test)
        if train.isEmpty()
        else SectorRanker.fit(train, length=length).shortlist(test)
    )
    return shortlists.select(
        "order_id", "place", "label_sector", "predicted_sector", "probability"
    )


def compute_hit_rates(shortlists: DataFrame, n_trips: int) -> DataFrame:
    """Compute top-1 and top-k hit rates over `n_trips` trips. Labels not seen in training count as misses."""
    hits = shortlists.where(F.col("predicted_sector") == F.col("label_sector"))
    total = F.lit(n_trips).cast("bigint")
    return hits.agg(
        total.alias("n_trips"),
        F.try_divide(F.count_if(F.col("place") == 1), total).alias("first_hit_rate"),
        F.try_divide(F.count("*"), total).alias("list_hit_rate"),
    )


def _empty_shortlists(examples: DataFrame) -> DataFrame:
    return examples.limit(0).withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in _SHORTLIST_COLUMN_TYPES.items()
        }
    )


def _row_and_column(sector: Column, grid: Grid) -> tuple[Column, Column]:
    sector = sector.cast("bigint")
    return floor_div(sector, grid.row_length), sector % grid.row_length


def _district(sector: Column, grid: Grid) -> Column:
    # The sector ID of the north-east corner can map to a cell one row beyond the grid.
    district_size = ceil(
        max(grid.lat_max - grid.lat_min + 2, grid.row_length) / _DISTRICTS_PER_SIDE
    )
    row, column = (
        floor_div(index, district_size) for index in _row_and_column(sector, grid)
    )
    return (row * _DISTRICTS_PER_SIDE + column).cast("int")


def _with_context_features(examples: DataFrame, grid: Grid) -> DataFrame:
    """Add the context columns and a `features` vector of sector coordinates and the first-to-last displacement."""
    first_sector = F.element_at("sector_features", 1)
    last_sector = F.element_at("sector_features", -1)
    coords = F.flatten(
        F.transform(
            "sector_features", lambda sector: F.array(*_row_and_column(sector, grid))
        )
    )
    displacement = (
        end - start
        for start, end in zip(
            _row_and_column(first_sector, grid), _row_and_column(last_sector, grid)
        )
    )
    features = array_to_vector(
        F.concat(coords, F.array(*displacement)).cast("array<double>")
    )
    context_exprs = {
        "start": first_sector.cast("bigint"),
        "start_district": _district(first_sector, grid),
    }
    return examples.withColumns({"features": features, **context_exprs})


def _compute_smoothed_probabilities(
    counts: DataFrame,
    context_cols: list[str],
    parent_probs: DataFrame | None,
    length: int,
    smoothing: float,
) -> DataFrame:
    """Compute the smoothed probability (`share`) and rank (`place`) of candidate sectors within each context.

    Candidates are the sectors observed in the context plus the top `length` sectors of its parent context. All other
    sectors keep their relative order from the parent, so they cannot reach the top `length` here.
    """
    n_trips = F.col("count")
    context_window = Window.partitionBy(context_cols)
    candidates = counts.select(*context_cols, "sector", "count")
    probability = n_trips / F.sum(n_trips).over(context_window)
    if parent_probs is not None:
        parent_top_sectors = skew_join(
            counts.select(context_cols).distinct(),
            parent_probs.where(F.col("place") <= length),
            context_cols[:-1],
        )
        candidates = candidates.union(
            parent_top_sectors.select(*context_cols, "sector", F.lit(0))
        )
        probability = (n_trips + smoothing * F.col("share")) / (
            F.sum(n_trips).over(context_window) + smoothing
        )
    sectors = candidates.groupBy(*context_cols, "sector").agg(
        F.sum(n_trips).alias("count")
    )
    if parent_probs is not None:
        sectors = skew_join(sectors, parent_probs, [*context_cols[:-1], "sector"])
    rank = F.row_number().over(context_window.orderBy(F.desc("share"), "sector"))
    return sectors.select(
        *context_cols, "sector", probability.alias("share")
    ).withColumn("place", rank)
