"""An inverted file (IVF) index for cosine searches that skip most of a large catalog.

Spherical k-means partitions the vectors into cells. Approximate search probes each query's
nearest cells. Exact search also reads everything the triangle inequality cannot prune: the angle between
a query and a member is at least the query's angle to the centroid minus the member's. A few outliers
would make every cell reachable, so for pruning each cell is split into concentric rings. Corresponding
rings of neighbouring cells form a *zone*, which is large enough to justify routing a query to it.
Queries that reach many zones are not replicated to each: they stay in their task, which reads the zones.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    from_json,
    get,
    lit,
    xxhash64,
)

from debutcast.functions.measures import total
from debutcast.functions.vectors import norm, to_normalized_matrix, vector_sum
from debutcast.operators.blocks import (
    MAX_COPIES,
    row_chunks,
    count_queries_and_candidates,
)
from debutcast.operators.copies import search_deduplicated, first_copies
from debutcast.operators.vector_scan import (
    NO_THRESHOLD,
    BonusFn,
    count_above_floor,
    nearest_within,
)
from debutcast.session import materialize, run_concurrently
from debutcast.sources.tables import Table
from debutcast.sources.warehouse import Warehouse

# Centroids are collected and broadcast, so their number is capped: 17 MB at 32 dimensions.
MAX_CELLS = 65_536

# Centroids are trained on a sample, since they only partition the work. Every vector is still indexed.
TRAINING_ROWS_PER_CELL = 128
TRAINING_PASSES = 2

# Below this many pairs, a full scan is faster than building an index and routing the queries.
PAIRS_WORTH_AN_INDEX = 1 << 35

# Neighbouring cells are grouped into regions of about this many members. Cells in a region share zones.
REGION_ROWS = 8192

# Number of nearest cells probed to derive a query's score threshold.
HOME_CELLS = 2

# Quantiles of all member angles that form the boundaries between the three rings.
RING_SHARES = (0.6, 0.9)

# Floating-point tolerance for angles and cosines, erring on the side of reading more zones.
TOLERANCE = 1e-6

# Default number of queries sampled to tune an approximate search.
TUNING_QUERIES = 256


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    within: Sequence[str] = (),
    bonus: BonusFn | None = None,
    decimals: int | None = None,
    recall: float = 1.0,
    index: Callable[[], VectorIndex] | None = None,
) -> DataFrame:
    """Compute ``nearest_within`` with the cheapest strategy; a target ``recall`` below 1 makes it approximate.

    ``index`` supplies a stored index of the candidates if one is needed; without it, one is built for
    this search. With a ``bonus``, queries need a ``top_bonus`` column: the maximum bonus of any candidate.
    """

    def get_or_build_index(members: DataFrame) -> VectorIndex:
        return index() if index else VectorIndex.build(members).materialized()

    def search_index(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        return get_or_build_index(candidates).nearest(
            queries, k, decimals, within, bonus
        )

    if recall != 1:
        candidates_to_index = (
            candidates
            if within or bonus or index
            else materialize(first_copies(candidates, k, "vector"))
        )
        return get_or_build_index(candidates_to_index).approximate_nearest(
            queries, k, recall, within, bonus
        )
    sizes = count_queries_and_candidates(queries, candidates)
    if not _should_build_index(queries, candidates, within, sizes):
        return nearest_within(
            queries, candidates, k, within, bonus, decimals, sizes=sizes
        )
    if within or bonus or index:
        return search_index(queries, candidates)
    return search_deduplicated(
        search_index, queries, candidates, k, "vector", is_stored=True
    )


def count_closer(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the exact count (``closer``) of candidates above each query's cosine ``floor``, omitting zeros."""
    if _should_build_index(queries, candidates):
        return VectorIndex.build(candidates).materialized().count_closer(queries)
    return count_above_floor(queries, candidates)


def placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest centroid, adding the ``cell`` and the ``angle`` to that centroid."""
    if not len(centres):
        return vectors.withColumns({"cell": lit(0), "angle": lit(0.0)})
    return vectors.withColumn(
        "home", _nearest_centroid(vectors.sparkSession, centres)
    ).select(*vectors.columns, "home.*")


def save_centroids(table: Table, centres: np.ndarray, label: str | None = None) -> None:
    """Overwrite ``table`` with the centroids, one row per cell."""
    cells = pa.table({"cell": np.arange(len(centres)), "centre": centres.tolist()})
    table.overwrite(
        table.spark.createDataFrame(cells, "cell int, centre array<double>").coalesce(
            1
        ),
        label,
    )


def load_centroids(table: Table) -> np.ndarray:
    """Load the centroids written by ``save_centroids``."""
    cells = table.read().toArrow().sort_by("cell")
    return to_normalized_matrix(cells["centre"]) if cells.num_rows else np.empty((0, 0))


def compute_unit_centroids(vectors: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Sum the L2-normalized vectors per ``key``, dropping groups whose sum is zero."""
    return (
        vectors.withColumn("length", norm("vector"))
        .groupBy(key)
        .agg(vector_sum("vector", dimensions, "length").alias("vector"))
        .filter(exists("vector", lambda x: x != 0))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of unit centroids (``centres``) and ``members``: candidates with their ``cell`` and ``angle``."""

    members: DataFrame
    centres: np.ndarray

    @classmethod
    def build(cls, candidates: DataFrame, cells: int | None = None) -> VectorIndex:
        """Cluster materialized candidates into at most ``cells`` cells, by default the square root of their count.

        Cell assignment is lazy and only runs when the index is saved or materialized.
        """
        size = candidates.count()
        if not size:
            return cls(placed(candidates, np.empty((0, 0))), np.empty((0, 0)))

        cells = _cell_count(size, cells)
        sample_fraction = TRAINING_ROWS_PER_CELL * cells / size
        vectors = candidates.select("candidate_id", "vector")
        training = (
            vectors
            if sample_fraction >= 1
            else materialize(vectors.sample(sample_fraction, seed=0).hint("rebalance"))
        )
        centres = to_normalized_matrix(
            training.orderBy(xxhash64("candidate_id")).limit(cells).toArrow()["vector"]
        )
        for _ in range(TRAINING_PASSES):
            centres = _update_centroids(training, centres)
        return cls(placed(candidates, centres), centres)

    def synced(self, candidates: DataFrame, cells: int | None = None) -> VectorIndex:
        """Return an index synced with the materialized candidates, assigning cells only to new and changed rows.

        Stale centroids slow down exact search but do not affect its results. They are retrained when at least
        half of the candidates have changed, or when the candidate count calls for over twice as many cells.
        """
        join_condition = [
            col(f"member.{name}").eqNullSafe(col(f"candidate.{name}"))
            for name in candidates.columns
        ]
        members = self.members.alias("member")
        current = candidates.alias("candidate")
        changed = materialize(current.join(members, join_condition, "left_anti"))
        size = candidates.count()
        if 2 * changed.count() >= size or 2 * len(self.centres) < _cell_count(
            size, cells
        ):
            return self.build(candidates, cells)
        unchanged = members.join(current, join_condition, "left_semi")
        return replace(
            self, members=unchanged.unionByName(placed(changed, self.centres))
        )

    def materialized(self) -> VectorIndex:
        """Return the index with its members materialized for the current application only."""
        return replace(self, members=materialize(self.members))

    def save(self, warehouse: Warehouse, name: str, source: str) -> VectorIndex:
        """Save the index as ``NAME_members`` and ``NAME_cells``; ``source`` identifies the indexed data."""
        label = f"{source}_{uuid.uuid4().hex}"
        save_centroids(warehouse.table(f"{name}_cells"), self.centres, label)
        return replace(
            self,
            members=warehouse.table(f"{name}_members").overwrite(self.members, label),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str, source: str) -> VectorIndex | None:
        """Load the index, or return None if it is missing, partially saved or built from another ``source``."""
        members_table = warehouse.table(f"{name}_members")
        cells_table = warehouse.table(f"{name}_cells")
        label = members_table.label()
        if (
            not label
            or not label.startswith(f"{source}_")
            or label != cells_table.label()
        ):
            return None
        return cls(members_table.read(), load_centroids(cells_table))

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        decimals: int | None = None,
        within: Sequence[str] = (),
        bonus: BonusFn | None = None,
    ) -> DataFrame:
        """Return the exact top ``k`` in each query's group, pruning zones by a threshold from its nearest cells."""
        seed_matches = self._nearest_in_closest_cells(
            queries, k, HOME_CELLS, within, bonus
        )
        # Scores that tie when rounded to ``decimals`` can differ by this much.
        margin = TOLERANCE if decimals is None else TOLERANCE + 10.0**-decimals
        threshold = (col("score") + col("bonus") - margin).alias("floor")
        thresholds = seed_matches.filter(col("rank") == k).select("query_id", threshold)
        with_thresholds = queries.join(thresholds, "query_id", "left").fillna(
            {"floor": NO_THRESHOLD}
        )
        search = partial(nearest_within, k=k, bonus=bonus, decimals=decimals)
        return self._search_zones(
            search,
            materialize(with_thresholds),
            col("top_bonus") if bonus else 0.0,
            within,
        )

    def count_closer(self, queries: DataFrame) -> DataFrame:
        """Return the exact count (``closer``) of members above each query's cosine ``floor``, omitting zeros."""
        return self._search_zones(count_above_floor, queries)

    def approximate_nearest(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        within: Sequence[str] = (),
        bonus: BonusFn | None = None,
        tuning_queries: int = TUNING_QUERIES,
    ) -> DataFrame:
        """Return the approximate top ``k``, probing enough of the nearest cells to reach the target ``recall``.

        The probe count is tuned on a sample of ``tuning_queries`` queries. A query whose probed cells
        contain fewer than ``k`` of its candidates falls back to a full scan.
        """
        if not 0 <= recall <= 1:
            raise ValueError("the recall must lie between 0 and 1")

        def run_full_scan(query_subset: DataFrame) -> DataFrame:
            return nearest_within(query_subset, self._vectors(), k, within, bonus)

        tuning_sample = materialize(
            queries.orderBy(xxhash64("query_id")).limit(tuning_queries)
        )
        num_probes = self._probes_for(
            materialize(run_full_scan(tuning_sample)).join(tuning_sample, "query_id"),
            recall,
        )
        matches = materialize(
            self._nearest_in_closest_cells(queries, k, num_probes, within, bonus)
        )
        fallback_queries = queries.join(
            matches.filter(col("rank") == k), "query_id", "left_anti"
        )
        if fallback_queries.isEmpty():
            return matches
        fallback_queries = materialize(fallback_queries)
        return matches.join(fallback_queries, "query_id", "left_anti").unionByName(
            run_full_scan(fallback_queries)
        )

    def reachable_zones(
        self, queries: DataFrame, margin: Column | float = 0.0
    ) -> tuple[DataFrame, DataFrame]:
        """Return one row per query and ``zone`` that could score within ``margin`` of its ``floor``, and the members."""
        members, radii, ring_to_zone = self._zones

        def select_reachable_zones(
            cosines: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            min_angles = _min_member_angles(cosines, thresholds)
            query_idx, ring_idx = np.nonzero(
                (min_angles[:, :, None] <= radii).reshape(len(min_angles), -1)
            )
            zone_mask = np.zeros((len(min_angles), ring_to_zone.max() + 1), dtype=bool)
            zone_mask[query_idx, ring_to_zone[ring_idx]] = True
            return zone_mask

        return (
            self._route(queries, col("floor") - margin, select_reachable_zones, "zone"),
            members,
        )

    @cached_property
    def _zones(self) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """The members with their ``zone``, the maximum angle per cell and ring, and the ring-to-zone mapping."""
        num_rings = len(RING_SHARES) + 1
        boundaries = self.members.approxQuantile("angle", list(RING_SHARES), 0.01)
        ring = sum(
            ((col("angle") > boundary).cast("int") for boundary in boundaries),
            col("cell") * num_rings,
        )
        ring_stats = (
            self.members.groupBy(ring).agg(F.max("angle"), F.count("*")).toArrow()
        )
        ring_idx, max_angles, sizes = (
            column.to_numpy() for column in ring_stats.columns
        )
        radii = np.full((len(self.centres), num_rings), -np.inf)
        radii.flat[ring_idx] = max_angles
        ring_to_zone = (
            _assign_regions(self.centres, sizes.sum() // REGION_ROWS + 1)[:, None]
            * num_rings
            + np.arange(num_rings)
        ).ravel()
        zone = get(
            from_json(lit(json.dumps(ring_to_zone.tolist())), "array<int>"), ring
        ).alias("zone")
        return self._vectors(zone), radii, ring_to_zone

    def _search_zones(
        self,
        search: Callable[..., DataFrame],
        queries: DataFrame,
        margin: Column | float = 0.0,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``search`` over the ``reachable_zones`` of materialized queries, keeping row replication bounded."""
        if self._has_few_routes(queries, margin):
            return search(
                *self.reachable_zones(queries, margin), within=[*within, "zone"]
            )
        members, radii, ring_to_zone = self._zones
        broadcast_centroids = queries.sparkSession.sparkContext.broadcast(self.centres)

        def make_zone_filter(block: pa.Table) -> Callable[[int], np.ndarray]:
            unit_vectors = to_normalized_matrix(block["vector"])
            thresholds = block["lowest_cosine"].to_numpy()

            def can_reach_zone(zone: int) -> np.ndarray:
                cells, rings = np.divmod(
                    np.flatnonzero(ring_to_zone == zone), radii.shape[1]
                )
                return (
                    _min_member_angles(
                        unit_vectors @ broadcast_centroids.value[cells].T, thresholds
                    )
                    <= radii[cells, rings]
                ).any(axis=1)

            return can_reach_zone

        return search(
            queries.withColumn("lowest_cosine", col("floor") - margin),
            members,
            within=within,
            reach=make_zone_filter,
        )

    def _has_few_routes(self, queries: DataFrame, margin: Column | float) -> bool:
        """Check whether routing fits the replication limit. A sample suffices, as results are the same either way."""
        num_queries, num_members = run_concurrently(
            queries.sparkSession, queries.count, self.members.count
        )
        max_routes, (_, _, ring_to_zone) = (
            MAX_COPIES * (num_queries + num_members) - num_members,
            self._zones,
        )
        if num_queries * len(np.unique(ring_to_zone)) <= max_routes:
            return True
        sample_fraction = min(1.0, TUNING_QUERIES / num_queries)
        routes, _ = self.reachable_zones(
            queries.sample(sample_fraction, seed=0), margin
        )
        return routes.count() <= sample_fraction * max_routes

    def _probes_for(self, true_matches: DataFrame, recall: float) -> int:
        """Return the number of cells to probe to reach ``recall`` on the true matches of a small tuning sample."""
        cell_assignments = self.members.select("candidate_id", "cell")
        ground_truth = (
            true_matches.join(cell_assignments, "candidate_id")
            .select("vector", "cell")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return 1
        cell_ranks = []
        for vector, cell in zip(
            to_normalized_matrix(ground_truth["vector"]),
            ground_truth["cell"].to_numpy(),
        ):
            cosines = self.centres @ vector
            cell_ranks.append(np.count_nonzero(cosines >= cosines[cell]))
        return int(np.quantile(cell_ranks, recall, method="higher"))

    def _nearest_in_closest_cells(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        within: Sequence[str] = (),
        bonus: BonusFn | None = None,
    ) -> DataFrame:
        num_probes = min(num_probes, len(self.centres))

        def select_nearest_cells(cosines: np.ndarray, _: np.ndarray) -> np.ndarray:
            return (
                cosines >= np.partition(cosines, -num_probes, axis=1)[:, [-num_probes]]
            )

        routed = self._route(queries, lit(NO_THRESHOLD), select_nearest_cells, "cell")
        return nearest_within(
            routed, self._vectors("cell"), k, [*within, "cell"], bonus
        )

    def _vectors(self, *columns: Column | str) -> DataFrame:
        """Select the members' original columns plus ``columns``."""
        return self.members.select(
            *(name for name in self.members.columns if name not in ("cell", "angle")),
            *columns,
        )

    def _route(
        self,
        queries: DataFrame,
        floor: Column,
        selector: Callable[..., np.ndarray],
        route_column: str,
    ) -> DataFrame:
        """Return one row per query and cell or zone that ``selector`` picks from its cosines to all centroids."""
        if not len(self.centres):
            return queries.withColumn(route_column, lit(0))
        broadcast_centroids = queries.sparkSession.sparkContext.broadcast(self.centres)

        @arrow_udf("array<int>")
        def compute_routes(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            unit_vectors = to_normalized_matrix(vectors)
            min_cosines = thresholds.to_numpy()
            centres = broadcast_centroids.value
            destinations = []
            for chunk in row_chunks(len(unit_vectors), len(centres)):
                destinations.extend(
                    map(
                        np.flatnonzero,
                        selector(unit_vectors[chunk] @ centres.T, min_cosines[chunk]),
                    )
                )
            return pa.array(destinations).cast(pa.list_(pa.int32()))

        routes = materialize(
            queries.withColumn(route_column, compute_routes("vector", floor))
        )
        return routes.withColumn(route_column, explode(route_column))


def _cell_count(size: int, requested_cells: int | None = None) -> int:
    return min(requested_cells or math.isqrt(size), size, MAX_CELLS)


def _should_build_index(
    queries: DataFrame,
    candidates: DataFrame,
    within: Sequence[str] = (),
    sizes: Sequence[int] | None = None,
) -> bool:
    num_queries, num_candidates = sizes or count_queries_and_candidates(
        queries, candidates
    )
    num_pairs = num_candidates * num_queries
    if within and num_pairs >= PAIRS_WORTH_AN_INDEX:
        group_counts = (
            queries.groupBy(*within)
            .agg(F.count("*").alias("searches"))
            .join(candidates.groupBy(*within).count(), [*within])
        )
        num_pairs = group_counts.agg(
            total(col("searches").cast("double") * col("count"))
        ).first()[0]
    # Building the index compares every candidate with every centroid.
    return (
        num_pairs - num_candidates * _cell_count(num_candidates) >= PAIRS_WORTH_AN_INDEX
    )


def _assign_regions(centres: np.ndarray, count: int) -> np.ndarray:
    """Return each centroid's region id, seeding the regions by farthest-first traversal."""
    regions = np.zeros(len(centres), dtype=int)
    max_cosines = np.full(len(centres), -np.inf)
    for region_id in range(min(count, len(centres))):
        cosines = centres @ centres[max_cosines.argmin()]
        regions[cosines > max_cosines] = region_id
        max_cosines = np.maximum(max_cosines, cosines)
    return regions


def _update_centroids(candidates: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, moving each centroid to the mean direction of its assigned vectors."""
    assigned = candidates.withColumn(
        "cell", _nearest_centroid(candidates.sparkSession, centres)["cell"]
    )
    updated = compute_unit_centroids(assigned, "cell", centres.shape[1]).toArrow()
    return (
        to_normalized_matrix(updated.sort_by("cell")["vector"])
        if updated.num_rows
        else centres
    )


def _nearest_centroid(spark: SparkSession, centres: np.ndarray) -> Column:
    broadcast_centroids = spark.sparkContext.broadcast(centres)

    @arrow_udf("cell int, angle double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_normalized_matrix(vectors)
        centroid_matrix = broadcast_centroids.value
        chunks = row_chunks(len(unit_vectors), len(centroid_matrix))
        cells = np.concatenate(
            [
                (unit_vectors[chunk] @ centroid_matrix.T).argmax(axis=1)
                for chunk in chunks
            ]
        )
        angles = _cosine_to_angle((unit_vectors * centroid_matrix[cells]).sum(axis=1))
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), angles], ["cell", "angle"]
        )

    return assign_cells("vector")


def _min_member_angles(cosines: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return, per query and centroid, the minimum member-to-centroid angle that can reach the query's threshold."""
    return _cosine_to_angle(cosines) - _cosine_to_angle(thresholds)[:, None] - TOLERANCE


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
