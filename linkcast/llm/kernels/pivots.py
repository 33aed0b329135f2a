"""Pivot-based partitioning and similarity joins over regions of the Jaccard metric space.

Follows Jacox and Samet (2008, "Metric space similarity joins"). Each set is assigned to the Voronoi
cell of its nearest pivot. By the triangle inequality, a set can link to one in another cell only if
that cell's pivot is at most twice the radius farther away than its own. Such sets are replicated
into the window between the two cells. The cells and windows become the child regions.

A region is either one-sided (``side`` 0: a self-join) or, like a window, two-sided (``side`` 1 is
joined to ``side`` 2). Members with the same ``label`` are in the same connected component.
"""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa

from linkcast.llm.kernels.ragged import Ragged

LINK_SCHEMA = pa.schema(
    [("left", pa.int64()), ("right", pa.int64()), ("similarity", pa.float64())]
)
NUM_PIVOTS = 8

# Split cells into rings at one and two radii to separate a cluster from surrounding sets.
_NUM_RINGS = 3
_NUM_CELLS = NUM_PIVOTS * _NUM_RINGS
_TILE_ROWS = 256
_TILE_COLUMNS = 1 << 14
_ROUNDING_TOLERANCE = 1e-9


def join_region(threshold: Fraction, all_links: bool, members: pa.Table) -> pa.Table:
    """Join a region that fits in a single task and return its links as ``LINK_SCHEMA`` rows."""
    state = _RegionJoinState(
        members.sort_by([("centrality", "descending")]), threshold, all_links
    )
    state.join(np.arange(len(members)), state.table["side"].to_numpy())
    return state.links()


def split_region(threshold: Fraction, all_links: bool, chunk: pa.Table) -> pa.Table:
    """Partition one chunk of a large region by the ``is_pivot`` rows replicated to every chunk.

    Returns one row per member and ``child`` region, plus ``LINK_SCHEMA`` rows for the pivot links.
    """
    order = [
        ("is_pivot", "descending"),
        ("centrality", "descending"),
        ("member", "ascending"),
    ]
    state = _RegionJoinState(chunk.sort_by(order), threshold, all_links)
    is_pivot, member_ids = (
        state.table[name].to_numpy() for name in ("is_pivot", "member")
    )
    rows = np.flatnonzero(is_pivot | ~np.isin(member_ids, member_ids[is_pivot]))
    rows, children, sides = state.split(
        rows, state.table["side"].to_numpy()[rows], is_pivot.sum()
    )
    partitioned = state.table.drop_columns(["side", "label", "is_pivot", "chunk"]).take(
        rows
    )
    for name, values in (
        ("child", children),
        ("side", sides),
        ("label", state.labels()[rows]),
    ):
        partitioned = partitioned.append_column(name, pa.array(values, pa.int64()))
    return pa.concat_tables([partitioned, state.links()], promote_options="default")


class _RegionJoinState:
    """Similarity join state for one region: its sets and the links found so far.

    Unless ``all_links`` is set, comparisons between already connected sets are skipped, and only
    enough links to preserve the connected components are returned.
    """

    def __init__(self, table: pa.Table, threshold: Fraction, all_links: bool):
        self.table = table
        self._threshold = threshold
        self._radius = float(1 - threshold) + _ROUNDING_TOLERANCE
        self._all_links = all_links
        self._sets = Ragged.from_arrow(table["shingles"], "<u8")
        self._sizes = table["n_shingles"].to_numpy()
        self._given = table["label"].to_numpy()
        _, first_rows, inverse = np.unique(
            self._given, return_index=True, return_inverse=True
        )
        self._roots = first_rows[inverse]
        self._found = [LINK_SCHEMA.empty_table()]

    def labels(self) -> np.ndarray:
        """Return the label of each set's current component root."""
        return self._given[self._roots]

    def links(self) -> pa.Table:
        """Return the links found so far, each with the smaller id on the left."""
        if self._all_links:
            return pa.concat_tables(self._found)
        min_labels = self._given.copy()
        np.minimum.at(min_labels, self._roots, self._given)
        pairs = np.unique([min_labels[self._roots], self._given], axis=1)
        left, right = pairs[:, pairs[0] != pairs[1]]
        return pa.table(
            [left, right, pa.nulls(len(left), pa.float64())], schema=LINK_SCHEMA
        )

    def join(self, rows: np.ndarray, sides: np.ndarray) -> None:
        """Find the links among ``rows``, partitioning recursively while the partitions shrink."""
        num_pivots = min(NUM_PIVOTS, math.isqrt(len(rows)))
        is_pivot_candidate = np.arange(len(rows)) % (len(rows) // num_pivots) == 0
        order = np.argsort(~is_pivot_candidate, kind="stable")
        child_rows, children, child_sides = self.split(
            rows[order], sides[order], num_pivots
        )
        for child in np.unique(children):
            part_rows = child_rows[children == child]
            part_sides = child_sides[children == child]
            left = part_rows[part_sides != 2]
            right = part_rows[part_sides != 1]
            if not self._is_open(left, right):
                continue
            if _TILE_ROWS < len(part_rows) <= len(rows) // 2:
                self.join(part_rows, part_sides)
            else:
                self._compare_all(left, right, one_sided=part_sides[0] == 0)

    def split(
        self, rows: np.ndarray, sides: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Use the first ``count`` rows as pivots and return ``row, child, side`` for the rest."""
        distances = self._compare(rows, rows[:count])
        # Merge nearby pivots into one Voronoi site, as a boundary between them separates nothing.
        sites = np.arange(count)
        _union_components(sites, *np.nonzero(distances[:count] <= 2 * self._radius))
        rows, sides, distances = rows[count:], sides[count:], distances[count:]
        site_dists = np.column_stack(
            [distances[:, sites == s].min(axis=1) for s in np.unique(sites)]
        )

        min_dists = site_dists.min(axis=1, keepdims=True)
        tie_breakers = (
            np.arange(site_dists.shape[1]) + rows[:, None]
        ) % site_dists.shape[1]
        nearest_site = np.where(
            site_dists == min_dists, tie_breakers, NUM_PIVOTS
        ).argmin(axis=1)
        rings = np.minimum(site_dists // self._radius, _NUM_RINGS - 1).astype(np.int64)
        cells = nearest_site * _NUM_RINGS + rings.min(axis=1)
        in_window = site_dists <= min_dists + 2 * self._radius
        within_one_ring = np.abs(rings[:, :, None] - np.arange(_NUM_RINGS)) <= 1
        member, target_site, target_ring = np.nonzero(
            in_window[:, :, None] & within_one_ring
        )

        source = cells[member]
        target = target_site * _NUM_RINGS + target_ring
        side_by_cell_order = np.select([source < target, source > target], [1, 2], 0)
        side = np.where(sides[member] == 0, side_by_cell_order, sides[member])
        child = np.where(
            side == 2, target * _NUM_CELLS + source, source * _NUM_CELLS + target
        )
        return rows[member], child, side

    def _is_open(self, left: np.ndarray, right: np.ndarray) -> bool:
        roots = self._roots[np.concatenate([left, right])]
        return len(left) > 0 and len(right) > 0 and roots.min() != roots.max()

    def _compare_all(
        self, left: np.ndarray, right: np.ndarray, one_sided: bool
    ) -> None:
        left, right = (
            rows[np.argsort(self._roots[rows], kind="stable")] for rows in (left, right)
        )
        for i, j in product(
            range(0, len(left), _TILE_ROWS), range(0, len(right), _TILE_ROWS)
        ):
            tile = left[i : i + _TILE_ROWS], right[j : j + _TILE_ROWS]
            if (i <= j or not one_sided) and self._is_open(*tile):
                self._compare(*tile)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return exact pairwise Jaccard distances and record pairs that meet the threshold."""
        overlap = _intersection_sizes(self._sets.take(left), self._sets.take(right))
        union = self._sizes[left, None] + self._sizes[right] - overlap
        is_match = (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
        i, j = np.nonzero(is_match)
        if self._all_links:
            endpoints = np.sort([self._given[left[i]], self._given[right[j]]], axis=0)
            links = pa.table(
                [*endpoints, overlap[i, j] / union[i, j]], schema=LINK_SCHEMA
            )
            self._found.append(links.filter(endpoints[0] != endpoints[1]))
        else:
            _union_components(self._roots, left[i], right[j])
        return 1 - overlap / union


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of each left and right row pair by matrix multiplication."""
    values, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    columns = np.split(inverse, [len(left.values)])
    in_both = np.logical_and(
        *(np.bincount(cols, minlength=len(values)) for cols in columns)
    )
    column_map = np.where(in_both, np.cumsum(in_both) - 1, -1)
    coords = [
        (rows.row_numbers(), column_map[cols])
        for rows, cols in zip((left, right), columns)
    ]
    total, width = np.zeros((len(left), len(right)), np.int64), int(in_both.sum())
    for start in range(0, width, _TILE_COLUMNS):
        stop = min(start + _TILE_COLUMNS, width)
        a, b = (
            np.zeros((num_rows, stop - start), np.float32) for num_rows in total.shape
        )
        for matrix, (row, col) in zip((a, b), coords):
            in_tile = (col >= start) & (col < stop)
            matrix[row[in_tile], col[in_tile] - start] = 1
        total += (a @ b.T).astype(np.int64)
    return total


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, using the smallest index as the component root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
