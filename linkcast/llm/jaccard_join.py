"""Exact similarity join on word shingle sets, using Jaccard distance as the metric.

1. Identical sets are deduplicated into an equivalence class, represented by its minimum ``doc_id``.
2. Prefix filtering builds the initial regions (neighbourhoods). Pivots cannot separate unrelated
   texts, which are all at distance 1 from each other. Matching sets must share one of their rarest
   shingles (see ``kernels.census``), so they are grouped by the most central set with that shingle.
3. Pivots recursively partition each region into Voronoi cells and boundary windows (see
   ``kernels.pivots``): in Spark while a region is too large for one task, then within the task.

No sampling or capping is applied. Shingles are compared by their 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from linkcast.llm.components import connected_components
from linkcast.llm.frames import materialize_lookup, materialize, exclude_doc_ids
from linkcast.llm.kernels import census, pivots
from linkcast.parallelism import task_count

_LINK_SCHEMA = "left long, right long, similarity double"
_MEMBER_BASE_SCHEMA = (
    "region long, member long, n_shingles long, shingles binary, centrality double, "
    "parent_load long"
)
_MEMBER_COLUMNS = (
    *(field.split()[0] for field in _MEMBER_BASE_SCHEMA.split(", ")),
    "side",
    "label",
)
# Fixed per-row overhead on top of shingles or text, so short rows also count towards task size.
_ROW_SHINGLES = 512
_ROW_BYTES = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``width`` words is
    one shingle. Null or blank texts have no shingles and never match, nor do rows with a null id.
    Rows with the same id form a single graph node. Other columns are ignored.

    ``block_bytes`` (of text) and ``region_shingles`` limit task size without affecting the result.
    """

    width: int = 5
    threshold: float = 0.75
    block_bytes: int = 24 << 20
    region_shingles: int = 2 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("expected width >= 1 and 0 < threshold <= 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, class_id, component_id`` for every row.

        ``class_id`` is the smallest id with an identical set, and ``component_id`` the smallest in
        the connected component. Sets that are already connected are not compared again, so a large
        cluster of near-duplicates costs about one comparison per member and pivot.
        """
        sets, classes = self._classes(docs)
        roots = connected_components(self._links(sets, classes, all_links=False))
        joined = classes.join(
            roots.withColumnRenamed("node", "class_id"), "class_id", "left"
        )
        members = _with_class_id(sets, materialize_lookup(joined, "class-components"))
        component = when(col("doc_id").isNotNull(), coalesce("component", "class_id"))
        return members.select(
            "doc_id", "n_shingles", "class_id", component.alias("component_id")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching class pairs ``left, right, similarity`` and each row's class id."""
        sets, classes = self._classes(docs)
        edges = self._links(sets, classes, all_links=True).distinct()
        return edges, _with_class_id(sets, classes).select(
            "doc_id", "n_shingles", "class_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of ``docs`` with the smallest id in their component, with all columns."""
        return exclude_doc_ids(
            docs, self.components(docs).filter("doc_id != component_id")
        )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all ``census.SHINGLE_SET_SCHEMA`` rows, and ``digest, class_id`` of candidates."""
        texts = docs.select(col("doc_id").cast("long"), "text")
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        bucket_bits = math.ceil(math.log2(max(total_bytes / self.block_bytes, n_cores)))
        counter = census.ShingleFrequencyCounter(
            self.width, self._exact_threshold, bucket_bits
        )

        def partition_and_group(df: DataFrame, key: str) -> GroupedData:
            return df.repartitionById(1 << bucket_bits, key).groupBy(key)

        block = pmod(F.hash("doc_id", "text"), lit(1 << bucket_bits))
        block_counts = partition_and_group(
            texts.withColumn("block", block), "block"
        ).applyInArrow(lambda rows: counter.report(rows), census.REPORT_SCHEMA)
        frequency_levels = partition_and_group(block_counts, "bucket").applyInArrow(
            lambda rows: counter.tally(rows), census.REPLY_SCHEMA
        )
        annotated_sets = (
            partition_and_group(texts.withColumn("block", block), "block")
            .cogroup(partition_and_group(frequency_levels, "block"))
            .applyInArrow(
                lambda rows, levels: counter.describe(rows, levels),
                census.SHINGLE_SET_SCHEMA,
            )
        )
        sets = materialize(annotated_sets, "shingle-sets")
        classes = (
            sets.filter(col("prefix").isNotNull() & col("doc_id").isNotNull())
            .groupBy("digest")
            .agg(F.min("doc_id").alias("class_id"))
        )
        return sets, materialize_lookup(classes, "classes")

    def _links(self, sets: DataFrame, classes: DataFrame, all_links: bool) -> DataFrame:
        """Split regions until each fits in one task, then join within each region."""
        n_tasks = task_count(sets.sparkSession)
        threshold = self._exact_threshold
        members = _neighbourhoods(sets, classes)
        leaves = []
        edges = []
        while True:
            regions = materialize_lookup(self._open_regions(members), "regions")
            is_stalled = (col("load") > 0.8 * col("inherited")).eqNullSafe(True)
            is_leaf = (col("load") <= self.region_shingles) | is_stalled
            members_with_load = members.join(regions, "region")
            leaves.append(self._tiles(members_with_load.filter(is_leaf)))
            if regions.filter(~is_leaf).isEmpty():
                break
            split_df = (
                self._chunks(members_with_load.filter(~is_leaf))
                .repartition(n_tasks, "region", "chunk")
                .groupBy("region", "chunk")
                .applyInArrow(
                    lambda chunk: pivots.split_region(threshold, all_links, chunk),
                    f"{_MEMBER_BASE_SCHEMA}, child long, side long, label long, {_LINK_SCHEMA}",
                )
            )
            split_df = materialize(split_df, "cells")
            edges.append(
                split_df.filter("region is null").select("left", "right", "similarity")
            )
            members = split_df.filter("region is not null")
            members = members.withColumn("region", xxhash64("region", "child")).select(
                *_MEMBER_COLUMNS
            )
        leaf_edges = (
            reduce(DataFrame.union, leaves)
            .repartition(n_tasks, "region")
            .groupBy("region")
            .applyInArrow(
                lambda region: pivots.join_region(threshold, all_links, region),
                _LINK_SCHEMA,
            )
        )
        return reduce(DataFrame.union, edges, leaf_edges)

    def _open_regions(self, members: DataFrame) -> DataFrame:
        """Compute the load of each region that may still contain new matches."""
        weight = col("n_shingles") + _ROW_SHINGLES
        return (
            members.groupBy("region")
            .agg(
                F.sum(weight).alias("load"),
                F.sum(when(col("side") != 2, weight)).alias("left_load"),
                F.sum(when(col("side") != 1, weight)).alias("right_load"),
                F.max("parent_load").alias("inherited"),
                (F.min("label") != F.max("label")).alias("is_mixed"),
            )
            .filter("is_mixed and left_load > 0 and right_load > 0")
        )

    def _chunks(self, members: DataFrame) -> DataFrame:
        """Hash-partition large regions into chunks and replicate each region's pivots to them.

        Half the pivots are sampled by hash. The rest are the sets with the most frequent shingles,
        which lie near the centre of a large cluster and therefore match most of it.
        """
        n_chunks = ceil(4 * col("load") / self.region_shingles)
        sample_hash = xxhash64("region", "member")
        slot = pmod(sample_hash, lit(pivots.NUM_PIVOTS))
        rows = members.withColumn("parent_load", col("load"))
        pivot_score = struct(when(slot % 2 == 0, col("centrality")), sample_hash)
        pivot_df = (
            rows.groupBy("region", "load", slot)
            .agg(max_by(struct(*_MEMBER_COLUMNS), pivot_score).alias("pivot"))
            .select("pivot.*", explode(sequence(lit(0), n_chunks - 1)), lit(True))
        )
        chunk = pmod("member", n_chunks).alias("chunk")
        return rows.select(*_MEMBER_COLUMNS, chunk, lit(False).alias("is_pivot")).union(
            pivot_df
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Tile oversized regions that pivots could not shrink, leaving small regions intact."""
        side = col("side")

        def count_buckets(is_right_side: Column) -> Column:
            load = when(is_right_side, col("right_load")).otherwise(col("left_load"))
            n_buckets = ceil(2 * load / self.region_shingles)
            return when(col("load") > self.region_shingles, n_buckets).otherwise(1)

        bucket = pmod("member", count_buckets(side == 2))
        other = col("other")
        new_side = (
            when((side != 0) | (bucket == other), side)
            .when(bucket < other, 1)
            .otherwise(2)
        )
        tile = when(new_side == 2, array(other, bucket)).otherwise(array(bucket, other))
        return (
            members.withColumn(
                "other", explode(sequence(lit(0), count_buckets(side != 2) - 1))
            )
            .withColumns({"region": xxhash64("region", tile), "side": new_side})
            .select(*_MEMBER_COLUMNS)
        )


def _neighbourhoods(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each class to the region of the most central set for each of its prefix shingles.

    Near-duplicates mostly share that set, so each class is in few regions. Regions overlap and are
    not merged, so chains of texts with shared passages never combine into one large region.
    """
    class_ids = classes.withColumnRenamed("class_id", "doc_id")
    class_sets = sets.filter(col("prefix").isNotNull()).join(
        class_ids, ["digest", "doc_id"], "left_semi"
    )
    # Pack centrality (always below 256) and a hash tiebreaker into a single sort key.
    tiebreaker = shiftrightunsigned(xxhash64("digest"), 18)
    rank = (shiftleft(floor(col("centrality") * 256), 46) + tiebreaker).alias("rank")
    postings = class_sets.select("doc_id", rank, "prefix").withColumn(
        "shingle", explode("prefix")
    )
    shingle_regions = postings.groupBy("shingle").agg(
        F.max("rank").alias("region"), count("*").alias("n")
    )
    shared = materialize_lookup(
        shingle_regions.filter("n > 1").drop("n"), "shared-shingles"
    )
    assignments = postings.join(shared, "shingle").select("doc_id", "region").distinct()
    members = class_sets.join(
        materialize_lookup(assignments, "neighbourhoods"), "doc_id"
    ).withColumns(
        {
            "member": xxhash64("digest"),
            "parent_load": lit(None).cast("long"),
            "side": lit(0).cast("long"),
            "label": col("doc_id"),
        }
    )
    return materialize(members.select(*_MEMBER_COLUMNS), "members")


def _with_class_id(sets: DataFrame, classes: DataFrame) -> DataFrame:
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    return sets.join(classes, "digest", "left").withColumn("class_id", class_id)
