"""Cluster near-duplicate documents into connected components using MinHash LSH.

1. Sketch every text in a single scan. Texts with identical shingle sets are reduced to one representative.
2. Bucket the representatives by signature band. Each bucket is processed as one or more *panels*: a block, or a
   pair of blocks, of bounded size. Candidate pairs in each panel are pruned with :meth:`MinHash.survivors`.
3. Fetch texts only for documents in the remaining pairs. Verify the pairs by exact Jaccard similarity, highest
   estimate first, skipping those already connected. Each panel emits a spanning forest rather than all its pairs.
4. An oversized bucket is usually a single cluster of duplicates, which a first pass connects at linear cost.
   A second pass compares each member outside the bucket's largest component with all others, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from settlebook.llm.arrays import (
    run_indices,
    concat_ranges,
    reduce_runs,
    slice_by_budget,
)
from settlebook.llm.components import (
    DisjointSets,
    connected_components,
    map_to_components,
)
from settlebook.llm.frames import (
    quoted_column_names,
    stage,
    stage_with_metric,
    staged_result,
)
from settlebook.llm.minhash import MinHash
from settlebook.llm.tasks import (
    map_groups_batched,
    apply_text_udf,
    record,
    iter_text_slices,
    sanitize_utf8_text,
)
from settlebook.operators.dedupe import keep_first_per_key
from settlebook.operators.joins import lookup

BLOCK_SIZE = 512

# A text uses one extra block slot per this many bytes, which also bounds a block's size in bytes.
_BYTES_PER_SLOT = 2**15
_PAIRS_PER_BATCH = 200_000
_SHINGLES_PER_BATCH = 500_000
_BLOCK_PAIR_KEYS = ["bucket", "first_block", "second_block"]
# A bucket ID is the band index followed by this many hash bits.
_BUCKET_BITS = 53


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the connected component and identifies the document to keep.
    Null texts and texts without words never match. Rows with a null ID are dropped. Rows with the same ID
    are treated as one document, using the text with the lowest hash. Other columns are ignored.
    ``block_size`` limits how much a task compares at once and does not affect the result.
    """
    clusters = _cluster_documents(docs, minhash, block_size)
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one unchanged row per document kept by :func:`near_duplicate_groups`, plus all rows with a null ID."""
    clusters = _cluster_documents(docs, minhash, block_size)
    is_canonical = col("doc_id") == col("component_id")
    duplicates, num_repeated_canonical = stage_with_metric(
        clusters.where(~is_canonical | col("is_repeated")), count_if(is_canonical)
    )
    deduplicated = lookup(docs, duplicates.select("doc_id"), "doc_id", "left_anti")
    if num_repeated_canonical:
        repeated_rows = lookup(
            docs, duplicates.where(is_canonical).select("doc_id"), "doc_id", "left_semi"
        )
        sort_key = struct(xxhash64("text"), to_json(struct("*")))
        deduplicated = deduplicated.unionByName(
            keep_first_per_key(repeated_rows, ["doc_id"], sort_key)
        )
    return deduplicated.select(quoted_column_names(docs))


@staged_result
def _link_exact_duplicates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's sketch, with ``component_id`` set to the lowest ID that has the same shingle set."""
    sketches = stage(_compute_sketches(texts, minhash))
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicate_digests = stage(digest_stats.where("copies > 1").drop("copies"))
    documents = lookup(sketches, duplicate_digests, "digest", "left").withColumn(
        "component_id", coalesce("first", "doc_id")
    )
    return documents.drop("digest", "first")


@staged_result
def _cluster_documents(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8_text()).dropna(
        subset="doc_id"
    )
    documents = _link_exact_duplicates(texts, minhash)
    representatives = documents.where("n_shingles > 0 AND doc_id = component_id").drop(
        "is_repeated"
    )
    components = _SimilaritySearch(texts, minhash, block_size).components(
        representatives
    )
    documents = documents.select("doc_id", "n_shingles", "is_repeated", "component_id")
    return map_to_components(documents, "component_id", components)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, bounds = minhash.shingle_sets(batch)
        return record(
            n_shingles=np.diff(bounds),
            digest=pa.array(
                xxh3_128_hexdigest(shingles[start:stop])
                for start, stop in pairwise(bounds)
            ),
            signature=pa.array(map(bytes, minhash.signatures(shingles, bounds))),
        )

    row = struct(
        xxhash64("text").alias("version"),
        (1 + floor(octet_length("text") / _BYTES_PER_SLOT)).alias("places"),
        apply_text_udf(
            texts, sketch_batch, "n_shingles long, digest string, signature binary"
        ).alias("sketch"),
    )
    by_doc_id = texts.select("doc_id", row.alias("row")).groupBy("doc_id")
    deduplicated = by_doc_id.agg(
        F.min("row").alias("row"), (count("*") > 1).alias("is_repeated")
    )
    return deduplicated.select(
        "doc_id", "is_repeated", "row.version", "row.places", "row.sketch.*"
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    texts: DataFrame
    minhash: MinHash
    block_size: int

    def components(self, representatives: DataFrame) -> DataFrame:
        is_oversized = col("bucket_places") > self.block_size
        members, num_oversized = stage_with_metric(
            self._bucket_members(representatives), count_if(is_oversized)
        )
        panels = _assign_block_pair(
            members.where(~is_oversized), lit(0), lit(0), lit(0)
        )
        if not num_oversized:
            return connected_components(self._links(panels))

        edges = self._links(
            panels.unionByName(self._scouting_panels(members.where(is_oversized)))
        )
        components = connected_components(edges)
        panels, num_remaining_blocks = self._remaining_panels(
            map_to_components(members.where(is_oversized), "component_id", components)
        )
        if num_remaining_blocks and not (new_edges := self._links(panels)).isEmpty():
            return connected_components(edges.union(new_edges))
        return components

    def _bucket_members(self, representatives: DataFrame) -> DataFrame:
        """Return the members of non-singleton buckets. Among buckets with identical members, keep the lowest band."""
        width = self.minhash.band_width
        band = col("band")
        band_hash = xxhash64(substring("signature", band * width + 1, width))
        bucket = shiftleft(band.cast("long"), _BUCKET_BITS) + shiftrightunsigned(
            band_hash, 64 - _BUCKET_BITS
        )
        banded = representatives.withColumn(
            "band", explode(sequence(lit(0), lit(self.minhash.bands - 1)))
        )
        banded = banded.withColumn("bucket", bucket)

        buckets = banded.groupBy("bucket").agg(
            count("*").alias("size"),
            F.sum("places").alias("bucket_places"),
            struct(F.min("doc_id"), bit_xor(xxhash64("doc_id"))).alias("membership"),
        )
        distinct_buckets = (
            buckets.where("size > 1")
            .groupBy("membership", "bucket_places")
            .agg(F.min("bucket").alias("bucket"))
        )
        # Join the signatures last to avoid carrying them on the many rows in singleton buckets.
        members = lookup(
            banded.select("bucket", "band", "doc_id"),
            stage(distinct_buckets.drop("membership")),
            "bucket",
        )
        return members.join(representatives, "doc_id")

    def _scouting_panels(self, members: DataFrame) -> DataFrame:
        """Build first-pass panels by hashing each member to a block in each of its first two oversized buckets.

        The overlap between blocks connects large clusters of duplicates.
        """
        bucket_rank = row_number().over(Window.partitionBy("doc_id").orderBy("bucket"))
        first_pass_members = (
            members.withColumn("nth", bucket_rank)
            .where("nth <= 2")
            .withColumn("band", lit(0))
        )
        block = _hash_to_block(self._blocks_for(col("bucket_places")))
        return _assign_block_pair(first_pass_members, block, block, block)

    def _remaining_panels(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Pair each block outside a bucket's largest component with every block in that bucket.

        Returns the second-pass panels and the number of blocks outside the largest components.
        """
        component_sizes = members.groupBy("bucket", "component_id").agg(
            F.sum("places").alias("places")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(struct("places", "component_id"))["component_id"].alias("main"),
            self._blocks_for(F.max("places")).alias("main_blocks"),
            self._blocks_for(F.sum("places") - F.max("places")).alias("other_blocks"),
        )
        buckets, num_remaining_blocks = stage_with_metric(
            buckets.where("other_blocks > 0"), F.sum("other_blocks")
        )

        other_blocks = col("other_blocks")
        main_blocks = col("main_blocks")
        in_main = col("component_id") == col("main")
        block = when(in_main, other_blocks + _hash_to_block(main_blocks)).otherwise(
            _hash_to_block(other_blocks)
        )
        paired_blocks = sequence(
            lit(0),
            when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
        )
        members = lookup(members, buckets, "bucket").withColumn(
            "partner", explode(paired_blocks)
        )
        return (
            _assign_block_pair(
                members, block, least(block, "partner"), greatest(block, "partner")
            ),
            num_remaining_blocks,
        )

    def _links(self, panels: DataFrame) -> DataFrame:
        candidates = stage(
            map_groups_batched(
                panels,
                _BLOCK_PAIR_KEYS,
                partial(_filter_candidates, self.minhash),
                panels.schema,
            )
        )
        candidate_keys = stage(candidates.select("doc_id", "version").distinct())
        texts = lookup(self.texts, candidate_keys, "doc_id").where(
            xxhash64("text") == col("version")
        )
        with_texts = candidates.join(
            texts.drop("version").dropDuplicates(["doc_id"]), "doc_id"
        )
        return stage(
            map_groups_batched(
                with_texts,
                _BLOCK_PAIR_KEYS,
                partial(_build_spanning_forests, self.minhash),
                "left long, right long",
            )
        )

    def _blocks_for(self, num_slots: Column) -> Column:
        return ceil(num_slots / self.block_size)


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks)


def _assign_block_pair(
    members: DataFrame, member_block: Column, first_block: Column, second_block: Column
) -> DataFrame:
    block_columns = {
        "block": member_block,
        "first_block": first_block,
        "second_block": second_block,
    }
    return members.select(
        *(
            "bucket",
            "band",
            "doc_id",
            "version",
            "component_id",
            "n_shingles",
            "signature",
        ),
        *(column.cast("long").alias(name) for name, column in block_columns.items()),
    )


def _iter_candidate_pairs(
    minhash: MinHash, panels: pa.Table, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs that are in different components and pass signature pruning.

    Each batch is sorted by descending estimated similarity. Pairs that also match in a band lower than ``band``
    are skipped, since that band's bucket handles them.
    """
    band, block, component, set_sizes = (
        panels[c].to_numpy() for c in ("band", "block", "component_id", "n_shingles")
    )
    is_single_block = (
        panels["first_block"].to_numpy() == panels["second_block"].to_numpy()
    )
    signatures = np.frombuffer(
        b"".join(panels["signature"].to_numpy()), np.uint8
    ).reshape(len(panels), -1)

    row_indices = np.arange(len(panels))
    pair_counts = bounds[1:][run_indices(bounds)] - row_indices - 1
    for batch in slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[batch], pair_counts[batch])
        right = concat_ranges(row_indices[batch] + 1, pair_counts[batch])
        should_compare = (component[left] != component[right]) & (
            is_single_block[left] | (block[left] != block[right])
        )
        pairs, match_counts = minhash.survivors(
            signatures, set_sizes, np.column_stack([left, right])[should_compare]
        )
        pairs = pairs[np.argsort(-match_counts, kind="stable")]
        yield pairs[minhash.first_shared_band(signatures, pairs) >= band[pairs[:, 0]]]


def _filter_candidates(
    minhash: MinHash, panels: pa.Table, bounds: np.ndarray
) -> pa.Table:
    is_candidate = np.zeros(len(panels), bool)
    for pairs in _iter_candidate_pairs(minhash, panels, bounds):
        is_candidate[pairs] = True
    return panels.filter(is_candidate)


def _build_spanning_forests(
    minhash: MinHash, panels: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Verify panels in batches to limit the number of shingles held in memory."""
    shingle_counts = reduce_runs(np.add, panels["n_shingles"].to_numpy(), bounds)
    batches = (
        bounds[batch.start : batch.stop + 1]
        for batch in slice_by_budget(shingle_counts, _SHINGLES_PER_BATCH)
    )
    return pa.concat_tables(
        _build_spanning_forest(minhash, panels[batch[0] : batch[-1]], batch - batch[0])
        for batch in batches
    )


def _build_spanning_forest(
    minhash: MinHash, panels: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Return a spanning forest of the panels' similar pairs, verifying each edge by exact Jaccard similarity."""
    texts = panels["text"].combine_chunks()
    shingle_sets = []
    for batch in iter_text_slices(texts):
        shingles, shingle_bounds = minhash.shingle_sets(texts[batch])
        shingle_sets += np.split(shingles, shingle_bounds[1:-1])

    components = panels["component_id"].to_pylist()
    disjoint_sets = DisjointSets()
    edges = []
    for pairs in _iter_candidate_pairs(minhash, panels, bounds):
        for left, right in pairs.tolist():
            edge = components[left], components[right]
            if disjoint_sets.find(edge[0]) != disjoint_sets.find(
                edge[1]
            ) and minhash.are_similar(shingle_sets[left], shingle_sets[right]):
                disjoint_sets.join(*edge)
                edges.append(edge)
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])
