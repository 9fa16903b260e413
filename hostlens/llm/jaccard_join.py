"""Exact Jaccard self-join on word shingles, using vertical partitioning.

The global shingle ordering is partitioned into fragments, which splits each set into segments. A pair's
overlap is counted per fragment and then summed (Rong et al., "Fast and Scalable Distributed
Set Similarity Joins for Big Data Analytics", 2017). Two lossless filters select the candidate pairs:

1. The leading fragments identify texts with too many exclusive shingles to match any other text.
   This prunes most of a corpus without shuffling the full shingle sets.
2. Prefix and size filtering: the remaining texts can match only if they share one of their rarest shingles
   and have compatible sizes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_sort,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hostlens.llm.frames import (
    DIGEST_COLUMNS,
    digest,
    pack_row,
    get_hashable_columns,
    unpack_row,
)
from hostlens.llm.link_counts import count_near_duplicates
from hostlens.llm.shingles import count_exclusive_shingles, with_segments
from hostlens.llm.tables import store
from hostlens.plans.graphs import connected_components
from hostlens.plans.joins import (
    LookupJoiner,
    lookup_join,
    repartition_for_fanout,
    join_aggregated,
)
from hostlens.plans.scratch import new_scratch_path, scratch_scope
from hostlens.session import get_shuffle_partitions

_TEXT_BYTES_PER_FRAGMENT = 8 << 20
_CANDIDATES_PER_TASK = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``.

    ``fragments`` is the number of vertical partitions used to count overlap. It doesn't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.fragments) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the counts at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, overlap: Column, union: Column) -> Column:
        """Return whether ``overlap / union`` meets the threshold."""
        return overlap * self.ratio.denominator >= union * self.ratio.numerator


def assign_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``representative_id``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``representative_id`` the
    smallest with identical text. Text is tokenized on ASCII whitespace with A to Z lowercased, and a
    text with fewer words than the shingle size becomes a single shingle.

    Exact duplicates are collapsed first. Near duplicates are compared with one or two pivots, after which
    only sets that aren't yet connected are compared, so the work for a large group is linear in its size.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including exact
    duplicates. This compares all distinct texts in a group, which is quadratic in their number.

    Null texts and texts without words have no shingles and match nothing, not even each other. Long texts
    are not truncated. Every row is treated as a document, even with a duplicate id; null ids sort
    last. Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    joined = lookup_join(
        _pack_with_digest(documents),
        _group_distinct_texts(documents, similarity, count_links),
        DIGEST_COLUMNS,
    )
    has_no_words = col("n_shingles") == 0
    doc_id = col("row.doc_id")
    id_columns = {
        name: when(has_no_words, doc_id).otherwise(col(name))
        for name in ("component_id", "representative_id")
    }
    return unpack_row(
        joined.withColumns(id_columns),
        "n_shingles",
        *id_columns,
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``assign_near_duplicate_groups``.

    Ties are broken by row hash, and identical rows are deduplicated. Rows without words are always kept.
    """
    survivor_hashes = (
        _group_distinct_texts(documents, similarity)
        .filter("has_company")
        .select(*DIGEST_COLUMNS, "keeper")
    )
    joined = lookup_join(
        _pack_with_digest(documents, _hash_row(documents).alias("row_hash")),
        survivor_hashes,
        DIGEST_COLUMNS,
        "left",
    )
    survivors = joined.filter(col("keeper") == col("row_hash")).dropDuplicates(
        DIGEST_COLUMNS
    )
    return unpack_row(joined.filter(col("keeper").isNull()).unionByName(survivors))


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all linked pairs of distinct texts as ``doc_id``, the larger ``other_id``, ``overlap`` and ``jaccard``.

    Each text is identified by its ``representative_id``; edge cases follow ``assign_near_duplicate_groups``.
    The number of pairs is quadratic in group size, so prefer that function if you only need the groups.
    """
    texts = _build_distinct_texts(documents, similarity)
    sets = _build_candidate_sets(documents, texts, similarity)
    entries = _build_prefix_index(sets, similarity).withColumn("label", col("set_id"))
    links = _links(_generate_cross_component_pairs(entries), sets, similarity)
    id_mapping = sets.join(texts, DIGEST_COLUMNS).select("set_id", "first.doc_id")
    for side in ("low", "high"):
        links = links.join(id_mapping.toDF(side, f"{side}_id"), side)
    sorted_ids = array_sort(array("low_id", "high_id"))
    jaccard = col("overlap") / col("union")
    return links.select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        "overlap",
        jaccard.alias("jaccard"),
    )


def _pack_with_digest(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(pack_row(documents), *digest("text"), *extra_columns)


def _hash_row(documents: DataFrame) -> Column:
    return xxhash64(*get_hashable_columns(documents))


def _group_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    """Materialize one row per distinct text with its group and ``keeper``, the hash of the group's surviving row."""
    spark = documents.sparkSession
    path = new_scratch_path(spark, "groups")
    with scratch_scope(spark):
        texts = _build_distinct_texts(documents, similarity)
        sets = _build_candidate_sets(documents, texts, similarity)
        labels = store(
            sets.join(_find_connected_components(sets, similarity), "set_id").select(
                *DIGEST_COLUMNS, "label"
            )
        )
        linked, count_columns = texts.join(labels, DIGEST_COLUMNS), []
        if count_links:
            members = linked.select(*DIGEST_COLUMNS, "label", "copies", "n_shingles")
            linked = linked.join(
                count_near_duplicates(members, sets, similarity.ratio), DIGEST_COLUMNS
            )
            exact_duplicate_count = when(
                col("n_shingles") > 0, col("copies") - 1
            ).otherwise(0)
            count_columns = [
                (exact_duplicate_count + coalesce("linked_copies", lit(0))).alias(
                    "n_links"
                )
            ]
        linked = join_aggregated(
            linked,
            linked.groupBy("label").agg(F.min("first").alias("leader")),
            ["label"],
        )
        survivor = coalesce("leader", "first")
        groups = linked.unionByName(
            texts.join(labels, DIGEST_COLUMNS, "left_anti"), allowMissingColumns=True
        ).select(
            *DIGEST_COLUMNS,
            "n_shingles",
            survivor["doc_id"].alias("component_id"),
            col("first.doc_id").alias("representative_id"),
            survivor["row_hash"].alias("keeper"),
            (
                col("label").isNotNull() | (col("copies") > 1) & (col("n_shingles") > 0)
            ).alias("has_company"),
            *count_columns,
        )
        return store(groups, path)


def _build_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's row count (``copies``), ``first`` row, ``n_shingles`` and ``linkable`` flag.

    At most ``1 - threshold`` of a linked text's shingles can be exclusive to it. Twice that fraction of
    the shingle ordering is scanned, which is enough to rule out a typical text.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_fragments = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_FRAGMENT),
    )
    scan_fraction = min(2 * (1 - similarity.ratio), Fraction(1))
    shingle_counts = count_exclusive_shingles(
        documents.select(*digest("text"), "text"),
        similarity.shingle_words,
        scan_fraction,
        num_fragments,
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        _hash_row(documents).alias("row_hash"),
    )
    rows = documents.select(*digest("text"), sort_key.alias("rank"))
    size = col("n_shingles")
    return store(
        rows.groupBy(*DIGEST_COLUMNS)
        .agg(count("*").alias("copies"), F.min("rank").alias("first"))
        .join(shingle_counts, DIGEST_COLUMNS)
        .withColumn(
            "linkable", (size > 0) & similarity.reached(size - col("n_own"), size)
        )
    )


def _build_candidate_sets(
    documents: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``set_id``, ``size`` and ``segments`` of each linkable text."""
    linkable = texts.filter("linkable").select(*DIGEST_COLUMNS)
    candidates = lookup_join(
        documents.select(*digest("text"), "doc_id", "text"),
        linkable,
        DIGEST_COLUMNS,
        "left_semi",
    )
    sets = with_segments(
        candidates.select("text").distinct(),
        similarity.shingle_words,
        similarity.fragments,
    )
    return store(
        sets.select(
            monotonically_increasing_id().alias("set_id"),
            *digest("text"),
            "size",
            "segments",
        )
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set by its rarest shingles. Linked sets share a bucket in which they satisfy ``_passes_size_filter``.

    Shingles that occur in the same sets map to one ``bucket``, so a shared passage yields one entry per set.
    """
    postings = sets.select(
        "set_id", "size", explode(flatten("segments")).alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), bit_xor(xxhash64("set_id")).alias("bucket"))
        .filter(col("holders") > 1)
    )
    bucket_counts = (
        join_aggregated(postings, shared_shingles, ["shingle"])
        .groupBy("set_id", "size", "holders", "bucket")
        .count()
    )
    set_window = Window.partitionBy("set_id")
    ratio = similarity.ratio
    # Two sets whose rarest common shingle is in this bucket can overlap only in this bucket and more frequent ones.
    max_overlap = F.sum("count").over(
        set_window.orderBy(desc("holders"), desc("bucket"))
    )
    max_combined_size = expr(
        f"most_shared * {ratio.numerator + ratio.denominator} div {ratio.numerator}"
    )
    typicality = F.sum(col("count") * log("holders")).over(set_window) / col("size")
    return store(
        bucket_counts.withColumns(
            {"most_shared": max_overlap, "typicality": typicality}
        )
        .filter(similarity.reached(col("most_shared"), col("size")))
        .select(
            "bucket",
            "set_id",
            "size",
            (max_combined_size - col("size")).alias("largest_partner"),
            "typicality",
        )
    )


def _passes_size_filter() -> Column:
    return (col("other_size") <= col("largest_partner")) & (
        col("size") <= col("other_largest_partner")
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    ordered_ids = least("set_id", "other_set_id").alias("low"), greatest(
        "set_id", "other_set_id"
    ).alias("high")
    return store(
        matches.select(*ordered_ids).filter(col("low") < col("high")).distinct()
    )


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's most typical set and a random one. Buckets tend to select the same pivots."""
    entry = struct(*_alias_as_other("set_id", "size", "largest_partner"))
    typical_pivot = max_by(entry, struct("typicality", "set_id"))
    random_pivot = min_by(entry, xxhash64("set_id"))
    pivots = entries.groupBy("bucket").agg(
        array_distinct(array(typical_pivot, random_pivot)).alias("pivots")
    )
    return _deduplicate_pairs(
        join_aggregated(entries, pivots, ["bucket"])
        .select("*", inline("pivots"))
        .filter(_passes_size_filter())
    )


def _generate_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return candidate pairs that share a bucket, pass the size filter and have different labels.

    At least one side must differ from the bucket's most common ``label``. That side is joined to the
    bucket's distinct sizes first, and only then to the sets with a compatible size.
    """
    dominant_labels = (
        entries.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("label", struct("count", "label")).alias("main"),
            count("*").alias("labels"),
        )
        .filter(col("labels") > 1)
    )
    mixed_entries = store(
        join_aggregated(entries, dominant_labels, ["bucket"]).drop(
            "labels", "typicality"
        )
    )
    other_entries = mixed_entries.select(
        "bucket", *_alias_as_other("size", "largest_partner", "set_id", "label")
    )
    sizes = other_entries.drop("other_set_id", "other_label").distinct()
    minority_entries = join_aggregated(
        mixed_entries.filter(col("label") != col("main")), sizes, ["bucket"]
    ).filter(_passes_size_filter())
    return _deduplicate_pairs(
        minority_entries.join(other_entries, sizes.columns).filter(
            col("label") != col("other_label")
        )
    )


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by summing their per-fragment overlaps, and keep those that meet the threshold."""
    endpoints = repartition_for_fanout(pairs, "low", "high").withColumn(
        "set_id", explode(array("low", "high"))
    )
    sets = sets.select("set_id", "size", "segments")
    segments = (
        LookupJoiner(endpoints, sets, ["set_id"], task_rows=_CANDIDATES_PER_TASK)
        .join(sets)
        .select(
            "low",
            "high",
            "set_id",
            "size",
            posexplode("segments").alias("fragment", "segment"),
        )
        .filter(F.size("segment") > 0)
    )
    pair_window = Window.partitionBy("low", "high", "fragment").orderBy("set_id")
    partial_overlaps = segments.select(
        "low",
        "high",
        array_size(array_intersect("segment", lag("segment").over(pair_window))).alias(
            "overlap"
        ),
        (col("size") + lag("size").over(pair_window)).alias("sizes"),
    )
    return (
        partial_overlaps.groupBy("low", "high")
        .agg(
            F.sum("overlap").alias("overlap"),
            (F.max("sizes") - F.sum("overlap")).alias("union"),
        )
        .filter(similarity.reached(col("overlap"), col("union")))
    )


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a connected component ``label`` for each ``set_id`` with at least one link."""
    entries = _build_prefix_index(sets, similarity)
    edge_columns = col("low").alias("source"), col("high").alias("target")
    pivot_components = connected_components(
        _links(_generate_pivot_pairs(entries), sets, similarity).select(*edge_columns)
    ).toDF("set_id", "label")
    pairs = _generate_cross_component_pairs(
        entries.join(pivot_components, "set_id", "left").withColumn(
            "label", coalesce("label", "set_id")
        )
    )
    new_edges = store(_links(pairs, sets, similarity).select(*edge_columns))
    if new_edges.isEmpty():
        return pivot_components
    return connected_components(new_edges.union(pivot_components)).toDF(
        "set_id", "label"
    )
