"""Mix data sources according to target weights. Runs entirely in Spark SQL and shuffles the text only once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hostlens.llm.frames import unpack_row, with_random_keys
from hostlens.llm.hypergeometric import split_quotas
from hostlens.llm.tables import store
from hostlens.plans.joins import lookup_join
from hostlens.session import get_shuffle_partitions

# Per-source tables are sorted in a single task and broadcast, so the number of sources is capped.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SORT_KEY_BITS = 48
_RADIX_BITS = 12
# A prime larger than any quota, and therefore coprime to every quota.
_STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps each source, or ``None``, to its weight; omitted sources get zero weight. If it
    is a list, the weights are assigned cyclically to the sources in code point order, nulls last.
    The target word count is ``volume`` times that of the corpus. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    shards: int = 24
    block_words: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(self.volume, self.max_epochs, *weights) < 0
            or min(self.shards, self.block_words) < 1
        ):
            raise ValueError(
                "a recipe needs weights, no negative amounts, and at least one shard and word per block"
            )


@dataclass(frozen=True)
class MixResult:
    """The output of ``mix_sources``.

    ``documents`` is the mix in read order, with only the input columns. ``placed`` adds ``epoch``
    (0 for a document's first occurrence), ``mix_shard`` and ``mix_order``. ``ledger`` is an audit
    table with one row per input row: ``doc_id``, its ``size``, the ``source_size`` and ``target`` of
    its ``source``, the number of words sampled from it (``taken``) and its assigned ``mix_shards``.
    """

    documents: DataFrame
    placed: DataFrame
    ledger: DataFrame


def mix_sources(documents: DataFrame, config: MixConfig) -> MixResult:
    """Sample whole documents from each ``source`` to meet its target word count, upsampling if needed.

    Each source's documents are ordered by a seeded hash and sampled cyclically, up to the document
    that brings the total closest to the target. The sample is split into an exact quota of blocks of
    about ``block_words`` words. A multivariate hypergeometric tree splits the quotas across shards.
    Each shard takes its own range of every source's permuted blocks and shuffles their documents. Each
    source is within half a document of its target, and results are deterministic on any cluster.

    A null source is treated as its own source. Null and empty texts count as zero words and are
    sampled by hash order like any other, but a source with no words is not sampled. Texts are never
    truncated. Rows with null or duplicate IDs, and fully duplicate rows, are separate documents. Empty
    input produces empty output. Existing columns with the same names as added columns are overwritten.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    keyed_docs, doc_stats = with_random_keys(
        documents,
        config.seed,
        doc_id=col("doc_id"),
        source=col("source"),
        size=word_count,
    )
    doc_stats = doc_stats.withColumn("source_key", _build_source_key(col("source")))
    sources = store(
        doc_stats.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    num_sources = sources.count()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"{num_sources} sources are more than the {MAX_SOURCES} that can be mixed; group them first"
        )

    plan = store(_with_quotas(store(_with_targets(sources, config)), doc_stats, config))
    shard_offsets = sort_array(collect_list(struct("shard", "first")))["first"].alias(
        "firsts"
    )
    shard_ranges = (
        split_quotas(plan, num_sources, config.shards, config.seed)
        .groupBy("source_no")
        .agg(shard_offsets)
    )
    plan = store(plan.join(shard_ranges, "source_no").drop("source"))

    docs_with_plan = lookup_join(
        keyed_docs.withColumn("source_key", _build_source_key(col("row.source"))),
        plan,
        ["source_key"],
    )
    mixed_docs = _shuffle_within_shards(
        _sample_documents(docs_with_plan, config), config
    )
    shards_by_doc = mixed_docs.groupBy("key").agg(
        sort_array(collect_list("mix_shard")).alias("mix_shards")
    )
    shards = coalesce("mix_shards", array())
    audit_df = lookup_join(
        doc_stats, plan.select("source_key", "source_size", "target"), ["source_key"]
    )
    audit_df = audit_df.join(shards_by_doc, "key", "left").withColumns(
        {"taken": col("size") * size(shards), "mix_shards": shards}
    )
    return MixResult(
        unpack_row(mixed_docs),
        unpack_row(mixed_docs, "epoch", "mix_shard", "mix_order"),
        audit_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "mix_shards"
        ),
    )


def _build_source_key(source: Column) -> Column:
    """Build a non-null join key for a nullable source."""
    return coalesce(concat(lit("="), source), lit(""))


def _build_sort_key() -> Column:
    """Build the key that orders documents within a source, in the range ``[0, 2 ** _SORT_KEY_BITS)``."""
    return shiftrightunsigned("key", 64 - _SORT_KEY_BITS)


def _compute_block_index(epoch: Column, sort_key: Column, config: MixConfig) -> Column:
    return floor(
        (epoch + sort_key / (1 << _SORT_KEY_BITS))
        * col("source_size")
        / config.block_words
    )


def _lookup_source_weight(
    weights: Mapping[str | None, float] | Sequence[float],
) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]), col("source_no") % len(weights)
        )
    keys = array(*(_build_source_key(lit(source).cast("string")) for source in weights))
    weight_by_source = map_from_arrays(
        keys, lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_by_source, "source_key"), lit(0.0))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_no`` and a ``target`` word count allocated by water-filling.

    Sources saturate in ascending order of capacity per unit weight. Each source gives a candidate
    level (words per unit weight) by assuming that only the preceding sources are saturated. The
    actual level is the maximum of these candidates.
    """
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = col("weight")
    capacity = col("source_size") * float(config.max_epochs)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    desc_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("source_no")
    )
    preceding_capacity = F.sum(capacity).over(asc_window) - capacity
    level = try_divide(
        F.sum("source_size").over(global_window) * config.volume - preceding_capacity,
        F.sum(weight).over(desc_window),
    )
    return (
        sources.withColumn("source_no", source_no)
        .withColumn("weight", _lookup_source_weight(config.weights))
        .withColumn("level", coalesce(level, lit(0.0)))
        .withColumn(
            "target", least(capacity, weight * F.max("level").over(global_window))
        )
        .drop("weight", "level")
    )


def _with_quotas(
    targets: DataFrame, doc_stats: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``full_epochs``, the sort key cutoff for its partial epoch (``cut``) and its block ``quota``.

    The cutoff is found by radix selection on word counts, which avoids sorting a source or collecting it in one task.
    """
    target_words = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    remaining = col("missing")
    search_state = targets.select(
        "source_key",
        lit(0).cast("long").alias("prefix"),
        (target_words % source_size).alias("missing"),
    )
    for shift in reversed(range(0, _SORT_KEY_BITS, _RADIX_BITS)):
        buckets = (
            doc_stats.withColumn(
                "prefix", shiftright(_build_sort_key(), shift + _RADIX_BITS)
            )
            .join(broadcast(search_state), ["source_key", "prefix"])
            .groupBy(
                "source_key",
                "missing",
                shiftright(_build_sort_key(), shift).alias("prefix"),
            )
            .agg(F.sum("size").alias("words"))
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("prefix")
        ) - col("words")
        search_state = buckets.withColumn(
            "missing", remaining - preceding_words
        ).filter(remaining.between(1, col("words")))
    include_last_doc = (2 * remaining >= col("words")).cast("int")
    cutoffs = search_state.select(
        "source_key", (col("prefix") + include_last_doc).alias("cut")
    )
    full_epochs = col("full_epochs")
    cutoff = col("cut")
    return (
        targets.join(cutoffs, "source_key", "left")
        .withColumns(
            {
                "full_epochs": call_function("div", target_words, source_size),
                "cut": coalesce(cutoff, lit(0)),
            }
        )
        .withColumn(
            "quota",
            when(
                full_epochs + cutoff > 0,
                _compute_block_index(full_epochs, cutoff - 1, config) + 1,
            ).otherwise(0),
        )
    )


def _sample_documents(docs_with_plan: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with the ``mix_shard`` whose range contains its permuted block."""
    num_epochs = col("full_epochs") + (_build_sort_key() < col("cut")).cast("int")
    block_index = _compute_block_index(col("epoch"), _build_sort_key(), config).cast(
        "decimal(18)"
    )
    permuted_index = pmod(
        block_index * lit(_STRIDE) + xxhash64(lit(config.seed), "source_key"), "quota"
    )
    sampled_docs = (
        docs_with_plan.filter(num_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), (num_epochs - 1).cast("int"))))
        .withColumns({"draw": permuted_index.cast("long"), "mix_shard": lit(0)})
    )
    for bit in reversed(range((config.shards - 1).bit_length())):
        candidate_shard = col("mix_shard") + (1 << bit)
        should_advance = get("firsts", candidate_shard) <= col("draw")
        sampled_docs = sampled_docs.withColumn(
            "mix_shard",
            when(should_advance, candidate_shard).otherwise(col("mix_shard")),
        )
    return sampled_docs.select("row", "key", "epoch", "mix_shard")


def _shuffle_within_shards(sampled_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sort each shard by a seeded hash. The hash is uniform, so range partitions are balanced without sampling."""
    num_partitions = get_shuffle_partitions(sampled_docs.sparkSession)
    shuffle_key = shiftrightunsigned(xxhash64("key", "epoch"), 64 - _SORT_KEY_BITS)
    partition_id = floor(
        (col("mix_shard") + col("mix_order") / (1 << _SORT_KEY_BITS))
        * num_partitions
        / config.shards
    )
    return (
        sampled_docs.withColumn("mix_order", shuffle_key)
        .repartitionById(
            num_partitions, least(partition_id, lit(num_partitions - 1)).cast("int")
        )
        .sortWithinPartitions("mix_shard", "mix_order", "key")
    )
