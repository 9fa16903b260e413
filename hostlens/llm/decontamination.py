"""Detect benchmark contamination in training documents using spaced seeds, entirely in Spark SQL.

Spaced seeds are from Ma, Tromp and Li, "PatternHunter" (2002), and lossless seed families from
Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hostlens.llm.frames import DIGEST_COLUMNS, digest, pack_row, unpack_row
from hostlens.llm.tables import store
from hostlens.plans.joins import lookup_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The Bloom filter of benchmark seeds has at most 2 ** 20 rows of two integers, regardless of benchmark size.
_BLOOM_INDEX_BITS = 20
_BLOOM_BITS_PER_SEED = 3


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeedScheme:
    """Matching parameters: an overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    A mask hashes the words at its ones and ignores those at its zeros. The masks are validated to be
    lossless: wherever the substitutions fall in a window, some mask placement avoids them all.

    An item shorter than the window must match in full, with the same substitution rate, rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must have at most 32 words, and more words than substitutions"
            )
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def shortest_mask(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    def tolerated(self, size: int) -> int:
        """Return the number of substitutions allowed in an item of ``size`` words, shorter than the window."""
        return size * self.substitutions // self.window

    def piece(self, size: int) -> int:
        """Return a segment length that gives a short item more segments than substitutions, so one matches exactly."""
        return size // (self.tolerated(size) + 1)

    @property
    def reach(self) -> range:
        """The offsets, relative to a seed's first word, that a window or short item containing the seed may cover."""
        max_segment_offset = max(
            self.tolerated(size) * self.piece(size) for size in range(self.window)
        )
        return range(
            min(self.shortest_mask - self.window, -max_segment_offset), self.window
        )


def flag_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    scheme: SpacedSeedScheme = SpacedSeedScheme(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching benchmark ``item_ids`` and their ``overlaps`` to each document.

    Words are lowercased runs of letters and digits. Each overlap has the ``item_id``, its ``start``
    and exclusive ``end`` as word offsets in the document, and its ``item_start``. An item shorter
    than the window must match in full: by default with at most one substitution if it has seven or
    more words, and exactly otherwise, down to a single word.

    Null and empty texts on either side never match. Long texts are not truncated. Results are joined
    back by text, so null or duplicate IDs don't matter and every input row is returned once;
    duplicate items count once. With an empty benchmark no document is flagged. Existing columns
    with the same names as the added ones are replaced.
    """
    overlap = struct("item_id", "start", "end", "item_start")
    matches = _find_overlaps(documents_df, benchmark_df, scheme).groupBy(
        *DIGEST_COLUMNS
    )
    matches = store(matches.agg(sort_array(collect_list(overlap)).alias("overlaps")))
    overlaps = coalesce("overlaps", array())
    flagged_df = lookup_join(
        documents_df.select(pack_row(documents_df), *digest("text")),
        matches,
        DIGEST_COLUMNS,
        "left",
    ).withColumns(
        {
            "contaminated": F.size(overlaps) > 0,
            "item_ids": array_distinct(overlaps["item_id"]),
            "overlaps": overlaps,
        }
    )
    return unpack_row(flagged_df, "contaminated", "item_ids", "overlaps")


def _find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, scheme: SpacedSeedScheme
) -> DataFrame:
    """Return one row per text, benchmark item and alignment that contains a verified window.

    Only document seeds that pass the Bloom filter are shuffled, each with a few words of context.
    """
    short_sizes_df = benchmark_df.select(F.size(_words()).alias("size")).filter(
        col("size").between(1, scheme.window - 1)
    )
    segment_lengths = sorted(
        {scheme.piece(size) for (size,) in short_sizes_df.distinct().collect()}
    )
    item_seeds_df = _build_benchmark_seeds(benchmark_df, scheme).select(
        "seed",
        "item_id",
        col("place").alias("item_place"),
        F.size("words").alias("item_size"),
        _get_context_words(scheme).alias("item_context"),
    )
    item_seeds_df = store(item_seeds_df.distinct())
    cell, bits = _get_bloom_slot()
    bloom_df = item_seeds_df.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    candidates_df = (
        _generate_seeds(
            documents_df,
            [*scheme.masks, *("1" * length for length in segment_lengths)],
            *digest("text"),
        )
        .join(
            broadcast(bloom_df),
            (cell == col("cell")) & (col("bits").bitwiseAND(bits) == bits),
            "left_semi",
        )
        .select(
            *DIGEST_COLUMNS,
            "seed",
            "place",
            _get_context_words(scheme).alias("context"),
        )
    )
    hits_df = _verify_seed_hits(
        lookup_join(store(candidates_df.distinct()), item_seeds_df, ["seed"]), scheme
    )
    return (
        hits_df.groupBy(
            *DIGEST_COLUMNS,
            "item_id",
            (col("place") - col("item_place")).alias("diagonal"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", col("start") - col("diagonal"))
    )


def _words() -> Column:
    return transform(
        regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _hash_seed(mask: str) -> Column:
    return xxhash64(
        lit(int(mask, 2)),
        *(get("words", col("place") + offset) for offset in _get_mask_offsets(mask)),
    )


def _build_benchmark_seeds(
    benchmark_df: DataFrame, scheme: SpacedSeedScheme
) -> DataFrame:
    """Build spaced seeds for items at least a window long, and one contiguous seed per segment for shorter items."""
    size, segment_lengths = F.size("words"), [
        scheme.piece(size) for size in range(1, scheme.window)
    ] or [1]
    segment_length = get(lit(segment_lengths), size - 1)
    short_item_seeds_df = (
        benchmark_df.select("item_id", _words().alias("words"))
        .withColumn(
            "place",
            explode(
                when(
                    size < scheme.window,
                    sequence(lit(0), size - segment_length, segment_length),
                )
            ),
        )
        .withColumn(
            "seed",
            coalesce(
                *(
                    when(segment_length == length, _hash_seed("1" * length))
                    for length in set(segment_lengths)
                )
            ),
        )
    )
    return (
        _generate_seeds(benchmark_df, scheme.masks, col("item_id"))
        .filter(size >= scheme.window)
        .unionByName(short_item_seeds_df)
    )


def _generate_seeds(
    texts_df: DataFrame, masks: Sequence[str], *keys: Column
) -> DataFrame:
    """Generate a ``seed`` for every mask at every position (``place``) in each text's hashed ``words``."""
    last_start = F.size("words") - min(map(len, masks))
    return (
        texts_df.select(*keys, _words().alias("words"))
        .withColumn(
            "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("seed", explode(array(*map(_hash_seed, masks))))
    )


def _get_context_words(scheme: SpacedSeedScheme) -> Column:
    return array(*(get("words", col("place") + offset) for offset in scheme.reach))


def _get_bloom_slot() -> tuple[Column, Column]:
    """Return the Bloom filter cell index for ``seed`` and the bitmask it sets in that cell."""
    bit_positions = [
        shiftright("seed", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_SEED)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS), reduce(
        Column.bitwiseOR, bits
    )


def _verify_seed_hits(hits_df: DataFrame, scheme: SpacedSeedScheme) -> DataFrame:
    """Keep the seed hits that extend to a matching window, and add the ``start`` and ``end`` of the matching words.

    Context words are compared once and encoded as bitmasks, in which each window is a contiguous run of bits.
    """

    def to_bitmask(conditions: list[Column]) -> Column:
        return sum(
            when(condition, 1 << i).otherwise(0).cast("long")
            for i, condition in enumerate(conditions)
        )

    word_pairs = [
        (col("context")[i], col("item_context")[i]) for i in range(len(scheme.reach))
    ]
    equal_bits = col("equal")
    aligned_bits = col("aligned")
    matched_bits = col("agreed")
    min_matches = get(
        lit([size - scheme.tolerated(size) for size in range(scheme.window)]),
        "item_size",
    )
    is_full_item_match = (bit_count(aligned_bits) == col("item_size")) & (
        bit_count(equal_bits) >= min_matches
    )
    match_masks = [when(is_full_item_match, equal_bits).otherwise(0)]
    for shift in range(len(word_pairs) - scheme.window + 1):
        window_mask = ((1 << scheme.window) - 1) << shift
        within_tolerance = (
            bit_count(equal_bits.bitwiseAND(window_mask))
            >= scheme.window - scheme.substitutions
        )
        match_masks.append(
            when(
                within_tolerance
                & (aligned_bits.bitwiseAND(window_mask) == window_mask),
                equal_bits.bitwiseAND(window_mask),
            ).otherwise(0)
        )
    context_start = col("place") + scheme.reach.start
    return (
        hits_df.withColumn(
            "equal",
            to_bitmask([doc_word == item_word for doc_word, item_word in word_pairs]),
        )
        .withColumn(
            "aligned",
            to_bitmask(
                [
                    doc_word.isNotNull() & item_word.isNotNull()
                    for doc_word, item_word in word_pairs
                ]
            ),
        )
        .withColumn("agreed", explode(array(reduce(Column.bitwiseOR, match_masks))))
        .filter(matched_bits != 0)
        .withColumn(
            "start",
            context_start + bit_count(matched_bits.bitwiseXOR(matched_bits - 1)) - 1,
        )
        .withColumn("end", context_start + F.length(F.bin(matched_bits)))
    )
