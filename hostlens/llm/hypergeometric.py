"""Seeded hypergeometric sampling and tree-based allocation of exact quotas to shards, in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hostlens.plans.joins import repartition_for_fanout

# By Hoeffding's bound, less than 1e-30 of the probability mass lies more than this many times sqrt(n) from the mean.
_TAIL_WIDTH = 6
_LEVELS_PER_TASK = 5


def split_quotas(
    quotas: DataFrame, num_sources: int, num_shards: int, seed: int
) -> DataFrame:
    """Split the ``quota`` of each zero-based ``source_no`` across shards whose totals differ by at most one.

    Each node of a binary tree over the shards holds a count per source. Its left child receives a
    multivariate hypergeometric sample of exactly that child's capacity, and its right child the remainder.
    This has the same distribution as shuffling all blocks and splitting them into shards, but only
    processes counts. The result has one row per ``source_no`` and ``shard``, assigning the shard
    ``count`` draws of that source starting at offset ``first``.
    """
    counts = sort_array(collect_list(struct("source_no", "quota")))["quota"]
    nodes = quotas.agg(counts.alias("counts")).select(
        lit(0).alias("shard"),
        lit(num_shards).alias("width"),
        "counts",
        array_repeat(lit(0).cast("long"), num_sources).alias("firsts"),
    )
    children = inline(_split_node(num_sources, seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(col("width") > 0)
        if level % _LEVELS_PER_TASK == 0:
            nodes = repartition_for_fanout(nodes, "shard")
    allocations = nodes.select(
        "shard", posexplode(arrays_zip("firsts", "counts")).alias("source_no", "cell")
    )
    return allocations.select(
        "source_no",
        "shard",
        col("cell.firsts").alias("first"),
        col("cell.counts").alias("count"),
    )


def sample_hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``draws`` draws without replacement from ``n_good + n_bad`` items.

    Uses the Gumbel-max trick: a single pass over the support updates the log-probability from the
    ratio of consecutive probabilities, and selects the value that maximizes it plus Gumbel noise.
    """
    mean = draws.cast("double") * n_good / greatest(n_good + n_bad, lit(1))
    max_deviation = _TAIL_WIDTH * sqrt(least(n_good, n_bad, draws))
    lower_bound = greatest(lit(0), draws - n_bad, floor(mean - max_deviation))
    upper_bound = least(n_good, draws, ceil(mean + max_deviation))

    def update_argmax(acc: Column, value: Column) -> Column:
        ratio = (
            (n_good - value + 1.0)
            * (draws - value + 1.0)
            / value
            / (n_bad - draws + value)
        )
        log_weight = when(value == lower_bound, 0.0).otherwise(
            acc["weight"] + log(ratio)
        )
        uniform = (shiftrightunsigned(xxhash64(seed, value), 12) + 0.5) / (1 << 52)
        candidate = struct(
            (log_weight - log(-log(uniform))).alias("height"), value.alias("value")
        )
        return struct(
            log_weight.alias("weight"), greatest(acc["best"], candidate).alias("best")
        )

    initial_best = struct(
        lit(float("-inf")).alias("height"), lower_bound.alias("value")
    )
    initial_state = struct(lit(0.0).alias("weight"), initial_best.alias("best"))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_argmax,
        lambda acc: acc["best"]["value"],
    )


def sample_multivariate_hypergeometric(
    counts: Column, num_categories: int, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` items by repeatedly bisecting the range of categories."""

    def split_level(draws_by_range: Column, width: Column) -> Column:
        def split_range(range_draws: Column, index: Column) -> Column:
            left, right = (
                _array_sum(F.slice(counts, (2 * index + half) * width + 1, width))
                for half in (0, 1)
            )
            range_seed = xxhash64(seed, width, index)
            left_draws = _bind_once(
                array(left, right),
                lambda sizes: sample_hypergeometric(
                    sizes[0], sizes[1], range_draws, range_seed
                ),
            )
            return _bind_once(
                left_draws, lambda n_left: array(n_left, range_draws - n_left)
            )

        return flatten(transform(draws_by_range, split_range))

    widths = [
        lit(1 << level)
        for level in reversed(range(max(num_categories - 1, 1).bit_length()))
    ]
    return F.slice(
        aggregate(array(*widths), array(draws), split_level), 1, num_categories
    )


def _split_node(num_sources: int, seed: int) -> Column:
    """Return the two children of the current row's node, which covers ``width`` shards starting at ``shard``."""
    shard, width, counts, offsets = map(col, ("shard", "width", "counts", "firsts"))
    left_width = shiftright(width, 1)

    def build_node(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in zip(("shard", "width", "counts", "firsts"), values)
            )
        )

    def build_children(left_counts: Column) -> Column:
        right_counts = zip_with(counts, left_counts, lambda a, b: a - b)
        right_offsets = zip_with(offsets, left_counts, lambda a, b: a + b)
        return array(
            build_node(shard, left_width, left_counts, offsets),
            build_node(
                shard + left_width, width - left_width, right_counts, right_offsets
            ),
        )

    left_capacity = call_function("div", _array_sum(counts) * left_width, width)
    return _bind_once(
        sample_multivariate_hypergeometric(
            counts, num_sources, left_capacity, xxhash64(lit(seed), shard, width)
        ),
        build_children,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
