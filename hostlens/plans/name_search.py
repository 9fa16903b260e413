"""Co-locate each log line with the dictionary names that it may contain.

Spark has no multi-pattern string search, so batches of lines are searched in Python workers; see
``name_matching``. The measured size of the dictionary determines the distribution strategy:

- If the whole dictionary fits the broadcast limit, it is broadcast and the lines are not shuffled.
- If each host's entries fit in a task, the lines are range-partitioned into chunks, each with a copy of its
  hosts' entries. A worker holds one host's entries at a time while it streams that host's lines in batches.
- Otherwise, substrings that share a prefix with a name are equi-joined to the dictionary, and
  Spark SQL rewrites each line from the matched entries.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substr,
    substring,
    unhex,
    xxhash64,
)

from hostlens.plans.joins import fits_broadcast, lookup_join, estimate_row_bytes
from hostlens.plans.line_blocks import concat_lines, pack_lines, decompress_block
from hostlens.plans.name_matching import (
    BatchRewrite,
    LineBatch,
    Matcher,
    build_automaton,
)
from hostlens.plans.ranges import (
    range_partition_with_entries,
    range_partition_by_size,
    with_sample_weights,
)
from hostlens.plans.scratch import materialize
from hostlens.session import BROADCAST_BYTES, TASK_BYTES, get_size_limit

_GLOBAL_SCOPE = ""
_PREFIX_LENGTHS = (6, 4, 3, 2, 1)
_ENTRY_COLUMNS = ["_scope", "_user_name", "_pseudonym"]
# Minimum ratio of chunk size to any one host's entries, so replicated entries stay small relative to the lines.
_CHUNK_TO_PART_RATIO = 4
# A block is never split across chunks, so it must be small relative to a chunk.
_BLOCKS_PER_CHUNK = 64
# Searching uses many times the memory of its input, so batches are processed in slices of about this size.
_SLICE_BYTES = 1 << 19


class RewritePass(NamedTuple):
    """A rewrite applied to each line that contains ``marker``, given all hits in that line.

    ``on_batch`` rewrites a batch in a Python worker. ``on_column`` is the Spark SQL equivalent; it takes
    the line and its hits, if any, as an array of ``user_name``, ``pseudonym`` and ``start`` byte offset.
    With ``whole_words``, hits adjacent to a letter, number, ``_`` or ``-`` are ignored.
    """

    on_batch: BatchRewrite
    on_column: Callable[[Column, Column], Column]
    marker: str = ""
    whole_words: bool = False


def _apply_passes(
    matcher: Matcher, scopes: pa.Array, lines: pa.Array, passes: Sequence[RewritePass]
) -> pa.Array:
    slice_ids = (
        np.cumsum(pc.binary_length(lines).fill_null(0).to_numpy()) // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(lines)]
    slices = map(slice, boundaries, boundaries[1:])
    return pa.concat_arrays(
        [_apply_to_slice(matcher, scopes[part], lines[part], passes) for part in slices]
    )


def _apply_to_slice(
    matcher: Matcher, scopes: pa.Array, lines: pa.Array, passes: Sequence[RewritePass]
) -> pa.Array:
    for rewrite, _, marker, whole_words in passes:
        has_marker = pc.match_substring(lines, marker).fill_null(False)
        batch = LineBatch(lines.filter(has_marker))
        rewritten = rewrite(
            batch, matcher.find(batch, scopes.filter(has_marker), whole_words), matcher
        )
        lines = pc.replace_with_mask(lines, has_marker, rewritten.cast(lines.type))
    return lines


def _select_mapping_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(_ENTRY_COLUMNS).rename_columns(
        ["_scope", "user_name", "pseudonym"]
    )


def _rewrite_chunk(
    batches: Iterator[pa.RecordBatch], columns: list[str], passes: Sequence[RewritePass]
) -> Iterator[pa.RecordBatch]:
    for matcher, batch in _iter_batches_with_matchers(batches):
        lines = _apply_passes(matcher, batch["_scope"], batch["line"], passes)
        yield batch.select(columns).set_column(columns.index("line"), "line", lines)


def _rewrite_blocks(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    passes: Sequence[RewritePass],
    shared: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    for matcher, batch in _iter_batches_with_matchers(
        batches, None if shared is None else Matcher(*shared.value)
    ):
        for row_index, (scope, block) in enumerate(zip(batch["_scope"], batch["line"])):
            lines = decompress_block(block)
            text = concat_lines(
                _apply_passes(matcher, pa.repeat(scope, len(lines)), lines, passes)
            )
            yield batch.slice(row_index, 1).select(columns).set_column(
                columns.index("line"), "line", text
            )


def _iter_batches_with_matchers(
    batches: Iterator[pa.RecordBatch], matcher: Matcher | None = None
) -> Iterator[tuple[Matcher, pa.RecordBatch]]:
    """Yield each run of lines with its matcher. A scope's entries must immediately precede its lines."""
    entries = []
    for batch in batches:
        runs = pc.run_end_encode(batch["_user_name"].is_valid())
        ends = runs.run_ends.to_pylist()
        for start, end, is_entry_run in zip([0, *ends], ends, runs.values.to_pylist()):
            run = batch[start:end]
            if is_entry_run:
                # Keep only the last scope's entries; earlier scopes have no lines in this chunk.
                scope = run["_scope"][-1:]
                entries = [
                    entry_batch
                    for entry_batch in entries
                    if entry_batch["_scope"][:1].equals(scope)
                ]
                entries.append(
                    _select_mapping_entries(run).filter(pc.is_in(run["_scope"], scope))
                )
                matcher = None
                continue
            if matcher is None:
                entries, matcher = [], Matcher.of(
                    pa.Table.from_batches(entries or [_select_mapping_entries(run[:0])])
                )
            yield matcher, run


def with_chunk_weights(logs: DataFrame) -> DataFrame:
    """Apply ``with_sample_weights``, sizing each line as it is stored in a chunk, including the entry columns."""
    entry_columns = dict.fromkeys(_ENTRY_COLUMNS, lit(None)) | {"_scope": col("host")}
    return with_sample_weights(logs.withColumns(entry_columns)).drop(*entry_columns)


class NameSearch:
    """A dictionary of ``user_name`` and ``pseudonym`` that can be applied to any number of log tables.

    If it has a ``host`` column, names are scoped per host; otherwise they apply to all hosts.
    Names must be non-empty. ``in_place`` indicates whether rewriting preserves the input partitioning.
    """

    def __init__(self, dictionary: DataFrame):
        self._spark = dictionary.sparkSession
        self._scope = (
            col("host") if "host" in dictionary.columns else lit(_GLOBAL_SCOPE)
        )
        self._names = dictionary.select(
            self._scope.alias("_scope"), "user_name", "pseudonym"
        )
        task_bytes = get_size_limit(self._spark, TASK_BYTES)

        scope_sizes = self._names.groupBy("_scope").agg(
            F.sum(estimate_row_bytes(self._names.schema)).alias("size")
        )
        total_bytes, max_scope_bytes = (
            scope_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        self.in_place = total_bytes <= get_size_limit(self._spark, BROADCAST_BYTES)
        self._parts_fit_tasks = max_scope_bytes <= task_bytes
        self._chunk_bytes = max(
            task_bytes,
            _SLICE_BYTES if self.in_place else _CHUNK_TO_PART_RATIO * max_scope_bytes,
        )
        if not self.in_place:
            self._names = materialize(self._names)

    def rewrite(self, logs: DataFrame, passes: Sequence[RewritePass]) -> DataFrame:
        """Apply the passes in order to the ``line`` column, leaving the other columns unchanged."""
        if self.in_place:
            return self._rewrite_in_place(logs, passes)
        if self._parts_fit_tasks:
            # This sort key spreads duplicate lines by source partition and is deterministic across task retries.
            return self._rewrite_in_chunks(
                logs, passes, [spark_partition_id(), xxhash64("line")]
            )
        return reduce(self._rewrite_by_join, passes, logs)

    def rewrite_in_ranges(
        self,
        logs: DataFrame,
        passes: Sequence[RewritePass],
        order_by: Sequence[str],
        before_shuffle: bool = False,
    ) -> DataFrame:
        """Like ``rewrite``, but range-partition the rows by ``host`` and ``order_by`` into task-sized partitions.

        Lines are searched after the shuffle, which balances the load. With ``before_shuffle``, a broadcast
        dictionary is applied first instead, so that multiple consumers of the shuffle share one search.
        """
        keys = ["host", *order_by]
        if self.in_place and before_shuffle:
            return range_partition_by_size(
                logs, keys, partial(self.rewrite, passes=passes)
            )
        if self.in_place:
            return self._rewrite_in_place(range_partition_by_size(logs, keys), passes)
        if self._parts_fit_tasks:
            return self._rewrite_in_chunks(logs, passes, [col(key) for key in keys])
        # Range partitioning samples its input first, so materialize to avoid running the search twice.
        return range_partition_by_size(materialize(self.rewrite(logs, passes)), keys)

    def rewrite_in_blocks(
        self,
        logs: DataFrame,
        passes: Sequence[RewritePass],
        order_by: Sequence[str],
        sample_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``rewrite_in_ranges``, for lines read from files and numbered by the last ``order_by`` column.

        An output row may hold several consecutive lines as plain text; see ``line_blocks``. To save a scan,
        pass ``sample_df``: the ``host``, ``order_by`` and weight of the lines sampled by ``with_chunk_weights``.
        """
        if not (self.in_place or self._parts_fit_tasks):
            return self.rewrite_in_ranges(logs, passes, order_by)
        block_bytes = min(self._chunk_bytes // _BLOCKS_PER_CHUNK + 1, _SLICE_BYTES)
        pack = partial(pack_lines, serial=order_by[-1], block_bytes=block_bytes)
        shared = self._shared_matcher if self.in_place else None
        chunks = self._chunks(
            logs, [col(key) for key in ("host", *order_by)], pack, sample_df
        )
        schema = (
            chunks.select(*logs.columns)
            .withColumn("line", col("line").cast("string"))
            .schema
        )
        return chunks.mapInArrow(
            partial(
                _rewrite_blocks, columns=logs.columns, passes=passes, shared=shared
            ),
            schema,
        )

    @cached_property
    def _shared_matcher(self) -> Broadcast:
        """The broadcast matcher, built once and cached by each worker across tasks."""
        return self._spark.sparkContext.broadcast(
            tuple(Matcher.of(self._names.toArrow()))
        )

    def _rewrite_in_place(
        self, logs: DataFrame, passes: Sequence[RewritePass]
    ) -> DataFrame:
        shared = self._shared_matcher

        @arrow_udf("string")
        def rewrite_lines(scopes: pa.Array, lines: pa.Array) -> pa.Array:
            return _apply_passes(Matcher(*shared.value), scopes, lines, passes)

        return logs.withColumn("line", rewrite_lines(self._scope, "line"))

    def _rewrite_in_chunks(
        self, logs: DataFrame, passes: Sequence[RewritePass], order_by: Sequence[Column]
    ) -> DataFrame:
        chunks = self._chunks(logs, order_by)
        return chunks.mapInArrow(
            partial(_rewrite_chunk, columns=logs.columns, passes=passes),
            chunks.select(*logs.columns).schema,
        )

    def _chunks(
        self,
        logs: DataFrame,
        order_by: Sequence[Column],
        pack: Callable[[DataFrame], DataFrame] | None = None,
        sample_df: DataFrame | None = None,
    ) -> DataFrame:
        """Range-partition the lines, placing each scope's entries before its lines unless they are broadcast."""
        names = (
            self._names.limit(0)
            if self.in_place
            else self._names.dropna(subset="user_name")
        )
        lines = logs.withColumn("_scope", self._scope)
        entries = names.toDF(*_ENTRY_COLUMNS)
        if sample_df is not None:
            sample_df = sample_df.withColumn("_scope", self._scope)
        chunks = range_partition_with_entries(
            lines, entries, "_scope", order_by, self._chunk_bytes, pack, sample_df
        )
        return chunks.sortWithinPartitions("_scope", col("_user_name").isNull())

    @cached_property
    def _shared_openings(self) -> Broadcast:
        """A broadcast of the longest name prefixes that fit the limit, with the name lengths for each prefix.

        Falls back to one-byte prefixes, for which the table has at most 256 rows.
        """
        name_bytes = col("user_name").cast("binary")
        for prefix_length in _PREFIX_LENGTHS:
            prefixes = self._names.groupBy(
                substring(name_bytes, 1, prefix_length).alias("opening")
            ).agg(collect_set(length(name_bytes)).alias("lengths"))
            if fits_broadcast(prefixes):
                break
        table = prefixes.toArrow()
        prefix_index = (
            build_automaton(table["opening"].to_pylist()),
            table.combine_chunks(),
        )
        return self._spark.sparkContext.broadcast(prefix_index)

    def _rewrite_by_join(self, logs: DataFrame, rewrite_pass: RewritePass) -> DataFrame:
        shared = self._shared_openings
        whole_words = rewrite_pass.whole_words

        @arrow_udf("array<struct<start: bigint, size: bigint>>")
        def find_candidate_spans(batch: pa.Array) -> pa.Array:
            return _find_candidate_names(LineBatch(batch), *shared.value, whole_words)

        # Duplicate lines within a scope have the same hits, so deduplicate by digest and look them up once.
        digest = unhex(sha2(concat_ws("\n", self._scope, "line"), 256)).alias("_digest")
        candidate_name = substr(
            col("line").cast("binary"), col("start") + 1, col("size")
        ).cast("string")
        candidates = (
            logs.filter(col("line").contains(rewrite_pass.marker))
            .select(digest, self._scope.alias("_scope"), "line")
            .select("*", inline(find_candidate_spans("line")))
            .select("_digest", "_scope", "start", candidate_name.alias("user_name"))
        )
        hits_by_digest = (
            lookup_join(
                materialize(candidates.distinct()), self._names, ["_scope", "user_name"]
            )
            .groupBy("_digest")
            .agg(collect_list(struct("user_name", "pseudonym", "start")).alias("_hits"))
        )
        with_hits = lookup_join(
            logs.select("*", digest), materialize(hits_by_digest), ["_digest"], "left"
        )
        return with_hits.withColumn(
            "line", rewrite_pass.on_column(col("line"), col("_hits"))
        ).select(*logs.columns)


def _find_candidate_names(
    lines: LineBatch, automaton: Automaton, prefixes: pa.Table, whole_words: bool
) -> pa.Array:
    """Return, for each line, the byte spans that match the prefix and length of a dictionary name."""
    ends, prefix_ids = lines.search(automaton)
    lengths = prefixes["lengths"].combine_chunks().take(prefix_ids)
    prefix_starts = ends - pc.binary_length(prefixes["opening"]).to_numpy()[prefix_ids]
    starts = prefix_starts[lengths.value_parent_indices().to_numpy()]
    hits = lines.hits(
        starts, starts + lengths.flatten().to_numpy(), starts, whole_words
    )
    hits = hits.take(np.argsort(hits.rows))
    spans = [hits.starts - lines.offsets[hits.rows], hits.ends - hits.starts]
    return lines.per_line(
        hits.rows, pa.StructArray.from_arrays(spans, ["start", "size"])
    )
