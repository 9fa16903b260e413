"""Shingle sets: word n-grams as 64-bit hashes, ordered numerically and range-partitioned into fragments."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hostlens.llm.arrays import (
    LOWERCASE_WHITESPACE_TABLE,
    tokenize_words,
    mark_run_starts,
    iter_batch_slices,
    encode_utf8,
    hash_word_ngrams,
)
from hostlens.llm.frames import DIGEST_COLUMNS, with_batch_metrics

_SHINGLES_COMBINED = 1 << 19
_NO_OWNER = 0
# Each row holds either the counts for one text or a packed block of shingles and their owners.
_MESSAGE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("fragment", *DIGEST_COLUMNS, "n_shingles", "claimed")
    ]
    + [(name, pa.list_(pa.int64())) for name in ("shingles", "owners")]
)


def build_shingle_sets(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the index of the text each hash belongs to.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``length`` words
    produces a single shingle.
    """
    words = tokenize_words(texts, LOWERCASE_WHITESPACE_TABLE)
    hashes, is_complete = hash_word_ngrams(words, length)
    is_shingle = is_complete | mark_run_starts(words.rows)
    hashes = hashes[is_shingle]
    rows = words.rows[is_shingle]
    for text_hashes in np.split(hashes, np.flatnonzero(mark_run_starts(rows))):
        text_hashes.sort()
    is_distinct = mark_run_starts(rows, hashes)
    return hashes[is_distinct], rows[is_distinct]


def with_segments(texts_df: DataFrame, length: int, fragments: int) -> DataFrame:
    """Add the ``size`` of each text's shingle set and its ``segments``, the set split by fragment (hash range)."""

    def build_segments(batch: pa.Array) -> dict:
        hashes, rows = build_shingle_sets(encode_utf8(batch), length)
        segment_ids = rows * fragments + (
            (hashes >> np.uint64(32)).astype(np.int64) * fragments >> 32
        )
        offsets = np.searchsorted(segment_ids, np.arange(len(batch) * fragments + 1))
        segments = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        return {
            "size": np.diff(offsets[::fragments]),
            "segments": pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * fragments, segments
            ),
        }

    return with_batch_metrics(
        texts_df, ["text"], "size bigint, segments array<array<bigint>>", build_segments
    )


def count_exclusive_shingles(
    texts_df: DataFrame, length: int, prefix_fraction: Fraction, fragments: int
) -> DataFrame:
    """Count each distinct text's shingles (``n_shingles``) and the prefix shingles no other text has (``n_own``).

    ``texts_df`` must contain ``text`` and its ``DIGEST_COLUMNS``. The prefix is the first
    ``prefix_fraction`` of the hash space, and is split into ``fragments`` ranges.

    Each task combines the shingles of many texts and sends each shingle to its fragment once, claiming
    it for a text if only that text contains it. This deduplicates frequent shingles and repeated texts
    before the shuffle. Each fragment then rejects conflicting claims, which are subtracted from the
    per-text counts.
    """
    fragment_width = max(1, int(prefix_fraction * ((1 << 64) - 1)) // fragments)

    def emit_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _iter_prefix_shingles(batches, length, fragment_width * fragments):
            pending.append(chunk)
            if sum(len(hashes) for hashes, *_ in pending) >= _SHINGLES_COMBINED:
                yield from _emit_ownership_claims(
                    *map(np.concatenate, zip(*pending)), fragment_width, fragments
                )
                pending = []
        if pending:
            yield from _emit_ownership_claims(
                *map(np.concatenate, zip(*pending)), fragment_width, fragments
            )

    return (
        texts_df.select(*DIGEST_COLUMNS, "text")
        .mapInArrow(emit_claims, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("fragment")
        .applyInArrow(
            lambda messages: _reject_conflicting_claims(messages, fragments),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .groupBy("fragment")
        .applyInArrow(
            _aggregate_claims,
            ", ".join(
                f"{name} bigint" for name in (*DIGEST_COLUMNS, "n_shingles", "n_own")
            ),
        )
    )


def _iter_prefix_shingles(
    batches: Iterator[pa.RecordBatch], length: int, hash_limit: int
) -> Iterator[tuple]:
    """Deduplicate the task's texts and yield their shingles below ``hash_limit`` in chunks.

    Each chunk also holds the prefix shingle count, full set size and digest of each text.
    """
    seen = set()
    for batch in batches:
        index_by_digest = {
            key: i
            for i, key in enumerate(
                zip(*(batch[name].to_pylist() for name in DIGEST_COLUMNS))
            )
        }
        unseen = batch.take(
            np.array(
                [i for key, i in index_by_digest.items() if key not in seen], np.int64
            )
        )
        seen.update(index_by_digest)
        for chunk in iter_batch_slices(unseen["text"]):
            hashes, rows = build_shingle_sets(
                encode_utf8(unseen["text"][chunk]), length
            )
            in_prefix, digests = hashes < np.uint64(hash_limit), np.column_stack(
                [unseen[name][chunk] for name in DIGEST_COLUMNS]
            )
            counts, sizes = (
                np.bincount(indices, minlength=len(digests))
                for indices in (rows[in_prefix], rows)
            )
            yield hashes[in_prefix], counts, sizes, digests


def _emit_ownership_claims(
    hashes: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    digests: np.ndarray,
    fragment_width: int,
    fragments: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a count row per text and a shingle block per fragment. An owner's ID is the first half of its digest."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(mark_run_starts(hashes[order]))
    is_exclusive = np.diff(run_starts, append=len(order)) == 1
    distinct_indices = order[run_starts]
    hashes = hashes[distinct_indices]
    rows = np.repeat(np.arange(len(counts)), counts)[distinct_indices]
    claimed = np.bincount(rows[is_exclusive], minlength=len(counts))
    yield _build_message_batch(
        digests[:, 0] % fragments,
        **dict(zip(DIGEST_COLUMNS, digests.T)),
        n_shingles=sizes,
        claimed=claimed,
    )
    owners = np.where(is_exclusive, digests[rows, 0], _NO_OWNER)
    yield _build_block_messages(
        (hashes // np.uint64(fragment_width)).astype(np.int64),
        shingles=hashes.view(np.int64),
        owners=owners,
    )


def _reject_conflicting_claims(messages: pa.Table, fragments: int) -> pa.Table:
    """Reject claims on shingles with conflicting owners, routing each to the fragment with its owner's count rows."""
    shingles = _flatten_blocks(messages["shingles"])
    owners = _flatten_blocks(messages["owners"])
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_ids = np.cumsum(mark_run_starts(shingles)) - 1
    has_conflict = np.bincount(run_ids[mark_run_starts(shingles, owners)]) > 1
    rejected_owners = owners[has_conflict[run_ids] & (owners != _NO_OWNER)]
    rejected_owners = rejected_owners[
        np.lexsort((rejected_owners, rejected_owners % fragments))
    ]
    count_rows = messages.filter(messages["claimed"].is_valid()).cast(_MESSAGE_SCHEMA)
    return pa.Table.from_batches(
        [
            *count_rows.to_batches(),
            _build_block_messages(rejected_owners % fragments, owners=rejected_owners),
        ]
    )


def _aggregate_claims(messages: pa.Table) -> pa.Table:
    """Subtract rejected claims from each text's claim count.

    Every task that saw a text claimed its exclusive shingles again, so the result is divided by the task count.
    """
    rejected_owners = np.sort(_flatten_blocks(messages["owners"]))
    by_text = messages.filter(messages["claimed"].is_valid()).group_by(
        [*DIGEST_COLUMNS, "n_shingles"], use_threads=False
    )
    totals = by_text.aggregate([("claimed", "sum"), ("claimed", "count")])
    owners, n_claimed, n_tasks = (
        totals[name].to_numpy()
        for name in (DIGEST_COLUMNS[0], "claimed_sum", "claimed_count")
    )
    n_rejected = np.searchsorted(rejected_owners, owners, "right") - np.searchsorted(
        rejected_owners, owners
    )
    return totals.select([*DIGEST_COLUMNS, "n_shingles"]).append_column(
        "n_own", pa.array((n_claimed - n_rejected) // n_tasks)
    )


def _flatten_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    return blocks.combine_chunks().flatten().to_numpy()


def _build_block_messages(
    fragment_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one message per run of equal ``fragment_ids``, packing the run's column values into lists."""
    offsets = np.append(
        np.flatnonzero(mark_run_starts(fragment_ids)), len(fragment_ids)
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return _build_message_batch(fragment_ids[offsets[:-1]], **list_columns)


def _build_message_batch(
    fragment_ids: np.ndarray, **columns: Sequence
) -> pa.RecordBatch:
    """Build a batch of messages for the given fragments, filling omitted columns with nulls."""
    value_columns = [
        columns.get(field.name, pa.nulls(len(fragment_ids), field.type))
        for field in list(_MESSAGE_SCHEMA)[1:]
    ]
    return pa.record_batch([fragment_ids, *value_columns], schema=_MESSAGE_SCHEMA)
