"""Exact token counts that update incrementally after edits, without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across their boundaries,
so token counts are additive over runs of pre-tokens. Each document stores a segment tree whose leaves
are such runs and whose nodes hold character and token sums.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from hostlens.llm.arrays import encode_utf8
from hostlens.llm.frames import pack_row, unpack_row, with_batch_metrics
from hostlens.plans.joins import join_aggregated

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex used by GPT-2 style tokenizers.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches two adjacent characters that always have a pre-token boundary between them, regardless of context.
_SAFE_SPLIT_PATTERN = re.compile(r"\S[ \t\r\n]|[^\W_][,.;:!?/、。，]")
_LARGE_LEAF_THRESHOLD = 100_000
_TREE_SCHEMA = "n_tokens bigint, char_sums array<int>, token_sums array<int>"

Edit = tuple[int, int, str]


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and the second half of each list holds the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from ``(character count, token count)`` leaves."""
        capacity = 1 << (len(leaves) - 1).bit_length()
        columns = [
            [0] * capacity + list(counts) + [0] * (capacity - len(leaves))
            for counts in zip(*leaves)
        ]
        for sums in columns:
            for node in range(capacity - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(*columns)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text's bounds."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, changes: Sequence[tuple[range, list[tuple[int, int]]]]) -> None:
        """Replace each range of leaves with new leaves and update the ancestor sums.

        If a range is too small for its new leaves, the tree is rebuilt from the leaf counts.
        """
        if any(len(leaves) > len(leaf_range) for leaf_range, leaves in changes):
            nodes = list(zip(self.chars, self.tokens))
            for leaf_range, leaves in reversed(changes):
                nodes[leaf_range.start : leaf_range.stop] = leaves
            rebuilt = SegmentTree.over(
                [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for leaf_range, leaves in changes:
            for node, (chars, tokens) in zip(
                leaf_range, leaves + [(0, 0)] * len(leaf_range)
            ):
                char_delta = chars - self.chars[node]
                token_delta = tokens - self.tokens[node]
                while node:
                    self.chars[node] += char_delta
                    self.tokens[node] += token_delta
                    node //= 2


class TokenCounter:
    """Count tokens using a ``.tiktoken`` rank file, loaded by default from the ``TOKENIZER_DIR`` directory.

    Leaves hold at least ``leaf_chars`` characters. Smaller leaves make edits cheaper but trees larger.
    Special token strings are treated as ordinary text.
    """

    def __init__(
        self, vocabulary: str | os.PathLike | None = None, leaf_chars: int = 128
    ):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        self._texts = tiktoken.Encoding(
            path.name,
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._pieces = tiktoken.Encoding(
            path.name, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._leaf_chars = max(1, leaf_chars)

    def index(self, documents_df: DataFrame) -> DataFrame:
        """Add ``n_tokens`` for each ``text``, plus its segment tree as ``char_sums`` and ``token_sums``.

        Null and empty texts have zero tokens. Nulls in other columns and duplicate rows get no special
        handling, and empty input gives empty output. Existing columns with these names are overwritten.
        """

        def build_trees(batch: pa.Array) -> dict:
            texts = (text.decode(errors="replace") for text in encode_utf8(batch))
            return _trees_to_columns(
                [SegmentTree.over(self._leaves(text)) for text in texts]
            )

        return with_batch_metrics(documents_df, ["text"], _TREE_SCHEMA, build_trees)

    def apply_edits(self, indexed_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        """Update the ``text``, ``n_tokens`` and tree of indexed documents. The result can be edited again.

        Each edit has a ``doc_id`` and replaces the code points in ``[start, end)`` of the current text
        with ``replacement`` (null deletes them). Only leaves that overlap the edit or contain the
        character on either side of it are re-encoded. ``n_reencoded`` counts the re-encoded characters
        and ``n_applied`` the applied edits.

        ``n_refused`` counts edits that have a null position, are out of bounds or overlap an edit that
        starts earlier. Among edits with the same start, including duplicates, only the first by end and
        replacement is applied. A null text is treated as empty if edited and otherwise stays null.
        Rows with the same ID receive the same edits; a null or unknown ID matches nothing.
        """
        is_valid = col("start").between(0, col("end"))
        edit = struct(
            "start", "end", coalesce("replacement", lit("")).alias("replacement")
        )
        doc_edits_df = (
            edits_df.groupBy("doc_id", "start")
            .agg(F.min(when(is_valid, edit)).alias("edit"), count("*").alias("n_asked"))
            .groupBy("doc_id")
            .agg(
                sort_array(collect_list("edit")).alias("edits"),
                F.sum("n_asked").alias("n_asked"),
            )
        )
        joined_df = join_aggregated(
            indexed_df.select("doc_id", pack_row(indexed_df)),
            doc_edits_df,
            ["doc_id"],
            "left",
        )
        input_columns = ["row.text", "row.char_sums", "row.token_sums", "edits"]
        output_schema = (
            f"text string, {_TREE_SCHEMA}, n_reencoded bigint, n_applied bigint"
        )
        edited_df = with_batch_metrics(
            joined_df, input_columns, output_schema, self._edit_batch
        ).withColumns(
            {
                "row": col("row").withField("text", coalesce("text", "row.text")),
                "n_refused": coalesce("n_asked", lit(0)) - col("n_applied"),
            }
        )
        return unpack_row(
            edited_df,
            "n_tokens",
            "char_sums",
            "token_sums",
            "n_reencoded",
            "n_applied",
            "n_refused",
        )

    def _edit_batch(
        self,
        texts: pa.Array,
        char_sums: pa.Array,
        token_sums: pa.Array,
        edit_lists: pa.Array,
    ) -> dict:
        trees = [
            SegmentTree(*sums)
            for sums in zip(char_sums.to_pylist(), token_sums.to_pylist())
        ]
        results = []
        for text, tree, requested_edits in zip(
            encode_utf8(texts), trees, edit_lists.to_pylist()
        ):
            edits = list(_iter_valid_edits(requested_edits or (), tree.chars[1]))
            edited_text, n_reencoded = (
                self._edit(text.decode(errors="replace"), tree, edits)
                if edits
                else (None, 0)
            )
            results.append((edited_text, n_reencoded, len(edits)))
        return _trees_to_columns(trees) | dict(
            zip(("text", "n_reencoded", "n_applied"), zip(*results))
        )

    def _edit(
        self, text: str, tree: SegmentTree, edits: Sequence[Edit]
    ) -> tuple[str, int]:
        """Update the tree in place and return the edited text and the number of re-encoded characters."""
        regions = []
        for edit in edits:
            (first_leaf, offset), (last_leaf, _) = tree.locate(
                edit[0] - 1
            ), tree.locate(edit[1])
            region_edits = []
            if regions and first_leaf in regions[-1][0]:
                leaf_range, offset, region_edits = regions.pop()
                first_leaf = leaf_range.start
            region_edits.append(edit)
            regions.append((range(first_leaf, last_leaf + 1), offset, region_edits))
        changes = [
            (
                leaf_range,
                self._leaves(
                    _splice_edits(
                        text,
                        region_edits,
                        offset,
                        offset + sum(tree.chars[leaf_range.start : leaf_range.stop]),
                    )
                ),
            )
            for leaf_range, offset, region_edits in regions
        ]
        tree.replace(changes)
        return _splice_edits(text, edits, 0, len(text)), sum(
            chars for _, leaves in changes for chars, _ in leaves
        )

    def _leaves(self, text: str) -> list[tuple[int, int]]:
        """Split text at safe pre-token boundaries and return the character and token counts of each chunk."""
        min_chars, boundaries = self._leaf_chars, [0]
        while match := _SAFE_SPLIT_PATTERN.search(
            text, boundaries[-1] + min_chars - 1, len(text) - min_chars + 1
        ):
            boundaries.append(match.start() + 1)
        return [
            (end - start, self._count(text[start:end]))
            for start, end in zip(boundaries, [*boundaries[1:], len(text)])
        ]

    def _count(self, leaf: str) -> int:
        if len(leaf) < _LARGE_LEAF_THRESHOLD:
            return len(self._texts.encode_ordinary(leaf))
        # tiktoken's regex engine overflows its stack on a pre-token of a million characters.
        return sum(
            len(self._pieces.encode_ordinary(pretoken))
            for pretoken in regex.findall(PRETOKENIZER_PATTERN, leaf)
        )


def _iter_valid_edits(edits: Sequence[dict], text_length: int) -> Iterator[Edit]:
    prev_end = 0
    for edit in edits:
        if prev_end <= edit["start"] and edit["end"] <= text_length:
            prev_end = edit["end"]
            yield edit["start"], edit["end"], edit["replacement"]


def _splice_edits(text: str, edits: Sequence[Edit], offset: int, stop: int) -> str:
    """Return ``text[offset:stop]`` with the edits applied. Edits must be sorted and within that range."""
    parts = []
    for start, end, replacement in edits:
        parts += text[offset:start], replacement
        offset = end
    return "".join(parts) + text[offset:stop]


def _trees_to_columns(trees: Sequence[SegmentTree]) -> dict:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
