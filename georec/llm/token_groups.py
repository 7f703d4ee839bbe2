"""Bounded groups of similar token sets, each stored as a token union and one bitmap per member."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from georec.operators.arrays import flatten_lists, parent_indices

GROUP_SCHEMA = "group long, tokens array<long>, nodes array<long>, bits binary"
EDGE_SCHEMA = "source long, target long, common long, either long"


class TokenGroup:
    """Bitmap index for Jaccard similarity search that skips the scan when no member can match."""

    def __init__(self, union: np.ndarray, nodes: np.ndarray, bits: bytes) -> None:
        self.union, self.nodes = union, nodes
        self.bits = np.frombuffer(bits, np.uint8).reshape(len(nodes), -1)
        self.sizes = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)

    def similar_members(self, tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return (index, intersection size, union size) for each member meeting ``threshold``."""

        def meets_threshold(overlap: np.ndarray, member_size: np.ndarray) -> np.ndarray:
            union_size = len(tokens) + member_size - overlap
            return overlap * threshold.denominator >= union_size * threshold.numerator

        columns = np.searchsorted(self.union, tokens).clip(max=len(self.union) - 1)
        columns = columns[self.union[columns] == tokens]
        # The query's overlap with the union is an upper bound on its overlap with any member.
        if not meets_threshold(len(columns), max(len(columns), self.sizes.min())):
            return np.empty((0, 3), np.int64)

        query_mask = np.zeros(len(self.union), bool)
        query_mask[columns] = True
        overlap = np.bitwise_count(self.bits & np.packbits(query_mask)).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.stack(
            [np.arange(len(overlap)), overlap, len(tokens) + self.sizes - overlap], 1
        )
        return candidates[meets_threshold(overlap, self.sizes)]


def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode rows of a ``group`` and its ``members`` (node, tokens) as ``GROUP_SCHEMA`` rows."""
    for batch in batches:
        unions, nodes, bitmaps = [], [], []
        for members in batch["members"]:
            token_sets = members.values.field("tokens")
            union, columns = np.unique(flatten_lists(token_sets), return_inverse=True)
            membership = np.zeros((len(token_sets), len(union)), bool)
            membership[parent_indices(token_sets), columns] = True
            unions.append(union)
            nodes.append(members.values.field("node").to_numpy())
            bitmaps.append(np.packbits(membership, axis=1).tobytes())
        yield pa.record_batch(
            {
                "group": batch["group"],
                "tokens": pa.array(unions, pa.list_(pa.int64())),
                "nodes": pa.array(nodes, pa.list_(pa.int64())),
                "bits": pa.array(bitmaps, pa.binary()),
            }
        )


def query_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Match each query against its group and yield similar pairs as ``EDGE_SCHEMA`` rows.

    Each group's row must precede its query rows. With ``spanning``, a query gets at most one edge
    to each set of members that are already connected.
    """
    for batch in batches:
        edges = [np.empty((0, 4), np.int64)]
        rows = zip(
            *(batch[name] for name in ("node", "tokens", "nodes", "bits")), strict=True
        )
        for node, tokens, nodes, bits in rows:
            if bits.is_valid:
                group = TokenGroup(
                    tokens.values.to_numpy(), nodes.values.to_numpy(), bits.as_py()
                )
                component_ids = np.arange(len(group.nodes))
                continue
            matches = group.similar_members(tokens.values.to_numpy(), threshold)
            if spanning and len(matches):
                matched_components, first_indices = np.unique(
                    component_ids[matches[:, 0]], return_index=True
                )
                component_ids[np.isin(component_ids, matched_components)] = (
                    matched_components[0]
                )
                matches = matches[first_indices]
            sources = np.full(len(matches), node.as_py())
            targets = group.nodes[matches[:, 0]]
            edges.append(
                np.column_stack([sources, targets, matches[:, 1:]])[sources != targets]
            )
        columns = list(np.concatenate(edges).T)
        yield pa.record_batch(columns, ["source", "target", "common", "either"])
