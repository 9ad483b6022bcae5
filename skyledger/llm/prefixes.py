"""Prefix-filter signatures built from token combinations (based on the k-wise signatures of Wang et al., 2016).

Tokens are sorted by document frequency and bucketed into frequency classes. A rare token is a signature by itself.
Frequent tokens are not selective on their own, so class ``k`` contributes combinations of ``k`` tokens. Combinations
are formed within groups, which keeps the signature count linear in the set size.

If two prefixes share no signature, the one that ends earlier has at most ``k - 1`` tokens per group in the other set,
and its remaining tokens are mismatches. A prefix is therefore extended until that mismatch count exceeds what the
similarity threshold allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from skyledger.llm.arrays import run_start_mask, mix64


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix signature scheme for a Jaccard threshold of ``percent``.

    Tokens whose document frequency exceeds the n-th class limit are combined n + 1 at a time.
    """

    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
        return -(-size * self.percent // 100)

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return signature hashes such that any two sets meeting the threshold share at least one.

        Tokens that occur in only one set need no signature.
        """
        order = np.lexsort((tokens, frequencies))
        tokens, frequencies = tokens[order], frequencies[order]
        # A pair uses the grouping of its smaller set, so cover every size class that the smaller set could be in.
        size_classes = range(
            self.least_overlap(len(tokens)).bit_length(), len(tokens).bit_length() + 1
        )
        group_counts = {
            self._groups_per_class(1 << (size_class - 1)) for size_class in size_classes
        }
        return np.unique(
            np.concatenate(
                [self._combine(tokens, frequencies, count) for count in group_counts]
            )
        )

    def _groups_per_class(self, size: int) -> int:
        """Choose a group count that gives each group a few prefix tokens, capped so a long enough prefix exists."""
        min_overlap = self.least_overlap(size)
        max_undetected_per_group = sum(range(len(self.class_limits) + 1))
        return min(
            max(1, (size - min_overlap) // 2),
            (min_overlap - 1) // max(1, max_undetected_per_group),
        )

    def _combine(
        self, tokens: np.ndarray, frequencies: np.ndarray, groups_per_class: int
    ) -> np.ndarray:
        limits = self.class_limits if groups_per_class else ()
        arities = 1 + np.searchsorted(limits, frequencies)
        groups = arities * groups_per_class + (
            tokens % max(1, groups_per_class)
        ).astype(np.int64)
        group_order = np.argsort(groups, kind="stable")
        ranks = np.empty_like(groups)
        ranks[group_order] = np.arange(1, len(groups) + 1) - np.searchsorted(
            groups[group_order], groups[group_order]
        )
        max_mismatches = len(tokens) - self.least_overlap(len(tokens))
        prefix_end = np.searchsorted(np.cumsum(ranks >= arities), max_mismatches + 1)

        prefix = group_order[
            (group_order <= prefix_end) & (frequencies[group_order] > 1)
        ]
        signatures = [tokens[prefix[arities[prefix] == 1]]]
        frequent_idx = prefix[arities[prefix] > 1]
        starts = np.flatnonzero(run_start_mask(groups[frequent_idx]))
        sizes = np.diff(starts, append=len(frequent_idx))
        group_arities = arities[frequent_idx[starts]]
        for size, arity in set(zip(sizes.tolist(), group_arities.tolist())):
            offsets = np.array(
                list(combinations(range(size), arity)), np.int64
            ).reshape(-1, arity)
            batch_starts = starts[(sizes == size) & (group_arities == arity)]
            signatures.append(
                mix64(
                    tokens[frequent_idx[batch_starts[:, None, None] + offsets]]
                    .sum(axis=2)
                    .ravel()
                )
            )
        return np.concatenate(signatures)
