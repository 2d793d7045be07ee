"""Study settings shared by every job.

The defaults describe the study: two communities compared on the links both discussed,
with the moderation bot's comments left out and a fixed study window. Every job takes a
``Study`` so that another pair of communities, window or seed is a parameter, not an edit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Study:
    # The two communities, exactly as the forum spells them (case-sensitive).
    community_a: str = "harbor"
    community_b: str = "HarborPolitics"
    # Ordered, case-sensitive substring replacements that give the display names.
    relabel_pairs: tuple[tuple[str, str], ...] = (
        ("harbor", "c/Harbor"),
        ("HarborPolitics", "c/HarborPolitics"),
    )
    # Authors whose comments are moderation boiler-plate.
    excluded_authors: tuple[str, ...] = ("AutoModerator",)
    # Text the forum shows in place of a comment a moderator removed.
    removed_marker: str = "[removed]"
    deleted_marker: str = "[deleted]"
    # Study window for comments, by UTC day; both bounds are exclusive.
    day_after: dt.date = dt.date(2014, 12, 31)
    day_before: dt.date = dt.date(2020, 10, 1)
    # Study window for posts, in epoch seconds; both bounds are exclusive.
    post_after: int = 1420070400
    post_before: int = 1601424000
    # Seed of every repeatable random choice (sample, split, folds).
    seed: int = 9330
    # Smoothing widths.
    rolling_days: int = 7
    rolling_rows: int = 7
    # Keyword and feature sizes.
    top_terms_k: int = 50
    vocabulary_size: int = 1500
    min_term_length: int = 2
    collocation_threshold: float = 30.0
    sample_size: int = 1_500_000
    test_fraction: float = 0.25
    n_folds: int = 5
    final_c: float = 0.1
    grid_cs: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0)
    # Deepest reply level a comment tree may have before ingestion fails.
    max_reply_depth: int = 200
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def label_a(self) -> str:
        return relabel_value(self.community_a, self.relabel_pairs)

    @property
    def label_b(self) -> str:
        return relabel_value(self.community_b, self.relabel_pairs)

    @property
    def communities(self) -> tuple[str, str]:
        return (self.community_a, self.community_b)


def relabel_value(value: str, pairs: tuple[tuple[str, str], ...]) -> str:
    """Apply the ordered replacements to one Python string (for labels known up front)."""
    for old, new in pairs:
        value = value.replace(old, new)
    return value


DEFAULT = Study()
