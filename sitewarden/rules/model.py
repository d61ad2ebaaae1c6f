"""Data model for safety rules. The operators compile these into column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

# The default status when no rule matches, and the priority value at or above which a rule is disabled.
SAFE = "SAFE"
NEVER_WINS = 999

# The reference camera whose timestamps are reported, and the maximum time gap when matching other cameras to it.
DEFAULT_ANCHOR = "cam1"
DEFAULT_TOLERANCE = timedelta(milliseconds=500)


class Area(NamedTuple):
    """A rectangular region of interest that must contain the centre of a bounding box."""

    x1: float
    x2: float
    y1: float
    y2: float


class Pose(NamedTuple):
    """Two keypoints and the maximum allowed distance between them."""

    point_a: int
    point_b: int
    max_dist: float


@dataclass(frozen=True)
class LocalRule:
    """A per-camera rule that assigns ``label`` to detections meeting every configured condition."""

    label: str
    label_type: str | None = None
    confidence_min: float | None = None
    area: Area | None = None
    pose: Pose | None = None

    @property
    def column(self) -> str:
        """The name of the rule's 0/1 column."""
        return self.label.lower()


@dataclass(frozen=True)
class GlobalRule:
    """A cross-camera rule that sets the site status to ``name`` if ``label`` has the required value on each camera.

    In ``needs``, None matches either 0 or 1, but the camera must still be one of the fused cameras.
    """

    name: str
    label: str
    priority: int
    needs: Mapping[str, int | None]


@dataclass(frozen=True)
class SiteRules:
    """Configuration for computing a site's status: local rules, global rules and camera alignment settings."""

    local_rules: tuple[LocalRule, ...]
    global_rules: tuple[GlobalRule, ...]
    anchor: str
    peers: tuple[str, ...]
    tolerance: timedelta = DEFAULT_TOLERANCE

    def __post_init__(self) -> None:
        if len(set(self.devices)) < len(self.devices):
            raise ValueError(
                f"anchor and peers must be different cameras, not {self.devices}"
            )
        if self.tolerance < timedelta(0):
            raise ValueError("the tolerance must not be negative")

    @property
    def devices(self) -> tuple[str, ...]:
        """The device IDs of the fused cameras, anchor first."""
        return (self.anchor, *self.peers)

    @property
    def labels(self) -> list[str]:
        """The names of the 0/1 columns in a labelled row."""
        return [rule.column for rule in self.local_rules]

    @property
    def fused_labels(self) -> list[str]:
        """The names of the 0/1 columns in a fused row, one per camera and label."""
        return [f"{label}_{device}" for device in self.devices for label in self.labels]
