"""Load and validate rule files. Any validation error rejects the entire file, because a rule that
silently never fires would cause a site to be reported as safe."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import timedelta
from pathlib import Path
from typing import Any

import yaml

from sitewarden.rules.model import (
    DEFAULT_ANCHOR,
    DEFAULT_TOLERANCE,
    Area,
    GlobalRule,
    LocalRule,
    Pose,
    SiteRules,
)

# Portuguese key aliases used by rule files written for the cameras.
KEY_ALIASES = {
    "regras": "rules",
    "regras_globais": "rules",
    "nome": "name",
    "prioridade": "priority",
    "condicoes": "conditions",
    "ROI_rule": "area",
    "pose_rule": "pose",
    "ponto_a": "point_a",
    "ponto_b": "point_b",
}

_RULE_KEYS = ("name", "label", "priority", "conditions")
_CONDITION_KEYS = ("label_type", "confidence_min", "area", "pose")
# Output and intermediate column names that label columns must not collide with.
_RESERVED_NAMES = """seq site_id device_id ts arrival_ts frame_id roi_id box_no run_seq block matches step revision removed
                  minute_ts n_detections n_people last_step""".split()


class RuleFileError(ValueError):
    """Raised when a rule file is malformed."""


def shipped_file(name: str) -> str:
    """Return the path of a rule file bundled with the library."""
    return str(Path(__file__).with_name(name))


def load_local_rules(path: str | None = None) -> tuple[LocalRule, ...]:
    """Load per-camera rules from ``path`` or the bundled file, keeping the last rule for each label."""
    rules = [
        _parse_local_rule(entry)
        for entry in _load_rule_entries(path, "local_rules.yaml")
    ]
    rules_by_label = {rule.label: rule for rule in rules}
    if len({rule.column for rule in rules}) < len(rules_by_label):
        raise RuleFileError(
            "two labels differ only in case, so they would share a column"
        )
    return tuple(rules_by_label.values())


def load_global_rules(path: str | None = None) -> tuple[GlobalRule, ...]:
    """Load cross-camera rules from ``path`` or the bundled file."""
    return tuple(
        _parse_global_rule(entry)
        for entry in _load_rule_entries(path, "global_rules.yaml")
    )


def load_site_rules(
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    peers: Sequence[str] | None = None,
) -> SiteRules:
    """Load both rule files. ``peers`` defaults to the non-anchor cameras referenced by the global rules."""
    global_rules = load_global_rules(global_rules_file)
    if peers is None:
        peers = sorted(
            {device for rule in global_rules for device in rule.needs} - {anchor}
        )
    return SiteRules(
        load_local_rules(local_rules_file),
        global_rules,
        anchor,
        tuple(peers),
        tolerance,
    )


def _load_rule_entries(path: str | None, default_filename: str) -> list[dict[str, Any]]:
    rules_path = Path(path or shipped_file(default_filename))
    try:
        document = yaml.safe_load(rules_path.read_text(encoding="utf-8"))
    except yaml.YAMLError as error:
        raise RuleFileError(f"{rules_path} is not valid YAML: {error}") from error
    entries = _fields(document, ("rules",), str(rules_path)).get("rules")
    if not isinstance(entries, list) or not entries:
        raise RuleFileError(f"{rules_path} has no list of rules")
    return [
        _fields(entry, _RULE_KEYS, f"rule {rule_no} of {rules_path}")
        for rule_no, entry in enumerate(entries, 1)
    ]


def _parse_local_rule(entry: dict[str, Any]) -> LocalRule:
    label = _require_text(entry.get("label"), "a rule's label")
    if label.lower() in _RESERVED_NAMES or label.startswith("_"):
        raise RuleFileError(f"{label} cannot be a label: the name is reserved")
    conditions = _fields(
        entry.get("conditions"), _CONDITION_KEYS, f"the conditions of {label}"
    )
    parsers = {
        "label_type": _require_text,
        "confidence_min": _number,
        "area": _parse_area,
        "pose": _parse_pose,
    }
    return LocalRule(
        label,
        **{
            key: parsers[key](value, f"{key} of {label}")
            for key, value in conditions.items()
        },
    )


def _parse_global_rule(entry: dict[str, Any]) -> GlobalRule:
    name = _require_text(entry.get("name"), "a rule's name")
    conditions = entry.get("conditions")
    if not isinstance(conditions, dict) or any(
        value not in (0, 1, None) for value in conditions.values()
    ):
        raise RuleFileError(
            f"the conditions of {name} must map cameras to 0, 1 or null"
        )
    return GlobalRule(
        name,
        _require_text(entry.get("label"), f"the label of {name}"),
        _require_integer(entry.get("priority"), f"the priority of {name}"),
        {
            str(device): None if value is None else int(value)
            for device, value in conditions.items()
        },
    )


def _parse_area(value: Any, what: str) -> Area:
    bounds = _fields(value, Area._fields, what)
    return Area(*[_number(bounds.get(key), f"{key} in {what}") for key in Area._fields])


def _parse_pose(value: Any, what: str) -> Pose:
    fields = _fields(value, Pose._fields, what)
    keypoints = [
        _require_integer(fields.get(key), f"{key} in {what}")
        for key in ("point_a", "point_b")
    ]
    if min(keypoints) < 0:
        raise RuleFileError(f"{what} names a negative keypoint")
    return Pose(*keypoints, _number(fields.get("max_dist"), f"max_dist in {what}"))


def _fields(value: Any, allowed_keys: Collection[str], what: str) -> dict[str, Any]:
    if not isinstance(value, dict):
        raise RuleFileError(f"{what} must be a mapping")
    fields = {KEY_ALIASES.get(key, key): item for key, item in value.items()}
    unknown_keys = [key for key in fields if key not in allowed_keys]
    if unknown_keys:
        raise RuleFileError(f"unknown keys {unknown_keys} in {what}")
    return fields


def _require_text(value: Any, what: str) -> str:
    if not isinstance(value, str) or not value:
        raise RuleFileError(f"{what} must be text, not {value!r}")
    return value


def _require_integer(value: Any, what: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise RuleFileError(f"{what} must be a whole number, not {value!r}")
    return value


def _number(value: Any, what: str) -> float:
    if (
        isinstance(value, bool)
        or not isinstance(value, int | float)
        or math.isnan(value)
    ):
        raise RuleFileError(f"{what} must be a number, not {value!r}")
    return float(value)
