"""Safety rule data model and YAML loaders."""

from sitewarden.rules.files import (
    RuleFileError,
    load_global_rules,
    load_local_rules,
    load_site_rules,
    shipped_file,
)
from sitewarden.rules.model import (
    DEFAULT_ANCHOR,
    DEFAULT_TOLERANCE,
    NEVER_WINS,
    SAFE,
    Area,
    GlobalRule,
    LocalRule,
    Pose,
    SiteRules,
)

__all__ = [
    "DEFAULT_ANCHOR",
    "DEFAULT_TOLERANCE",
    "NEVER_WINS",
    "SAFE",
    "Area",
    "GlobalRule",
    "LocalRule",
    "Pose",
    "RuleFileError",
    "SiteRules",
    "load_global_rules",
    "load_local_rules",
    "load_site_rules",
    "shipped_file",
]
