"""Tests for rule file parsing and for edge cases in rule conditions and status selection."""

import pytest
from pyspark.sql import functions as F

from sitewarden.operators.fusion import winning_rule_attribute
from sitewarden.operators.labels import apply_rules
from sitewarden.rules import (
    Area,
    GlobalRule,
    LocalRule,
    Pose,
    RuleFileError,
    SiteRules,
    load_global_rules,
    load_local_rules,
    load_site_rules,
)

NAN = float("nan")


@pytest.fixture
def rule_file(tmp_path):
    def write(text):
        (tmp_path / "rules.yaml").write_text(text, encoding="utf-8")
        return str(tmp_path / "rules.yaml")

    return write


def test_default_rules_fuse_three_cameras():
    rules = load_site_rules()
    assert rules.devices == ("cam1", "cam2", "cam3")
    assert [rule.label for rule in rules.global_rules] == [
        rule.label for rule in rules.local_rules
    ]
    assert load_site_rules(anchor="cam2").peers == ("cam1", "cam3")


def test_parses_portuguese_keys(rule_file):
    local_yaml = """regras:
      - {nome: Teste, label: A, prioridade: 1, condicoes: {
           ROI_rule: {y2: 4, x1: 1, x2: 2, y1: 3}, pose_rule: {ponto_a: 1, ponto_b: 2, max_dist: 9}}}"""
    assert load_local_rules(rule_file(local_yaml)) == (
        LocalRule("A", area=Area(1, 2, 3, 4), pose=Pose(1, 2, 9)),
    )
    global_yaml = "regras_globais: [{nome: Atenção, label: A, prioridade: 2, condicoes: {cam1: 1, cam2: null}}]"
    assert load_global_rules(rule_file(global_yaml)) == (
        GlobalRule("Atenção", "A", 2, {"cam1": 1, "cam2": None}),
    )


def test_duplicate_label_keeps_last_rule(rule_file):
    text = "rules: [{label: A, conditions: {confidence_min: 1}}, {label: A, conditions: {}}]"
    assert load_local_rules(rule_file(text)) == (LocalRule("A"),)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "rules: [",
        "rules: []",
        "other: [{label: A, conditions: {}}]",
        "rules: [A]",
        "rules: [{conditions: {}}]",
        "rules: [{label: A}]",
        "rules: [{label: TS, conditions: {}}]",
        "rules: [{label: A, conditions: {}}, {label: a, conditions: {}}]",
        "rules: [{label: A, conditions: {confidence: 0.5}}]",
        "rules: [{label: A, conditions: {confidence_min: high}}]",
        "rules: [{label: A, conditions: {confidence_min: .nan}}]",
        "rules: [{label: A, conditions: {area: {x1: 0, x2: 1, y1: 0}}}]",
        "rules: [{label: A, conditions: {pose: {point_a: -1, point_b: 2, max_dist: 3}}}]",
    ],
)
def test_rejects_malformed_local_rule_file(rule_file, text):
    with pytest.raises(RuleFileError):
        load_local_rules(rule_file(text))


@pytest.mark.parametrize(
    "text",
    [
        "{}",
        "rules: [{label: A, priority: 1, conditions: {}}]",
        "rules: [{name: N, label: A, conditions: {}}]",
        "rules: [{name: N, label: A, priority: 1, conditions: {cam1: 2}}]",
    ],
)
def test_rejects_malformed_global_rule_file(rule_file, text):
    with pytest.raises(RuleFileError):
        load_global_rules(rule_file(text))


def flags(spark, rule, schema, rows):
    return [
        row[0]
        for row in apply_rules(
            spark.createDataFrame(rows, schema), [rule], keep=[]
        ).collect()
    ]


def test_confidence_threshold_is_inclusive_and_rejects_nan_and_null(spark):
    rows = [(0.5,), (0.4999,), (NAN,), (None,)]
    assert flags(
        spark, LocalRule("A", confidence_min=0.5), "confidence double", rows
    ) == [1, 0, 0, 0]


def test_area_uses_unrounded_box_centre_and_inclusive_bounds(spark):
    rows = [(1490, 90, 1510, 110), (1919, 90, 1922, 110), (1490, None, 1510, 110)]
    rule = LocalRule("A", area=Area(1500, 1920, 100, 1080))
    assert flags(
        spark, rule, "box_x1 int, box_y1 int, box_x2 int, box_y2 int", rows
    ) == [1, 0, 0]


def test_pose_requires_all_keypoints_and_both_endpoints_visible(spark):
    other_keypoints = [[0.0, 0.0, 0.0]] * 15
    poses = [
        [[0.0, 0.0, 0.9], [30.0, 40.0, 0.001], *other_keypoints],
        [[0.0, 0.0, 0.9], [30.0, 40.0, 0.0009], *other_keypoints],
        [[0.0, 0.0, 0.9], [30.0, 40.01, 0.9], *other_keypoints],
        [[0.0, 0.0], [30.0, 40.0, 0.0], *other_keypoints],
        [[0.0, 0.0, 0.9], [30.0, 40.0], *other_keypoints],
        [[0.0, 0.0], [30.0, 40.0], *other_keypoints[1:]],
    ]
    rule = LocalRule("A", pose=Pose(0, 1, 50))
    assert flags(
        spark, rule, "keypoints array<array<double>>", [(pose,) for pose in poses]
    ) == [1, 0, 0, 1, 0, 0]


@pytest.mark.parametrize(
    ("contenders", "winner"),
    [
        (
            [("low", "A", 6, {"cam1": 1}), ("high", "A", 2, {"cam1": 1, "cam2": 0})],
            "high",
        ),
        ([("first", "A", 1, {}), ("second", "A", 1, {})], "first"),
        ([("any", "A", 1, {"cam2": None})], "any"),
        ([("unlabelled", "B", 1, {"cam1": 0})], "unlabelled"),
        (
            [
                ("off", "A", 999, {}),
                ("absent", "A", 1, {"cam9": None}),
                ("unmet", "A", 1, {"cam2": 1}),
            ],
            None,
        ),
    ],
)
def test_status_uses_highest_priority_matching_rule(spark, contenders, winner):
    rules = SiteRules(
        (LocalRule("A"),),
        tuple(GlobalRule(*rule) for rule in contenders),
        "cam1",
        ("cam2",),
    )
    fused_df = spark.range(1).withColumns({"a_cam1": F.lit(1), "a_cam2": F.lit(0)})
    assert fused_df.select(winning_rule_attribute(rules, "name")).first()[0] == winner
