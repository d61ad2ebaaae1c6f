"""Brute-force reference queries for hyperparameter grids, feature scalers and federated training."""

import re
import statistics
from itertools import product

import numpy as np

from tests.brute_force import log
from tests.brute_force.fleet import group_by_node, finite, group_by, is_number

DEFAULT_PARAM_GRID = {
    "min_samples_leaf": [1, 2, 4, 5],
    "n_estimators": [50, 100, 200, 500],
    "max_depth": [10, 20, 50],
}


def get_valid_training_rows(fleet):
    rows = (
        row
        for row in fleet.training_rows
        if row.target_class is not None and len(row.features or []) == 13
    )
    return [row for row in rows if all(map(finite, row.features))]


def fit_scalers(fleet):
    return [
        rows[0].pick(
            "site_id",
            "device_id",
            feature_no=feature_no,
            n_rows=len(rows),
            mean_value=statistics.fmean(values),
            scale=statistics.pstdev(values) or 1.0,
        )
        for rows in group_by_node(get_valid_training_rows(fleet)).values()
        for feature_no, values in enumerate(
            zip(*[row.features for row in rows], strict=True)
        )
    ]


def grid_candidates(fleet):
    result = []
    for node in fleet.nodes:
        entries = [
            entry
            for entry in node.param_grid or []
            if entry and entry["param"] is not None
        ]
        grid = (
            DEFAULT_PARAM_GRID
            if node.param_grid is None
            else {entry["param"]: entry["choices"] or [] for entry in entries}
        )
        param_names = sorted(grid)
        for candidate_no, choices in enumerate(
            product(*[grid[name] for name in param_names])
        ):
            result += [
                node.pick(
                    "site_id",
                    "device_id",
                    candidate_no=candidate_no,
                    param=f"classifier__{name}",
                    param_value=choice,
                )
                for name, choice in zip(param_names, choices, strict=True)
            ]
    return result


def get_neighboring_values(value):
    return [max(1, int(value * 0.8)), int(value), max(1, int(value * 1.2))]


def _get_param_candidates(value):
    if is_number(value) and abs(value) < 1e15:
        return (
            ("integer", sorted(set(get_neighboring_values(value))))
            if isinstance(value, int)
            else ("float", get_neighboring_values(value))
        )
    if isinstance(value, bool) or (
        isinstance(value, str) and re.fullmatch("[0-9]{1,9}", value)
    ):
        return "other", [int(value)]
    return "rejected", None


def adaptive_grid(fleet):
    return [
        message.pick(
            "seq",
            param=param,
            **dict(
                zip(
                    ("value_kind", "candidates"),
                    _get_param_candidates(value),
                    strict=True,
                )
            ),
        )
        for message in log.get_valid_messages(fleet, "train")
        for param, value in message.body.items()
    ]


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def federated_training(fleet):
    scalers = group_by_node(fit_scalers(fleet))
    result = []
    for site_rows in group_by(get_valid_training_rows(fleet), "site_id").values():
        classes, node_datasets = sorted({row.target_class for row in site_rows}), []
        for node_key, rows in group_by_node(site_rows).items():
            means, scales = np.array(
                [(row.mean_value, row.scale) for row in scalers[node_key]]
            ).T
            x = np.array([[*((row.features - means) / scales), 1] for row in rows])
            y = np.array(
                [[row.target_class == label for label in classes] for row in rows]
            )
            node_datasets.append(
                (rows[0].pick("site_id", "device_id", n_rows=len(rows)), x, y)
            )
        global_weights = np.zeros((14, len(classes)))
        for round_no in range(1, 11):
            local_weights = [global_weights] * len(node_datasets)
            for _ in range(3):
                local_weights = [
                    w - 0.5 * x.T @ (_softmax(x @ w) - y) / len(x)
                    for w, (_, x, y) in zip(local_weights, node_datasets, strict=True)
                ]
            global_weights = np.mean(local_weights, axis=0)
            for node_fields, x, y in node_datasets:
                loss = float(-np.log(_softmax(x @ global_weights)[y]).mean())
                result.append(
                    {
                        **node_fields,
                        "round_no": round_no,
                        "loss": loss,
                        "weight_norm": float(np.linalg.norm(global_weights)),
                    }
                )
    return result
