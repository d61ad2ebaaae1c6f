"""Model validation gate: a node accepts an aggregated model only if its score does not regress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import to_epoch_seconds
from sitewarden.functions.columns import NODE_KEYS, holds
from sitewarden.functions.topics import ip_to_address_id, build_envelope
from sitewarden.operators.messages import LOG_ID_COLUMNS
from sitewarden.operators.ordered import (
    Ordering,
    order_by_arrival,
    first_n_per_key,
    get_latest_arrivals,
    preceding,
)
from sitewarden.operators.peers import address, with_quorum
from sitewarden.operators.rounds import update_rejection_reason
from sitewarden.operators.scoring import MODEL_KEYS
from sitewarden.session import materialize

# Scores within this tolerance are treated as equal, so rounding error never rejects an equally good model.
SCORE_TOLERANCE = 1e-9

ACCEPTED = "accepted"
REJECTED = "rejected"
UNSCORED = "unscored"
SENDER_KEY = (*NODE_KEYS, "sender")
# A node's high-water marks per sender: latest arrival time, latest non-stale timestamp and best score.
WATERMARKS_TYPE = "struct<arrival_ts: timestamp, ts: double, score: double>"
_CANDIDATE_COLUMNS = (
    *LOG_ID_COLUMNS,
    "sender",
    "ts",
    "model_id",
    "roster_seq",
    "passes",
    "score",
    "baseline",
)


def get_baselines(nodes: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each node's base model and that model's score, which defaults to 0."""
    base_scores = scores.select(
        "site_id", F.col("model_id").alias("base_model_id"), "map50"
    )
    return nodes.join(base_scores, ["site_id", "base_model_id"], "left").select(
        *NODE_KEYS, "base_model_id", F.coalesce("map50", F.lit(0.0)).alias("baseline")
    )


def build_model_candidates(
    model_updates: DataFrame, scores: DataFrame, rosters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the aggregated models received by known nodes, with their quorum status, score and baseline."""
    return (
        with_quorum(model_updates.where(F.col("kind") == "train"), rosters, nodes)
        .join(get_baselines(nodes, scores), list(NODE_KEYS))
        .join(
            scores.select(*MODEL_KEYS, F.col("map50").alias("score")),
            list(MODEL_KEYS),
            "left",
        )
        .select(*_CANDIDATE_COLUMNS)
    )


def evaluate_candidates(
    candidates: DataFrame, previous_decisions: DataFrame
) -> DataFrame:
    """Add each candidate's ``decision`` and the node's ``best_before`` score, resuming from ``previous_decisions``.

    A rejected score is always below the best, so the best accepted score is simply the maximum score
    validated so far. This reduces the gate to two running maxima.
    """
    all_candidates = materialize(
        candidates.withColumn("is_new", F.lit(True)).unionByName(
            previous_decisions.select(*_CANDIDATE_COLUMNS, F.lit(False).alias("is_new"))
        )
    )
    skip_reason = F.when(~F.col("passes"), "no_quorum").when(
        update_rejection_reason().isNotNull(), "invalid"
    )
    prechecked = (
        preceding(
            all_candidates,
            order_by_arrival("sender"),
            newest=(F.max, F.when(skip_reason.isNull(), F.col("ts"))),
        )
        .withColumn(
            "decision",
            skip_reason.when(F.col("ts") <= F.col("newest"), "stale").when(
                F.isnull("score"), UNSCORED
            ),
        )
        .withColumn("score", F.when(F.isnull("decision"), F.col("score")))
    )
    decision = F.coalesce(
        "decision", F.when(F.col("is_good"), ACCEPTED).otherwise(REJECTED)
    ).alias("decision")
    return (
        with_best_before(prechecked, order_by_arrival())
        .where("is_new")
        .select(*_CANDIDATE_COLUMNS, decision, "best_before")
    )


def with_best_before(candidates: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``best_before`` (the maximum of ``baseline`` and earlier scores) and ``is_good`` (the score reaches it)."""
    with_running_max = preceding(
        materialize(candidates), ordering, best_before=(F.max, F.col("score"))
    )
    meets_threshold = holds(F.col("score") >= F.col("best_before") - SCORE_TOLERANCE)
    best_score = F.greatest("baseline", "best_before", F.lit(0.0))
    return with_running_max.withColumn("best_before", best_score).withColumn(
        "is_good", meets_threshold
    )


def compact_decisions(decisions: DataFrame) -> DataFrame:
    """Keep only the decisions that later ones depend on: each sender's latest non-stale model and each node's best."""
    fresh = decisions.where(F.col("decision").isin(ACCEPTED, REJECTED, UNSCORED))
    best = first_n_per_key(
        decisions.where(F.col("decision") == ACCEPTED),
        NODE_KEYS,
        F.desc("score"),
        "seq",
    )
    return get_latest_arrivals(fresh, list(SENDER_KEY)).unionByName(best).distinct()


def advance_watermarks(
    previous_watermarks: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the updated ``marks`` and the previous ``earlier_marks``, only for the senders in ``decisions``."""
    fresh_ts = F.when(
        F.col("decision").isin(ACCEPTED, REJECTED, UNSCORED), F.col("ts")
    ).alias("ts")
    updates = decisions.select(
        *SENDER_KEY, F.struct("arrival_ts", fresh_ts, "score").alias("marks"), "seq"
    )
    max_watermarks = F.struct(
        *[
            F.max(F.col("marks")[name]).alias(name)
            for name in ("arrival_ts", "ts", "score")
        ]
    )
    return (
        updates.unionByName(
            previous_watermarks.withColumn("earlier_marks", F.col("marks")),
            allowMissingColumns=True,
        )
        .groupBy(*SENDER_KEY)
        .agg(
            max_watermarks.alias("marks"),
            F.max("earlier_marks").alias("earlier_marks"),
            F.count("seq").alias("n_new"),
        )
        .where(F.col("n_new") > 0)
        .drop("n_new")
    )


def watermarks_to_decisions(watermarks: DataFrame) -> DataFrame:
    """Convert watermarks to synthetic previous decisions for ``evaluate_candidates``.

    Each sender gets one row that sorts before all new candidates and reproduces its ``marks`` exactly.
    """
    placeholders = {
        "seq": -(2**63),
        "model_id": "",
        "passes": True,
        "roster_seq": None,
        "baseline": None,
    }
    fresh = watermarks.select(*SENDER_KEY, "marks.*").where(F.col("ts").isNotNull())
    return fresh.withColumns(
        {name: F.lit(value) for name, value in placeholders.items()}
    )


def republish_accepted_models(
    decisions: DataFrame, rosters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build the addressed ``agg`` messages that send each accepted model back to the aggregators."""
    accepted = decisions.where(F.col("decision") == ACCEPTED).select(
        *LOG_ID_COLUMNS, "model_id", "roster_seq"
    )
    with_peers = accepted.join(
        rosters.select(F.col("seq").alias("roster_seq"), "peers"), "roster_seq", "left"
    )
    payload = build_envelope(
        ip_to_address_id("ip"),
        to_epoch_seconds("arrival_ts"),
        weights=F.col("model_id"),
    )
    return address(with_peers, "agg", nodes).select(
        "seq",
        "copy_no",
        *NODE_KEYS,
        "arrival_ts",
        "model_id",
        "target_ip",
        "topic",
        payload.alias("payload"),
    )


def build_registry_entries(baselines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the model each node should run: its latest accepted model, falling back to its base model."""
    is_accepted = F.col("decision") == ACCEPTED
    history = decisions.groupBy(*NODE_KEYS).agg(
        F.max(
            F.when(is_accepted, F.struct("arrival_ts", "seq", "model_id", "score"))
        ).alias("last"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(F.col("decision") == REJECTED).alias("n_rejected"),
    )
    return (
        baselines.join(history, list(NODE_KEYS), "left")
        .fillna(0, ["n_accepted", "n_rejected"])
        .select(
            *NODE_KEYS,
            F.coalesce("last.model_id", "base_model_id").alias("model_id"),
            F.coalesce("last.score", "baseline").alias("score"),
            F.col("last.seq").alias("accepted_seq"),
            "baseline",
            "n_accepted",
            "n_rejected",
        )
        .where(F.col("model_id").isNotNull())
    )
