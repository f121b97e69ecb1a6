"""Manual match overrides: validation, upserts, rekeying and chain resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, struct, unix_micros, when

from namesake.operators.keys import Stopwords
from namesake.operators.maintenance import Constraints, with_violations
from namesake.plans.graph import find_chain_ends
from namesake.plans.joins import balanced_join
from namesake.plans.staging import materialize, stage

# The override table's primary key, required columns and maximum lengths in characters.
OVERRIDE_CONSTRAINTS = Constraints(
    key="source_key",
    required={"source_key": "null_key", "source_name": "null_name"},
    widths={
        "source_key": 4000,
        "source_name": 4000,
        "registry_id": 200,
        "registry_name": 4000,
        "note": 4000,
    },
)


def find_constraint_violations(requests: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one row per override request and violated constraint."""
    return with_violations(requests, overrides, OVERRIDE_CONSTRAINTS).selectExpr(
        "request_id", "explode(violations) AS violation", "source_key"
    )


def overrides_from_verdicts(
    labels: DataFrame, overrides: DataFrame, stopwords: Stopwords
) -> DataFrame:
    """Build override upserts from confirmed matches; `outcome` is `inserted` or `replaced`.

    Takes the latest verdict per key and company, then the latest confirmation per key. An existing
    override is replaced only if it is unlocked and older than that confirmation.
    """
    complete_labels = labels.dropna(subset=["is_match", "registry_name"])
    verdict = struct(
        "reviewed_at", "label_id", "is_match", "source_name", "registry_name"
    )
    latest_confirmed = (
        stopwords.with_key(complete_labels, "source_name", "source_key")
        .dropna(subset="source_key")
        .groupBy("source_key", "registry_name")
        .agg(F.max(verdict).alias("verdict"))
        .filter("verdict.is_match")
        .groupBy("source_key")
        .agg(F.max("verdict").alias("verdict"))
    )
    return (
        latest_confirmed.join(
            overrides.select("source_key", "locked", "updated_at"), "source_key", "left"
        )
        .filter("locked IS NULL OR (NOT locked AND updated_at < verdict.reviewed_at)")
        .selectExpr(
            "source_key",
            "verdict.source_name",
            "verdict.registry_name",
            "IF(locked IS NULL, 'inserted', 'replaced') AS outcome",
            "true AS locked",
            "verdict.reviewed_at AS updated_at",
        )
    )


def with_fresh_keys(overrides: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Recompute each override's key as `new_key` and add the `outcome` of rekeying it.

    Key collisions are resolved by preferring locked overrides, then the latest, then the lowest old
    key. The selected override is `kept` or `rekeyed` and the others are `superseded`. A name whose
    new key is null gets `no_key`.
    """
    keyed = materialize(stopwords.with_key(overrides, "source_name", "new_key"))
    precedence = struct(~col("locked"), -unix_micros("updated_at"), "source_key")
    preferred_overrides = keyed.groupBy("new_key").agg(
        min_by("source_key", precedence).alias("winner")
    )
    outcome = (
        when(isnull("new_key"), "no_key")
        .when(expr("source_key != winner"), "superseded")
        .when(expr("source_key = new_key"), "kept")
        .otherwise("rekeyed")
    )
    joined = balanced_join(keyed, preferred_overrides, "new_key", "left")
    return joined.select(*keyed.columns, outcome.alias("outcome"))


def resolve_override_chains(overrides: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Transitively resolve locked overrides whose targets are also overridden, e.g. after mergers.

    Returns the `final_name`, the `hops` taken, and a `status` of `resolved`, `no_target` or `loop`.
    """
    locked_overrides = overrides.filter("locked").selectExpr(
        "source_key AS node", "registry_name"
    )
    targets = stage(stopwords.with_key(locked_overrides, "registry_name", "target"))
    overridden_keys = targets.select(expr("node AS target"), expr("node AS successor"))
    successors = balanced_join(
        targets.frame, overridden_keys, "target", "left"
    ).selectExpr("node", "nullif(successor, node) AS successor")
    final_names = targets.select(
        expr("node AS last"), expr("registry_name AS final_name")
    )
    status = (
        when(isnull("last"), "loop")
        .when(isnull("final_name"), "no_target")
        .otherwise("resolved")
    )
    return balanced_join(
        find_chain_ends(successors), final_names, "last", "left"
    ).select(expr("node AS source_key"), "final_name", "hops", status.alias("status"))
