"""Removal-effect attribution using a first-order Markov chain over customer journeys.

Spark aggregates the event log into channel transition counts, a sparse table regardless of event volume.
Channels are then assigned round-robin to blocks, and each block's task computes its channels' removal effects.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tillwise.functions.columns import nulls_last
from tillwise.functions.rules import PURCHASE, SESSION_START, is_stage
from tillwise.operators.sequences import deduplicate_with_next
from tillwise.shipping import ship_package
from tillwise.sources.scratch import materialize

_CHANNELS_PER_BLOCK = 200
# Convergence threshold: stop iterating once at most this fraction of journeys is still active.
_TOLERANCE = 1e-14


def markov_attribution(events: DataFrame) -> DataFrame:
    """Compute each channel's removal effect: the share of conversions lost if no journey through it converted.

    ``credited_conversions`` allocates conversions in proportion to the effects. Both are null if no journey converts.
    """
    ship_package(events.sparkSession)
    transitions = materialize(count_journey_transitions(events))
    num_channels, conversions = transitions.agg(
        count_distinct("channel_id"), F.sum(when(col("won"), col("moves")))
    ).first()
    num_blocks = max(math.ceil(num_channels / _CHANNELS_PER_BLOCK), 1)

    def compute_block_effects(chain: pd.DataFrame) -> pd.DataFrame:
        return _compute_removal_effects(
            chain, slice(chain["block"].iloc[0], None, num_blocks)
        )

    # Fill nulls so that the conversion to pandas does not cast the IDs to floats.
    filled_columns = {
        "ends": col("next_channel").isNull(),
        "next_channel": coalesce("next_channel", "channel_id"),
    }
    effects = materialize(
        transitions.withColumns(filled_columns)
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInPandas(
            compute_block_effects,
            "channel_id BIGINT, touches BIGINT, removal_effect DOUBLE",
        )
    )
    share = try_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    return effects.withColumn("credited_conversions", lit(conversions) * share)


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from ``channel_id`` to ``next_channel``, which is null at a journey's end.

    A journey is a customer's sequence of session starts up to a purchase or the end of their history.
    If it ends in a purchase, its last transition is flagged as ``won``.
    """
    is_touch = is_stage(SESSION_START) & col("channel_id").isNotNull()
    # Purchases get a null channel, so they sort after touchpoints with the same timestamp.
    journey_events = (
        events.where(is_touch | is_stage(PURCHASE))
        .dropna(subset=["user_key", "stage_timestamp"])
        .select(
            "user_key",
            "stage_timestamp",
            when(is_touch, col("channel_id")).alias("channel_id"),
        )
    )
    is_conversion = col("next").isNotNull() & col("next.channel_id").isNull()
    return (
        deduplicate_with_next(
            journey_events, ["user_key"], ["stage_timestamp", *nulls_last("channel_id")]
        )
        .dropna(subset=["channel_id"])
        .groupBy(
            "channel_id",
            col("next.channel_id").alias("next_channel"),
            is_conversion.alias("won"),
        )
        .agg(count("*").alias("moves"))
    )


def _compute_removal_effects(chain: pd.DataFrame, block_slice: slice) -> pd.DataFrame:
    """Compute the share of conversions from journeys that reach each channel in ``block_slice``."""
    channels, sources = np.unique(chain["channel_id"], return_inverse=True)
    targets, counts, num_channels = (
        np.searchsorted(channels, chain["next_channel"]),
        chain["moves"].to_numpy(),
        len(channels),
    )
    touches = np.bincount(sources, counts)
    has_next = ~chain["ends"].to_numpy()
    start_counts = touches - np.bincount(targets, counts * has_next, num_channels)
    # Exclude self-loops, since they do not affect a journey's outcome.
    exit_counts = touches - np.bincount(
        sources, counts * (has_next & (sources == targets))
    )
    direct_conversion_probs = np.bincount(sources, counts * chain["won"]) / exit_counts
    sources, targets, transition_probs = (
        arr[sources != targets]
        for arr in (sources, targets, counts / exit_counts[sources])
    )

    conversion_probs = np.zeros(num_channels)
    active_probs = np.ones(num_channels)
    while active_probs.max() > _TOLERANCE:
        conversion_probs = direct_conversion_probs + np.bincount(
            sources, transition_probs * conversion_probs[targets], num_channels
        )
        active_probs = np.bincount(
            sources, transition_probs * active_probs[targets], num_channels
        )

    def compute_reach(channel: int) -> float:
        active_journeys, reach = start_counts.copy(), 0.0
        while active_journeys.sum() > _TOLERANCE * reach:
            reach, active_journeys[channel] = reach + active_journeys[channel], 0
            active_journeys = np.bincount(
                targets, transition_probs * active_journeys[sources], num_channels
            )
        return reach

    lost_conversions = (
        np.array(
            [compute_reach(channel) for channel in range(num_channels)[block_slice]]
        )
        * conversion_probs[block_slice]
    )
    effects = (
        np.clip(lost_conversions / (start_counts @ conversion_probs), 0, 1)
        if direct_conversion_probs.any()
        else None
    )
    return pd.DataFrame(
        {
            "channel_id": channels[block_slice],
            "touches": touches[block_slice].astype(np.int64),
            "removal_effect": effects,
        }
    )
