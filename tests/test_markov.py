from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import create_df, run_duckdb_sql, collect_tuples
from tillwise.analytics.marketing import jobs, markov

TOUCHPOINTS_SQL = """
    SELECT DISTINCT user_key, stage_timestamp, stage = 'purchase' AS converts, channel_id FROM fact_events
    WHERE user_key IS NOT NULL AND stage_timestamp IS NOT NULL
      AND (stage = 'purchase' OR stage = 'session_start' AND channel_id IS NOT NULL)
    ORDER BY ALL"""


def build_journeys(touchpoints):
    open_journeys = defaultdict(list)
    for user, _, is_conversion, channel in touchpoints:
        if not is_conversion:
            open_journeys[user].append(channel)
        elif user in open_journeys:
            yield ["START", *open_journeys.pop(user), "WON"]
    yield from (["START", *channels, "LOST"] for channels in open_journeys.values())


def compute_conversion_probability(transitions, outgoing_counts, removed_channel=None):
    probabilities = {"WON": 1.0}
    for _ in range(1000):
        next_probabilities = Counter({"WON": 1.0})
        for (state, next_state), count in transitions.items():
            if state != removed_channel:
                next_probabilities[state] += (
                    count / outgoing_counts[state] * probabilities.get(next_state, 0.0)
                )
        probabilities = next_probabilities
    return probabilities["START"]


def test_removal_effects_match_brute_force_channel_removal(hostile, awkward_shop):
    paths = list(
        build_journeys(collect_tuples(run_duckdb_sql(TOUCHPOINTS_SQL, awkward_shop)))
    )
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    visits = Counter(state for path in paths for state in path)
    channels = sorted(state for state in visits if isinstance(state, int))
    effects = [
        1
        - compute_conversion_probability(transitions, visits, channel)
        / compute_conversion_probability(transitions, visits)
        for channel in channels
    ]

    result = sorted(collect_tuples(jobs.markov_attribution(hostile, awkward_shop)))
    assert [row[:2] for row in result] == [
        (channel, visits[channel]) for channel in channels
    ]
    assert [row[2] for row in result] == pytest.approx(effects, rel=1e-9)
    assert [row[3] for row in result] == pytest.approx(
        [visits["WON"] * e / sum(effects) for e in effects], rel=1e-9
    )


def test_attribution_is_null_without_converting_journeys(spark):
    events = [
        ("a", 1, "purchase", 5, "2021-01-01", 7),
        ("a", 1, "session_start", 1, "2021-01-02", 7),
    ]
    assert collect_tuples(
        markov.markov_attribution(create_df(spark, "fact_events", events))
    ) == [(1, 1, None, None)]


def test_removal_effects_scale_to_thousands_of_channels(spark):
    # Each journey starts at a unique channel and passes through channel 0. Every second journey converts.
    events, offset = [], 2**60
    for user in range(1, 3000):
        events += [("a", offset + user, "session_start", 1, "2021-01-01", user)]
        events += [("b", 0, "session_start", 1, "2021-01-02", user)]
        events += [("b", 0, "purchase", 5, "2021-01-03", user)] * (user % 2)
    effects = {
        row[0]: row[2]
        for row in collect_tuples(
            markov.markov_attribution(create_df(spark, "fact_events", events))
        )
    }
    assert effects == pytest.approx(
        {0: 1} | {offset + user: 1 / 2999 for user in range(1, 3000)}, rel=1e-9
    )
