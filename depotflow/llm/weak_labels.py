"""Weak supervision: learn how far each labeler can be trusted from how their votes agree.

Labelers vote 1, 0 or 2 (abstain). Votes reach this module as counted patterns,
so its input is bounded by 3 to the number of labelers, whatever the table's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

ABSTAIN = 2


def vote_posteriors(patterns: Iterable[tuple[tuple[int, ...], int]], prior: float = 0.8, trust: float = 0.99,
                    belief: float = 4.0, rounds: int = 500) -> dict[tuple[int, ...], float]:
    """The probability of class 1 for each vote pattern, by expectation-maximisation.

    ``patterns`` holds (votes, count); ``prior`` is the share of class 1 where
    nobody votes. Each labeler has one accuracy for each vote it casts, and an
    abstention says nothing. ``trust`` is the accuracy expected beforehand; it weighs
    ``belief`` times as much as the labeler's own votes. So a labeler that alone finds
    its kind keeps its say, and one that others contradict loses it. No patterns give an empty result.
    """
    patterns = [(tuple(votes), count) for votes, count in patterns]
    labelers = range(len(patterns[0][0]) if patterns else 0)
    accuracy = {(k, vote): trust for k in labelers for vote in (0, 1)}
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        new = {}
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for k, vote in enumerate(votes):
                if vote != ABSTAIN:
                    odds += math.log(accuracy[k, vote] / (1 - accuracy[k, vote])) * (1 if vote else -1)
            new[votes] = 1 / (1 + math.exp(-odds))
        moved = max((abs(p - posterior.get(votes, 2.0)) for votes, p in new.items()), default=0)
        posterior = new
        if moved < 1e-6:
            break
        for k, vote in accuracy:
            cast = [(count, posterior[votes] if vote else 1 - posterior[votes]) for votes, count in patterns if votes[k] == vote]
            n = sum(count for count, _ in cast)
            if n:
                right = sum(count * p for count, p in cast)
                accuracy[k, vote] = min((right + belief * n * trust) / (n * (1 + belief)), 1 - 1e-6)
    return posterior


def fault_posteriors(patterns: Iterable[tuple[tuple[int, ...], int]], share: float = 0.8, finds: float = 0.3,
                     errs: float = 0.02, belief: float = 10.0, rounds: int = 500) -> dict[tuple[int, ...], float]:
    """The probability of class 1 for each vote pattern of labelers that each look for one kind of fault.

    A labeler votes 0 where it finds its fault and 1 where the fault is clearly absent. Expectation-maximisation
    learns the share of class 1 and, for each labeler, how often it votes 0 in either class. ``share``,
    ``finds`` (class 0) and ``errs`` (class 1) are what is expected beforehand; they weigh as much as ``belief`` rows,
    so counted votes soon outweigh them. A vote of 0 that all other labelers contradict says little,
    and faults that are found together confirm each other. No patterns give an empty result.
    """
    patterns = [(tuple(votes), count) for votes, count in patterns]
    if not patterns:
        return {}
    votes, n = np.array([v for v, _ in patterns]), np.array([count for _, count in patterns], float)
    fault, clear = (votes == 0).astype(float), (votes == 1).astype(float)
    prior, found, erred = share, np.full(votes.shape[1], finds), np.full(votes.shape[1], errs)
    posterior = np.full(len(n), 2.0)
    for _ in range(rounds):
        odds = math.log(prior / (1 - prior)) + fault @ np.log(erred / found) + clear @ np.log((1 - erred) / (1 - found))
        before, posterior = posterior, 1 / (1 + np.exp(-odds))
        if np.abs(posterior - before).max() < 1e-6:
            break
        good, bad = n * posterior, n * (1 - posterior)
        prior = (good.sum() + belief * share) / (n.sum() + belief)
        erred = (good @ fault + belief * errs) / (good @ (fault + clear) + belief)
        found = (bad @ fault + belief * finds) / (bad @ (fault + clear) + belief)
    return dict(zip((v for v, _ in patterns), posterior.tolist()))
