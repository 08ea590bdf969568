"""Locally consistent names for parts of token sequences, by recompression.

Rounds replace runs of equal tokens, then pairs of neighbours, by names. A name is a
hash of what it stands for, so tasks anywhere give equal parts equal names without a
shared dictionary. Whether two neighbours are joined depends on nothing but them, and a
copied passage therefore gets the same names inside, wherever it stands.
"""

from __future__ import annotations

import numpy as np

from vatledger.llm.words import mix

PAIR_ROUNDS = 4
BREAK = np.uint64(0)  # stands between texts and is never joined with anything

_SALT = 0x9E3779B97F4A7C15


def _name(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    return mix(mix(left + np.uint64(salt * _SALT % (1 << 64))) + right) | np.uint64(1)


def name_parts(tokens: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the parts of ``tokens`` after ``rounds`` rounds, with the span each depends on.

    The span ``first`` to ``last`` (inclusive) holds all tokens that decided about the name:
    wherever these tokens stand again, the same name stands in the same place. A round
    joins a token of the round's left half of all names with a right neighbour of the other
    half. A name that stays alone depends on the neighbour that it could have joined.
    """
    n = len(tokens)
    starts = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (tokens[1:] == BREAK)))
    lengths = np.diff(np.append(starts, n))
    names = np.where(lengths > 1, _name(tokens[starts], lengths.astype(np.uint64), 1), tokens[starts])
    first = np.maximum(starts - 1, 0)
    last = np.minimum(starts + lengths, n - 1)
    for number in range(rounds):
        side = mix(names + np.uint64((number + 2) * _SALT % (1 << 64))) >> np.uint64(63) == 1
        real = names != BREAK
        pair = side[:-1] & ~side[1:] & real[:-1] & real[1:]
        joined, absorbed = np.append(pair, False), np.append(False, pair)
        next_last = np.append(last[1:], n - 1)
        before_first = np.append(0, first[:-1])
        last = np.where(side & real, np.maximum(last, next_last), last)
        first = np.where(~side & real, np.minimum(first, before_first), first)
        # a pair depends on what both of its names depend on
        first = np.where(joined, np.minimum(first, np.append(first[1:], n)), first)
        last = np.where(joined, np.maximum(last, np.append(last[1:], 0)), last)
        names = np.where(joined, _name(names, np.append(names[1:], BREAK), number + 2), names)
        names, first, last = names[~absorbed], first[~absorbed], last[~absorbed]
    return names, first, last
