"""Marginals of a linear-chain conditional random field with two states, for many sequences at once.

The sequences are laid end to end, and their first words are marked.  Each
word is a 2 x 2 matrix, so a pass over all words is a running product.  It
is taken over blocks side by side, which needs about 2 * sqrt(n) NumPy steps
for n words however they are divided into sequences.
"""

from __future__ import annotations

import numpy as np


def _running(matrices: np.ndarray) -> np.ndarray:
    """Row vectors after each of ``matrices`` (n x 2 x 2), starting from (1, 1), each scaled to the sum 1."""
    n = len(matrices)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    padded = np.concatenate([matrices, np.broadcast_to(np.eye(2), (blocks * length - n, 2, 2))])
    m = np.ascontiguousarray(padded.reshape(blocks, length, 4).transpose(1, 2, 0))  # step, entry, block

    a, b, c, d = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for s in m:
        a, b, c, d = a * s[0] + b * s[2], a * s[1] + b * s[3], c * s[0] + d * s[2], c * s[1] + d * s[3]
        scale = 1 / np.maximum(a + b, c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale

    first = np.empty((2, blocks))
    x, y = 0.5, 0.5
    for i, (p, q, r, t) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        first[:, i] = x, y
        x, y = x * p + y * r, x * q + y * t
        x, y = x / (x + y), y / (x + y)

    out = np.empty((length, 2, blocks))
    x, y = first
    for i, s in enumerate(m):
        x, y = x * s[0] + y * s[2], x * s[1] + y * s[3]
        scale = 1 / (x + y)
        out[i, 0], out[i, 1] = x, y = x * scale, y * scale
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 for each word, and of each move into it (n x 2 x 2; zero for first words).

    ``scores`` are the words' log-odds of state 1, ``first`` marks each
    sequence's first word, ``start`` and ``moves`` are log-weights of the
    states at the start and of moves from one state to another.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((0, 2, 2))
    odds = np.exp(np.clip(scores, -30, 30))
    weights = np.where(first[:, None, None], np.exp(start)[None, None], np.exp(moves)[None])
    matrices = weights * np.stack([np.ones_like(odds), odds], 1)[:, None]
    forward = _running(matrices)
    after = np.concatenate([_running(matrices[:0:-1].transpose(0, 2, 1))[::-1], [[0.5, 0.5]]])
    after[np.append(np.flatnonzero(first)[1:] - 1, len(scores) - 1)] = 0.5
    joint = forward * after
    moved = np.zeros_like(matrices)
    moved[1:] = forward[:-1, :, None] * matrices[1:] * after[1:, None]
    moved[first] = 0
    total = moved.sum((1, 2), keepdims=True)
    return joint[:, 1] / joint.sum(1), np.divide(moved, total, out=moved, where=total > 0)
