"""Best label sequences for many sequences at once.

All sequences of a batch lie in one array, with a free transition wherever a new
one begins. The array is cut into chunks that advance together; max-plus
products join them, so the result is the exact optimum of each sequence.
"""

from __future__ import annotations

import numpy as np

CHUNK = 128


def best_labels(scores: np.ndarray, first: np.ndarray, change: float) -> np.ndarray:
    """Label of each row: the greatest sum of ``scores`` less ``change`` for every change of label.

    ``scores`` has a row per position and a column per label; ``first`` marks the
    positions that begin a sequence, where changing the label is free.
    """
    n, k = scores.shape
    if n == 0:
        return np.zeros(0, np.int64)
    rows = -(-n // CHUNK)
    padded = np.zeros((rows * CHUNK, k))
    padded[:n] = scores
    cost = np.zeros(rows * CHUNK)
    cost[:n] = np.where(first, 0.0, change)
    padded = padded.reshape(rows, CHUNK, k).transpose(1, 0, 2)
    cost = cost.reshape(rows, CHUNK).T

    # Best sums from each label before a chunk to each label at its end.
    reach = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)[None].repeat(rows, 0)
    for t in range(CHUNK):
        reach = np.maximum(reach, reach.max(2, keepdims=True) - cost[t][:, None, None]) + padded[t][:, None, :]
    entry = np.zeros((rows, k))
    for c in range(1, rows):
        entry[c] = (entry[c - 1][:, None] + reach[c - 1]).max(0)
        entry[c] -= entry[c].max()

    # Again with the true sums at each chunk's start, noting where each label came from.
    came = np.empty((CHUNK, rows, k), np.int16)
    own = np.arange(k)
    now = entry
    for t in range(CHUNK):
        top = now.argmax(1)
        jump = now[np.arange(rows), top] - cost[t]
        stay = now >= jump[:, None]
        came[t] = np.where(stay, own, top[:, None])
        now = np.where(stay, now, jump[:, None]) + padded[t]

    back = own[None].repeat(rows, 0)
    for t in range(CHUNK - 1, -1, -1):
        back = np.take_along_axis(came[t], back, 1)
    end = np.empty(rows, np.int64)
    end[-1] = now[-1].argmax()
    for c in range(rows - 1, 0, -1):
        end[c - 1] = back[c, end[c]]
    labels = np.empty((CHUNK, rows), np.int64)
    at = end
    for t in range(CHUNK - 1, -1, -1):
        labels[t] = at
        at = came[t][np.arange(rows), at]
    return labels.T.reshape(-1)[:n]
