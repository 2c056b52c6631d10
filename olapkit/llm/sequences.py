"""Viterbi decoding of many sequences at once."""

from __future__ import annotations

import numpy as np


def viterbi(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Best label of every element of several sequences laid end to end.

    ``scores[i, k]`` is the log score of label k at element i, ``transition[j, k]`` that of
    going from label j to label k, ``lengths`` the size of each sequence (zero is allowed).
    Ties go to the smaller label.  Step t handles element t of all sequences that are long
    enough, so the number of numpy calls follows the longest sequence, not the total."""
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    live = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max() + 1), "right")
    best = scores[first[:live[0]]].astype(np.float64)
    back = np.zeros(scores.shape, np.int16)
    for t in range(1, int(lengths.max())):
        n = live[t]
        at = first[:n] + t
        paths = best[:n, :, None] + transition
        back[at] = paths.argmax(1)
        best[:n] = paths.max(1) + scores[at]
    state = best.argmax(1)
    for t in range(int(lengths.max()) - 1, -1, -1):
        n = live[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return labels
