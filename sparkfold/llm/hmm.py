"""Arithmetic of a hidden Markov model over word classes, on many sequences in step."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BATCH, CELLS = 1024, 1 << 22  # sequences worked on in step, and the cells of their table

class Model(NamedTuple):
    """Probabilities of the first state, of the next state by state, and of each class by state."""
    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row per class, one column per state


def start_model(shares: np.ndarray, states: int, seed: int = 5) -> Model:
    """A model near the overall class shares, with the small differences that training needs."""
    noise = np.random.default_rng(seed).uniform(0.5, 1.5, (len(shares), states))
    emit = shares[:, None] * noise
    move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(0))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as the columns of one table, longest first, and how many reach each row."""
    lengths = np.array([len(s) for s in sequences])
    table = np.zeros((lengths.max(initial=0), len(sequences)), np.int32)
    for i, s in enumerate(sequences):
        table[:len(s), i] = s
    return table, np.searchsorted(-lengths, -np.arange(len(table)), "left")


def batches(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Places of the sequences, longest first, in batches whose padded tables are of bounded size.

    A sequence longer than the bound is a batch of its own.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    at = 0
    while at < len(order):
        size = min(max(CELLS // max(len(sequences[order[at]]), 1), 1), BATCH)
        yield order[at:at + size]
        at += size


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each whole sequence's probability, by the scaled forward recursion."""
    out = np.zeros(len(sequences))
    for own in batches(sequences):
        table, active = padded([sequences[i] for i in own])
        total, alpha = np.zeros(len(own)), np.tile(model.first, (len(own), 1))
        for t, n in enumerate(active.tolist()):
            alpha = alpha[:n] * model.emit[table[t, :n]]
            scale = alpha.sum(1)
            total[:n] += np.log(scale)
            alpha = (alpha / scale[:, None]) @ model.move
        out[own] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> Model:
    """Baum-Welch counts of first states, moves and emissions, summed over the sequences."""
    first, move, emit = (np.zeros_like(part) for part in model)
    states = len(first)
    for own in batches(sequences):
        table, active = padded([sequences[i] for i in own])
        n_all = table.shape[1]
        alphas, scales = np.zeros((len(table), n_all, states)), np.ones((len(table), n_all))
        alpha = np.tile(model.first, (n_all, 1))
        for t, n in enumerate(active.tolist()):
            alpha = alpha[:n] * model.emit[table[t, :n]]
            scales[t, :n] = alpha.sum(1)
            alphas[t, :n] = alpha / scales[t, :n, None]
            alpha = alphas[t, :n] @ model.move
        beta = np.ones((n_all, states))
        for t in range(len(table) - 1, -1, -1):
            n = int(active[t])
            alphas[t, :n] *= beta[:n]  # now the states' probabilities given the whole sequence
            if t:
                ahead = model.emit[table[t, :n]] * beta[:n] / scales[t, :n, None]
                move += model.move * (alphas[t - 1, :n].T @ ahead)
                beta[:n] = ahead @ model.move.T
        first += alphas[0].sum(0) if len(table) else 0
        seen = np.arange(n_all) < active[:, None]
        classes, gamma = table[seen], alphas[seen]
        for state in range(states):
            emit[:, state] += np.bincount(classes, gamma[:, state], len(emit))
    return Model(first, move, emit)


def reestimated(counts: Model, shares: np.ndarray, weight: float = 5.0) -> Model:
    """Probabilities from counts, each state's emissions drawn slightly towards the overall shares."""
    first, move, emit = counts.first + 0.1, counts.move + 0.1, counts.emit + weight * shares[:, None]
    return Model(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
