"""A Huffman tree of word classes for hierarchical softmax (based on Morin and Bengio, 2005).

Each class has 16 children, which are words or subclasses. Frequent words are close to the root, so
the average token needs only a few 16-way decisions.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FANOUT = 16


class ClassDecisions(NamedTuple):
    """The decisions along the paths from the root to a sequence of words, as parallel arrays.

    The path to the word at position `places[i]` selects child `members[i]` of class `classes[i]`.
    """

    places: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class WordClasses:
    """A class tree, stored as the slot of each word and class in its parent. Class 0 is the root.

    Slots in `word_seats` and `class_seats` are encoded as `FANOUT * parent_class + child_index`.
    `shares` holds each child's fraction of its parent's weight.
    """

    word_seats: np.ndarray
    class_seats: np.ndarray
    shares: np.ndarray

    @classmethod
    def by_mass(cls, weights: np.ndarray) -> "WordClasses":
        """Build the tree from positive word `weights`. Unused slots have a share of 0."""
        n_classes = max(math.ceil((len(weights) - 1) / (FANOUT - 1)), 1)
        padded_weights = np.pad(
            weights, (0, n_classes * (FANOUT - 1) + 1 - len(weights))
        )
        pending_weights = padded_weights
        pending_nodes = n_classes + np.arange(len(padded_weights))
        slots = np.zeros(n_classes + len(padded_weights), np.uint32)
        shares = np.empty((n_classes, FANOUT), np.float32)
        n_remaining = n_classes
        while n_remaining:
            order = np.argsort(pending_weights, kind="stable")
            pending_weights = pending_weights[order]
            pending_nodes = pending_nodes[order]
            # All nodes whose weight is at most that of the next class can be merged in one pass.
            n_new = (
                np.searchsorted(
                    pending_weights, pending_weights[:FANOUT].sum(), "right"
                )
                // FANOUT
            )
            n_remaining = n_remaining - n_new
            n_merged = n_new * FANOUT
            child_weights = pending_weights[:n_merged].reshape(n_new, FANOUT)
            class_weights = child_weights.sum(axis=1)
            slots[pending_nodes[:n_merged]] = FANOUT * n_remaining + np.arange(n_merged)
            shares[n_remaining : n_remaining + n_new] = (
                child_weights / class_weights[:, None]
            )
            pending_weights = np.r_[pending_weights[n_merged:], class_weights]
            pending_nodes = np.r_[
                pending_nodes[n_merged:], n_remaining + np.arange(n_new)
            ]
        return cls(
            slots[n_classes : n_classes + len(weights)], slots[:n_classes], shares
        )

    def choices(self, words: np.ndarray) -> ClassDecisions:
        """Return all decisions on the paths to `words`, with root decisions first in word order."""
        top_slots = self.word_seats.take(words)
        levels = []
        positions = np.flatnonzero(top_slots >= FANOUT)
        while len(positions):
            slots = top_slots.take(positions)
            levels.append((positions, slots))
            top_slots[positions] = parent_slots = self.class_seats.take(slots // FANOUT)
            positions = positions.compress(parent_slots >= FANOUT)
        positions, slots = map(
            np.concatenate, zip((np.arange(len(words)), top_slots), *levels)
        )
        classes = (slots // FANOUT).astype(np.intp)
        return ClassDecisions(positions, classes, slots - FANOUT * classes)
