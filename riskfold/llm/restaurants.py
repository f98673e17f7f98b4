"""Pitman-Yor restaurants for spelling words letter by letter.

A context restaurant holds the letters seen after up to :data:`ORDER` earlier
bytes of a word; contexts that end alike share a parent, down to one
restaurant for all.  A context and the letter behind it are packed, one byte
each, into an integer, so dropping the oldest byte gives the parent's key.
"""

from __future__ import annotations

import numpy as np

ORDER = 4
END = 10  # closes every word: a line feed never occurs inside one
LETTERS = 256


def parent_key(keys: np.ndarray, level: int) -> np.ndarray:
    """``keys`` with only the newest ``level`` context bytes and the letter."""
    return keys & np.int64((1 << 8 * (level + 1)) - 1)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator, alone: int = 48) -> np.ndarray:
    """Sample at how many tables each dish's customers sit when they enter one by one.

    ``new_table`` is the weight of opening another table for the dish.  Past
    the first ``alone`` customers the further tables are drawn together, from
    the Poisson law their number then closely follows.
    """
    tables = np.minimum(customers, 1).astype(float)
    at = np.arange(len(tables))
    for n in range(1, min(alone, int(customers.max(initial=0)))):
        at = at[customers[at] > n]
        tables[at] += random.random(len(at)) * (new_table[at] + n - discount * tables[at]) < new_table[at]
    late = np.log((np.maximum(customers, alone) + new_table) / (alone + new_table))
    return np.minimum(customers, tables + random.poisson(new_table * late))


def seat_contexts(pairs: np.ndarray, context: np.ndarray, pieces: np.ndarray, rest: np.ndarray, chance: np.ndarray,
                  discount: float, strength: float, random: np.random.Generator, sweeps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Gibbs sweeps over restaurants that seat words by the word before them and share one parent.

    ``pairs`` customers of one dish sit in restaurant ``context``, where
    ``rest`` more are the only ones of their dish, each at a table; in the
    parent the dish has the probability ``chance``.  A restaurant given in part is one of ``pieces``
    of about equal size.  Returns the mean number of tables of each dish, and
    the last.
    """
    tables, mean = np.ones(len(pairs)), np.zeros(len(pairs))
    for sweep in range(sweeps):
        seated = np.bincount(context, tables, len(pieces)) * pieces
        tables = seat(pairs, (strength + discount * (seated[context] + rest)) * chance, discount, random)
        if sweep >= sweeps // 2:
            mean += tables / (sweeps - sweeps // 2)
    return mean, tables


class Spelling:
    """Averaged predictive probabilities of letters after Gibbs sweeps over the seating."""

    def __init__(self, keys: list[np.ndarray], counts: list[np.ndarray], sweeps: int = 12, discount: float = 0.6, strength: float = 1.0):
        """``keys[k]`` and ``counts[k]``: customers that enter at level k, in ascending order of key."""
        random = np.random.Generator(np.random.PCG64(5))
        self.keys, inward = [np.zeros(0, np.int64)] * (ORDER + 1), keys
        for level in range(ORDER, -1, -1):
            above = parent_key(self.keys[level + 1], level) if level < ORDER else np.zeros(0, np.int64)
            self.keys[level] = np.union1d(inward[level], above)
        self.contexts = [np.unique(k >> 8) for k in self.keys]
        where = [np.searchsorted(c, k >> 8) for c, k in zip(self.contexts, self.keys)]
        up = [None] + [np.searchsorted(self.keys[n - 1], parent_key(self.keys[n], n - 1)) for n in range(1, ORDER + 1)]
        own = [np.bincount(np.searchsorted(k, i), c, len(k)) for k, i, c in zip(self.keys, inward, counts)]
        tables = [np.ones(len(k)) for k in self.keys]
        self.chance = [np.zeros(len(k)) for k in self.keys]
        self.back_off = [np.zeros(len(c)) for c in self.contexts]
        for sweep in range(sweeps):
            below = np.full(len(self.keys[0]), 1 / LETTERS)
            customers = list(own)
            for level in range(ORDER, 0, -1):  # every table is a customer of the parent
                customers[level - 1] = own[level - 1] + np.bincount(up[level], tables[level], len(own[level - 1]))
            for level in range(ORDER + 1):
                if level:
                    below = chance[up[level]]
                size = len(self.contexts[level])
                seated = np.bincount(where[level], tables[level], size)
                weight = (strength + discount * seated)[where[level]] * below
                tables[level] = seat(customers[level], weight, discount, random)
                total = strength + np.bincount(where[level], customers[level], size)
                share = (strength + discount * np.bincount(where[level], tables[level], size)) / total
                chance = (customers[level] - discount * tables[level]) / total[where[level]] + share[where[level]] * below
                if sweep >= sweeps // 2:
                    self.chance[level] += chance / (sweeps - sweeps // 2)
                    self.back_off[level] += share / (sweeps - sweeps // 2)

    def log_chance(self, keys: np.ndarray) -> np.ndarray:
        """Natural logarithm of each letter's probability after its context."""
        out, open_, factor = np.full(len(keys), -np.log(LETTERS)), np.arange(len(keys)), np.zeros(len(keys))
        for level in range(ORDER, -1, -1):
            if not len(self.keys[level]):  # nothing was learned
                continue
            wanted = parent_key(keys[open_], level)
            at = np.minimum(np.searchsorted(self.keys[level], wanted), len(self.keys[level]) - 1)
            hit = self.keys[level][at] == wanted
            out[open_[hit]] = np.log(self.chance[level][at[hit]]) + factor[open_[hit]]
            open_, wanted = open_[~hit], wanted[~hit] >> 8
            at = np.minimum(np.searchsorted(self.contexts[level], wanted), len(self.contexts[level]) - 1)
            known = self.contexts[level][at] == wanted
            factor[open_[known]] += np.log(self.back_off[level][at[known]])
        out[open_] += factor[open_]
        return out


def letter_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word, key) of every byte of every word and of its end."""
    data = np.frombuffer(b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = data.copy()
    for back in range(1, ORDER + 1):
        keys[back:] |= np.where(place[back:] >= back, data[:-back], 0) << 8 * back
    return word, keys
