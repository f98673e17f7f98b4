"""Streamed tokens equal those of the whole piece for any list of merges."""

from __future__ import annotations

import random

from riskfold.llm.bpe import Transducer, sufficient_lookahead


class Names(dict):
    """Every token is its own id."""

    def __missing__(self, key: str) -> str:
        return key


def coder(merges: list[tuple[str, str]]) -> Transducer:
    made = Transducer.__new__(Transducer)
    made.ranks, made.lookahead, made.end, made.vocab = {pair: n for n, pair in enumerate(merges)}, sufficient_lookahead(merges), "", Names()
    return made


def test_a_merge_can_wait_for_what_takes_its_right_part_away():
    assert sufficient_lookahead([("c", "c"), ("c", "a"), ("b", "c"), ("b", "b")]) >= 4


def test_streamed_and_whole_pieces_agree():
    pick = random.Random(11)
    for _ in range(3000):
        tokens, merges = list("abc"), []
        for _ in range(pick.randint(1, 7)):
            pair = pick.choice(tokens), pick.choice(tokens)
            if pair not in merges and len("".join(pair)) <= 5:
                merges.append(pair)
                tokens.append("".join(pair))
        one = coder(merges)
        piece = "".join(pick.choice("abc") for _ in range(pick.randint(1, 12 * one.lookahead)))
        assert list(one.stream(piece)) == one._merge(list(piece)), (merges, piece)
