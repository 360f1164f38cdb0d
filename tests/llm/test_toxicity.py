"""The decoder of disguised words against all readings of short words."""

import itertools
import random
import time

import numpy as np
import pytest

from martkit.llm import toxicity
from martkit.llm.charmodel import CharModel


@pytest.fixture(scope="module")
def decoder():
    decode = toxicity.Decoder(CharModel([], [], []))
    decode.table[:] = np.random.default_rng(3).uniform(-6, 0, decode.table.shape)
    return decode


def likeliest(decode, word):
    """Every reading of every sign or run of letters between two plain letters, tried one by one."""
    choices = []
    for sign, run in itertools.groupby(word):
        times = len(list(run))
        plain = sign in decode.number
        cost = 0 if plain else toxicity.KEPT_SIGN
        singles = [(letter, cost) for letter in (sign if plain else toxicity.SIGNS[sign])]
        doubles = [(a + b, x + y) for (a, x), (b, y) in itertools.product(singles, singles)]
        choices.append(singles if times == 1 else doubles if times == 2 else singles + doubles)
    best = []
    for reading in itertools.product(*choices):
        text = "".join(part for part, _ in reading)
        at = [len(toxicity.ALPHABET)] * 2 + [decode.number[c] for c in text] + [-1]
        best.append((sum(cost for _, cost in reading)
                     + sum(float(decode.table[at[k], at[k + 1], at[k + 2]]) for k in range(len(at) - 2)), text))
    return max(best)[1]


def test_decoding_finds_the_likeliest_of_all_readings(decoder):
    draw = random.Random(4)
    for _ in range(300):
        inner = "".join(draw.choice("abs016$") * draw.choice((1, 1, 2, 3)) for _ in range(draw.randrange(5)))
        word = f"k{inner}m"
        assert decoder(word) == likeliest(decoder, word), word


def test_very_long_words_take_time_in_proportion(decoder):
    def seconds(n):
        begin = time.process_time()
        assert len(decoder("k" + "a1b0" * n + "m")) == 4 * n + 2
        return time.process_time() - begin

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(10_000)
