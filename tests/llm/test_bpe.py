"""Token ids against the tokenizers library, and exact round trips."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import range_coder
from quarry.llm.lexicon import PairTable, minimal_automaton
from quarry.llm.queries import tokenizer_file

# Invented strings that stress the rules for blanks, apostrophes and the added token.
ODD = [
    "", "  ", "a  b", "it's the dog's we'll 'sup ''s I'm 'll 're-x a'", "x\n\n y\n z \n", "<|endoftext|>a <|endoftext|> b<|endoftext|>",
    "aaaaaaa bbbb -------- ======", "日本語テキスト と 한국어 🙂🙂 é ½² Ⅷ x²", "\t\tx\r\n", "'", "a'sb'rec'vd'll", "\u00a0x\u2003 y", "\x00\x1c\x1f\x85",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_the_automaton_numbers_words_and_shares_suffixes():
    words = sorted(f"{a}{b}ing".encode() for a in "abcdef" for b in "xyz")
    keys, following, outputs, ends = minimal_automaton(words)
    table = PairTable.build(keys, np.arange(len(keys), dtype=np.int32))
    for position, word in enumerate(words):
        state = total = 0
        for byte in word:
            row = table.find(np.array([state << 8 | byte]))[0]
            state, total = int(following[row]), total + outputs[row]
        assert ends[state] and total == position
    assert len(ends) == 6  # start, one state after each of the two letters, and one per suffix letter


@pytest.mark.parametrize("size", [0, 1, range_coder.BLOCK_IDS, 3 * range_coder.BLOCK_IDS + 5])
@pytest.mark.parametrize("spread", [1, 3, 65_536])
def test_coder_round_trip(size, spread):
    ids = np.random.default_rng(size).integers(0, spread, size)
    coded = range_coder.encode_ids(ids)
    assert range_coder.decode_ids(*coded, size).tolist() == ids.tolist()


def test_a_damaged_block_is_noticed():
    ids = np.random.default_rng(1).integers(0, 999, 9000)
    table, blocks, sums = range_coder.encode_ids(ids)
    blocks[1] = blocks[1][:100] + bytes([blocks[1][100] ^ 1]) + blocks[1][101:]
    with pytest.raises(ValueError, match="block 1"):
        range_coder.decode_ids(table, blocks, sums, len(ids))
