"""The merge automaton against the tokenizer library, on texts made up for these tests."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tubelake.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "b", "aa", "ab", " ", "  ", "\n", "é", "日本", "😀", "՘", "1", "23", "'s", "'", "!", "<|endoftext|>", "<|ENDOFTEXT|>",
          "the", "ing", "\x00", "　", " ", "ᢅ", "==", "--", "aaaaaaaa", "0000"]


def texts(seed, count):
    draw = random.Random(seed)
    for _ in range(count):
        yield "".join(draw.choice(PIECES) if draw.random() < .5 else chr(draw.choice([draw.randrange(32, 127), draw.randrange(32, 0x600)]))
                      for _ in range(draw.randrange(1, 25)))


def test_every_short_text_over_a_small_vocabulary():
    """Few letters and many merges, among them doubled tokens and merges that no text reaches."""
    symbols = {byte: symbol for symbol, byte in byte_pairs.byte_symbols().items()}
    merges = [("a", "a"), ("a", "b"), ("aa", "a"), ("b", "a"), ("ab", "ab"), ("aa", "aa"), ("b", "b"), ("ba", "b"), ("abab", "a"), ("bb", "aa")]
    vocabulary = {text: number for number, text in enumerate([symbols[x] for x in range(256)] + [a + b for a, b in merges])}
    automaton = byte_pairs.MergeAutomaton(vocabulary, merges)
    for size in range(1, 13):
        for number in range(2 ** size):
            word = f"{number:0{size}b}".translate({48: "a", 49: "b"})
            tokens = list(word)
            for left, right in merges:
                place = 0
                while place + 1 < len(tokens):
                    if (tokens[place], tokens[place + 1]) == (left, right):
                        tokens[place:place + 2] = [left + right]
                    place += 1
            assert automaton.encode(word.encode()) == [vocabulary[x] for x in tokens], word


def test_texts_encode_and_decode_like_the_library(spark, monkeypatch):
    library = Tokenizer.from_file(PATH)
    rows = [*texts(1, 4000), "word " * 3000, "x" * 5000, " \n\t " * 900, None, ""]
    rows += rows[:3]
    docs = spark.createDataFrame([(i, x, "old", "s") for i, x in enumerate(rows)], "doc_id long, text string, ids string, source string").repartition(3)
    encoded = byte_pairs.encode_texts(spark, docs, PATH)
    assert encoded.columns == ["doc_id", "text", "source", "n_tokens", "ids"]
    for row in byte_pairs.decode_ids(spark, encoded, PATH).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False) == (row.text or "")
    assert byte_pairs.decode_ids(spark, byte_pairs.encode_texts(spark, docs.limit(0), PATH), PATH).count() == 0


def test_long_texts_in_parts_and_cut_characters(monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 40)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 50)
    monkeypatch.setattr(byte_pairs, "KNOWN_ARCS", 50)
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    own = byte_pairs.Codec(definition)
    text = " and then ".join(texts(2, 500))
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
    for cut in range(1, 60):  # some of these begin or end inside a character
        assert own.decode(np.array(ids[cut:3 * cut], np.uint32).tobytes()) == library.decode(ids[cut:3 * cut], skip_special_tokens=False)
    other = json.loads(definition)
    other["normalizer"] = {"type": "NFC"}
    with pytest.raises(ValueError, match="without normalisation"):
        byte_pairs.Codec(json.dumps(other))
