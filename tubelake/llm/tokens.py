"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A tokenizer's memory grows with the text, so a text beyond ``chunk`` characters
is encoded piece by piece.  Neighbouring chunks overlap.  The pieces join at a
place where both encodings begin a new word: tokenizers split a text into words
from left to right, so from such a place on they agree.  If an overlap has no
such place, it is made twice as wide.

Tokenizers that drop white space never let a token span it.  For these, a task
encodes each distinct piece of the shorter texts once and adds up the counts.
"""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.text import map_text

CHUNK, OVERLAP, MARGIN = 50_000, 500, 32
KNOWN = 600_000

PLAIN = re.compile(r"[a-z]+")
MARK = re.compile(r"(?<=[a-z])([,.])(?= )")
COMBINING = re.compile("[\u0300-\u036f]")
LOWER_ASCII = {upper: upper + 32 for upper in range(65, 91)}


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(encoding, begin: int) -> dict[int, int]:
    """Where words begin in the text, and the number of tokens before each."""
    starts: dict[int, int] = {}
    word = None
    for number, (own, (first, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if own != word or own is None:
            starts.setdefault(begin + first, number)
        word = own
    return starts


def _separate(text: str, at: int) -> bool:
    """No character at ``at`` merges with the one before when the text is normalised."""
    before, after = text[at - 1], text[at]
    return unicodedata.normalize("NFC", before + after) == \
        unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", after)


def encode_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Token ids of a text of any length, the same as from one call for all of it."""
    ids: list[int] = []
    begin = 0  # of the current chunk, which starts at a proven boundary or earlier
    encoding = tokenizer.encode(text[:chunk], add_special_tokens=False)
    skip, end = 0, min(chunk, len(text))
    while end < len(text):
        width, joined = overlap, None
        here = _starts(encoding, begin)
        while joined is None and width < end - begin:
            start = end - width
            following = tokenizer.encode(text[start:start + chunk + width], add_special_tokens=False)
            there = _starts(following, start)
            common = [at for at in here.keys() & there.keys()
                      if start + MARGIN <= at <= end - MARGIN and here[at] >= skip and _separate(text, at)]
            joined = max(common, default=None)
            width *= 2
        if joined is None:  # one word fills the whole chunk: take more text at once
            end = min(len(text), end + chunk)
            encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
            continue
        ids += encoding.ids[skip:here[joined]]
        encoding, begin, skip = following, start, there[joined]
        end = min(len(text), start + chunk + width // 2)
    return ids + encoding.ids[skip:]


class PieceCounter:
    """Tokens of texts as the sum over their pieces; remembers up to ``KNOWN`` pieces.

    Pieces end at blanks, at new lines, and between a letter and a single comma or
    full stop.  Pieces of a-z alone go straight to the vocabulary's model, as no
    other step of a lower-casing tokenizer changes them.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.known: dict[str, int] = {"": 0}

    def pieces(self, text: str) -> list[str]:
        if "<|" not in text and not COMBINING.search(text):  # special strings keep their case; marks could merge otherwise
            text = text.translate(LOWER_ASCII)
        return MARK.sub(r" \1 ", text.replace("\n", " ")).split(" ")

    def count(self, texts: list[str]) -> list[int]:
        split = [self.pieces(x) for x in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN:
            self.known = {"": 0}
            new = set().union(*split).difference(self.known)
        plain = [x for x in new if PLAIN.fullmatch(x)]
        for piece in plain:
            self.known[piece] = len(self.model.tokenize(piece))
        rest = list(new.difference(plain))
        encodings = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update(zip(rest, map(len, encodings), strict=True))
        return [sum(map(self.known.__getitem__, x)) for x in split]


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text: str = "text",
                 carry: list[str] | None = None, chunk: int = CHUNK, by_piece: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text.

    Set ``by_piece`` for tokenizers that lower-case texts and drop white space, and
    whose special strings begin with ``<|``; it saves most of the time and changes no
    count.

    Special tokens are neither added nor cut off; their strings inside a text
    count as the tokenizer's definition says.  A null or empty text has none.
    The definition (a few MB) is read where the session starts and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    loaded: list = []

    def compute(part: pa.RecordBatch) -> list:
        if not loaded:
            tokenizer = load_tokenizer(definition.value)
            loaded.extend((tokenizer, PieceCounter(tokenizer)))
        texts = [x or "" for x in part.column(text).to_pylist()]
        short = [number for number, x in enumerate(texts) if len(x) <= chunk]
        counts = [0] * len(texts)
        own = [texts[number] for number in short]
        found = loaded[1].count(own) if by_piece else map(len, loaded[0].encode_batch_fast(own, add_special_tokens=False))
        for number, count in zip(short, found, strict=True):
            counts[number] = count
        for number, whole in enumerate(texts):
            if len(whole) > chunk:
                counts[number] = len(encode_long(loaded[0], whole, chunk))
        return [pa.array(counts, pa.int64())]

    return map_text(docs, compute, [T.StructField("n_tokens", T.LongType())], text, carry, block_bytes=1 << 18)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet") \
        .select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark, docs, path, carry=["doc_id", "n_bytes"], by_piece=True) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
