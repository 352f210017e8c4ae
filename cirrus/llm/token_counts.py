"""Token counts of texts under a byte-level merge tokenizer, without making any ids.

Such a tokenizer first cuts a text into pre-tokens and never merges across them.  A task counts
how often each pre-token occurs in a document, has the tokenizer cut each distinct pre-token once,
and sums frequency times number of pieces.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from cirrus.llm.shared import add_from_text

# The split of byte-level merge tokenizers, for texts without the characters of ``LATER``: English
# contractions, letters, digits and other characters with one leading space, and white space.
DIGITS = "0-9²³¹¼½¾"
PRE_TOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{DIGITS}]+| ?[{DIGITS}]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Everything but Latin, Greek and Cyrillic text, common punctuation, kana, frequent Han and Hangul
# characters and emoji.  The tokenizer itself cuts texts with such characters, as Python may class
# them differently (separators, rare digits, letters of newer Unicode versions).
LATER = re.compile("[^\x00-\x1b -\u052f\u2010-\u2027\u3001-\u3003\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
                   "\U0001f300-\U0001f64f]")
# Vocabularies spell bytes as visible characters: printable ones as they are, the rest from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
REMEMBERED = 500_000


class Counts:
    """Numbers of tokens by pre-token; made once per task from the tokenizer's JSON."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("|".join(re.escape(t) for t in special) or r"(?!)")
        self.tokenize = self.tokenizer.model.tokenize
        self.pieces: dict[str, int] = {}

    def own_split(self, text: str) -> list[str]:
        """Pre-tokens as the tokenizer itself cuts them."""
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; the tokenizer's special strings count as one token each."""
        specials = len(self.special.findall(text))
        frequencies: Counter[str] = Counter()
        for part in self.special.split(text) if specials else [text]:
            frequencies.update(self.own_split(part) if LATER.search(part) else PRE_TOKEN.findall(part))
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        for p in set(frequencies).difference(self.pieces):
            self.pieces[p] = len(self.tokenize(p.encode().decode("latin-1").translate(SPELLING)))
        return specials + sum(map(mul, map(self.pieces.__getitem__, frequencies), frequencies.values()))


def count_tokens(documents: DataFrame, tokenizer_path: str, *, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text, without begin, end or other added tokens.

    Null and empty texts have none.  ``tokenizer_path`` is the JSON file of a byte-level merge
    tokenizer with the usual split and without normalisation; it is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    made = json.loads(tokenizer_json)
    split = made["pre_tokenizer"] or {}
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
            or made["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in made["added_tokens"])):
        raise ValueError(f"{tokenizer_path}: not a plain byte-level merge tokenizer")

    def task():
        counts = Counts(tokenizer_json)
        return lambda texts: [[counts.tokens(t.decode()) for t in texts]]

    return add_from_text(documents, text_col, [("n_tokens", "bigint", pa.int64())], task)
