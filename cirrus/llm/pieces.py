"""Exact encoding with a merge-type SentencePiece model, and decoding.

Merging always joins the best-ranked pair of neighbours.  Its result is the only sequence of
pieces in which every two neighbours, merged afresh from characters, come out as themselves.  So
the encoder takes the longest piece at each position (Aho-Corasick), checks it against the piece
before, tries shorter ones, and steps back where none fits; a bitfield remembers positions from
which the text cannot be finished.

Pieces hold spaces only at their start and don't mix letters with other characters, so such parts
of a text are encoded on their own and remembered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from cirrus.llm.shared import add_from_text

SPACE = "▁"
# Spaces and the letters, or the other characters, that follow: no piece of a supported model goes on beyond such a part.
PART = re.compile(rf"{SPACE}*(?:[^\W\d_²]+|(?:[^{SPACE}\w]|[\d_²])+)|{SPACE}+")
REMEMBERED = 1 << 20  # characters of the parts that an encoder remembers, twice at most; each part counts PART_COST more
PART_COST = 8
FITS = 200_000  # pairs of pieces whose fit is remembered


@dataclass
class PieceModel:
    """Vocabulary of a merge-type model with byte fallback."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    begin: int
    end: int
    texts: dict[int, bytes] = field(default_factory=dict)


def read_model(path: str) -> PieceModel:
    """Read a ``.model`` file.  Only merge-type models with byte fallback and identity
    normalisation, which keep every character, are supported."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(sp.vocab_size())
    byte_ids = [i for i in every if sp.is_byte(i)]
    plain = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    ids = {sp.id_to_piece(i): i for i in plain}
    if len(byte_ids) != 256 or any(PART.findall(p) != [p] for p in ids) or sp.decode(sp.encode("ﬁ  x ")) != "ﬁ  x ":
        raise ValueError(f"{path}: not a merge-type model with byte fallback and identity normalisation")
    texts = {i: p.replace(SPACE, " ").encode() for p, i in ids.items()} | {i: bytes([n]) for n, i in enumerate(byte_ids)}
    return PieceModel(ids, {p: sp.get_score(i) for p, i in ids.items()}, byte_ids, sp.bos_id(), sp.eos_id(), texts)


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Join the neighbours with the best score, the leftmost of equals, until no pair is a piece."""
    parts = list(text)
    while len(parts) > 1:
        score, at = max((scores.get(parts[i] + parts[i + 1], float("-inf")), -i) for i in range(len(parts) - 1))
        if score == float("-inf"):
            break
        parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
    return parts


class Encoder:
    """Encodes parts of texts between spaces; made once per task."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.letters = {c for p in model.ids for c in p}
        self.packed_bytes = [i.to_bytes(4, "little") for i in model.byte_ids]
        self.packed_ends = model.begin.to_bytes(4, "little"), model.end.to_bytes(4, "little")
        # A character that occurs in longer pieces only still takes part in merges.
        self.packed = {c: b"".join([self.packed_bytes[b] for b in c.encode()]) for c in self.letters}
        self.packed |= {p: i.to_bytes(4, "little") for p, i in model.ids.items()}
        self.scores = model.scores
        usable = {p for p in model.ids if len(p) < 3 or merged(p, model.scores) == [p]} | self.letters
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in usable), None) for p in usable}
        self.automaton = ahocorasick.Automaton()
        for p in usable:
            self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.size = 0

    def compatible(self, left: str, right: str) -> bool:
        fit = self.fits[left, right] = merged(left + right, self.scores) == [left, right]
        return fit

    def split(self, text: str) -> list[str]:
        """Pieces of a text made of the model's own characters."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):  # of those that start together, the longest comes last
            longest[end + 1 - len(piece)] = piece
        open_ends = (1 << (len(text) + 1)) - 1
        fits, shorter = self.fits, self.shorter
        out: list[str] = []
        at, piece, last = 0, longest[0], ""
        while piece is not None:
            end = at + len(piece)
            if open_ends >> end & 1 and (not out or (fits[last, piece] if (last, piece) in fits else
                                                     self.compatible(last, piece))):
                out.append(piece)
                at, last, piece = end, piece, longest[end]
            elif shorter[piece]:
                piece = shorter[piece]
            else:
                open_ends &= ~(1 << at)
                piece = out.pop()
                at -= len(piece)
                last = out[-1] if out else ""
        return out

    def ids(self, part: str) -> bytes:
        """Ids of one part; characters outside the vocabulary become the ids of their bytes."""
        if self.letters.issuperset(part):
            return b"".join([self.packed[p] for p in self.split(part)])
        return b"".join([self.ids("".join(run)) if known else
                         b"".join([self.packed_bytes[b] for b in "".join(run).encode()])
                         for known, run in groupby(part, self.letters.__contains__)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers, with the begin and end ids."""
        parts = PART.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if self.size > REMEMBERED:  # parts that occur again move on to the new dictionary, the others go with the old one
            self.before, self.known, self.size = self.known, {}, 0
        if len(self.fits) > FITS:
            self.fits.clear()
        known, before = self.known, self.before
        for part in set(parts).difference(known):
            known[part] = before[part] if part in before else self.ids(part)
            self.size += len(part) + PART_COST
        return b"".join([self.packed_ends[0], *map(known.__getitem__, parts), self.packed_ends[1]])


def decode(ids: memoryview, texts: dict[int, bytes]) -> str:
    """Text of a sequence of ids: begin and end ids have none, the leading space is dropped."""
    text = b"".join([texts.get(i, b"") for i in ids])
    return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, model_path: str, *, text_col: str = "text", decoded_again: bool = False) -> DataFrame:
    """Add ``ids``, the encoded text as little-endian 32-bit integers with begin and end ids.

    Null and empty texts have these two ids only.  The model file is read on the driver.
    With ``decoded_again`` each text's ids are decoded at once, and ``round_trip`` says whether that gives the same text.
    """
    model = read_model(model_path)

    def task():
        encoder = Encoder(model)

        def encode(texts: list[bytes]) -> list[list]:
            ids = [encoder.encode(t.decode()) for t in texts]
            if not decoded_again:
                return [ids]
            return [ids, [decode(memoryview(i).cast("I"), model.texts).encode() == t for i, t in zip(ids, texts)]]

        return encode

    fields = [("ids", "binary", pa.binary()), ("round_trip", "boolean", pa.bool_())]
    return add_from_text(documents, text_col, fields[:2 if decoded_again else 1], task)


def decode_ids(encoded: DataFrame, model_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that a column of encoded ids stands for; null ids give an empty text."""
    texts = read_model(model_path).texts

    def task():
        return lambda rows: [[decode(memoryview(ids).cast("I"), texts) for ids in rows]]

    return add_from_text(encoded, ids_col, [("decoded", "string", pa.string())], task)
