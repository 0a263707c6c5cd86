"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A vocabulary is either a tokenizer file of the library or a rank file (``base64-token rank`` per
line).  Ranks become a BPE model over the usual printable stand-ins for the 256 byte values:
every way to split a token into two known tokens is a merge with that token's rank, and a piece
that is itself a token is taken whole, so the ids equal those of rank-based encoders.

Texts are cut at ends of words, which no piece of the split pattern spans.  Each distinct cut is encoded once and its ids are remembered as packed integers, so a batch
becomes ids, and ids become bytes, by gathering from flat arrays.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from feedlens.llm.columns import spare_name

# The vocabulary files' split pattern: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# White space as the split pattern knows it; Python's own class also holds four separators.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORDS = re.compile(f"{_SPACE}*+[^\\W\\d_]++(?!\\w)|{_SPACE}*+{_OTHER}+|{_SPACE}+")
_CUT = re.compile(f"(?<={_OTHER})(?={_SPACE})")
# Characters that are encoded at a time, and ids and characters that a worker remembers.
STEP = 1 << 17
REMEMBERED = 1 << 23

_LOADED: dict[tuple[str, str], object] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Rank-based encoder of the file, loaded once per Python worker; counts tokens fast."""
    if ("ranks", path) not in _LOADED:
        _LOADED["ranks", path] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
        )
    return _LOADED["ranks", path]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


_SHOWN = dict(enumerate(byte_characters()))


def _shown(token: bytes) -> str:
    return token.decode("latin-1").translate(_SHOWN)


def rank_model(ranks: dict[bytes, int]) -> models.BPE:
    """BPE model that gives the ids of a rank-based encoder."""
    merges = [
        (_shown(token[:cut]), _shown(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return models.BPE({_shown(t): r for t, r in ranks.items()}, merges, ignore_merges=True, cache_capacity=0)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class ByteTable:
    """The bytes of every token id, packed."""

    def __init__(self, tokens: dict[int, bytes]):
        self.sizes = np.zeros(max(tokens, default=-1) + 1, np.int64)
        for number, token in tokens.items():
            self.sizes[number] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def decode_bytes(self, ids) -> bytes:
        """The exact bytes of the ids, also where a character is split between tokens."""
        ids = np.asarray(ids, np.int64)
        step = STEP  # bounds the table of places
        parts = [ids[i : i + step] for i in range(0, len(ids), step)]
        return b"".join(gather(self.flat, self.starts[p], self.sizes[p]).tobytes() for p in parts)

    def decode(self, ids) -> str:
        """Text of the ids; an incomplete character at a cut becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """The texts' cuts, about :data:`STEP` characters at a time: the places of the texts they come
    from, the number of cuts from each, and the cuts."""
    owners, counts, cuts, held = [], [], [], 0
    for owner, text in enumerate(texts):
        at = 0
        while at < len(text):
            after = _CUT.search(text, at + STEP) if len(text) > at + STEP else None
            end = after.start() if after else len(text)
            found = _WORDS.findall(text, at, end)
            owners.append(owner)
            counts.append(len(found))
            cuts += found
            held += end - at
            at = end
            if held >= STEP:
                yield owners, counts, cuts
                owners, counts, cuts, held = [], [], [], 0
    if cuts:
        yield owners, counts, cuts


class ByteBpe(dict):
    """Encoder and decoder over one vocabulary; maps each known cut of a text to its number."""

    def __init__(self, path: str):
        if path.endswith(".json"):
            tokenizer = Tokenizer.from_file(path)
            if "ByteLevel(add_prefix_space=False" not in str(tokenizer.pre_tokenizer) or tokenizer.normalizer:
                raise ValueError(f"{path} is no plain byte-level vocabulary")
            self.model, tokens = tokenizer.model, tokenizer.get_vocab(with_added_tokens=True)
            values = {c: b for b, c in _SHOWN.items()}
            self.table = ByteTable({i: bytes(map(values.__getitem__, t)) for t, i in tokens.items()})
        else:
            ranks = read_ranks(path)
            self.model, self.table = rank_model(ranks), ByteTable({i: t for t, i in ranks.items()})
        self.pieces = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.ids, self.ends, self.characters = array("i"), array("q", [0]), 0

    def __missing__(self, cut: str) -> int:
        if cut[0] == " " and cut.isascii() and cut[1:].isalpha():  # most are plain words
            self.ids.extend([t.id for t in self.model.tokenize(_SHOWN[32] + cut[1:])])
        else:
            for piece in self.pieces.findall(cut):
                self.ids.extend([t.id for t in self.model.tokenize(_shown(piece.encode("utf-8", "replace")))])
        self.ends.append(len(self.ids))
        self.characters += len(cut)
        self[cut] = number = len(self.ends) - 2
        return number

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, each piece of the split pattern encoded separately."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and the number of ids of each."""
        parts, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for owners, counts, cuts in _portions(texts):
            numbers = np.fromiter(map(self.__getitem__, cuts), np.int64, len(cuts))
            ends = np.frombuffer(self.ends, np.int64)
            starts = ends[numbers]
            lengths = ends[numbers + 1] - starts
            parts.append(gather(np.frombuffer(self.ids, np.int32), starts, lengths))
            np.add.at(sizes, owners, np.add.reduceat(lengths, np.cumsum(counts) - counts))
            del ends  # arrays that are looked at cannot grow
            if len(self.ids) + self.characters > REMEMBERED:
                self._forget()
        return np.concatenate(parts), sizes

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Character span of each token of the text.  A character that several tokens share
        belongs to each of them."""
        owner = np.repeat(np.arange(len(text)), [len(c.encode("utf-8", "replace")) for c in text])
        sizes = self.table.sizes[self.encode(text)]
        ends = np.cumsum(sizes)
        return [(int(a), int(b) + 1) for a, b in zip(owner[ends - sizes], owner[ends - 1])]


def load_bpe(path: str) -> ByteBpe:
    """The file's encoder, built once per Python worker."""
    if ("bpe", path) not in _LOADED:
        _LOADED["bpe", path] = ByteBpe(path)
    return _LOADED["bpe", path]


def load_table(path: str) -> ByteTable:
    """The bytes of a rank file's ids, without an encoder."""
    if ("table", path) not in _LOADED:
        _LOADED["table", path] = ByteTable({i: t for t, i in read_ranks(path).items()})
    return _LOADED["table", path]


def id_lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of these sizes, cut from ``ids``, as one Arrow column."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(ids))


def encode(
    docs: DataFrame, path: str, text_col: str = "text", out_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``; NULL and empty texts have none.

    ``decoded_col`` adds the bytes that the ids stand for, decoded by the same worker.  Existing
    columns of these names are replaced."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def run(texts: pa.Array) -> pa.Array:
        bpe = load_bpe(path)
        ids, sizes = bpe.encode_all([t or "" for t in texts.to_pylist()])
        each = np.split(ids, np.cumsum(sizes)[:-1]) if len(sizes) else []
        decoded = [bpe.table.decode_bytes(i) if decoded_col else None for i in each]
        return pa.StructArray.from_arrays([id_lists(ids, sizes), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    names = {out_col: "ids"} | ({decoded_col: "decoded"} if decoded_col else {})
    plain = [c for c in docs.columns if c not in names]
    coded = spare_name(docs, "coded")
    both = docs.select(*plain, run(F.col(text_col)).alias(coded))
    return both.select(*plain, *[F.col(coded)[source].alias(name) for name, source in names.items()])


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of a rank file stand for; NULL ids give empty bytes.  An existing
    column named ``out_col`` is replaced."""

    @F.arrow_udf("binary")
    def run(rows: pa.Array) -> pa.Array:
        table = load_table(ranks_path)
        return pa.array([table.decode_bytes(r.values.to_numpy(False) if r.is_valid else []) for r in rows], pa.binary())

    return docs.withColumn(out_col, run(F.col(ids_col)))
