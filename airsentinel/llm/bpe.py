"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

A token sequence is what merging by rank yields exactly if every token, and every pair of
neighbours, stays as it is when merged alone. So a transducer can read bytes from left to right:
its state is the last token, and from there it may emit any token that stays beside it. It looks
ahead as far as the bytes spell the beginning of some token, which is no further than the longest
token, and emits the longest one that stays; each prefix of a piece has one encoding only, so
a place from which nothing leads on is left for good. Which tokens a state can emit for what lies
ahead is worked out when a text first needs it and kept for later ones.

Decoding joins the tokens' bytes; `TextStream` turns them into text as they arrive and
holds back the bytes of an unfinished character.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from airsentinel.llm.chunks import ChunkIds
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
                      .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
NONE = -1
#: Above all ranks: the rank of what is no token.
UNKNOWN = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: base64 token, space, id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes pieces of text with a vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], max_moves: int = 300_000):
        self.ranks, self.max_moves = ranks, max_moves
        self.token = {rank: data for data, rank in ranks.items()}
        self.next: dict[int, int] = {}  # (node, byte) to node, in a trie of the tokens
        self.ends: list[int] = [NONE]
        for data, rank in ranks.items():
            node = 0
            for byte in data:
                node = self.next.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(NONE)
            self.ends[node] = rank
        self.edges: dict[int, tuple[tuple[int, ...], tuple[int, ...]]] = {}
        self.moves: dict[int, tuple[int, ...]] = {}
        self.pieces: dict[bytes, tuple[int, ...]] = {}

    def _edges(self, token: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """The tokens that are in turn the first, and the last, part of `token` while its bytes are
        merged; both end with the token itself, or are empty if merging does not yield it."""
        known = self.edges.get(token)
        if known is None:
            parts = [bytes([byte]) for byte in self.token[token]]
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, UNKNOWN), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == UNKNOWN:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append(parts[0])
                if i == len(parts) - 1:
                    last.append(parts[-1])
            known = self.edges[token] = ((), ()) if len(parts) > 1 else (
                tuple(self.ranks[p] for p in first), tuple(self.ranks[p] for p in last))
        return known

    def _stays(self, before: int, token: int) -> bool:
        """Whether merging the two tokens' bytes gives just them (or `token` alone).

        It does not if the parts at their border are merged with each other before either of
        them becomes part of a larger one on its own side; of equal ranks the left one is first.
        """
        right = self._edges(token)[0]
        if before == NONE or not right:
            return bool(right)
        left, i, j = self._edges(before)[1], 0, 0
        while True:
            across = self.ranks.get(self.token[left[i]] + self.token[right[j]], UNKNOWN)
            grown_left = left[i + 1] if i + 1 < len(left) else UNKNOWN
            grown_right = right[j + 1] if j + 1 < len(right) else UNKNOWN
            if across < grown_left and across <= grown_right:
                return False
            if grown_left == grown_right == UNKNOWN:
                return True
            if grown_left <= grown_right:
                i += 1
            else:
                j += 1

    def _move(self, state: int, spelled: bytes) -> tuple[int, ...]:
        """Tokens that `spelled` begins with and that stay beside the last one, longest first."""
        node, found = 0, []
        for byte in spelled:
            node = self.next[node << 8 | byte]
            if self.ends[node] != NONE and self._stays(state, self.ends[node]):
                found.append(self.ends[node])
        if len(self.moves) >= self.max_moves:
            self.moves.clear()
        known = self.moves[(state + 1) << 32 | node] = tuple(found[::-1])
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        known = self.pieces.get(piece)
        if known is None:
            known = tuple(self._run(piece))
            if len(self.pieces) >= self.max_moves:
                self.pieces.clear()
            if len(piece) <= 64:
                self.pieces[piece] = known
        return known

    def _run(self, piece: bytes) -> list[int]:
        following, moves, token, size = self.next, self.moves, self.token, len(piece)
        at, state, out, closed = 0, NONE, [], set()
        while at < size:
            node, ahead = 0, at
            while ahead < size and (deeper := following.get(node << 8 | piece[ahead])) is not None:
                node, ahead = deeper, ahead + 1
            options = moves.get((state + 1) << 32 | node)
            if options is None:
                options = self._move(state, piece[at:ahead])
            for state in options:
                end = at + len(token[state])
                if end not in closed:
                    out.append(state)
                    at = end
                    break
            else:
                closed.add(at)
                at -= len(token[out.pop()])
                state = out[-1] if out else NONE
        return out


class Codec:
    """Texts to token ids and back; `ids_of` keeps the ids of frequent chunks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.token = self.transducer.token
        self.chunks = ChunkIds(self._encode)

    def _encode(self, text: str) -> bytes:
        ids = [i for piece in SPLIT.findall(text) for i in self.transducer.encode_piece(piece.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.chunks.of(text), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as tokens arrive; bytes of an unfinished character wait for the next token."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            if text := machine.decode(self.token[token]):
                yield text
        if text := machine.decode(b"", final=True):
            yield text


_CODECS: dict[str, Codec] = {}


def _codec(ranks) -> Codec:
    """The worker process's codec with all that it has learned; another vocabulary replaces it."""
    if ranks.id not in _CODECS:
        _CODECS.clear()
        _CODECS[ranks.id] = Codec(ranks.value)
    return _CODECS[ranks.id]


class Vocabulary:
    """A rank file's content, sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        self.sent = spark.sparkContext.broadcast(ranks)
        self.id = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def __getstate__(self):
        return {"sent": self.sent, "id": self.id}

    @property
    def value(self) -> dict[bytes, int]:
        return self.sent.value


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, `ids` (array of token ids) and `decoded` (the text from those ids).

    A null text is encoded like an empty one: no ids, an empty text. Ids of rows may repeat.
    """
    return _each(docs, ranks_path, id_col, text_col, pa.schema([
        ("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())]),
        "doc_id long, ids array<int>, decoded string",
        lambda codec, ids: (ids.astype("int32"), "".join(codec.decode_stream(ids.tolist()))))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded again, as checksums of both results."""
    decimals: dict[int, str] = {}

    def digest(codec: Codec, ids: np.ndarray) -> tuple[int, str, str]:
        if not decimals:
            decimals.update({i: str(i) for i in codec.token})
        listed = ids.tolist()
        return (len(listed), hashlib.sha256(",".join(map(decimals.__getitem__, listed)).encode()).hexdigest(),
                hashlib.sha256(codec.decode(listed)).hexdigest())

    return _each(read_table(spark, tables_dir, "documents"), ranks_path or default_ranks(), "doc_id", "text", pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string())]),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _each(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, schema: pa.Schema, ddl: str, result) -> DataFrame:
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [result(codec, codec.encode(t or "")) for t in part.column(1).to_pylist()]
                columns = [part.column(0), *map(list, zip(*rows))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(run, ddl)
