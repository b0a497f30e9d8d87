"""SentencePiece BPE encoding with a table of last pieces, and decoding.

Merging pieces by score gives every prefix of a text one encoding, so one
last piece.  Going through a text once, an automaton names the pieces that
end at each position, and the one that may follow the last piece of the
prefix before it is the last piece here.  Two pieces may stand side by side
exactly if no merge across their border would have come before the merges
that made them.  The ids are then read off the table from the end.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.shared import share

ship_with_tasks(__name__)

SPACE = "▁"
LETTERS = "A-Za-z\u00C0-\u024F"
# Encodings of words that a worker remembers before it starts afresh.
_REMEMBERED = 200_000
# Rows turned at once, since ids take far more room as Python numbers than in a table.
_ROWS = 500


class PieceTable:
    """Pieces of a SentencePiece BPE model with how each was merged."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        library = self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        ids = [i for i in range(library.get_piece_size()) if not any(is_one(i) for is_one in special)]
        self.ids = {library.id_to_piece(i): i for i in ids}
        self.names = {i: piece for piece, i in self.ids.items()}
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in ids}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = library.unk_id()
        # Per piece, the parts that stood at its left and its right end while
        # it was merged, with the rank at which each came to be.
        self.lefts: dict[str, list[tuple[str, float]]] = {}
        self.rights: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.ids, key=len):
            self._derive(piece)
        # Texts fall apart where no piece reaches across: before a space that
        # follows something else, around line ends, and between a Latin letter
        # and any other character after it.
        pairs = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        crossing = any(b == SPACE != a or "\n" in (a, b) for a, b in pairs)
        mixed = any(re.match(f"[{LETTERS}][^{LETTERS}]", pair) for pair in pairs)
        other = f"[^{LETTERS}{SPACE}\n]"
        word = f"[^{SPACE}\n]+" if mixed else f"(?:{other}*+[{LETTERS}]+|{other}+)"
        self.cut = re.compile("(?s).+" if crossing else f"{SPACE}*+{word}|{SPACE}+|\n")

    def __getstate__(self) -> dict:
        # Decoding needs the model only, so the tables are unpacked by the first encoding.
        tables = {k: v for k, v in self.__dict__.items() if not k.startswith("_")}
        return {"model": self.model, "_packed": pickle.dumps(tables) if tables.keys() > {"model"} else self._packed}

    def _derive(self, piece: str) -> None:
        """Merge the characters of a piece by rank; only pieces that come out whole can ever be used."""
        parts = list(piece)
        ends = [[(piece[0], -1.0)], [(piece[-1], -1.0)]]
        time = -1.0
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                return
            time = max(time, rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                ends[0].append((parts[0], time))
            if at == len(parts) - 1:
                ends[1].append((parts[-1], time))
        self.lefts[piece], self.rights[piece] = ends

    def may_follow(self, one: str, other: str) -> bool:
        """Whether ``other`` stays a piece of its own right after ``one``."""
        rights, lefts = self.rights[one], self.lefts[other]
        i = j = 0
        never = float("inf")
        while True:
            next_right = rights[i + 1][1] if i + 1 < len(rights) else never
            next_left = lefts[j + 1][1] if j + 1 < len(lefts) else never
            rank = self.rank.get(rights[i][0] + lefts[j][0])
            # Of equal ranks the leftmost is merged first.
            if rank is not None and rank < next_right and rank <= next_left:
                return False
            if next_right == never and next_left == never:
                return True
            if next_right <= next_left:
                i += 1
            else:
                j += 1

    def _ready(self) -> None:
        """What each worker builds for itself."""
        self.__dict__.update(pickle.loads(self.__dict__.pop("_packed", pickle.dumps({}))))
        self._load()
        self._automaton = ahocorasick.Automaton()
        # Per piece, whether it may follow another one; nothing and characters without a piece are -1.
        self._after: list[dict[int, bool]] = []
        self._n_after = 0
        for piece in self.lefts:
            self._after.append({-1: True})
            self._automaton.add_word(piece, (self.ids[piece], len(piece), self._after[-1]))
        self._automaton.make_automaton()
        self._known: dict[str, tuple[int, ...]] = {}
        self._known_before: dict[str, tuple[int, ...]] = {}

    def _load(self) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text; none for a null or empty one."""
        if not hasattr(self, "_known"):
            self._ready()
        parts = self.cut.findall(self._library.normalize(text or ""))
        found = list(map(self._known.get, parts))
        if None in found:
            found = [ids if ids is not None else self._look_up(part) for part, ids in zip(parts, found)]
        return list(chain.from_iterable(found))

    def _look_up(self, part: str) -> tuple[int, ...]:
        ids = self._known.get(part)
        if ids is None:
            if len(self._known) >= _REMEMBERED:
                self._known, self._known_before = {}, self._known
            ids = self._known_before.get(part)
            self._known[part] = ids = ids if ids is not None else self._encode_part(part)
        return ids

    def _encode_part(self, part: str) -> tuple[int, ...]:
        # Id and length of the last piece by the end of a prefix; a character
        # that no piece ends with stands alone, as -1.  The item after the
        # last stands for the empty prefix, whose end is -1.
        last, lengths = [-1] * (len(part) + 1), [1] * len(part)
        for end, (piece, length, after) in self._automaton.iter(part):
            if last[end] >= 0:
                continue  # only one piece can be the last
            previous = last[end - length]
            fits = after.get(previous)
            if fits is None:
                fits = self._follows(previous, piece, after)
            if fits:
                last[end], lengths[end] = piece, length
        ids: list[int] = []
        end = len(part) - 1
        while end >= 0:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids += reversed(self._fallback(part[end]))
            end -= lengths[end]
        return tuple(ids[::-1])

    def _follows(self, previous: int, piece: int, after: dict[int, bool]) -> bool:
        if self._n_after >= _REMEMBERED:
            for known in self._after:
                known.clear()
                known[-1] = True
            self._n_after = 0
        self._n_after += 1
        after[previous] = fits = self.may_follow(self.names[previous], self.names[piece])
        return fits

    def _fallback(self, character: str) -> list[int]:
        """A character without a piece: its UTF-8 bytes if the model has pieces for bytes."""
        ids = [self.bytes[b] for b in character.encode("utf-8", "surrogatepass")]
        return [self.unknown] if self.unknown in ids else ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, by the library."""
        if not hasattr(self, "_library"):
            self._load()
        return self._library.decode(ids)


def share_pieces(spark: SparkSession, model_path: str) -> Callable[[], PieceTable]:
    """Read a model (some 100 KB) on the driver and hand its table to every worker once."""
    with open(model_path, "rb") as f:
        return share(spark, PieceTable(f.read()))


def encode_texts(documents: DataFrame, pieces: Callable[[], PieceTable], text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``documents`` with the ids of each whole text added as an ``array<int>``; null texts count as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([pieces().encode(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return _mapped(documents, text_column, ids_column, "array<int>", encode)


def decode_ids(documents: DataFrame, pieces: Callable[[], PieceTable], ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``documents`` with the text of each list of ids added; null lists count as empty."""

    def decode(lists: pa.Array) -> pa.Array:
        ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
        return pa.array([pieces().decode(part.tolist()) for part in np.split(ids, ends[:-1])][: len(lists)], pa.string())

    return _mapped(documents, ids_column, text_column, "string", decode)


def _mapped(df: DataFrame, source: str, target: str, kind: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    kept = [c for c in df.columns if c != target]
    schema = df.select(*kept, F.lit(None).cast(kind).alias(target)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), convert(batch[source])], names=[*kept, target])

    return df.mapInArrow(run, schema)
