"""SentencePiece encoding and decoding by a scan over text chunks.

For a BPE vocabulary every valid cut between two neighbouring pieces has weight 0 and every other
one minus infinity, so the best path through a text is the one path of finite weight. A piece
never continues past the end of a word into the next word's space mark; there the path's state is
the same whatever came before. A chunk's transfer from its left to its right boundary is thus held
by three parts: text up to the first such place, the piece ids between, and text from the last
such place on. Long documents are cut into chunk rows, whose transfers are built in separate tasks
and joined in order; only the words across boundaries are left to encode then.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import column_values, kept_between_tasks, table
from donorscope.llm.transducer import Transducer

SPACE = "▁"
CHUNK_CHARS = 1 << 16
CACHED_WORDS = 200_000
ENCODED = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"


class Transfer(NamedTuple):
    """What a chunk does between its boundaries; ``ids`` is None if no word starts inside it."""
    head: str
    ids: bytes | None
    tail: str


class Pieces(dict):
    """A SentencePiece BPE model's vocabulary. As a dict: a word without its leading space mark -> the
    ids of the marked word, as 32-bit integers; the first words met are kept."""

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        lib = SentencePieceProcessor(model_proto=model)
        size = range(lib.get_piece_size())
        plain = [i for i in size if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.bytes = {int(lib.id_to_piece(i)[3:-1], 16): i for i in size if lib.is_byte(i)}
        text = {i: lib.id_to_piece(i).replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = pa.array([text.get(i, b"") for i in size], pa.binary())
        ranks = {tuple(lib.id_to_piece(i)): -lib.get_score(i) for i in plain}
        self.transducer = Transducer({tuple(lib.id_to_piece(i)): i for i in plain}, lambda a, b: ranks.get(a + b))

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_run(SPACE + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode_run(self, text: str) -> bytes:
        """Ids of a text that starts at a word start; characters outside the vocabulary become bytes."""
        ids = array("i")
        for known, run in groupby(text, self.transducer.root.__contains__):
            if known:
                ids.extend(self.transducer.encode(list(run)))
            else:
                ids.extend(self.bytes[b] for b in "".join(run).encode("utf-8", "replace"))
        return ids.tobytes()

    def words(self, text: str) -> bytes:
        """Ids of a text that starts with a space mark and ends where a word ends."""
        if SPACE + SPACE not in text:
            return b"".join(map(self.__getitem__, text.split(SPACE)[1:]))
        ids, marks = [], ""
        for word in text.split(SPACE)[1:]:
            if word:
                ids.append(self[marks + word])
                marks = ""
            else:
                marks += SPACE
        return b"".join([*ids, self[marks[1:]]] if marks else ids)

    def transfer(self, chunk: str) -> Transfer:
        """The chunk's transfer: words that lie wholly inside it are encoded."""
        first = next((i for i in range(1, len(chunk)) if chunk[i] == SPACE != chunk[i - 1]), None)
        if first is None:
            return Transfer(chunk, None, "")
        last = chunk.rstrip(SPACE).rfind(SPACE)
        last = len(chunk[:last + 1].rstrip(SPACE)) if last >= first else first
        return Transfer(chunk[:first], self.words(chunk[first:last]) if last > first else b"", chunk[last:])

    def joined(self, transfers: Iterable[Transfer]) -> bytes:
        """Ids of the text whose chunks' transfers are given in order."""
        ids, open_words = [], []
        for head, inner, tail in transfers:
            open_words.append(head)
            if inner is not None:
                ids += [self.words("".join(open_words)), inner]
                open_words = [tail]
        return b"".join([*ids, self.words("".join(open_words))])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers, as the library gives them."""
        return self.words(SPACE + text.replace(" ", SPACE)) if text else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space mark that encoding puts in front."""
        if not len(ids):
            return ""
        # The looked-up pieces lie one after another in memory.
        return str(self.text.take(pa.array(ids)).buffers()[2], "utf-8", "replace").removeprefix(" ")


@kept_between_tasks
def pieces(model: bytes) -> Pieces:
    """One compiled model for all tasks of a worker."""
    return Pieces(model)


def _encoded(doc_ids: list, parts: list[bytes], is_same: Iterable[bool]) -> pa.RecordBatch:
    sizes = np.array([len(p) // 4 for p in parts])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    ids = pa.array(np.frombuffer(b"".join(parts), np.int32))
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(offsets, ids), pa.array(sizes), pa.array(is_same)],
                                      names=["doc_id", "ids", "n_tokens", "round_trip"])


def encode_documents(docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ids, n_tokens, and whether decoding gives the text back.

    A null or empty text has no ids. Decoding differs only for texts that hold the space mark itself.
    Rows that share an id stay separate; other columns are ignored. Texts over ``chunk_chars`` characters are
    encoded chunk by chunk, in as many tasks as they need.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in column_values(batches, "doc_id", "text", keep=True):
            vocabulary = pieces(model)
            parts = [vocabulary.encode(t) for t in texts]
            yield _encoded(doc_ids, parts, [vocabulary.decode(np.frombuffer(p, np.int32)) == t for p, t in zip(parts, texts)])

    def transfers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, doc_ids, checks, places, chunks in column_values(batches, "row", "doc_id", "check", "place", "chunk", keep=True):
            heads, inner, tails = zip(*map(pieces(model).transfer, chunks))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(checks, pa.string()), pa.array(places, pa.int32()),
                 pa.array(heads, pa.string()), pa.array(inner, pa.binary()), pa.array(tails, pa.string())],
                names=["row", "doc_id", "check", "place", "head", "ids", "tail"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # long texts, so one at a time
                [doc_id], [check], [parts] = (batch.column(c).slice(row, 1).to_pylist() for c in ("doc_id", "check", "transfers"))
                vocabulary = pieces(model)
                ids = vocabulary.joined((t["head"], t["ids"], t["tail"]) for t in parts)
                text = vocabulary.decode(np.frombuffer(ids, np.int32))
                yield _encoded([doc_id], [ids], [sha256(text.encode()).hexdigest() == check])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    places = F.sequence(F.lit(0), F.floor(F.length("marked") / chunk_chars).cast("int"))
    chunks = (rows.where(is_long)
              .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("check"),
                      F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("marked"))
              .select("*", F.explode(places).alias("place"))
              .select("row", "doc_id", "check", "place", F.substring("marked", F.col("place") * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk"))
              .repartition("row", "place"))
    long = (chunks.mapInArrow(transfers, "row long, doc_id long, check string, place int, head string, ids binary, tail string")
            .groupBy("row", "doc_id", "check").agg(F.sort_array(F.collect_list(F.struct("place", "head", "ids", "tail"))).alias("transfers"))
            .mapInArrow(join, ENCODED))
    return rows.where(~is_long).mapInArrow(encode, ENCODED).unionByName(long)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_documents(table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
