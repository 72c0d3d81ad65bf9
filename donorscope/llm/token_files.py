"""Token ids in bit-packed block files.

Every id takes the fewest bits that hold the vocabulary. Documents are sorted by id over range
partitions; each partition is a shard, and each row of the written Parquet table is a block of
whole documents: its place in the shard, the ids and offsets of its documents, and the packed
token ids. A block unpacks with a fixed number of numpy operations, and the offsets give random
access to one document. Spark's writer commits the files, so a repeated task leaves no partial
or doubled block, and any store Spark can write to will do.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import kept_between_tasks, pieces, table
from donorscope.session import scratch_path

LANES = 64
BLOCK_TOKENS = 1 << 16
CACHED_WORDS = 1_000_000  # about 250 MB in each Python worker
SENTENCE_MARKS = {*".,;:!?"}
# The word pattern that byte-level BPE vocabularies of this family are trained with.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_SCHEMA = ("shard int, block int, first_token long, n_tokens long, bits int, "
                "doc_ids array<long>, doc_offsets array<long>, packed binary")
DOC_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (1 to 32); 64 ids fill ``bits`` 64-bit words."""
    lanes = np.zeros(-(-len(ids) // LANES) * LANES, np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(-1, LANES).T.copy()
    words = np.zeros((bits, lanes.shape[1]), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block as 32-bit unsigned integers."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((LANES, words.shape[1]), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & mask
    return lanes.T.reshape(-1)[:count]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others for code points from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordIds(dict):
    """Word -> its token ids as little-endian 32-bit integers, asked of the tokenizer's model.

    Ids of the first words met are kept, which include the frequent ones; later words are asked again.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = byte_letters()

    def asked(self, word: str) -> bytes:
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.asked(word)
        if len(self) < CACHED_WORDS // 4:
            self[word] = ids
        return ids


class SpacedIds(dict):
    """Text between two spaces -> the ids of a space and that text."""

    def __init__(self, words: WordIds):
        super().__init__()
        self.words = words

    def __missing__(self, unit: str) -> bytes:
        if unit.isalpha():
            ids = self.words.asked(" " + unit)
        elif unit[-1:] in SENTENCE_MARKS and unit[:-1].isalpha():
            return self[unit[:-1]] + self.words[unit[-1]]
        else:
            ids = b"".join(map(self.words.__getitem__, WORDS.findall(" " + unit)))
        if len(self) < CACHED_WORDS:
            self[unit] = ids
        return ids


@kept_between_tasks
def byte_level_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Texts -> token ids of each (little-endian 32-bit), by a byte-level BPE tokenizer without normalizer.

    A single space always starts a word, so texts are cut there, and each distinct unit of a batch is
    looked up once. Where white space stands before a space, the word pattern runs over the whole text; a
    text that holds one of the tokenizer's special strings goes through the tokenizer whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = "|".join(regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "$^."
    white = "".join(c for c in map(chr, range(0x3001)) if regex.match(r"\p{White_Space}", c))
    words = WordIds(tokenizer)
    spaced = SpacedIds(words)

    def by_pattern(text: str) -> bytes:
        return b"".join(map(words.__getitem__, WORDS.findall(text)))

    def encode(texts: pa.Array) -> list[bytes]:
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, special)
        uncut = pc.or_(whole, pc.match_substring_regex(texts, f"[{white}] "))
        units = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        starts = units.offsets.to_numpy()
        distinct = units.flatten().dictionary_encode()
        places = distinct.indices.to_numpy().copy()
        first = distinct.take(pa.array(starts[:-1])).to_pylist()  # no space stands before these
        places[starts[:-1]] = len(distinct.dictionary) + np.arange(len(texts))
        ids = pa.array([*map(spaced.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)), *map(by_pattern, first)],
                       pa.large_binary()).take(pa.array(places))
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[starts]
        encoded = [data[a:b].to_pybytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        for i in np.flatnonzero(uncut.to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            encoded[i] = (array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                          if whole[i].as_py() else by_pattern(text))
        return encoded

    return encode


def _blocks(batches: Iterable[pa.RecordBatch], encode: Callable[[pa.Array], list[bytes]], end: bytes,
            bits: int) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                        ("n_tokens", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_offsets", pa.list_(pa.int64())), ("packed", pa.binary())])
    block, first, ids, offsets, parts = 0, 0, [], [0], []

    def row() -> pa.RecordBatch:
        packed = pack(np.frombuffer(b"".join(parts), "<u4"), bits)
        values = (shard, block, first, offsets[-1], bits, ids, offsets, packed)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    for piece in pieces(batches, keep=True):
        for doc_id, encoded in zip(piece.column("doc_id").to_pylist(), encode(piece.column("text"))):
            part = encoded + end
            ids.append(doc_id)
            parts.append(part)
            offsets.append(offsets[-1] + len(part) // 4)
            if offsets[-1] >= BLOCK_TOKENS:
                yield row()
                block, first, ids, offsets, parts = block + 1, first + offsets[-1], [], [0], []
    if ids:
        yield row()


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each and write the block table.

    A null text counts as empty; an empty table gives an empty block table; rows that share an id
    stay separate documents, next to each other; other columns are ignored.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True) - 1, end_id)
    bits = max(1, int(largest).bit_length())
    end = np.array([end_id], "<u4").tobytes()
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(lambda batches: _blocks(batches, byte_level_encoder(tokenizer_json), end, bits), BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The block table with ``start``, the number of tokens in all blocks before each one.

    Only one total per shard is added up in order; there are as many shards as write tasks.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_tokens"))
    before = totals.select("shard", F.expr(
        "coalesce(sum(_tokens) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
        .alias("_before"))
    return (blocks.join(F.broadcast(before), "shard")
            .withColumn("start", F.col("_before") + F.col("first_token")).drop("_before"))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["packed"], row["bits"], row["n_tokens"]).astype("<u4")
            offsets = np.array(row["doc_offsets"])
            checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + offsets[:-1]),
                 pa.array(np.diff(offsets)), pa.array(checks, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(blocks: DataFrame) -> DataFrame:
    """Per document, from the unpacked blocks: where its ids start, how many there are, their CRC-32."""
    return (blocks.select("start", "n_tokens", "bits", "doc_ids", "doc_offsets", "packed")
            .mapInArrow(_documents, DOC_SCHEMA))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as packed blocks, read them back and list each document's place."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(table(spark, data_dir, "documents"), path,
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_index(read_token_blocks(spark, path))
