"""Token counts by a finite-state transducer, without running the tokenizer.

The vocabulary of a word-level BPE tokenizer is compiled into a transducer whose steps carry the
change of the token count. Texts are read in chunks. White space always ends a word, so a chunk's
effect on any text around it is fully told by the part before its first white space, the count of
the words between, and the part after its last white space. These chunk maps join associatively:
they are built in parallel, gathered per document as small rows, and folded in order.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import column_values, kept_between_tasks, table
from donorscope.llm.token_files import byte_letters
from donorscope.llm.transducer import Transducer

CHUNK_CHARS = 1 << 16
CACHED_WORDS = 400_000
WORD_END = "</w>"
EDGES = regex.compile(r"(\P{White_Space}*)(?:\p{White_Space}(.*)\p{White_Space}|\p{White_Space})(\P{White_Space}*)",
                      regex.DOTALL)
# Python's split() also cuts at these four separators, which are not white space to the tokenizer.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _symbols(piece: str) -> tuple[str, ...]:
    """A vocabulary entry's symbols; the end-of-word mark belongs to the last one."""
    if not piece.endswith(WORD_END) or piece == WORD_END:
        return tuple(piece)
    letters = piece[:-len(WORD_END)]
    return (*letters[:-1], letters[-1] + WORD_END)


class WordCounts(dict):
    """Text without white space -> its number of tokens.

    ``tokenizer_json`` describes a BPE tokenizer that composes characters (NFC), lower-cases, cuts
    words by a pattern and marks word ends. Counts of the first words met are kept.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        ranks = {tuple(map(_symbols, pair)): i for i, pair in enumerate(model["merges"])}
        self.transducer = Transducer({_symbols(p): i for p, i in model["vocab"].items()},
                                     lambda a, b: ranks.get((a, b)))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)))

    def __missing__(self, text: str) -> int:
        total = 0
        for word in self.words.findall(text):
            *letters, last = (self.letters[b] for b in word.encode("utf-8", "replace"))
            total += self.transducer.count([*letters, last + WORD_END])
        if len(self) < CACHED_WORDS:
            self[text] = total
        return total

    def of(self, text: str) -> int:
        """Tokens of a text that starts and ends at word boundaries; special strings count as one each."""
        if any(s in text for s in self.special):
            return (len(self.special_pattern.findall(text))
                    + sum(self.of(part) for part in self.special_pattern.split(text)))
        # Lower-casing is by character: a final capital sigma becomes the ordinary small one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(s in text for s in SEPARATORS):
            return sum(map(self.__getitem__, regex.split(r"\p{White_Space}+", text)))
        return sum(map(self.__getitem__, text.split()))


@kept_between_tasks
def word_counts(tokenizer_json: str) -> WordCounts:
    """One compiled tokenizer for all tasks of a worker."""
    return WordCounts(tokenizer_json)


def chunk_map(text: str, counts: WordCounts) -> tuple[str, int | None, str]:
    """(text before the first white space, tokens between, text after the last); None and no end if
    the chunk has no white space."""
    edges = EDGES.fullmatch(text)
    if edges is None:
        return text, None, ""
    return edges[1], counts.of(edges[2] or ""), edges[3]


def folded(maps: Iterable[tuple[str, int | None, str]], counts: WordCounts) -> int:
    """Tokens of the document whose chunk maps are given in order."""
    total, open_word = 0, []
    for head, tokens, tail in maps:
        open_word.append(head)
        if tokens is not None:
            total += counts.of("".join(open_word)) + tokens
            open_word = [tail]
    return total + counts.of("".join(open_word))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    A null or empty text has no bytes and no tokens; rows that share an id, or have none, are counted
    one by one; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def maps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(tokenizer_json)
        for rows, ids, places, texts in column_values(batches, "row", "doc_id", "place", "chunk", keep=True):
            heads, tokens, tails = zip(*(chunk_map(t, counts) for t in texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                 pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(heads, pa.string()),
                 pa.array(tokens, pa.int64()), pa.array(tails, pa.string())],
                names=["row", "doc_id", "place", "n_bytes", "head", "tokens", "tail"])

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(tokenizer_json)
        for ids, sizes, parts in column_values(batches, "doc_id", "n_bytes", "maps", keep=True):
            totals = [folded(((m["head"], m["tokens"], m["tail"]) for m in row), counts) for row in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array([n > limit for n in totals])], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce("text", F.lit(""))
    places = F.sequence(F.lit(0), F.floor(F.length("text") / chunk_chars).cast("int"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       text.alias("text"))
    chunks = (rows.select("*", F.explode(places).alias("place"))
              .select("row", "doc_id", "place",
                      F.substring("text", F.col("place") * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk")))
    mapped = chunks.mapInArrow(maps, "row long, doc_id long, place int, n_bytes long, head string, tokens long, "
                                     "tail string")
    per_document = mapped.groupBy("row", "doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("place", "head", "tokens", "tail"))).alias("maps"))
    return per_document.mapInArrow(fold, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    return token_counts(table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
