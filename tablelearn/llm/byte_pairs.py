"""Byte-level BPE token ids of whole texts, and texts from token ids.

Tokens are merged by Spark's higher-order functions. A word is a string with one character for each of its
tokens, at first one for each byte, and a second string names the token that each pair of neighbours would
make. Characters are numbered by rank, so the smallest one is the next merge; a literal map from pairs to
tokens tells what the merged token makes with its new neighbours.

Texts repeat their words, so documents are taken in blocks of some megabytes, and each block merges its
distinct words only once. Blocks are made of the rows that a task reads anyway: nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import SPACE, flat_bytes
from tablelearn.llm.texts import blocks as slices_of
from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: What counts as one word to encode.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4_000_000
#: Documents whose words are encoded beforehand, so that blocks needn't encode common words again. The number
#: changes the work, not the result.
COMMON_DOCUMENTS = 40_000
COMMON_WORDS = 600_000
_BUCKETS = 1 << 15
#: Stands for a word's ends and for "these two make no token".
_NONE = chr(0x10FFFF)


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(4)
def ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of every token in a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _character(number: int) -> str:
    return chr(number if number < 0xD800 else number + 0x800)


@lru_cache(4)
def _characters(path: str) -> dict[bytes, str]:
    """A character for every token: bytes by value, longer tokens after them by rank."""
    longer = sorted((t for t in ranks(path) if len(t) > 1), key=ranks(path).get)
    return {bytes([b]): chr(b) for b in range(256)} | {t: _character(256 + n) for n, t in enumerate(longer)}


def _merges(path: str) -> Column:
    """Literal map from two tokens' characters to that of the token they make, in buckets by the pair's CRC-32."""
    of = _characters(path)
    buckets: list[dict[str, str]] = [{} for _ in range(_BUCKETS)]
    for token, character in of.items():
        for cut in range(1, len(token)):
            if token[:cut] in of and token[cut:] in of:
                pair = of[token[:cut]] + of[token[cut:]]
                buckets[zlib.crc32(pair.encode()) % _BUCKETS][pair] = character
    return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), "array<map<string,string>>")


def merged(word: Column, path: str) -> Column:
    """The tokens of a word (binary), as a string with one character for each.

    The time grows with the square of a word's length; words are what PATTERN matches, not texts.
    """
    merges = _merges(path)

    def token(pair: Column) -> Column:
        return F.coalesce(F.get(merges, (F.crc32(pair.cast("binary")) % _BUCKETS).cast("int"))[pair], F.lit(_NONE))

    def merge(state: Column, best: Column) -> Column:
        at = F.instr(state["next"], best)
        tokens = F.overlay(state["tokens"], best, at, F.lit(2))
        beside = F.concat(token(F.substring(tokens, at - 1, F.lit(2))), token(F.substring(tokens, at, F.lit(2))))
        return F.struct(tokens.alias("tokens"), F.overlay(state["next"], beside, at - 1, F.lit(3)).alias("next"))

    def step(state: Column, _: Column) -> Column:
        best = F.array(F.array_min(F.split(state["next"], "")))
        return F.aggregate(best, state, lambda s, b: F.when(b < _NONE, merge(s, b)).otherwise(F.struct(s["tokens"].alias("tokens"), F.lit(_NONE).alias("next"))))

    tokens = F.concat(F.lit(_NONE), F.decode(word, "ISO-8859-1"), F.lit(_NONE))
    pairs = F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: token(F.substring(tokens, i, F.lit(2))))
    start = F.struct(tokens.alias("tokens"), F.array_join(pairs, "").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda s: F.substring(s["tokens"], F.lit(2), F.length(s["tokens"]) - 2))


def _joined(at: np.ndarray, count: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """The pieces pool[at : at + count], one after the other."""
    stops = np.cumsum(count)
    return pool[np.repeat(at - stops + count, count) + np.arange(stops[-1] if len(stops) else 0)]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of groups of values that stand one after the other."""
    total, stops = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[stops] - total[stops - sizes]


def _starts(count: np.ndarray) -> np.ndarray:
    return np.cumsum(count) - count


def _bytes_before(data: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.zeros(n, np.uint8), data])[: len(data)]


def _chunks(column: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut where white space follows something else, which no word reaches across, and chunks per text."""
    data, offsets = flat_bytes(column)
    last, second, third = (_bytes_before(data, n) for n in (1, 2, 3))
    # White space beyond ASCII ends in bytes that end other characters too: no cut where in doubt.
    wide = (last > 0x7F) & ((second == 0xC2) | ((third > 0xE0) & (third < 0xE4) & np.isin(second, [0x80, 0x81, 0x9A])))
    begins = SPACE[data] & ~SPACE[last] & ~wide
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    bounds = np.append(start, len(data)).astype(np.int64)
    whole = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return whole.dictionary_encode(), np.diff(np.searchsorted(start, offsets))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of (key, text) in tables of about BLOCK_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        for a, b in slices_of(batch["text"], BLOCK_BYTES):
            held.append(batch.slice(a, b - a))
            size += pc.sum(pc.binary_length(held[-1]["text"])).as_py() or 0
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


_NUMBERS = "chunks_of_text array<int>, chunks array<int>, words_of_chunk array<int>, words array<int>"


def _blocks(docs: DataFrame, key: str, text: str, common: pa.Array) -> DataFrame:
    """One row for each block of documents. ``new`` holds its distinct words but the ``common`` ones, and words
    are numbered through both lists; chunks are numbered through the block's distinct ones."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def words_of(table: pa.Table, split: Callable) -> pa.RecordBatch:
        chunks, per_text = _chunks(table["text"])
        found = [split(c) for c in chunks.dictionary.to_pylist()]
        words = pa.array([w for f in found for w in f], pa.string()).dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=common)
        new = words.dictionary.filter(pc.is_null(place))
        number = np.array(pc.fill_null(place, -1), np.int32)
        number[number < 0] = len(common) + np.arange(len(new))
        columns = table["key"], per_text, chunks.indices, np.fromiter(map(len, found), np.int32, len(found)), number[np.asarray(words.indices)], new
        return pa.RecordBatch.from_arrays([_one_list(c) for c in columns], ["keys", "chunks_of_text", "chunks", "words_of_chunk", "words", "new"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(PATTERN).findall
        for table in _gathered(batches):
            yield words_of(table, split)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(cut, f"keys array<{kind}>, {_NUMBERS}, new array<string>")


def _one_list(values: pa.ChunkedArray | pa.Array | np.ndarray) -> pa.ListArray:
    """A column of one row that holds all values."""
    if isinstance(values, np.ndarray):
        values = pa.array(values.astype(np.int32))
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _common_words(docs: DataFrame, key: str, text: str, path: str) -> pa.Table:
    """Columns word and tokens for the words that stand in most blocks of some COMMON_DOCUMENTS documents,
    COMMON_WORDS at most."""
    share = COMMON_DOCUMENTS / max(1, docs.count())
    some = docs.sample(share, seed=11) if share < 1 else docs
    words = _blocks(some, key, text, pa.array([], pa.string())).select(F.explode("new").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("blocks"))
    words = write_and_read(docs.sparkSession, words, scratch_dir(docs.sparkSession, "words"))
    least, n = 1 << 62, 0
    for blocks, held in words.groupBy("blocks").count().orderBy(F.desc("blocks")).collect():
        n += held
        least = blocks if n <= COMMON_WORDS else least
    return words.where(F.col("blocks") >= least).select("word", merged(F.col("word").cast("binary"), path).alias("tokens")).toArrow()


def _ids(tokens: pa.ChunkedArray | pa.Array, id_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words whose tokens are written as characters, one after the other, and ids per word."""
    points = np.frombuffer(flat_bytes(tokens)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    return id_of[np.where(points < 0xD800, points, points - 0x800)], np.asarray(pc.utf8_length(tokens))


def encoded(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, packed) for every row: the token ids of its whole text, as an array and as little-endian
    unsigned 32-bit integers.

    ``path`` is a vocabulary file of lines "base64 rank". Strings of special tokens count as ordinary text. Null
    and empty texts have no ids. Rows with a null or repeated key are kept as they are; other columns are
    ignored. An empty table gives an empty one.
    """
    common = _common_words(docs, key, text, path)
    id_of = np.array([ranks(path)[token] for token in _characters(path)], np.int32)
    common_ids, common_count = _ids(common["tokens"], id_of)
    blocks = _blocks(docs, key, text, common["word"].combine_chunks())
    tokens = F.transform("new", lambda w: merged(w.cast("binary"), path))
    kind = docs.schema[key].dataType.simpleString()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name].slice(row, 1).flatten() for name in batch.schema.names}
                per_text, chunks = np.asarray(one["chunks_of_text"]), np.asarray(one["chunks"])
                at, count, pool = chunk_ids(one)
                stops = np.concatenate([[0], np.cumsum(per_text)])
                for a in range(0, len(per_text), 1000):
                    some = per_text[a : a + 1000]
                    mine = chunks[stops[a] : stops[a + len(some)]]
                    ids = _joined(at[mine], count[mine], pool)
                    bounds = np.concatenate([[0], np.cumsum(_sums(count[mine], some))])
                    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([one["keys"].slice(a, len(some)), lists, packed.cast(pa.binary())], [key, "ids", "packed"])
            pa.default_memory_pool().release_unused()

    def chunk_ids(one: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each distinct chunk of a block start, how many there are, and all of them."""
        words, (new_ids, new_count) = np.asarray(one["words"]), _ids(one["tokens"], id_of)
        pool, count = np.concatenate([common_ids, new_ids]), np.concatenate([common_count, new_count])
        pool, count = _joined(_starts(count)[words], count[words], pool), _sums(count[words], np.asarray(one["words_of_chunk"]))
        return _starts(count), count, pool

    return blocks.withColumn("tokens", tokens).drop("new").mapInArrow(put_together, f"`{key}` {kind}, ids array<int>, packed binary")


def decoded(ids: Column, path: str) -> Column:
    """The bytes that an array of token ids stands for; ids without a token give nothing."""
    of = {rank: token for token, rank in ranks(path).items()}
    pieces = json.dumps([base64.b64encode(of.get(i, b"")).decode() for i in range(max(of) + 1)])
    # Strings may hold any bytes here: they are only joined, in one pass.
    pieces = F.from_json(F.lit(pieces), "array<binary>").cast("array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "").cast("binary")
