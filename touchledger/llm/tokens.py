"""Exact tokenization and token counts, with oversized texts split across tasks.

An oversized text is split into overlapping chunks, which are encoded with offsets. Tokens near a
chunk's edges may be wrong, so adjacent chunks are spliced at a shared token boundary that is
provably stable. A chunk with no such boundary in its overlap is retried with a larger overlap.

The stability guarantee applies to byte-level BPE. Its pre-tokenizer splits text into runs of
letters, digits or other symbols (each with at most one leading space), contractions, and runs of
whitespace. It uses no lookbehind, and merges never cross a split. If it splits a pair of characters
in isolation, it therefore splits them in any context, and the remaining text is encoded
independently. The exceptions are pairs that start with whitespace or an apostrophe, or that lie
inside a special token. Other tokenizers have no such guarantee, so their texts are not chunked.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchledger.llm.batches import byte_view, map_texts, chunk_ranges
from touchledger.llm.rows import valid_utf8_or_empty
from touchledger.operators.skew import salted_lookup_join
from touchledger.workspace import checkpoint, stored

TOKENIZER_FILE = "byte_bpe_50k.json"

_OVERLAP_GROWTH_FACTOR = 8
_CHUNKS_PER_BATCH = 16
# Batch sizes in bytes for word deduplication, word splitting and encoding, respectively.
_SHARED_WORDS_BYTES = 1 << 25
_CUT_BYTES = 1 << 18
_ENCODE_BYTES = 1 << 15
# Latin, Greek or Cyrillic letters with an optional leading space; never split by the pre-tokenizer.
_PLAIN_WORD = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = (
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
)
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHUNK_SCHEMA = (
    "digest string, start long, stop long, origin long, is_last boolean, text string"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 50_000,
    overlap_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each input row.

    Counts match the tokenizer library's output on the full text, without adding special tokens,
    truncating or padding. ``tokenizer_path`` is a ``tokenizers`` JSON file or a ``sentencepiece``
    ``.model`` file and only needs to exist on the submitting machine. It defaults to
    ``TOKENIZER_FILE`` in $TOKENIZER_DIR. Texts longer than ``chunk_chars`` are chunked.

    Null and empty texts have a count of 0, and invalid UTF-8 is replaced with U+FFFD. Null ids and
    duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), valid_utf8_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    columns = [F.col("id").alias(id_col), "n_bytes", "n_tokens"]
    if _is_sentencepiece(tokenizer_path):
        n_tokens = F.size(token_ids("text", tokenizer_path)).cast("long")
        return texts.withColumn("n_tokens", n_tokens).select(*columns)

    config = _read_tokenizer_config(tokenizer_path)
    config_json = json.dumps(config)
    can_chunk = _supports_chunking(config)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(config_json)
        count = encoder.count_by_words if can_chunk else encoder.count
        for texts in batches:
            ranges = chunk_ranges(byte_view(texts)[1], _SHARED_WORDS_BYTES)
            yield pa.array(
                np.concatenate([count(texts[start:stop]) for start, stop in ranges])
            )

    is_large = F.expr(
        f"{can_chunk} AND n_bytes > {chunk_chars} AND length(text) > {chunk_chars}"
    )
    small_counts = texts.where(~is_large).withColumn(
        "n_tokens", F.arrow_udf(count_batches, "long")("text")
    )
    large_texts = stored(
        texts.where(is_large).withColumn("digest", F.sha2("text", 256))
    )
    margin = max((len(token["content"]) for token in config["added_tokens"]), default=1)
    totals = _count_tokens_in_chunks(
        large_texts, config_json, chunk_chars, overlap_chars + margin
    )
    large_counts = salted_lookup_join(large_texts, totals, "digest", "id")
    return small_counts.select(*columns).union(large_counts.select(*columns))


def token_ids(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Return token ids consistent with ``count_tokens``; null or empty text has no tokens."""
    if _is_sentencepiece(tokenizer_path):
        return map_texts(
            _SentencePieceTokenizer(Path(tokenizer_path).read_bytes()),
            "array<int>",
            text,
        )

    config = _read_tokenizer_config(tokenizer_path)
    config_json = json.dumps(config)
    can_chunk = _supports_chunking(config)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(config_json)
        encode = encoder.encode_by_words if can_chunk else encoder.encode
        for texts in batches:
            ranges = chunk_ranges(byte_view(texts)[1], _SHARED_WORDS_BYTES)
            yield pa.concat_arrays(
                [encode(texts[start:stop]) for start, stop in ranges]
            )

    return F.arrow_udf(encode_batches, "array<int>")(valid_utf8_or_empty(text))


def _is_sentencepiece(path: str | None) -> bool:
    return path is not None and Path(path).suffix == ".model"


def _read_tokenizer_config(path: str | None) -> dict:
    """Load a tokenizer config with truncation, padding and post-processing disabled."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    overrides = dict.fromkeys(["truncation", "padding", "post_processor"])
    return json.loads(file.read_text("utf-8")) | overrides


def _supports_chunking(config: dict) -> bool:
    """Check whether the stable-boundary guarantee in the module docstring applies."""
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    context_options = ("lstrip", "rstrip", "single_word")
    return (
        byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["normalizer"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    )


def _count_tokens_in_chunks(
    large_texts: DataFrame, config_json: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` for each distinct text, keyed by ``digest``."""

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(config_json)
            chunks = batch.drop_columns("digest").to_struct_array()
            counts = [
                encoder.count_between_splices(**chunk.as_py()) for chunk in chunks
            ]
            yield batch.select(["digest", "start"]).append_column(
                "n", pa.array(counts, pa.int64())
            )

    texts = large_texts.select("digest", "text").dropDuplicates(["digest"])
    pending = texts.withColumn(
        "starts", F.expr(f"sequence(0L, length(text) - 1, {chunk_chars})")
    )
    attempts = []
    while True:
        chunks = _split_into_chunks(pending, chunk_chars, overlap).repartition(
            "digest", "start"
        )
        encoded = chunks.mapInArrow(encode_chunks, "digest string, start long, n long")
        attempts.append(checkpoint(encoded))
        failed = attempts[-1].where("n IS NULL")
        if failed.isEmpty():
            by_text = reduce(DataFrame.union, attempts).groupBy("digest")
            return by_text.agg(F.sum("n").alias("n_tokens"))
        retries = failed.groupBy("digest").agg(F.collect_list("start").alias("starts"))
        pending = texts.join(retries, "digest")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(pending: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into chunks from ``start`` to ``stop``, extended by ``overlap`` on each side.

    ``origin`` is the offset of the chunk's ``text`` in the full text.
    """

    def iter_chunks(digest: str, text: str, starts: list[int]) -> Iterator[dict]:
        for start in starts:
            stop = start + chunk_chars
            origin = max(start - overlap, 0)
            metadata = {
                "digest": digest,
                "start": start,
                "stop": stop,
                "origin": origin,
            }
            chunk_end = stop + overlap
            yield {
                **metadata,
                "is_last": chunk_end >= len(text),
                "text": text[origin:chunk_end],
            }

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        chunks = (chunk for row in rows for chunk in iter_chunks(**row))
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk_batch))

    return pending.mapInArrow(split_batches, _CHUNK_SCHEMA)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be split without changing its tokens.

    It is safe to split before a word's leading space, between an ASCII letter and a following ASCII
    non-letter, and after a single newline. Only bytes that cannot begin a whitespace character
    count as the start of a word.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii = data < 0x80
    starts_word = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    mask = np.zeros(len(data), bool)
    mask[:-1] = (data[:-1] == ord(" ")) & starts_word[1:]
    mask[1:] |= is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    mask[2:] |= (
        is_ascii[:-2] & starts_word[:-2] & (data[1:-1] == ord("\n")) & starts_word[2:]
    )
    return mask


class _SentencePieceTokenizer:
    """Encodes texts with a SentencePiece model that is loaded once per task."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class _Encoder:
    """Per-task wrapper around a Hugging Face tokenizer."""

    def __init__(self, config_json: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(config_json)
        self.specials = [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for start, stop in chunk_ranges(byte_view(texts)[1], _ENCODE_BYTES):
            batch = texts[start:stop].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            counts[start:stop] = list(map(len, encodings))
        return counts

    def count_by_words(self, texts: pa.Array) -> np.ndarray:
        """Like ``count``, but encode each distinct word only once."""
        word_batches, text_offsets = self._coded_words(texts)
        counts = self._count_words(word_batches[-1].dictionary)
        prefix_sums = (
            np.append(0, np.cumsum(counts[batch.indices.to_numpy()]))
            for batch in word_batches
        )
        return np.concatenate(
            [
                np.diff(sums[offsets])
                for sums, offsets in zip(prefix_sums, text_offsets, strict=True)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        id_arrays = []
        for start, stop in chunk_ranges(byte_view(texts)[1], _ENCODE_BYTES):
            batch = texts[start:stop].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_arrays)

    def encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        """Like ``encode``, but encode each distinct word only once."""
        word_batches, text_offsets = self._coded_words(texts)
        token_lookup = self.encode(word_batches[-1].dictionary)
        id_arrays = []
        for batch, offsets in zip(word_batches, text_offsets, strict=True):
            by_word = token_lookup.take(batch.indices)
            id_arrays.append(
                pa.ListArray.from_arrays(by_word.offsets.take(offsets), by_word.values)
            )
        return pa.concat_arrays(id_arrays)

    def count_between_splices(
        self, text: str, origin: int, start: int, stop: int, is_last: bool
    ) -> int | None:
        """Count the tokens between the first stable boundaries at or after ``start`` and ``stop``.

        Return None if the chunk ends before the second boundary is found. Splice points do not
        depend on the overlap, so adjacent chunks stay aligned even if only one was extended.
        """
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        boundaries = [begin for begin, _ in encoding.offsets]
        search_end = len(text) - (
            0 if is_last else max(map(len, self.specials), default=0)
        )

        def find_splice(position: int) -> int | None:
            tokens = range(
                *(
                    bisect_left(boundaries, offset)
                    for offset in (position - origin, search_end)
                )
            )
            stable = (
                token for token in tokens if self._is_stable(text, boundaries[token])
            )
            return next(stable, len(boundaries) if is_last else None)

        if (start_token := find_splice(start) if start else 0) is None:
            return 0
        return (
            None
            if (stop_token := find_splice(stop)) is None
            else stop_token - start_token
        )

    def _coded_words(
        self, texts: pa.Array
    ) -> tuple[list[pa.Array], tuple[np.ndarray, ...]]:
        """Run ``_words`` in batches and dictionary-encode the words with a shared dictionary."""
        ranges = chunk_ranges(byte_view(texts)[1], _CUT_BYTES)
        words, text_offsets = zip(
            *(self._words(texts[start:stop]) for start, stop in ranges)
        )
        return pa.chunked_array(words).dictionary_encode().chunks, text_offsets

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat word array and return it with each text's start index.

        The array ends with an empty sentinel. Texts containing a special token are not split.
        """
        data, offsets = byte_view(texts)
        is_boundary = np.append(_word_boundary_mask(data), True)
        is_boundary[offsets[1:] - 1] = False
        for special in self.specials:
            for index in pc.indices_nonzero(
                pc.match_substring(texts, special)
            ).to_pylist():
                is_boundary[offsets[index] : offsets[index + 1]] = False
        is_boundary[offsets] = True
        word_offsets = np.append(np.flatnonzero(is_boundary), len(data)).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, offsets)

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Like ``count``, but skip pre-tokenization for words matching ``_PLAIN_WORD``."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = (
            words.filter(is_plain).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        byte_level_words = (
            word.decode("latin-1").translate(_BYTE_TO_UNICODE) for word in plain_words
        )
        counts = np.zeros(len(words), np.int32)
        counts[is_plain] = list(
            map(len, map(self.tokenizer.model.tokenize, byte_level_words))
        )
        counts[~is_plain] = self.count(words.filter(~is_plain))
        return counts

    def _is_stable(self, text: str, offset: int) -> bool:
        pair = text[offset - 1 : offset + 1]
        in_special = any(
            special
            in text[max(offset - len(special) + 1, 0) : offset + len(special) - 1]
            for special in self.specials
        )
        if in_special or pair[0].isspace() or pair[0] == "'":
            return False
        return len(self.tokenizer.pre_tokenizer.pre_tokenize_str(pair)) == 2
