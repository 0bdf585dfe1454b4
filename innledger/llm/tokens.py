"""Tokenize documents into chunks of token ids, using a ``tokenizers`` library tokenizer file."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from innledger.llm.batches import limit_arrow_batch_size, split_words, iter_text_batches

ID_BYTES = 4
BATCH_BYTES = 1 << 21
BATCH_ROWS = 1 << 13
WORD_CACHE_SIZE = 1 << 17
CHUNK_FIELDS = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}

# A plain word is a run of these Latin-1 letters followed by a run of this punctuation. The
# apostrophe and "<" are excluded because they begin contractions and special tokens.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return one row per chunk, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and ``eos_token_id`` is appended, so a null or empty text is one
    token. Documents longer than ``max_tokens`` are split into chunks of that size plus a remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows produce duplicate chunks.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(Tokenizer.from_buffer(tokenizer_broadcast.value))
        for batch in batches:
            for rows, texts in iter_text_batches(
                batch["text"], BATCH_BYTES, BATCH_ROWS
            ):
                encoded = (
                    ids + _serialize_ids([eos_token_id])
                    for ids in encoder.encode(texts)
                )
                doc_indices, *columns = zip(
                    *_iter_chunks(encoded, max_tokens), strict=True
                )
                arrays = map(pa.array, columns, CHUNK_FIELDS.values())
                doc_ids = batch["doc_id"][rows].take(list(doc_indices))
                yield pa.record_batch([doc_ids, *arrays], ["doc_id", *CHUNK_FIELDS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _iter_chunks(documents: Iterable[bytes], max_tokens: int) -> Iterator[tuple]:
    for doc_index, ids in enumerate(documents):
        for chunk_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            yield doc_index, chunk_index, start, len(chunk) // ID_BYTES, chunk


def _serialize_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class CachedEncoder:
    """A tokenizer wrapper that caches token ids per word for much faster encoding.

    If the tokenizer drops whitespace, ignores case and splits letters from punctuation, each
    distinct word needs encoding only once. A probe text checks this; if the check fails, the
    encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._plain_ids = lru_cache(WORD_CACHE_SIZE)(self._encode_plain)
        self._other_ids = lru_cache(WORD_CACHE_SIZE)(
            lambda word: self._encode_whole([word])[0]
        )
        self.wordwise = bool(tokenizer.normalizer and tokenizer.pre_tokenizer)
        if self.wordwise:
            self._spelling = {
                ord(char): self._spelled(char) for char in LETTERS + PUNCTUATION
            }
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            words = [
                *(f"Ab{char}" for char in LETTERS + PUNCTUATION),
                LETTERS + PUNCTUATION,
                *added_tokens,
            ]
            probe = [" ".join(words), " It's  42,\tthey\r\nsaid!!\v\f"]
            self.wordwise = self._encode_words(pa.array(probe)) == self._encode_whole(
                probe
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        return (
            self._encode_words(texts)
            if self.wordwise
            else self._encode_whole(texts.to_pylist())
        )

    def _spelled(self, char: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(char)
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_serialize_ids(encoding.ids) for encoding in encodings]

    def _encode_plain(self, segment: str) -> bytes:
        return _serialize_ids(
            [
                token.id
                for token in self._model.tokenize(segment.translate(self._spelling))
            ]
        )

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        letters = pc.utf8_rtrim(distinct_words, PUNCTUATION)
        punctuation = pc.utf8_ltrim(distinct_words, LETTERS)
        lengths = [
            pc.binary_length(part) for part in (letters, punctuation, distinct_words)
        ]
        is_plain = pc.equal(pc.add(*lengths[:2]), lengths[2])

        parts = []
        for values, encode_fn in (
            (pc.if_else(is_plain, pc.utf8_lower(letters), ""), self._plain_ids),
            (pc.if_else(is_plain, punctuation, ""), self._plain_ids),
            (pc.if_else(is_plain, "", distinct_words), self._other_ids),
        ):
            values = values.dictionary_encode()
            ids = pa.array(
                map(encode_fn, values.dictionary.to_numpy(False)), pa.binary()
            )
            parts.append(ids.take(values.indices))
        encoded_words = pc.binary_join_element_wise(*parts, b"").take(words.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, encoded_words), b""
        ).to_pylist()
