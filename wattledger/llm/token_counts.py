"""Per-document token counts, computed without sending token ids out of the Python worker."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattledger.llm.arrays import (
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    text_slices,
)
from wattledger.llm.pieces import (
    CHAR_CLASS_BOUNDARY,
    PIECE_BATCH_BYTES,
    library_encoder,
    read_tokenizer_definition,
)
from wattledger.llm.tasks import WorkerSingleton

_SEGMENT_CHARS = 1024
_SEGMENT_BOUNDARY = re.compile(
    rf"(?<=\w) (?=\w)|(?:{CHAR_CLASS_BOUNDARY.pattern})(?!\s)"
)
# SentencePiece represents a space as U+2581.
_MULTIWORD_TOKEN_PATTERN = re.compile("[^▁]▁")
_PROBE_TEXT = "of the " * 300 + "漢字12、かな。x2=y;" * 600


class SentencePieceCounter:
    """Counts SentencePiece tokens, splitting text into segments at boundaries that no token spans.

    The model prepends a space to every input. When splitting on a single space between words, this
    prefix replaces the removed space. When splitting at a character class boundary, the next
    segment overlaps by one character, and that character's token count is subtracted.
    """

    def __init__(self, model_proto: bytes, batch_bytes: int):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._batch_bytes = batch_bytes
        vocabulary = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self._joined = set(chain.from_iterable(map(pairwise, vocabulary)))
        [segmented_count], expected_count = self.count(pa.array([_PROBE_TEXT])), len(
            self._model.encode(_PROBE_TEXT)
        )
        if (
            any(map(_MULTIWORD_TOKEN_PATTERN.search, vocabulary))
            or segmented_count != expected_count
        ):
            raise ValueError(
                "This tokenizer gives other tokens when a text is cut between words"
            )

    def _segments(self, text: str) -> Iterator[tuple[bytes, int]]:
        """Yield ``(segment, sign)`` pairs, where the sign adds or subtracts the segment's count."""
        start, search_from = 0, _SEGMENT_CHARS
        while boundary := _SEGMENT_BOUNDARY.search(text, search_from):
            split_at = boundary.start()
            if not boundary[0] and (text[split_at - 1], text[split_at]) in self._joined:
                search_from = split_at + 1
                continue
            yield text[start:split_at].encode(), 1
            if not boundary[0]:
                yield text[split_at - 1].encode(), -1
            start = split_at + 1 if boundary[0] else split_at - 1
            search_from = split_at + _SEGMENT_CHARS
        yield text[start:].encode(), 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments_by_text = [
            list(self._segments(text or "")) for text in texts.to_pylist()
        ]
        segments, signs = map(list, zip(*chain.from_iterable(segments_by_text)))
        batches = balanced_slices(
            lengths_to_offsets(list(map(len, segments))), self._batch_bytes
        )
        encoded = (
            self._model.encode(segments[batch], num_threads=1) for batch in batches
        )
        counts = np.fromiter(map(len, chain.from_iterable(encoded)), np.int64) * signs
        return Ragged(
            counts, lengths_to_offsets(list(map(len, segments_by_text)))
        ).sums(counts)


def _build_token_counter(
    spark: SparkSession, tokenizer_path: str, batch_bytes: int
) -> WorkerSingleton:
    """Build the per-worker counter, validating the tokenizer on the driver before any job starts."""
    if not tokenizer_path.endswith(".model"):
        return WorkerSingleton(
            spark,
            library_encoder,
            read_tokenizer_definition(tokenizer_path),
            batch_bytes,
        )
    model_proto = Path(tokenizer_path).read_bytes()
    SentencePieceCounter(model_proto, batch_bytes)
    return WorkerSingleton(spark, SentencePieceCounter, model_proto, batch_bytes)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    *,
    text_col: str = "text",
    batch_bytes: int = PIECE_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Uses ``sentencepiece`` if ``tokenizer_path`` is a ``.model`` file and ``tokenizers`` otherwise,
    without adding special tokens, truncating or padding. A special token string within a text is
    ordinary text to ``sentencepiece`` but a single token to ``tokenizers``. Texts in any script are
    split at safe boundaries and encoded in batches of about ``batch_bytes``, so very long texts are
    counted in full with bounded memory. Only spans that the tokenizer treats as a single word stay
    unsplit. Tokenizers without safe boundaries are rejected. No shuffle is required.

    Null text is treated as empty. All rows, including duplicates, and all columns are preserved,
    except that existing columns with the same names as the added ones are overwritten.
    """
    counter = _build_token_counter(docs.sparkSession, str(tokenizer_path), batch_bytes)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = [
            counter.get().count(texts[batch])
            for batch in text_slices(texts, batch_bytes)
        ]
        return pa.array(np.concatenate(counts))

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    docs_with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text_col)}
    )
    return docs_with_counts.withColumn("over_limit", F.col("n_tokens") > limit)
