"""Detect benchmark items in training documents using BM25 retrieval and overlap verification.

Items are indexed by word n-grams, ignoring case and punctuation. Questions and answers are indexed
separately so that a long answer cannot mask a leaked question. Each document passage is a query
that retrieves all entries scoring at least a given fraction of their self-match score. Passages
overlap by half and are twice as long as the longest entry, so every leak fits within one passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattledger.llm.arrays import (
    SMALL_BATCH_BYTES,
    Ragged,
    find_sorted,
    split_text_batches,
)
from wattledger.llm.block_max_wand import BlockMaxIndex
from wattledger.llm.tasks import NODE_TYPE, WorkerSingleton, salted_lookup, node_key
from wattledger.llm.words import hash_alphanumeric_words, ngrams
from wattledger.sources.scratch import materialize, new_scratch_path, stage

_FULL_SCORE = 1 << 30
_MIN_STRIDE = 64
# Allow for a label such as "The answer is" between an item's question and answer.
_MAX_GAP_WORDS = 4
_QUESTION_MARKS = "?？؟"
_HASH_LIST_TYPE = pa.list_(pa.int64())
_POSITION_FIELDS = dict.fromkeys(["question_words", "first", "past"], pa.int64())
_ENTRY_LIST_TYPE = pa.list_(
    pa.struct({"words": _HASH_LIST_TYPE, **_POSITION_FIELDS, "terms": _HASH_LIST_TYPE})
)
_MATCH_SCHEMA = (
    f"node {NODE_TYPE}, item_id bigint, score double, first_word bigint, "
    "question_overlap double, answer_overlap double, leaked boolean"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An entry is retrieved if it reaches ``min_score`` of its BM25 self-match score. A question or
    answer overlaps the document if ``min_overlap`` of its words are covered by terms that occur
    close together in the document. An item has leaked if both parts overlap, or if one does with at
    least ``min_words`` words.

    A term is an n-gram of ``term_words`` words, or the entire text if it is shorter. In scripts
    without spaces, each character is a word. A part shorter than ``min_words`` is not enough
    evidence on its own and is not indexed; if both parts are that short, the whole item is indexed
    as one entry.
    """

    term_words: int = 3
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.2
    min_overlap: float = 0.7
    min_words: int = 8


def split_benchmark_items(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each item's text into ``question`` and ``answer`` columns.

    The question ends at the last question mark. Text without one is treated as a completion task:
    the first half of its words is the question and the rest is the answer.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"\s*+\S+"), 0)
    first_half = F.array_join(
        F.slice(words, 1, F.ceil(F.size(words) / 2).cast("int")), ""
    )
    normalized = F.translate(text, _QUESTION_MARKS, "?" * len(_QUESTION_MARKS))
    last_mark_pos = F.length(text) - F.length(F.substring_index(normalized, "?", -1))
    split_pos = F.when(normalized.contains("?"), last_mark_pos).otherwise(
        F.length(first_half)
    )
    return benchmark.withColumns(
        {"question": F.left(text, split_pos), "answer": F.substr(text, split_pos + 1)}
    )


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    row = Ragged(words.view(np.uint64), np.array([0, len(words)]))
    return ngrams(row, width).values.view(np.int64)


def _indexed_spans(
    n_question_words: int, n_words: int, min_words: int
) -> list[tuple[int, int]]:
    """Return the question and answer spans of at least ``min_words``, or else the whole item."""
    spans = [(0, n_question_words), (n_question_words, n_words)]
    return [(start, stop) for start, stop in spans if stop - start >= min_words] or [
        (0, n_words)
    ]


def _build_index_entries(
    items: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Build index entries for distinct items, with the ``terms`` of words ``[first, past)``."""

    def index_item(question: np.ndarray, answer: np.ndarray) -> list[tuple]:
        words = np.concatenate([question, answer]).view(np.int64)
        entries = []
        for start, stop in _indexed_spans(
            len(question), len(words), thresholds.min_words
        ):
            if width := min(thresholds.term_words, stop - start):
                terms = _hash_ngrams(words[start:stop], width)
                entries.append((words, len(question), start, stop, terms))
        return entries

    @F.arrow_udf(from_arrow_type(_ENTRY_LIST_TYPE))
    def build_entries(questions: pa.Array, answers: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    index_item,
                    hash_alphanumeric_words(questions),
                    hash_alphanumeric_words(answers),
                )
            ),
            _ENTRY_LIST_TYPE,
        )

    distinct_items = items.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    item_hash = F.xxhash64(F.to_json(F.struct("*"))).alias("item")
    entries = distinct_items.select(
        item_hash, "item_id", F.inline_outer(build_entries("question", "answer"))
    )
    keyed = entries.withColumn("entry", F.xxhash64("item", "first")).drop("item")
    return materialize(keyed).where(F.col("terms").isNotNull())


def _with_bm25_weights(
    entries: DataFrame,
    n_entries: int,
    mean_terms: float,
    thresholds: ContaminationThresholds,
) -> DataFrame:
    """Add a ``postings`` column with each entry's distinct terms and their BM25 weights."""
    entry_terms = entries.select(
        "entry", F.size("terms").alias("n"), F.explode("terms").alias("term")
    )
    postings = entry_terms.groupBy("term", "entry", "n").agg(F.count("*").alias("tf"))
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("df"))
    tf, df = F.col("tf"), F.col("df")
    length_norm = thresholds.k1 * (
        1 - thresholds.b + thresholds.b * F.col("n") / mean_terms
    )
    weight = (
        F.log1p((n_entries - df + 0.5) / (df + 0.5))
        * tf
        * (thresholds.k1 + 1)
        / (tf + length_norm)
    )
    term_weights = F.sort_array(
        F.collect_list(F.struct("term", weight.alias("weight")))
    )
    weighted = (
        postings.join(doc_freqs, "term")
        .groupBy("entry")
        .agg(term_weights.alias("postings"))
    )
    return entries.drop("terms").join(weighted, "entry")


class _EntryMatch(NamedTuple):
    """An entry's position in a document, with its item's question and answer overlap ratios."""

    first_word: int
    question_overlap: float | None
    answer_overlap: float | None
    leaked: bool


class _ShardMatcher:
    """Retrieves and verifies the entries of one index shard."""

    def __init__(
        self, thresholds: ContaminationThresholds, stride: int, entries: pa.Table
    ):
        self._leakage, self._stride = thresholds, stride
        self._item_ids = entries["item_id"].combine_chunks()
        self._words = Ragged.of_lists(entries["words"])
        split, start, stop = (entries[name].to_numpy() for name in _POSITION_FIELDS)
        self._cuts = np.column_stack([start, stop, split])
        self._widths = np.unique(np.minimum(stop - start, thresholds.term_words))
        postings = entries["postings"].combine_chunks()
        entry_ids = postings.value_parent_indices().to_numpy()
        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        impacts = np.ceil(
            _FULL_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
        )
        self._index = BlockMaxIndex(terms, entry_ids, impacts.astype(np.int64))

    def _retrieve(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's passage start (a word offset in the batch), entry and score."""
        cursors = []
        for width in self._widths:
            terms = ngrams(words, width)
            hits, term_ids = self._index.find_terms(terms.values.view(np.int64))
            rows = np.searchsorted(terms.offsets, hits, "right") - 1
            if width == 1 < self._leakage.term_words:
                # Match single-word items only against single-word documents.
                hits, term_ids, rows = np.stack([hits, term_ids, rows])[
                    :, words.lengths[rows] == 1
                ]
            stride_starts = (hits - terms.offsets[rows]) // self._stride * self._stride
            for starts in (stride_starts, np.maximum(stride_starts - self._stride, 0)):
                cursors.append(words.offsets[rows] + starts << 32 | term_ids)
        starts, query_terms = np.divmod(np.unique(np.concatenate(cursors)), 1 << 32)
        return self._index.search(
            starts, query_terms, max(1, int(self._leakage.min_score * _FULL_SCORE))
        )

    def _covered(self, part: np.ndarray, passage: np.ndarray) -> int:
        """Count the words of ``part`` covered by n-grams that also occur in ``passage``."""
        width = min(self._leakage.term_words, len(part))
        _, found = find_sorted(
            np.sort(_hash_ngrams(passage, width)), _hash_ngrams(part, width)
        )
        return int(np.convolve(found, np.ones(width, bool)).sum())

    def _verify(
        self, entry_id: int, doc_words: np.ndarray, passage_start: int
    ) -> _EntryMatch:
        """Measure overlap at the entry's densest cluster of hits, and for the other part nearby."""
        thresholds, words, (start, stop, split) = (
            self._leakage,
            self._words[entry_id],
            self._cuts[entry_id],
        )
        width = min(thresholds.term_words, stop - start)
        passage_terms = _hash_ngrams(
            doc_words[passage_start : passage_start + 2 * self._stride + width - 1],
            width,
        )
        _, is_hit = find_sorted(
            np.sort(_hash_ngrams(words[start:stop], width)), passage_terms
        )
        hits = passage_start + np.flatnonzero(is_hit)
        cluster_ends = np.searchsorted(hits, hits + 2 * (stop - start))
        densest = np.argmax(cluster_ends - np.arange(len(hits)))
        match_start = hits[densest]
        match_end = hits[cluster_ends[densest] - 1] + width

        overlaps, has_standalone_match = [], False
        for span in ((0, split), (split, len(words))):
            part = words[slice(*span)]
            margin = 0 if span == (start, stop) else 2 * len(part) + _MAX_GAP_WORDS
            covered = len(part) and self._covered(
                part, doc_words[max(match_start - margin, 0) : match_end + margin]
            )
            overlaps.append(covered / len(part) if len(part) else None)
            has_standalone_match |= (
                covered >= thresholds.min_words
                and overlaps[-1] >= thresholds.min_overlap
            )
        both_parts_match = all(
            overlap is None or overlap >= thresholds.min_overlap for overlap in overlaps
        )
        return _EntryMatch(
            match_start, *overlaps, has_standalone_match or both_parts_match
        )

    def match(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_alphanumeric_words(batch["text"])
        starts, entry_ids, scores = self._retrieve(words)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        doc_words = (words[row] for row in rows)
        matches = list(
            map(self._verify, entry_ids, doc_words, starts - words.offsets[rows])
        )
        fields = zip(
            _EntryMatch._fields, (pa.int64(), pa.float64(), pa.float64(), pa.bool_())
        )
        return pa.record_batch(
            {
                "node": batch["node"].take(rows),
                "item_id": self._item_ids.take(entry_ids),
                "score": np.minimum(scores / _FULL_SCORE, 1),
                **dict(
                    zip(
                        _EntryMatch._fields,
                        pa.array(matches, pa.struct(fields)).flatten(),
                    )
                ),
            }
        )


def _match_batches(matcher: WorkerSingleton, batches: Iterator[pa.RecordBatch]):
    return map(
        matcher.get().match, split_text_batches(batches, limit=SMALL_BATCH_BYTES)
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds,
    shard_terms: int,
) -> DataFrame:
    """Return every retrieved (passage, entry) pair with its overlap ratios.

    BM25 weights are computed over all items. The index is then broadcast in shards of about
    ``shard_terms`` terms, and the corpus is scanned once per shard without a shuffle.
    """
    spark = docs.sparkSession
    entries = _build_index_entries(items, thresholds)
    n_terms = F.size("terms")
    n_entries, total_terms, max_terms = entries.agg(
        F.count("*"), F.sum(n_terms), F.max(n_terms)
    ).first()
    if not n_entries:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    index = stage(
        _with_bm25_weights(entries, n_entries, total_terms / n_entries, thresholds)
    )
    build_matcher = partial(_ShardMatcher, thresholds, max(_MIN_STRIDE, max_terms))
    n_shards = -(-total_terms // shard_terms)
    output_path = new_scratch_path(spark, "matches")
    for shard in range(n_shards):
        shard_entries = index.where(F.pmod("entry", F.lit(n_shards)) == shard).toArrow()
        matcher = WorkerSingleton(spark, build_matcher, shard_entries)
        docs.mapInArrow(partial(_match_batches, matcher), _MATCH_SCHEMA).write.parquet(
            output_path, "append"
        )
        matcher.release()
    return spark.read.schema(_MATCH_SCHEMA).parquet(output_path)


def _find_contaminated_nodes(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds,
    shard_terms: int,
) -> DataFrame:
    """Return one row per contaminated ``node``, with its leaked item count and best match."""
    match_cols = (
        "score",
        "question_overlap",
        "answer_overlap",
        "item_id",
        "first_word",
    )
    best_match = F.min_by(
        F.struct(*match_cols),
        F.struct(-F.col("score"), *match_cols[3:], *match_cols[1:3]),
    )
    leaks = (
        _find_matches(docs, items, thresholds, shard_terms)
        .where("leaked")
        .groupBy("node")
        .agg(
            F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
            best_match.alias("best"),
        )
    )
    return materialize(leaks.select("node", "n_items", "best.*"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_terms: int = 2_000_000,
) -> DataFrame:
    """Return each document's id, a ``contaminated`` flag and its leaked item count ``n_items``.

    ``items`` must have ``item_id``, ``question`` and ``answer``; see :func:`split_benchmark_items`.
    A contaminated document also gets the ``score``, ``question_overlap``, ``answer_overlap``,
    ``item_id`` and ``first_word`` of its best match, with ties broken by the smallest item id.

    Null texts are treated as empty. An item missing its question or answer is matched on the other
    part. A single-word item only matches a document consisting of that word, and an item with no
    words matches nothing. Duplicate items count once. Each document row is evaluated on its own
    text, even if its id is null or duplicated. If ``items`` is empty, all documents are clean.
    Other columns are ignored.
    """
    keyed_docs = docs.select(node_key(id_col, text_col), F.col(text_col).alias("text"))
    leaks = _find_contaminated_nodes(keyed_docs, items, thresholds, shard_terms)
    return salted_lookup(keyed_docs.select("node"), leaks, "node", "left").select(
        F.col("node.id").alias(id_col),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *leaks.drop("node", "n_items").columns,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_terms: int = 2_000_000,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    node = node_key(id_col, text_col)
    leaks = _find_contaminated_nodes(
        docs.select(node, F.col(text_col).alias("text")), items, thresholds, shard_terms
    )
    keyed_docs = docs.select(node, F.struct("*").alias("row"))
    flagged = salted_lookup(keyed_docs, leaks.select("node", "n_items"), "node", "left")
    return flagged.where("n_items IS NULL").select("row.*")
