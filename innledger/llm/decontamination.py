"""Detect benchmark contamination, including copies with changed numbers, names or units.

Texts are normalized into templates that replace those values with typed placeholders (slots) and
ignore case and punctuation. Sliding token windows are hashed and joined on the hash. Aligned
windows must have consistent slots: each value in the item must map to one value in the document.

Items with too few literal words to be identified by their template are also matched verbatim.
Short items, where one changed word can break every window, are also matched by token-level edit
distance.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    bit_or,
    bool_or,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    udf,
    when,
    xxhash64,
    zip_with,
)

from innledger.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    iter_text_batches,
)
from innledger.llm.codepoints import DIGIT, MARK, UPPER, CodePoints, RollingHash, mix64
from innledger.scratch import materialize, materialize_with_count

NUMBER, UNIT, NAME, PRONOUN, OPENER = range(1, 6)

# English vocabulary for each token type. Units are only recognized after a number. Openers are
# common sentence-initial words that should not be treated as names when capitalized.
WORD_TYPES = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    " fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty"
    " ninety hundred thousand million billion dozen",
    UNIT: "mm cm m km mg g kg ml l s ms min h ft lb lbs oz mph kph kb mb gb st nd rd th percent"
    " inch inches foot feet yard yards mile miles meter meters metre metres centimeter centimeters"
    " kilometer kilometers kilometre kilometres gram grams kilogram kilograms ounce ounces pound"
    " pounds ton tons liter liters litre litres gallon gallons cup cups second seconds minute"
    " minutes hour hours day days week weeks month months year years degree degrees cent cents"
    " dollar dollars euro euros",
    PRONOUN: "he she they him her them his hers their theirs himself herself themselves",
    OPENER: "a after all an and are as at before but by calculate can did do does each every find"
    " for from given how if in is it of on or so suppose that the then there these this to was we"
    " what when where which while who why with you",
}

WITH_NAMES, WITHOUT_NAMES, VERBATIM = range(3)
# Code point ranges of scripts without word spacing: Thai, Lao, Burmese, Khmer, kana and ideographs.
UNSPACED = (
    *(0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800),
    *(0x3040, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000),
)
BARE_NUMBER = r"^\s*+[0-9][0-9.,]*+\s*+$"

MIN_LITERAL_WORDS = 3
MAX_FILTER_BITS = 22
FILTER_SHIFTS = (32, 38, 44, 50)
WINDOW_FIELDS = "hash long, reading int, position long, width long, start long, end long, slots array<long>"
TOKEN_FIELDS = ("symbols", "slots", "starts", "ends")
PIECE_FIELDS = "hash long, reading int, width long, " + ", ".join(
    f"{name} array<long>" for name in TOKEN_FIELDS
)
DETAIL_FIELDS = "coverage double, reparameterised boolean, start long, end long"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.85,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return one row per matching document and ``benchmark`` item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the item's ``coverage``, a ``reparameterised`` flag and
    the ``start`` and ``end`` offsets in the document. Matching windows of ``window_size`` tokens
    must cover at least ``min_tokens`` of the item, or the whole item if it is shorter. An alignment
    counts only if the ratio of distinct item slot values to distinct (item, document) value pairs
    is at least ``min_consistency``.

    Items shorter than ``min_tokens + window_size`` tokens are also fuzzy matched: they match if
    ``1 - edit_distance / item_length``, measured in tokens, is at least ``min_similarity``.

    Windows with fewer than three literal words match only with the item's original values. Bare
    numbers such as "42" are not questions and never match, nor do null or empty texts. Items are
    deduplicated by text, keeping the smallest id. Documents with the same id are treated as one
    document, as are all documents with a null id.
    """
    questions = benchmark.where(~col("text").rlike(BARE_NUMBER))
    items = questions.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select(
        struct("item_id", xxhash64("text").alias("key")).alias("item"), "text"
    )
    texts = documents.select("doc_id", "text")
    index, index_size = materialize_with_count(_build_item_windows(items, window_size))
    candidates = _extract_windows(texts, _build_bloom_selector(index, index_size))
    # Encode pairs as strings, because Spark deduplicates struct arrays by pairwise comparison.
    slot_pairs = zip_with(
        "item_slots", "slots", lambda old, new: when(old != 0, concat_ws(" ", old, new))
    )
    alignments = (
        candidates.join(index, ["hash", "reading", "width"])
        .groupBy(
            "doc_id", "item", "reading", "item_size", col("position") - col("tokens")[0]
        )
        .agg(
            array_distinct(flatten(collect_set("tokens"))).alias("covered"),
            array_distinct(flatten(collect_set(array_compact(slot_pairs)))).alias(
                "pairs"
            ),
            bool_or(col("item_slots") != col("slots")).alias("reparameterised"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    item_values = transform("pairs", lambda pair: substring_index(pair, " ", 1))
    covered_count = size(array_distinct(flatten(collect_set("covered"))))
    details = struct(
        (covered_count / col("item_size")).alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    ranking_key = struct("details.coverage", ~col("details.reparameterised"), "reading")
    matches = (
        alignments.where(
            size(array_distinct(item_values)) >= min_consistency * size("pairs")
        )
        .groupBy("doc_id", "item", "reading", "item_size")
        .agg(covered_count.alias("matched"), details.alias("details"))
        .where(col("matched") >= least("item_size", lit(min_tokens)))
        .select("doc_id", "item", "reading", "details")
    )
    item_segments, segment_count = materialize_with_count(
        _build_item_segments(items, min_tokens + window_size, min_similarity)
    )
    if segment_count:
        doc_segments = _extract_segments(
            texts,
            _build_bloom_selector(item_segments, segment_count),
            2 * (min_tokens + window_size),
        )
        matches = matches.union(
            _find_fuzzy_matches(
                doc_segments, item_segments, min_similarity, min_consistency
            )
        )
    return (
        matches.groupBy("doc_id", "item")
        .agg(max_by("details", ranking_key).alias("details"))
        .select("doc_id", "item.item_id", "details.*")
    )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the matched item count and the best match for each row."""
    detail_cols = ["coverage", "item_id", "reparameterised", "start", "end"]
    best_match = F.min(struct(-col("coverage"), *detail_cols))
    match_summary = matches.groupBy(col("doc_id").alias("matched_id")).agg(
        F.count("*").alias("n_items"),
        *(best_match[name].alias(name) for name in detail_cols),
    )
    return (
        documents.select("doc_id")
        .join(match_summary, col("doc_id").eqNullSafe(col("matched_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            *detail_cols,
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns."""
    matched_ids = materialize(
        matches.select(col("doc_id").alias("matched_id")).distinct()
    )
    return documents.join(
        matched_ids,
        documents["doc_id"].eqNullSafe(matched_ids["matched_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class Template:
    """A tokenized batch of texts, with each token's text index, offsets, type and slot value."""

    reading: int
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    slots: np.ndarray
    symbols: RollingHash

    def all_hashes(self, width: int) -> np.ndarray:
        count = max(0, len(self.text) - width + 1)
        return mix64(self.symbols.of(slice(0, count), slice(width, width + count)))

    def in_one_text(self, span_starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        return self.text[span_starts] == self.text[span_starts + widths - 1]

    def is_specific(self, span_starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        literal_cumsum = sizes_to_offsets(self.types == 0)
        min_literals = 1 if self.reading == VERBATIM else MIN_LITERAL_WORDS
        return (
            literal_cumsum[span_starts + widths] - literal_cumsum[span_starts]
            >= min_literals
        )


# A selector yields spans for each template variant, as start token indices and widths.
TokenSpans = Iterator[tuple[Template, np.ndarray, np.ndarray]]
SpanSelector = Callable[[Iterator[Template]], TokenSpans]


def _build_word_type_lookup() -> pd.Series:
    type_by_word = {
        word: kind for kind, words in WORD_TYPES.items() for word in words.split()
    }
    code_points = CodePoints(list(type_by_word))
    hashes = RollingHash(code_points.folded).of(
        code_points.offsets[:-1], code_points.offsets[1:] - 1
    )
    return pd.Series(list(type_by_word.values()), hashes, np.uint8)


def _iter_templates(texts: Sequence[str], word_types: pd.Series) -> Iterator[Template]:
    """Yield three templates: with capitalized words as name slots, without, and verbatim."""
    code_points = CodePoints(texts)
    char_classes = np.minimum(code_points.kinds, MARK)
    between_digits = (
        np.flatnonzero((char_classes[:-2] == DIGIT) & (char_classes[2:] == DIGIT)) + 1
    )
    char_classes[
        between_digits[np.isin(code_points.folded[between_digits], [*b".,/:"])]
    ] = DIGIT
    boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    token_idx = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[token_idx]
    ends = boundaries[token_idx + 1]

    char_hasher = RollingHash(code_points.folded)
    word_hashes = char_hasher.of(starts, ends)
    base_types = np.append(word_types.to_numpy(), np.uint8(0))[
        word_types.index.get_indexer(word_hashes)
    ]
    base_types[char_classes[starts] == DIGIT] = NUMBER
    separator = code_points.folded[starts - 1]
    gap = starts - np.roll(ends, 1)
    is_adjacent = (gap == 0) | (gap == 1) & (
        (separator == ord(" ")) | (separator == ord("-"))
    )
    text_idx = code_points.text_of(starts)
    follows_number = (
        (np.roll(base_types, 1) == NUMBER)
        & (gap >= 0)
        & (np.roll(text_idx, 1) == text_idx)
    )
    base_types[(base_types == UNIT) & ~follows_number] = 0
    is_name = (
        (base_types == 0)
        & (code_points.kinds[starts] == UPPER)
        & (code_points.kinds[ends - 1] != UPPER)
    )
    base_types[base_types == OPENER] = 0

    word_hashes = mix64(word_hashes)
    for variant, types in enumerate(
        (np.where(is_name, np.uint8(NAME), base_types), base_types)
    ):
        # Merge multi-token names and numbers ("Mary Jane", "twenty-five") into a single slot.
        is_continuation = (
            is_adjacent
            & (types == np.roll(types, 1))
            & ((types == NAME) | (types == NUMBER))
        )
        first = np.flatnonzero(~is_continuation)
        last = np.flatnonzero(~np.roll(is_continuation, -1))
        merged_types = types[first]
        start = starts[first]
        end = ends[last]
        slot_idx = np.flatnonzero((merged_types > 0) & (merged_types != PRONOUN))
        slots = np.zeros(len(first), np.uint64)
        slots[slot_idx] = char_hasher.of(start[slot_idx], end[slot_idx])
        symbols = RollingHash(
            np.where(merged_types > 0, merged_types, word_hashes[first])
        )
        text_offsets = code_points.offsets[text_idx[first]]
        yield Template(
            variant,
            text_idx[first],
            start - text_offsets,
            end - text_offsets,
            merged_types,
            slots,
            symbols,
        )

    # Tokenize scripts without word spacing by character, since a match can start or end anywhere.
    candidate_idx = np.flatnonzero(code_points.folded >= UNSPACED[0])
    unspaced = candidate_idx[
        np.searchsorted(UNSPACED, code_points.folded[candidate_idx], side="right") % 2
        == 1
    ]
    boundaries = (
        np.union1d(boundaries, np.append(unspaced, unspaced + 1))
        if len(unspaced)
        else boundaries
    )
    token_idx = np.flatnonzero(char_classes[boundaries])
    start = boundaries[token_idx]
    end = boundaries[token_idx + 1]
    text_idx = code_points.text_of(start)
    zeros = np.zeros(len(start), np.uint64)
    text_offsets = code_points.offsets[text_idx]
    symbols = RollingHash(mix64(char_hasher.of(start, end)))
    yield Template(
        VERBATIM,
        text_idx,
        start - text_offsets,
        end - text_offsets,
        zeros,
        zeros,
        symbols,
    )


def _extract_spans(
    df: DataFrame,
    selector: SpanSelector,
    build_columns: Callable[..., tuple[np.ndarray, list]],
    fields: str,
) -> DataFrame:
    """Map (key, text) rows to one row per selected span, with ``fields`` from ``build_columns``."""
    limit_arrow_batch_size(df.sparkSession)
    key_field = df.schema[0]
    column_names = [key_field.name, *(field.split()[0] for field in fields.split(","))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_types = _build_word_type_lookup()
        for batch in batches:
            for batch_slice, texts in iter_text_batches(batch["text"]):
                for template, span_starts, widths in selector(
                    _iter_templates(texts.to_pylist(), word_types)
                ):
                    valid = template.in_one_text(span_starts, widths)
                    text_idx, columns = build_columns(
                        template, span_starts[valid], widths[valid]
                    )
                    yield pa.record_batch(
                        [batch[0][batch_slice].take(text_idx), *columns], column_names
                    )

    return df.mapInArrow(
        process_batches,
        f"{key_field.name} {key_field.dataType.simpleString()}, {fields}",
    )


def _extract_windows(df: DataFrame, selector: SpanSelector) -> DataFrame:
    """Extract the selected windows that have enough literal words to identify an item."""

    def build_columns(
        template: Template, span_starts: np.ndarray, widths: np.ndarray
    ) -> tuple:
        valid = template.is_specific(span_starts, widths)
        span_starts = span_starts[valid]
        widths = widths[valid]
        text_idx = template.text[span_starts]
        slots = template.slots[concat_ranges(span_starts, widths)]
        return text_idx, [
            mix64(template.symbols.of(span_starts, span_starts + widths)).view(
                np.int64
            ),
            np.full(len(span_starts), template.reading, np.int32),
            span_starts - np.searchsorted(template.text, text_idx),
            widths,
            template.starts[span_starts],
            template.ends[span_starts + widths - 1],
            pa.ListArray.from_arrays(sizes_to_offsets(widths), slots.view(np.int64)),
        ]

    return _extract_spans(df, selector, build_columns, WINDOW_FIELDS)


def _extract_segments(
    df: DataFrame, selector: SpanSelector, context_size: int
) -> DataFrame:
    """Extract each selected span with its text's tokens within ``context_size`` of its start."""

    def build_columns(
        template: Template, span_starts: np.ndarray, widths: np.ndarray
    ) -> tuple:
        text_idx = template.text[span_starts]
        low = np.maximum(
            span_starts - context_size, np.searchsorted(template.text, text_idx)
        )
        high = np.minimum(
            span_starts + context_size,
            np.searchsorted(template.text, text_idx, side="right"),
        )
        context_idx = concat_ranges(low, high - low)
        offsets = sizes_to_offsets(high - low)
        token_arrays = [template.symbols.of(context_idx, context_idx + 1)]
        token_arrays += [
            array[context_idx]
            for array in (template.slots, template.starts, template.ends)
        ]
        return text_idx, [
            mix64(template.symbols.of(span_starts, span_starts + widths)).view(
                np.int64
            ),
            np.full(len(span_starts), template.reading, np.int32),
            widths,
            *(
                pa.ListArray.from_arrays(offsets, array.view(np.int64))
                for array in token_arrays
            ),
        ]

    return _extract_spans(df, selector, build_columns, PIECE_FIELDS)


def _build_bloom_selector(index: DataFrame, index_size: int) -> SpanSelector:
    """Build a Bloom filter selector that yields all spans in ``index`` and few false positives."""
    variant_widths = [
        tuple(row) for row in index.select("reading", "width").distinct().collect()
    ]
    variant_count = max((variant + 1 for variant, _ in variant_widths), default=0)
    bloom = index.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, index_size)
    )

    def select_candidates(templates: Iterator[Template]) -> TokenSpans:
        for template in islice(templates, variant_count):
            for width in (
                width
                for variant, width in variant_widths
                if variant == template.reading
            ):
                span_starts = _may_contain(bloom.value, template.all_hashes(width))
                yield template, span_starts, np.full(len(span_starts), width)

    return select_candidates


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Index each item's distinct windows, with the token positions they cover in ``tokens``."""

    def select_windows(templates: Iterator[Template]) -> TokenSpans:
        ambiguous_items = []
        for template in templates:
            widths = np.minimum(np.bincount(template.text)[template.text], window_size)
            span_starts = np.flatnonzero(np.arange(len(widths)) + widths <= len(widths))
            span_starts = span_starts[
                template.in_one_text(span_starts, widths[span_starts])
            ]
            if template.reading == WITHOUT_NAMES:
                ambiguous_items = template.text[
                    span_starts[~template.is_specific(span_starts, widths[span_starts])]
                ]
            elif template.reading == VERBATIM:
                span_starts = span_starts[
                    np.isin(template.text[span_starts], ambiguous_items)
                ]
            yield template, span_starts, widths[span_starts]

    first_position = F.min("position")
    window_spec = Window.partitionBy("item", "reading")
    start = col("tokens")[0]
    newly_covered = least("width", start - lag(start).over(window_spec.orderBy(start)))
    return (
        _extract_windows(items, select_windows)
        .groupBy("item", "reading", "hash", "width")
        .agg(
            sequence(first_position, first_position + col("width") - 1).alias("tokens"),
            min_by("slots", "position").alias("item_slots"),
        )
        .withColumn("item_size", newly_covered)
        .withColumn("item_size", F.sum("item_size").over(window_spec))
    )


def _build_item_segments(
    items: DataFrame, token_limit: int, min_similarity: float
) -> DataFrame:
    """Split items shorter than ``token_limit`` tokens into segments for fuzzy matching.

    An item that allows k edits gets k + 1 segments, so at least one must match exactly.
    """

    def select_segments(templates: Iterator[Template]) -> TokenSpans:
        for template in templates:
            sizes = np.bincount(template.text)
            segment_counts = (
                sizes - np.ceil(min_similarity * sizes).astype(np.int64) + 1
            )
            short_items = np.flatnonzero((sizes < token_limit) & (segment_counts > 1))
            text_idx = np.repeat(short_items, segment_counts[short_items])
            segment_idx = concat_ranges(0 * short_items, segment_counts[short_items])
            widths = sizes[text_idx] // segment_counts[text_idx]
            yield template, sizes_to_offsets(sizes)[
                text_idx
            ] + segment_idx * widths, widths

    column_renames = {"symbols": "item_symbols", "slots": "item_slots"}
    return (
        _extract_segments(items, select_segments, token_limit)
        .drop("starts", "ends")
        .withColumnsRenamed(column_renames)
    )


def _find_fuzzy_matches(
    doc_segments: DataFrame,
    item_segments: DataFrame,
    min_similarity: float,
    min_consistency: float,
) -> DataFrame:
    """Return ``details`` for short items that approximately match around a shared segment."""

    @udf(DETAIL_FIELDS)
    def verify_match(item_symbols, item_slots, symbols, slots, starts, ends):
        edits, alignment = _align(item_symbols, symbols)
        slot_pairs = {(item_slots[i], slots[j]) for i, j in alignment if item_slots[i]}
        reparameterised = any(old != new for old, new in slot_pairs)
        literal_count = sum(
            not NUMBER <= item_symbols[i] <= PRONOUN for i, _ in alignment
        )
        if (
            len(item_symbols) - edits < min_similarity * len(item_symbols)
            or len({old for old, _ in slot_pairs}) < min_consistency * len(slot_pairs)
            or (reparameterised and literal_count < MIN_LITERAL_WORDS)
        ):
            return None
        return (
            len(alignment) / len(item_symbols),
            reparameterised,
            starts[alignment[0][1]],
            ends[alignment[-1][1]],
        )

    shared_symbols = F.filter(
        "item_symbols", lambda symbol: array_contains("symbols", symbol)
    )
    joined = doc_segments.join(item_segments, ["hash", "reading", "width"])
    candidates = materialize(
        joined.where(size(shared_symbols) >= min_similarity * size("item_symbols"))
    )
    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for the filter.
    details = verify_match.asNondeterministic()(
        "item_symbols", "item_slots", *TOKEN_FIELDS
    )
    results = candidates.select("doc_id", "item", "reading", details.alias("details"))
    return results.where(col("details").isNotNull())


def _align(
    pattern: Sequence[int], tokens: Sequence[int]
) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Align ``pattern`` to its closest contiguous span of ``tokens``.

    Return the edit distance and the (pattern, tokens) index pairs that match.
    """
    row = [(0, 0, ())] * (len(tokens) + 1)
    for i, pattern_token in enumerate(pattern):
        prev_row, row = row, [(i + 1, 0, ())]
        for j, token in enumerate(tokens):
            edits, neg_match_count, alignment = min(
                prev_row[j], prev_row[j + 1], row[j]
            )
            best = edits + 1, neg_match_count, alignment
            if token == pattern_token:
                edits, neg_match_count, alignment = prev_row[j]
                best = min(best, (edits, neg_match_count - 1, (*alignment, (i, j))))
            row.append(best)
    edits, _, alignment = min(row)
    return edits, alignment


def _build_bloom_filter(index: DataFrame, index_size: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB, setting four bits of one word per hash.

    The filter drops nearly all corpus windows before the shuffle. A very large benchmark only
    increases the false positive rate.
    """
    words = np.zeros(
        1 << min(MAX_FILTER_BITS, (8 * index_size).bit_length()), np.uint64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in FILTER_SHIFTS
    )
    word_idx = col("hash").bitwiseAND(len(words) - 1).alias("word")
    word_masks = (
        index.groupBy(word_idx).agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy().view(np.uint64)
    return words


def _may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    probed_words = words[(hashes & np.uint64(len(words) - 1)).view(np.int64)]
    hit_idx = np.flatnonzero(probed_words)
    for shift in FILTER_SHIFTS:
        hit_idx = hit_idx[
            (probed_words[hit_idx] >> (hashes[hit_idx] >> shift & 63) & 1) == 1
        ]
    return hit_idx
