"""Redact PII and the terms that could disclose it, using only Spark SQL.

Protected entities are detected with regular expressions. Masking an entity is not enough if other
terms in the same text rarely occur elsewhere. A term's disclosure risk for an entity is therefore
measured over the corpus, as their pointwise mutual information (PMI) divided by the entity's
information content (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). A risk of 1 means the term alone implies that the entity is present.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    forall,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from innledger.llm.expressions import (
    let,
    find_regex_matches,
    replace_spans,
    text_or_empty,
)
from innledger.operators.keys import join_dimension
from innledger.scratch import materialize

# Lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
MAX_SHORT_LIST_SIZE = 64
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to its three-character prefix plus ``*``, which requires no taxonomy."""
    return concat(left(term, lit(3)), lit("*"))


def sanitize(
    documents: DataFrame,
    max_disclosure: float = 0.8,
    min_support: int = 1,
    protected_terms: Sequence[str] = (),
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Return each row's ``doc_id``, ``sanitized`` text and redacted ``spans`` sorted by position.

    A span has ``start``, ``end``, ``kind`` and ``replacement``. The entity kinds are ``email``,
    ``ip``, ``card``, ``phone`` and ``protected`` (case-insensitive matches of ``protected_terms``).
    Each kind is matched independently, so spans of different kinds may overlap.

    A term and an entity co-occur if they appear in the same text, and a pair is considered only if
    it co-occurs in at least ``min_support`` distinct texts. If its disclosure risk exceeds
    ``max_disclosure``, the term is redacted from every text containing the entity: ``generalised``
    if ``generalise`` returns a broader term within the threshold, otherwise ``removed``.
    Occurrences inside an entity are masked with it and get no separate span. Texts without an
    entity are never modified or shuffled. Null text is treated as empty; duplicate rows and null
    ids are passed through.
    """
    patterns = dict(PATTERNS)
    if sorted_terms := sorted(filter(None, protected_terms), key=len, reverse=True):
        alternation = "|".join(map(re.escape, sorted_terms))
        patterns["protected"] = (
            f"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternation})(?![{TERM_CHARACTERS}])"
        )
    text = col("text")
    mentions = concat(*(_find_mentions(text, *item) for item in patterns.items()))
    has_mentions = (lit(bool(sorted_terms)) | text.rlike("[0-9@]")) & (
        size(mentions) > 0
    )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    pii_texts = materialize(
        texts.filter(has_mentions).withColumns(
            {"digest": md5(text), "mentions": mentions}
        )
    )
    distinct_texts = materialize(
        pii_texts.groupBy("digest").agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("text", "mentions")),
        )
    )
    disclosing_terms = _find_disclosing_terms(
        texts, distinct_texts, max_disclosure, min_support, generalise
    )
    term_spans = _find_term_spans(
        distinct_texts, materialize(disclosing_terms), generalise
    )

    empty_spans = array().cast(SPANS_TYPE)
    spans = concat(col("mentions.span"), coalesce("term_spans", empty_spans))
    redacted = (
        join_dimension(pii_texts, term_spans, "digest", "left")
        .select("doc_id", "text", sort_array(spans).alias("spans"))
        .select("doc_id", replace_spans(text, col("spans")).alias("sanitized"), "spans")
    )
    return redacted.union(
        texts.filter(~has_mentions).select("doc_id", "text", empty_spans)
    )


def _find_mentions(text: Column, kind: str, pattern: str) -> Column:
    """Return the valid matches of one entity kind, each with its ``span`` and ``entity``."""

    def build_mention(match: Column) -> Column:
        value = (
            _extract_digits(match["value"])
            if kind in ("card", "phone")
            else lower(match["value"])
        )
        return struct(
            _build_span(match, lit(kind), lit(f"[{kind.upper()}]")).alias("span"),
            concat(lit(f"{kind}:"), value).alias("entity"),
        )

    valid_matches = F.filter(
        find_regex_matches(text, pattern), lambda match: _is_valid(kind, match["value"])
    )
    return transform(valid_matches, build_mention)


def _build_span(match: Column, kind: Column, replacement: Column) -> Column:
    bounds = [match[name].alias(name) for name in ("start", "end")]
    return struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: length(digits).between(13, 19) & _passes_luhn_check(digits),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(9, 15)
    return lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn_check(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(f"[{TERM_CHARACTERS}]+"), 0)


def _add_broader_terms(terms: Column, generalise: Callable[[Column], Column]) -> Column:
    def expand_terms(distinct_terms: Column) -> Column:
        return array_union(
            distinct_terms, transform(distinct_terms, lambda term: generalise(term))
        )

    return let(array_distinct(terms), expand_terms)


def _extract_entities(distinct_texts: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies``, ``entity`` and its document frequency, ``with_entity``.

    Entities that occur in exactly the same texts have the same disclosure risk, so they share one
    key. A list of addresses is then joined to its terms once rather than once per address.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    text_entities = distinct_texts.select("digest", "copies", entity)
    hashes = [bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)]
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), concat_ws(" ", *hashes).alias("texts")
    )
    rekeyed = join_dimension(text_entities, entity_counts, "entity").withColumn(
        "entity", col("texts")
    )
    return rekeyed.drop("texts").distinct()


def _find_disclosing_terms(
    texts: DataFrame,
    distinct_texts: DataFrame,
    max_disclosure: float,
    min_support: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return every ``term`` or broader term that discloses an ``entity``, per ``digest``."""
    information_content = log(texts.count() / col("with_entity"))

    def exceeds_max_disclosure(cooccurrence_count: Column) -> Column:
        pmi = information_content + log(cooccurrence_count / col("with_term"))
        return try_divide(pmi, information_content) > max_disclosure

    term = explode(_add_broader_terms(_extract_terms(col("text")), generalise)).alias(
        "term"
    )
    term_counts = texts.select(term).groupBy("term").agg(count("*").alias("with_term"))
    # The smaller document frequency is an upper bound on the co-occurrence count. Pruning pairs
    # that are within the threshold even at that bound avoids aggregating common terms.
    candidate_pairs = materialize(
        join_dimension(distinct_texts.select("digest", term), term_counts, "term")
        .join(_extract_entities(distinct_texts), "digest")
        .filter(exceeds_max_disclosure(least("with_entity", "with_term")))
    )
    disclosing_pairs = (
        candidate_pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("support"))
        .filter(
            (col("support") >= min_support) & exceeds_max_disclosure(col("with_both"))
        )
        .select("term", "entity")
    )
    return join_dimension(
        candidate_pairs.select("digest", "term", "entity"),
        disclosing_pairs,
        ["term", "entity"],
    )


def _find_term_spans(
    distinct_texts: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``term_spans`` of disclosing terms outside entity spans, per distinct text."""
    unsafe_terms = disclosing_terms.selectExpr(
        "digest", "entity", "term AS broader", "true AS unsafe"
    )
    pairs = disclosing_terms.withColumn("broader", generalise(col("term")))
    replacements = materialize(
        pairs.join(unsafe_terms, ["digest", "broader", "entity"], "left")
        .groupBy("digest", "term", "broader")
        .agg((count("unsafe") == 0).alias("safe"))
        .select("digest", "term", when(col("safe"), col("broader")).alias("broader"))
    )

    def is_candidate(match: Column) -> Column:
        """Prefilter against short term lists to shrink the join; leave long lists to the join."""
        return (size("terms") > MAX_SHORT_LIST_SIZE) | array_contains(
            "terms", lower(match["value"])
        )

    term_matches = find_regex_matches(col("text"), f"[{TERM_CHARACTERS}]+")
    occurrences = (
        distinct_texts.select("digest", "text")
        .join(
            replacements.groupBy("digest").agg(collect_list("term").alias("terms")),
            "digest",
        )
        .select("digest", explode(F.filter(term_matches, is_candidate)).alias("use"))
        .select("digest", lower("use.value").alias("term"), "use.start", "use.end")
    )
    kind = when(col("broader").isNull(), "removed").otherwise("generalised")
    span = _build_span(
        struct("start", "end"), kind, coalesce("broader", lit(REDACTION_PLACEHOLDER))
    )
    term_spans = occurrences.join(replacements, ["digest", "term"]).select(
        "digest", "start", span.alias("span")
    )
    entity_spans = distinct_texts.select("digest", inline("mentions.span")).select(
        "digest", "start", "end"
    )
    masked_to = F.max("end").over(Window.partitionBy("digest").orderBy("start"))
    return (
        term_spans.unionByName(entity_spans, allowMissingColumns=True)
        .withColumn("masked_to", coalesce(masked_to, lit(0)))
        .filter(col("span.end") > col("masked_to"))
        .groupBy("digest")
        .agg(collect_list("span").alias("term_spans"))
    )
