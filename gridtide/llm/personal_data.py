"""Removes personal data, and the terms from which it could be inferred, with built-in functions only.

Patterns find the protected entities. How much a term t discloses of an entity c is then estimated from the
documents in which they occur (Sánchez and Batet, 2016), as their pointwise mutual information over the entity's
information content:

    disclosure = log(p(c | t) / p(c)) / -log p(c)

It is 0 for an unrelated term, and 1 for a term that never occurs without the entity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    decode,
    encode,
    explode,
    first,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gridtide.llm.columns import (
    let,
    find_matches,
    prefix_scan,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from gridtide.session import apply_plan_defaults
from gridtide.workspace import materialize

_SPAN_TYPE = "struct<kind: string, start: long, end: long, value: string>"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


class EntityRule(NamedTuple):
    """One kind of protected entity. Only texts in which the cheap pattern ``cue`` is found are searched."""

    kind: str
    cue: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        scaled = digit.cast("int") * (place % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    values = transform(reverse(find_matches(match, "[0-9]")), luhn_value)
    total = aggregate(values, lit(0), lambda so_far, value: so_far + value)
    return when(F.length(_extract_digits(match)).between(16, 19), total % 10 == 0)


# The look-behinds and possessive repeats change no match. They keep time linear and the stack flat on long runs.
ENTITY_RULES = (
    EntityRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityRule(
        "ip",
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    EntityRule("card", "[0-9][ 0-9-]{15}", "[0-9](?:[ -]?+[0-9])++", _is_card_number),
    EntityRule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
)


def _find_spans(
    text: Column, pattern: str, kind_of: Callable[[Column], Column]
) -> Column:
    """The spans of those matches whose kind is not null. Offsets add up from the matches and the gaps between them."""

    def span(match: Column, end: Column) -> Column:
        return struct(kind_of(match), end - F.length(match), end, match).cast(
            _SPAN_TYPE
        )

    def spans(found: Column) -> Column:
        steps = zip_with(
            split(text, pattern),
            found,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return zip_with(found, F.slice(prefix_scan(steps), 1, size(found)), span)

    return F.filter(
        let(find_matches(text, pattern), spans), lambda each: each.kind.isNotNull()
    )


def find_entities(text: Column, rules: Sequence[EntityRule] = ENTITY_RULES) -> Column:
    """The leftmost non-overlapping matches of each rule that it accepts, by rule and then by start."""

    def spans(rule: EntityRule) -> Column:
        found = _find_spans(
            text, rule.pattern, lambda match: when(rule.accepts(match), rule.kind)
        )
        return when(text.rlike(rule.cue), found).otherwise(
            array().cast(f"array<{_SPAN_TYPE}>")
        )

    return concat(*map(spans, rules))


def _replace_spans(
    text: Column, spans: Column, substitute: Callable[[Column, Column], Column]
) -> Column:
    """The text with ``substitute(span, length)`` for the part of each span that no earlier span covers."""

    def rewrite(wide: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            # With four bytes to a character, slicing needs no scan. The decoder consumes the added byte-order mark.
            raw = substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), raw), "UTF-32")

        def piece(span: Column, done: Column) -> Column:
            start = greatest(done, span.start)
            up_to_end = concat(stretch(done, start), substitute(span, span.end - start))
            return when(span.isNull(), stretch(done, F.length(text))).when(
                span.end > done, up_to_end
            )

        def pieces(ordered: Column) -> Column:
            return zip_with(
                ordered, array_prepend(prefix_scan(ordered.end, greatest), 0), piece
            )

        ranked = sort_array(
            transform(
                spans, lambda span: struct(span.start, -span.end, span.alias("span"))
            )
        )
        return concat_ws("", let(ranked.span, pieces))

    return let(encode(text, "UTF-32"), rewrite)


def _mask_entities(text: Column) -> Column:
    """The text with blanks in place of the entities in ``pii``, so that offsets stay as they are."""
    return _replace_spans(
        text, col("pii"), lambda _, length: repeat(lit(" "), length.cast("int"))
    )


def _term_id(term: Column) -> Column:
    return xxhash64(lower(term))


def _explode_terms(text: Column) -> Column:
    return explode(
        array_distinct(transform(find_matches(text, _TERM_PATTERN), _term_id))
    ).alias("term")


def _find_frequent_entities(texts: DataFrame, min_support: int) -> DataFrame:
    """``(digest, subject, n_entity)`` for the entities that enough different texts name.

    Entities that occur in just the same texts have the same statistics and are one subject. A list of a thousand
    addresses therefore pairs with its terms once rather than a thousand times.
    """
    entities = transform("pii", lambda span: xxhash64(span.kind, lower(span.value)))
    mentions = texts.select(
        "digest", "copies", explode(array_distinct(entities)).alias("entity")
    )
    counts = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("digest")).alias("subject"),
        F.sum("copies").alias("n_entity"),
        count("*").alias("support"),
    )
    supported = materialize(counts.filter(col("support") >= min_support))
    return (
        mentions.join(supported, "entity")
        .select("digest", "subject", "n_entity")
        .distinct()
    )


def _find_disclosing_terms(
    corpus: DataFrame, texts: DataFrame, threshold: float, min_support: int
) -> DataFrame:
    """``(digest, term, disclosure)`` for the terms of a text that reach the threshold for one of its entities.

    Aggregates are stored before they are joined back, which lets adaptive execution split the joins' hot keys.
    """
    n_documents = corpus.count()

    def disclosure(n_both: Column, n_entity: Column) -> Column:
        return 1 + try_divide(log(n_both / col("n_term")), log(n_documents / n_entity))

    frequencies = (
        corpus.select(_explode_terms(col("text")))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    subjects = _find_frequent_entities(texts, min_support).groupBy("digest")
    subjects = subjects.agg(
        collect_list(struct("subject", "n_entity")).alias("subjects")
    )
    # A term that is much commoner than an entity cannot reach the threshold, so the two are never paired.
    in_reach = F.filter(
        "subjects",
        lambda it: disclosure(least(it.n_entity, "n_term"), it.n_entity) >= threshold,
    )
    pairs = materialize(
        texts.join(materialize(subjects), "digest")
        .select(
            "digest", "copies", "subjects", _explode_terms(_mask_entities(col("text")))
        )
        .join(materialize(frequencies.filter(col("n_term") >= min_support)), "term")
        .select("digest", "copies", "term", "n_term", inline(in_reach))
    )
    telling = (
        pairs.groupBy("subject", "n_entity", "term", "n_term")
        .agg(F.sum("copies").alias("n_both"), count("*").alias("support"))
        .withColumn("disclosure", disclosure(col("n_both"), col("n_entity")))
        .filter((col("support") >= min_support) & (col("disclosure") >= threshold))
    )
    return pairs.join(materialize(telling), ["subject", "term"]).select(
        "digest", "term", "disclosure"
    )


def _get_replacement(span: Column, broader_terms: Mapping[str, str]) -> Column:
    """Nothing for a removed term, a broader term or its shape for a generalised one, and its kind for an entity."""
    known = create_map(
        *(lit(term) for pair in broader_terms.items() for term in pair)
    ).cast("map<string, string>")
    shape = when(span.value.rlike(r"^\p{N}"), "[NUMBER]").when(
        span.value.rlike(r"^\p{Lu}"), "[NAME]"
    )
    return (
        when(span.kind == "removed", "")
        .when(
            span.kind == "generalised",
            coalesce(known[lower(span.value)], shape, lit("[TERM]")),
        )
        .otherwise(format_string("[%S]", span.kind))
    )


def sanitise(
    docs: DataFrame,
    rules: Sequence[EntityRule] = ENTITY_RULES,
    generalise_at: float = 0.9,
    remove_at: float = 1.0,
    min_support: int = 3,
    broader_terms: Mapping[str, str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``pii`` (kind, start, end: entities by rule, then terms, each by start) and the ``sanitised`` text.

    An entity is replaced by its kind, as in ``[EMAIL]``. In the documents that name it, a term that discloses it by
    ``remove_at`` or more is removed. From ``generalise_at`` on, a term gives way to its entry in ``broader_terms``,
    whose keys are in lower case, or else to its shape. Probabilities count all rows, but a term and an entity must
    meet in ``min_support`` different texts, or every rare word would seem to reveal its neighbours.

    Documents without an entity are neither changed nor shuffled. A null or empty text has no spans and an empty
    ``sanitised``. Long texts count whole, repeated rows each get their result, no id is needed, and columns named
    like a result are replaced.
    """
    apply_plan_defaults(docs.sparkSession)
    body = text_or_empty(text)
    digest = unhex(md5(body))
    scanned = expand_struct(docs, struct(find_entities(body, rules).alias("pii")))
    naming = materialize(scanned.filter("size(pii) > 0"))
    texts = naming.groupBy(digest.alias("digest")).agg(
        first(body).alias("text"), first("pii").alias("pii"), count("*").alias("copies")
    )

    disclosures = _find_disclosing_terms(
        docs.select(body.alias("text")),
        texts,
        min(generalise_at, remove_at),
        min_support,
    )
    removed = collect_set(when(col("disclosure") >= remove_at, col("term")))
    name = unique_column_name(scanned, "verdict")
    verdicts = disclosures.groupBy("digest").agg(
        collect_set("term").alias("telling"), removed.alias("removed")
    )
    verdict = col(name)

    def kind_of(term: Column) -> Column:
        severity = when(
            array_contains(verdict.removed, _term_id(term)), "removed"
        ).otherwise("generalised")
        return when(array_contains(verdict.telling, _term_id(term)), severity)

    def with_results(rows: DataFrame, sanitised: Column) -> DataFrame:
        spans = transform("pii", lambda span: span.dropFields("value"))
        return expand_struct(
            rows, struct(spans.alias("pii"), sanitised.alias("sanitised"))
        )

    with_terms = concat(
        "pii", sort_array(_find_spans(_mask_entities(body), _TERM_PATTERN, kind_of))
    )
    judged = naming.join(
        materialize(verdicts).select(struct("*").alias(name)),
        digest == verdict.digest,
        "left",
    )
    judged = expand_struct(
        judged,
        struct(when(verdict.isNull(), col("pii")).otherwise(with_terms).alias("pii")),
    )
    rewritten = _replace_spans(
        body, col("pii"), lambda span, _: _get_replacement(span, broader_terms or {})
    )
    return with_results(judged.drop(name), rewritten).union(
        with_results(scanned.filter("size(pii) = 0"), body)
    )
