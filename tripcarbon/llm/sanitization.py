"""Information-theoretic sanitisation (Sánchez and Batet, 2016), with SQL functions only.

Masking an address is not enough if the words around it occur almost nowhere else. With p the share of
documents that hold something, a term t discloses the fraction

    log(p(e, t) / (p(e) p(t))) / -log p(e)

of the information in an entity e. In the documents that hold e, terms that disclose too much of it are
generalised to a stem or, if the stem would still disclose too much, removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tripcarbon.llm.columns import (
    ascii_lower,
    evaluate_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from tripcarbon.llm.identifiers import (
    PII_DETECTORS,
    Detector,
    find_entity_spans,
    tag_span,
)
from tripcarbon.llm.spans import mask_spans, find_spans, replace_spans
from tripcarbon.operators.salting import join_salted
from tripcarbon.sources.scratch import ScratchSpace, materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
REDACTION_MARKER = "<REMOVED>"
STEM_CHARS = 3


def sanitize(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = PII_DETECTORS,
    max_disclosure: float = 0.95
) -> DataFrame:
    """Add the ``spans`` (``start``, ``end``, ``kind``) of entities and revealing terms, and a ``sanitized_text``.

    Entities are what the ``detectors`` find; each becomes its kind, such as ``<EMAIL>``. A term reveals one
    if it discloses ``max_disclosure`` of it or more. Every term of a text is judged against every entity of
    that text, however far apart they stand and however seldom they meet. A word that no other document has
    therefore always goes: counts cannot tell it from a name, and either leads back to the text with the entity.
    Frequencies count every row of ``docs``, copies included.

    A document without an entity stays as it is. So do null and empty texts, which have no spans.
    """
    # A generator keeps the optimizer from repeating the search wherever its result is used.
    rows = pack_columns(docs, text=text_or_empty())
    rows = rows.withColumn(
        "entities", explode(array(find_entity_spans(col("text"), detectors)))
    )
    holders = rows.filter(size("entities") > 0).withColumn(
        "text_key", unhex(md5("text"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.keep(_deduplicate_texts(holders))
        entities = scratch.keep(_aggregate_entities(texts))
        linked = scratch.keep(_extract_subjects_and_terms(texts, entities))
        revealing = scratch.keep(
            _find_revealing_terms(linked, docs, max_disclosure, scratch)
        )
        terms = _find_term_spans(
            texts.join(revealing, "text_key", "left_semi"),
            revealing,
            rank=len(detectors),
        )
        terms = materialize(
            texts.select("text_key", "copies").join(terms, "text_key", "left")
        )

    # Only the documents that hold an entity are shuffled.
    found = join_salted(
        holders.drop("text"),
        terms,
        ["text_key"],
        to_json("row"),
        "left",
        count="copies",
    )
    found = found.select(
        "row", sort_array(concat("entities", coalesce("terms", array()))).alias("spans")
    )
    others = rows.filter(size("entities") == 0).select(
        "row", col("entities").alias("spans")
    )
    return unpack_columns(
        found.unionByName(others),
        spans=transform("spans", lambda span: span.dropFields("rank", "value")),
        sanitized_text=replace_spans(col("row.text"), col("spans"), _replacement_text),
    )


def _deduplicate_texts(holders: DataFrame) -> DataFrame:
    return holders.groupBy("text_key").agg(
        count("*").alias("copies"),
        any_value("text").alias("text"),
        any_value("entities").alias("entities"),
    )


def _entity_key(span: Column) -> Column:
    return xxhash64(span.kind, ascii_lower(span.value))


def _explode_entity_mentions(texts: DataFrame) -> DataFrame:
    entities = array_distinct(transform("entities", _entity_key))
    return texts.select("text_key", "copies", explode(entities).alias("entity"))


def _aggregate_entities(texts: DataFrame) -> DataFrame:
    """Each ``entity`` with its number of ``texts``, its ``subject``, and the documents that hold it.

    Entities that occur in exactly the same texts have the same statistics and form one subject, so a
    list of ten thousand addresses is paired with its terms once.
    """
    subject = bit_xor(xxhash64("text_key")).alias("subject")
    holders = F.sum("copies").alias("subject_docs")
    return (
        _explode_entity_mentions(texts)
        .groupBy("entity")
        .agg(count("*").alias("texts"), subject, holders)
    )


def _extract_subjects_and_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """For each ``text_key``, its ``subjects`` and the ``terms`` outside all entities.

    ``fragments`` are the terms that stand alone only once an entity that they touch is cut out.
    """
    subjects = (
        join_salted(
            _explode_entity_mentions(texts),
            entities,
            ["entity"],
            "text_key",
            count="texts",
        )
        .groupBy("text_key")
        .agg(collect_set(struct("subject", "subject_docs")).alias("subjects"))
    )
    linked = texts.join(subjects, "text_key").withColumn(
        "terms", _extract_distinct_terms(_mask_entities())
    )
    fragments = array_except("terms", _extract_distinct_terms(col("text"))).alias(
        "fragments"
    )
    return linked.select("text_key", "copies", "subjects", "terms", fragments)


def _find_revealing_terms(
    texts: DataFrame, docs: DataFrame, max_disclosure: float, scratch: ScratchSpace
) -> DataFrame:
    """For each ``text_key``, each ``term`` that reveals one of its subjects, and its ``replacement``."""
    total = docs.count()
    vocabulary = scratch.keep(
        docs.select(
            explode(_extract_distinct_terms(text_or_empty())).alias("term"),
            lit(1).alias("copies"),
        )
        .union(texts.select(explode("fragments"), "copies"))
        .groupBy("term")
        .agg(F.sum("copies").alias("term_docs"))
    )
    stem = left("term", lit(STEM_CHARS)).alias("stem")
    stems = vocabulary.groupBy(stem).agg(F.max("term_docs").alias("stem_docs"))

    def discloses(together: str, term_docs: str) -> Column:
        information = log(total / col("subject_docs"))
        shared = information + log(col(together) / col(term_docs))
        return (shared > 0) & (shared >= max_disclosure * information)

    meetings = texts.select(
        "text_key", "copies", "subjects", explode("terms").alias("term")
    )
    meetings = meetings.select("text_key", "copies", "term", inline("subjects"))
    pairs = scratch.keep(
        meetings.groupBy("subject", "subject_docs", "term").agg(
            F.sum("copies").alias("together")
        )
    )
    pair = struct("subject", "term")
    risky = join_salted(pairs, vocabulary, ["term"], pair).filter(
        discloses("together", "term_docs")
    )
    risky = join_salted(scratch.keep(risky.select("*", stem)), stems, ["stem"], pair)
    # A stem is in at least as many documents as its commonest term, and in at most all of the subject's.
    stem_reveals = discloses("subject_docs", "stem_docs").alias("stem_reveals")
    risky = scratch.keep(risky.select("subject", "term", stem_reveals))
    replacement = when(bool_or("stem_reveals"), REDACTION_MARKER).otherwise(
        concat(stem, lit("*"))
    )
    return (
        join_salted(meetings, risky, ["subject", "term"], "text_key")
        .groupBy("text_key", "term")
        .agg(replacement.alias("replacement"))
    )


def _find_term_spans(texts: DataFrame, revealing: DataFrame, rank: int) -> DataFrame:
    """For each ``text_key``, the spans of its revealing ``terms``, with the replacement as their value."""
    terms = evaluate_once(
        _mask_entities(), lambda text: find_spans(text, TERM_PATTERN, isnotnull)
    )
    places = texts.select("text_key", explode(terms).alias("span"))
    found = places.withColumn("term", lower("span.value")).join(
        revealing, ["text_key", "term"]
    )
    spans = collect_list(tag_span(col("span"), rank, TERM_KIND, col("replacement")))
    return found.groupBy("text_key").agg(spans.alias("terms"))


def _mask_entities() -> Column:
    return mask_spans(col("text"), col("entities"))


def _extract_distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _replacement_text(span: Column) -> Column:
    return when(span.kind == TERM_KIND, span.value).otherwise(
        concat(lit("<"), upper(span.kind), lit(">"))
    )
