"""All addresses, numbers and names in this module are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tripcarbon.llm.identifiers import find_entity_spans
from tripcarbon.llm.sanitization import sanitize


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def brute_force_term_spans(texts):
    """Return the spans of revealing terms in each text.

    A term is revealing if its pointwise mutual information (PMI) with an entity in the
    same text is at least 95% of that entity's information content.
    """
    doc_freq = Counter()
    texts_by_entity = defaultdict(list)
    term_spans_by_text = {}
    for text in texts:
        entity_spans = find_reference_spans(text)
        masked_chars = list(text if entity_spans else "")
        for start, end, _ in entity_spans:
            masked_chars[start:end] = " " * (end - start)
        term_spans_by_text[text] = [
            (*match.span(), match[0].lower())
            for match in re.finditer(r"[^\W_]+", "".join(masked_chars))
        ]
        doc_freq.update(
            {
                *re.findall(r"[^\W_]+", text.lower()),
                *(term for *_, term in term_spans_by_text[text]),
            }
        )
        for entity in {
            (kind, text[start:end].lower()) for start, end, kind in entity_spans
        }:
            texts_by_entity[entity].append(text)

    terms_by_text = {
        text: {term for *_, term in spans} for text, spans in term_spans_by_text.items()
    }
    revealing_terms = defaultdict(set)
    for entity, entity_texts in texts_by_entity.items():
        information_content = math.log(len(texts) / len(entity_texts))
        for term in set().union(*(terms_by_text[text] for text in entity_texts)):
            cooccurrences = [
                text for text in entity_texts if term in terms_by_text[text]
            ]
            if (
                information_content + math.log(len(cooccurrences) / doc_freq[term])
                >= 0.95 * information_content
                > 0
            ):
                for text in cooccurrences:
                    revealing_terms[text].add(term)
    return [
        [
            (start, end)
            for start, end, term in term_spans_by_text[text]
            if term in revealing_terms[text]
        ]
        for text in texts
    ]


def test_entity_spans_match_reference_patterns(spark):
    fragments = [
        *"a.@_+ -(😀é",
        "b.c",
        "@d.e",
        "1",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3.999.1.2.3",
    ]
    rows = collect_sorted_by_id(
        make_documents(spark, texts).withColumn("spans", find_entity_spans(col("text")))
    )
    for row in rows:
        assert [
            (span.start, span.end, span.kind) for span in row.spans
        ] == find_reference_spans(row.text), row.text


def test_generalises_or_redacts_revealing_terms_only_in_documents_with_their_entity(
    spark,
):
    texts = [
        "the 😀 Harpist of Quuxville is ann@mail.example",
        "write to the harpist at ANN@mail.example in quuxville, once",
        *["the lonely owner of 10.0.0.1"] * 3,
        *(
            f"the hard work of year {'x' * n} is to write at home in peace"
            for n in range(1, 30)
        ),
    ]
    rows = collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    assert rows[0].sanitized_text == "the 😀 har* of <REMOVED> is <EMAIL>"
    assert [tuple(span) for span in rows[0].spans] == [
        (6, 13, "term"),
        (17, 26, "term"),
        (30, 46, "email"),
    ]
    assert (
        rows[1].sanitized_text == "write to the har* at <EMAIL> in <REMOVED>, <REMOVED>"
    )
    assert {row.sanitized_text for row in rows[2:5]} == {
        "the <REMOVED> <REMOVED> of <IP>"
    }
    assert all(row.sanitized_text == row.text and not row.spans for row in rows[5:])


def test_redacts_rare_name_that_cooccurs_with_an_email_only_once(spark):
    texts = [
        "Faraway in the year\nof Quuxley 😀 quuxley@mail.example the harpist is at home with Quuxley",
        "4111111111111111@bank.example of Zorblat",
        *(
            f"the hard work of year {'x' * n} is at home in peace with it"
            for n in range(1, 30)
        ),
    ]
    rows = collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    assert (
        rows[0].sanitized_text
        == "<REMOVED> in the year\nof <REMOVED> 😀 <EMAIL> the har* is at home with <REMOVED>"
    )
    assert rows[1].sanitized_text == "<EMAIL><CARD> of <REMOVED>"
    term_spans = [
        [(span.start, span.end) for span in row.spans if span.kind == "term"]
        for row in rows
    ]
    assert term_spans == brute_force_term_spans(texts)


def test_redacts_revealing_terms_regardless_of_position(spark):
    filler = "can always be reached at "
    texts = [
        f"Zorblat Quuxley {filler}z@mail.example",
        f"y@mail.example {filler * 200}Vexmoor",
        f"Blorvane {filler}10.0.0.1",
        f"{filler}10.0.0.1",
        "Fnordwick4111111111111111at",
        *(filler * n for n in range(1, 30)),
    ]
    assert [
        row.sanitized_text
        for row in collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    ] == [
        f"<REMOVED> <REMOVED> {filler}<EMAIL>",
        f"<EMAIL> {filler * 200}<REMOVED>",
        f"<REMOVED> {filler}<IP>",
        f"{filler}<IP>",
        "<REMOVED><CARD>at",
        *texts[5:],
    ]


def test_sanitize_handles_edge_case_rows_and_preserves_input_columns(spark):
    repeated_emails = "\ufeff" + "a@b.example " * 5000
    overlapping_pii = "see 4111111111111111@bank.example."
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        (None, repeated_emails),
        (99, overlapping_pii),
        (99, overlapping_pii),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "Spans", lit(1)
    )
    *unchanged_rows, first_duplicate, second_duplicate, emails_row = rows = (
        collect_sorted_by_id(sanitize(docs_df))
    )
    assert [(row.sanitized_text, row.spans) for row in unchanged_rows] == [
        (text, []) for text in texts[:-3]
    ]
    assert (
        first_duplicate.sanitized_text
        == second_duplicate.sanitized_text
        == "<REMOVED> <EMAIL><CARD>."
    )
    assert emails_row.sanitized_text == "\ufeff" + "<EMAIL> " * 5000
    assert preserves_conflicting_columns(rows)
