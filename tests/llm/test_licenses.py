"""Tests for license detection on synthetic text with injected notices."""

import pyarrow as pa

from changewarden.llm.license_templates import TEMPLATES, LicenseTemplate
from changewarden.llm.licenses import (
    LicenseScanner,
    required_band_count,
    find_license_notices,
)
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def test_detects_every_template_at_any_offset_without_false_positives():
    cases = [(template, n) for template in TEMPLATES for n in (0, 1, 2, 7, 31, 64)]
    texts = [
        f"{generate_text(n, n)} {template.wording.upper()}\n{generate_text(n, 9)}"
        for template, n in cases
    ]
    actual = LicenseScanner().scan(pa.array(texts))
    assert [[notice[:3] for notice in notices] for notices in actual] == [
        [(template.license, template.terms, 1.0)] for template, _ in cases
    ]


def test_candidate_retrieval_matches_exact_containment():
    template_words = [
        [f"t{size}w{i}" for i in range(size + 2)] for size in range(1, 70)
    ]
    scanner = LicenseScanner(
        [LicenseTemplate(str(len(w) - 2), "", " ".join(w)) for w in template_words]
    )
    cases = [
        (words, num_removed)
        for words in template_words
        for num_removed in range(min(len(words) - 2, 16))
    ]
    texts = [
        f"{generate_text(n, 3 * n)} {' '.join(words[n:])} {generate_text(1, 200)}"
        for words, n in cases
    ]
    actual = [
        [notice[0] for notice in notices] for notices in scanner.scan(pa.array(texts))
    ]
    assert actual == [
        [str(len(words) - 2)] * (5 * num_removed <= len(words) - 2)
        for words, num_removed in cases
    ]
    assert (1 - 0.2**2) ** required_band_count(0.2, 1e-6) <= 1e-6


def test_spans_use_character_offsets_throughout_long_text(session):
    text = f"Ünder “CC BY-NC 4.0”. {generate_text(1, 60_000)} é All rights\nreserved"
    docs_df = documents(session, [*make_edge_case_rows(), (50, text)])
    notices_df = docs_df.withColumn("notices", find_license_notices("text")).selectExpr(
        "inline(notices)"
    )
    spans = rows(notices_df, "terms", "start", "end")
    assert [(terms, text[start:end]) for terms, start, end in spans] == [
        ("non-commercial", "CC BY-NC 4.0"),
        ("reserved", "All rights\nreserved"),
    ]
    assert not documents(session, []).select(find_license_notices("text")).collect()
