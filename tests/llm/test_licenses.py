"""Test license detection against a brute-force search of every word position. All notices are synthetic test data."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, get_physical_plan
from tripgrid.llm import licenses
from tripgrid.llm.license_expressions import parse_expression
from tripgrid.llm.licenses import (
    LicenseFamily,
    LicensePolicy,
    _LicenseScanner,
    filter_by_license_score,
    scan_licenses,
)
from tripgrid.llm.queries import license_report

BASE_PHRASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SPDX_TAG = "SPDX-License-Identifier:"
LICENSE_CASES = {
    "Released under the MIT License.": (["mit"], 0.9),
    " * the GNU General\n * Public License, version 3": (["gpl"], 0.4),
    "the GNU Lesser General Public License": (["lgpl"], 0.6),
    "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.1),
    "All rights reserved.": (["reserved"], 0.0),
    "All rights reserved. Redistribution and use in source and binary forms": (
        ["bsd", "reserved"],
        0.9,
    ),
    "submit licenses, a permit license, mit licenseé and occ by": ([], 0.5),
    "the SPDX license identifier is a tag": ([], 0.5),
    f"/* {SPDX_TAG} MIT OR CC-BY-NC-4.0 */": (["cc-by", "cc-by-nc", "mit"], 0.9),
    f"<!-- {SPDX_TAG} MIT AND GPL-2.0+ -->": (["gpl", "mit"], 0.4),
    f"{SPDX_TAG} MIT or MPL-2.0 and AGPL-3.0-only.": (["agpl", "mit", "mpl"], 0.9),
    f"{SPDX_TAG} (MIT OR MPL-2.0) AND AGPL-3.0-only": (["agpl", "mit", "mpl"], 0.3),
    f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0 AND ISC": (["gpl", "isc"], 0.55),
    f"{SPDX_TAG} GPL-2.0 WITH made-up-exception": (["gpl"], 0.4),
    f"{SPDX_TAG} CC0-1.0 applies here\nOR GPL-2.0": (["public-domain"], 1.0),
    f"{SPDX_TAG} MIT\n{SPDX_TAG} LGPL-2.1": (["lgpl", "mit"], 0.6),
    f"{SPDX_TAG} MIT\nParts are under CC BY-ND.": (["cc-by", "cc-by-nd", "mit"], 0.2),
    f"{SPDX_TAG} LicenseRef-Own AND Mitre-1.0": (["unknown"], 0.5),
    f"{SPDX_TAG} (MIT OR GPL-3.0": (["gpl", "mit", "unknown"], 0.4),
    f"{SPDX_TAG} MIT OR": (["mit", "unknown"], 0.5),
    f"{SPDX_TAG}": (["unknown"], 0.5),
    f"{SPDX_TAG} {'(' * 5000}ISC{')' * 5000}": (["isc"], 0.9),
    f"{SPDX_TAG[:-1]} : GPLv3+": (["gpl"], 0.4),
    "License-Expression: MPL-2.0 AND Made-Up-1.0": (["mpl", "unknown"], 0.5),
    "PackageLicenseDeclared: (LGPL-2.0-only OR ISC)": (["isc", "lgpl"], 0.9),
    '{"name": "x", "license": "(MIT AND GPL-3.0)", "main": "x.js"}': (
        ["gpl", "mit"],
        0.4,
    ),
    "[package]\nlicense = 'AGPL-3.0 OR Apache-2.0'": (["agpl", "apache"], 0.9),
    "Files: *\r\nLicense: GPL-2+ or Artistic\r\n": (["gpl", "unknown"], 0.5),
    "---\nlicense: cc-by-nc-4.0\n---": (["cc-by", "cc-by-nc"], 0.1),
    "Her licence: revoked\nThe license: MIT wrote it.\nlicense = load(path)\nlicense: MIT OR": (
        [],
        0.5,
    ),
    "License: GNU GPL": (["gpl"], 0.4),
    "under either the GNU GPL, version 2.0, or (at your option) the MIT License": (
        ["gpl", "mit"],
        0.9,
    ),
    "CC BY-NC 4.0 or CC BY-SA 4.0 or CC BY-ND": (
        ["cc-by", "cc-by-nc", "cc-by-nd", "cc-by-sa"],
        0.4,
    ),
    "the GNU GPL v2 or any later version. The MIT License covers the rest.": (
        ["gpl", "mit"],
        0.4,
    ),
    "the GNU GPL v2 or later, or the ISC License": (["gpl", "isc"], 0.9),
    "the MIT License for code or data, and the GNU GPL": (["gpl", "mit"], 0.4),
    "GNU GPL or MIT License. Pictures: CC BY-ND": (
        ["cc-by", "cc-by-nd", "gpl", "mit"],
        0.2,
    ),
}


def jumble(seed):
    rng = random.Random(seed)
    fragments = [
        *BASE_PHRASE_LABELS,
        *"gnu general CC BY Mit LICENSE apache cc é İ K by2".split(),
        f"{SPDX_TAG} MIT OR cc-by-4.0",
    ]
    fragments += ["or", "or the", "license: isc", 'license = "gpl-2.0 or mit"']
    separators = [" ", " ", "\n", "-", "_", "\x00", ", ", "\x7f", "\xa0", "", "\x1c"]
    return "".join(
        word + rng.choice(separators)
        for _ in range(seed % 40)
        for word in rng.choice(fragments).split()
    )


def expected_base_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_PHRASE_LABELS.items()
        )
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_report_counts_all_base_phrase_occurrences(spark, tmp_path):
    long_text = f"cc by {generate_text(1, 1000)} " * 700 + "MIT license"
    texts = [
        *map(jumble, range(300)),
        *LICENSE_CASES,
        *EDGE_CASE_TEXTS,
        "cc by " * 3000,
        long_text,
        "x" * 3_000_000 + " cc by",
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[7])]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    report_df = license_report(spark, str(tmp_path))
    assert_rows_equal(
        report_df.drop("labels", "score"),
        [(doc_id, *expected_base_phrase_matches(text)) for doc_id, text in rows],
    )
    for row in report_df.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("ArrowEvalPython") == 1
    )


def test_notices_and_expressions_get_expected_labels_and_scores(spark):
    docs_df = documents(spark, list(enumerate(LICENSE_CASES)))
    scanned_df = scan_licenses(docs_df).select("doc_id", "labels", "score")
    assert_rows_equal(
        scanned_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(LICENSE_CASES.values())],
    )
    filtered_df = filter_by_license_score(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("text"),
        [(text,) for text, (_, score) in LICENSE_CASES.items() if score >= 0.5],
    )


def test_scan_uses_custom_policy(spark):
    policy = LicensePolicy(
        {
            "house": LicenseFamily(
                0.7, ("LicenseRef-House",), ("Hausordnung für Texte",)
            )
        },
        reservations=(),
    )
    docs_df = documents(
        spark,
        [
            (1, "Es gilt: hausordnung für TEXTE"),
            (2, f"{SPDX_TAG} licenseref-house-2"),
            (3, "cc by"),
        ],
    )
    assert_rows_equal(
        scan_licenses(docs_df, policy).select(
            "doc_id", "notices.word", "tags.expression", "score"
        ),
        [(1, [2], [], 0.7), (2, [], ["licenseref-house-2"], 0.7), (3, [], [], 0.5)],
    )


@pytest.mark.parametrize("slab_bytes", [1, 7, 30])
def test_scan_results_are_independent_of_chunk_boundaries(slab_bytes):
    scanner = _LicenseScanner(LicensePolicy())
    for text in map(str.encode, [*map(jumble, range(200)), *LICENSE_CASES]):
        assert scanner.scan(text, slab_bytes) == scanner.scan(text)


@pytest.mark.parametrize(
    ("piece", "n_tags"), [(SPDX_TAG, 1), (f"{SPDX_TAG}MIT OR ", 1), ("license:", 0)]
)
def test_line_of_repeated_tags_is_parsed_once(monkeypatch, piece, n_tags):
    parse_offsets = []
    monkeypatch.setattr(
        licenses,
        "parse_expression",
        lambda text, offset: parse_offsets.append(offset)
        or parse_expression(text, offset),
    )
    assert (
        len(_LicenseScanner(LicensePolicy()).scan(piece.encode() * 5000)[2]) == n_tags
        and len(parse_offsets) == 1
    )


def combined(operands):
    """Return a strategy for (expression, value, precedence) tuples that join two operands with minimal parentheses."""

    def join_operands(left, operator, right):
        precedence, combine = {"OR": (1, max), "AND": (2, min)}[operator]
        operand_texts = (
            text if operand_precedence >= precedence else f"({text})"
            for text, _, operand_precedence in (left, right)
        )
        return (
            f" {operator} ".join(operand_texts),
            combine(left[1], right[1]),
            precedence,
        )

    return st.builds(join_operands, operands, st.sampled_from(["OR", "AND"]), operands)


OPERANDS = [
    (f"L{n}{suffix}", n + bonus, 3)
    for n in range(9)
    for suffix, bonus in (("", 0), (" WITH E-1.0", 0.5))
]


@given(st.recursive(st.sampled_from(OPERANDS), combined))
def test_parsed_expression_evaluates_to_source_tree_value(tree):
    expression = parse_expression(tree[0].encode())
    assert expression.is_well_formed and expression.end == len(tree[0])
    assert (
        expression.evaluate(lambda name: float(name[1:]), lambda score, _: score + 0.5)
        == tree[1]
    )


@given(
    st.lists(
        st.sampled_from(["MIT", "GPL-2.0", "AND", "OR", "WITH", "(", ")", "é", "\n"])
    )
)
def test_arbitrary_tokens_after_tag_get_valid_score(tokens):
    ((_, _, labels, score),) = _LicenseScanner(LicensePolicy()).scan(
        " ".join([SPDX_TAG, *tokens]).encode()
    )[2]
    assert labels and 0 <= score <= 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
