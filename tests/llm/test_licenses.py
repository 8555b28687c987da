"""Test the license scan against a brute-force run of all rules. All documents are synthetic."""

import random
import re

import pytest
from hypothesis import Phase, find, settings, strategies

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.tables import assert_rows_equal, read_rows, to_tuples
from wardlake.llm import queries
from wardlake.llm.licenses import PHRASES, scan_licenses
from wardlake.llm.signatures import extract_keyword, parse_rules, load_default_rules

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RULES = load_default_rules()
LICENSE_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: Made-Up-1.0": "spdx-other",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "under the terms of the GNU Lesser General\n * Public License as published by the Free "
    "Software Foundation; either version 2.1 of the License": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "Dual-licensed: GPLv2+ or the MIT License.": "dual-licensed,gpl-2.0,mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "Released under the MIT License.": "mit",
    "the 3-clause BSD license": "bsd-3-clause",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "Photo: CC-BY": "cc-by",
    "Copyright © 2021 Example. All Rights Reserved.": "copyright,reserved",
    "TOUS DROITS RÉSERVÉS": "reserved",
    "示例公司版权所有。": "reserved",
    "This file is not licensed under the GNU General Public License v3.": "",
    "Send me a cc by email.": "",
    "Er hat die Lizenz mit einem Freund geteilt; a driver's license; submit license forms": "",
}


def find_word_matches(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def reference_detections(text):
    """Run all rules without a prefilter, checking each match for overlap with accepted matches."""
    words = find_word_matches(text)
    matches = []
    accepted = []
    normalised = "".join(f" {word[0]}" for word in words) + " "
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised):
            span = range(*(normalised.count(" ", 0, offset) for offset in match.span()))
            matches.append(
                ((rule.rank, -len(span), rule_index, span[0]), set(span), rule)
            )
    for _, span, rule in sorted(matches):
        if not any(
            span <= prev_span or span & prev_span and rule.family == prev_rule.family
            for prev_span, prev_rule in accepted
        ):
            accepted.append((span, rule))
    detections = sorted(
        (min(span), max(span), r.label) for span, r in accepted if r.kind != "veto"
    )
    return tuple(
        (label, first, words[first].start(), words[last].end())
        for first, last, label in detections
    )


def generate_matching_text(rule):
    """Generate text that matches a rule."""
    pattern = re.compile(f" (?:{rule.pattern})(?= )")
    simplified_pattern = rule.pattern.replace(r"\S", "x").replace(r"\d", "7")
    strategy = strategies.from_regex(simplified_pattern, fullmatch=True)
    fast_settings = settings(database=None, phases=[Phase.generate], derandomize=True)
    return find(
        strategy, lambda text: pattern.match(f" {text} "), settings=fast_settings
    )


def test_common_notices_get_most_specific_label(spark):
    result = scan_licenses(create_documents_df(spark, dict(enumerate(LICENSE_NOTICES))))
    labels = dict(to_tuples(result.selectExpr("doc_id", "array_join(labels, ',')")))
    assert {
        notice: labels[doc_id] for doc_id, notice in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    examples = [
        generate_matching_text(rule) for rule in RULES if "(?=" not in rule.pattern
    ]
    snippets = [*examples, *LICENSE_NOTICES]
    mixed = [
        " É😀, ".join([*rng.sample(snippets, 4), generate_text(rng, 2)]).title()
        for _ in range(60)
    ]
    concatenated = ["-".join(rng.sample(snippets, 6)) for _ in range(60)]
    texts = dict(
        enumerate([*snippets, *mixed, *concatenated, "cc", "", "by", *EDGE_CASE_TEXTS])
    )
    expected = {doc_id: reference_detections(text) for doc_id, text in texts.items()}
    result = scan_licenses(
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    spans_expr = "transform(detections, d -> (d.label, d.first_word, d.start, d.end))"
    assert_rows_equal(result.selectExpr("doc_id", spans_expr), expected.items())
    labels = {label for detections in expected.values() for label, *_ in detections}
    assert len(RULES) > 300 and labels == {rule.label for rule in RULES} - {"-"}


def test_resolves_overlaps_by_priority_then_length_then_rule_order(spark):
    rules = parse_rules("""
        [one permissive]
        name first    aa bb
        name twin     aa bb
        name longer   aa bb cc
        hint longest  aa bb cc dd
        tag  tagged   cc ee
        [two reserved]
        name inside   bb
        name across   bb ff
    """)
    expected = {
        "aa bb": (("first",), "permissive", 0.75),
        "aa bb cc dd": (("longer",), "permissive", 0.75),
        "aa bb cc ee": (("first", "tagged"), "permissive", 1.0),
        "aa bb ff": (("across", "first"), "reserved", 0.75),
        "aa bbb": ((), "none", 0.0),
        None: ((), "none", 0.0),
    }
    result = scan_licenses(
        create_documents_df(spark, dict(enumerate(expected))), rules
    ).orderBy("doc_id")
    assert to_tuples(result.select("labels", "terms", "score")) == list(
        expected.values()
    )


def test_scan_does_not_truncate_long_text(spark):
    text = "All rights reserved. " * 20_000 + "字" * 200_000 + " 版权所有 MIT License"
    result = scan_licenses(create_documents_df(spark, {1: text}))
    counts = result.selectExpr("n_words", "size(phrases)", "size(detections)", "labels")
    assert_rows_equal(counts, [(60_004, 20_000, 20_002, ("mit", "reserved"))])


@pytest.mark.parametrize(
    ("pattern", "keyword"),
    [
        ("cc by", " cc by "),
        ("(a|b) colou?r", " colo"),
        (r"x\d{1,2} [(|]lic(en(s|c)e)?", "lic"),
    ],
)
def test_extract_keyword_returns_required_literal(pattern, keyword):
    assert extract_keyword(pattern) == keyword


@pytest.mark.parametrize(
    "line", ["name x (gpl|mit)", "name x gnu gpl|mit", "guess x gnu gpl"]
)
def test_rejects_rule_without_keyword_or_valid_kind(line):
    with pytest.raises(ValueError):
        parse_rules(line)


def test_license_labels_query_counts_all_phrase_occurrences(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        words = [word[0] for word in find_word_matches(row["text"])]
        label_by_position = {
            position: label
            for phrase, label in PHRASES.items()
            for position, word in enumerate(words)
            if phrase.startswith(word)
            and words[position : position + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(label_by_position),
                *position_bounds,
                labels,
            )
        )
    result = queries.license_labels(spark, sample_dir)
    assert_rows_equal(result.select(result.columns[:6]), expected)
    labels = {row.labels for row in result.select("labels").distinct().collect()}
    assert {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    } <= labels
