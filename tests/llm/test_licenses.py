"""Test license detection against brute-force template matching. The texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import assert_only_adds_columns, prose, records
from tests.support import get_physical_plan
from tradeloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tradeloom.llm.licenses import scan_licenses
from tradeloom.llm.queries import document_licenses, read_table


def normalize_tokens(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(text):
    tokens = normalize_tokens(text)
    return set(zip(tokens, tokens[1:]))


def find_best_windows(text, threshold):
    """Find the best sliding-window template matches, without keyword or bound-based pruning."""
    templates = [
        (normalize_tokens(template.text), template.license) for template in TEMPLATES
    ]
    license_counts = Counter(
        word
        for word, _ in {(word, name) for tokens, name in templates for word in tokens}
    )
    text_tokens = normalize_tokens(text)
    best_by_start = {}
    for tokens, name in templates:
        min_count = min(map(license_counts.get, tokens))
        rarest_words = {word for word in tokens if license_counts[word] == min_count}
        template_bigrams = set(pairwise(tokens))
        for start in range(len(text_tokens) - len(tokens) + 1):
            window = text_tokens[start : start + len(tokens)]
            window_bigrams = set(pairwise(window))
            match = (
                2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams)),
                len(tokens),
                name,
                start,
            )
            if match[0] >= threshold and rarest_words & set(window):
                best_by_start[start] = max(match, best_by_start.get(start, match))
    spans = {
        match: set(range(start, start + match[1]))
        for start, match in best_by_start.items()
    }
    return {
        (a[0], a[2])
        for a in spans
        if not any(b > a and spans[a] & spans[b] for b in spans)
    }


def brute_force_matches(text, threshold):
    templates = [(bigrams(template.text), template.license) for template in TEMPLATES]
    delimiters = (r"\n[^\w\n]*\n", r"\n", r"[.!?:]\s")
    passages = map(
        bigrams,
        [text, *(part for pattern in delimiters for part in re.split(pattern, text))],
    )
    best_matches = (
        max((2 * len(a & b) / (len(a) + len(b)), name) for b, name in templates)
        for a in passages
    )
    passage_matches = {match for match in best_matches if match[0] >= threshold}
    max_dice = {name: dice for dice, name in sorted(passage_matches)}
    window_matches = find_best_windows(text, threshold)
    return passage_matches | {
        (dice, name) for dice, name in window_matches if dice > max_dice.get(name, 0)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_has_no_false_negatives(documents, threshold):
    rng, texts = random.Random(3), []
    for seed, template in enumerate(TEMPLATES * 2):
        words = [word for word in template.text.split() if rng.random() > 0.1]
        words.insert(rng.randrange(len(words) + 1), prose(seed, rng.randrange(3)))
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        texts.append(
            separator.join([prose(seed, 12), " ".join(words), prose(-seed, 5)])
        )
    rows = records(scan_licenses(documents([*enumerate(texts)]), threshold=threshold))
    assert 30 < sum(bool(row["licenses"]) for row in rows) < len(texts)
    for row in rows:
        matches = {
            (match["dice"], match["license"]) for match in row["license_matches"]
        }
        assert matches == brute_force_matches(row["text"], threshold)


def test_classifies_notices_regardless_of_formatting(documents):
    cases = {
        "RELEASED   UNDER the *MIT* licence": (["MIT"], "permissive"),
        "Photo by me. Licensed under CC BY 4.0. Enjoy": (["CC-BY-4.0"], "permissive"),
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
        ),
        "# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the\n"
        '# "License"); you may not use this file except in\n# compliance with the License.\n#\n'
        "import this": (["Apache-2.0"], "permissive"),
        "Seats are reserved, and all of us have rights under the MIT rules.": (
            [],
            None,
        ),
    }
    rows = records(scan_licenses(documents([*enumerate(cases)])))
    assert {
        row["text"]: (row["licenses"], row["license_terms"]) for row in rows
    } == cases


def test_detects_notices_inside_longer_sentences(documents):
    # The notices and copyright holders are fictional.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Inc, all rights reserved.": ["All-Rights-Reserved"],
        f"{prose(1, 500)} released under\nthe ISC licence {prose(2, 500)}": ["ISC"],
        "Note that this work is licensed under CC BY-NC-SA 4.0 for now": [
            "CC-BY-NC-SA-4.0"
        ],
        "Code released under the MIT License and art licensed under CC0 1.0": [
            "CC0-1.0",
            "MIT",
        ],
        "We agree that this work is licensed under the terms of our contract": [],
    }
    rows = records(scan_licenses(documents([*enumerate(cases)])))
    assert {row["text"]: row["licenses"] for row in rows} == cases
    for row in rows:
        assert row["license_dice"] == (1 if row["licenses"] else None)
        matches = [
            (match["dice"], match["license"]) for match in row["license_matches"]
        ]
        assert matches == sorted(brute_force_matches(row["text"], 0.8), reverse=True)


def test_detects_all_sample_notices_without_python_udfs_or_shuffle(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    licenses_df = document_licenses(spark, data_dir("sf0.01"))
    assert not re.search("Exchange|Python", get_physical_plan(licenses_df))
    licenses_by_id = {row["doc_id"]: row["licenses"] for row in records(licenses_df)}
    for row in records(read_table(spark, data_dir("sf0.01"))):
        lines = row["text"].split("\n")
        expected = {name for name, notice in notices.items() if notice in lines}
        assert expected <= set(licenses_by_id[row["doc_id"]].split(","))
        assert (
            re.search("(?i)licens|rights", row["text"])
            or not licenses_by_id[row["doc_id"]]
        )


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = records(scan_licenses(odd_docs))
    added_columns = [
        "license_matches",
        "licenses",
        "license",
        "license_dice",
        "license_terms",
    ]
    assert_only_adds_columns(rows, odd_docs, added_columns)
    assert [
        (r["doc_id"], r["license"], r["license_dice"]) for r in rows if r["licenses"]
    ] == [(44, "MIT", 1)]
    assert records(scan_licenses(no_docs)) == []


def test_custom_template_tie_breaking_and_validation(documents):
    templates = [
        LicenseTemplate(name, "reserved", "for our eyes only") for name in ("B", "A")
    ]
    docs = documents([(1, "For our eyes only!")])
    assert scan_licenses(docs, templates).first().licenses == ["B"]
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [LicenseTemplate("C", "reserved", "secret")])
