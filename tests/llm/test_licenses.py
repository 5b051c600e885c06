import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from staycourse.llm.license_templates import (
    PROPRIETARY,
    LICENSE_TEXTS,
    build_default_templates,
)
from staycourse.llm.licenses import UNRECOGNISED, TemplateMatcher, scan_licenses
from staycourse.sources.tables import create_small_table
from tests.llm.support import generate_text
from tests.support import collect_by_key, collect_records

MATCHER = TemplateMatcher(build_default_templates())


def detect_license(text):
    return MATCHER.match(pa.array([generate_text(1), text, ""]), 0.7)[1][
        "license"
    ].as_py()


def test_every_template_matches_its_own_license():
    names, texts = zip(*build_default_templates())
    assert MATCHER.match(pa.array(texts), 0.7).to_pylist() == [
        {"license": name, "similarity": 1} for name in names
    ]


def test_similarity_matches_tf_idf_cosine():
    def count_terms(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    templates = [
        ("A", "free to use and to share"),
        ("A", "use freely"),
        ("B", "not free to sell"),
    ]
    licenses_per_term = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in count_terms(text)
        }
    )

    def compute_tf_idf_vector(text):
        weights = {
            term: count * (1 + math.log(3 / (1 + licenses_per_term[term])))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    text = "free to use well and to share"
    expected = sum(
        weight * compute_tf_idf_vector(templates[0][1])[term]
        for term, weight in compute_tf_idf_vector(text).items()
    )
    (actual,) = (
        TemplateMatcher(templates).match(pa.array([text]), expected - 0.001).to_pylist()
    )
    assert actual == {"license": "A", "similarity": pytest.approx(expected)}


@pytest.mark.parametrize("name", LICENSE_TEXTS)
def test_rewrapped_license_header_takes_precedence_over_all_rights_reserved(name):
    header = textwrap.indent(
        textwrap.fill(" ".join(LICENSE_TEXTS[name][0].split()), 60), " * "
    )
    comment = f"/* Copyright 2020 Made-up Org.\n * All rights reserved.\n{header}\n */"
    assert detect_license(f"{comment}\n{generate_text(2, 900)}") == name


def test_detects_notices_at_any_position_and_ignores_plain_prose():
    assert (
        detect_license(f"{generate_text(3, 90_000)}\nLicensed under CC BY-NC 4.0.")
        == "CC-BY-NC-4.0"
    )
    assert (
        detect_license(
            f"{generate_text(3)} Released under the MIT License. {generate_text(4)}"
        )
        == "MIT"
    )
    assert detect_license(f"{generate_text(3)}\nAll rights reserved.") == PROPRIETARY
    assert (
        detect_license(
            "The cat slept under the table, and the public version of the work is free."
        )
        is None
    )


def test_files_inherit_from_nearest_license_file(spark):
    mit = LICENSE_TEXTS["MIT"][0]
    gpl = "SPDX-License-Identifier: GPL-3.0"
    file_tree = {
        "a/LICENSE": (mit, "MIT", "license_file", "a/LICENSE"),
        "a/x.py": (None, "MIT", "inherited", "a/LICENSE"),
        "/a//b/./c/license.py": ("", "MIT", "inherited", "a/LICENSE"),
        "a/b/own.py": (gpl, "GPL-3.0", "header", "a/b/own.py"),
        "a/b/neighbour.py": (generate_text(1), "MIT", "inherited", "a/LICENSE"),
        "a/vendor/COPYING.txt": (
            gpl,
            "GPL-3.0",
            "license_file",
            "a/vendor/COPYING.txt",
        ),
        "a/vendor/deep/y.py": (
            generate_text(2),
            "GPL-3.0",
            "inherited",
            "a/vendor/COPYING.txt",
        ),
        "a/odd/LICENSE": (
            generate_text(3),
            UNRECOGNISED,
            "license_file",
            "a/odd/LICENSE",
        ),
        "a/odd/z.py": (generate_text(4), UNRECOGNISED, "inherited", "a/odd/LICENSE"),
        "ab/x.py": (generate_text(5), None, "none", None),
        "top.py": (generate_text(6), None, "none", None),
        None: (mit, "MIT", "header", None),
    }
    schema = {"doc_id": "bigint", "path": "string", "text": "string"}
    rows = [
        (doc_id, path, text)
        for doc_id, (path, (text, *_)) in enumerate(file_tree.items())
    ]
    actual = collect_by_key(
        scan_licenses(create_small_table(spark, rows, schema)),
        "path",
        "license",
        "origin",
        "license_path",
    )
    assert actual == {path: expected[1:] for path, expected in file_tree.items()}

    with_root = collect_by_key(
        scan_licenses(
            create_small_table(spark, [*rows, (99, "LICENSE.md", gpl)], schema)
        ),
        "path",
        "license",
    )
    assert (with_root["top.py"], with_root["ab/x.py"], with_root["a/x.py"]) == (
        "GPL-3.0",
        "GPL-3.0",
        "MIT",
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scanned = collect_records(
        scan_licenses(odd_docs.selectExpr("*", "concat('folder/', doc_id) AS path"))
    )
    assert [(row["license"], row["origin"]) for row in scanned] == [
        (None, "none")
    ] * odd_docs.count()
    assert scan_licenses(no_docs.selectExpr("*", "text AS path")).isEmpty()
