"""Test licence detection against reference cosine similarity, and inheritance in a sample file tree."""

import math
from collections import Counter

import pytest

from docketry.llm.licence_notices import (
    GNU_HEADER,
    LICENCE_HEADERS,
    build_standard_notices,
)
from docketry.llm.licences import scan_licences
from tests.llm.texts import (
    collect_by_doc_id,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, local

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LICENCE_COLUMNS = "path", "licence", "origin", "declared_in"


def make_file_tree(spark, files):
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(files)]
    return local(spark, "doc_id long, path string, text string", rows).repartition(3)


def terms(text):
    words = plain_words(text)
    return Counter([*words, *zip(words, words[1:])])


def test_files_inherit_licence_from_nearest_ancestor(spark):
    files = [
        (
            "repo/LICENSE",
            f"MIT License\n\nCopyright 2020 Example\n\n{LICENCE_HEADERS['MIT']}",
        ),
        ("repo/a.py", generate_text(30, 1)),
        ("repo/src/deep/b.py", generate_text(30, 2)),
        (
            "repo/src/own.py",
            f"# SPDX-License-Identifier: MPL-2.0\n\n{generate_text(30, 3)}",
        ),
        ("repo/src/sibling.py", generate_text(30, 4)),
        ("repo/vendor/COPYING.txt", APACHE),
        ("./repo//vendor/lib/c.py", generate_text(30, 5)),
        ("repo/vendor/lib/LICENSE", generate_text(30, 6)),
        ("repo/vendors/d.py", generate_text(30, 7)),
        ("other/e.py", generate_text(30, 8)),
    ]
    expected = [
        ("repo/LICENSE", "MIT", "licence_file", "repo/LICENSE"),
        ("repo/a.py", "MIT", "inherited", "repo/LICENSE"),
        ("repo/src/deep/b.py", "MIT", "inherited", "repo/LICENSE"),
        ("repo/src/own.py", "MPL-2.0", "header", "repo/src/own.py"),
        ("repo/src/sibling.py", "MIT", "inherited", "repo/LICENSE"),
        (
            "repo/vendor/COPYING.txt",
            "Apache-2.0",
            "licence_file",
            "repo/vendor/COPYING.txt",
        ),
        (
            "./repo//vendor/lib/c.py",
            "Apache-2.0",
            "inherited",
            "repo/vendor/COPYING.txt",
        ),
        (
            "repo/vendor/lib/LICENSE",
            "Apache-2.0",
            "inherited",
            "repo/vendor/COPYING.txt",
        ),
        ("repo/vendors/d.py", "MIT", "inherited", "repo/LICENSE"),
        ("other/e.py", None, "none", None),
    ]
    assert collect_multiset(
        scan_licences(make_file_tree(spark, files)), *LICENCE_COLUMNS
    ) == Counter(expected)


def test_distinguishes_similar_licences_in_comments_and_prose(spark):
    def make_source_file(notice):
        lines = [
            "Copyright 2021 Example. All rights reserved.",
            "",
            *notice.split(", "),
        ]
        return "".join(f" * {line}\n" for line in lines) + "\n" + generate_text(200, 1)

    cases = {
        make_source_file(LICENCE_HEADERS["BSD-2-Clause"]): "BSD-2-Clause",
        make_source_file(LICENCE_HEADERS["BSD-3-Clause"]): "BSD-3-Clause",
        make_source_file(GNU_HEADER.format(title="General", version=2)): "GPL-2.0",
        make_source_file(
            GNU_HEADER.format(title="Lesser General", version=3)
        ): "LGPL-3.0",
        f"{generate_text(300, 2)} Licensed under CC BY-NC 4.0. {generate_text(9, 3)}": "CC-BY-NC-4.0",
        "This text is licensed under CC BY 4.0.": "CC-BY-4.0",
        f"{generate_text(300, 4)}\nAll rights reserved.": "LicenseRef-All-Rights-Reserved",
        "The general public needs a license to fish in the reserved part of the lake.": None,
    }
    results = collect_by_doc_id(
        scan_licences(
            make_file_tree(spark, [(f"{n}/file", text) for n, text in enumerate(cases)])
        )
    )
    assert [results[doc_id]["licence"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_cosine_similarity_matches_reference_tf_idf(spark):
    texts = [
        "released here under the mit license",
        "licensed under apache license version 2 0 too",
    ]
    texts += ["under the sea", "the mit of it"]
    doc_frequencies = Counter(term for text in texts for term in terms(text))

    def vectorise(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(5 / (1 + doc_frequencies[term])))
            for term, count in terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    results = collect_by_doc_id(
        scan_licences(
            make_file_tree(spark, [("f", text) for text in texts]), min_cosine=0.05
        )
    )
    templates = [vectorise(notice) for _, notice in build_standard_notices()]
    for doc_id, text in enumerate(texts):
        max_cosine = max(
            sum(w * template.get(t, 0) for t, w in vectorise(text).items())
            for template in templates
        )
        assert results[doc_id]["cosine"] == pytest.approx(max_cosine)


def test_handles_edge_case_rows(spark):
    files = [
        ("LICENSE-B", MIT),
        ("LICENSE-A", APACHE),
        ("a/null", None),
        ("", ""),
        (None, "x"),
    ]
    files += [
        (None, MIT),
        ("long", f"{generate_text(100_000, 1)} {MIT}"),
        ("a/null", None),
    ]
    docs = with_conflicting_columns(make_file_tree(spark, files)).replace(
        2, None, "doc_id"
    )
    expected = [
        ("LICENSE-B", "MIT", "licence_file"),
        ("LICENSE-A", "Apache-2.0", "licence_file"),
    ]
    expected += [(path, "Apache-2.0", "inherited") for path in ("a/null", "a/null", "")]
    expected += [
        (None, None, "none"),
        (None, "MIT", "header"),
        ("long", "MIT", "header"),
    ]
    assert collect_multiset(scan_licences(docs), *LICENCE_COLUMNS[:3]) == Counter(
        expected
    )


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert scan_licences(make_file_tree(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licences(make_file_tree(spark, []), templates=[])
