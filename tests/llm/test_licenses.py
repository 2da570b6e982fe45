import random
import textwrap

import pyarrow as pa

from gustlake.llm.licenses import known
from gustlake.llm.licenses.scan import catalog_from_files, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_sentence,
    table,
    with_conflicting_columns,
)

BSD = known.BSD_CONDITIONS + known.BSD_NO_ENDORSEMENT + known.BSD_DISCLAIMER


def collect_license_matches(spark, texts, catalog_df=None):
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), catalog_df)
    )
    return [
        (rows_by_id[n]["licenses"], rows_by_id[n]["is_license_text"])
        for n in range(len(texts))
    ]


def test_matching_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    spelling_variant = known.MIT.replace("sublicense", "sub-licence").replace(
        " and ", " & "
    )
    texts = [
        f"MIT Licence\n\nCopyright (c) 2021 Ada Example\n{known.MIT}",
        f"© Example Ltd.\r\nAll rights reserved.\r\n{known.MIT.upper()}",
        textwrap.indent(f"(C) 1999 Someone\n{textwrap.fill(known.MIT, 31)}", " * "),
        spelling_variant.replace('"AS IS"', "“as is”"),
        known.MIT.replace("COPYRIGHT HOLDERS", "copyright\n# owners"),
    ]
    assert collect_license_matches(spark, texts) == [(["MIT"], True)] * len(texts)
    bulleted = BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "- ")
    assert collect_license_matches(spark, [bulleted]) == [(["BSD-3-Clause"], True)]


def test_matching_ignores_line_wrapping(spark):
    reflowed = [
        (name, textwrap.fill(" ".join(text.split()), width, break_long_words=False))
        for name, (text, _) in known.LICENSE_TEXTS.items()
        for width in (*range(30, 101), 10_000)
    ]
    names, texts = zip(*reflowed, strict=True)
    assert collect_license_matches(spark, texts) == [([name], True) for name in names]


def test_version_number_is_not_parsed_as_list_marker(spark):
    notice = "Licensed under the GNU General Public License v. {}.\nMore follows."
    matches = collect_license_matches(spark, [notice.format(2), notice.format(3)])
    assert matches == [(["GPL-2.0-only"], False), (["GPL-3.0-only"], False)]


def test_modified_text_or_license_mention_does_not_match(spark):
    texts = [
        known.MIT.replace("without restriction", "with restriction"),
        f"{known.MIT} Not for commercial use.",
        "It is not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_license_matches(spark, texts) == [([], False)] * len(texts)


def test_detects_line_and_paragraph_notices_in_long_text(spark):
    body = make_sentence(random.Random(1), 200_000)
    text = f"{body}\n{known.MPL_HEADER}\n{body}\nlicensed under CC BY-NC 4.0"
    assert collect_license_matches(spark, [text]) == [
        (["CC-BY-NC-4.0", "MPL-2.0"], False)
    ]


def test_each_known_text_matches_only_its_own_license(spark):
    identifiers, texts = zip(*known.iter_license_texts(), strict=True)
    assert collect_license_matches(spark, texts) == [
        ([identifier], True) for identifier in identifiers
    ]


def test_catalog_from_files_allows_multiple_identifiers_per_text(spark, tmp_path):
    # These licenses are fictional.
    (tmp_path / "Tea-1.0.txt").write_text("Use it,\nand bring tea.")
    (tmp_path / "Tea").write_text("use it and bring tea")
    catalog_df = catalog_from_files(spark, str(tmp_path))
    assert collect_license_matches(spark, ["USE IT AND BRING TEA!"], catalog_df) == [
        (["Tea", "Tea-1.0"], True)
    ]


def test_handles_nulls_and_duplicates_in_documents_and_catalog(spark):
    catalog_df = table(
        spark,
        [("A", "a a"), ("A", "a a"), (None, "b"), ("C", None)],
        license=pa.string(),
        text=pa.string(),
    )
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a a"), (1, "a a"), (None, "b"), (2, None)]),
        "lines",
        "license",
    )
    assert_rows_equal(
        scan_licenses(docs_df, catalog_df).select("doc_id", "licenses"),
        [(1, ["A"]), (None, []), (2, [])],
    )
