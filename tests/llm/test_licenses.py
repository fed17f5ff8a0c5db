import random
import re

import pytest

from priceflow.llm import queries
from priceflow.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from priceflow.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.building import read_table
from tests.comparing import assert_same_rows, collect_column, collect_records
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, generate_text

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def collect_license_scans(documents, texts, *args):
    return collect_records(
        scan_licenses(documents(texts), *args).orderBy("doc_id").select("licenses.*")
    )


def test_finds_all_occurrences_of_license_family_names(spark, folder_of, tiny_dir):
    rng = random.Random(1)
    parts = [
        "GNU general",
        "Public",
        "License",
        "apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "licenseé",
        "_",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("-".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)),
        "cc by " * 20_000,
        f"{generate_text(1, 50_000)} MIT License",
        *(row["text"] for row in read_table(tiny_dir, "documents")),
    ]
    rows = [*assign_ids(texts), (None, "cc by"), (3, "cc by"), (3, "cc by")]
    results = collect_records(queries.license_scan(spark, folder_of(rows)))
    for row in results:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row.pop("labels").split(",")
        )
        assert row.pop("score") == (1.0 if row["n_base"] else 0.0)
    assert_same_rows(results, [reference_license_matches(*row) for row in rows])


def test_each_template_matches_its_own_text(documents):
    results = collect_license_scans(
        documents,
        [
            f"see also: {template.text}"
            for template in NAME_TEMPLATES + NOTICE_TEMPLATES
        ],
    )
    for index, (template, row) in enumerate(
        zip(NAME_TEMPLATES + NOTICE_TEMPLATES, results)
    ):
        assert {
            "start": 2,
            "template": index,
            "label": template.label,
            "score": 1.0,
        } in row["matches"]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(documents):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "bsd"
    )
    texts = [
        notice.replace("following", "above"),
        notice.replace("permitted", "banned"),
        notice.split("provided")[0],
    ]
    reworded, negated, truncated = collect_license_scans(documents, texts)
    assert reworded["labels"] == ["bsd"] and 0.7 < reworded["score"] < 1
    assert negated["labels"] == truncated["labels"] == []


def test_matches_notice_missing_its_rarest_words(documents):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if "{version 2}" in template.text
    )
    (result,) = collect_license_scans(documents, [notice.split(", or (at")[0]])
    assert result["labels"] == ["gpl", "gpl-2.0"]


@pytest.mark.parametrize("key", ["a b c", "{a} b c", "{a b} c", "{a b c}"])
def test_index_finds_all_matches_meeting_score_threshold(documents, key):
    words = list("abcdefghijklmnopqrst")
    num_required = len(key.rpartition("}")[0].split())
    rng = random.Random(2)
    variants = [
        [word if word < "o" and rng.random() < 0.85 else "x" for word in words]
        for _ in range(60)
    ]
    texts = [" ".join(variant) for variant in variants]
    idf = inverse_document_frequencies(documents(texts), set(words))
    expected = [
        variant[:num_required] == words[:num_required]
        and sum(idf.get(word, 0) for word in variant) >= 0.25 * sum(idf.values())
        for variant in variants
    ]
    assert any(expected) and not all(expected)
    results = collect_license_scans(
        documents, texts, [Template("own", " ".join([key, *words[3:]]))], 0.25
    )
    assert [bool(row["matches"]) for row in results] == expected


def test_custom_templates_replace_defaults(documents):
    results = collect_license_scans(
        documents, ["All WTFPL, MIT License", "nothing"], [Template("wtfpl", "{WTFPL}")]
    )
    assert collect_column(results, "labels") == [["wtfpl"], []]


def test_rarer_words_have_higher_idf(documents):
    idf = inverse_document_frequencies(
        documents(["by by gnu", "By", None]), {"by", "gnu", "affero"}
    )
    assert 0 < idf["by"] < idf["gnu"] < idf["affero"]
