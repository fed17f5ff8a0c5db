"""Licence detection with a positional inverted index of rare words, using only built-in Spark functions.

Templates are indexed by anchors: the key phrase words with the highest inverse document frequency (IDF) in the
corpus. Each anchor found in a text yields candidate alignments, which pair a template with a start position.
For alignments with at least two hits, the template's key phrases are verified and its other words scored.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import evaluate_once, named_struct
from priceflow.llm.corpus import text_or_empty
from priceflow.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CATALOG_ENTRY_SCHEMA = "label string, idf double, words array<struct<text string, mandatory boolean, idf double>>"
# Java regexes compile individually listed characters into a lookup table, whereas ranges are tested sequentially.
_PUNCTUATION = "".join(
    f"\\x{code:02x}"
    for code in range(128)
    if not chr(code).isalnum() and chr(code) != " "
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCORE_DIGITS = 9


class _TemplateToken(NamedTuple):
    text: str
    mandatory: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.7,
    output: str = "licenses",
) -> DataFrame:
    """Find all licence template matches in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are case-folded. A match must
    contain all of its template's key phrases and at least `min_score` of its total IDF, with each word in
    position: other words may be substituted, but not inserted or deleted. The output struct contains:

    - `n_words`;
    - `matches`, ordered by position: `start` (0-based word offset), `template` (its index), `label` and `score`;
    - their sorted distinct `labels`, and their highest `score`, or 0 if there are no matches.

    The corpus is read twice, once to count template words and once to match, and only the counts are shuffled.
    A null text has no words and no matches. Ids are ignored, and every duplicate row is scanned.
    Each text is tokenized in full, so time and memory grow with its length.
    """
    template_tokens = [_tokenize_template(template) for template in templates]
    if not template_tokens or not all(template_tokens):
        raise ValueError("there must be a template, and every template needs a word")
    idf = inverse_document_frequencies(
        docs, {word.text for words in template_tokens for word in words}
    )
    postings = _build_inverted_index(template_tokens, idf, min_score)
    catalog = F.array(
        *[
            _build_catalog_entry(template.label, words, idf)
            for template, words in zip(templates, template_tokens)
        ]
    )

    def match_templates(words: Column) -> Column:
        alignments = _find_candidate_alignments(words, postings, len(templates))
        scored = F.transform(
            alignments,
            lambda alignment: _score_alignment(
                words, alignment, catalog, len(templates)
            ),
        )
        return evaluate_once(
            F.filter(scored, lambda match: match["score"] >= min_score),
            lambda matches: _summarize_matches(words, matches),
        )

    return docs.withColumn(output, evaluate_once(_tokenize_text(idf), match_templates))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute a strictly positive IDF for each vocabulary word over all documents."""
    matched_words = F.array_intersect(
        _tokenize_text(vocabulary), F.lit(sorted(vocabulary))
    )
    # The empty string is never a word, so it serves as a sentinel for the total document count.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize_text(vocabulary: Collection[str]) -> Column:
    """Split the text into words, lowercased so that they match the vocabulary exactly as ASCII case folding would."""
    if all(word.isascii() for word in vocabulary):
        # Full lowercasing is much faster, and the Kelvin sign is the only non-ASCII letter it maps to plain ASCII.
        lowercased = F.lower(
            F.replace(
                text_or_empty(),
                F.lit("\N{KELVIN SIGN}"),
                F.lit("\N{REPLACEMENT CHARACTER}"),
            )
        )
    else:
        lowercased = F.translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
    return F.array_remove(
        F.split(F.regexp_replace(lowercased, f"[{_PUNCTUATION}]", " "), " "), ""
    )


def _tokenize_template(template: Template) -> list[_TemplateToken]:
    parts = re.split("[{}]", template.text.translate(_LOWER_CASE))
    return [
        _TemplateToken(text, i % 2 == 1)
        for i, part in enumerate(parts)
        for text in re.findall(WORD_PATTERN, part)
    ]


def _build_catalog_entry(
    label: str, words: list[_TemplateToken], idf: dict[str, float]
) -> Column:
    word_entries = [
        {"text": word.text, "mandatory": word.mandatory, "idf": idf[word.text]}
        for word in words
    ]
    entry = {
        "label": label,
        "words": word_entries,
        "idf": sum(idf[word.text] for word in words),
    }
    return F.from_json(F.lit(json.dumps(entry)), _CATALOG_ENTRY_SCHEMA)


def _build_inverted_index(
    templates: list[list[_TemplateToken]], idf: dict[str, float], min_score: float
) -> dict[str, list[int]]:
    """Map each anchor word to the alignments it implies when found at position 0.

    An alignment is encoded as the integer `start * len(templates) + template_index`.
    """
    postings = defaultdict(list)
    for template_index, words in enumerate(templates):
        for position in _select_anchor_positions(words, idf, min_score):
            postings[words[position].text].append(
                template_index - position * len(templates)
            )
    return postings


def _select_anchor_positions(
    words: list[_TemplateToken], idf: dict[str, float], min_score: float
) -> list[int]:
    """Select template positions that guarantee every match two index hits. A position listed twice counts as two."""
    weights = [idf[word.text] for word in words]
    positions_by_idf = sorted(
        range(len(words)), key=lambda position: -weights[position]
    )
    if mandatory := [
        position for position in positions_by_idf if words[position].mandatory
    ]:
        # In a very short key phrase, the second rarest word can be as common as "by".
        return mandatory[:2] if len(mandatory) > 2 else mandatory[:1] * 2

    # Without a key phrase any word may be missing, so add anchors until the remaining words cannot reach `min_score`.
    anchors, remaining_weight = [], sum(weights)
    for position in positions_by_idf:
        anchors += [position, position]
        remaining_weight -= weights[position]
        if remaining_weight / sum(weights) < min_score - 10**-_SCORE_DIGITS:
            break
    return anchors


def _find_candidate_alignments(
    words: Column, postings: dict[str, list[int]], n_templates: int
) -> Column:
    """Look up the text's words in the inverted index and return the alignments with at least two hits."""
    index = F.from_json(F.lit(json.dumps(postings)), "map<string, array<long>>")

    def lookup_alignments(word: Column, position: Column) -> Column:
        shifted = F.transform(
            index[word],
            lambda alignment: alignment + position.cast("long") * n_templates,
        )
        return F.when(word.isin(list(postings)), shifted)

    alignments = F.sort_array(
        F.flatten(F.array_compact(F.transform(words, lookup_alignments)))
    )
    return evaluate_once(
        alignments,
        lambda hits: F.array_distinct(
            F.filter(hits, lambda hit, i: hit == F.get(hits, i + 1))
        ),
    )


def _score_alignment(
    words: Column, alignment: Column, catalog: Column, n_templates: int
) -> Column:
    """Decode and score a candidate alignment, returning a match whose score is null if a key phrase is missing."""
    template_index = F.pmod(alignment, F.lit(n_templates)).cast("int")
    start = F.floor(alignment / n_templates)

    def score_word(word: Column, position: Column) -> Column:
        is_match = F.get(words, (start + position).cast("int")) == word["text"]
        return F.when(is_match, word["idf"]).when(~word["mandatory"], 0.0)

    template = catalog[template_index]
    matched_idf = F.aggregate(
        F.transform(template["words"], score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    score = F.round(matched_idf / template["idf"], _SCORE_DIGITS)
    return named_struct(
        start=F.greatest(start, F.lit(0)),
        template=template_index,
        label=template["label"],
        score=score,
    )


def _summarize_matches(words: Column, matches: Column) -> Column:
    return named_struct(
        n_words=F.size(words).cast("long"),
        matches=matches,
        labels=F.sort_array(F.array_distinct(matches["label"])),
        score=F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
    )
