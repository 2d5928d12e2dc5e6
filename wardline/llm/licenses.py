"""Detect license texts and notices in documents by aligning them with templates."""

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardline.llm.documents import utf8_bytes
from wardline.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from wardline.llm.patience import Pair, align

MIN_COVERAGE = 0.8
# Minimum fraction of the words in a matched span that must align with the template.
MIN_DENSITY = 0.55
# Extra words added to each side of the search window, which otherwise spans 1.5 times the template length.
SLACK_WORDS = 3

WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
# Maps spelling variants to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
    "v": "version",
    "ver": "version",
    **{f"{name}v": name for name in ("gpl", "lgpl", "agpl")},
    **{f"{major}.0": str(major) for major in range(1, 10)},
}
MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each ``text`` in full and add or replace the ``matches``, ``license_ids`` and ``category`` columns.

    Each match has a ``license_id``, a ``category``, a ``coverage`` (the fraction of template words
    matched in order by patience alignment) and a zero-based, half-open character span ``start, end``.
    Overlapping matches are resolved by most aligned words, then highest coverage, then template
    order. ``license_ids`` is sorted, and ``category`` is the most restrictive category matched.

    Null or empty text produces no matches and a null category. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    scanner = LicenseScanner(templates, min_coverage)

    @F.arrow_udf(from_arrow_type(pa.list_(MATCH_TYPE)))
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py().decode(errors="replace")) for text in texts],
            pa.list_(MATCH_TYPE),
        )

    strictest_first = F.array_union(
        F.lit(list(reversed(CATEGORIES))), "matches.category"
    )
    return documents.withColumn("matches", find_matches(utf8_bytes())).withColumns(
        {
            "license_ids": F.array_sort(F.array_distinct("matches.license_id")),
            "category": F.get(
                F.array_intersect(strictest_first, "matches.category"), 0
            ),
        }
    )


def _tokenize(text: str) -> list[str]:
    return [
        CANONICAL_SPELLINGS.get(word, word)
        for word in map(str.lower, WORD.findall(text))
    ]


def _spelling_variants(word: str) -> tuple[str, ...]:
    return word, *(
        variant
        for variant, canonical in CANONICAL_SPELLINGS.items()
        if canonical == word and word not in variant
    )


class _Alignment(NamedTuple):
    """A template match within a text. ``start`` and ``end`` are word offsets."""

    aligned: int
    coverage: float
    start: int
    end: int
    template: LicenseTemplate


class LicenseScanner:
    """Finds licenses by aligning each template with the windows of text around its keywords."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> None:
        self.min_coverage = min_coverage
        self.templates = [
            (t, _tokenize(t.text), frozenset(_tokenize(t.key_words))) for t in templates
        ]
        for template, template_words, keywords in self.templates:
            if not keywords or not keywords.issubset(template_words):
                raise ValueError(
                    f"A template of {template.license_id} needs key words that are part of its text."
                )
        # Substring prefilter: most texts do not contain all the keywords of any template and can skip tokenization.
        self.key_spellings = {
            tuple(map(_spelling_variants, sorted(keywords)))
            for *_, keywords in self.templates
        }

    def scan(self, text: str) -> list[dict]:
        """Return the license matches in ``text``, ordered by position."""
        lower_text = text.lower()
        contains_any = cache(
            lambda variants: any(variant in lower_text for variant in variants)
        )
        if not any(all(map(contains_any, keywords)) for keywords in self.key_spellings):
            return []
        words = _tokenize(text)
        positions = defaultdict(list)
        for pos, word in enumerate(words):
            positions[word].append(pos)
        candidates = [
            (template, tokens, keywords)
            for template, tokens, keywords in self.templates
            if keywords <= positions.keys()
        ]
        alignments = [
            alignment
            for entry in candidates
            for alignment in self._alignments(words, positions, *entry)
        ]
        spans = [word.span() for word in WORD.finditer(text)]
        return [
            {
                "license_id": match.template.license_id,
                "category": match.template.category,
                "coverage": match.coverage,
                "start": spans[match.start][0],
                "end": spans[match.end - 1][1],
            }
            for match in _remove_overlaps(alignments)
        ]

    def _alignments(
        self,
        text_words: list[str],
        positions: dict[str, list[int]],
        template: LicenseTemplate,
        template_words: list[str],
        keywords: frozenset[str],
    ) -> Iterator[_Alignment]:
        """Yield the template's alignments around each occurrence of its rarest keyword.

        Every match contains all keywords, so searching around just one of them is sufficient.
        """
        seed_word = min(
            keywords,
            key=lambda word: (template_words.count(word), len(positions[word]), word),
        )
        n_before = template_words.index(seed_word)
        n_after = len(template_words) - template_words.index(seed_word)
        # End the window before any extra occurrence of the keyword, so a second copy cannot make the anchors ambiguous.
        boundaries = [
            -1,
            *positions[seed_word],
            *[len(text_words)] * template_words.count(seed_word),
        ]
        for prev_pos, seed_pos, next_pos in zip(
            boundaries,
            positions[seed_word],
            boundaries[1 + template_words.count(seed_word) :],
        ):
            window_start = max(prev_pos + 1, seed_pos - n_before * 3 // 2 - SLACK_WORDS)
            window = text_words[
                window_start : min(next_pos, seed_pos + n_after * 3 // 2 + SLACK_WORDS)
            ]
            pairs = _tighten_alignment(align(window, template_words), window)
            if len(pairs) >= self.min_coverage * len(template_words) and keywords <= {
                template_words[pos] for _, pos in pairs
            }:
                match_start = window_start + pairs[0][0]
                match_end = window_start + pairs[-1][0] + 1
                if len(pairs) >= MIN_DENSITY * (match_end - match_start):
                    yield _Alignment(
                        len(pairs),
                        len(pairs) / len(template_words),
                        match_start,
                        match_end,
                        template,
                    )


def _tighten_alignment(pairs: list[Pair], words: list[str]) -> list[Pair]:
    """Move each aligned word to its last occurrence before the next, so spurious matches do not widen the span."""
    tightened = pairs[-1:]
    for text_pos, template_pos in reversed(pairs[:-1]):
        tightened.append(
            (
                max(
                    i
                    for i in range(text_pos, tightened[-1][0])
                    if words[i] == words[text_pos]
                ),
                template_pos,
            )
        )
    return tightened[::-1]


def _remove_overlaps(alignments: list[_Alignment]) -> list[_Alignment]:
    selected: list[_Alignment] = []
    for candidate in sorted(
        alignments, key=lambda alignment: (-alignment.aligned, -alignment.coverage)
    ):
        index = bisect.bisect_right(
            selected, candidate.start, key=lambda alignment: alignment.end
        )
        if index == len(selected) or selected[index].start >= candidate.end:
            selected.insert(index, candidate)
    return selected
