"""License notice detection by aligning text against templates with the patience diff algorithm.

Words that occur exactly once in both the text and a template are anchors. The longest sequence of anchors in the
same order on both sides is kept, and the gaps between them are aligned recursively using the words unique to each
gap. A template is aligned around every occurrence of one of its seed words in the full text. The seeds are either
one required keyword, or more template words than a notice is allowed to omit. No shuffle is needed.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.arrays import WordHasher, WordBatch, iter_text_chunks
from rowtide.llm.corpus import sanitized_text
from rowtide.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate

# Notices may contain extra words, such as names and addresses. Stop extending after this many without improvement.
_MAX_GAP_WORDS = 40

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.string(),
            "category": pa.string(),
            "aligned_words": pa.int32(),
            "coverage": pa.float64(),
        }
    )
)

# Maps a word hash to (pattern index, position in pattern) for each pattern that uses the word as a seed.
_SeedIndex = dict[int, list[tuple[int, int]]]


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    category: str
    aligned_words: int
    coverage: float


class _NoticeCandidate(NamedTuple):
    """A candidate notice. ``score`` is the aligned word count minus a logarithmic penalty for each gap in the text."""

    notice: _Notice
    template: LicenseTemplate
    score: int


class _CompiledTemplate(NamedTuple):
    """A template as hashed words. A match must align at least ``needed`` words, including all keywords in ``marks``."""

    template: LicenseTemplate
    words: list[int]
    counts: Counter[int]
    marks: frozenset[int]
    needed: int

    @property
    def size(self) -> int:
        """The number of words in the template."""
        return len(self.words)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, the detected ``notices``, and the most restrictive license and category for each input row.

    Each notice has a ``start`` and an exclusive ``end`` in code points, and a ``coverage``: the fraction of template
    words that aligned. Matching ignores case and punctuation. Overlapping notices are resolved by aligned word count
    minus an insertion penalty, then by coverage, then by license name.
    Null texts and texts without notices get an empty list and nulls. Duplicate rows get identical results.
    """
    patterns, seed_index = _compile_templates(templates, min_coverage)

    @F.arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hash_words = WordHasher()
        for texts in batches:
            results = (
                _find_notices(hash_words(chunk), patterns, seed_index)
                for _, chunk in iter_text_chunks(texts)
            )
            yield pa.array(
                [notices for chunk in results for notices in chunk], _NOTICES_TYPE
            )

    def add_sort_key(notice):
        strictness = F.array_position(F.lit(list(CATEGORIES)), notice["category"])
        return F.struct(
            strictness.alias("strictness"),
            notice["coverage"].alias("coverage"),
            notice.alias("notice"),
        )

    return (
        docs.select("doc_id", find_notices(sanitized_text()).alias("notices"))
        .withColumn(
            "strictest", F.array_max(F.transform("notices", add_sort_key))["notice"]
        )
        .select(
            "doc_id",
            "strictest.license",
            "strictest.category",
            "strictest.coverage",
            "notices",
        )
    )


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return (text index, template index) pairs of matching words, strictly increasing in both indices."""
    alignment = []
    gaps = [(0, len(text), 0, len(template))] if text and template else []
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        text_index, template_index = _index_unique_words(
            text, start, end
        ), _index_unique_words(template, template_start, template_end)
        anchors = _longest_increasing_subsequence(
            [
                (i, template_index[word])
                for word, i in text_index.items()
                if word in template_index
            ]
        )
        if not anchors:
            # No shared word is unique, so only matching endpoints of the gap can be paired unambiguously.
            endpoints = ((start, template_start), (end - 1, template_end - 1))
            anchors = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        if not anchors:
            lcs = _longest_common_subsequence(
                text[start:end], template[template_start:template_end]
            )
            alignment += [(start + i, template_start + j) for i, j in lcs]
            continue
        alignment += anchors
        for i, j in [*anchors, (end, template_end)]:
            if start < i and template_start < j:
                gaps.append((start, i, template_start, j))
            start, template_start = i + 1, j + 1
    return sorted(alignment)


def _index_unique_words(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}


def _longest_common_subsequence(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of an LCS. Template positions are listed in reverse so each word matches at most once."""
    positions_by_word = defaultdict(list)
    for j in reversed(range(len(template))):
        positions_by_word[template[j]].append(j)
    return _longest_increasing_subsequence(
        [(i, j) for i, word in enumerate(text) for j in positions_by_word.get(word, ())]
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second values, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _compile_templates(
    templates: Sequence[LicenseTemplate], min_coverage: float
) -> tuple[list[_CompiledTemplate], _SeedIndex]:
    """Compile templates into patterns and a seed index. Any notice reaching ``min_coverage`` aligns at least one seed."""
    hash_words = WordHasher()
    patterns = []
    seed_index = defaultdict(list)
    for pattern_idx, template in enumerate(templates):
        batch = hash_words([template.text])
        words, keywords = (
            batch.hashes.tolist(),
            hash_words([template.marks]).hashes.tolist(),
        )
        if (
            not keywords
            or words.count(keywords[0]) != 1
            or not set(keywords) <= set(words)
        ):
            raise ValueError(
                f"The marks of {template.license} must be among its words, the first of them once."
            )
        min_matches = sum(
            count / len(words) < min_coverage for count in range(len(words) + 1)
        )
        if template.needs_marks:
            required_keywords = keywords
            seed_positions = [words.index(keywords[0])]
        else:
            # Prefer keywords, then the longest words, using length as a proxy for rarity.
            by_rarity = np.lexsort(
                (-batch.lengths, [word not in keywords for word in words])
            ).tolist()
            required_keywords = []
            seed_positions = by_rarity[: len(words) - min_matches + 1]
        patterns.append(
            _CompiledTemplate(
                template,
                words,
                Counter(words),
                frozenset(required_keywords),
                min_matches,
            )
        )
        for seed_pos in seed_positions:
            seed_index[words[seed_pos]].append((pattern_idx, seed_pos))
    return patterns, dict(seed_index)


def _find_notices(
    words: WordBatch, patterns: list[_CompiledTemplate], seed_index: _SeedIndex
) -> list[list[_Notice]]:
    """Return the notices found in each text of the batch."""
    candidates_by_doc = [[] for _ in words.bounds[1:]]
    hits = defaultdict(lambda: defaultdict(list))
    hit_positions = pc.indices_nonzero(
        pc.is_in(words.hashes, pa.array(seed_index.keys(), pa.uint64()))
    ).to_pylist()
    for text_pos, doc_idx in zip(
        hit_positions, words.text_of(hit_positions), strict=True
    ):
        for pattern_idx, seed_pos in seed_index[int(words.hashes[text_pos])]:
            hits[doc_idx][pattern_idx].append((text_pos, seed_pos))
    for doc_idx, hits_by_pattern in hits.items():
        word_counts = Counter(
            words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]].tolist()
        )
        for pattern_idx, pattern_hits in hits_by_pattern.items():
            pattern = patterns[pattern_idx]
            if (
                word_counts.keys() >= pattern.marks
                and (pattern.counts & word_counts).total() >= pattern.needed
            ):
                candidates_by_doc[doc_idx] += _find_candidates(
                    words, doc_idx, pattern, pattern_hits
                )
    return [_resolve_overlaps(candidates) for candidates in candidates_by_doc]


def _find_candidates(
    words: WordBatch,
    doc_idx: int,
    pattern: _CompiledTemplate,
    hits: list[tuple[int, int]],
) -> Iterator[_NoticeCandidate]:
    """Yield candidate notices anchored at ``hits``, a list of (text position, seed position in the pattern) pairs."""
    resolved_hits = set()
    for text_pos, seed_pos in hits:
        if (text_pos, seed_pos) in resolved_hits:
            continue
        for alignment in _find_anchored_alignments(
            words, text_pos, doc_idx, pattern, seed_pos
        ):
            if len(alignment) >= pattern.needed:
                yield (candidate := _build_candidate(words, pattern, alignment))
                # An exact match cannot be improved, so skip its remaining seeds.
                if candidate.score == pattern.size:
                    resolved_hits.update(alignment)


def _find_anchored_alignments(
    words: WordBatch,
    text_pos: int,
    doc_idx: int,
    pattern: _CompiledTemplate,
    seed_pos: int,
) -> Iterator[list[tuple[int, int]]]:
    """Yield alignments of varying width that pair ``text_pos`` with ``seed_pos`` and include all required keywords."""
    left_alignments = _extend_alignment(
        words.hashes, text_pos, int(words.bounds[doc_idx]), pattern, range(seed_pos)
    )
    right_alignments = _extend_alignment(
        words.hashes,
        text_pos + 1,
        int(words.bounds[doc_idx + 1]),
        pattern,
        range(seed_pos + 1, pattern.size),
    )
    for left, right in product(left_alignments, right_alignments):
        alignment = [*left, (text_pos, seed_pos), *right]
        if pattern.marks.issubset(pattern.words[j] for _, j in alignment):
            yield alignment


def _extend_alignment(
    hashes: np.ndarray,
    origin: int,
    boundary: int,
    pattern: _CompiledTemplate,
    segment: range,
) -> list[list[tuple[int, int]]]:
    """Return successively better alignments of a pattern segment as a window grows from ``origin`` to ``boundary``.

    Narrow windows are tried first, because a word that repeats in a wider window can no longer be an anchor.
    """
    target_words = pattern.words[segment.start : segment.stop]
    max_width = abs(boundary - origin)
    alignments = [[]]
    best_score = (0, 0)
    slack = 0
    max_slack = _MAX_GAP_WORDS
    while True:
        width = min(len(target_words) + slack, max_width)
        start = origin - width if boundary < origin else origin
        alignment = patience_align(hashes[start : start + width].tolist(), target_words)
        score = len(
            pattern.marks.intersection(target_words[j] for _, j in alignment)
        ), len(alignment)
        if score > best_score:
            alignments.append([(start + i, segment[j]) for i, j in alignment])
            best_score = score
            max_slack = slack + _MAX_GAP_WORDS
        if (
            len(alignment) == len(target_words)
            or width == max_width
            or slack == max_slack
        ):
            return alignments
        slack = min(2 * slack or 1, max_slack)


def _build_candidate(
    words: WordBatch, pattern: _CompiledTemplate, alignment: list[tuple[int, int]]
) -> _NoticeCandidate:
    first = alignment[0][0]
    last = alignment[-1][0]
    template = pattern.template
    span = int(words.starts[first]), int(words.starts[last] + words.lengths[last])
    notice = _Notice(
        *span,
        template.license,
        template.category,
        len(alignment),
        len(alignment) / pattern.size,
    )
    gap_penalty = sum(
        (next_pos - pos - 1).bit_length()
        for (pos, _), (next_pos, _) in pairwise(alignment)
    )
    return _NoticeCandidate(notice, template, len(alignment) - gap_penalty)


def _resolve_overlaps(candidates: list[_NoticeCandidate]) -> list[_Notice]:
    """Return the best non-overlapping notices in start order, each with the highest coverage its neighbours allow."""
    selected = []

    def find_overlaps(notice: _Notice) -> slice:
        first = bisect_right(selected, notice.start, key=lambda other: other.notice.end)
        return slice(
            first,
            bisect_left(selected, notice.end, key=lambda other: other.notice.start),
        )

    ranked = sorted(
        candidates, key=lambda c: (-c.score, -c.notice.coverage, c.notice.license)
    )
    for candidate in ranked:
        if not selected[overlap := find_overlaps(candidate.notice)]:
            selected[overlap] = [candidate]
    for candidate in ranked:
        existing, *rest = selected[overlap := find_overlaps(candidate.notice)] or [
            candidate
        ]
        if (
            not rest
            and existing.template == candidate.template
            and existing.notice.coverage < candidate.notice.coverage
        ):
            selected[overlap] = [candidate]
    return [candidate.notice for candidate in selected]
