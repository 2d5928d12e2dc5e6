"""Alignment of two word sequences using the patience diff algorithm."""

import bisect
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the position pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest common subsequence of
    anchors is matched first, then the process repeats on the gaps between them, where more words
    may be unique. A gap without anchors is narrowed by matching its common prefix and suffix.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        text_positions, template_positions = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        matches = longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        matches = matches or _match_prefix_and_suffix(
            text, text_span, template, template_span
        )
        if matches:
            pairs += matches
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *matches,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second positions, using patience sorting."""
    pile_tops, top_pairs, predecessors = [], [], {}
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        predecessors[pair] = top_pairs[pile - 1] if pile else None
        pile_tops[pile : pile + 1], top_pairs[pile : pile + 1] = [pair[1]], [pair]
    subsequence = top_pairs[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    positions = {}
    for i in span:
        positions[words[i]] = -1 if words[i] in positions else i
    return {word: i for word, i in positions.items() if i >= 0}


def _match_prefix_and_suffix(
    text: Sequence[str], text_span: range, template: Sequence[str], template_span: range
) -> list[Pair]:
    prefix_len, suffix_len, max_len = 0, 0, min(len(text_span), len(template_span))
    while (
        prefix_len < max_len
        and text[text_span[prefix_len]] == template[template_span[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_len
        and text[text_span[-suffix_len - 1]] == template[template_span[-suffix_len - 1]]
    ):
        suffix_len += 1
    return [
        (text_span[i], template_span[i])
        for i in (*range(prefix_len), *range(-suffix_len, 0))
    ]
