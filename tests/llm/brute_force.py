"""Brute-force reference implementations of the operators, in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations, groupby

import xxhash

Texts = Mapping[int, str | None]
Span = tuple[str, int, int]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def find_true_ranges(flags: Iterable[object]) -> list[tuple[int, int]]:
    """Return the half-open range of each maximal run of truthy values."""
    ranges, start = [], 0
    for is_set, run in groupby(flags, bool):
        stop = start + sum(1 for _ in run)
        ranges += [(start, stop)] * is_set
        start = stop
    return ranges


def remove_repeated_substrings(
    texts: Texts, length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = find_true_ranges(removal_mask), remaining
    return result


def get_shingles(text: str | None, size: int = 5) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(
    sets: Mapping[int, frozenset], threshold_pct: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes of each pair that meets the Jaccard threshold."""
    pairs = {}
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            pairs[a, b] = intersection_size, union_size
    return pairs


def contamination(
    texts: Texts, items: Iterable[tuple[int | None, str | None]]
) -> dict[int, tuple]:
    """Return the word count, hit ranges and matching benchmark item ids for each document."""

    def tokenize_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index, result = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in texts.items():
        words, matched_ids = tokenize_words(text), set()
        hit_mask = [False] * len(words)
        for size in range(1, 11):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_mask[start : start + size] = [True] * size
                    matched_ids |= ngram_index[words[start : start + size]]
        result[doc_id] = (
            len(words),
            find_true_ranges(hit_mask),
            sorted(matched_ids - {None}),
        )
    return result


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character in string.digits]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


Patterns = Mapping[str, tuple[str, Callable[[re.Match], object]]]

PII_PATTERNS: Patterns = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_extract_digits(m)) <= 15),
}
SECRET_PATTERNS: Patterns = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text: str | None, patterns: Patterns) -> list[Span]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def build_span_report(text: str | None, patterns: Patterns) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    matched_spans = spans(text, patterns)
    serialized = ",".join(
        f"{kind}:{start}:{stop}" for kind, start, stop in matched_spans
    )
    counts = (sum(span[0] == kind for span in matched_spans) for kind in patterns)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def find_revealing_terms(
    texts: Texts, threshold: float, min_docs: int
) -> dict[int, list[tuple]]:
    """Return each document's (start, stop, replacement) for term runs that reveal any email address."""
    terms = {
        i: list(re.finditer(r"[^\W_]+", ascii_lower(text))) for i, text in texts.items()
    }
    docs_by_form = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in texts.items():
        for term in terms[doc_id]:
            docs_by_form[term[0]].add(doc_id)
            docs_by_form[f"{term[0][:3]}*"].add(doc_id)
        for _, start, stop in spans(text, PII_PATTERNS):
            docs_by_entity[text[start:stop].lower()].add(doc_id)

    frequent_entity_docs = [
        entity_docs
        for entity_docs in docs_by_entity.values()
        if len(entity_docs) >= min_docs
    ]
    original_docs = set()
    seen_shingles = set()
    unsafe_forms = set()
    for doc_id in sorted(set().union(*frequent_entity_docs)):
        shingles = get_shingles(" ".join(term[0] for term in terms[doc_id]))
        if 100 * len(shingles & seen_shingles) < 80 * len(shingles):
            original_docs.add(doc_id)
        seen_shingles |= shingles
    for entity_docs in frequent_entity_docs:
        for form, form_docs in docs_by_form.items():
            if len(entity_docs & form_docs & original_docs) >= min_docs:
                pmi = math.log(
                    len(entity_docs & form_docs)
                    * len(texts)
                    / (len(entity_docs) * len(form_docs))
                )
                if pmi >= threshold * math.log(len(texts) / len(entity_docs)) > 0:
                    unsafe_forms.add(form)

    edits_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, edits in edits_by_doc.items():
        masked_spans = spans(texts[doc_id], PII_PATTERNS)
        for term in terms[doc_id]:
            is_masked = any(
                a <= term.start() and term.end() <= b for _, a, b in masked_spans
            )
            if term[0] in unsafe_forms and not is_masked:
                replacement = (
                    "" if f"{term[0][:3]}*" in unsafe_forms else f"{term[0][:3]}*"
                )
                if edits and edits[-1][1] == term.start() - 1:
                    edits[-1] = (
                        edits[-1][0],
                        term.end(),
                        f"{edits[-1][2]} {replacement}",
                    )
                else:
                    edits.append((*term.span(), replacement))
    return edits_by_doc


def unsigned_xxhash64(*values: int | str) -> int:
    """Compute Spark's ``xxhash64`` of 64-bit integers and strings as an unsigned integer."""
    state = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state
