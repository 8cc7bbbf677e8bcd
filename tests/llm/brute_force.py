"""Brute-force reference implementations of the corpus jobs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_base_quality_counts(text: str | None) -> tuple:
    """Return word, word-char, symbol, duplicate-line and repeated-word counts, and a fail flag."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := windows(words, 8))
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def remove_repeated_spans(docs: Sequence[tuple], width: int = 20) -> list[tuple]:
    """Return each row's ID, original word count, and the words left after span deduplication."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id, text] = (doc_id, len(words), remaining_words)
    return [results[doc] for doc in docs]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def fingerprint(text: str | None, width: int = 4) -> int:
    words = split_words(ascii_lower(text))
    shingles = windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def find_near_duplicate_groups(
    fingerprints: Iterable[int], max_distance: int = 4
) -> Iterator[frozenset[int]]:
    """Yield connected components of unsigned fingerprints using pairwise Hamming distance."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_neighbor = np.bitwise_count(unvisited ^ member) <= max_distance
            component.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
        yield frozenset(map(int, component))


def find_overlaps(
    docs: Sequence[tuple], items: Sequence[tuple], window_size_fn=lambda n: min(n, 10)
) -> list:
    """Return each row's ID, word count, matched word positions and sorted benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in windows(words, window_size_fn(len(words))):
                item_ids_by_window[window].add(item_id)
    widths = set(map(len, item_ids_by_window))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, window in enumerate(windows(words, width)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_window[window]
        results.append(
            (doc_id, len(words), matched_positions, sorted(map(str, item_ids - {None})))
        )
    return results


def expected_archive_records(pages: Sequence[tuple]) -> Iterator[tuple]:
    """Yield each distinct page's ID, payload size, digest, record type and revisit target ID."""
    page_ids_by_payload = defaultdict(list)
    for page_id, _, html in set(pages):
        page_ids_by_payload[(html or "").encode()].append(page_id)
    for payload, page_ids in page_ids_by_payload.items():
        max_page_id = max(page_ids, key=lambda page_id: (page_id is not None, page_id))
        for page_id in page_ids:
            is_revisit = len(payload) >= 1000 and page_id != max_page_id
            type_and_target = (
                ("revisit", max_page_id) if is_revisit else ("response", None)
            )
            yield page_id, len(payload), hashlib.sha1(
                payload
            ).hexdigest(), *type_and_target
