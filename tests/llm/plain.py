"""Simple, exact reference implementations of the corpus operators, processing one text at a time."""

import hashlib
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import xxhash

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def fingerprint(text):
    words = re.findall(_WORD_PATTERN, (text or "").translate(_ASCII_LOWER_TABLE))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{h:064b}" for h in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def cluster_fingerprints(fingerprints, max_distance=3):
    """Cluster fingerprints transitively by Hamming distance, mapping each key to its cluster's minimum key."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = re.findall(_WORD_PATTERN, text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(_WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def match_url_rules(url, rules):
    """Return the host, the path, and the longest matching rule with its verdict."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path, host = re.split("[?#]", without_scheme[len(host) :])[0], host.translate(
        _ASCII_LOWER_TABLE
    )
    matches = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def _passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def personal_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def _tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER_TABLE)
    )


def build_benchmark_ngrams(items, get_ngram_size=lambda n_words: min(10, n_words)):
    ngram_index = {}
    for item_id, text in items:
        if words := _tokenize_words(text):
            size = get_ngram_size(len(words))
            for i in range(len(words) - size + 1):
                ngram_index.setdefault(size, {}).setdefault(
                    tuple(words[i : i + size]), set()
                ).add(item_id)
    return ngram_index


def overlap(text, ngram_index):
    """Return the word count, the matched word count, and the sorted IDs of matching benchmark items."""
    words, matched_positions, matched_ids = _tokenize_words(text), set(), set()
    for size, ids_by_ngram in ngram_index.items():
        for i in range(len(words) - size + 1):
            if item_ids := ids_by_ngram.get(tuple(words[i : i + size])):
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids if item_id is not None),
    )
