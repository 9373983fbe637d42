"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def span_report(text, rules, by_start=False):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    if by_start:
        spans.sort(key=lambda span: span[1])
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in rules}
    return {**counts, "base_sha256": sha256(":".join(map(str, span)) for span in spans)}


def windows(words, size):
    """Return all n-grams of `size` words. A shorter, non-empty input yields a single n-gram."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def text_statistics(text):
    words = WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    ngrams = windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def expected_contamination(texts, items, ngram_size=10):
    """Compute contamination metrics per document. `items` holds benchmark (ID, text) pairs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(WORD_PATTERN.findall(ascii_lower(text)), ngram_size):
            item_ids_by_ngram[ngram].update([] if item_id is None else [str(item_id)])
    lengths = set(map(len, item_ids_by_ngram))

    def compute_metrics(text):
        words = WORD_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        return {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(matched_ids),
            "items_sha256": sha256(sorted(matched_ids)),
            "contaminated": bool(hit_positions),
        }

    return {doc_id: compute_metrics(text) for doc_id, text in texts.items()}


def expected_near_duplicates(texts, shingle_size, min_pct=80):
    shingles = {
        i: set(
            windows(WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text)), shingle_size)
        )
        for i, text in texts.items()
    }
    components = {i: i for i in texts}
    for left, right in combinations(texts, 2):
        shared = len(shingles[left] & shingles[right])
        if shared and 100 * shared >= min_pct * (
            len(shingles[left]) + len(shingles[right]) - shared
        ):
            merged = {components[left], components[right]}
            components = {
                i: min(merged) if c in merged else c for i, c in components.items()
            }
    return {
        i: {"n_shingles": len(shingles[i]), "component_id": c, "kept": i == c}
        for i, c in components.items()
    }


def find_duplicate_word_positions(texts, ngram_size=50):
    """Return each document's word positions covered by n-grams also in a lower-ID document."""
    seen, covered = set(), {}
    for doc_id in sorted(texts):
        ngrams = windows(
            WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(texts[doc_id])), ngram_size
        )
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if len(ngram) == ngram_size and ngram in seen
        ]
        covered[doc_id] = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return covered


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_token in enumerate(right, 1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_token != right_token))
            )
    return row[-1]
