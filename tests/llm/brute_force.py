"""Brute-force reference implementations of the corpus operators."""

import os
import re
import struct
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def lower(text):
    return (text or "").encode().lower().decode()


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def id_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(texts, width=5, threshold=Fraction(3, 4)):
    """Return the Jaccard similarity of each document ID pair that meets ``threshold``."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = {}
    for (left, a), (right, b) in combinations(sorted(shingle_sets.items()), 2):
        if not a.isdisjoint(b) and Fraction(len(a & b), len(a | b)) >= threshold:
            pairs[left, right] = len(a & b) / len(a | b)
    return pairs


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {node: min(group) for node, group in groups.items()}


def index_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def benchmark_hits(texts, items, width=10):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""
    ngram_index = {}
    for item_id, text in items:
        words = index_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    sizes = set(map(len, ngram_index))
    for text in texts:
        words, hit_positions, matched_ids = index_words(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), hit_positions, sorted(
            str(item) for item in matched_ids if item is not None
        )


def _passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits[::-1])
    )
    return sum(digit_sums) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
