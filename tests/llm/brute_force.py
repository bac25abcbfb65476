"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from keytide.llm.queries import byte_vocabulary

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, computing the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_char != text_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def fingerprint(text: str | None) -> int:
    """Compute the unsigned SimHash of a text's three-word shingles."""
    words = WORD_PATTERN.findall((text or "").translate(_TO_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distance."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and labels[left] != labels[right]:
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def remove_boilerplate_lines(
    texts: dict[int, str | None], min_chars: int = 40, min_docs: int = 5
) -> dict[int, list[str]]:
    """Return each document's lines, retaining a boilerplate line only in the highest-ID document that contains it."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_TO_LOWER)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    return {
        doc_id: [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def token_ids(texts: dict[int, str | None]) -> dict[int, list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(byte_vocabulary().path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def assign_hash_prefixes(
    sizes: dict[int, int], max_bucket_size: int, prefix: str = ""
) -> dict[int, str]:
    """Map each ID to a hash prefix by recursively splitting oversized buckets."""
    if sum(sizes.values()) <= max_bucket_size or len(sizes) == 1:
        return dict.fromkeys(sizes, prefix)
    buckets = defaultdict(dict)
    for key, size in sizes.items():
        bits = f"{xxhash.xxh64(key.to_bytes(8, 'little', signed=True), seed=42).intdigest():064b}"
        buckets[bits[: len(prefix) + 1]][key] = size
    return {
        key: leaf_prefix
        for child_prefix, bucket in buckets.items()
        for key, leaf_prefix in assign_hash_prefixes(
            bucket, max_bucket_size, child_prefix
        ).items()
    }
