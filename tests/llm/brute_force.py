"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(texts: dict, width: int, threshold: str) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity, pairs = Fraction(threshold), {}
    for a, b in combinations(sorted(shingle_sets), 2):
        if overlap := len(shingle_sets[a] & shingle_sets[b]):
            similarity = Fraction(
                overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            )
            if similarity >= min_similarity:
                pairs[a, b] = float(similarity)
    return pairs


def find_connected_components(nodes, edges) -> dict:
    neighbors, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbors[node])
    return component_ids


def find_secret_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(0 if whole_match else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def find_top_k_neighbors(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (-math.sumprod(vectors[query_id], vector), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        )
        neighbors += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(candidates[:k], 1)
        ]
    return neighbors


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
