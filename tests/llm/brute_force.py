"""The operators' results in plain Python, as slow and as obvious as can be."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(digit) for digit in value if digit.isdigit()]

    def luhn(number: list[int]) -> bool:
        return (
            sum(number[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in number[-2::-2])
        ) % 10 == 0

    kinds = {
        "email": ("@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            ".",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda it: max(map(int, it.split("."))) <= 255,
        ),
        "card": (
            "",
            r"[0-9]([\x20-]?[0-9])+",
            lambda it: 14 <= len(digits(it)) <= 19 and luhn(digits(it)),
        ),
        "phone": (
            "",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda it: 10 <= len(digits(it)) <= 15,
        ),
    }
    found = [
        (kind, *match.span())
        for kind, (needed, pattern, valid) in kinds.items()
        if needed in (text or "")
        for match in re.finditer(pattern, text or "")
        if valid(match[0])
    ]
    return sorted(found, key=lambda span: span[1])


def quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = list(zip(own, own[1:], own[2:]))
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(own),
        sum(map(len, own)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tokens(text: str | None) -> list[str | None]:
    return [*words(lower(text)), None]


def unigram_figures(text: str | None, counts: Counter) -> tuple[int, int, int, float]:
    own = tokens(text)
    mass = counts.total() + len(counts) + 1
    score = math.fsum(math.log10((counts[token] + 1) / mass) for token in own)
    return len(own), sum(token in counts for token in own), counts.total(), score


def removed_ranges(
    texts_in_order: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    seen, ranges = set(), []
    for text in texts_in_order:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                covered[start : start + length] = b"x" * length
            seen.add(text[start : start + length])
        ranges.append([run.span() for run in re.finditer(b"x+", covered)])
    return ranges


def without(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(ranges):
        text = text[:start] + text[end:]
    return text


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def fingerprint(text: str | None) -> int:
    own = words(lower(text))
    shingles = (
        [own[start : start + 3] for start in range(max(len(own) - 2, 1))] if own else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(
    nodes: set[int], links: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in links:
        groups |= dict.fromkeys(joined := groups[left] | groups[right], joined)
    return groups


def near_pairs(fingerprints: set[int], distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def mix_targets(
    sizes: dict[str | None, int], weights: tuple, share: Fraction, passes: int
) -> dict:
    in_order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {
        source: weights[place % len(weights)] for place, source in enumerate(in_order)
    }
    full = {}
    while True:
        rest = [source for source in sizes if source not in full]
        left = share * sum(sizes.values()) - sum(full.values())
        targets = {
            source: left * weight[source] / sum(map(weight.get, rest))
            for source in rest
        }
        over = {
            source: passes * sizes[source]
            for source in rest
            if targets[source] > passes * sizes[source]
        }
        if not over:
            return full | targets
        full |= over
