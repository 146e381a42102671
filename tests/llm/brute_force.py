"""Brute-force Python reference implementations of the exact operators, over lists of (doc_id, text)."""

import re
from collections import Counter, defaultdict

import xxhash

Docs = list[tuple[int | None, str | None]]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Return the unsigned SimHash fingerprint of the text."""
    tokens = words(lower(text))
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size, 0) + 1)
        ]
        if tokens
        else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
        ),
        2,
    )


def groups(fingerprints: set[int], max_distance: int) -> set[frozenset[int]]:
    """Return the connected components of unsigned fingerprints linked by a Hamming distance up to `max_distance`."""
    components, unvisited = set(), set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def simhash_groups(docs: Docs) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each row."""
    doc_hashes = [(doc_id, simhash(text)) for doc_id, text in docs]
    ids_by_hash = defaultdict(list)
    for doc_id, value in doc_hashes:
        ids_by_hash[value] += [] if doc_id is None else [doc_id]
    component_ids = {}
    for group in groups(set(ids_by_hash), 2):
        component_ids |= dict.fromkeys(
            group,
            min(
                (doc_id for value in group for doc_id in ids_by_hash[value]),
                default=None,
            ),
        )
    return [(doc_id, value, component_ids[value]) for doc_id, value in doc_hashes]


def contamination(docs: Docs, items: Docs, ngram_size: int = 13) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item ids, contaminated) for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(
            max(len(item_tokens) - ngram_size, 0) + 1 if item_tokens else 0
        ):
            items_by_ngram[item_tokens[start : start + ngram_size]].add(item_id)
    rows, lengths = [], set(map(len, items_by_ngram))
    for doc_id, text in docs:
        tokens, hits, item_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in items_by_ngram:
                    hits.update(range(start, start + length))
                    item_ids |= items_by_ngram[tokens[start : start + length]]
        sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                sorted_ids,
                len(hits) > 0 and 20 * len(hits) >= len(tokens),
            )
        )
    return rows


def line_dedup(docs: Docs, min_length: int = 40, min_documents: int = 5) -> list[tuple]:
    """Return (doc_id, n_lines, n_dropped, deduplicated text) for each row."""
    ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            ids_by_line[lower(line.strip(WHITE_SPACE))] |= {doc_id} - {None}

    def should_keep(doc_id: int | None, line: str) -> bool:
        key = lower(line.strip(WHITE_SPACE))
        return (
            len(key) < min_length
            or len(ids_by_line[key]) < min_documents
            or doc_id in (None, max(ids_by_line[key]))
        )

    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


def substring_dedup(docs: Docs, window_size: int = 100) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each document. Ids must be distinct."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        content, spans = (text or "").encode(), []
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
            seen.add(content[start : start + window_size])
        removed = {offset for span in spans for offset in range(*span)}
        rows.append(
            (
                doc_id,
                spans,
                bytes(
                    byte for offset, byte in enumerate(content) if offset not in removed
                ),
            )
        )
    return rows


def compute_text_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    )
