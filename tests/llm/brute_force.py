"""Brute-force reference implementations of the operators, for (id, text) pairs."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_substrings(rows, width):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    documents = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for _, rank, data in sorted(documents, key=lambda document: document[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_substring.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in documents:
        covered = [False] * len(data)
        for start in range(len(data) - width + 1):
            if min_rank_by_substring[data[start : start + width]] < rank:
                covered[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        remaining_bytes = bytes(
            value for value, is_covered in zip(data, covered) if not is_covered
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def shingle_set(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return component_by_node


def jaccard_join(rows, width, threshold):
    """Yield each row's id, shingle count, component id and degree in the similarity graph."""
    sets = [shingle_set(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and overlap >= min_similarity * (len(sets[i]) + len(sets[j]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_by_node = components(range(len(rows)), edges)
    for node, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in component_by_node[node]} - {None}
        yield doc_id, len(sets[node]), min(ids, default=None), degrees[node]


def compute_text_stats(text):
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pii_matches(text):
    """Return the type, start and end of each email address, IP address, card number and phone number."""

    def digits(value):
        return [int(character) for character in value if character.isdigit()]

    def luhn_sum(value):
        return sum(
            sum(digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits(value)))
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(digits(value)) <= 19 and luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(digits(value)) <= 15,
        ),
    }
    matches = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        if pii_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def group_spelling_variants(words, min_length=6, min_count=5, dominance=5):
    """Return (word, parent, root, count, neighbor count, parent count) rows by trying every single-character edit."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    letters = set("".join(counts)) | {""}
    neighbors = {}
    parents = {}
    for word in counts:
        splits = [
            (word[:i], word[i + width :])
            for i in range(len(word) + 1)
            for width in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in letters
        } - {word} & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def count_phrases(rows, max_words=4):
    """Count n-grams per language in (language, text) rows. The empty n-gram holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def mine_collocations(rows, max_words=4, min_count=30, top=2000):
    counts = count_phrases(rows, max_words)
    candidates = [
        (lang, words, n)
        for (lang, words), n in counts.items()
        if len(words) > 1 and n >= min_count
    ]
    subsumed = {
        (lang, words[start:end])
        for lang, words, n in candidates
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words) and 100 * n >= 80 * counts[lang, words[start:end]]
    }
    by_language = {}
    for lang, words, n in candidates:
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        part_counts = min(split_counts, key=lambda pair: 2_000_000 * n // sum(pair))
        if (lang, words) not in subsumed:
            row = (
                " ".join(words),
                n,
                *part_counts,
                counts[lang, ()],
                2_000_000 * n // sum(part_counts),
            )
            by_language.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, phrases in by_language.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top],
            1,
        )
    ]


def without_repeated_lines(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank) - window + 1):
            line_nos, contents = zip(*non_blank[start : start + window])
            if contents in seen:
                removed.update(range(line_nos[0], line_nos[-1] + 1))
            seen.add(contents)
        result[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return result


def count_covered_item_tokens(text, item, get_slot_type, window=8):
    """Count the item tokens covered by consistent alignments at any shift, assuming no other item shares its text."""
    words = text.split()
    item_words = item.split()
    covered = set()
    width = min(window, len(item_words))

    def to_template(ngram):
        masked = [get_slot_type(word) or word.lower() for word in ngram]
        return (
            [word.lower() for word in ngram]
            if all(map(get_slot_type, ngram))
            else masked
        )

    for shift in range(-len(item_words), len(words)):
        starts = range(max(-shift, 0), len(item_words) - width + 1)
        hits = [
            i
            for i in starts
            if to_template(item_words[i : i + width])
            == to_template(words[i + shift : i + shift + width])
        ]
        positions = {i + offset for i in hits for offset in range(width)}
        tokens = [
            (
                get_slot_type(item_words[i]),
                item_words[i].lower(),
                words[i + shift].lower(),
            )
            for i in positions
        ]
        slots = [(old, new) for slot_type, old, new in tokens if slot_type]
        names = {(old, new) for slot_type, old, new in tokens if slot_type == "NAME"}
        n_conflicts = (
            len(set(slots))
            - len(dict(slots))
            + len(names)
            - len({new for _, new in names})
        )
        n_exact_words = sum(
            old == new and slot_type != "NUMBER" for slot_type, old, new in tokens
        )
        if 5 * n_conflicts <= len(slots) and (
            4 * n_exact_words >= len(tokens) or all(old == new for old, new in slots)
        ):
            covered |= positions
    return len(covered)


def bootstrap_value_confidences(
    edges, seeds, n_iterations, min_confidence=0.7, min_support=3
):
    """Return the confidence of each known value, bootstrapped from a set of (pattern, value) pairs."""
    known = dict.fromkeys(seeds, 1.0)
    for _ in range(n_iterations):
        previous = dict(known)
        for _, pairs in groupby(sorted(edges), lambda edge: edge[0]):
            values = [value for _, value in pairs]
            confidence = sum(previous.get(value, 0) for value in values) / (
                len(values) + 1
            )
            if (
                confidence >= min_confidence
                and len(previous.keys() & values) >= min_support
            ):
                known.update(
                    (value, max(known.get(value, 0), 0.9 * confidence))
                    for value in values
                )
        if len(known) == len(previous):
            break
    return known


def patience_alignment_length(text, template):
    """Count the words matched by patience alignment, using recursion and a quadratic search for the longest chain."""
    unique_common_words = [
        word for word in text if text.count(word) == template.count(word) == 1
    ]
    chains = []
    for anchor in (
        (text.index(word), template.index(word)) for word in unique_common_words
    ):
        extendable = [chain for chain in chains if chain[-1][1] < anchor[1]]
        chains.append([*max(reversed(extendable), key=len, default=[]), anchor])
    if chains:
        bounds = [(-1, -1), *max(reversed(chains), key=len), (len(text), len(template))]
        gaps = zip(bounds, bounds[1:])
        return (
            len(bounds)
            - 2
            + sum(
                patience_alignment_length(text[a + 1 : c], template[b + 1 : d])
                for (a, b), (c, d) in gaps
            )
        )
    for step in (1, -1):
        left, right = text[::step], template[::step]
        if n := max(
            n for n in range(min(len(left), len(right)) + 1) if left[:n] == right[:n]
        ):
            return n + patience_alignment_length(left[n:][::step], right[n:][::step])
    return 0
