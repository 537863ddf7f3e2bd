"""Pure-Python reference implementations of the operators. `texts` is a {doc_id: text} mapping."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from math import prod
from types import SimpleNamespace

from fxspark.llm.words import PLAIN_WORD_PATTERN, SPACED_WORD_PATTERN


def split_words(text, pattern=SPACED_WORD_PATTERN, lower=False):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def sliding_windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def compute_base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_all_statistics(text):
    """Compute all text statistics used by the quality rules and the classifier."""
    words, text = split_words(text), text or ""
    lines = [
        line_words for line in text.split("\n") if (line_words := split_words(line))
    ]
    base_stat_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    char_patterns = {
        "n_letters": r"[A-Za-z]|[^\x00-\x7F]",
        "n_capitals": "[A-Z]",
        "n_digits": "[0-9]",
        "n_exclamations": "[!?]",
    }
    return SimpleNamespace(
        **dict(zip(base_stat_names, compute_base_statistics(text))),
        **{
            name: len(re.findall(pattern, text))
            for name, pattern in char_patterns.items()
        },
        n_distinct_words=len(set(words)),
        n_short_words=sum(len(word.encode()) <= 3 for word in words),
        n_stutters=sum(
            word == next_word for word, next_word in sliding_windows(words, 2)
        ),
        n_lines=len(lines),
        n_closed_lines=sum(line[-1][-1] in ".!?\"'" for line in lines),
    )


def estimate_label_probabilities(label_matrix):
    """Estimate each document's probability of being good using expectation-maximisation.

    `label_matrix` has one row per document and one vote per rule: 1 (good), 0 (abstain) or -1 (bad).
    """
    posteriors = [
        (votes.count(1) + 1e-3) / (len(votes) - votes.count(0) + 1e-3)
        for votes in label_matrix
    ]

    def estimate_accuracies(label):
        weights = [
            posterior if label == 1 else 1 - posterior for posterior in posteriors
        ]
        for votes in zip(*label_matrix):
            correct_weight = sum(
                weight for weight, vote in zip(weights, votes) if vote == label
            )
            yield (correct_weight + 9) / (
                sum(weight for weight, vote in zip(weights, votes) if vote) + 10
            )

    def likelihood(votes, label, accuracies):
        return prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(votes, accuracies)
            if vote
        )

    for _ in range(500):
        prior = (sum(posteriors) + 9) / (len(posteriors) + 10)
        good_accuracies, bad_accuracies = list(estimate_accuracies(1)), list(
            estimate_accuracies(-1)
        )
        joint_good = [
            prior * likelihood(votes, 1, good_accuracies) for votes in label_matrix
        ]
        joint_bad = [
            (1 - prior) * likelihood(votes, -1, bad_accuracies)
            for votes in label_matrix
        ]
        posteriors = [
            p_good / (p_good + p_bad) for p_good, p_bad in zip(joint_good, joint_bad)
        ]
    return posteriors


def match_licenses(text, signatures):
    """Try every signature at every word and resolve overlapping matches.

    Return the remaining detections, all labels and the confidence score.
    """
    normalised_text = " ".join(split_words(text, PLAIN_WORD_PATTERN, lower=True))
    matches = []
    for priority, signature in enumerate(signatures):
        for match in re.finditer(
            f"(?<![^ ])(?=({signature.pattern})(?![^ ]))", normalised_text
        ):
            start = normalised_text.count(" ", 0, match.start())
            matches.append((start, start + match[1].count(" ") + 1, priority))

    def is_contained_in(span, other):
        return (
            other[0] <= span[0]
            and span[1] <= other[1]
            and (span[:2] != other[:2] or other < span)
        )

    outermost = [
        span
        for span in matches
        if not any(is_contained_in(span, other) for other in matches)
    ]
    detections = [
        (start, end, signatures[priority])
        for start, end, priority in sorted(outermost)
        if not any(
            other[2] < priority and other[0] < end and start < other[1]
            for other in outermost
        )
    ]
    base_labels = {
        signatures[priority].label
        for *_, priority in matches
        if signatures[priority].is_base
    }
    labels = sorted(base_labels | {signature.label for *_, signature in detections})
    score = max((signature.confidence for *_, signature in detections), default=0)
    return (
        [(start, end, signature.label) for start, end, signature in detections],
        labels,
        score,
    )


def find_jaccard_pairs(texts, shingle_size, threshold_pct):
    """Return each document's shingle set and all pairs that meet the Jaccard threshold."""
    shingles, pairs = {}, []
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            pairs.append((left_id, right_id))
    return shingles, pairs


def find_jaccard_components(texts, shingle_size, threshold_pct):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles, pairs = find_jaccard_pairs(texts, shingle_size, threshold_pct)
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in pairs:
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def find_benchmark_hits(texts, items, window):
    """Return each document's word count, matched word positions and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, PLAIN_WORD_PATTERN, lower=True)
        for ngram in sliding_windows(words, min(window, len(words))) if words else ():
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    result = {}
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        words = split_words(text, PLAIN_WORD_PATTERN, lower=True)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (len(words), sorted(hit_positions), sorted(matched_ids))
    return result


def remove_duplicate_passages(texts, window):
    """Return each document's word count, removed word count and remaining words joined by spaces."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start, ngram in enumerate(sliding_windows(words, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id] = (len(words), len(removed_positions), kept_text)
    return result


def remove_duplicate_bytes(texts, window):
    """Return each document's byte count, removed byte and span counts, and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data):
        return (
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        )

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed_mask[start : start + window] = b"\x01" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(removed_mask),
            len(re.findall(b"\x01+", removed_mask)),
            kept_bytes,
        )
    return result


def group_ordered_turns(rows):
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def build_trie_nodes(conversations):
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the first conversation id, the depth, the parent's first conversation id, the
    member, child and leaf counts, the bytes saved, and a hash of the ids that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaf_counts, saved_bytes, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        node_saved_bytes = (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_bytes[node] = node_saved_bytes + sum(
            saved_bytes[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in members[node] if conversations[conv_id] == node
        )
        position = members[node][0], len(node), members[node[:-1]][0] if node else None
        stats = (
            len(members[node]),
            len(children[node]),
            leaf_counts[node],
            saved_bytes[node],
        )
        nodes.append((*position, *stats, sha256(terminal_ids.encode()).hexdigest()))
    return sorted(nodes)


def find_collocations(rows, min_count, max_words=4):
    """Return (lang, rank, phrase, a, l, r, n, score) for each collocation in (lang, text) rows."""
    counts_by_lang, result = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = split_words(segment, r"[^\x20\x09]+", lower=True)
            for width in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    sliding_windows(words, width)
                )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for width in range(2, len(phrase))
            for subphrase in sliding_windows(phrase, width)
            if 100 * count >= 80 * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (2_000_000 * counts[phrase] // sum(split[1:]), *split)
                for split in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return sorted(result)
