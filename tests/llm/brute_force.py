"""Plain Python reference implementations of the corpus operators, independent of the library."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower(text))


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def word_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def common_license_phrases(text: str | None) -> tuple:
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def repetition_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(trigrams := word_ngrams(words, 3))
    repeated = {
        i + n for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def duplicate_clusters(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {
        doc_id: word_shingles(split_on_whitespace(lower(text)), width)
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            if right_id not in clusters[left_id]:
                clusters.update(
                    dict.fromkeys(
                        merged := clusters[left_id] | clusters[right_id], merged
                    )
                )
    return [
        (i, len(shingles[i]), min(clusters[i]), min(clusters[i]) == i) for i in shingles
    ]


def phrase_spans(
    words: list[str], phrase: tuple[str, ...], slop: int
) -> list[tuple[int, int]]:
    """Return the minimal spans with the phrase's words in order and at most `slop` extra words."""

    def has_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        if words[start] == phrase[0]
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if has_phrase(start, end)
        and not has_phrase(start + 1, end)
        and not has_phrase(start, end - 1)
    ]


def contamination_metrics(
    text: str | None, items: list[tuple], width: int = 13, slop: int = 0
) -> tuple:
    words = normalized_words(text)
    covered = set()
    matched_ids = set()
    for item_id, item_text in items:
        for phrase in word_shingles(normalized_words(item_text), width):
            for start, end in phrase_spans(words, phrase, slop):
                covered.update(range(start, end))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(covered),
        sorted_ids,
        bool(covered) and 20 * len(covered) >= len(words),
    )


def mixture_targets(
    sizes: dict[str | None, int], budget: float = 1.5
) -> dict[str | None, float]:
    """Allocate the budget by weights 5, 2 and 1, redistributing any excess over 2x source size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped: dict[str | None, float] = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        uncapped_weight = sum(map(weights.get, uncapped))
        shares = {
            source: remaining * weights[source] / uncapped_weight for source in uncapped
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def match_url_rule(url: str | None) -> tuple:
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    rules["org/fr/"] = "allow"
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower(host), slash + rest

    def matches_rule(rule: str) -> bool:
        domain, _, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")

    rule = max(filter(matches_rule, rules), key=len, default=None)
    return host, path, rule, rules.get(rule)


class WittenBell:
    """A character n-gram model of URLs with Witten-Bell smoothing."""

    def __init__(self, urls: list[str], max_context: int) -> None:
        self.max_context = max_context
        self.followers = defaultdict(Counter)
        for ngram in (ngram for url in urls for ngram in self.grams(url)):
            for start in range(max_context + 1):
                self.followers[ngram[start:-1]][ngram[-1]] += 1

    def grams(self, url: str) -> list[tuple[str, ...]]:
        return word_ngrams(
            ["start"] * self.max_context + [*lower(url), "end"], self.max_context + 1
        )

    def mean_log_chance(self, url: str) -> float:
        log_prob = 0.0
        for ngram in self.grams(url):
            prob = 1 / 256
            for start in reversed(range(self.max_context + 1)):
                if counts := self.followers.get(ngram[start:-1]):
                    prob = (counts[ngram[-1]] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            log_prob += math.log(prob)
        return log_prob / (len(url) + 1)


def tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(lower(text)), " end"]


class DeletedInterpolation:
    """An n-gram model whose weights are fitted by leaving out one text at a time."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order, self.texts = order, texts
        self.counts = Counter()
        for text in texts:
            self.counts.update(self.counts_in(text))
        self.n_tokens = self.counts["context", ()]
        self.n_types = len({token for text in texts for token in tokenize(text)})
        self.weights: dict[tuple, list[float]] = {}

    def grams(self, text: str | None) -> list[list[tuple]]:
        padded = [" start"] * (self.order - 1) + tokenize(text)
        return [
            [ngram[-n - 1 :] for n in range(self.order)]
            for ngram in word_ngrams(padded, self.order)
        ]

    def counts_in(self, text: str | None) -> Counter:
        ngrams = [ngram for by_order in self.grams(text) for ngram in by_order]
        return Counter(
            [("gram", g) for g in ngrams] + [("context", g[:-1]) for g in ngrams]
        )

    def events(
        self, text: str | None, held_out_counts: Counter
    ) -> list[tuple[tuple, list[float]]]:
        events = []
        for by_order in self.grams(text):
            bucket, estimates = (), [1 / (self.n_types + 1)]
            for ngram in by_order:
                keys = ("gram", ngram), ("context", ngram[:-1])
                count, context_count = (
                    self.counts[key] - held_out_counts[key] for key in keys
                )
                if context_count:
                    bucket = len(ngram), (
                        context_count.bit_length() if len(ngram) > 1 else 0
                    )
                    estimates.append(count / context_count)
            events.append((bucket, estimates))
        return events

    def fit(self, n_steps: int) -> None:
        """Fit the interpolation weights with EM, rounding held-out estimates to half a bit."""
        held_out = defaultdict(list)
        for text in self.texts:
            for bucket, (uniform, *estimates) in self.events(
                text, self.counts_in(text)
            ):
                rounded = (p and 2 ** (round(2 * math.log2(p)) / 2) for p in estimates)
                held_out[bucket].append([uniform, *rounded])
        for bucket, events in held_out.items():
            weights = [1.0] * len(events[0])
            for _ in range(n_steps):
                soft_counts = [1.0] * len(weights)
                for estimates in events:
                    weighted = [
                        weight * estimate
                        for weight, estimate in zip(weights, estimates)
                    ]
                    soft_counts = [
                        acc + p / sum(weighted) for acc, p in zip(soft_counts, weighted)
                    ]
                weights = [count / sum(soft_counts) for count in soft_counts]
            self.weights[bucket] = weights

    def score(self, text: str | None) -> float:
        log_prob = 0.0
        for bucket, estimates in self.events(text, Counter()):
            weights = self.weights.get(bucket, [1 / len(estimates)] * len(estimates))
            log_prob += math.log10(
                sum(w * estimate for w, estimate in zip(weights, estimates))
            )
        return log_prob

    def unigram_measures(self, text: str | None) -> tuple[int, int, int, float]:
        counts = [self.counts["gram", (token,)] for token in tokenize(text)]
        score = sum(
            math.log10((c + 1) / (self.n_tokens + self.n_types + 1)) for c in counts
        )
        return len(counts), sum(c > 0 for c in counts), self.n_tokens, score
